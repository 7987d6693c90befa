"""Allow or block URLs by host and path rules, using a Bloom filter cascade.

Each URL expands to a few lookup keys, one per rule that could match it. The cascade is exact over
the set of all lookup keys in the corpus. Pages are then classified map-side, without a join or
shuffle, regardless of the number of rules or any host skew.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
)

from topicsieve.llm import frames
from topicsieve.llm.cascade import build_cascade

ALLOW, BLOCK = "allow", "block"


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, max_bytes: int = 2**27
) -> DataFrame:
    """Add `host`, `path`, the best matching `rule` (if any) and the `verdict` for each `url`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased, and the
    path from there to the next `?` or `#`. Both are empty if the URL is null or has no `://`.

    `rules` has `host`, `path` and `verdict` (allow or block). A rule is reported as its host and
    path concatenated, and matches that host and all subdomains by path prefix. The longest match
    takes precedence, and block wins ties. If no rule matches, the verdict is `default`. Rules with
    no host, an invalid verdict or a path without a leading slash are ignored, except that a null
    or empty path matches every path. Duplicate pages are kept, and empty input yields empty
    output. Existing columns with the same names are overwritten.

    Falls back to a join against the rules if the cascade would exceed `max_bytes`.
    """
    path = coalesce("path", lit(""))
    is_valid = (col("host") != "") & col("verdict").isin(ALLOW, BLOCK)
    rules = rules.filter(is_valid & ((path == "") | path.startswith("/"))).select(
        _lower_ascii("host").alias("host"), path.alias("path"), "verdict"
    )
    rule_keys = rules.select(concat("verdict", "host", "path").alias("key"))

    host, path = (
        regexp_extract("url", "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    pages = pages.withColumns(
        {"host": coalesce(_lower_ascii(host), lit("")), "path": coalesce(path, lit(""))}
    )
    lookup_keys = _build_lookup_keys(rules)
    cascade = build_cascade(
        rule_keys, pages.select(explode(lookup_keys).alias("key")), max_bytes=max_bytes
    )
    if cascade is not None:
        pages = pages.withColumn("rule", cascade.listed(lookup_keys))
    else:
        candidates = (
            pages.select("host", "path")
            .distinct()
            .withColumn("key", explode(lookup_keys))
        )
        matches = candidates.join(rule_keys, "key", "semi").groupBy("host", "path")
        matches = matches.agg(collect_set("key").alias("rule"))
        pages = frames.left_join_on(
            pages, matches, {"host": col("host"), "path": col("path")}
        )

    # Both verdicts have equal length and block sorts last, so max by (length, key) is the best match.
    by_length = transform("rule", lambda key: struct(length(key), key.alias("key")))
    best_match = array_max(by_length)["key"]
    return pages.withColumns(
        {
            "rule": substr(best_match, lit(len(BLOCK) + 1)),
            "verdict": coalesce(left(best_match, lit(len(BLOCK))), lit(default)),
        }
    )


def _build_lookup_keys(rules: DataFrame) -> Column:
    """Build keys from `host` and `path` for each distinct (label count, path length) in `rules`."""
    rule_shapes = rules.select(
        regexp_count("host", lit(r"\.")) + 1, length("path")
    ).distinct()
    keys = []
    for num_labels, path_length in sorted(rule_shapes.collect()):
        rule = concat(
            substring_index("host", ".", -num_labels), substring("path", 1, path_length)
        )
        keys += [concat(lit(verdict), rule) for verdict in (ALLOW, BLOCK)]
    return array(keys).cast("array<string>")


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
