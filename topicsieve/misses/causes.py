"""Count missed messages and find the keys they were probably intended to match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    lit,
    lower,
    posexplode,
    struct,
    when,
)

from topicsieve.functions.text import normalize_nfc, strip_padding
from topicsieve.operators.edits import find_one_edit_pairs, with_text_ids
from topicsieve.operators.running import top_n_per_group
from topicsieve.operators.skew import lookup_join, materialize_if_large
from topicsieve.workspace import materialize

# Possible causes of a miss, in the order their normalization steps are applied.
CAUSES = ["white_space", "letter_case", "unicode_form"]


def count_missed_messages(messages: DataFrame, keys: DataFrame) -> DataFrame:
    """Return each distinct missed message with its `miss_count`.

    Aggregates before joining, so a frequent message contributes only one row to the join.
    """
    grouped = messages.filter(isnotnull("message")).groupBy("message")
    return grouped.agg(count("*").alias("miss_count")).join(
        keys, "message", "left_anti"
    )


def top_misses(messages: DataFrame, keys: DataFrame, size: int) -> DataFrame:
    """Return the `size` most frequently missed messages per topic, breaking ties by byte order."""
    message_counts = (
        messages.filter(isnotnull("message"))
        .groupBy("topic", "message")
        .agg(
            count("*").alias("miss_count"),
            F.min("appended_at").alias("first_seen_at"),
            F.max("appended_at").alias("last_seen_at"),
        )
    )
    misses = message_counts.join(keys, "message", "left_anti").withColumn(
        "rarity", -col("miss_count")
    )
    return top_n_per_group(
        misses, ["topic"], ["rarity", "message"], size, "miss_rank"
    ).select(
        "topic", "miss_rank", "message", "miss_count", "first_seen_at", "last_seen_at"
    )


def find_near_misses(misses: DataFrame, keys: DataFrame) -> DataFrame:
    """Add `cause` and `nearest_key` to the output of `count_missed_messages`.

    `cause` is the first of `CAUSES` whose normalization produces a match, or "unknown" if none
    does. `nearest_key` is the key matched at that level, the smallest if there are several.
    """
    normalized_keys = (
        keys.select("message", _normalized_forms())
        .groupBy("level", "form")
        .agg(F.min("message").alias("key"))
    )
    normalized_misses = materialize_if_large(misses.select("*", _normalized_forms()))
    best_match = F.min(when(isnotnull("key"), struct("level", "key")))
    return (
        lookup_join(normalized_misses, normalized_keys, ["level", "form"])
        .groupBy(*misses.columns)
        .agg(
            coalesce(get(lit(CAUSES), best_match["level"]), lit("unknown")).alias(
                "cause"
            ),
            best_match["key"].alias("nearest_key"),
        )
    )


def suggest_keys(misses: DataFrame, keys: DataFrame) -> DataFrame:
    """Pair each row from `count_missed_messages` with every `suggested_key` at edit distance 1."""
    misses_with_ids = with_text_ids(misses)
    keys_with_ids = with_text_ids(keys.select("message"))
    pairs = materialize(find_one_edit_pairs(misses_with_ids, keys_with_ids))
    with_message = lookup_join(
        pairs,
        misses_with_ids.withColumnRenamed("text_id", "left_id"),
        ["left_id"],
        "inner",
    )
    suggested_keys = keys_with_ids.withColumnsRenamed(
        {"text_id": "right_id", "message": "suggested_key"}
    )
    return lookup_join(
        with_message, suggested_keys, ["right_id"], "inner", traffic=pairs
    ).select("message", "suggested_key", "miss_count")


def _normalized_forms() -> Column:
    """Explode `message` into one row per entry in `CAUSES`, with its `level` and normalized `form`."""
    stripped = strip_padding("message")
    lowercased = lower(stripped)
    return posexplode(array(stripped, lowercased, normalize_nfc(lowercased))).alias(
        "level", "form"
    )
