"""Tests for URL rule matching and filter cascade exactness. All URLs are synthetic."""

import pyarrow as pa
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, physical_plan
from topicsieve.llm.cascade import build_cascade
from topicsieve.llm.url_filter import filter_urls

RULES = [
    ("net", "/", "block"),
    ("net", "/", "block"),
    ("Example.net", "/en/", "allow"),
    ("tie.test", "/", "allow"),
    ("tie.test", "/", "block"),
    ("all.test", None, "block"),
    (None, "/", "block"),
    ("com", "/", "unsure"),
    ("co", "m/", "block"),
]

LONG_HOST = "a." * 50_000 + "net"
VERDICTS = {
    "http://a.net/": ("a.net", "/", "net/", "block"),
    "http://a.net": ("a.net", "", None, "allow"),
    "http://a.net?q=/x": ("a.net", "", None, "allow"),
    "HTTP://WWW.Example.NET/en/X?a#b": (
        "www.example.net",
        "/en/X",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://example.net/en": ("example.net", "/en", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://planet/": ("planet", "/", None, "allow"),
    "http://a.net:80/": ("a.net:80", "/", None, "allow"),
    "x://Ä.com/b://c.net/\n": ("Ä.com", "/b://c.net/\n", None, "allow"),
    "http://tie.test/": ("tie.test", "/", "tie.test/", "block"),
    "http://all.test#top": ("all.test", "", "all.test", "block"),
    f"http://{LONG_HOST}/": (LONG_HOST, "/", "net/", "block"),
    "a.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def run_url_filter(spark, urls, rules=RULES, **options):
    pages_df = with_conflicting_columns(
        make_df(spark, "url string", [(url,) for url in urls])
    )
    rules = make_df(spark, "host string, path string, verdict string", rules)
    return filter_urls(pages_df, rules, **options).select(
        "url", "host", "path", "rule", "verdict"
    )


@pytest.mark.parametrize("max_bytes", [10_000, 0], ids=["cascade", "join"])
def test_longest_matching_rule_takes_precedence(spark, max_bytes):
    result = run_url_filter(spark, list(VERDICTS) * 2, max_bytes=max_bytes)
    rows = result.collect()
    assert len(rows) == 2 * len(VERDICTS)
    assert {row.url: row[1:] for row in rows} == VERDICTS
    assert ("Join" in physical_plan(result)) == (max_bytes == 0)


def test_cascade_is_exact_on_universe_despite_filter_false_positives(spark):
    universe_df = spark.range(20_000).selectExpr("string(id) AS key")
    cascade = build_cascade(
        universe_df.filter("key % 10 = 0"), universe_df, bits_per_key=5
    )
    assert len(cascade.filters) > 3
    is_member = cascade.holds(pa.array(map(str, range(20_000))))
    assert is_member.tolist() == [i % 10 == 0 for i in range(20_000)]


def test_handles_empty_pages_and_empty_rules(spark):
    assert run_url_filter(spark, []).collect() == []
    assert run_url_filter(spark, ["http://a.net/"], [], default="block").first()[
        3:
    ] == (None, "block")
