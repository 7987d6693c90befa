"""Tests for tracing output back to source messages, and its shuffle and storage overhead."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same, bag
from tests.support import (
    NOON,
    Producer,
    make_df,
    make_keys_df,
    send_hits_and_misses,
    shuffled_columns,
)
from topicsieve import KeyedStore, Trace, start_key_lookup
from topicsieve.plans.dataset import decode_published_columns
from topicsieve.sources import filesystem
from topicsieve.sources.schemas import POSITION_FIELDS

OUTPUT_SCHEMA = "out_key string, out_value string"
SENT = [
    ("a", "text"),
    ("b", None),
    ("c", ""),
    *((f"key {i}", "text") for i in range(5_000)),
]

# Synthetic, deliberately corrupted outputs.
CORRUPTED_OUTPUTS = {
    "lost": SENT[1:],
    "all lost": [],
    "repeated twice": [SENT[0], SENT[0], *SENT],
    "added": [("stray", "text"), (None, None), *SENT],
    "other key": [("stray", "text"), *SENT[1:]],
    "null and empty swapped": [SENT[0], ("b", ""), ("c", None), *SENT[3:]],
}


@pytest.fixture(scope="module")
def relayed(spark, tmp_path_factory):
    trace = Trace(spark, str(tmp_path_factory.mktemp("trace")))
    schema = f"{POSITION_FIELDS}, appended_at timestamp, key string, message string"
    rows = [("input", 0, offset, NOON, *record) for offset, record in enumerate(SENT)]
    trace.record(make_df(spark, schema, rows), "first")
    return trace


def naive_join(trace, published_df):
    return trace.trail.read().join(published_df, col("key") == col("out_key"), "full")


def run_traced_lookup(run, store):
    trace = Trace(run.spark, run.path("trace"))
    consumer = run.consumer("job", "input")
    start_key_lookup(
        run.topics, run.topics, store, consumer, "output", trace
    ).awaitTermination()
    return trace


def test_follow_avoids_shuffle_for_intact_output(spark, relayed):
    published_df = make_df(spark, OUTPUT_SCHEMA, SENT[::-1])
    traced_df = relayed.follow(published_df)

    assert shuffled_columns(traced_df) == []
    assert_same(bag(traced_df), bag(naive_join(relayed, published_df)))


@pytest.mark.parametrize("damage", CORRUPTED_OUTPUTS)
def test_follow_matches_full_outer_join_for_corrupted_output(spark, relayed, damage):
    published_df = make_df(spark, OUTPUT_SCHEMA, CORRUPTED_OUTPUTS[damage])
    assert_same(
        bag(relayed.follow(published_df)), bag(naive_join(relayed, published_df))
    )


def test_traced_keys_are_shuffled_as_binary_and_output_matches_trail(
    run, writes, large_tables
):
    _, store = send_hits_and_misses(run, start_key_lookup)
    trace = run_traced_lookup(run, store)

    [shuffle_schema] = shuffled_columns(writes["output"])
    assert shuffle_schema.get("key") == "binary" and "record_key" not in shuffle_schema
    published_df = run.topics.read("output").select(*decode_published_columns())
    assert_same(bag(published_df), bag(trace.trail.read(), "key", "verdict"))


def test_counting_shuffles_each_message_once(spark, run, writes):
    Producer(run).send("hit", "hit", "miss", "", None)
    trace = run_traced_lookup(run, KeyedStore(lambda: make_keys_df(spark, "hit", "")))

    counts = bag(
        trace.counts.read(), "seen", "matches", "mismatches", "keys", "keys_found"
    )
    assert counts == {(5, 3, 2, 3, 2): 1}
    dtypes = [
        dtype
        for schema in shuffled_columns(writes["counts"])
        for dtype in schema.values()
    ]
    assert dtypes.count("string") == 1


@pytest.mark.parametrize(("chosen", "used"), [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_compression_defaults_to_zstd_unless_configured(spark, tmp_path, chosen, used):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    filesystem.write_once(session.range(10).coalesce(1), str(tmp_path / "table"))

    [file] = tmp_path.glob("table/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == used
