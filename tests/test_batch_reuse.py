"""Tests that a large-table lookup reads its batch from the source once despite multiple passes."""

from collections import Counter

import pytest
from pyspark import StorageLevel
from pyspark.errors import StreamingQueryException

from tests.compare import bag
from tests.support import (
    LOOKUPS,
    Producer,
    make_cells_df,
    parametrize_functions,
    make_keys_df,
    physical_plan,
    read_values,
)
from topicsieve import KeyedStore, WideColumnStore, start_key_lookup
from topicsieve.operators import lookup
from topicsieve.streaming.writers import live_lookup
from topicsieve.workspace import persist_on_disk, scratch

# The last payload is synthetic and deliberately corrupt: 0xFF is invalid UTF-8.
MESSAGES = ["key", "key", None, "", "Key", b"key\xff"]
VERDICTS = ["MATCH", "MATCH", "MISMATCH", "MATCH", "MISMATCH", "MISMATCH"]


@parametrize_functions("start", LOOKUPS)
def test_batch_is_read_from_source_once(spark, run, start, every_join):
    Producer(run).send(*MESSAGES)
    if start is start_key_lookup:
        store = KeyedStore(lambda: make_keys_df(spark, "key", "key", "", None))
    else:
        store = WideColumnStore(lambda: make_cells_df(spark, "key", "key", ""))
    query = start(run.topics, run.topics, store, run.consumer("job", "input"), "output")
    query.awaitTermination()

    assert read_values(run.topics) == VERDICTS
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(
        MESSAGES
    )


def test_failed_batch_is_unpersisted(spark, run, large_tables):
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    persisted_during = set()

    def failing_sink(verdicts_df, batch):
        persisted_during.update(spark.sparkContext._jsc.getPersistentRDDs())
        raise OSError("the sink is gone")

    Producer(run).send("key")
    consumer = run.consumer("job", "input")
    store = KeyedStore(lambda: make_keys_df(spark, "key"))
    with pytest.raises(StreamingQueryException, match="the sink is gone"):
        consumer.launch(
            live_lookup(consumer.messages(run.topics), store, failing_sink)
        ).awaitTermination()

    assert persisted_during - persisted_before
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before


def test_batch_is_not_persisted_for_broadcast_lookup(spark):
    messages_df = spark.range(10**9).selectExpr("string(id) AS message")
    with scratch(spark):
        lookup.lookup_by_key(messages_df, make_keys_df(spark, "7"))
        assert messages_df.storageLevel == StorageLevel.NONE


def test_preserves_storage_level_set_by_caller(spark):
    df = spark.range(3).persist(StorageLevel.MEMORY_ONLY)
    with scratch(spark):
        persist_on_disk(df)
    assert df.storageLevel == StorageLevel.MEMORY_ONLY
    df.unpersist()


def test_hot_key_detection_does_not_recount_batch(spark, large_tables, monkeypatch):
    monkeypatch.setattr(lookup, "POINT_LOOKUP_KEYS", 0)
    messages_df = make_keys_df(spark, *["hot", None] * 1_000, *map(str, range(1_000)))
    monkeypatch.setattr(
        type(messages_df), "count", lambda df: pytest.fail("counted again")
    )
    result = lookup.lookup_by_key(messages_df, make_keys_df(spark, "hot", "7"))

    assert "_salt" in physical_plan(result)
    assert bag(result, "found") == Counter({(True,): 1_001, (False,): 1_999})


def test_empty_batch_returns_no_verdicts(spark, large_tables):
    with scratch(spark):
        assert lookup.lookup_by_key(
            make_keys_df(spark), make_keys_df(spark, "key")
        ).isEmpty()
