"""Tests for existence lookups: exact matching and one verdict per message."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import concat, lit, md5

from tests.compare import assert_same, bag
from tests.support import (
    NOON,
    make_cells_df,
    make_df,
    make_keys_df,
    physical_plan,
    settings,
    shuffled_columns,
)
from topicsieve import KeyedStore, WideColumnStore
from topicsieve.functions.verdicts import verdict_counts
from topicsieve.operators import lookup, screen
from topicsieve.operators.records import decode_messages, trace_messages
from topicsieve.plans.dataset import Dataset
from topicsieve.sources import schemas
from topicsieve.sources.stores import ROW_COLUMNS
from topicsieve.streaming.writers import append_to_table
from topicsieve.upkeep.cell_table import CellTable, visible_cells
from topicsieve.workspace import materialize

EXPECTED = [
    ("key", "MATCH"),
    ("key", "MATCH"),
    ("", "MATCH"),
    ("Key", "MISMATCH"),
    ("key ", "MISMATCH"),
    (None, "MISMATCH"),
]


def keyed(spark, *keys):
    return KeyedStore(lambda: make_keys_df(spark, *keys))


def wide(spark, *keys):
    return WideColumnStore(lambda: make_cells_df(spark, *keys))


@pytest.fixture
def messages(spark):
    return make_keys_df(spark, *(message for message, _ in EXPECTED))


@pytest.fixture(scope="module")
def many_keys(spark):
    return materialize(
        spark.range(50_000).select(concat(lit("k"), "id").alias("message"))
    )


@pytest.mark.parametrize("store", [keyed, wide])
def test_matching_is_exact_and_duplicate_keys_add_no_rows(
    spark, messages, store, either_size
):
    assert bag(store(spark, "key", "key", "", "other").judge(messages)) == Counter(
        EXPECTED
    )


@pytest.mark.parametrize("store", [keyed, wide])
def test_empty_table_matches_nothing(spark, messages, store, either_size):
    assert bag(store(spark).judge(messages), "verdict") == {
        ("MISMATCH",): len(EXPECTED)
    }


def test_null_key_matches_nothing(spark, messages):
    assert bag(keyed(spark, None, "key", "").judge(messages)) == Counter(EXPECTED)


def test_key_column_name_is_configurable(spark, messages):
    lookup_df = make_df(
        spark, "code string, message string", [("key", "Key"), ("", "key ")]
    )
    assert bag(KeyedStore(lambda: lookup_df, key="code").judge(messages)) == Counter(
        EXPECTED
    )


def test_row_lookup_uses_decoded_message_not_raw_payload(spark):
    # 0xFF deliberately makes this payload invalid UTF-8.
    raw = b"a\xffb"
    sanitized = "a\N{REPLACEMENT CHARACTER}b".encode()
    messages_df = decode_messages(make_df(spark, "payload binary", [(raw,)]))
    for row_key, should_match in ((raw, False), (sanitized, True)):
        cells_df = make_df(
            spark, schemas.CELLS_SCHEMA, [(row_key, "any", "", NOON, b"")]
        )
        assert (
            lookup.lookup_by_row_key(messages_df, cells_df).first().found
            == should_match
        )
        assert (
            lookup.lookup_in_both(messages_df, make_keys_df(spark), cells_df)
            .first()
            .in_cells
            == should_match
        )


def test_exported_row_with_only_null_values_does_not_match(spark):
    rows = [(b"blank", None, None, b"", None), (b"void", None, None, None, None)]
    store = WideColumnStore(
        lambda: make_df(spark, schemas.WIDE_ROWS_SCHEMA, rows), ROW_COLUMNS
    )
    verdicts_df = store.judge(make_keys_df(spark, "blank", "void"))
    assert bag(verdicts_df) == Counter([("blank", "MATCH"), ("void", "MISMATCH")])


def test_small_table_is_broadcast_without_shuffling_messages(spark, many_keys):
    plan = physical_plan(
        lookup.lookup_by_key(many_keys, make_keys_df(spark, "k1", "k2"))
    )
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_streaming_verdicts_match_batch(spark, run, awkward_dir, either_size):
    def apply_lookups(records_df):
        by_key_df = lookup.lookup_by_key(
            decode_messages(records_df), dataset.table("lookup_keys")
        )
        return lookup.lookup_by_row_key(
            lookup.label_verdict(by_key_df), dataset.table("lookup_cells")
        )

    dataset = Dataset(spark, awkward_dir)
    batch_df = apply_lookups(dataset.topics.read())
    table = run.append_table("verdicts", batch_df.schema.toDDL())
    stream_df = trace_messages(apply_lookups(dataset.topics.stream()), "verdicts")
    query = run.consumer("job").launch(append_to_table(stream_df, table))
    query.awaitTermination()

    assert_same(bag(table.read()), bag(batch_df))
    assert (
        query.lastProgress.observedMetrics["verdicts"]
        == batch_df.agg(*verdict_counts()).first()
    )


def test_small_key_set_is_pushed_down_to_large_table_scan(
    spark, many_keys, large_tables
):
    result_df = lookup.lookup_by_key(make_keys_df(spark, "k7", "k7 ", None), many_keys)

    assert "In(message, [k7,k7 ])" in physical_plan(result_df)
    assert bag(result_df) == Counter([("k7", True), ("k7 ", False), (None, False)])


def test_pushdown_includes_long_keys(spark, many_keys, large_tables):
    long_key = "x" * 120_000
    lookup_df = many_keys.union(make_keys_df(spark, long_key))
    result_df = lookup.lookup_by_key(make_keys_df(spark, long_key, "k7"), lookup_df)

    assert "In(message, [k7,xxx" in physical_plan(result_df)
    assert bag(result_df, "found") == {(True,): 2}


def test_keys_over_byte_limit_are_not_collected(
    spark, many_keys, large_tables, monkeypatch
):
    monkeypatch.setattr(lookup, "POINT_LOOKUP_BYTES", 1_000)
    result_df = lookup.lookup_by_key(make_keys_df(spark, "x" * 1_001, "k7"), many_keys)

    assert "In(message" not in physical_plan(result_df)
    assert bag(result_df, "found") == {(True,): 1, (False,): 1}


def test_large_low_cardinality_batch_uses_pushdown_without_shuffle(
    spark, many_keys, large_tables
):
    batch_df = spark.range(100_000).selectExpr(
        "concat('k', 49975 + id % 50) AS message"
    )
    result_df = lookup.lookup_by_key(batch_df, many_keys)

    assert "In(message, [k49975," in physical_plan(result_df)
    assert "SortMergeJoin" not in physical_plan(result_df)
    assert bag(result_df, "found") == {(True,): 50_000, (False,): 50_000}


def test_non_file_store_is_queried_in_bounded_key_batches(spark, large_tables):
    lookup_df = spark.range(500_000).selectExpr("string(id) AS message")
    filtered_df = lookup.narrow_to(
        lookup_df, lookup_df.filter("id % 200 = 0"), "message"
    )

    assert physical_plan(filtered_df).count("INSET") == 3
    assert filtered_df.count() == 2_500


def test_only_requested_rows_are_merged(spark, run, large_tables):
    table = CellTable(spark, run.path("lookup"))
    merge_inputs = []
    table.load(make_cells_df(spark, "kept", "deleted", "not asked for"))
    tombstone = (b"deleted", None, None, NOON, None, True, NOON)
    table.apply(make_df(spark, schemas.CELL_CHANGES_SCHEMA, [tombstone]))
    store = replace(
        table.store(), resolve=lambda df: merge_inputs.append(df) or visible_cells(df)
    )

    verdicts_df = store.judge(make_keys_df(spark, "kept", "deleted"))
    assert bag(verdicts_df) == Counter([("kept", "MATCH"), ("deleted", "MISMATCH")])
    assert physical_plan(*merge_inputs).count("PushedFilters: [In(row_key") == 2


def test_medium_batch_prefilters_large_table_before_shuffle(spark, many_keys):
    batch_df = materialize(
        make_keys_df(spark, *(f"k{i}" for i in range(48_000, 52_000))).coalesce(1)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        result_df = lookup.lookup_by_key(batch_df, many_keys)
        assert "LeftSemi, BuildRight" in physical_plan(result_df)
        assert bag(result_df, "found") == {(True,): 2_000, (False,): 2_000}


def test_table_is_prefiltered_when_keys_exceed_pushdown_limit(
    spark, many_keys, large_tables
):
    batch_df = spark.range(48_000, 50_500).selectExpr("concat('k', id) AS message")
    lookup_df = materialize(many_keys.withColumn("note", md5("message")))
    filtered_df = lookup.narrow_to(lookup_df, batch_df, "message")

    assert 2_000 <= filtered_df.count() < 5_000
    assert not any("message" in columns for columns in shuffled_columns(filtered_df))
    assert bag(lookup.lookup_by_key(batch_df, lookup_df), "found") == {
        (True,): 2_000,
        (False,): 500,
    }


@pytest.mark.parametrize("store", [keyed, wide])
def test_saturated_prefilter_does_not_change_verdicts(
    spark, messages, store, large_tables, monkeypatch
):
    monkeypatch.setattr(lookup, "POINT_LOOKUP_KEYS", 0)
    monkeypatch.setattr(lookup, "SCREEN_BYTES", 0)
    monkeypatch.setattr(screen, "MAX_WORDS", 1)
    unknown = [f"unknown {i}" for i in range(200)]
    verdicts_df = store(spark, "key", "", "other").judge(
        messages.union(make_keys_df(spark, *unknown))
    )

    assert "LeftSemi" in physical_plan(verdicts_df)
    assert bag(verdicts_df) == Counter(
        [*EXPECTED, *((message, "MISMATCH") for message in unknown)]
    )


def test_prefilter_matches_keys_of_different_integer_types(spark):
    keys_df = spark.range(100).selectExpr("int(id) AS id")
    assert (
        screen.screen(spark.range(1_000), keys_df, "id", 100).filter("id < 100").count()
        == 100
    )


def test_mutable_table_is_prefiltered_once_before_merge(spark, run, large_tables):
    table = CellTable(spark, run.path("lookup"))
    merge_inputs = []
    cells_df = make_cells_df(spark, *(f"k{i}" for i in range(30_000)))
    table.load(cells_df.withColumn("cell_value", md5("row_key")))
    table.apply(
        make_df(
            spark,
            schemas.CELL_CHANGES_SCHEMA,
            [(b"k0", None, None, NOON, None, True, NOON)],
        )
    )
    store = replace(
        table.store(), resolve=lambda df: merge_inputs.append(df) or visible_cells(df)
    )

    verdicts_df = store.judge(make_keys_df(spark, *(f"k{i}" for i in range(2_000))))
    assert bag(verdicts_df, "verdict") == {("MATCH",): 1_999, ("MISMATCH",): 1}
    assert "LeftSemi" not in physical_plan(verdicts_df)
    plan = physical_plan(*merge_inputs)
    assert plan.index("hashpartitioning(row_key") < plan.index("LeftSemi")


def test_row_lookup_does_not_shuffle_both_message_and_row_key(
    spark, many_keys, large_tables
):
    result_df = lookup.lookup_by_row_key(many_keys, make_cells_df(spark, "k7"))

    assert not any(
        {"message", "row_key"} <= set(columns)
        for columns in shuffled_columns(result_df)
    )
    assert bag(result_df, "found") == {(True,): 1, (False,): 49_999}
