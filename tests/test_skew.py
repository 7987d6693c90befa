"""Tests for joins and running aggregates on skewed data, where one key has a third of all rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, when, zeroifnull

from tests.compare import assert_same, bag
from tests.support import (
    largest_task_share,
    physical_plan,
    settings,
    without_broadcasts,
)
from topicsieve.operators import skew
from topicsieve.operators.running import (
    top_n_per_group,
    with_row_number,
    with_running_aggregates,
)
from topicsieve.workspace import materialize

NUM_ROWS = 60_000


@pytest.fixture(autouse=True)
def cluster_plans(spark):
    """Use many shuffle partitions without coalescing so that skew across tasks is measurable."""
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with without_broadcasts(spark), settings(spark, shuffle_conf):
        yield


@pytest.fixture(scope="module", params=["hot", None])
def rows(spark, request):
    """Build a DataFrame in which a third of the rows share the same key and timestamp."""
    is_hot = col("id") % 3 == 0
    return materialize(
        spark.range(NUM_ROWS).select(
            "id",
            when(is_hot, lit(request.param))
            .otherwise(F.hex(col("id") % 997))
            .alias("key"),
            timestamp_micros(when(is_hot, 7).otherwise(F.hash("id"))).alias("at"),
            when(col("id") % 5 > 0, F.hash("id", "id")).alias("value"),
        )
    )


@pytest.fixture(scope="module")
def table(spark):
    key = when(col("id") < 2, "hot").otherwise(F.hex("id"))
    return materialize(
        spark.range(500).select(key.alias("key"), col("id").alias("entry"))
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(rows, table, how):
    salted_df = skew.lookup_join(rows, table, ["key"], how)
    assert "_salt" in physical_plan(salted_df)
    assert_same(bag(salted_df), bag(rows.join(table, "key", how)))


def test_salting_distributes_hot_key_across_tasks(rows, table):
    assert largest_task_share(rows.join(table, "key", "left")) > 0.33
    assert largest_task_share(skew.lookup_join(rows, table, ["key"])) < 0.1


def test_join_is_not_salted_without_hot_keys(rows, table):
    joined_df = skew.lookup_join(
        rows.drop("key"), table.withColumnRenamed("entry", "id"), ["id"]
    )
    assert "_salt" not in physical_plan(joined_df)


def test_rejects_join_types_that_would_duplicate_replicated_keys(table):
    with pytest.raises(ValueError, match="full"):
        skew.lookup_join(table, table, ["key"], "full")


def test_materialized_table_is_broadcast_only_below_size_limit(
    rows, table, monkeypatch
):
    assert "Broadcast" in physical_plan(
        rows.join(skew.broadcast_if_small(table), "key")
    )
    monkeypatch.setattr(skew, "BOOKKEEPING_BYTES", 100)
    assert "Broadcast" not in physical_plan(
        rows.join(skew.broadcast_if_small(table), "key")
    )


def test_running_aggregates_match_plain_window_and_reduce_skew(rows):
    window = Window.partitionBy("key").orderBy("at", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    value = col("value")
    row_struct = struct("at", "id", "value")
    expected_df = rows.select(
        "*",
        zeroifnull(F.sum(value).over(preceding_window)).alias("total"),
        F.max(value).over(preceding_window).alias("peak"),
        F.max(row_struct).over(preceding_window)["id"].alias("previous"),
    )
    result_df = with_running_aggregates(
        rows,
        ["key"],
        ["at", "id"],
        sums={"total": value},
        maxima={"peak": value, "previous": row_struct},
    ).withColumn("previous", col("previous.id"))

    assert_same(bag(result_df), bag(expected_df))
    assert largest_task_share(expected_df) > 0.33
    assert largest_task_share(result_df) < 0.1


def test_large_top_n_matches_plain_window_and_reduces_skew(rows):
    top_n = NUM_ROWS // 4
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("at", "id"))
    expected_df = rows.withColumn("place", row_number).filter(col("place") <= top_n)
    result_df = top_n_per_group(rows, ["key"], ["at", "id"], top_n, "place")

    assert result_df.dtypes == expected_df.dtypes
    assert_same(bag(result_df), bag(expected_df))
    assert largest_task_share(expected_df) > 0.25
    assert largest_task_share(result_df) < 0.15


def test_global_row_numbering_is_distributed_across_tasks(rows):
    numbered_df = with_row_number(
        rows.withColumn("raw", F.hex("id").cast("binary")), [], ["raw"], "no"
    )

    expected = sorted(f"{i:X}".encode() for i in range(NUM_ROWS))
    assert sorted(bag(numbered_df, "no", "raw")) == list(enumerate(expected))
    assert largest_task_share(numbered_df) < 0.15
