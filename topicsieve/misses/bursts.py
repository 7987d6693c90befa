"""Detect bursts: repeated misses for the same topic and message in quick succession."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from topicsieve.functions.times import to_micros, micros_between, period_index
from topicsieve.operators.lookup import KeyedStore, filter_misses
from topicsieve.sources.tables import UpsertTable
from topicsieve.sources.topics import TopicSource
from topicsieve.streaming.consumer import Consumer
from topicsieve.streaming.writers import foreach_batch

BURSTS_SCHEMA = "topic string, message string, first_at timestamp, last_at timestamp, miss_count bigint"

BURST_GAP = timedelta(minutes=5)
MIN_BURST_MISSES = 3

_BURST_KEY_COLUMNS = ["topic", "message"]


def merge_bursts(rows: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Merge `BURSTS_SCHEMA` rows per topic and message that overlap or are at most `gap` apart.

    Bursts that start in the same time bucket of length `gap` always merge, so they are aggregated
    before the shuffle. The window then processes one row per bucket, even for a hot key.
    """
    aggregations = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("miss_count").alias("miss_count"),
    ]
    bucketed = rows.groupBy(
        *_BURST_KEY_COLUMNS, period_index("first_at", gap).alias("period")
    ).agg(*aggregations)

    window = Window.partitionBy(*_BURST_KEY_COLUMNS).orderBy("period")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed.withColumn(
            "is_new", micros_between(previous_end, "first_at") > to_micros(gap)
        )
        .withColumn("burst_no", count_if("is_new").over(window))
        .groupBy(*_BURST_KEY_COLUMNS, "burst_no")
        .agg(*aggregations)
        .drop("burst_no")
    )


def start_burst_detection(
    source: TopicSource, store: KeyedStore, bursts: UpsertTable, consumer: Consumer
) -> StreamingQuery:
    """Start a query that upserts misses into a `BURSTS_SCHEMA` table merged by `merge_bursts`.

    Bursts are never finalized, so a late record can still extend one or merge two.
    """

    def upsert_batch(messages: DataFrame, batch_id: str) -> None:
        appended_at = col("appended_at")
        misses = filter_misses(messages, store.keys())
        bursts.upsert(
            misses.withColumns(
                {"first_at": appended_at, "last_at": appended_at, "miss_count": lit(1)}
            ),
            batch_id,
        )

    return consumer.launch(foreach_batch(consumer.messages(source), upsert_batch))


def filter_reportable_bursts(
    bursts: DataFrame, min_misses: int = MIN_BURST_MISSES
) -> DataFrame:
    """Return the bursts with at least `min_misses` misses."""
    return bursts.filter(col("miss_count") >= min_misses)
