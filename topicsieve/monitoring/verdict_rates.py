"""Match and mismatch rates over time."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from pyspark.sql.streaming import StreamingQuery

from topicsieve.functions.times import (
    HOUR,
    hour_start,
    to_micros,
    micros_between,
    period_index,
)
from topicsieve.functions.verdicts import MATCH, verdict_counts
from topicsieve.operators.lookup import LookupStore
from topicsieve.sources.tables import UpsertTable
from topicsieve.sources.topics import TopicSource
from topicsieve.streaming.consumer import Consumer
from topicsieve.streaming.writers import live_lookup

HOURLY_COUNTS_SCHEMA = (
    "topic string, hour_start timestamp, match_count bigint, mismatch_count bigint, "
    "late_count bigint"
)

_COUNT_COLUMNS = ["match_count", "mismatch_count", "late_count"]


def merge_hourly_counts(rows: DataFrame) -> DataFrame:
    """Sum `HOURLY_COUNTS_SCHEMA` rows by topic and hour."""
    return rows.groupBy("topic", "hour_start").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def start_hourly_counts(
    source: TopicSource,
    store: LookupStore,
    counts_table: UpsertTable,
    consumer: Consumer,
    late_threshold: timedelta = timedelta(minutes=10),
) -> StreamingQuery:
    """Count verdicts per topic and event-time hour, in a table merged by `merge_hourly_counts`.

    There is no watermark: a record updates its hour however late it arrives. Records without a
    producer timestamp fall back to their append time.
    """
    event_time = coalesce("created_at", "appended_at")
    is_late = micros_between(event_time, "appended_at") > to_micros(late_threshold)

    def upsert_batch(verdicts: DataFrame, batch_id: str) -> None:
        increments = verdicts.select(
            "topic",
            hour_start(event_time).alias("hour_start"),
            (col("verdict") == MATCH).cast("bigint").alias("match_count"),
            (col("verdict") != MATCH).cast("bigint").alias("mismatch_count"),
            is_late.cast("bigint").alias("late_count"),
        )
        counts_table.upsert(increments, batch_id)

    return consumer.launch(live_lookup(consumer.messages(source), store, upsert_batch))


def with_match_rate(counts: DataFrame) -> DataFrame:
    """Add `match_rate` to `HOURLY_COUNTS_SCHEMA` rows."""
    total_count = col("match_count") + col("mismatch_count")
    return counts.withColumn("match_rate", col("match_count") / total_count)


def detect_mismatch_spikes(
    verdicts: DataFrame,
    threshold: Fraction = Fraction(1, 4),
    baseline_hours: int = 24,
    min_records: int = 10,
) -> DataFrame:
    """Return the hours when a topic's mismatch rate exceeds its baseline by more than `threshold`.

    The baseline is the pooled rate of the preceding `baseline_hours` clock hours. The hour and its
    baseline each need at least `min_records`. Rates are compared by cross-multiplying decimals, to
    avoid precision loss and overflow.
    """
    hourly_counts = verdicts.groupBy(
        "topic", hour_start("appended_at").alias("hour_start")
    ).agg(*verdict_counts())
    baseline_window = (
        Window.partitionBy("topic")
        .orderBy(period_index("hour_start", HOUR))
        .rangeBetween(-baseline_hours, -1)
    )
    with_baseline = hourly_counts.withColumns(
        {
            "seen_before": F.sum("seen").over(baseline_window),
            "mismatches_before": F.sum("mismatches").over(baseline_window),
        }
    )
    total, mismatches, baseline_total, baseline_mismatches = (
        col(name).cast("decimal(16)")
        for name in ("seen", "mismatches", "seen_before", "mismatches_before")
    )
    scaled_increase = mismatches * baseline_total - baseline_mismatches * total
    is_spike = (
        scaled_increase * threshold.denominator
        > total * baseline_total * threshold.numerator
    )
    return with_baseline.filter(
        (total >= min_records) & (baseline_total >= min_records) & is_spike
    ).select(
        "topic",
        "hour_start",
        col("seen").alias("record_count"),
        (col("mismatches") / col("seen")).alias("mismatch_rate"),
        col("seen_before").alias("baseline_count"),
        (col("mismatches_before") / col("seen_before")).alias("baseline_rate"),
    )
