"""At-least-once delivery checks, based on the receive and acknowledgement log of traced jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from topicsieve.functions.times import micros_between, utc_date
from topicsieve.operators.running import with_running_aggregates
from topicsieve.operators.skew import broadcast_if_small, materialize_if_large
from topicsieve.sources.defaults import TOPIC_IN
from topicsieve.sources.schemas import PARTITION_COLUMNS, POSITION_COLUMNS
from topicsieve.sources.tables import SnapshotTable, UpsertTable
from topicsieve.streaming.consumer import Consumer
from topicsieve.streaming.writers import foreach_batch
from topicsieve.workspace import materialize

VERIFICATION_REPORT_SCHEMA = (
    "consumer_id string, passed boolean, differing_messages bigint"
)

LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

_DELIVERY_KEY_COLUMNS = ["consumer_id", *POSITION_COLUMNS]


def get_traced_jobs(configs: DataFrame) -> DataFrame:
    """Return the `consumer_id`, input `topic` and `started_at` of jobs that log deliveries."""
    topic = coalesce("topic_in", lit(TOPIC_IN)).alias("topic")
    return configs.filter("traced").select("consumer_id", topic, "started_at")


def get_expected_records(records: DataFrame, configs: DataFrame) -> DataFrame:
    """Return the records each traced job is expected to process, with its `consumer_id`.

    These are the records above their partition's highest offset at the time the job started.
    """
    job_records = records.join(broadcast_if_small(get_traced_jobs(configs)), "topic")
    skipped_offsets = materialize(
        job_records.filter(col("appended_at") < col("started_at"))
        .groupBy("consumer_id", *PARTITION_COLUMNS)
        .agg(F.max("record_offset").alias("last_skipped"))
    )
    return (
        job_records.join(
            broadcast_if_small(skipped_offsets),
            ["consumer_id", *PARTITION_COLUMNS],
            "left",
        )
        .filter(isnull("last_skipped") | (col("record_offset") > col("last_skipped")))
        .select("consumer_id", *records.columns)
    )


def find_delivery_anomalies(
    records: DataFrame, configs: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return the positions a traced job did not process exactly once, each with a `finding`.

    The finding is not_due (delivered but not expected), lost (never delivered), unacked (never
    acknowledged) or repeated (acknowledged more than once). Identical log rows are deduplicated.
    """
    expected = get_expected_records(records, configs).select(
        *_DELIVERY_KEY_COLUMNS, lit(True).alias("is_due")
    )
    attempts = (
        deliveries.join(
            broadcast_if_small(get_traced_jobs(configs)), "consumer_id", "left_semi"
        )
        .distinct()
        .select(*_DELIVERY_KEY_COLUMNS, lit(False).alias("is_due"), "acked_at")
    )
    delivery_counts = (
        expected.unionByName(attempts, allowMissingColumns=True)
        .groupBy(*_DELIVERY_KEY_COLUMNS)
        .agg(
            bool_or("is_due").alias("is_due"),
            count_if(~col("is_due")).alias("attempt_count"),
            count("acked_at").alias("ack_count"),
        )
    )
    finding = (
        when(~col("is_due"), "not_due")
        .when(col("attempt_count") == 0, "lost")
        .when(col("ack_count") == 0, "unacked")
        .when(col("ack_count") > 1, "repeated")
    )
    findings = delivery_counts.select(
        *_DELIVERY_KEY_COLUMNS, finding.alias("finding"), "attempt_count", "ack_count"
    )
    return findings.filter(isnotnull("finding"))


def find_publish_discrepancies(
    messages: DataFrame, configs: DataFrame, published: DataFrame
) -> DataFrame:
    """Return the messages whose published count differs from the expected count, per traced job.

    `published` has a `consumer_id` and a `message` per output record; positions are not needed.
    Null messages are grouped as a single value.
    """
    expected = get_expected_records(messages, configs).withColumn("is_due", lit(True))
    actual = published.withColumn("is_due", lit(False))
    return (
        expected.unionByName(actual, allowMissingColumns=True)
        .groupBy("consumer_id", "message")
        .agg(
            count_if("is_due").alias("expected_count"),
            count_if(~col("is_due")).alias("published_count"),
        )
        .filter(col("expected_count") != col("published_count"))
    )


def verify_published(
    messages: DataFrame,
    configs: DataFrame,
    published: DataFrame,
    report_table: SnapshotTable,
) -> DataFrame:
    """Write a `VERIFICATION_REPORT_SCHEMA` row per traced job and return the discrepancies."""
    discrepancies = materialize(
        find_publish_discrepancies(messages, configs, published)
    )
    failed_jobs = discrepancies.groupBy("consumer_id").agg(
        count("*").alias("differing_messages")
    )
    results = get_traced_jobs(configs).join(failed_jobs, "consumer_id", "left")
    report_table.replace(
        results.withColumn("passed", isnull("differing_messages")).fillna(0)
    )
    return discrepancies


def first_acknowledgements(deliveries: DataFrame) -> DataFrame:
    """Return the first acknowledged attempt per job and position, ignoring failed attempts.

    The aggregation sorts by the grouping key, which is fastest with the offset first.
    """
    first_ack = F.min(struct("acked_at", "received_at")).alias("first")
    first_acks = (
        deliveries.filter(isnotnull("acked_at"))
        .groupBy(*reversed(_DELIVERY_KEY_COLUMNS))
        .agg(first_ack)
    )
    return first_acks.select(
        *_DELIVERY_KEY_COLUMNS, "first.received_at", "first.acked_at"
    )


def start_delivery_deduplication(
    deliveries: DataFrame, table: UpsertTable, consumer: Consumer
) -> StreamingQuery:
    """Upsert a stream of deliveries into a table merged by `first_acknowledgements`."""
    return consumer.launch(foreach_batch(deliveries, table.upsert))


def find_order_violations(deliveries: DataFrame) -> DataFrame:
    """Count offsets acknowledged after a higher one, with the max distance, per job and partition.

    Ties in acknowledgement time are broken by ascending offset, so they are not violations.
    """
    group_columns = ["consumer_id", *PARTITION_COLUMNS]
    acks = with_running_aggregates(
        materialize_if_large(_first_ack_times(deliveries)),
        groups=group_columns,
        order=["acked_at", "record_offset"],
        maxima={"highest_before": col("record_offset")},
    )
    distance = greatest(col("highest_before") - col("record_offset"), lit(0))
    return acks.groupBy(*group_columns).agg(
        count("*").alias("finished_count"),
        count_if(distance > 0).alias("overtaken_count"),
        F.max(distance).alias("max_distance"),
    )


def daily_latency(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute the latency in milliseconds from append to first acknowledgement, per job and day.

    The count and maximum are exact; `LATENCY_QUANTILES` are estimated from mergeable summaries.
    """
    latency_ms = micros_between("appended_at", "acked_at") / 1000
    quantiles = percentile_approx(
        latency_ms, list(LATENCY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        _first_ack_times(deliveries)
        .join(records.select(*POSITION_COLUMNS, "appended_at"), POSITION_COLUMNS)
        .groupBy("consumer_id", utc_date("appended_at").alias("append_date"))
        .agg(
            count("*").alias("record_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(LATENCY_QUANTILES)),
            F.max(latency_ms).alias("max_ms"),
        )
    )


def _first_ack_times(deliveries: DataFrame) -> DataFrame:
    acknowledged = deliveries.filter(isnotnull("acked_at"))
    return acknowledged.groupBy(*_DELIVERY_KEY_COLUMNS).agg(
        F.min("acked_at").alias("acked_at")
    )
