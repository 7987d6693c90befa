"""Plans that report on traffic, verdict rates, consumer offsets and deliveries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from topicsieve.functions.times import HOUR
from topicsieve.monitoring import deliveries, offsets, traffic, verdict_rates
from topicsieve.monitoring.forecast import forecast_traffic
from topicsieve.plans import sql_terms as sql
from topicsieve.plans.dataset import PERIOD_END, PERIOD_START, Dataset, Run
from topicsieve.sources.schemas import DELIVERIES_SCHEMA

HOURLY_VERDICTS_SQL = f"""
WITH {sql.MESSAGES}
SELECT topic, {sql.hour_start("coalesce(created_at, appended_at)")} AS hour_start,
    count(*) FILTER (key_verdict = 'MATCH') AS match_count,
    count(*) FILTER (key_verdict = 'MISMATCH') AS mismatch_count,
    count(*) FILTER (epoch_us(appended_at) - epoch_us(created_at) > 600000000) AS late_count,
    match_count / count(*) AS match_rate
FROM messages GROUP BY topic, hour_start"""


def hourly_verdict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all topics and count matches, mismatches and late records per event-time hour."""
    dataset = Dataset(spark, data_dir)
    run = Run(spark, "hourly")
    counts_table = run.upsert_table(
        "counts", verdict_rates.HOURLY_COUNTS_SCHEMA, verdict_rates.merge_hourly_counts
    )
    verdict_rates.start_hourly_counts(
        dataset.topics, dataset.keyed_store, counts_table, run.consumer("hourly")
    ).awaitTermination()
    return verdict_rates.with_match_rate(counts_table.read())


MISMATCH_JUMPS_SQL = f"""
WITH {sql.MESSAGES},
hours AS (
    SELECT topic, {sql.hour_start("appended_at")} AS hour_start, count(*) AS n,
        count(*) FILTER (key_verdict = 'MISMATCH') AS missed
    FROM messages GROUP BY topic, hour_start)
SELECT h.topic, h.hour_start, h.n AS record_count, h.missed / h.n AS mismatch_rate,
    CAST(sum(b.n) AS BIGINT) AS baseline_count, sum(b.missed) / sum(b.n) AS baseline_rate
FROM hours h JOIN hours b
    ON b.topic = h.topic AND epoch(h.hour_start) - epoch(b.hour_start) BETWEEN 1 AND 86400
GROUP BY h.topic, h.hour_start, h.n, h.missed
HAVING h.n >= 10 AND sum(b.n) >= 10
    AND 4 * (h.missed * sum(b.n) - sum(b.missed) * h.n) > h.n * sum(b.n)"""


def mismatch_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours when a topic's mismatch rate spikes above its trailing 24-hour baseline."""
    dataset = Dataset(spark, data_dir)
    return verdict_rates.detect_mismatch_spikes(
        dataset.keyed_store.judge(dataset.messages())
    )


DELIVERY_FINDINGS_SQL = f"""
WITH {sql.EXPECTED_MESSAGES},
attempts AS (
    SELECT consumer_id, topic, partition_id, record_offset, count(*) AS tries,
        count(acked_at) AS acks
    FROM (SELECT DISTINCT * FROM delivery_log)
    WHERE consumer_id IN (SELECT consumer_id FROM job_configs WHERE traced) GROUP BY ALL)
SELECT consumer_id, topic, partition_id, record_offset,
    CASE WHEN appended_at IS NULL THEN 'not_due' WHEN tries IS NULL THEN 'lost'
         WHEN acks = 0 THEN 'unacked' WHEN acks > 1 THEN 'repeated' END AS finding,
    coalesce(tries, 0) AS attempt_count, coalesce(acks, 0) AS ack_count
FROM due FULL JOIN attempts USING (consumer_id, topic, partition_id, record_offset)
WHERE finding IS NOT NULL"""


def audit_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lost, unacknowledged, duplicate and unexpected deliveries for traced jobs."""
    dataset = Dataset(spark, data_dir)
    return deliveries.find_delivery_anomalies(
        dataset.table("topic_records"),
        dataset.table("job_configs"),
        dataset.table("delivery_log"),
    )


FIRST_ACKNOWLEDGEMENTS_SQL = """
SELECT consumer_id, topic, partition_id, record_offset, received_at, acked_at
FROM delivery_log WHERE acked_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY consumer_id, topic, partition_id, record_offset
    ORDER BY acked_at, received_at) = 1"""


def collapse_replayed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the delivery log stream, keeping the first acknowledgement per job and record."""
    log_stream = Dataset(spark, data_dir).stream("delivery_log")
    run = Run(spark, "collapse")
    deliveries_table = run.upsert_table(
        "deliveries", DELIVERIES_SCHEMA, deliveries.first_acknowledgements
    )
    consumer = run.consumer("collapse", "delivery_log")
    deliveries.start_delivery_deduplication(
        log_stream, deliveries_table, consumer
    ).awaitTermination()
    return deliveries_table.read()


ORDER_VIOLATIONS_SQL = """
WITH finished AS (
    SELECT consumer_id, topic, partition_id, record_offset, epoch_us(min(acked_at)) AS done
    FROM delivery_log WHERE acked_at IS NOT NULL GROUP BY ALL),
distances AS (
    SELECT *, max(record_offset) OVER (PARTITION BY consumer_id, topic, partition_id ORDER BY done
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - record_offset AS distance
    FROM finished)
SELECT consumer_id, topic, partition_id, count(*) AS finished_count,
    count(*) FILTER (distance > 0) AS overtaken_count,
    coalesce(max(distance) FILTER (distance > 0), 0) AS max_distance
FROM distances GROUP BY ALL"""


def delivery_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-order acknowledgements and their maximum distance per job and partition."""
    return deliveries.find_order_violations(
        Dataset(spark, data_dir).table("delivery_log")
    )


def approx_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily median, tail and maximum latency from arrival to acknowledgement per job."""
    dataset = Dataset(spark, data_dir)
    return deliveries.daily_latency(
        dataset.table("topic_records"), dataset.table("delivery_log")
    )


HOURLY_LAG_SQL = f"""
WITH checks AS (
    SELECT unnest(generate_series({sql.timestamp_literal(PERIOD_START + HOUR)}, {sql.timestamp_literal(PERIOD_END)},
        INTERVAL 1 HOUR)) AS checked_at),
stored AS (
    SELECT * FROM offset_commits JOIN checks ON committed_at < checked_at
    QUALIFY row_number() OVER (PARTITION BY consumer_id, topic, partition_id, checked_at
        ORDER BY committed_at DESC, next_offset DESC) = 1),
ends AS (
    SELECT topic, partition_id, checked_at, max(record_offset) + 1 AS end_offset
    FROM topic_records JOIN checks ON appended_at < checked_at GROUP BY ALL)
SELECT consumer_id, topic, partition_id, checked_at, next_offset, committed_at, end_offset,
    end_offset - next_offset AS offset_lag
FROM stored LEFT JOIN ends USING (topic, partition_id, checked_at)"""


def consumer_lag_by_hour(
    spark: SparkSession,
    data_dir: str,
    *,
    period_start: datetime = PERIOD_START,
    period_end: datetime = PERIOD_END,
) -> DataFrame:
    """Compute consumer lag per partition at the end of each hour in the period."""
    dataset = Dataset(spark, data_dir)
    commits_df = dataset.table("offset_commits")
    records_df = dataset.table("topic_records")
    return offsets.hourly_lag(commits_df, records_df, period_start + HOUR, period_end)


REWINDS_SQL = """
WITH commits AS (
    SELECT consumer_id, topic, partition_id, committed_at,
        lag(max(next_offset)) OVER (PARTITION BY consumer_id, topic, partition_id
            ORDER BY committed_at) AS from_offset,
        max(next_offset) AS to_offset
    FROM offset_commits GROUP BY consumer_id, topic, partition_id, committed_at)
SELECT *, (
    SELECT count(*) FROM topic_records r
    WHERE r.topic = c.topic AND r.partition_id = c.partition_id
        AND r.record_offset >= to_offset AND r.record_offset < from_offset) AS replayed_count
FROM commits c WHERE to_offset < from_offset"""


def offset_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rewinds of committed offsets and count the records replayed by each."""
    dataset = Dataset(spark, data_dir)
    return offsets.find_offset_rewinds(
        dataset.table("offset_commits"), dataset.table("topic_records")
    )


MISSING_OFFSETS_SQL = """
SELECT topic, partition_id, lag(record_offset) OVER in_order + 1 AS first_missing,
    record_offset - 1 AS last_missing, last_missing - first_missing + 1 AS missing_count,
    lag(appended_at) OVER in_order AS before_at, appended_at AS after_at
FROM topic_records WINDOW in_order AS (PARTITION BY topic, partition_id ORDER BY record_offset)
QUALIFY missing_count > 0"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing offset ranges within each partition."""
    return offsets.find_offset_gaps(Dataset(spark, data_dir).table("topic_records"))


PARTITION_LOAD_SQL = f"""
WITH minutes AS (
    SELECT topic, partition_id, {sql.utc_date("appended_at")} AS append_date,
        floor(epoch_us(appended_at) / 60000000) AS minute_no,
        count(*) AS n, sum(coalesce(octet_length(payload), 0)) AS bytes
    FROM topic_records GROUP BY ALL)
SELECT topic, partition_id, append_date, CAST(sum(n) AS BIGINT) AS record_count,
    CAST(sum(bytes) AS BIGINT) AS payload_bytes, max(n) AS peak_minute_count,
    sum(n) / avg(sum(n)) OVER (PARTITION BY topic, append_date) AS load_ratio
FROM minutes GROUP BY topic, partition_id, append_date"""


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's daily records, bytes, peak per minute and load vs. topic average."""
    return traffic.daily_partition_load(Dataset(spark, data_dir).table("topic_records"))


def approx_distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct message counts per topic."""
    return traffic.estimate_distinct_messages(Dataset(spark, data_dir).messages())


def approx_hot_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all topics and report heavy hitters: messages making up at least 0.5% of records.

    The threshold is set slightly lower so that sketch error can neither exclude a heavy hitter
    nor include a message with a share below 0.4%.
    """
    source = Dataset(spark, data_dir).topics
    run = Run(spark, "hot")
    sketch_table = run.snapshot_table("sketch", traffic.MESSAGE_SKETCH_SCHEMA)
    traffic.start_hot_message_tracking(
        source, sketch_table, run.consumer("hot")
    ).awaitTermination()
    return traffic.get_hot_messages(sketch_table, share=0.0045)


def forecast_topic_traffic(
    spark: SparkSession,
    data_dir: str,
    *,
    period_start: datetime = PERIOD_START,
    period_end: datetime = PERIOD_END,
) -> DataFrame:
    """Forecast each topic's traffic for the period's last three days from earlier seasonality."""
    records_df = Dataset(spark, data_dir).table("topic_records")
    training_days = (period_end - period_start).days - 3
    return forecast_traffic(records_df, period_start, training_days, forecast_days=3)
