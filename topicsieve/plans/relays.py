"""Plans that relay records without performing lookups."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from topicsieve.functions.text import decode_utf8
from topicsieve.jobs.archive import read_archive, start_archive
from topicsieve.jobs.ordered import publish_texts
from topicsieve.jobs.quarantine import QUARANTINE_SCHEMA, start_quarantine
from topicsieve.jobs.relay import TASK_ASSIGNMENTS_SCHEMA, start_rebalance, start_relay
from topicsieve.jobs.retries import RetryFilter, start_retry_filter
from topicsieve.jobs.takeover import IMPORTED_OFFSETS_SCHEMA, migrate_consumers
from topicsieve.operators.records import decode_messages
from topicsieve.operators.skew import broadcast_if_small
from topicsieve.plans import sql_terms as sql
from topicsieve.plans.dataset import (
    FIRST_START,
    Dataset,
    Run,
    as_hex,
    decode_published_columns,
)
from topicsieve.sources.defaults import TOPIC_IN, TOPIC_OUT
from topicsieve.sources.schemas import PARTITION_COLUMNS, POSITION_COLUMNS
from topicsieve.streaming.start import Latest

TAKEOVER = datetime(2025, 9, 12, tzinfo=UTC)

# `out_key` is excluded because it is random.
RELAYED_MESSAGES_SQL = f"""
WITH {sql.MESSAGES}
SELECT partition_id, record_offset, message AS out_value FROM messages m
WHERE topic = 'input' AND {sql.above_end_offset(sql.timestamp_literal(FIRST_START))}"""


def relay_new_messages(
    spark: SparkSession, data_dir: str, *, first_start: datetime = FIRST_START
) -> DataFrame:
    """Relay input topic messages that arrive after `first_start`, assigning each a random key."""
    run = Run(spark, "relay")
    consumer = run.consumer("relay", TOPIC_IN, Latest(first_start))
    start_relay(
        Dataset(spark, data_dir).topics, run.topics, consumer
    ).awaitTermination()
    return run.topics.read(TOPIC_OUT).select(
        "partition_id", "record_offset", *decode_published_columns()
    )


STABLY_KEYED_MESSAGES_SQL = f"""
WITH {sql.MESSAGES}
SELECT topic, partition_id, record_offset,
    {sql.POSITION_DIGEST}::UUID::VARCHAR AS out_key, message AS out_value
FROM messages"""


def relay_with_stable_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay all topics with deterministic keys so consumers can deduplicate after a replay."""
    source = Dataset(spark, data_dir).topics
    run = Run(spark, "stable-relay")
    start_relay(
        source, run.topics, run.consumer("relay"), stable_keys=True
    ).awaitTermination()
    return run.topics.read(TOPIC_OUT).select(
        *POSITION_COLUMNS, *decode_published_columns()
    )


def rebalance_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance all messages across 16 writer tasks and return the task assignments."""
    source = Dataset(spark, data_dir).topics
    run = Run(spark, "rebalance")
    assignments_table = run.append_table("shares", TASK_ASSIGNMENTS_SCHEMA)
    start_rebalance(
        source, assignments_table, run.consumer("rebalance"), tasks=16
    ).awaitTermination()
    return assignments_table.read()


def publish_text_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each document as a keyless record to an input topic with 8 partitions."""
    documents = Dataset(spark, data_dir).table("documents")
    run = Run(spark, "produce")
    publish_texts(documents, run.topics, "doc_id", "text", partitions=8)
    return run.topics.read(TOPIC_IN, extra="doc_id bigint").select(
        "doc_id",
        "partition_id",
        "record_offset",
        as_hex("record_key", "key_hex"),
        as_hex("payload", "payload_hex"),
    )


TAKEN_OVER_MESSAGES_SQL = f"""
WITH {sql.MESSAGES},
stored AS (
    SELECT * FROM offset_commits WHERE committed_at < {sql.timestamp_literal(TAKEOVER)}
    QUALIFY row_number() OVER (PARTITION BY consumer_id, topic, partition_id
                               ORDER BY committed_at DESC, next_offset DESC) = 1)
SELECT consumer_id, topic, partition_id, record_offset,
    next_offset IS NOT NULL AS from_commit, message
FROM (SELECT *, {sql.above_end_offset(sql.timestamp_literal(TAKEOVER))} AS is_new FROM messages m)
JOIN (SELECT DISTINCT consumer_id, topic FROM offset_commits) USING (topic)
LEFT JOIN stored USING (consumer_id, topic, partition_id)
WHERE coalesce(record_offset >= next_offset, is_new)"""


def resume_from_stored_offsets(
    spark: SparkSession, data_dir: str, *, first_start: datetime = TAKEOVER
) -> DataFrame:
    """Migrate all consumers at `first_start` and return the messages each reads afterwards.

    `from_commit` is true if the partition resumed from a committed offset and false if it
    started at the latest offset.
    """
    dataset = Dataset(spark, data_dir)
    run = Run(spark, "takeover")
    offsets_table = run.snapshot_table("imported", IMPORTED_OFFSETS_SCHEMA)
    commits = dataset.table("offset_commits")
    migrate_consumers(
        commits, dataset.topics, run.topics, offsets_table, run.positions, first_start
    )
    return (
        run.topics.read(TOPIC_OUT, extra="consumer_id string")
        .join(
            broadcast_if_small(offsets_table.read()),
            ["consumer_id", *PARTITION_COLUMNS],
            "left",
        )
        .fillna(False, ["from_commit"])
        .select(
            "consumer_id",
            *POSITION_COLUMNS,
            "from_commit",
            decode_utf8("payload").alias("message"),
        )
    )


ARCHIVED_RECORDS_SQL = f"""
SELECT topic, partition_id, record_offset, {sql.utc_date("appended_at")} AS append_date,
    hex(record_key) AS key_hex, hex(payload) AS payload_hex, created_at, appended_at
FROM topic_records"""


def archive_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all topics, partitioned by topic and date, and return the archived records."""
    source = Dataset(spark, data_dir).topics
    run = Run(spark, "archive")
    start_archive(
        source, run.path("archive"), run.consumer("archive")
    ).awaitTermination()
    return read_archive(spark, run.path("archive")).select(
        *POSITION_COLUMNS,
        "append_date",
        as_hex("record_key", "key_hex"),
        as_hex("payload", "payload_hex"),
        "created_at",
        "appended_at",
    )


UNUSABLE_PAYLOADS_SQL = """
SELECT topic, partition_id, record_offset,
    CASE WHEN payload IS NULL THEN 'missing'
         WHEN octet_length(payload) = 0 THEN 'empty'
         WHEN octet_length(payload) > 32767 THEN 'too_long'
         WHEN try(decode(payload)) IS NULL THEN 'malformed' END AS reason,
    CAST(octet_length(payload) AS BIGINT) AS payload_bytes
FROM topic_records WHERE reason IS NOT NULL"""


def quarantine_unusable_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid records to a clean topic and return the rest with their quarantine reason."""
    source = Dataset(spark, data_dir).topics
    run = Run(spark, "quarantine")
    quarantine_table = run.append_table("quarantine", QUARANTINE_SCHEMA)
    consumer = run.consumer("quarantine")
    start_quarantine(
        source, run.topics, quarantine_table, consumer, "clean"
    ).awaitTermination()
    payload_bytes = octet_length("payload").cast("bigint").alias("payload_bytes")
    return quarantine_table.read().select(*POSITION_COLUMNS, "reason", payload_bytes)


FIRST_SENDS_SQL = f"""
WITH {sql.MESSAGES}
SELECT topic, partition_id, record_offset, created_at, message FROM messages
QUALIFY created_at IS NULL OR row_number() OVER (
    PARTITION BY topic, record_key, payload, created_at
    ORDER BY appended_at, partition_id, record_offset) = 1"""


def drop_producer_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay all topics, dropping duplicates caused by producer retries."""
    source = Dataset(spark, data_dir).topics
    run = Run(spark, "retries")
    retry_filter = RetryFilter(spark, run.path("retries"), run.topics)
    start_retry_filter(source, retry_filter, run.consumer("retries")).awaitTermination()
    retry_filter.flush()
    return decode_messages(run.topics.read(TOPIC_OUT)).select(
        *POSITION_COLUMNS, "created_at", "message"
    )
