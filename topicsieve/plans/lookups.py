"""Plans that look up messages and publish or store the verdicts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from topicsieve.functions.text import decode_utf8
from topicsieve.jobs import (
    configured,
    lookups,
    ordered,
    registration,
    tracing,
    verdict_tables,
)
from topicsieve.jobs.fixture import write_fixture
from topicsieve.jobs.redelivery import redeliver
from topicsieve.jobs.relay import start_relay
from topicsieve.plans import sql_terms as sql
from topicsieve.plans.dataset import FIRST_START, Dataset, Run, decode_published_columns
from topicsieve.sources.defaults import TOPIC_IN, TOPIC_OUT
from topicsieve.sources.schemas import DELIVERIES_SCHEMA, POSITION_COLUMNS
from topicsieve.sources.tables import DailyTable
from topicsieve.sources.topics import ALL_TOPICS
from topicsieve.streaming.start import Latest

# `out_key` is omitted because it is random.
NEW_KEY_VERDICTS_SQL = f"""
WITH {sql.MESSAGES}
SELECT partition_id, record_offset, key_verdict AS out_value FROM messages m
WHERE topic = 'input' AND {sql.above_end_offset(sql.timestamp_literal(FIRST_START))}"""


def key_lookup_new_messages(
    spark: SparkSession, data_dir: str, *, first_start: datetime = FIRST_START
) -> DataFrame:
    """Look up input topic messages that arrive after `first_start` in the keyed table."""
    dataset = Dataset(spark, data_dir)
    run = Run(spark, "key-lookup")
    consumer = run.consumer("key-lookup", TOPIC_IN, Latest(first_start))
    lookups.start_key_lookup(
        dataset.topics, run.topics, dataset.keyed_store, consumer, TOPIC_OUT
    ).awaitTermination()
    return run.topics.read(TOPIC_OUT).select(
        "partition_id", "record_offset", *decode_published_columns()
    )


NEW_ROW_VERDICTS_SQL = f"""
WITH {sql.MESSAGES}
SELECT partition_id, record_offset, message AS out_key, row_verdict AS out_value FROM messages m
WHERE topic = 'input' AND {sql.above_end_offset(sql.timestamp_literal(FIRST_START))}"""


def row_lookup_new_messages(
    spark: SparkSession, data_dir: str, *, first_start: datetime = FIRST_START
) -> DataFrame:
    """Look up input topic messages that arrive after `first_start` in the wide-column table."""
    dataset = Dataset(spark, data_dir)
    run = Run(spark, "row-lookup")
    consumer = run.consumer("row-lookup", TOPIC_IN, Latest(first_start))
    lookups.start_row_lookup(
        dataset.topics, run.topics, dataset.wide_store, consumer, TOPIC_OUT
    ).awaitTermination()
    return run.topics.read(TOPIC_OUT).select(
        "partition_id", "record_offset", *decode_published_columns()
    )


JOB_TOTALS_SQL = f"""
WITH {sql.MESSAGES},
jobs AS (
    SELECT *, coalesce(job_kind = 'relay' OR job_kind IN ('key_lookup', 'row_lookup')
        AND topic_in IS NOT NULL AND topic_out IS NOT NULL, false) AS accepted
    FROM job_configs),
totals AS (
    SELECT consumer_id, count(*) AS published,
        count(*) FILTER (if(job_kind = 'key_lookup', key_verdict, row_verdict) = 'MATCH') AS matches
    FROM jobs j JOIN messages m ON m.topic = coalesce(j.topic_in, 'input')
    WHERE {sql.above_end_offset("j.started_at")} GROUP BY consumer_id)
SELECT consumer_id, accepted,
    CASE WHEN accepted THEN coalesce(published, 0) END AS published,
    CASE WHEN accepted AND job_kind <> 'relay' THEN coalesce(matches, 0) END AS matches
FROM jobs LEFT JOIN totals USING (consumer_id)"""


def run_configured_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all jobs in the configuration table and report published record counts per job."""
    dataset = Dataset(spark, data_dir)
    run = Run(spark, "configured")
    configs_df = dataset.table("job_configs")
    configured.run_jobs(
        configs_df,
        dataset.topics,
        run.topics,
        dataset.keyed_store,
        dataset.wide_store,
        run.positions,
    )
    return configured.build_job_report(configs_df, run.topics)


# `out_key` is omitted because it is random for all jobs except the row lookup.
REDELIVERED_SQL = f"""
WITH {sql.EXPECTED_MESSAGES}
SELECT consumer_id, topic, partition_id, record_offset, coalesce(topic_out, 'output') AS topic_out,
    CASE job_kind WHEN 'relay' THEN message WHEN 'key_lookup' THEN key_verdict ELSE row_verdict END
        AS out_value
FROM due JOIN job_configs j USING (consumer_id)
    ANTI JOIN (SELECT * FROM delivery_log WHERE acked_at IS NOT NULL)
    USING (consumer_id, topic, partition_id, record_offset)
WHERE job_kind = 'relay' OR job_kind IN ('key_lookup', 'row_lookup')
    AND j.topic_in IS NOT NULL AND j.topic_out IS NOT NULL"""


def redeliver_unfinished_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redeliver records that traced jobs never acknowledged and return the published output."""
    dataset = Dataset(spark, data_dir)
    run = Run(spark, "redeliver")
    input_dfs = map(dataset.table, ["job_configs", "topic_records", "delivery_log"])
    redelivery_log = run.append_table("repairs", DELIVERIES_SCHEMA)
    redeliver(
        *input_dfs, run.topics, dataset.keyed_store, dataset.wide_store, redelivery_log
    )
    return run.topics.read(
        ALL_TOPICS, extra="consumer_id string, out_topic string"
    ).select(
        "consumer_id",
        *POSITION_COLUMNS,
        col("out_topic").alias("topic_out"),
        *decode_published_columns(),
    )


# `relay_key` is omitted because it is random.
ROW_VERDICTS_SQL = f"""
WITH {sql.MESSAGES}
SELECT topic, partition_id, record_offset, message AS out_key, row_verdict AS out_value
FROM messages"""


def relay_then_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay all topics to one intermediate topic, then run the row lookup on it as a second job."""
    dataset = Dataset(spark, data_dir)
    run = Run(spark, "chain")
    start_relay(
        dataset.topics, run.topics, run.consumer("relay"), "middle"
    ).awaitTermination()
    lookup_consumer = run.consumer("row-lookup", "middle")
    lookups.start_row_lookup(
        run.topics,
        run.topics,
        dataset.wide_store,
        lookup_consumer,
        TOPIC_OUT,
        keep_input_key=True,
    ).awaitTermination()
    return run.topics.read(TOPIC_OUT, extra="input_key binary").select(
        *POSITION_COLUMNS,
        decode_utf8("input_key").alias("relay_key"),
        *decode_published_columns(),
    )


ORDERED_VERDICTS_SQL = f"""
WITH {sql.MESSAGES}
SELECT topic, partition_id, record_offset,
    row_number() OVER (PARTITION BY topic, partition_id ORDER BY record_offset) - 1 AS out_offset,
    key_verdict AS out_value
FROM messages"""


def publish_verdicts_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish verdicts to one topic per source topic, preserving partitioning and order."""
    dataset = Dataset(spark, data_dir)
    run = Run(spark, "ordered")
    ordered.start_ordered_key_lookup(
        dataset.topics, run.topics, dataset.keyed_store, run.consumer("ordered")
    ).awaitTermination()
    return run.topics.read(ALL_TOPICS, extra=ordered.SOURCE_POSITION_FIELDS).select(
        *_origin_as_position(),
        col("record_offset").alias("out_offset"),
        decode_utf8("payload").alias("out_value"),
    )


def publish_by_message_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all row verdicts to one topic with 8 partitions, partitioned by message."""
    dataset = Dataset(spark, data_dir)
    run = Run(spark, "by-message")
    ordered.start_partitioned_row_lookup(
        dataset.topics,
        run.topics,
        dataset.wide_store,
        run.consumer("keyed"),
        TOPIC_OUT,
        partitions=8,
    ).awaitTermination()
    return run.topics.read(TOPIC_OUT, extra=ordered.SOURCE_POSITION_FIELDS).select(
        *_origin_as_position(),
        *decode_published_columns(),
        col("partition_id").cast("int").alias("out_partition"),
        col("record_offset").alias("out_offset"),
    )


LOOKUP_TRAIL_SQL = f"""
WITH {sql.MESSAGES},
widths AS (
    SELECT row_key, count(DISTINCT (col_family, qualifier)) AS cells
    FROM lookup_cells GROUP BY row_key)
SELECT topic, partition_id, record_offset, message, coalesce(cells, 0) AS cells_found,
    row_verdict AS verdict
FROM messages LEFT JOIN widths ON row_key = encode(message)"""


def trace_row_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the row lookup on all topics with tracing enabled and return the audit trail."""
    dataset = Dataset(spark, data_dir)
    run = Run(spark, "trace")
    audit_table = run.append_table("trail", tracing.AUDIT_TRAIL_SCHEMA)
    counts_table = run.append_table("counts", tracing.BATCH_COUNTS_SCHEMA)
    tracing.start_traced_row_lookup(
        dataset.topics,
        run.topics,
        dataset.wide_store,
        run.consumer("trace"),
        TOPIC_OUT,
        audit_table,
        counts_table,
    ).awaitTermination()
    return audit_table.read()


ROW_IDS_SQL = f"""
WITH {sql.MESSAGES},
ids AS (
    SELECT row_key, arg_max(cell_value, written_at) AS id FROM lookup_cells
    WHERE col_family = 'lookup' AND qualifier = 'dkkey' GROUP BY row_key)
SELECT topic, partition_id, record_offset, row_verdict AS verdict,
    {sql.decoded("id")} AS row_id_text
FROM messages LEFT JOIN ids ON row_key = encode(message)"""


def enrich_with_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each message's row verdict and the ID stored in the matching row."""
    dataset = Dataset(spark, data_dir)
    run = Run(spark, "enrich")
    lookups.start_enrichment(
        dataset.topics,
        run.topics,
        dataset.wide_store,
        run.consumer("enrich"),
        TOPIC_OUT,
    ).awaitTermination()
    enriched_df = run.topics.read(TOPIC_OUT, extra="verdict string, row_id_text string")
    return enriched_df.select(*POSITION_COLUMNS, "verdict", "row_id_text")


ROUTED_MESSAGES_SQL = f"""
WITH {sql.MESSAGES}
SELECT topic, partition_id, record_offset, message,
    CASE WHEN key_verdict = 'MATCH' THEN 'keys' WHEN row_verdict = 'MATCH' THEN 'cells' END
        AS found_in,
    if(found_in IS NULL, 'unmatched', 'matched') AS out_topic
FROM messages"""


def route_by_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route matched and unmatched messages to separate topics and return the records of both."""
    dataset = Dataset(spark, data_dir)
    run = Run(spark, "route")
    lookups.start_routing(
        dataset.topics,
        run.topics,
        dataset.keyed_store,
        dataset.wide_store,
        run.consumer("route"),
    ).awaitTermination()
    return run.topics.read(
        ALL_TOPICS, extra="found_in string, out_topic string"
    ).select(
        *POSITION_COLUMNS,
        decode_utf8("payload").alias("message"),
        "found_in",
        "out_topic",
    )


REGISTRATIONS_SQL = f"""
WITH {sql.MESSAGES},
marked AS (
    SELECT *, message IS NOT NULL AND key_verdict = 'MISMATCH' AND row_number() OVER (
        PARTITION BY message ORDER BY appended_at, topic, partition_id, record_offset) = 1
        AS registered
    FROM messages)
SELECT topic, partition_id, record_offset,
    {sql.verdict("message IS NOT NULL AND NOT registered")} AS verdict, registered
FROM marked"""


def register_unknown_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up messages from all topics in a copy of the keyed table, inserting any missing keys."""
    dataset = Dataset(spark, data_dir)
    run = Run(spark, "register")
    registry = registration.open_registry(spark, run.path("lookup"))
    registration.seed_registry(registry, dataset.table("lookup_keys"))
    registration.start_registration(
        dataset.topics, run.topics, registry, run.consumer("register"), TOPIC_OUT
    ).awaitTermination()
    return run.topics.read(TOPIC_OUT, extra="registered boolean").select(
        *POSITION_COLUMNS, decode_utf8("payload").alias("verdict"), "registered"
    )


DAILY_VERDICTS_SQL = f"""
WITH {sql.MESSAGES}
SELECT topic, partition_id, record_offset, {sql.utc_date("appended_at")} AS append_date, message,
    key_verdict AS verdict
FROM messages"""


def backfill_key_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill key verdicts for the full history in batch, into a table partitioned by date."""
    dataset = Dataset(spark, data_dir)
    path = Run(spark, "backfill").path("verdicts")
    verdicts_table = DailyTable(
        spark, path, verdict_tables.DAILY_VERDICTS_SCHEMA, "append_date"
    )
    verdict_tables.backfill_verdicts(
        dataset.table("topic_records"), dataset.keyed_store, verdicts_table
    )
    return verdicts_table.read()


LATEST_VERDICTS_SQL = f"""
WITH {sql.MESSAGES}
SELECT message, row_verdict AS verdict, count(*) OVER (PARTITION BY message) AS record_count,
    topic AS last_topic, partition_id AS last_partition_id, record_offset AS last_offset,
    appended_at AS last_appended_at
FROM messages WHERE message IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY message
    ORDER BY appended_at DESC, topic DESC, partition_id DESC, record_offset DESC) = 1"""


def compact_verdict_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest row verdict per message, with its record count and latest position."""
    dataset = Dataset(spark, data_dir)
    run = Run(spark, "compact")
    compacted_table = run.upsert_table(
        "latest",
        verdict_tables.LATEST_VERDICTS_SCHEMA,
        verdict_tables.merge_latest_verdicts,
    )
    verdict_tables.start_compaction(
        dataset.topics, dataset.wide_store, compacted_table, run.consumer("compact")
    ).awaitTermination()
    return compacted_table.read()


FIXTURE_VERDICTS_SQL = f"""
WITH {sql.MESSAGES}
SELECT topic, partition_id, record_offset, message, key_verdict AS verdict FROM messages
QUALIFY row_number() OVER (PARTITION BY topic, key_verdict
    ORDER BY {sql.POSITION_DIGEST}, partition_id, record_offset) <= 50"""


def sample_test_fixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a fixture of 50 hits and 50 misses per topic, and return its expected verdicts."""
    dataset = Dataset(spark, data_dir)
    fixture_dir = Run(spark, "fixture").path("fixture")
    return write_fixture(
        dataset.table("topic_records"), dataset.keyed_store, fixture_dir, size=50
    )


def _origin_as_position() -> list[Column]:
    return [
        col(old).alias(new)
        for old, new in zip(
            ordered.SOURCE_POSITION_COLUMNS, POSITION_COLUMNS, strict=True
        )
    ]
