"""Plans that run individual job steps in isolation so their output can be inspected."""

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, octet_length, zeroifnull

from topicsieve.jobs.tracing import BATCH_COUNTS_SCHEMA
from topicsieve.jobs.verdict_tables import VERDICTS_SCHEMA
from topicsieve.operators.lookup import (
    WideColumnStore,
    label_verdict,
    lookup_by_key,
    lookup_by_row_key,
)
from topicsieve.operators.records import (
    assign_uuid_key,
    key_by_message,
    rebalance,
    to_topic_records,
    trace_messages,
)
from topicsieve.plans import sql_terms as sql
from topicsieve.plans.dataset import FIRST_START, Dataset, Run, as_hex
from topicsieve.sources.schemas import (
    DELIVERIES_SCHEMA,
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
    POSITION_FIELDS,
)
from topicsieve.sources.stores import (
    ROW_COLUMNS,
    scan_keyed_table,
    scan_wide_column_table,
)
from topicsieve.sources.topics import ALL_TOPICS, read_topic_stream
from topicsieve.streaming.consumer import with_checkpoint
from topicsieve.streaming.start import start_at_latest
from topicsieve.streaming.writers import append_to_table, live_lookup, write_to_topic

SCANNED_RECORDS_SQL = """
SELECT topic, partition_id, record_offset, CAST(octet_length(payload) AS BIGINT) AS payload_bytes,
    created_at, appended_at
FROM topic_records"""


def scanned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all topics and return each record's position, payload size and timestamps."""
    run = Run(spark, "scan")
    payload_bytes = octet_length("payload").cast("bigint").alias("payload_bytes")
    records = read_topic_stream(Dataset(spark, data_dir).topics)
    record_metadata = records.select(
        *POSITION_COLUMNS, payload_bytes, "created_at", "appended_at"
    )
    received_table = run.append_table("received", record_metadata.schema.toDDL())
    run.consumer("scan").launch(
        append_to_table(record_metadata, received_table)
    ).awaitTermination()
    return received_table.read()


RECORDS_AFTER_START_SQL = f"""
SELECT topic, partition_id, record_offset FROM topic_records m
WHERE {sql.above_end_offset(sql.timestamp_literal(FIRST_START))}"""


def records_after_start(
    spark: SparkSession, data_dir: str, *, first_start: datetime = FIRST_START
) -> DataFrame:
    """Stream all topics, skipping the backlog at `first_start`, and return the positions read."""
    run = Run(spark, "start")
    consumer = run.consumer("start")
    received_table = run.append_table("received", POSITION_FIELDS)
    source = Dataset(spark, data_dir).topics
    records = start_at_latest(source, ALL_TOPICS, consumer.checkpoint, first_start)
    consumer.launch(
        append_to_table(records.select(*POSITION_COLUMNS), received_table)
    ).awaitTermination()
    return received_table.read()


MIRRORED_RECORDS_SQL = """
SELECT topic, partition_id, record_offset, hex(record_key) AS key_hex, hex(payload) AS payload_hex
FROM topic_records"""


def mirrored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all records unchanged to a single topic and return its contents."""
    run = Run(spark, "mirror")
    consumer = run.consumer("mirror")
    records = consumer.records(Dataset(spark, data_dir).topics)
    consumer.launch(write_to_topic(records, run.topics, "mirror")).awaitTermination()
    return _with_hex_bytes(run.topics.read("mirror"))


TABLE_KEYS_SQL = "SELECT message FROM lookup_keys"


def table_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyed table as read by the key lookup."""
    return scan_keyed_table(Dataset(spark, data_dir).table("lookup_keys"))


TABLE_CELLS_SQL = """
SELECT hex(row_key) AS row_key_hex, col_family, qualifier, written_at, hex(cell_value) AS value_hex
FROM lookup_cells"""


def table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell version in the wide-column table, as read by the row lookup."""
    return scan_wide_column_table(
        Dataset(spark, data_dir).table("lookup_cells")
    ).select(
        as_hex("row_key", "row_key_hex"),
        "col_family",
        "qualifier",
        "written_at",
        as_hex("cell_value", "value_hex"),
    )


DECODED_MESSAGES_SQL = f"""
WITH {sql.MESSAGES} SELECT topic, partition_id, record_offset, message FROM messages"""


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's payload decoded as text."""
    return Dataset(spark, data_dir).messages().select(*POSITION_COLUMNS, "message")


def uuid_keyed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a random UUID key to each message."""
    return assign_uuid_key(decoded_messages(spark, data_dir))


SELF_KEYED_MESSAGES_SQL = f"""
WITH {sql.MESSAGES}
SELECT topic, partition_id, record_offset, message, message AS key FROM messages"""


def self_keyed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key each message by its own text."""
    return key_by_message(decoded_messages(spark, data_dir))


ENCODED_RECORDS_SQL = f"""
WITH {sql.MESSAGES}
SELECT topic, partition_id, record_offset,
    hex(encode({sql.POSITION_DIGEST}::UUID::VARCHAR)) AS key_hex,
    hex(encode(message)) AS payload_hex
FROM messages"""


def encoded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each message with its deterministic key and return the bytes as hex."""
    keyed_messages = assign_uuid_key(decoded_messages(spark, data_dir), stable=True)
    return _with_hex_bytes(to_topic_records(keyed_messages))


FOUND_BY_KEY_SQL = f"""
WITH {sql.MESSAGES}
SELECT topic, partition_id, record_offset, message, key_verdict = 'MATCH' AS found FROM messages"""


def found_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each message exists in the keyed table."""
    keys = Dataset(spark, data_dir).table("lookup_keys")
    return lookup_by_key(decoded_messages(spark, data_dir), keys)


FOUND_BY_ROW_KEY_SQL = f"""
WITH {sql.MESSAGES}
SELECT topic, partition_id, record_offset, message, row_verdict = 'MATCH' AS found FROM messages"""


def found_by_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each message matches a row key in the wide-column table."""
    cells = Dataset(spark, data_dir).table("lookup_cells")
    return lookup_by_row_key(decoded_messages(spark, data_dir), cells)


LABELLED_VERDICTS_SQL = f"""
WITH {sql.MESSAGES}
SELECT topic, partition_id, record_offset, message, key_verdict AS verdict FROM messages"""


def labelled_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each message with its verdict from the keyed table lookup."""
    return label_verdict(found_by_key(spark, data_dir))


EXPORT_VERDICTS_SQL = f"""
WITH {sql.MESSAGES},
filled AS (SELECT row_key FROM lookup_rows WHERE coalesce(dkkey, origin, quota, note) IS NOT NULL)
SELECT topic, partition_id, record_offset, message,
    {sql.verdict("encode(message) IN (SELECT row_key FROM filled)")} AS verdict
FROM messages"""


def export_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up streamed messages in the column-per-qualifier table, reloading it for each batch."""
    dataset = Dataset(spark, data_dir)
    run = Run(spark, "live")
    store = WideColumnStore(lambda: dataset.table("lookup_rows"), ROW_COLUMNS)
    consumer = run.consumer("live")
    verdicts_table = run.append_table("verdicts", VERDICTS_SCHEMA)
    writer = live_lookup(
        consumer.messages(dataset.topics), store, verdicts_table.append
    )
    consumer.launch(writer).awaitTermination()
    return verdicts_table.read()


READ_POSITIONS_SQL = """
SELECT topic, partition_id, count(*) AS record_count, max(record_offset) + 1 AS next_offset
FROM topic_records GROUP BY ALL"""


def read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a checkpointed consumer twice and return each partition's record count and next offset."""
    source = Dataset(spark, data_dir).topics
    run = Run(spark, "resume")
    received_table = run.append_table("received", POSITION_FIELDS)
    for _ in range(2):
        writer = append_to_table(
            read_topic_stream(source).select(*POSITION_COLUMNS), received_table
        )
        writer = with_checkpoint(writer, run.positions, ALL_TOPICS, "resume")
        writer.trigger(availableNow=True).start().awaitTermination()
    return (
        received_table.read()
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count("*").alias("record_count"),
            (F.max("record_offset") + 1).alias("next_offset"),
        )
    )


STORED_DELIVERIES_SQL = "SELECT * FROM delivery_log"


def stored_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivery log into a table, preserving any duplicate rows in the source."""
    delivery_log = Dataset(spark, data_dir).stream("delivery_log")
    run = Run(spark, "store-log")
    table = run.append_table("deliveries", DELIVERIES_SCHEMA)
    run.consumer("store-log", "delivery_log").launch(
        append_to_table(delivery_log, table)
    ).awaitTermination()
    return table.read()


def task_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and source partitions per task after a batch rebalance across 16 tasks."""
    positions = (
        Dataset(spark, data_dir).table("topic_records").select(*POSITION_COLUMNS)
    )
    return (
        rebalance(positions, tasks=16)
        .groupBy("task_no")
        .agg(
            count("*").alias("record_count"),
            count_distinct("topic", "partition_id").alias("partition_count"),
        )
    )


OBSERVED_COUNTS_SQL = f"""
WITH {sql.MESSAGES}
SELECT count(*) AS seen, count(*) FILTER (key_verdict = 'MATCH') AS matches,
    count(*) FILTER (key_verdict = 'MISMATCH') AS mismatches
FROM messages"""


def observed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the key lookup without publishing and sum the counts stored for each batch."""
    dataset = Dataset(spark, data_dir)
    run = Run(spark, "dry-run")
    consumer = run.consumer("dry-run")
    counts_table = run.append_table("counts", BATCH_COUNTS_SCHEMA)

    def write_batch_counts(verdicts: DataFrame, batch: str) -> None:
        observation = Observation()
        trace_messages(verdicts, observation).write.format("noop").mode("append").save()
        columns = {
            name: lit(value)
            for name, value in {"batch": batch, **observation.get}.items()
        }
        counts_table.append(spark.range(1, numPartitions=1).withColumns(columns), batch)

    writer = live_lookup(
        consumer.messages(dataset.topics), dataset.keyed_store, write_batch_counts
    )
    consumer.launch(writer).awaitTermination()
    counts = counts_table.read().drop("batch")
    return counts.agg(*(zeroifnull(F.sum(name)).alias(name) for name in counts.columns))


def _with_hex_bytes(records: DataFrame) -> DataFrame:
    key_hex = as_hex("record_key", "key_hex")
    payload_hex = as_hex("payload", "payload_hex")
    return records.select(*POSITION_COLUMNS, key_hex, payload_hex)
