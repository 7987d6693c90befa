"""A key lookup that inserts unknown messages into its lookup table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from topicsieve.jobs.lookups import key_verdict_records
from topicsieve.operators.lookup import label_verdict, narrow_to
from topicsieve.sources.schemas import POSITION_COLUMNS, POSITION_FIELDS
from topicsieve.sources.tables import CompactedTable
from topicsieve.sources.topics import TopicSink, TopicSource
from topicsieve.streaming.consumer import Consumer
from topicsieve.streaming.writers import foreach_batch

# A keyed table with the position of the record that inserted each key (null for seed keys).
REGISTRY_SCHEMA = f"message string, {POSITION_FIELDS}"


def open_registry(spark: SparkSession, path: str) -> CompactedTable:
    """Open the registry at `path`. A new one requires `seed_registry`, even with no keys."""
    return CompactedTable(spark, path, REGISTRY_SCHEMA, sort_by="message")


def seed_registry(registry: CompactedTable, keys: DataFrame) -> None:
    """Load the initial keys into a registry. Subsequent calls are no-ops."""
    registry.append(
        keys.withColumns(dict.fromkeys(POSITION_COLUMNS, lit(None))), "initial-keys"
    )


def start_registration(
    source: TopicSource,
    sink: TopicSink,
    registry: CompactedTable,
    consumer: Consumer,
    topic_out: str,
) -> StreamingQuery:
    """Register unknown messages, publishing MISMATCH on first occurrence and MATCH afterwards.

    Batches must arrive in append order. Each batch persists its new keys first and derives its
    verdicts from them, so a replay produces the same output as the first attempt. Folder topics
    also receive a `registered` column that flags the record that inserted its message. The batch
    fails if the registry does not exist.
    """

    def register_batch(messages: DataFrame, batch_id: str) -> None:
        existing_keys = narrow_to(
            registry.read_existing().select("message"), messages, "message"
        )
        first_records = (
            messages.filter(isnotnull("message"))
            .groupBy("message")
            .agg(F.min(struct("appended_at", *POSITION_COLUMNS)).alias("first"))
            .select("message", "first.*")
        )
        registry.append(
            first_records.join(existing_keys, "message", "left_anti"), batch_id
        )

        inserted = registry.read(batch_id).select(
            *POSITION_COLUMNS, lit(True).alias("registered")
        )
        flagged = messages.join(inserted, POSITION_COLUMNS, "left").fillna(
            False, ["registered"]
        )
        is_match = isnotnull("message") & ~col("registered")
        verdicts = label_verdict(flagged.withColumn("found", is_match))
        records = key_verdict_records(verdicts, keep=["registered"])
        sink.publish(consumer.sign(records), topic_out, batch_id)

    return consumer.launch(foreach_batch(consumer.messages(source), register_batch))
