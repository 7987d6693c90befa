"""Relay records while deduplicating producer retries caused by lost acknowledgements."""

from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from topicsieve.functions.times import HOUR, period_index
from topicsieve.operators.lookup import narrow_to
from topicsieve.sources.defaults import TOPIC_OUT
from topicsieve.sources.schemas import RECORD_COLUMNS, RECORDS_SCHEMA
from topicsieve.sources.tables import CompactedTable, SnapshotTable, empty_dataframe
from topicsieve.sources.topics import TopicSink, TopicSource
from topicsieve.streaming.consumer import Consumer
from topicsieve.streaming.writers import foreach_batch
from topicsieve.workspace import materialize, scratch

SEEN_SENDS_SCHEMA = "send_id binary, sent_hour bigint"

# Records that match on these columns are duplicates of one send, unless `created_at` is null.
# The aggregation sorts by them, which is fastest with the highest-cardinality column first.
_DEDUP_COLUMNS = ["created_at", "payload", "record_key", "topic"]


def deduplicate_retries(records: DataFrame) -> DataFrame:
    """Return the first record of each send. Records with a null `created_at` count as distinct.

    Uses an aggregate rather than a window so that partial aggregation reduces even a heavily
    retried send to one row per task before the shuffle.
    """
    first_record = F.min(struct("appended_at", "partition_id", "record_offset"))
    sends = records.groupBy(*_DEDUP_COLUMNS, _fallback_dedup_key()).agg(
        first_record.alias("first")
    )
    return sends.select(*_DEDUP_COLUMNS, "first.*").select(*RECORD_COLUMNS)


class RetryFilter:
    """Publishes the first record of each send unchanged. Batches must arrive in append order.

    Duplicates can arrive arbitrarily late, so state cannot be evicted with a watermark. `seen`
    stores a digest of every send, and each batch reads only the `sent_hour` values it contains.

    The next batch may contain a duplicate with the same `appended_at` that sorts earlier, and a
    published record cannot be retracted. Records with the latest timestamp are therefore buffered
    in `pending` until a later timestamp arrives or `flush` is called.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sink: TopicSink,
        topic_out: str = TOPIC_OUT,
    ):
        self.spark = spark
        self.sink = sink
        self.topic_out = topic_out
        self.seen = CompactedTable(
            spark, join(path, "seen"), SEEN_SENDS_SCHEMA, sort_by="sent_hour"
        )
        self.pending = SnapshotTable(spark, join(path, "pending"), RECORDS_SCHEMA)

    def relay(
        self, records: DataFrame, batch_id: str, is_last_batch: bool = False
    ) -> None:
        """Deduplicate and publish a batch. State is written last, so a failure loses no data."""
        if self.pending.version() is not None:
            records = records.unionByName(self.pending.read())
        sent_hour = period_index("created_at", HOUR).alias("sent_hour")
        seen_sends = narrow_to(self.seen.read(), records.select(sent_hour), "sent_hour")
        deduped = deduplicate_retries(records).select("*", _send_id(), sent_hour)
        is_latest = col("appended_at") == records.agg(F.max("appended_at")).scalar()
        is_pending = isnotnull("created_at") & is_latest & lit(not is_last_batch)
        new_sends = materialize(
            deduped.join(seen_sends, "send_id", "left_anti").withColumn(
                "waits", is_pending
            )
        )

        ready_sends = new_sends.filter(~col("waits"))
        self.sink.publish(ready_sends.select(*RECORD_COLUMNS), self.topic_out, batch_id)
        self.seen.append(ready_sends.filter(isnotnull("created_at")), batch_id)
        self.pending.replace(new_sends.filter("waits"), batch_id)

    def flush(self) -> None:
        """Publish buffered records. Call this after the input is complete and the job has stopped.

        If this fails, retry it before restarting the job.
        """
        if (version := self.pending.version()) is not None:
            with scratch(self.spark):
                self.relay(
                    empty_dataframe(self.spark, RECORDS_SCHEMA),
                    f"{self.pending.path} {version}",
                    True,
                )


def start_retry_filter(
    source: TopicSource, retry_filter: RetryFilter, consumer: Consumer
) -> StreamingQuery:
    """Pass the consumer's records through a `RetryFilter`."""
    return consumer.launch(foreach_batch(consumer.records(source), retry_filter.relay))


def _fallback_dedup_key() -> Column:
    """Return a (partition, offset) key for records without `created_at`, and null otherwise."""
    return when(isnull("created_at"), struct("partition_id", "record_offset")).alias(
        "own"
    )


def _send_id() -> Column:
    """Return a send's SHA-256 digest. The hashed JSON distinguishes null from empty bytes."""
    dedup_key = struct(
        "topic",
        "record_key",
        "payload",
        unix_micros("created_at").alias("created_at"),
        _fallback_dedup_key(),
    )
    return unhex(sha2(to_json(dedup_key, {"ignoreNullFields": "false"}), 256)).alias(
        "send_id"
    )
