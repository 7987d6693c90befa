"""Quarantine records whose payload is not a valid lookup key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    is_valid_utf8,
    isnotnull,
    isnull,
    octet_length,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from topicsieve.sources.schemas import RECORDS_SCHEMA
from topicsieve.sources.tables import AppendTable
from topicsieve.sources.topics import TopicSink, TopicSource
from topicsieve.streaming.consumer import Consumer
from topicsieve.streaming.writers import foreach_batch

QUARANTINE_SCHEMA = f"{RECORDS_SCHEMA}, reason string"

# Maximum row key size accepted by a wide-column store.
MAX_KEY_BYTES = 32_767


def rejection_reason(payload: Column) -> Column:
    """Return the rejection reason (missing, empty, too_long or malformed), or null if valid."""
    num_bytes = octet_length(payload)
    return (
        when(isnull(payload), "missing")
        .when(num_bytes == 0, "empty")
        .when(num_bytes > MAX_KEY_BYTES, "too_long")
        .when(~is_valid_utf8(payload.cast("string")), "malformed")
    )


def start_quarantine(
    source: TopicSource,
    sink: TopicSink,
    quarantine: AppendTable,
    consumer: Consumer,
    topic_out: str,
) -> StreamingQuery:
    """Publish valid records and append invalid ones to a `QUARANTINE_SCHEMA` table, both as is."""
    reason = rejection_reason(col("payload"))

    def route_batch(records: DataFrame, batch_id: str) -> None:
        quarantine.append(
            records.withColumn("reason", reason).filter(isnotnull("reason")), batch_id
        )
        sink.publish(records.filter(isnull(reason)), topic_out, batch_id)

    return consumer.launch(foreach_batch(consumer.records(source), route_batch))
