"""Stream writers that pass each micro-batch to a handler with a stable batch ID.

Spark commits a batch's offsets only after its write returns, and otherwise replays the batch, so
no data is lost. A replay reuses the batch ID, which lets folder topics and tables skip duplicate
writes.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from topicsieve.operators.lookup import LookupStore
from topicsieve.operators.skew import is_small
from topicsieve.sources.tables import AppendTable
from topicsieve.sources.topics import TopicSink
from topicsieve.workspace import scratch

BatchHandler = Callable[[DataFrame, str], None]


def foreach_batch(stream: DataFrame, handler: BatchHandler) -> DataStreamWriter:
    """Call `handler(df, batch)` for every micro-batch.

    The batch ID combines the batch number with the query ID stored in the checkpoint. It
    therefore differs between jobs, and also for a job that starts over from batch 0. Data
    materialized by the handler is cleaned up when it returns.
    """

    def process_batch(df: DataFrame, batch_number: int) -> None:
        query_id = df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError(
                "cannot tell the stream's ID; PYSPARK_PIN_THREAD must stay on"
            )
        with scratch(df.sparkSession):
            handler(df, f"{batch_number:010d}-{query_id}")

    return stream.writeStream.foreachBatch(process_batch)


def write_to_topic(records: DataFrame, sink: TopicSink, topic: str) -> DataStreamWriter:
    """Publish a stream of records to one topic."""
    return foreach_batch(records, lambda df, batch: sink.publish(df, topic, batch))


def append_to_table(stream: DataFrame, table: AppendTable) -> DataStreamWriter:
    """Append a stream to a table. A failed batch is replayed but stored only once."""
    return foreach_batch(stream, table.append)


def live_lookup(
    messages: DataFrame, store: LookupStore, handler: BatchHandler
) -> DataStreamWriter:
    """Match each batch against the current lookup table and pass the verdicts to `handler`.

    A stream-static join would list the table's files only once and go stale. If the table cannot
    be read, the batch fails, so an outage is never reported as MISMATCH.
    """

    def look_up_batch(df: DataFrame, batch: str) -> None:
        # Coalesce a small batch to one partition so sorts and aggregations need no shuffle.
        verdicts_df = store.judge(df)
        handler(verdicts_df.coalesce(1) if is_small(df) else verdicts_df, batch)

    return foreach_batch(messages, look_up_batch)
