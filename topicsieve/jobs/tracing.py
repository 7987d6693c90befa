"""Row lookup with an audit trail of its inputs and results."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, lit
from pyspark.sql.streaming import StreamingQuery

from topicsieve.functions.verdicts import verdict_counts
from topicsieve.jobs.lookups import row_verdict_records
from topicsieve.operators.lookup import WideColumnStore
from topicsieve.sources.schemas import POSITION_FIELDS
from topicsieve.sources.tables import AppendTable
from topicsieve.sources.topics import TopicSink, TopicSource
from topicsieve.streaming.consumer import Consumer
from topicsieve.streaming.writers import foreach_batch

AUDIT_TRAIL_SCHEMA = (
    f"{POSITION_FIELDS}, message string, cells_found bigint, verdict string"
)
BATCH_COUNTS_SCHEMA = "batch string, seen bigint, matches bigint, mismatches bigint"

log = logging.getLogger(__name__)


def cell_counts(cells: DataFrame) -> DataFrame:
    """Count the cells per row key as `cells_found`. Multiple versions of a cell count once."""
    return cells.groupBy("row_key").agg(
        count_distinct("col_family", "qualifier").alias("cells_found")
    )


def start_traced_row_lookup(
    source: TopicSource,
    sink: TopicSink,
    store: WideColumnStore,
    consumer: Consumer,
    topic_out: str,
    audit_trail: AppendTable,
    batch_counts: AppendTable,
) -> StreamingQuery:
    """Publish the standard row lookup output and record an audit trail and per-batch counts.

    The tables use `AUDIT_TRAIL_SCHEMA` and `BATCH_COUNTS_SCHEMA`. The store is queried once, to
    build the audit trail. The output and counts are derived from the persisted trail, so all
    three stay consistent even if the lookup table changes before a replay.
    """

    def process_batch(messages: DataFrame, batch_id: str) -> None:
        audit_trail.append(
            store.fetch(messages, cell_counts).fillna(0, ["cells_found"]), batch_id
        )
        audit_rows = audit_trail.read(batch_id)
        sink.publish(
            consumer.sign(row_verdict_records(audit_rows)), topic_out, batch_id
        )
        batch_counts.append(
            audit_rows.agg(*verdict_counts()).withColumn("batch", lit(batch_id)),
            batch_id,
        )
        if log.isEnabledFor(logging.INFO):
            log.info(
                "%s: %s",
                consumer.consumer_id,
                batch_counts.read(batch_id).first().asDict(),
            )

    return consumer.launch(foreach_batch(consumer.messages(source), process_batch))
