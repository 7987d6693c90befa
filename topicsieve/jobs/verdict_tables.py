"""Jobs that write verdicts to tables rather than topics."""

from collections.abc import Collection
from datetime import UTC, date, datetime, time
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from topicsieve.functions.times import DAY, utc_date
from topicsieve.operators.lookup import LookupStore
from topicsieve.operators.records import decode_messages
from topicsieve.sources.schemas import POSITION_FIELDS
from topicsieve.sources.tables import AppendTable, DailyTable, UpsertTable
from topicsieve.sources.topics import TopicSource
from topicsieve.streaming.consumer import Consumer
from topicsieve.streaming.writers import foreach_batch, live_lookup

VERDICTS_SCHEMA = f"{POSITION_FIELDS}, message string, verdict string"
DAILY_VERDICTS_SCHEMA = (
    f"{POSITION_FIELDS}, append_date date, message string, verdict string"
)
VERSIONED_VERDICTS_SCHEMA = f"{POSITION_FIELDS}, table_version int, verdict string"
LATEST_VERDICTS_SCHEMA = (
    "message string, verdict string, record_count bigint, last_topic string, "
    "last_partition_id bigint, last_offset bigint, last_appended_at timestamp"
)

# Sort columns that determine a message's latest record, in order of precedence.
_LAST_RECORD_COLUMNS = {
    "appended_at": "last_appended_at",
    "topic": "last_topic",
    "partition_id": "last_partition_id",
    "record_offset": "last_offset",
}


class VersionedStore(Protocol):
    """A lookup table whose version increments with each update."""

    def version(self) -> int | None:
        """Return the number of updates since the table was loaded."""

    def store(self, version: int | None = None) -> LookupStore:
        """Return a snapshot of the table as of `version`."""


def start_verdict_log(
    source: TopicSource,
    store: LookupStore,
    verdict_table: AppendTable,
    consumer: Consumer,
) -> StreamingQuery:
    """Append each record's verdict to a `VERDICTS_SCHEMA` table exactly once, despite failures."""
    return consumer.launch(
        live_lookup(consumer.messages(source), store, verdict_table.append)
    )


def start_versioned_lookup(
    source: TopicSource,
    lookup_table: VersionedStore,
    verdict_table: AppendTable,
    consumer: Consumer,
) -> StreamingQuery:
    """Look up messages in a changing table and record the table version used for each verdict."""

    def process_batch(messages: DataFrame, batch_id: str) -> None:
        version = lookup_table.version()
        verdicts = lookup_table.store(version).judge(messages)
        verdict_table.append(
            verdicts.withColumn("table_version", lit(version)), batch_id
        )

    return consumer.launch(foreach_batch(consumer.messages(source), process_batch))


def backfill_verdicts(
    records: DataFrame,
    store: LookupStore,
    verdict_table: DailyTable,
    dates: Collection[date] | None = None,
) -> None:
    """Backfill a `DAILY_VERDICTS_SCHEMA` table from retained records, optionally only for `dates`.

    If a requested date no longer has any records, its existing verdicts are deleted.
    """
    dated = records.withColumn("append_date", utc_date("appended_at"))
    if dates is not None:
        if not dates:
            return
        first_day, last_day = (
            datetime.combine(day, time(), UTC) for day in (min(dates), max(dates))
        )
        in_range = col("appended_at").between(first_day, last_day + DAY)
        dated = dated.filter(in_range & col("append_date").isin(*dates))
    verdict_table.replace_dates(store.judge(decode_messages(dated)), dates or ())


def merge_latest_verdicts(rows: DataFrame) -> DataFrame:
    """Merge `LATEST_VERDICTS_SCHEMA` rows by message, summing counts and keeping the latest row."""
    merged = rows.groupBy("message").agg(
        F.sum("record_count").alias("record_count"),
        F.max(struct(*_LAST_RECORD_COLUMNS.values(), "verdict")).alias("last"),
    )
    return merged.select("message", "record_count", "last.*")


def start_compaction(
    source: TopicSource,
    store: LookupStore,
    verdict_table: UpsertTable,
    consumer: Consumer,
) -> StreamingQuery:
    """Upsert the latest verdict for each message, like a compacted topic keyed by message.

    `verdict_table` uses `LATEST_VERDICTS_SCHEMA`, with `merge_latest_verdicts` as its merge
    function. Null messages have no key and are dropped.
    """

    def upsert_batch(verdicts: DataFrame, batch_id: str) -> None:
        updates = verdicts.withColumn("record_count", lit(1))
        verdict_table.upsert(updates.withColumnsRenamed(_LAST_RECORD_COLUMNS), batch_id)

    messages = consumer.messages(source).filter(isnotnull("message"))
    return consumer.launch(live_lookup(messages, store, upsert_batch))
