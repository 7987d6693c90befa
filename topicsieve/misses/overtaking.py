"""Detect early misses: messages that missed only because they preceded their key's first insert."""

from datetime import timedelta
from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from topicsieve.functions.times import HOUR, to_micros, micros_between
from topicsieve.operators.lookup import KeyedStore, narrow_to, filter_misses
from topicsieve.operators.skew import is_small, lookup_join
from topicsieve.sources.schemas import POSITION_COLUMNS, POSITION_FIELDS
from topicsieve.sources.tables import CompactedTable, UpsertTable
from topicsieve.sources.topics import TopicSource
from topicsieve.streaming.consumer import Consumer
from topicsieve.streaming.writers import foreach_batch
from topicsieve.workspace import materialize

_MISS_COLUMNS = [*POSITION_COLUMNS, "message", "appended_at"]
_MISS_FIELDS = f"{POSITION_FIELDS}, message string, appended_at timestamp"


class EarlyMissState:
    """Persistent state for detecting misses that occurred at most `max_wait` before their insert.

    Inserts can arrive arbitrarily late, which rules out a stream-stream join: it needs a watermark
    to evict state and cannot retract results. Instead, pending misses are stored in a table, and
    a late-arriving insert with an earlier timestamp corrects previous results.
    """

    def __init__(self, spark: SparkSession, path: str, max_wait: timedelta = HOUR):
        self.max_wait = max_wait
        self.waiting = CompactedTable(
            spark, join(path, "waiting"), _MISS_FIELDS, "appended_at"
        )
        self.first_inserts = UpsertTable(
            spark,
            join(path, "first_inserts"),
            "message string, inserted_at timestamp",
            merge=lambda df: _earliest_insert(df, ["message"]),
        )
        self.resolved = UpsertTable(
            spark,
            join(path, "resolved"),
            f"{_MISS_FIELDS}, inserted_at timestamp",
            merge=lambda df: _earliest_insert(df, _MISS_COLUMNS),
        )

    def add(self, misses: DataFrame, inserts: DataFrame, batch_id: str) -> None:
        """Process a batch: join its misses to all inserts, and its inserts to pending misses."""
        pending_misses = self._waiting_for(inserts)
        self.first_inserts.upsert(inserts, batch_id)
        first_inserts = self.first_inserts.read()

        # A key's first insert time can only decrease, so misses after it need not be stored.
        joined = lookup_join(
            misses, narrow_to(first_inserts, misses, "message"), ["message"]
        )
        candidates = materialize(
            joined.filter(isnull("inserted_at") | (_insert_delay_micros() > 0))
        )
        self.waiting.append(candidates, batch_id)

        new_first_inserts = first_inserts.join(
            inserts.distinct(), first_inserts.columns, "left_semi"
        )
        revisions = lookup_join(pending_misses, new_first_inserts, ["message"], "inner")

        # Also upsert revisions with a zero or negative delay, since they retract earlier results.
        updates = candidates.unionByName(revisions)
        self.resolved.upsert(
            updates.filter(_insert_delay_micros() <= to_micros(self.max_wait)), batch_id
        )

    def read(self) -> DataFrame:
        """Return the misses eligible for a lookup retry, with `inserted_at` and `wait_micros`."""
        early_misses = self.resolved.read().filter(_insert_delay_micros() > 0)
        return early_misses.select(
            *POSITION_COLUMNS,
            "message",
            "inserted_at",
            _insert_delay_micros().alias("wait_micros"),
        )

    def _waiting_for(self, inserts: DataFrame) -> DataFrame:
        """Read pending misses, pruning files too old to match `inserts` unless the table is small."""
        pending_misses = self.waiting.read()
        if is_small(pending_misses):
            return pending_misses
        min_insert_micros = inserts.agg(unix_micros(F.min("inserted_at"))).first()[0]
        cutoff = timestamp_micros(
            lit(min_insert_micros).cast("bigint") - to_micros(self.max_wait)
        )
        return pending_misses.filter(col("appended_at") >= cutoff)


def start_early_miss_detection(
    source: TopicSource,
    changes: DataFrame,
    store: KeyedStore,
    state: EarlyMissState,
    consumer: Consumer,
) -> StreamingQuery:
    """Start a single query that updates `state` from both the topics and the key change stream."""
    inserts = changes.filter(~col("is_delete")).select(
        "message", col("changed_at").alias("inserted_at")
    )
    events = (
        consumer.messages(source)
        .select(*_MISS_COLUMNS)
        .unionByName(inserts, allowMissingColumns=True)
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        messages = batch_df.filter(isnull("inserted_at")).select(*_MISS_COLUMNS)
        new_inserts = batch_df.filter(isnotnull("inserted_at")).select(*inserts.columns)
        state.add(
            materialize(filter_misses(messages, store.keys())), new_inserts, batch_id
        )

    return consumer.launch(foreach_batch(events, process_batch))


def _insert_delay_micros() -> Column:
    return micros_between("appended_at", "inserted_at")


def _earliest_insert(df: DataFrame, key_columns: list[str]) -> DataFrame:
    return df.groupBy(*key_columns).agg(F.min("inserted_at").alias("inserted_at"))
