"""Maintain the keyed table from a changelog of inserts and deletes.

A key's latest change determines whether it is present, and deletes win timestamp ties.
Out-of-order and duplicate changes do not affect the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from topicsieve.operators.lookup import KeyedStore
from topicsieve.sources.tables import UpsertTable
from topicsieve.streaming.consumer import Consumer
from topicsieve.streaming.writers import foreach_batch

KEY_STATES_SCHEMA = "message string, is_present boolean, last_changed_at timestamp"
MERGED_KEYS_SCHEMA = "message string, last_changed_at timestamp"


def build_initial_states(keys: DataFrame) -> DataFrame:
    """Mark all keys as present, in `KEY_STATES_SCHEMA`. `last_changed_at` defaults to null."""
    has_timestamps = "last_changed_at" in keys.columns
    changed_at = (
        col("last_changed_at") if has_timestamps else lit(None).cast("timestamp")
    )
    return keys.select(
        "message", lit(True).alias("is_present"), changed_at.alias("last_changed_at")
    )


def convert_changes_to_states(changes: DataFrame) -> DataFrame:
    """Convert each change to the resulting key state, in `KEY_STATES_SCHEMA`."""
    return changes.select(
        "message",
        (~col("is_delete")).alias("is_present"),
        col("changed_at").alias("last_changed_at"),
    )


def merge_key_states(states: DataFrame) -> DataFrame:
    """Merge `KEY_STATES_SCHEMA` rows into the latest state per key."""
    changed_at = F.max("last_changed_at")
    deleted_at = F.max(when(~col("is_present"), col("last_changed_at")))
    return states.groupBy("message").agg(
        coalesce(deleted_at < changed_at, lit(True)).alias("is_present"),
        changed_at.alias("last_changed_at"),
    )


def apply_key_changes(keys: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the keys present after applying all `changes`, in `MERGED_KEYS_SCHEMA`."""
    states = merge_key_states(
        build_initial_states(keys).unionByName(convert_changes_to_states(changes))
    )
    return states.filter("is_present").drop("is_present")


class KeyTable(UpsertTable):
    """A persistent keyed table. Retains tombstones so late inserts cannot restore deleted keys."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, KEY_STATES_SCHEMA, merge_key_states)

    def load(self, keys: DataFrame) -> None:
        """Load the initial keys, which must be distinct. Subsequent calls are no-ops."""
        self.upsert(build_initial_states(keys), "initial-keys", distinct_keys=True)

    def apply(self, changes: DataFrame, batch_id: str | None = None) -> None:
        """Merge inserts and deletes into the table."""
        self.upsert(convert_changes_to_states(changes), batch_id)

    def store(self, version: int | None = None) -> KeyedStore:
        """Return a store of the keys present at `version` (default: latest at each lookup)."""
        return KeyedStore(lambda: self.read_existing(version).filter("is_present"))


def start_key_upserts(
    changes: DataFrame, table: KeyTable, consumer: Consumer
) -> StreamingQuery:
    """Apply a stream of key changes to `table`, which lookups can read after every batch."""
    return consumer.launch(foreach_batch(changes, table.apply))
