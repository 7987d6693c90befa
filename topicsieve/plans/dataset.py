"""Access to the input tables of a dataset and the working directory of a run."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import cached_property
from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicsieve.functions.text import decode_utf8
from topicsieve.operators.lookup import KeyedStore, WideColumnStore
from topicsieve.operators.records import decode_messages
from topicsieve.sources import filesystem, schemas
from topicsieve.sources.stores import parquet_table
from topicsieve.sources.tables import AppendTable, SnapshotTable, UpsertTable
from topicsieve.sources.topics import ALL_TOPICS, FolderTopics, RecordTable
from topicsieve.streaming.consumer import Consumer
from topicsieve.streaming.start import Earliest, Start
from topicsieve.workspace import generate_temp_path

# Each table is stored as a Parquet file or directory named `<name>.parquet`.
TABLES = {
    "topic_records": schemas.RECORDS_SCHEMA,
    "lookup_keys": schemas.KEYS_SCHEMA,
    "lookup_cells": schemas.CELLS_SCHEMA,
    "lookup_rows": schemas.WIDE_ROWS_SCHEMA,
    "key_changes": schemas.KEY_CHANGES_SCHEMA,
    "cell_changes": schemas.CELL_CHANGES_SCHEMA,
    "script_lines": schemas.SCRIPT_LINES_SCHEMA,
    "job_configs": schemas.JOB_CONFIGS_SCHEMA,
    "offset_commits": schemas.OFFSET_COMMITS_SCHEMA,
    "delivery_log": schemas.DELIVERIES_SCHEMA,
    "documents": schemas.DOCUMENTS_SCHEMA,
}

# The reporting period, and the initial start time of the relay and lookup jobs within it.
PERIOD_START = datetime(2025, 9, 1, tzinfo=UTC)
PERIOD_END = datetime(2025, 9, 15, tzinfo=UTC)
FIRST_START = datetime(2025, 9, 3, tzinfo=UTC)


class Dataset:
    """Read-only access to the tables in a dataset directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = data_dir
        self.topics = RecordTable(spark, self._path("topic_records"))
        self.keyed_store = KeyedStore(
            parquet_table(spark, data_dir, "lookup_keys.parquet").read
        )
        self.wide_store = WideColumnStore(
            parquet_table(spark, data_dir, "lookup_cells.parquet").read
        )

    def table(self, name: str) -> DataFrame:
        """Read one of `TABLES` as a batch DataFrame."""
        return self.spark.read.schema(TABLES[name]).parquet(self._path(name))

    def stream(self, name: str) -> DataFrame:
        """Read one of `TABLES` as a streaming DataFrame."""
        return filesystem.stream_parquet(self.spark, self._path(name), TABLES[name])

    def messages(self) -> DataFrame:
        """Return the decoded records of all topics."""
        return decode_messages(self.table("topic_records"))

    def _path(self, name: str) -> str:
        return join(self.folder, f"{name}.parquet")


class Run:
    """A new directory in the shared workspace for one run's topics, tables and checkpoints."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = generate_temp_path(spark, name)

    @cached_property
    def topics(self) -> FolderTopics:
        """The topics that the run publishes to."""
        return FolderTopics(self.spark, self.path("topics"))

    @property
    def positions(self) -> str:
        """The checkpoint directory for the run's consumers."""
        return self.path("positions")

    def path(self, name: str) -> str:
        """Return the path of `name` in the run directory."""
        return join(self.folder, name)

    def consumer(
        self,
        consumer_id: str,
        topic: str | None = ALL_TOPICS,
        start: Start = Earliest(),
    ) -> Consumer:
        """Create a consumer that stops once caught up (default: all topics, earliest offsets)."""
        return Consumer(consumer_id, self.positions, topic, start)

    def append_table(self, name: str, schema: str) -> AppendTable:
        """Return an `AppendTable` in the run directory."""
        return AppendTable(self.spark, self.path(name), schema)

    def snapshot_table(self, name: str, schema: str) -> SnapshotTable:
        """Return a `SnapshotTable` in the run directory."""
        return SnapshotTable(self.spark, self.path(name), schema)

    def upsert_table(
        self, name: str, schema: str, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> UpsertTable:
        """Return an `UpsertTable` in the run directory."""
        return UpsertTable(self.spark, self.path(name), schema, merge_fn)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` to a snapshot table in the run directory and read it back."""
        table = self.snapshot_table(name, df.schema.toDDL())
        table.replace(df)
        return table.read()


def decode_published_columns() -> list[Column]:
    """Decode a published record's key and payload into the strings `out_key` and `out_value`."""
    return [
        decode_utf8("record_key").alias("out_key"),
        decode_utf8("payload").alias("out_value"),
    ]


def as_hex(column: str, name: str) -> Column:
    """Encode a binary column as uppercase hex, aliased to `name`."""
    return F.hex(column).alias(name)
