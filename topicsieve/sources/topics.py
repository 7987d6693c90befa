"""Topic source and sink protocols, and two Parquet-backed implementations."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from posixpath import join
from typing import Protocol
from urllib.parse import unquote, unquote_plus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    lit,
    regexp_extract,
    substring_index,
    url_encode,
)

from topicsieve.sources import filesystem, schemas
from topicsieve.sources.tables import empty_dataframe

# Sentinel topic name that selects every topic of a source.
ALL_TOPICS = None

# Encodes each row as a record, without shuffling or reordering.
Encoder = Callable[[DataFrame], DataFrame]


class TopicSource(Protocol):
    """A source of topic records conforming to `schemas.RECORDS_SCHEMA`."""

    spark: SparkSession

    def read(self, topic: str | None) -> DataFrame:
        """Read the topic's current records."""

    def stream(self, topic: str | None) -> DataFrame:
        """Stream the topic from the beginning."""


class TopicSink(Protocol):
    """A sink for batches of records. The `batch` ID is stable across replays."""

    def publish(self, records: DataFrame, topic: str, batch: str) -> None:
        """Send all records to one topic."""

    def publish_in_order(
        self, records: DataFrame, topic: str, batch: str, encode: Encoder | None = None
    ) -> None:
        """Like `publish`, but preserve offset order within each source partition.

        `encode` is applied after sorting, so the data it adds is not shuffled.
        """

    def route(self, records: DataFrame, batch: str) -> None:
        """Send each record to the topic named in its `out_topic` column."""


def read_topic_stream(source: TopicSource, topic: str | None = ALL_TOPICS) -> DataFrame:
    """Read a topic from the beginning as an unbounded stream of records."""
    return source.stream(topic)


@dataclass
class RecordTable:
    """A read-only source backed by a Parquet file, directory or archive with multiple topics.

    `options` are passed to Spark's file stream source, for example `maxBytesPerTrigger`.
    """

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, topic: str | None = ALL_TOPICS) -> DataFrame:
        """Read the topic's current records."""
        df = self.spark.read.schema(schemas.ARCHIVED_RECORDS_SCHEMA).parquet(self.path)
        return _to_records(df, topic)

    def read_several(self, topics: Collection[str]) -> DataFrame:
        """Read the current records of all `topics` in a single scan."""
        df = self.spark.read.schema(schemas.ARCHIVED_RECORDS_SCHEMA).parquet(self.path)
        name_matches = isnull("topic") & col("topic_name").isin(*topics)
        return _to_records(
            df.filter(col("topic").isin(*topics) | name_matches), ALL_TOPICS
        )

    def stream(self, topic: str | None = ALL_TOPICS) -> DataFrame:
        """Stream the topic from the beginning."""
        df = filesystem.stream_parquet(
            self.spark, self.path, schemas.ARCHIVED_RECORDS_SCHEMA, **self.options
        )
        return _to_records(df, topic)

    def files(self, topic: str | None = ALL_TOPICS) -> DataFrame:
        """List each `file` that may currently contain the topic's records, without opening it."""
        return _list_files(self.spark, self.path)


@dataclass
class FolderTopics:
    """A source and sink that stores topics in `<root>/<topic>/<batch>` directories.

    Records are stored with all their columns and keep their source position, so lineage is
    preserved across any number of jobs. Each batch is committed atomically and exactly once.
    `options` are passed to Spark's file stream source.
    """

    spark: SparkSession
    root: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, topic: str | None = ALL_TOPICS, extra: str = "") -> DataFrame:
        """Read the topic's current records. `extra` is the DDL for additional published columns."""
        schema = (
            f"{schemas.RECORDS_SCHEMA}, {extra}" if extra else schemas.RECORDS_SCHEMA
        )
        topic_dir = self._folder(topic)
        if not filesystem.exists(self.spark, topic_dir):
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            topic_dir, recursiveFileLookup=True
        )

    def stream(self, topic: str | None = ALL_TOPICS, extra: str = "") -> DataFrame:
        """Stream the topic from the beginning, creating it if it does not exist."""
        schema = (
            f"{schemas.RECORDS_SCHEMA}, {extra}" if extra else schemas.RECORDS_SCHEMA
        )
        topic_dir = self._folder(topic)
        filesystem.make_folder(self.spark, topic_dir)
        return filesystem.stream_parquet(
            self.spark, topic_dir, schema, recursiveFileLookup="true", **self.options
        )

    def files(self, topic: str | None = ALL_TOPICS) -> DataFrame:
        """List each `file` currently in the topic, without opening it."""
        filesystem.make_folder(self.spark, self._folder(topic))
        return _list_files(self.spark, self._folder(topic))

    def publish(self, records: DataFrame, topic: str, batch: str) -> None:
        """Append records to one topic, unless it already contains this batch."""
        filesystem.write_once(
            records, join(self._folder(topic), filesystem.folder_name(batch))
        )

    def publish_in_order(
        self, records: DataFrame, topic: str, batch: str, encode: Encoder | None = None
    ) -> None:
        """Like `publish`, but ensure that `file_sort_keys` order matches record position order.

        Each file holds a contiguous range, so even a single partition is written in parallel.
        """
        path = join(self._folder(topic), filesystem.folder_name(batch))
        sorted_df = records.orderBy(*schemas.POSITION_COLUMNS)
        encoded_df = encode(sorted_df) if encode else sorted_df
        filesystem.write_once(encoded_df, path, (), filesystem.date_in_order)

    def route(
        self,
        records: DataFrame,
        batch: str,
        subfolders: Sequence[str] = (),
        order: Sequence[str] = (),
    ) -> None:
        """Append each record to the topic in its `out_topic` column, in one pass.

        The batch is staged, partitioned by destination, before any partition is moved to its
        topic. A replay only completes the remaining moves, so no record can reach two topics even
        if its routing has changed. Each topic's output is further partitioned by the `subfolders`
        columns, with files holding consecutive ranges of the `order` columns.
        """
        batch_dir_name = filesystem.folder_name(batch)
        staging_dir = join(self.root, "_outbox", batch_dir_name)
        destination = concat(lit("to-"), url_encode("out_topic"))
        partition_by = ["address", *subfolders]
        routed_df = records.withColumn("address", destination)
        if order:
            sorted_df = routed_df.orderBy(*partition_by, *order)
            filesystem.write_once(
                sorted_df, staging_dir, partition_by, filesystem.date_in_order
            )
        else:
            filesystem.write_once(routed_df, staging_dir, partition_by)
        for partition in filesystem.children(self.spark, staging_dir):
            topic = unquote_plus(unquote(partition.removeprefix("address=to-")))
            filesystem.move(
                self.spark,
                join(staging_dir, partition),
                join(self._folder(topic), batch_dir_name),
            )

    def _folder(self, topic: str | None) -> str:
        return (
            self.root
            if topic is ALL_TOPICS
            else join(self.root, filesystem.folder_name(topic))
        )


def file_path() -> Column:
    """Return a `file` column with the path of each record's source file."""
    return col("_metadata.file_path").alias("file")


def file_row_index() -> Column:
    """Return a `row` column with each record's zero-based index in its source file."""
    return col("_metadata.row_index").alias("row")


def file_sort_keys() -> dict[str, Column]:
    """Return keys that sort each `file` published by one job to a folder topic in write order."""
    return {
        "batch": regexp_extract("file", "(.*)/", 1),
        "task": regexp_extract(substring_index("file", "/", -1), r"\d+", 0).cast("int"),
    }


def with_exact_topic(archive_df: DataFrame) -> DataFrame:
    """Coalesce the topic columns of `schemas.ARCHIVED_RECORDS_SCHEMA` into a non-null `topic`."""
    return archive_df.withColumn("topic", coalesce("topic", "topic_name")).drop(
        "topic_name"
    )


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .load(path, recursiveFileLookup=True)
        .select(file_path())
    )


def _to_records(df: DataFrame, topic: str | None) -> DataFrame:
    if topic is not ALL_TOPICS:
        name_matches = isnull("topic") & (col("topic_name") == topic)
        df = df.filter((col("topic") == topic) | name_matches)
    return with_exact_topic(df).select(*schemas.RECORD_COLUMNS)
