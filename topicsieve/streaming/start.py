"""Start positions for a consumer's first run."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, isnull, lit, when

from topicsieve.operators.skew import (
    BOOKKEEPING_BYTES,
    build_isin_filters,
    broadcast_if_small,
    estimated_bytes,
    is_small,
)
from topicsieve.sources import filesystem
from topicsieve.sources.kafka import KafkaTopics
from topicsieve.sources.schemas import PARTITION_COLUMNS
from topicsieve.sources.topics import (
    FolderTopics,
    RecordTable,
    TopicSource,
    file_path,
    read_topic_stream,
)
from topicsieve.workspace import materialize

START_OFFSETS_SCHEMA = "topic string, partition_id bigint, next_offset bigint"

# Checkpoint subdirectories that record which data the job skips.
_START_OFFSETS_DIR = "start_offsets"
_BACKLOG_FILES_DIR = "backlog_files"


@dataclass(frozen=True)
class Earliest:
    """Read the topic from the earliest available record."""


@dataclass(frozen=True)
class Latest:
    """Start after each partition's current highest offset, or its highest appended before `at`.

    If set, `outline` is a summary from `outline_topics` for `at`, read instead of the records.
    """

    at: datetime | None = None
    outline: DataFrame | None = None


@dataclass(frozen=True)
class FromOffsets:
    """Start at `offsets` (see `START_OFFSETS_SCHEMA`). Unlisted partitions are read in full."""

    offsets: DataFrame


Start = Earliest | Latest | FromOffsets


def end_offsets(records: DataFrame, cutoff: datetime | None = None) -> DataFrame:
    """Return each partition's max offset + 1 as `next_offset`, optionally before `cutoff`."""
    if cutoff is not None:
        records = records.filter(col("appended_at") < cutoff)
    return records.groupBy(*PARTITION_COLUMNS).agg(
        (F.max("record_offset") + 1).alias("next_offset")
    )


def outline_topics(
    source: FolderTopics | RecordTable,
    topics: Collection[str],
    start_times: Collection[datetime],
) -> dict[str, DataFrame]:
    """Summarize the offsets of `topics` once, for all consumers starting at any of `start_times`.

    A topic's summary has one row per `file`, partition and interval between start times, with the
    maximum `record_offset` and `appended_at`. It therefore has the same `end_offsets` as the
    topic at each start time. Folder topics with no files are omitted.
    """
    if isinstance(source, RecordTable):
        records = source.read_several(topics).select(
            "*", file_path(), col("topic").alias("name")
        )
    else:
        # In a folder topic, the `topic` column still holds the original source topic.
        topic_dfs = {
            name: df for name in topics if (df := source.read(name)).inputFiles()
        }
        if not topic_dfs:
            return {}
        topics = list(topic_dfs)
        records = reduce(
            DataFrame.union,
            (
                topic_dfs[name].select("*", file_path(), lit(name).alias("name"))
                for name in topics
            ),
        )
    period_end = coalesce(
        *(when(col("appended_at") < ts, ts) for ts in sorted(start_times))
    )
    summary_df = materialize(
        records.groupBy(
            "name", "file", *PARTITION_COLUMNS, period_end.alias("period_end")
        ).agg(
            F.max("record_offset").alias("record_offset"),
            F.max("appended_at").alias("appended_at"),
        )
    )
    # Coalesce a small summary to one partition so it can be aggregated without a shuffle.
    summary_df = summary_df.coalesce(1) if is_small(summary_df) else summary_df
    return {name: summary_df.filter(col("name") == name) for name in topics}


def start_at_latest(
    source: TopicSource,
    topic: str | None,
    checkpoint: str,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Stream the records appended since `cutoff`, or since the first run with this `checkpoint`."""
    return stream_from(Latest(cutoff), source, topic, checkpoint)


def stream_from(
    start: Start, source: TopicSource, topic: str | None, checkpoint: str
) -> DataFrame:
    """Stream a topic from `start`, which applies only the first time `checkpoint` is used.

    The backlog to skip is recorded in the checkpoint, since recomputing it on restart would lose
    records that arrived in between. Kafka seeks to the start position, and resolves and stores its
    own latest offsets. A file stream cannot seek, but skips files that contain only backlog.
    """
    if isinstance(source, KafkaTopics) and isinstance(start, Latest):
        return _exclude_backlog(source.stream_latest(topic, start.at), checkpoint)
    if not filesystem.children(source.spark, checkpoint):
        _store_backlog(start, source, topic, checkpoint)
    if isinstance(source, KafkaTopics) and isinstance(start, FromOffsets):
        offset_rows = start.offsets.select(*PARTITION_COLUMNS, "next_offset").collect()
        records = source.stream_from(
            topic, {row[:2]: row.next_offset for row in offset_rows}
        )
    else:
        records = read_topic_stream(source, topic)
    return _exclude_backlog(records, checkpoint)


def _store_backlog(
    start: Start, source: TopicSource, topic: str | None, checkpoint: str
) -> None:
    """Record the backlog before `start` as start offsets, a file list or both.

    Records in a folder topic keep their source positions. A lagging job can therefore still
    append low offsets to a shared topic, so only the file list identifies new data.
    """
    match start:
        case Latest(None) if isinstance(source, FolderTopics | RecordTable):
            filesystem.write_once(
                source.files(topic), join(checkpoint, _BACKLOG_FILES_DIR)
            )
        case Latest(cutoff, summary_df):
            records = source.read(topic) if summary_df is None else summary_df
            _store_offsets(
                end_offsets(records, cutoff), source, topic, checkpoint, summary_df
            )
        case FromOffsets(offsets):
            _store_offsets(
                offsets.select(*PARTITION_COLUMNS, "next_offset"),
                source,
                topic,
                checkpoint,
            )


def _store_offsets(
    offsets: DataFrame,
    source: TopicSource,
    topic: str | None,
    checkpoint: str,
    summary_df: DataFrame | None = None,
) -> None:
    """Store the start offsets and list the files entirely below them, reading only positions."""
    filesystem.write_once(offsets, join(checkpoint, _START_OFFSETS_DIR))
    if (
        isinstance(source, KafkaTopics)
        or len((records := source.read(topic)).inputFiles()) < 2
    ):
        return
    if summary_df is None:
        max_offset = F.max("record_offset").alias("record_offset")
        summary_df = (
            records.select("*", file_path())
            .groupBy("file", *PARTITION_COLUMNS)
            .agg(max_offset)
        )
    joined_df = summary_df.join(
        _read_checkpoint_table(source.spark, checkpoint, _START_OFFSETS_DIR),
        PARTITION_COLUMNS,
        "left",
    )
    files_df = joined_df.groupBy("file").agg(
        bool_and(~_is_at_or_after_start()).alias("is_old")
    )
    filesystem.write_once(
        files_df.filter("is_old").select("file"), join(checkpoint, _BACKLOG_FILES_DIR)
    )


def _exclude_backlog(records: DataFrame, checkpoint: str) -> DataFrame:
    spark = records.sparkSession
    columns = records.columns
    checkpoint_entries = filesystem.children(spark, checkpoint)
    if _BACKLOG_FILES_DIR in checkpoint_entries:
        records_with_file = records.select("*", file_path())
        backlog_files = _read_checkpoint_table(spark, checkpoint, _BACKLOG_FILES_DIR)
        if estimated_bytes(backlog_files) <= BOOKKEEPING_BYTES:
            records = records_with_file.filter(
                ~build_isin_filters(col("file"), backlog_files)[0]
            )
        else:
            records = records_with_file.join(backlog_files, "file", "left_anti")
    if _START_OFFSETS_DIR in checkpoint_entries:
        offsets = broadcast_if_small(
            _read_checkpoint_table(spark, checkpoint, _START_OFFSETS_DIR)
        )
        records = records.join(offsets, PARTITION_COLUMNS, "left").filter(
            _is_at_or_after_start()
        )
    return records.select(*columns)


def _read_checkpoint_table(
    spark: SparkSession, checkpoint: str, name: str
) -> DataFrame:
    schema = START_OFFSETS_SCHEMA if name == _START_OFFSETS_DIR else "file string"
    return spark.read.schema(schema).parquet(join(checkpoint, name))


def _is_at_or_after_start() -> Column:
    return isnull("next_offset") | (col("record_offset") >= col("next_offset"))
