"""Migrate consumers from another system, resuming from their committed offsets."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, struct
from pyspark.sql.streaming import StreamingQuery

from topicsieve.jobs.relay import start_relay
from topicsieve.sources.defaults import TOPIC_OUT
from topicsieve.sources.schemas import PARTITION_COLUMNS
from topicsieve.sources.tables import SnapshotTable
from topicsieve.sources.topics import ALL_TOPICS, TopicSink, TopicSource
from topicsieve.streaming.consumer import Consumer
from topicsieve.streaming.start import START_OFFSETS_SCHEMA, FromOffsets, end_offsets
from topicsieve.streaming.together import run_concurrently

IMPORTED_OFFSETS_SCHEMA = (
    f"consumer_id string, {START_OFFSETS_SCHEMA}, from_commit boolean"
)


def get_resume_offsets(
    commits: DataFrame, records: DataFrame, cutover_at: datetime
) -> DataFrame:
    """Return resume offsets per consumer and subscribed partition, as `IMPORTED_OFFSETS_SCHEMA`.

    Uses the latest commit before `cutover_at`, even if an older commit has a higher offset,
    because an operator may have rewound the consumer deliberately. Without such a commit, falls
    back to the partition's end offset at that time.
    """
    latest_offset = F.max(struct("committed_at", "next_offset"))["next_offset"]
    committed = (
        commits.filter(col("committed_at") < cutover_at)
        .groupBy("consumer_id", *PARTITION_COLUMNS)
        .agg(latest_offset.alias("committed"))
    )
    fallback_offsets = _subscriptions(commits).join(
        end_offsets(records, cutover_at), "topic"
    )
    return committed.join(
        fallback_offsets, ["consumer_id", *PARTITION_COLUMNS], "full"
    ).select(
        "consumer_id",
        *PARTITION_COLUMNS,
        coalesce("committed", "next_offset").alias("next_offset"),
        isnotnull("committed").alias("from_commit"),
    )


def migrate_consumers(
    commits: DataFrame,
    source: TopicSource,
    sink: TopicSink,
    imported_offsets: SnapshotTable,
    checkpoint_root: str,
    cutover_at: datetime,
    topic_out: str = TOPIC_OUT,
) -> None:
    """Relay the unread records for every consumer and topic in `commits`.

    Offsets are written to `imported_offsets` once. Each consumer then keeps its own checkpoint
    under `checkpoint_root`, and later calls resume from it.
    """
    if imported_offsets.version() is None:
        imported_offsets.replace(
            get_resume_offsets(commits, source.read(ALL_TOPICS), cutover_at)
        )

    def start_consumer(consumer_id: str, topic: str) -> StreamingQuery:
        matches_subscription = (col("consumer_id") == consumer_id) & (
            col("topic") == topic
        )
        offsets = FromOffsets(imported_offsets.read().filter(matches_subscription))
        consumer = Consumer(consumer_id, checkpoint_root, topic, offsets)
        return start_relay(source, sink, consumer, topic_out)

    jobs = _subscriptions(commits).collect()
    run_concurrently({repr(tuple(job)): partial(start_consumer, *job) for job in jobs})


def _subscriptions(commits: DataFrame) -> DataFrame:
    return commits.select("consumer_id", "topic").distinct()
