"""Publish to partitioned folder topics with their own contiguous offsets.

A broker assigns offsets as records arrive. Folder topics do not, so these jobs assign them. Only
one job may write under a given root at a time.
"""

from collections.abc import Sequence
from posixpath import join

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    current_timestamp,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from topicsieve.functions.text import encode_utf8
from topicsieve.jobs.lookups import key_verdict_records, row_verdict_records
from topicsieve.operators.lookup import KeyedStore, WideColumnStore
from topicsieve.operators.running import with_row_number
from topicsieve.operators.skew import broadcast_if_small, materialize_if_large
from topicsieve.sources.defaults import TOPIC_IN
from topicsieve.sources.schemas import PARTITION_COLUMNS, POSITION_COLUMNS
from topicsieve.sources.tables import SnapshotTable, generate_batch_id
from topicsieve.sources.topics import FolderTopics, TopicSource
from topicsieve.streaming.consumer import Consumer
from topicsieve.streaming.writers import live_lookup

# These columns preserve a record's original position when it is assigned a new offset.
SOURCE_POSITION_COLUMNS = ["source_topic", "source_partition_id", "source_offset"]
SOURCE_POSITION_FIELDS = (
    "source_topic string, source_partition_id bigint, source_offset bigint"
)

_RESERVATIONS_SCHEMA = (
    "topic string, partition_id bigint, first_offset bigint, next_offset bigint"
)


def append_in_order(
    topics: FolderTopics, records: DataFrame, order_by: Sequence[str], batch_id: str
) -> None:
    """Append records to their `topic` and `partition_id`, sorted ascending by `order_by`.

    Offsets in each partition continue from the previous batch. `records` is evaluated more than
    once, so it should be cheap to compute.
    """
    first_offsets = broadcast_if_small(_reserve_offsets(topics, records, batch_id))
    with_offsets = (
        with_row_number(records, PARTITION_COLUMNS, order_by, "place")
        .join(first_offsets, PARTITION_COLUMNS)
        .select(
            *records.columns,
            (col("first_offset") + col("place")).alias("record_offset"),
            col("topic").alias("out_topic"),
            col("partition_id").alias("partition"),
        )
    )
    topics.route(
        with_offsets, batch_id, subfolders=["partition"], order=["record_offset"]
    )


def publish_texts(
    texts: DataFrame,
    topics: FolderTopics,
    id_column: str,
    text_column: str,
    partitions: int,
    topic: str = TOPIC_IN,
    batch_id: str | None = None,
) -> None:
    """Publish texts as UTF-8 records with null keys, hash-partitioned and ordered by ID."""
    records = texts.select(
        lit(topic).alias("topic"),
        _hash_partition(partitions, col(id_column)).alias("partition_id"),
        lit(None).cast("binary").alias("record_key"),
        encode_utf8(text_column).alias("payload"),
        current_timestamp().alias("created_at"),
        current_timestamp().alias("appended_at"),
        id_column,
    )
    append_in_order(topics, records, [id_column], batch_id or generate_batch_id())


def start_ordered_key_lookup(
    source: TopicSource,
    sink: FolderTopics,
    store: KeyedStore,
    consumer: Consumer,
    suffix: str = "_verdicts",
) -> StreamingQuery:
    """Publish key verdicts to `<topic><suffix>`, preserving the source partition and order.

    Messages are not published, so readers pair the n-th verdict with the n-th message. Each
    partition must arrive in offset order across batches; order within a batch does not matter.
    """

    def publish_batch(verdicts: DataFrame, batch_id: str) -> None:
        records = _with_destination(
            key_verdict_records(verdicts),
            topic=concat("source_topic", lit(suffix)),
            partition=col("source_partition_id"),
        )
        append_in_order(
            sink, materialize_if_large(records), ["source_offset"], batch_id
        )

    return consumer.launch(live_lookup(consumer.messages(source), store, publish_batch))


def start_partitioned_row_lookup(
    source: TopicSource,
    sink: FolderTopics,
    store: WideColumnStore,
    consumer: Consumer,
    topic_out: str,
    partitions: int,
) -> StreamingQuery:
    """Publish row verdicts so that all verdicts for one message share a partition.

    Records from one source partition keep their order. Null keys are spread over all partitions.
    """
    partition = when(
        isnull("record_key"),
        _hash_partition(partitions, struct(*SOURCE_POSITION_COLUMNS)),
    ).otherwise(_hash_partition(partitions, col("record_key")))

    def publish_batch(verdicts: DataFrame, batch_id: str) -> None:
        records = _with_destination(
            row_verdict_records(verdicts), lit(topic_out), partition
        )
        append_in_order(
            sink, materialize_if_large(records), SOURCE_POSITION_COLUMNS, batch_id
        )

    return consumer.launch(live_lookup(consumer.messages(source), store, publish_batch))


def _hash_partition(partitions: int, key: Column) -> Column:
    return pmod(xxhash64(key), lit(partitions))


def _with_destination(
    records: DataFrame, topic: Column, partition: Column
) -> DataFrame:
    renamed = records.withColumnsRenamed(
        dict(zip(POSITION_COLUMNS, SOURCE_POSITION_COLUMNS, strict=True))
    )
    return renamed.withColumns({"topic": topic, "partition_id": partition})


def _reserve_offsets(
    topics: FolderTopics, records: DataFrame, batch_id: str
) -> DataFrame:
    """Reserve an offset range for the batch in each partition and return its `first_offset`.

    Ranges are persisted before the records, so a replay reuses them and no offset is assigned
    twice. Existing topic data is not scanned.
    """
    reservations = SnapshotTable(
        topics.spark, join(topics.root, "_offsets"), _RESERVATIONS_SCHEMA
    )
    requests = records.select(
        *PARTITION_COLUMNS, lit(0).alias("taken"), lit(1).alias("wanted")
    )
    if reservations.version() is not None:
        previous_offsets = reservations.read().select(
            *PARTITION_COLUMNS,
            col("next_offset").alias("taken"),
            lit(0).alias("wanted"),
        )
        requests = requests.unionByName(previous_offsets)
    offset_ranges = requests.groupBy(*PARTITION_COLUMNS).agg(
        F.max("taken").alias("first_offset"),
        (F.max("taken") + F.sum("wanted")).alias("next_offset"),
    )
    reservations.replace(offset_ranges, batch_id)
    return reservations.read(batch_id).select(*PARTITION_COLUMNS, "first_offset")
