"""Topic traffic metrics: volume, message cardinality and the most frequent messages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from topicsieve.functions.times import MINUTE, period_index, utc_date
from topicsieve.sources.schemas import PARTITION_COLUMNS
from topicsieve.sources.tables import SnapshotTable, empty_dataframe
from topicsieve.sources.topics import TopicSource
from topicsieve.streaming.consumer import Consumer
from topicsieve.streaming.writers import foreach_batch

# 2^15 HyperLogLog registers give distinct counts a standard error of 0.6 percent.
DISTINCT_SKETCH_BITS = 15

# With this many counters, the error in a message's count is under 0.00035 of the total count.
TRACKED_MESSAGES = 10_000

# Per-task sketches are merged into this many intermediate groups before the final merge.
SKETCH_GROUPS = 256

MESSAGE_SKETCH_SCHEMA = (
    "sketch struct<sketch: binary, maxItemsTracked: int, itemDataType: string, "
    "itemDataTypeDDL: string>, total_count bigint"
)


def daily_partition_load(records: DataFrame) -> DataFrame:
    """Compute the record count, payload bytes and peak per-minute count per partition and day.

    `load_ratio` is the record count over the mean of the topic's active partitions; 1 is balanced.
    """
    group_columns = [*PARTITION_COLUMNS, "append_date"]
    minute_load = (
        records.withColumn("append_date", utc_date("appended_at"))
        .groupBy(*group_columns, period_index("appended_at", MINUTE))
        .agg(count("*").alias("records"), F.sum(octet_length("payload")).alias("bytes"))
    )
    daily_load = minute_load.groupBy(*group_columns).agg(
        F.sum("records").alias("record_count"),
        zeroifnull(F.sum("bytes")).alias("payload_bytes"),
        F.max("records").alias("peak_minute_count"),
    )
    mean_count = avg("record_count").over(Window.partitionBy("topic", "append_date"))
    return daily_load.withColumn("load_ratio", col("record_count") / mean_count)


def estimate_distinct_messages(messages: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative distinct message counts per topic.

    A single pass builds an HLL sketch per day, and their running union gives the cumulative count.
    Messages are hashed first, because the sketches ignore empty strings.
    """
    message_hash = when(isnotnull("message"), xxhash64("message"))
    daily_sketches = messages.groupBy(
        "topic", utc_date("appended_at").alias("append_date")
    ).agg(
        count("*").alias("record_count"),
        hll_sketch_agg(message_hash, DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("topic").orderBy("append_date")
    )
    return daily_sketches.select(
        "topic",
        "append_date",
        "record_count",
        hll_sketch_estimate("sketch").alias("distinct_on_date"),
        hll_sketch_estimate(cumulative_sketch).alias("distinct_to_date"),
    )


def start_hot_message_tracking(
    source: TopicSource, sketch_table: SnapshotTable, consumer: Consumer
) -> StreamingQuery:
    """Merge each batch into one fixed-size `MESSAGE_SKETCH_SCHEMA` row. No message is shuffled."""
    max_items = lit(TRACKED_MESSAGES)

    def merge_batch(messages: DataFrame, batch_id: str) -> None:
        if messages.isEmpty():
            return
        partial_sketches = (
            messages.withColumn("group", pmod(spark_partition_id(), lit(SKETCH_GROUPS)))
            .groupBy("group")
            .agg(
                _top_k("accumulate", "message", max_items).alias("sketch"),
                count("*").alias("total_count"),
            )
            .drop("group")
        )
        if sketch_table.version() is not None:
            partial_sketches = partial_sketches.unionByName(sketch_table.read())
        combined = _top_k("combine", "sketch", max_items).alias("sketch")
        sketch_table.replace(
            partial_sketches.agg(combined, F.sum("total_count").alias("total_count")),
            batch_id,
        )

    messages = consumer.messages(source).select("message").filter(isnotnull("message"))
    return consumer.launch(foreach_batch(messages, merge_batch))


def get_hot_messages(sketch_table: SnapshotTable, share: float) -> DataFrame:
    """Return the messages estimated at `share` or more of all records so far, with their counts."""
    if sketch_table.version() is None:
        return empty_dataframe(
            sketch_table.spark,
            "message string, estimated_count bigint, total_count bigint",
        )
    estimates = inline(_top_k("estimate", "sketch", lit(TRACKED_MESSAGES)))
    return (
        sketch_table.read()
        .select(estimates.alias("message", "estimated_count"), "total_count")
        .filter(col("estimated_count") >= share * col("total_count"))
    )


def _top_k(operation: str, column: str, max_items: Column) -> Column:
    return call_function(f"approx_top_k_{operation}", col(column), max_items)
