"""Pair published verdicts with their messages by order alone, as a broker consumer has to."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from topicsieve.operators.running import with_row_number, with_running_aggregates
from topicsieve.operators.skew import broadcast_if_small, materialize_if_large
from topicsieve.sources.schemas import PARTITION_COLUMNS
from topicsieve.sources.topics import (
    FolderTopics,
    file_path,
    file_row_index,
    file_sort_keys,
)
from topicsieve.workspace import materialize

PAIRING_KEY = [*PARTITION_COLUMNS, "place"]


def add_row_numbers(records: DataFrame) -> DataFrame:
    """Add `place`, a contiguous zero-based row number within each partition, in offset order."""
    return with_row_number(records, PARTITION_COLUMNS, ["record_offset"], "place")


def read_in_write_order(topics: FolderTopics, topic: str) -> DataFrame:
    """Read `record_key` and `payload` from a lookup's output, numbering rows per partition.

    The row number, `place`, follows write order and ignores record offsets. A lookup writes each
    partition as one contiguous row range per file, so only the ranges need sorting. Falls back
    to sorting the records if any file interleaves partitions.
    """
    records = topics.read(topic)
    columns = [*PARTITION_COLUMNS, "record_key", "payload"]
    if not records.inputFiles():
        return records.select(*columns, lit(0).cast("bigint").alias("place"))

    file_rows = records.select(*columns, file_path(), file_row_index())
    sort_keys = file_sort_keys()
    ranges = materialize(_file_row_ranges(file_rows).withColumns(sort_keys))
    if ranges.filter("is_broken").isEmpty():
        numbered = _add_row_numbers_from_ranges(file_rows, ranges, [*sort_keys, "file"])
    else:
        numbered = with_row_number(
            file_rows.withColumns(sort_keys),
            PARTITION_COLUMNS,
            [*sort_keys, "row"],
            "place",
        )
    return numbered.select(*columns, "place")


def _file_row_ranges(file_rows: DataFrame) -> DataFrame:
    """Return `first_row`, `length` and `is_broken` (non-contiguous) per file and partition."""
    first_row = F.min("row")
    last_row = F.max("row")
    row_count = count("*")
    return file_rows.groupBy("file", *PARTITION_COLUMNS).agg(
        first_row.alias("first_row"),
        row_count.alias("length"),
        (last_row - first_row >= row_count).alias("is_broken"),
    )


def _add_row_numbers_from_ranges(
    file_rows: DataFrame, ranges: DataFrame, order_by: list[str]
) -> DataFrame:
    """Add `place`: the partition's row count in earlier files plus the row's index in its range."""
    # A struct join key is null-safe: it still matches when the topic or partition is null.
    join_key = struct("file", *PARTITION_COLUMNS).alias("stretch")
    cumulative = with_running_aggregates(
        ranges, PARTITION_COLUMNS, order_by, sums={"earlier": col("length")}
    )
    range_starts = materialize_if_large(
        cumulative.select(join_key, "earlier", "first_row")
    )
    joined = file_rows.select("*", join_key).join(
        broadcast_if_small(range_starts), "stretch", "left"
    )
    return joined.withColumn("place", col("earlier") + col("row") - col("first_row"))
