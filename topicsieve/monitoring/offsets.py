"""Offset reports: gaps in partitions, consumer lag and rewinds of committed offsets."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    lead,
    lit,
    sequence,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from topicsieve.functions.times import HOUR, period_index, period_start
from topicsieve.operators.running import with_running_aggregates
from topicsieve.operators.skew import lookup_join, materialize_if_large
from topicsieve.sources.schemas import PARTITION_COLUMNS, POSITION_COLUMNS

_CONSUMER_PARTITION_COLUMNS = ["consumer_id", *PARTITION_COLUMNS]


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return missing offset ranges between consecutive records, with both records' append times."""
    current_record = struct("record_offset", "appended_at")
    positions = records.select(*POSITION_COLUMNS, "appended_at")
    with_previous = with_running_aggregates(
        positions,
        PARTITION_COLUMNS,
        ["record_offset"],
        maxima={"before": current_record},
    )
    previous_offset = col("before.record_offset")
    current_offset = col("record_offset")
    return with_previous.filter(current_offset - previous_offset > 1).select(
        *PARTITION_COLUMNS,
        (previous_offset + 1).alias("first_missing"),
        (current_offset - 1).alias("last_missing"),
        (current_offset - previous_offset - 1).alias("missing_count"),
        col("before.appended_at").alias("before_at"),
        col("appended_at").alias("after_at"),
    )


def find_offset_rewinds(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Return the commits that rewound an offset, with the number of records to be replayed.

    That number is the difference between the record counts below the two offsets. Rewinds can
    overlap and span a whole partition, so a range join to the records would not scale.
    """
    deduplicated_commits = commits.groupBy(
        *_CONSUMER_PARTITION_COLUMNS, "committed_at"
    ).agg(F.max("next_offset").alias("to_offset"))
    current_commit = struct("committed_at", "to_offset")
    rewinds = materialize_if_large(
        with_running_aggregates(
            deduplicated_commits,
            _CONSUMER_PARTITION_COLUMNS,
            ["committed_at"],
            maxima={"before": current_commit},
        )
        .select(
            *_CONSUMER_PARTITION_COLUMNS,
            "committed_at",
            col("before.to_offset").alias("from_offset"),
            "to_offset",
        )
        .filter(col("to_offset") < col("from_offset"))
    )
    bounds = rewinds.withColumn("bound", explode(array("from_offset", "to_offset")))
    sign = when(col("bound") == col("from_offset"), 1).otherwise(-1)
    return (
        _with_records_below(bounds, records)
        .groupBy(*rewinds.columns)
        .agg(F.sum(sign * col("records_below")).alias("replayed_count"))
    )


def hourly_lag(
    commits: DataFrame, records: DataFrame, first_check: datetime, last_check: datetime
) -> DataFrame:
    """Compute each committed offset's lag behind the end offset at every full hour of a period.

    Commits and records are aggregated to one row per hour and then forward-filled, so a stopped
    consumer keeps showing up with a growing lag.
    """
    first_hour, last_hour = (
        period_index(lit(check), HOUR) for check in (first_check, last_check)
    )

    def forward_fill_hourly(
        df: DataFrame, keys: Sequence[str], time_column: str, value: Column
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("since")
        return (
            df.withColumn(
                "since", greatest(period_index(time_column, HOUR) + 1, first_hour)
            )
            .filter(col("since") <= last_hour)
            .groupBy(*keys, "since")
            .agg(F.max(value).alias("latest"))
            .withColumn("latest", F.max("latest").over(window))
            .withColumn("until", coalesce(lead("since").over(window) - 1, last_hour))
            .select(
                *keys, explode(sequence("since", "until")).alias("check_no"), "latest"
            )
        )

    commit = struct("committed_at", "next_offset")
    committed_offsets = forward_fill_hourly(
        commits, _CONSUMER_PARTITION_COLUMNS, "committed_at", commit
    ).select("*", "latest.*")
    end_offsets = forward_fill_hourly(
        records, PARTITION_COLUMNS, "appended_at", col("record_offset") + 1
    )
    end_offsets = end_offsets.withColumnRenamed("latest", "end_offset")
    return committed_offsets.join(
        end_offsets, [*PARTITION_COLUMNS, "check_no"], "left"
    ).select(
        *_CONSUMER_PARTITION_COLUMNS,
        period_start(col("check_no"), HOUR).alias("checked_at"),
        "next_offset",
        "committed_at",
        "end_offset",
        (col("end_offset") - col("next_offset")).alias("offset_lag"),
    )


def _with_records_below(probes: DataFrame, records: DataFrame) -> DataFrame:
    """Add `records_below`: the number of records below `bound` in the probe's partition.

    Offsets are packed into 64-bit bitmap words before the shuffle. The count is the number of set
    bits in all earlier words, plus those below the bound in its own word.
    """
    bitmap_words = materialize_if_large(
        records.groupBy(*PARTITION_COLUMNS, _word_index("record_offset")).agg(
            bit_or(_shift_to_offset(1, "record_offset")).alias("bits")
        )
    )
    probes_with_bits = lookup_join(
        probes.select("*", _word_index("bound")),
        bitmap_words,
        [*PARTITION_COLUMNS, "word_no"],
    )
    bit_counts = bitmap_words.select(
        *PARTITION_COLUMNS, "word_no", bit_count("bits").alias("records")
    )
    # Probes have null `records` and nulls sort first, so each sorts just before its own word.
    running_counts = with_running_aggregates(
        probes_with_bits.unionByName(bit_counts, allowMissingColumns=True),
        groups=PARTITION_COLUMNS,
        order=["word_no", "records", "committed_at"],
        sums={"in_earlier_words": col("records")},
    )
    lower_bits = col("bits").bitwiseAND(bitwise_not(_shift_to_offset(-1, "bound")))
    records_below = col("in_earlier_words") + zeroifnull(bit_count(lower_bits))
    return running_counts.filter(isnull("records")).select(
        *probes.columns, records_below.alias("records_below")
    )


def _word_index(offset_column: str) -> Column:
    return shiftright(offset_column, 6).alias("word_no")


def _shift_to_offset(bits: int, offset_column: str) -> Column:
    """Left-shift `bits` to the offset's bit position within its 64-bit word."""
    bit_position = col(offset_column).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(bits).cast("bigint"), bit_position)
