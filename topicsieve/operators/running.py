"""Running sums and maxima over groups that may be too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    get,
    greatest,
    isnotnull,
    lit,
    octet_length,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from topicsieve.operators import skew

# Sampled sort keys are serialized as JSON, which truncates timestamps to milliseconds by default.
_LOSSLESS_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# Sort keys larger than this are not collected or used as range boundaries.
MAX_BOUNDARY_BYTES = 1024


def with_running_aggregates(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, in ascending `order`.

    `sums` and `maxima` map output column names to the expressions to aggregate. The first row of
    a group gets 0 for sums and null for maxima. Summing 1 gives a row number; the maximum of a
    struct that starts with the order columns gives the previous row. Ties are broken arbitrarily.

    A plain window would sort an entire group in one task. Instead, hot groups are split into
    ranges, each range is windowed separately, and the totals of the preceding ranges are merged
    in. The rows are shuffled once. If `groups` is empty, the input is treated as one hot group.
    """
    sums, maxima = sums or {}, maxima or {}
    ranged_df = (
        None if groups and skew.is_small(df) else _split_hot_groups(df, groups, order)
    )
    if ranged_df is None:
        return df.select(
            "*", *_aggregates(sums, maxima, _preceding_rows_window(groups, order))
        )

    range_aggs = struct(
        *_aggregates(sums, maxima, _preceding_rows_window([*groups, "_range"], order))
    )
    prior_totals = col("_earlier")
    return _with_preceding_range_totals(ranged_df, groups, sums, maxima).select(
        *df.columns,
        *(
            (range_aggs[name] + zeroifnull(prior_totals[name])).alias(name)
            for name in sums
        ),
        *(
            greatest(range_aggs[name], prior_totals[name]).alias(name)
            for name in maxima
        ),
    )


def with_row_number(
    df: DataFrame, groups: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col`, the 0-based row number within each group in ascending `order`."""
    return with_running_aggregates(df, groups, order, sums={output_col: lit(1)})


def top_n_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows per group in ascending `order`, with a 1-based `rank_col`.

    Up to the session's window group limit threshold, Spark keeps only `n` rows per group in each
    task before ranking. Above it, Spark would sort an entire group in one task, so rows are
    numbered range by range instead.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rank = row_number().over(Window.partitionBy(*groups).orderBy(*order))
    else:
        df = with_row_number(skew.materialize_if_large(df), groups, order, rank_col)
        rank = col(rank_col) + 1
    top_df = df.withColumn(rank_col, rank).filter(col(rank_col) <= n)
    return top_df.withColumn(rank_col, col(rank_col).cast("int"))


def _preceding_rows_window(groups: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*groups)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregates(
    sums: Mapping[str, Column], maxima: Mapping[str, Column], window: WindowSpec
) -> list[Column]:
    return [
        *(
            zeroifnull(F.sum(value).over(window)).alias(name)
            for name, value in sums.items()
        ),
        *(F.max(value).over(window).alias(name) for name, value in maxima.items()),
    ]


def _group_key(groups: Sequence[str]) -> Column:
    """Build a struct group key that is never null, even with null values or empty `groups`."""
    return struct(lit(0).alias("_all"), *groups)


def _split_hot_groups(
    df: DataFrame, groups: Sequence[str], order: Sequence[str]
) -> DataFrame | None:
    """Add `_sort_key` (null outside hot groups) and `_range`. Return None if no group is hot."""
    group_hash = xxhash64(_group_key(groups)).alias("_group_hash")
    sort_keys_df = df.select(group_hash, *order)
    key_json = to_json(struct(*sort_keys_df.columns), _LOSSLESS_JSON_OPTIONS)
    boundary_json = when(octet_length(key_json) <= MAX_BOUNDARY_BYTES, key_json)
    sample = skew.sorted_sample(sort_keys_df, "_group_hash", boundary_json)

    num_slices = skew.slice_count(df)
    hot_groups = skew.find_hot_keys((group for group, _ in sample), num_slices)
    if not hot_groups:
        return None
    boundaries = [key for group, key in sample if key and group in hot_groups][
        :: max(1, len(sample) // num_slices)
    ]
    key_type = sort_keys_df.schema.toNullable()
    sort_key = when(
        group_hash.isin(*hot_groups), struct(group_hash, *order).cast(key_type)
    )

    # Unroll the binary search into one projection per level. A loop inside a single expression
    # would not use code generation and would cost several times as much as the shuffle.
    ranged_df = df.withColumns({"_sort_key": sort_key, "_range": lit(0)})
    for level in reversed(range(len(boundaries).bit_length())):
        pivots = ",".join(boundaries[2**level - 1 :: 2 ** (level + 1)])
        pivot_array = from_json(
            lit(f"[{pivots}]"), ArrayType(key_type), _LOSSLESS_JSON_OPTIONS
        )
        in_upper_half = col("_sort_key") >= get(pivot_array, col("_range"))
        ranged_df = ranged_df.withColumn(
            "_range", 2 * col("_range") + when(in_upper_half, 1).otherwise(0)
        )
    return ranged_df


def _with_preceding_range_totals(
    ranged_df: DataFrame,
    groups: Sequence[str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column],
) -> DataFrame:
    """Add `_earlier`, a struct of aggregates over the preceding ranges of the row's group.

    The totals are safe to broadcast: there is one row per range, and the number of ranges is
    less than twice the sample size, regardless of the input size.
    """
    keyed_df = ranged_df.withColumn("_group", _group_key(groups))
    totals_df = (
        keyed_df.filter(isnotnull("_sort_key"))
        .groupBy("_range", "_group")
        .agg(
            *(F.sum(value).alias(name) for name, value in sums.items()),
            *(F.max(value).alias(name) for name, value in maxima.items()),
        )
    )
    prior_aggs = _aggregates(
        {name: col(name) for name in sums},
        {name: col(name) for name in maxima},
        _preceding_rows_window(["_group"], ["_range"]),
    )
    prior_totals_df = totals_df.select(
        "_group", "_range", struct(*prior_aggs).alias("_earlier")
    )
    return keyed_df.join(broadcast(prior_totals_df), ["_group", "_range"], "left")
