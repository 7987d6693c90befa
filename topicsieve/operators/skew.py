"""Size estimation, sampling and a salted join for handling data skew.

Sampling only affects how rows are distributed across tasks, never the results.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from topicsieve.workspace import materialize

# Broadcast threshold for metadata tables with one row per partition or per job.
BOOKKEEPING_BYTES = 16 * 1024 * 1024

# Hot keys are split into slices, several per shuffle partition, so hashing balances the load.
SLICES_PER_PARTITION = 4
MAX_SLICES = 16_384

# Target number of sampled rows per slice, and the fraction of the input in the initial sample.
SAMPLE_ROWS_PER_SLICE = 8
FIRST_DRAW = 0.01


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for `df` from file sizes, or a very large value if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(df: DataFrame) -> bool:
    """Whether `rows` are within `spark.sql.autoBroadcastJoinThreshold`, and so fit any one task."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if its files are within `BOOKKEEPING_BYTES`."""
    return broadcast(df) if estimated_bytes(df) <= BOOKKEEPING_BYTES else df


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a derived DataFrame that will be sampled and reread, unless it is small."""
    return df if is_small(df) else materialize(df)


def build_isin_filters(
    column: Column, values_df: DataFrame, chunk_size: int | None = None
) -> list[Column]:
    """Build IN filters on `column` for predicate pushdown, each with up to `chunk_size` values.

    `values_df` has one column and is collected, so the caller must ensure it is small. The values
    stay in the JVM, because passing them from Python would take one Py4J call per value.
    """
    java_values = (
        values_df.agg(sort_array(collect_set(values_df.columns[0])))
        ._jdf.first()
        .getList(0)
    )
    count = java_values.size()
    step = chunk_size or max(1, count)
    chunks = (
        java_values.subList(i, min(i + step, count))
        for i in range(0, max(1, count), step)
    )
    return [Column(column._jc.isInCollection(chunk)) for chunk in chunks]


def shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions configured for the session of `df`."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def slice_count(df: DataFrame) -> int:
    """Return the number of slices per shuffle. A key is hot if its rows exceed one slice."""
    return min(SLICES_PER_PARTITION * shuffle_partitions(df), MAX_SLICES)


def sorted_sample(
    df: DataFrame, *columns: Column | str, row_count: int | None = None
) -> list[Row]:
    """Collect `columns` from a bounded, uniform sample of `df`, sorted by all columns of `df`.

    If `row_count` is not given, an initial sample has to be persisted and counted.
    """
    sample_size = SAMPLE_ROWS_PER_SLICE * slice_count(df)

    def collect_sorted(sample_df: DataFrame) -> list[Row]:
        return (
            sample_df.orderBy(*df.columns)
            .limit(2 * sample_size)
            .select(*columns)
            .collect()
        )

    if row_count is not None:
        return collect_sorted(
            df.sample(
                min(FIRST_DRAW, sample_size / max(sample_size, row_count)), seed=1
            )
        )
    presample_df = df.sample(FIRST_DRAW, seed=1).persist()
    try:
        return collect_sorted(
            presample_df.sample(
                sample_size / max(sample_size, presample_df.count()), seed=2
            )
        )
    finally:
        presample_df.unpersist()


def find_hot_keys(sampled_keys: Iterable[int], num_slices: int) -> dict[int, int]:
    """Return the keys that account for more than one slice of the sample, with their counts."""
    counts = Counter(sampled_keys)
    threshold = max(1, counts.total() / num_slices)
    return {key: count for key, count in counts.items() if count > threshold}


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    traffic: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to a lookup table with few rows per key.

    Spark broadcasts a small table automatically. For a large table, hot keys are salted across
    tasks and only the lookup rows for those keys are replicated. The salt is a hash of the row,
    so partitioning is deterministic across task retries. Streaming DataFrames cannot be sampled;
    join each micro-batch separately to enable salting.

    `how` must be left, inner, left_semi or left_anti. `traffic` is an optional DataFrame with the
    same keys as `df` that is cheaper to sample. A known `row_count` also makes sampling cheaper.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    traffic = df if traffic is None else traffic
    if df.isStreaming or is_small(table) or is_small(traffic):
        return df.join(table, list(on), how)

    key_hash = xxhash64(*on).alias("_key_hash")
    sample = sorted_sample(traffic.select(key_hash), "_key_hash", row_count=row_count)
    hot_keys = find_hot_keys((row[0] for row in sample), slice_count(df))
    if not hot_keys:
        return df.join(table, list(on), how)

    num_salts = _salt_count(col("_key_hash"), hot_keys)
    salted_df = df.select("*", key_hash).withColumn(
        "_salt", pmod(F.hash(*df.columns), num_salts)
    )
    exploded_salt = explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    replicated_df = table.select("*", key_hash).select(*table.columns, exploded_salt)
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_key_hash", "_salt")


def _salt_count(key_hash: Column, hot_keys: Mapping[int, int]) -> Column:
    """Return the salt count: about one per sampled row of a hot key, which bounds replication."""
    keys_by_salt_count = defaultdict(list)
    for key, count in hot_keys.items():
        keys_by_salt_count[2 ** count.bit_length()].append(key)
    cases = (
        when(key_hash.isin(keys), num_salts)
        for num_salts, keys in keys_by_salt_count.items()
    )
    return coalesce(*cases, lit(1))
