"""DataFrame utilities shared by the corpus operators."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    isnotnull,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
)

from topicsieve.operators.skew import broadcast_if_small
from topicsieve.workspace import materialize, scratch

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_active_scopes: Counter = Counter()
_scopes_lock = threading.Lock()


def read_table(spark: SparkSession, dataset_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` under `dataset_dir`."""
    return spark.read.parquet(join(dataset_dir, f"{name}.parquet"))


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return coalesce(make_valid_utf8(text), lit(""))


def document_key() -> dict[str, Column]:
    """Return the composite key that identifies and orders documents: id, then text hash.

    Rows with the same key are treated as one document.
    """
    return {"doc_id": col("doc_id").cast("long"), "variant": F.hash("text")}


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `variant` and sanitized `text` for documents with a non-null id."""
    keys = (key.alias(name) for name, key in document_key().items())
    return docs.filter(isnotnull("doc_id")).select(
        *keys, sanitize_text("text").alias("text")
    )


def left_join_on(
    df: DataFrame, lookup_df: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Left join `lookup_df`, with `join_keys` mapping its key columns to expressions on `df`.

    Adds the non-key columns of `lookup_df`, replacing any with the same name. Unmatched rows get
    nulls. The join uses temporary key names to avoid collisions with columns in `df`.
    """
    df = df.drop(*(name for name in lookup_df.columns if name not in join_keys))
    aliases = {name: unique_column_name(df, f"_{name}") for name in join_keys}
    keyed = df.withColumns({aliases[name]: expr for name, expr in join_keys.items()})
    joined = keyed.join(
        lookup_df.withColumnsRenamed(aliases), list(aliases.values()), "left"
    )
    return joined.drop(*aliases.values())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def total(df: DataFrame, value: Column) -> int:
    """Sum `value` over all rows, returning 0 if there are no non-null values."""
    return df.agg(F.sum(value)).first()[0] or 0


def sample_per_class(
    df: DataFrame, label_col: str, sample_hash: Column, max_rows: int
) -> DataFrame:
    """Take a stratified sample of up to `max_rows` per class, by lowest 64-bit `sample_hash`.

    Rows are deduplicated by hash within each class. Prefiltering on the hash, with a wide margin
    for sampling variance, limits the shuffle to about twice `max_rows` rows per class.
    """
    counts = materialize(
        df.groupBy(label_col).agg(count_distinct(sample_hash).alias("_count"))
    )
    hashed = df.withColumn("_draw", shiftrightunsigned(sample_hash, 1))
    hashed = hashed.join(broadcast_if_small(counts), label_col)
    candidates = hashed.filter(
        col("_draw") / 2.0**63 * col("_count") <= 2 * max_rows + 32
    )
    row_number = F.row_number().over(Window.partitionBy(label_col).orderBy("_draw"))
    ranked = candidates.dropDuplicates([label_col, "_draw"]).withColumn(
        "_place", row_number
    )
    return ranked.filter(col("_place") <= max_rows).select(*df.columns)


@contextmanager
def working_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a `scratch` context that also cleans up shuffle files after each query.

    Spark otherwise retains them until garbage collection, so a multi-step operator would need disk
    space for all its steps at once. An explicit session setting is never overridden.
    """
    with _scopes_lock:
        is_managed = (
            spark in _active_scopes or spark.conf.get(_SHUFFLE_CLEANUP, None) is None
        )
        if is_managed:
            _active_scopes[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        with scratch(spark) as persist_result:
            yield persist_result
    finally:
        if is_managed:
            with _scopes_lock:
                _active_scopes[spark] -= 1
                if not _active_scopes[spark]:
                    del _active_scopes[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP)
