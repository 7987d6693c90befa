"""Find texts within edit distance 1, without pairwise comparison.

A pattern is a text with a wildcard either replacing one code point or inserted between two. Two
different texts share a pattern if and only if they differ by one insertion, deletion or
substitution. The search is therefore an equi-join on patterns, with no false positives.

A text of n code points has 2n + 1 patterns, nearly all unique to it. To avoid shuffling those,
texts are first split into chunks. A chunk's context is a 128-bit hash of the rest of its text, and
only a chunk whose context is shared with another text can contain the edit. Those chunks are split
further, down to the wildcard alone, whose context is the pattern.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    substr,
    xxhash64,
)

from topicsieve.operators.skew import lookup_join, shuffle_partitions
from topicsieve.workspace import materialize

# Each new chunk hashes the rest of its parent chunk. Splitting in two stages keeps that cheap
# for very long texts.
CHUNK_SIZES = (240, 6)

_CONTEXT_COLUMNS = ["context_high", "context_low"]


def with_text_ids(texts: DataFrame) -> DataFrame:
    """Add a unique `text_id` to rows with distinct `message`s, materialized to keep IDs stable."""
    return materialize(texts.withColumn("text_id", monotonically_increasing_id()))


def find_one_edit_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return every (`left_id`, `right_id`) pair whose texts are at most one edit apart.

    Both inputs must come from `with_text_ids`.
    """
    left_chunks = _chunk_texts(left).withColumn("side", lit(0))
    right_chunks = _chunk_texts(right).withColumn("side", lit(1))
    shared_contexts = _find_shared_contexts(
        left_chunks.unionByName(right_chunks), between="side"
    )
    left_patterns = _build_wildcard_patterns(
        left_chunks, shared_contexts
    ).withColumnRenamed("text_id", "left_id")
    right_patterns = _build_wildcard_patterns(
        right_chunks, shared_contexts
    ).withColumnRenamed("text_id", "right_id")

    # Prevent a broadcast join: Spark underestimates the patterns as being the size of the texts.
    pairs = left_patterns.join(right_patterns.hint("merge"), _CONTEXT_COLUMNS)
    return pairs.select("left_id", "right_id").distinct()


def build_one_edit_edges(texts: DataFrame) -> DataFrame:
    """Build (`node`, `peer`) edges of text IDs that connect all texts one edit apart.

    Texts that share a pattern, at most one per Unicode character, are linked to the one with the
    lowest ID rather than pairwise. This gives the same connected components with far fewer edges.
    """
    chunks = _chunk_texts(texts)
    patterns = _build_wildcard_patterns(
        chunks, _find_shared_contexts(chunks, between="text_id")
    )
    min_text_id = F.min("text_id").over(Window.partitionBy(*_CONTEXT_COLUMNS))
    edges = patterns.select(col("text_id").alias("node"), min_text_id.alias("peer"))
    return edges.filter(col("node") != col("peer"))


def _chunk_texts(texts: DataFrame) -> DataFrame:
    """Split each text into chunks once per wildcard `width`: 1 to substitute and 0 to insert."""
    chunk, width = col("piece"), col("width")
    chunks = (
        texts.select("text_id", col("message").alias("piece"))
        .repartition(shuffle_partitions(texts), "text_id")
        .withColumn("width", explode(lit([0, 1])))
        .filter(length(chunk) >= width)
        .withColumns(
            {
                column: xxhash64(lit(column), length(chunk) - width)
                for column in _CONTEXT_COLUMNS
            }
        )
    )
    for size in CHUNK_SIZES:
        chunks = _split_chunks(chunks, size)
    return chunks


def _split_chunks(chunks: DataFrame, size: int) -> DataFrame:
    """Split chunks down to length `size`, including the wildcard, so that both widths align."""
    chunk = col("piece")
    start = col("start")
    width = col("width")
    chunk_length = size - 1 + width
    prefix = substr(chunk, lit(1), start)
    suffix = substr(chunk, start + chunk_length + 1)
    starts = sequence(lit(0), length(chunk) - width, lit(size))
    return chunks.withColumn("start", explode(starts)).select(
        "text_id",
        "width",
        substr(chunk, start + 1, chunk_length).alias("piece"),
        *(
            xxhash64(column, prefix, suffix).alias(column)
            for column in _CONTEXT_COLUMNS
        ),
    )


def _find_shared_contexts(chunks: DataFrame, between: str) -> DataFrame:
    """Return contexts with multiple values of `between`. Half the hash is enough for pruning."""
    is_shared = (F.min(between) < F.max(between)).alias("is_shared")
    contexts = chunks.groupBy("context_high").agg(is_shared)
    return materialize(contexts.filter("is_shared").select("context_high"))


def _build_wildcard_patterns(
    chunks: DataFrame, shared_contexts: DataFrame
) -> DataFrame:
    candidates = lookup_join(chunks, shared_contexts, ["context_high"], "left_semi")
    return _split_chunks(candidates, size=1).select("text_id", *_CONTEXT_COLUMNS)
