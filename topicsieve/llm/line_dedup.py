"""Near-duplicate line removal using an exact set-similarity join.

Each line is represented as a set of word tokens, sorted from rare to common. Lines with identical
sets are deduplicated first. Candidate pairs among the rest are generated with the `set_join`
filters and verified against the original text.

One verified earlier match is enough to remove a line, so each line checks its closest candidates
first. Only unmatched lines with candidates remaining are retried, with a growing search budget,
until none are left. A cluster of near-duplicates therefore costs a few comparisons per line, with
no false negatives.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    inline,
    isnull,
    lit,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from topicsieve.llm import arrays, frames, set_join, tasks
from topicsieve.llm.words import hash_words
from topicsieve.workspace import materialize

# The per-line search budget grows by a factor of `EFFORT_GROWTH` each round. When few lines remain,
# they split `SHARED_EFFORT` instead if that gives a larger budget, which avoids extra rounds.
FIRST_EFFORT = 2
EFFORT_GROWTH = 32
SHARED_EFFORT = 2**22

_LINE_KEY = ["doc_id", "place"]
_OTHER_LINE_KEY = ["other_id", "other_place"]


def dedup_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove lines whose word-level Jaccard similarity to an earlier line is at least `threshold`.

    `docs` must have `doc_id` and `text`. Adds `kept_text`, `n_lines` and `removed_lines` (the
    zero-based numbers of the removed lines). Text is split on line feeds. Lines are ordered by
    `doc_id`, then by position in the text, and a removed line still counts as an earlier match.
    Lines without words are always kept.

    Different texts with the same id are ordered by hash. Duplicate rows are treated as one document
    and get the same result. Rows with a null id are excluded from matching and keep their text.
    Null text counts as one empty line, long lines are not truncated, and empty input gives empty
    output. Existing output columns are overwritten.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    spark = docs.sparkSession
    texts = frames.keyed_texts(docs)
    filters = set_join.JaccardFilters(Fraction(threshold).limit_denominator(10**6))
    with frames.working_space(spark) as persist_result:
        levels = spark.sparkContext.broadcast(_frequency_levels(texts))
        signatures = materialize(_dedup_token_sets(texts, levels, filters))
        retained_lines = signatures.select(*_LINE_KEY).join(
            _find_duplicate_lines(signatures, texts, filters), _LINE_KEY, "anti"
        )
        retained_lines = persist_result(_group_lines_by_document(retained_lines))

    # Documents with every line removed are absent from `retained_lines`, as are those with no id.
    numbers_col, lines_col = (
        frames.unique_column_name(docs, name) for name in ("numbers", "lines")
    )
    joined = frames.left_join_on(
        docs,
        retained_lines.withColumnRenamed("numbers", numbers_col),
        frames.document_key(),
    )
    joined = joined.withColumn(lines_col, split(frames.sanitize_text("text"), "\n"))
    all_numbers = sequence(lit(0), F.size(lines_col) - 1)
    retained_numbers = when(isnull("doc_id"), all_numbers).otherwise(
        coalesce(numbers_col, array())
    )
    output_columns = {
        "kept_text": array_join(_select_lines(col(lines_col), retained_numbers), "\n"),
        "n_lines": F.size(lines_col),
        "removed_lines": array_except(all_numbers, retained_numbers),
    }
    return joined.withColumns(output_columns).drop(numbers_col, lines_col)


def _frequency_levels(texts: DataFrame) -> np.ndarray:
    """Compute the log-scaled corpus frequency of each word hash bucket."""

    def update_counts(counts, batch):
        np.add.at(counts, set_join.counter_index(hash_words(batch["text"])[0]), 1)

    counts = tasks.ArrayAggregator(set_join.NUM_COUNTERS).over(
        texts.select("text"), update_counts
    )
    return (4 * np.log2(counts + 1, dtype=np.float32)).astype(np.uint8)


def _sorted_sets(
    tokens: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct tokens in ascending order, with the new row offsets."""
    uniques, codes = arrays.factorize(tokens)
    order = np.argsort(uniques)
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    keys = arrays.sorted_distinct(
        arrays.parent_indices(np.diff(offsets)) << 32 | ranks[codes]
    )
    return uniques[order][keys & 0xFFFFFFFF], np.searchsorted(
        keys, np.arange(len(offsets)) << 32
    )


def _compute_line_signatures(
    levels: Broadcast, filters: set_join.JaccardFilters, batch: pa.RecordBatch
) -> Iterator[tasks.Columns]:
    """Compute each line's signature and a 128-bit hash of its token set."""
    lines = pc.split_pattern(batch["text"], "\n")
    line_counts = lines.value_lengths().to_numpy()
    doc_ids, variants = (
        np.repeat(batch[name].to_numpy(), line_counts) for name in ("doc_id", "variant")
    )
    positions = variants.astype(np.int64) << 32 | arrays.concat_ranges(0, line_counts)

    # Pack the frequency level into the top byte of each hash so that rare words sort first.
    word_hashes, offsets = hash_words(lines.flatten())
    word_levels = levels.value[set_join.counter_index(word_hashes)].astype(np.uint64)
    tokens, offsets = _sorted_sets(word_levels << 56 | word_hashes & 2**56 - 1, offsets)

    # Lines without words use their own line key as the hash, so they are never deduplicated.
    has_words = np.diff(offsets) > 0
    mixed = arrays.mix64(tokens)
    high = np.where(has_words, arrays.row_sums(mixed, offsets).view(np.int64), doc_ids)
    low = np.where(
        has_words,
        arrays.row_sums(arrays.mix64(mixed), offsets).view(np.int64),
        positions,
    )
    yield [
        doc_ids,
        positions,
        *set_join.compute_signatures(tokens, offsets, filters),
        high,
        low,
    ]


def _dedup_token_sets(
    texts: DataFrame, levels: Broadcast, filters: set_join.JaccardFilters
) -> DataFrame:
    schema = f"{set_join.SIGNATURES_SCHEMA}, high long, low long"
    compute_signatures = partial(_compute_line_signatures, levels, filters)
    lines = tasks.map_batches(texts, compute_signatures, schema, 4 * tasks.CACHE_BYTES)
    first_line = F.min(struct(*lines.columns[:-2])).alias("first")
    return lines.groupBy("high", "low").agg(first_line).select("first.*")


def _find_duplicate_lines(
    signatures: DataFrame, texts: DataFrame, filters: set_join.JaccardFilters
) -> DataFrame:
    """Return the keys of lines that are near-duplicates of an earlier line."""
    prefix_counts = set_join.prefix_counts(signatures)
    matches = []
    join_input = signatures.withColumn("role", lit(set_join.ASKS | set_join.ANSWERS))
    budget = FIRST_EFFORT
    while True:
        candidates = materialize(
            set_join.find_candidate_pairs(
                join_input, prefix_counts, filters, budget
            ).distinct()
        )
        matches.append(
            materialize(_verify_candidates(candidates.dropna(), texts, filters))
        )
        pending = candidates.filter(isnull("other_id")).join(
            matches[-1], _LINE_KEY, "anti"
        )
        pending = materialize(pending.select(*_LINE_KEY))
        if not (num_pending := pending.count()):
            return reduce(DataFrame.union, matches)

        budget = max(budget * EFFORT_GROWTH, SHARED_EFFORT // num_pending)
        probes = materialize(signatures.join(pending, _LINE_KEY, "semi"))
        prefix_counts[set_join.prefix_counts(probes) == 0] = 0
        join_input = probes.withColumn("role", lit(set_join.ASKS)).unionByName(
            signatures.withColumn("role", lit(set_join.ANSWERS))
        )


def _verify_candidates(
    pairs: DataFrame, texts: DataFrame, filters: set_join.JaccardFilters
) -> DataFrame:
    """Return the later line's key for each candidate pair that meets the Jaccard threshold."""

    def meets_threshold(lines, other_lines):
        combined = pc.binary_join_element_wise(
            lines, other_lines, pa.scalar(" ", lines.type)
        )
        size, other_size, union_size = (
            np.diff(_sorted_sets(*hash_words(column))[1])
            for column in (lines, other_lines, combined)
        )
        return pa.array(
            size + other_size - union_size >= filters.overlap(size + other_size)
        )

    required_lines = _group_lines_by_document(
        pairs.select(*_LINE_KEY).union(pairs.select(*_OTHER_LINE_KEY))
    )
    line_texts = _select_lines(split("text", "\n"), col("numbers")).alias("line")
    lines = texts.join(required_lines, ["doc_id", "variant"]).select(
        "doc_id", "variant", inline(arrays_zip("numbers", line_texts))
    )
    position = shiftleft(col("variant").cast("long"), 32) + col("numbers")
    lines = materialize(
        lines.select("doc_id", position.alias("place"), "line").dropDuplicates(
            _LINE_KEY
        )
    )
    line_pairs = pairs.join(
        lines.toDF(*_OTHER_LINE_KEY, "other"), _OTHER_LINE_KEY
    ).join(lines, _LINE_KEY)
    is_match = tasks.apply_arrow_udf(
        meets_threshold, "boolean", col("line"), col("other")
    )
    return line_pairs.filter(is_match).select(*_LINE_KEY)


def _group_lines_by_document(lines: DataFrame) -> DataFrame:
    """Collect sorted line `numbers` per document. `place` packs the variant and line number."""
    variant = shiftright("place", 32).cast("int").alias("variant")
    line_number = col("place").bitwiseAND(0xFFFFFFFF).cast("int")
    line_numbers = sort_array(collect_set(line_number)).alias("numbers")
    return lines.groupBy("doc_id", variant).agg(line_numbers)


def _select_lines(lines: Column, indices: Column) -> Column:
    """Select lines by index. The outer lambda makes Spark evaluate `lines` once, not per index."""
    return transform(array(lines), lambda arr: transform(indices, lambda i: arr[i]))[0]
