"""Candidate generation for an exact Jaccard self-join (Xiao et al., "Efficient Similarity Joins
for Near Duplicate Detection", 2008).

The tokens of every set follow one global order, rarest first. Two sets that meet the threshold
share a prefix token (prefix filter), have similar sizes (length filter), and have enough tokens
left after the first shared one (positional filter). A fourth filter compares bitmaps in which each
token flips one bit, so their Hamming distance is at most the size of the sets' symmetric
difference. None of the filters produces false negatives.

Sets are identified and ordered by (`doc_id`, `place`), and each probes only for earlier sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from topicsieve.llm import arrays, tasks

SIGNATURES_SCHEMA = "doc_id long, place long, size int, prefix binary, bitmap binary"

# A set whose candidate list may be truncated also gets a row with null `other_*` columns.
CANDIDATES_SCHEMA = "doc_id long, place long, other_id long, other_place long"

# Bit flags for a signature's role in the join: probe side, build side, or both.
ASKS, ANSWERS = 1, 2

# Number of hashed token counters. Collisions cost time but do not affect the result.
NUM_COUNTERS = 2**22

# Target number of prefix entries per join bucket, and per slice of one token's posting list.
BUCKET_ENTRIES = 2**18
SLICE_ENTRIES = 2**14

# Supported bitmap widths in 64-bit words; larger sets get wider bitmaps.
WIDTHS = 2 ** np.arange(7)

_PROBE_BATCH_SIZE = 2**12
_PAIR_BATCH_SIZE = 2**17


@dataclass(frozen=True)
class JaccardFilters:
    """Filter bounds derived from a Jaccard threshold using exact arithmetic."""

    threshold: Fraction

    def smallest_match(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum size of a matching set, which is also the minimum overlap."""
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def largest_match(self, sizes: np.ndarray, overlaps: np.ndarray) -> np.ndarray:
        """Return the maximum size of a set that can match with the given overlap."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlaps * (numerator + denominator) // numerator - sizes

    def overlap(self, size_sums: np.ndarray) -> np.ndarray:
        """Return the overlap required for two sets to match, given the sum of their sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-size_sums * numerator // (numerator + denominator))

    def grade(self, sizes: np.ndarray) -> np.ndarray:
        """Return the index into `WIDTHS` of the bitmap width for each set size.

        Selects the first width that separates a match from chance by four standard deviations.
        """
        num_bits = 64 * WIDTHS[:-1]
        return np.searchsorted(
            num_bits / 2 - 2 * np.sqrt(num_bits), sizes * float(1 / self.threshold - 1)
        )


def counter_index(tokens: np.ndarray) -> np.ndarray:
    """Map each token to one of the `NUM_COUNTERS` counters."""
    return (tokens % NUM_COUNTERS).view(np.int64)


def compute_signatures(
    tokens: np.ndarray, offsets: np.ndarray, filters: JaccardFilters
) -> tasks.Columns:
    """Compute `size`, `prefix` and `bitmap` for sets of 64-bit tokens in ascending order."""
    sizes = np.diff(offsets)
    prefix_lengths = np.minimum(sizes, sizes - filters.smallest_match(sizes) + 1)
    prefixes = tokens[arrays.concat_ranges(offsets[:-1], prefix_lengths)]
    num_bits = 64 * WIDTHS[filters.grade(sizes)]
    bit_offsets = arrays.lengths_to_offsets(num_bits)
    bit_idx = (tokens >> 24).view(np.int64) & np.repeat(num_bits - 1, sizes)
    flip_counts = np.bincount(
        bit_idx + np.repeat(bit_offsets[:-1], sizes), minlength=bit_offsets[-1]
    )
    return [
        sizes.astype(np.int32),
        arrays.to_binary(prefixes, arrays.lengths_to_offsets(prefix_lengths)),
        arrays.to_binary(
            np.packbits(flip_counts.astype(np.uint8) & 1), bit_offsets // 8
        ),
    ]


def prefix_counts(signatures_df: DataFrame) -> np.ndarray:
    """Count prefix token occurrences per hashed counter."""

    def update_counts(counts, batch):
        np.add.at(
            counts, counter_index(arrays.from_binary(batch["prefix"], "u8")[0]), 1
        )

    return tasks.ArrayAggregator(NUM_COUNTERS).over(
        signatures_df.select("prefix"), update_counts, tasks.TRANSFER_BYTES
    )


def find_candidate_pairs(
    signatures_df: DataFrame,
    token_counts: np.ndarray,
    filters: JaccardFilters,
    effort: int,
) -> DataFrame:
    """Pair each set with earlier sets that pass all filters, as `CANDIDATES_SCHEMA` rows.

    `signatures_df` has `SIGNATURES_SCHEMA` plus a `role` column. Tokens whose `token_counts` are
    below two are skipped, and the posting lists of frequent tokens are split into slices. For each
    prefix token, a set probes up to `effort` slices and emits up to `effort` candidates per slice.
    """
    buckets = 1 + int(token_counts.sum()) // BUCKET_ENTRIES
    slices = np.where(token_counts > 1, -(-token_counts // SLICE_ENTRIES), 0)
    slices = signatures_df.sparkSession.sparkContext.broadcast(
        slices.astype(np.min_scalar_type(slices.max()))
    )
    partition_fn = partial(_partition_entries, filters, slices, buckets, effort)
    packed_df = tasks.map_batches(
        signatures_df,
        partition_fn,
        tasks.PACKED_RECORDS_SCHEMA,
        tasks.TRANSFER_BYTES // 2,
    )
    return tasks.map_groups(
        packed_df, "bucket", partial(_join_bucket, filters, effort), CANDIDATES_SCHEMA
    )


def _prefix_entry_dtype(width_idx: int) -> np.dtype:
    """Return the dtype of a prefix entry. `rest` counts the set's tokens from this one onward."""
    numeric_fields = [
        ("token", "u4"),
        ("size", "i4"),
        ("rest", "i4"),
        ("doc_id", "i8"),
        ("place", "i8"),
    ]
    bitmap_field = ("bitmap", f"V{8 * WIDTHS[width_idx]}")
    return np.dtype([*numeric_fields, ("role", "u1"), ("sees_all", "?"), bitmap_field])


def _partition_entries(
    filters: JaccardFilters,
    slices: Broadcast,
    buckets: int,
    effort: int,
    batch: pa.RecordBatch,
) -> Iterator[tasks.Columns]:
    """Bucket a batch's prefix entries. Pairs are compared at the smaller set's bitmap width."""
    sizes = batch["size"].to_numpy().astype(np.int64)
    tokens, offsets = arrays.from_binary(batch["prefix"], "u8")
    row_idx, positions = arrays.parent_indices(np.diff(offsets)), arrays.concat_ranges(
        0, np.diff(offsets)
    )
    doc_ids, places, roles = (
        batch[name].to_numpy() for name in ("doc_id", "place", "role")
    )

    num_slices = slices.value[counter_index(tokens)].astype(np.int64)
    num_replicas = np.minimum(num_slices, np.where(roles[row_idx] & ASKS, effort, 1))
    row_idx, positions, tokens, num_slices = (
        np.repeat(column, num_replicas)
        for column in (row_idx, positions, tokens, num_slices)
    )
    salt = (
        arrays.mix64(
            (arrays.mix64(doc_ids) + places.astype(np.uint64))[row_idx] + tokens
        )
        >> 2
    )
    slice_idx = (
        salt.view(np.int64) + arrays.concat_ranges(0, num_replicas)
    ) % num_slices
    tokens = arrays.mix64(tokens + arrays.mix64(slice_idx))

    min_width_idx = filters.grade(filters.smallest_match(sizes))
    max_width_idx = filters.grade(sizes)
    for width_idx in range(min_width_idx.min(), max_width_idx.max() + 1):
        uses_width = (min_width_idx <= width_idx) & (width_idx <= max_width_idx)
        selected = np.flatnonzero(uses_width[row_idx])
        set_idx = row_idx[selected]
        entries = np.empty(len(selected), _prefix_entry_dtype(width_idx))
        entries["token"], entries["role"] = tokens[selected] >> 33, roles[set_idx]
        entries["size"], entries["rest"] = (
            sizes[set_idx],
            sizes[set_idx] - positions[selected],
        )
        entries["doc_id"], entries["place"] = doc_ids[set_idx], places[set_idx]
        entries["sees_all"] = num_slices[selected] <= effort
        bitmaps = _fold_bitmaps(batch["bitmap"].filter(uses_width), WIDTHS[width_idx])
        entries["bitmap"] = bitmaps[(np.cumsum(uses_width) - 1)[set_idx]]
        yield tasks.pack_records(
            entries, tokens[selected] % buckets * len(WIDTHS) + width_idx
        )


def _fold_bitmaps(bitmaps: pa.Array, width: int) -> np.ndarray:
    """XOR-fold bitmaps to `width` words, which is equivalent to building them at that width."""
    words, offsets = arrays.from_binary(bitmaps, "u8")
    folded = np.bitwise_xor.reduceat(words.reshape(-1, width), offsets[:-1] // width)
    return folded.view(f"V{8 * width}").ravel()


def _join_bucket(
    filters: JaccardFilters, limit: int, bucket: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    width_idx = bucket % len(WIDTHS)
    index = _InvertedIndex(
        tasks.unpack_records(
            pa.Table.from_batches(batches), _prefix_entry_dtype(width_idx)
        ),
        filters,
        width_idx,
    )
    all_probes = np.flatnonzero(index.roles & ASKS)
    for start in range(0, len(all_probes), _PROBE_BATCH_SIZE):
        probes = all_probes[start : start + _PROBE_BATCH_SIZE]
        low, high = index.by_length(probes)
        candidate_counts = np.zeros(len(probes), int)
        # Stop a probe once it exceeds the limit, so a group of duplicates takes linear time.
        while len(active := np.flatnonzero((low < high) & (candidate_counts <= limit))):
            scan_lengths = np.minimum(
                high[active] - low[active], _PAIR_BATCH_SIZE // len(active)
            )
            probe = np.repeat(active, scan_lengths)
            other = arrays.concat_ranges(low[active], scan_lengths)
            low[active] += scan_lengths
            passing = index.passing(probes[probe], other)
            probe, other = probe[passing], other[passing]
            run_starts, run_lengths = arrays.find_runs(probe)
            within_limit = (
                arrays.concat_ranges(candidate_counts[probe[run_starts]], run_lengths)
                < limit
            )
            candidate_counts[probe[run_starts]] += run_lengths
            yield [
                *index.ids(probes[probe[within_limit]]),
                *index.ids(other[within_limit]),
            ]
        truncated = probes[(candidate_counts > limit) | ~index.sees_all[probes]]
        yield [*index.ids(truncated), *[pa.nulls(len(truncated), pa.int64())] * 2]


class _InvertedIndex:
    """Inverted index over a bucket's prefix entries, sorted by token and set size."""

    def __init__(self, entries: np.ndarray, filters: JaccardFilters, width_idx: int):
        keys = entries["token"].astype(np.int64) << 32 | entries["size"]
        order = np.argsort(keys)
        self.filters = filters
        self.grade = width_idx
        self.keys = keys[order]
        self.doc_ids, self.places, self.sizes, self.rests = (
            entries[name][order].astype(np.int64)
            for name in ("doc_id", "place", "size", "rest")
        )
        self.roles = entries["role"][order]
        self.sees_all = entries["sees_all"][order]
        self.bitmaps = (
            entries["bitmap"][order]
            .view(np.uint64)
            .reshape(-1, WIDTHS[width_idx])
            .T.copy()
        )
        self.reach = filters.largest_match(self.sizes, self.rests)
        self.accepts = np.where(self.roles & ANSWERS, self.reach, 0)

    def ids(self, entry_idx: np.ndarray) -> list[np.ndarray]:
        return [self.doc_ids[entry_idx], self.places[entry_idx]]

    def by_length(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each probe's posting list range that passes its length and positional filters."""
        token_keys = self.keys[probes] - self.sizes[probes]
        low = np.searchsorted(
            self.keys, token_keys + self.filters.smallest_match(self.sizes[probes])
        )
        return low, np.searchsorted(self.keys, token_keys + self.reach[probes], "right")

    def passing(self, probe: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Return indices of pairs that pass the remaining filters, sorted by probe and distance."""
        is_eligible = self.sizes[probe] <= self.accepts[other]
        pair_idx = np.flatnonzero(
            is_eligible & (self.doc_ids[other] <= self.doc_ids[probe])
        )
        probe, other = probe[pair_idx], other[pair_idx]
        hamming_distance = np.zeros(len(pair_idx), np.int16)
        for words in self.bitmaps:
            hamming_distance += np.bitwise_count(words[probe] ^ words[other])
        size_sums = self.sizes[probe] + self.sizes[other]
        candidates = np.flatnonzero(
            hamming_distance <= size_sums - 2 * self.filters.overlap(size_sums)
        )
        candidates = candidates[
            np.lexsort((hamming_distance[candidates], probe[candidates]))
        ]
        probe = probe[candidates]
        other = other[candidates]
        is_earlier = self.doc_ids[other] < self.doc_ids[probe]
        is_earlier |= self.places[other] < self.places[probe]
        min_sizes = np.minimum(self.sizes[probe], self.sizes[other])
        return pair_idx[
            candidates[is_earlier & (self.filters.grade(min_sizes) == self.grade)]
        ]
