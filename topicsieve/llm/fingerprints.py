"""Document fingerprints from statistically improbable features (Roussev, "Data Fingerprinting with
Similarity Digests", 2010).

Each 64-byte window is ranked by how rare its entropy is in the corpus. Windows that are the rarest
in many overlapping neighbourhoods are selected as features. Features are inserted in text order
into a chain of small Bloom filters, and two chains are compared by their bit overlap.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from topicsieve.llm import arrays, tasks
from topicsieve.llm.frames import sanitize_text

WINDOW = 64

# Entropy is quantized to thousandths of a window's maximum. Windows outside the usable range, such
# as padding and character tables, occur in unrelated texts and are never selected as features.
ENTROPY_CLASSES = 1001
USABLE_ENTROPY = range(101, 991)

# A feature must be the rarest window in at least this many runs of `WINDOW` consecutive windows.
POPULARITY_THRESHOLD = 16

# Each 2,048-bit Bloom filter stores up to 160 features using five hash functions.
FILTER_FEATURES = 160
FILTER_HASHES = 5
FILTER_BITS = 2048

# Noise floor for bit overlap, in standard deviations above the overlap expected by chance.
NOISE_DEVIATIONS = 3

_INVALID_CLASS = ENTROPY_CLASSES

# Entropy decrease per additional occurrence of a byte, in units of 1/1,024 of a class. Integers
# keep the rolling sum exact, so a window's class does not depend on the preceding data.
_BYTE_COUNTS = np.arange(WINDOW + 1)
_ENTROPY_TERMS = _BYTE_COUNTS * np.log2(np.maximum(_BYTE_COUNTS, 1))
_ENTROPY_DELTAS = np.diff(
    np.rint(_ENTROPY_TERMS / _ENTROPY_TERMS[-1] * 1000 * 1024)
).astype(np.int32)


def entropy_ranks(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Rank entropy classes by frequency across all windows in the corpus, with 0 the rarest.

    Fingerprints are only comparable when built with the same ranks, so store the ranks with them.
    Ties, including all classes of an empty DataFrame, are broken by entropy.
    """

    def update_counts(counts, batch):
        data, offsets = arrays.from_binary(batch[0])
        counts += np.bincount(
            _entropy_classes(data, offsets), minlength=_INVALID_CLASS + 1
        )[:_INVALID_CLASS]

    counts = tasks.ArrayAggregator(ENTROPY_CLASSES).over(
        docs.select(sanitize_text(text_col).alias("text")), update_counts
    )
    return np.argsort(np.argsort(counts, kind="stable"))


def fingerprint(text: Column | str, ranks: np.ndarray) -> Column:
    """Compute the full text's Bloom filter chain as binary: 256 bytes per roughly 9 kB of text.

    Identical texts have identical fingerprints. Null or empty text gives an empty fingerprint.
    Text too short or uniform to have features is hashed as a single feature, so it only matches
    exact duplicates.
    """
    usable_ranks = np.full(_INVALID_CLASS + 1, _INVALID_CLASS)
    usable_ranks[USABLE_ENTROPY] = ranks[USABLE_ENTROPY]
    return tasks.apply_arrow_udf(
        lambda texts: _build_filter_chains(texts, usable_ranks),
        "binary",
        sanitize_text(text),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of features that two fingerprints share, from 0 to 1.

    The score is symmetric and is 1 for identical fingerprints. An empty or null fingerprint only
    matches another empty or null one.
    """

    def score_pairs(left_chains, right_chains):
        pairs = zip(left_chains.to_pylist(), right_chains.to_pylist(), strict=True)
        return pa.array(
            [_chain_similarity(a or b"", b or b"") for a, b in pairs], pa.float64()
        )

    return tasks.apply_arrow_udf(score_pairs, "double", left, right)


def _entropy_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the entropy class of the window at each byte, or `_INVALID_CLASS` if truncated."""
    matches_before, matches_after = np.zeros((2, len(data) + WINDOW), np.uint8)
    for distance in range(1, min(WINDOW, len(data))):
        is_equal = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_before[distance : len(data)] += is_equal
        matches_after[: len(is_equal)] += is_equal

    # Rolling update: add the incoming byte's contribution and subtract the outgoing byte's.
    deltas = _ENTROPY_DELTAS.take(matches_before)
    deltas[WINDOW:] -= _ENTROPY_DELTAS.take(matches_after[: len(data)])
    classes = 1000 - (np.cumsum(deltas, dtype=np.int32)[WINDOW - 1 : -1] >> 10)
    tail_lengths = np.minimum(np.diff(offsets), WINDOW - 1)
    classes[arrays.concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = (
        _INVALID_CLASS
    )
    return classes


def _feature_starts(
    data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the offsets of windows meeting `POPULARITY_THRESHOLD`. Ties go to the leftmost."""
    invalid_key = _INVALID_CLASS << 32
    keys = np.full(WINDOW - 1 + len(data), invalid_key)
    keys[WINDOW - 1 :] = (ranks << 32).take(
        _entropy_classes(data, offsets)
    ) | np.arange(len(data))
    min_keys = arrays.sliding_min(keys, WINDOW)
    run_starts, run_lengths = arrays.find_runs(min_keys)
    feature_keys = min_keys[run_starts[run_lengths >= POPULARITY_THRESHOLD]]
    return feature_keys[feature_keys < invalid_key] & 0xFFFFFFFF


def _features(texts: pa.Array, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's text index and hash, in text order and deduplicated per text."""
    data, offsets = arrays.from_binary(texts)
    starts = _feature_starts(data, offsets, ranks)
    sizes = np.diff(offsets)
    is_featureless = (np.diff(np.searchsorted(starts, offsets)) == 0) & (sizes > 0)
    starts = np.sort(np.concatenate([starts, offsets[:-1][is_featureless]]))
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    hashes = arrays.span_hashes(
        data, starts, np.where(is_featureless[text_idx], sizes[text_idx], WINDOW)
    )
    first_seen = np.sort(
        np.unique(hashes + arrays.mix64(text_idx), return_index=True)[1]
    )
    return text_idx[first_seen], hashes[first_seen]


def _build_filter_chains(texts: pa.Array, ranks: np.ndarray) -> pa.Array:
    text_idx, hashes = _features(texts, ranks)
    counts = np.bincount(text_idx, minlength=len(texts))
    filter_offsets = arrays.lengths_to_offsets(-(-counts // FILTER_FEATURES))
    filter_idx = (
        filter_offsets[text_idx] + arrays.concat_ranges(0, counts) // FILTER_FEATURES
    )
    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for _ in range(FILTER_HASHES):
        hashes, bit_idx = np.divmod(hashes, FILTER_BITS)
        bits[filter_idx, bit_idx] = True
    return arrays.to_binary(np.packbits(bits), filter_offsets * (FILTER_BITS // 8))


def _chain_similarity(left_chain: bytes, right_chain: bytes) -> float:
    """Average each filter's best match score in the other chain, weighted by its set bit count."""
    if left_chain == right_chain or not left_chain or not right_chain:
        return float(left_chain == right_chain)
    left, right = (
        np.frombuffer(chain, f"({FILTER_BITS // 64},)u8")
        for chain in (left_chain, right_chain)
    )
    overlap = np.array([np.bitwise_count(bits & right).sum(1) for bits in left], float)
    left_counts, right_counts = (
        np.bitwise_count(chain).sum(1, dtype=float) for chain in (left, right)
    )

    # The bit overlap of two unrelated filters follows a hypergeometric distribution.
    expected = np.outer(left_counts, right_counts) / FILTER_BITS
    variance = expected * np.outer(
        1 - left_counts / FILTER_BITS, 1 - right_counts / FILTER_BITS
    )
    noise_floor = expected + NOISE_DEVIATIONS * np.sqrt(variance)
    excess = np.maximum(overlap - noise_floor, 0)
    left_scores = (excess / np.maximum(left_counts[:, None] - noise_floor, 1)).max(1)
    right_scores = (excess / np.maximum(right_counts - noise_floor, 1)).max(0)
    return float(
        (left_scores @ left_counts + right_scores @ right_counts)
        / (left_counts.sum() + right_counts.sum())
    )
