"""Near-duplicate detection with Order MinHash (Marçais et al., "Locality-sensitive hashing for the
edit distance", 2019), verified by banded alignment.

Each text is represented as a sequence of word shingles, each labelled with its occurrence index.
For each hash function, the few shingles with the lowest hashes, in text order, form an LSH key.
Texts that share a key are candidate pairs. A pair becomes an edge if its edit similarity,
1 - edits / longer length, meets the threshold. Duplicate classes are the connected components.

Buckets are never expanded into all pairs. Members are first aligned with the bucket leader, which
resolves most duplicate groups. Texts that share too few shingles with other components to match
are then pruned, which resolves buckets that only share a passage. The rest are compared
exhaustively in tiles, so the result is the same as verifying every candidate pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnull,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from topicsieve.llm import arrays, frames, tasks
from topicsieve.llm.alignment import within_edit_distance
from topicsieve.llm.words import hash_words
from topicsieve.operators.components import connected_components
from topicsieve.operators.skew import lookup_join
from topicsieve.workspace import materialize

# Approximate number of shingles per slice of an unresolved bucket. A tile compares two slices.
SLICE_SHINGLES = 2**18

_HASH_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash parameters and methods for sketching and comparing texts.

    With the defaults, a pair at the threshold collides with a probability of about 0.3 for each
    of the 32 hash functions, giving a false negative rate of about 1 in 70,000.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    shingles_per_key: int = 3
    keys: int = 32

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    def sequences(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle hashes. Short texts with any words are padded to one shingle."""
        words, offsets = hash_words(texts)
        counts = np.diff(offsets)
        pad_size = self.shingle_words - 1
        starts = offsets[:-1] + pad_size * np.arange(len(counts))
        padded = np.zeros(len(words) + pad_size * len(counts), np.uint64)
        padded[arrays.concat_ranges(starts, counts)] = words
        shingles = padded[: len(padded) - pad_size]
        for shift in range(1, self.shingle_words):
            shingles = (
                shingles * arrays.GOLDEN_RATIO_64
                + padded[shift : shift + len(shingles)]
            )
        shingles, ends = arrays.mix64(shingles), starts + np.maximum(
            counts - pad_size, counts > 0
        )
        return [shingles[start:end] for start, end in zip(starts, ends, strict=True)]

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return the LSH keys of each text, or an empty list for a text without words."""
        sequences = self.sequences(texts)
        seeds = arrays.mix64(np.arange(1, self.keys + 1))
        multipliers = (seeds | 1).astype(np.uint32)[:, None]
        minima = [
            self._lowest(labelled(seq), multipliers) for seq in sequences if len(seq)
        ]
        keys = seeds[:, None]
        for shingles in (
            np.array(minima, np.uint64).reshape(-1, self.keys, self.shingles_per_key).T
        ):
            keys = arrays.mix64(keys + shingles)
        counts = self.keys * np.array([len(seq) > 0 for seq in sequences])
        return arrays.to_lists(
            keys.T.ravel().view(np.int64), arrays.lengths_to_offsets(counts)
        )

    def needed(self, max_length: int | np.ndarray) -> int | np.ndarray:
        """Return how many shingles of the longer sequence must match to meet the threshold."""
        numer, denom = (
            Fraction(str(self.threshold)).limit_denominator(10**6).as_integer_ratio()
        )
        return -(-max_length * numer // denom)

    def similar(self, first: np.ndarray, second: np.ndarray) -> bool:
        """Return whether the edit similarity of two sequences meets the threshold."""
        max_length = max(len(first), len(second))
        return within_edit_distance(first, second, max_length - self.needed(max_length))

    def _lowest(self, shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        """Return the shingles with the lowest hashes, in text order, for each hash function."""
        if len(shingles) <= self.shingles_per_key:
            return np.tile(np.resize(shingles, self.shingles_per_key), (self.keys, 1))
        positions = np.empty((self.keys, self.shingles_per_key), int)
        step = max(1, _HASH_BATCH_SIZE // len(shingles))
        for start in range(0, self.keys, step):
            hashes = multipliers[start : start + step] * shingles.astype(np.uint32)
            for min_positions in positions[start : start + step].T:
                min_positions[:] = hashes.argmin(1)
                hashes[np.arange(len(hashes)), min_positions] = 2**32 - 1
        return shingles[np.sort(positions)]


def labelled(shingles: np.ndarray) -> np.ndarray:
    """Combine each shingle hash with its occurrence index so that repeats hash differently."""
    sorted_hashes = np.sort(shingles)
    if not (sorted_hashes[1:] == sorted_hashes[:-1]).any():
        return shingles
    occurrences = np.empty(len(shingles), np.uint64)
    occurrences[np.argsort(shingles, kind="stable")] = arrays.concat_ranges(
        0, arrays.find_runs(sorted_hashes)[1]
    )
    return shingles + arrays.mix64(occurrences)


def near_duplicate_classes(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add `class_id`, the smallest `doc_id` in each row's near-duplicate class, and `class_size`.

    `docs` must have `doc_id` and `text`. Classes depend only on the text, so identical texts and
    duplicate rows always share a class. Null text is treated as empty, and a text without words
    matches only its exact duplicates. Rows with a null id are included; `class_id` is null if all
    ids in the class are null. Long texts are aligned without truncation, and empty input gives
    empty output. Existing columns with the output names are overwritten.
    """
    with frames.working_space(docs.sparkSession) as persist_result:
        nodes = _cluster_nodes(docs, method)
        classes = nodes.groupBy("component").agg(
            F.min("doc_id").alias("class_id"), F.sum("copies").alias("class_size")
        )
        classes = lookup_join(nodes, classes, ["component"], "inner")
        classes = persist_result(classes.select("node", "class_id", "class_size"))
    return frames.left_join_on(docs, classes, {"node": _node_id()})


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep only the row with the smallest id in each class of `near_duplicate_classes`.

    Ties between different texts with the same id are broken by text hash. Among duplicate rows,
    an arbitrary one is kept.
    """
    with frames.working_space(docs.sparkSession) as persist_result:
        min_doc = F.min(struct(isnull("doc_id"), "doc_id", "node")).alias("first")
        canonical = _cluster_nodes(docs, method).groupBy("component").agg(min_doc)
        canonical = persist_result(canonical.select("first.doc_id", "first.node"))

    # A struct join key makes the join null-safe. The join and deduplication share one shuffle.
    join_key = frames.unique_column_name(docs, "key")
    keyed_docs = docs.withColumn(join_key, struct("doc_id", _node_id().alias("node")))
    matched = keyed_docs.join(
        canonical.select(struct("*").alias(join_key)), join_key, "semi"
    )
    return matched.dropDuplicates([join_key]).drop(join_key)


def _node_id() -> Column:
    """Hash the text into a graph node id, so that identical texts share a node."""
    return xxhash64(frames.sanitize_text("text"))


def _cluster_nodes(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return each `node` with its `component`, smallest `doc_id` and row count (`copies`)."""
    texts = docs.select(
        "doc_id", _node_id().alias("node"), frames.sanitize_text("text").alias("text")
    )
    nodes = materialize(
        texts.withColumn(
            "keys", tasks.apply_arrow_udf(method.sketches, "array<long>", col("text"))
        )
        .groupBy("node")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            F.first("keys").alias("keys"),
        )
    )
    members = materialize(_shared_buckets(nodes))
    texts = texts.drop("doc_id").dropDuplicates(["node"])
    texts = materialize(texts.join(members.select("node").distinct(), "node"))
    components = connected_components(_links_to_leaders(members, texts, method))
    candidates = _filter_merge_candidates(
        _with_component(members.drop("leader"), components), texts, method
    )
    if not candidates.isEmpty():
        components = connected_components(
            _find_edges_by_tile(candidates, texts, method).union(components)
        )
    return _with_component(nodes.drop("keys"), components)


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    df = df.join(components, "node", "left")
    return df.withColumn("component", coalesce("component", "node"))


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return `key`, `node` and `leader` for each member of a bucket with multiple members."""
    members = nodes.select(explode("keys").alias("key"), "node")
    buckets = members.groupBy("key").agg(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    return lookup_join(
        members, buckets.filter(col("size") > 1).drop("size"), ["key"], "inner"
    )


def _links_to_leaders(
    members: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return verified member-to-leader edges, deferring pairs that share only one key."""

    def are_similar(left, right):
        return pa.array(
            map(method.similar, method.sequences(left), method.sequences(right))
        )

    pairs = (
        members.filter("node != leader")
        .groupBy("node", col("leader").alias("peer"))
        .count()
    )
    pairs = pairs.filter(col("count") > 1).drop("count")
    text_pairs = lookup_join(
        pairs, texts.toDF("peer", "other"), ["peer"], "inner"
    ).join(texts, "node")
    is_match = tasks.apply_arrow_udf(are_similar, "boolean", col("text"), col("other"))
    return text_pairs.filter(is_match).select("node", "peer")


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets that span multiple components."""
    is_mixed = (F.min("component") < F.max("component")).alias("is_mixed")
    mixed_buckets = members.groupBy("key").agg(is_mixed).filter("is_mixed")
    return materialize(lookup_join(members, mixed_buckets, ["key"], "left_semi"))


def _filter_merge_candidates(
    members: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Keep the members that could match a node in another component, and add their `length`.

    A member qualifies only if its component shares enough shingles with other components. The
    overlap is counted without joining on shingles, so common passages do not cause task skew.
    """

    def compute_shingles(batch):
        hashes = [
            labelled(sequence).view(np.int64) for sequence in method.sequences(batch)
        ]
        return pa.array(hashes, pa.list_(pa.int64()))

    members = _filter_mixed_buckets(members)
    if members.isEmpty():
        return members
    shingles = tasks.apply_arrow_udf(
        compute_shingles, "array<long>", col("text")
    ).alias("shingles")
    nodes = texts.join(members.select("node", "component").distinct(), "node")
    nodes = materialize(nodes.select("node", "component", shingles))

    # Count shared shingles per component: +1 for each distinct shingle, -1 for each exclusive one.
    postings = nodes.select(
        "component", explode("shingles").alias("shingle")
    ).distinct()
    freqs = postings.groupBy("shingle").agg(
        F.min("component").alias("one"), count("*").alias("n")
    )
    exclusive = freqs.filter("n = 1").select("one", lit(-1))
    deltas = postings.select("component", lit(1).alias("n")).union(exclusive)
    shared_counts = materialize(
        deltas.groupBy("component").agg(F.sum("n").alias("shared"))
    )

    lengths = nodes.select("node", "component", size("shingles").alias("length"))
    can_match = col("shared") >= floor(col("length") * method.threshold)
    candidates = lookup_join(lengths, shared_counts, ["component"], "inner").filter(
        can_match
    )
    return _filter_mixed_buckets(
        materialize(members.join(candidates.select("node", "length"), "node"))
    )


def _find_edges_by_tile(
    members: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Find enough edges to merge the same components as an all-pairs comparison in each bucket.

    Members of a bucket's largest component are needed only as match targets, not as probes.
    """
    component_sizes = members.groupBy("key", "component").agg(
        F.sum("length").alias("shingles")
    )
    buckets = component_sizes.groupBy("key").agg(
        F.max(struct("shingles", "component"))["component"].alias("largest"),
        ceil(F.sum("shingles") / SLICE_SHINGLES).alias("slices"),
        ceil((F.sum("shingles") - F.max("shingles")) / SLICE_SHINGLES).alias(
            "asking_slices"
        ),
    )
    members = lookup_join(members, buckets, ["key"], "inner")

    def explode_slices(count_col):
        return explode(F.sequence(lit(0), col(count_col) - 1))

    def assign_tiles(df, row, column, is_probe):
        df = df.select("*", row.alias("row"), column.alias("column"))
        tile = xxhash64("key", "row", "column").alias("tile")
        return df.select(tile, lit(is_probe).alias("asks"), "node", "component")

    probe_members = members.filter("component != largest")
    targets = assign_tiles(
        members, pmod("node", "slices"), explode_slices("asking_slices"), is_probe=False
    )
    probes = assign_tiles(
        probe_members,
        explode_slices("slices"),
        pmod("node", "asking_slices"),
        is_probe=True,
    )
    tiles = targets.union(probes).join(texts, "node")
    find_edges = partial(_find_tile_edges, method)
    return tasks.map_groups(
        tiles, "tile", find_edges, "node long, peer long", order=["node", "asks"]
    )


def _find_tile_edges(
    method: OrderMinHash, _tile: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    """Align each probe with the targets in other components that have enough shingle overlap."""
    tile = pa.concat_batches(list(batches))
    is_probe = np.array(tile["asks"])
    components = np.array(tile["component"])
    sequences = method.sequences(tile["text"])
    lengths = np.array([len(sequence) for sequence in sequences])
    uniques, codes = arrays.factorize(np.concatenate(sequences))
    offsets = arrays.lengths_to_offsets(lengths)
    edges = []
    for probe in np.flatnonzero(is_probe):
        is_eligible = ~is_probe & (components != components[probe])
        if not is_eligible.any():
            continue
        in_probe = np.zeros(len(uniques), np.int32)
        in_probe[codes[offsets[probe] : offsets[probe + 1]]] = 1
        margin = np.add.reduceat(in_probe[codes], offsets[:-1])
        margin = margin - method.needed(np.maximum(lengths, lengths[probe]))
        candidates = np.flatnonzero(is_eligible & (margin >= 0))
        for target in candidates[np.argsort(-margin[candidates])]:
            edge = components[probe], components[target]
            if edge[0] != edge[1] and method.similar(
                sequences[probe], sequences[target]
            ):
                edges.append(edge)
                components[components == edge[1]] = edge[0]
    yield list(np.array(edges, np.int64).reshape(-1, 2).T.copy())
