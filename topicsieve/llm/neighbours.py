"""Approximate nearest neighbour search over hash prefixes (Bawa et al., "LSH Forest", 2005).

Each tree is a sorted array of the vectors' hash codes, with one bit per random hyperplane, so
vectors that share a prefix form a contiguous range. A query descends to its longest prefix match
in each tree. The search then ascends all trees synchronously, one level at a time, collecting the
candidates that each shorter prefix adds.

The search stops once a vector as close as the current k-th neighbour would have been found with
the requested probability (Aumüller et al., "PUFFINN", 2019). Recall therefore needs no
per-dataset tuning: clustered data is searched quickly, while uniformly distributed data uses as
many candidates as necessary.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from topicsieve.llm import arrays, tasks
from topicsieve.operators.skew import broadcast_if_small
from topicsieve.workspace import materialize

# Hash code length in bits. The higher bits store the tree index.
DEPTH = 48
MAX_TREES = 2 ** (63 - DEPTH) - 1

# Batch sizes that bound a task's temporary arrays: vectors hashed or searched at once,
# (query, shard row) pairs per search batch, and elements per array operation.
_VECTOR_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 2**20
_VALUE_BATCH_SIZE = 2**16


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    trees: int = 128,
    shard_values: int = 2**20,
) -> DataFrame:
    """Find each query's approximate `k` nearest neighbours in `vectors` by Euclidean distance.

    Both inputs must have `vec_id` and `embedding`. Returns `query_id`, a 1-based `rank`, `vec_id`
    and the exact distance as `score`. Ties are broken by smallest id, and a query never matches
    its own id. Each true neighbour is found with a probability of at least `recall`.

    Rows with a null id are dropped, as are vectors that are null, zero, or contain a null or
    non-finite value. Only vectors of the same dimension are compared. Duplicate ids are resolved
    by keeping the lexicographically smallest vector. Other columns are ignored, and the result is
    empty if either input is empty.

    Each vector is indexed in one shard of about `shard_values` elements. A task builds a shard's
    forest and streams the queries through it in blocks, so cost scales with queries times shards.
    """
    if k < 1 or not 0 < recall < 1 or not 0 < trees <= MAX_TREES:
        raise ValueError("k and trees must be positive, and recall between 0 and 1")
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    shard_counts = vectors.groupBy("size").agg(
        ceil(F.sum("size") / shard_values).alias("shards")
    )
    shard_counts = broadcast_if_small(materialize(shard_counts))

    def assign_shards(df, shard_idx, is_query):
        df = (
            _dedup_by_id(df)
            .join(shard_counts, "size")
            .select("*", shard_idx.alias("number"))
        )
        shard = xxhash64("size", "number").alias("shard")
        return df.select(shard, lit(is_query).alias("is_query"), "vec_id", "embedding")

    index_rows = assign_shards(
        vectors, pmod(xxhash64("vec_id"), "shards"), is_query=False
    )
    query_rows = assign_shards(
        queries, explode(sequence(lit(0), col("shards") - 1)), is_query=True
    )
    matches = tasks.map_groups(
        index_rows.union(query_rows),
        "shard",
        partial(_search_shard, k, recall, trees),
        "query_id long, vec_id long, score double",
        order=["is_query", "vec_id"],
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class Forest:
    """LSH Forest index over the vectors of one shard."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int):
        self._ids = ids
        self._vectors = vectors
        self._trees = trees
        # Centre the hyperplanes on the median, since the data may be far from the origin.
        self._centre = np.median(vectors, axis=0)
        self._directions, self._radii = self._polar(vectors)
        rng = np.random.default_rng(0)
        self._planes = rng.standard_normal(
            (vectors.shape[1], trees * DEPTH), np.float32
        )

        hashes = self._hash_strings(self._directions)
        order = np.argsort(hashes, axis=1)
        self._rows = order.ravel().astype(np.int32)
        self._strings = np.take_along_axis(hashes, order, 1)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, recall: float
    ) -> Iterator[tasks.Columns]:
        """Yield query id, neighbour id and distance columns, nearest first for each query."""
        batch_size = min(_VECTOR_BATCH_SIZE, 1 + _PAIR_BATCH_SIZE // len(self._ids))
        for block in _batch_slices(len(queries), batch_size):
            yield self._search_block(query_ids[block], queries[block], k, recall)

    def _search_block(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, recall: float
    ) -> tasks.Columns:
        directions, radii = self._polar(queries)
        unvisited = self._ids != query_ids[:, None]
        active = np.ones(len(queries), bool)
        bounds = np.full(len(queries), np.inf)
        top_k = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        for depth, candidate_mask in self._ascent(directions, active):
            query_idx, row_idx = np.divmod(
                np.flatnonzero(candidate_mask & unvisited), len(self._ids)
            )
            unvisited &= ~candidate_mask

            # Prune most candidates with float32 cosines, then compute exact distances for the rest.
            cosines = _pairwise(
                np.vecdot, directions, query_idx, self._directions, row_idx
            )
            pruned = (
                self._least_squares(radii[query_idx], row_idx, cosines)
                > bounds[query_idx] ** 2
            )
            query_idx, row_idx = query_idx[~pruned], row_idx[~pruned]
            distances = _pairwise(
                _euclidean_distance, queries, query_idx, self._vectors, row_idx
            )
            new_matches = [query_idx, self._ids[row_idx], distances]

            query_idx, ids, distances = map(
                np.concatenate, zip(top_k, new_matches, strict=True)
            )
            order = np.lexsort((ids, distances, query_idx))
            rank = arrays.concat_ranges(1, arrays.find_runs(query_idx[order])[1])
            top_k = [column[order[rank <= k]] for column in (query_idx, ids, distances)]
            bounds[query_idx[order[rank == k]]] = distances[order[rank == k]]
            miss_probability = (
                1 - self._agreement(radii, bounds) ** depth
            ) ** self._trees
            active[miss_probability <= 1 - recall] = False
        return [query_ids[top_k[0]], *top_k[1:]]

    def _ascent(
        self, directions: np.ndarray, active: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each depth with a mask of the candidate rows it adds for each `active` query.

        A tree is first searched at the depth of its longest prefix match with the query, and is
        revisited only at depths where a hash adjacent to its current range matches.
        """
        hashes = self._hash_strings(directions)
        low = self._find(hashes.reshape(1, -1)).reshape(hashes.shape)
        high = low.copy()
        diff_bits = self._beside(hashes, low, high)
        for shift in range(int(diff_bits.min()).bit_length(), DEPTH + 1):
            if not active.any():
                return
            _, query_idx = matched = np.nonzero(active & (diff_bits >> shift == 0))
            if not len(query_idx):
                continue
            prefixes = hashes[matched] >> shift
            new_low, new_high = self._find((prefixes + [[0], [1]]) << shift)
            candidate_mask = np.zeros((len(directions), len(self._ids)), bool)
            self._mark(candidate_mask, query_idx, new_low, low[matched])
            self._mark(candidate_mask, query_idx, high[matched], new_high)
            low[matched], high[matched] = new_low, new_high
            diff_bits[matched] = self._beside(hashes[matched], new_low, new_high)
            yield DEPTH - shift, candidate_mask

    def _beside(
        self, hashes: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return the XOR of each hash with its longest prefix match outside its current range."""
        return (self._strings.take([low - 1, high], mode="clip") ^ hashes).min(0)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the insertion index of each hash in the flattened forest.

        The first hash in each column identifies its tree. Trees are searched one at a time
        because a single tree fits in the CPU cache and the whole forest does not.
        """
        tree_ids = hashes[0] >> DEPTH
        positions = np.empty_like(hashes)
        for start, count in zip(*arrays.find_runs(tree_ids), strict=True):
            block = slice(start, start + count)
            positions[:, block] = self._strings[tree_ids[start]].searchsorted(
                hashes[:, block]
            )
        return positions + tree_ids * len(self._ids)

    def _mark(
        self,
        candidate_mask: np.ndarray,
        query_idx: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        """Mark the rows in each query's tree range, in batches since duplicates make ranges long."""
        lengths = ends - starts
        flat_mask = candidate_mask.reshape(-1)
        for start, count in zip(
            *arrays.find_runs(np.cumsum(lengths) // _VALUE_BATCH_SIZE), strict=True
        ):
            block = slice(start, start + count)
            row_idx = self._rows[arrays.concat_ranges(starts[block], lengths[block])]
            flat_mask[
                np.repeat(query_idx[block] * len(self._ids), lengths[block]) + row_idx
            ] = True

    def _polar(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's unit direction and distance from the centre."""
        centred = vectors - self._centre
        radii = np.linalg.norm(centred, axis=1)
        return (centred / np.where(radii > 0, radii, 1)[:, None]).astype(
            np.float32
        ), radii

    def _hash_strings(self, directions: np.ndarray) -> np.ndarray:
        """Return the hash codes as an array of shape (trees, vectors)."""
        packed = np.zeros((len(directions), self._trees, 8), np.uint8)
        for block in _batch_slices(len(directions), _VECTOR_BATCH_SIZE):
            sign_bits = np.packbits(directions[block] @ self._planes > 0)
            packed[block, :, -DEPTH // 8 :] = sign_bits.reshape(
                -1, self._trees, DEPTH // 8
            )
        return (packed.view(">i8")[..., 0] | np.arange(self._trees) << DEPTH).T.copy()

    def _least_squares(
        self, radii: np.ndarray, row_idx: np.ndarray, cosines: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on each squared distance, allowing for cosine rounding error."""
        tolerance = (self._vectors.shape[1] + 4) * float(np.finfo(np.float32).eps)
        row_radii = self._radii[row_idx]
        return (1 - tolerance) * (
            radii**2 + row_radii**2
        ) - 2 * radii * row_radii * cosines

    def _agreement(self, radii: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Return each query's minimum per-bit collision probability within the given distance."""
        worst_radii = np.sqrt(np.maximum(radii**2 - distances**2, 0))
        worst_radii = worst_radii.clip(self._radii.min(), self._radii.max())
        cosines = np.full(len(radii), -1.0)
        denom = 2 * radii * worst_radii
        np.divide(
            radii**2 + worst_radii**2 - distances**2,
            denom,
            out=cosines,
            where=denom > 0,
        )
        return np.where(distances == 0, 1, 1 - np.arccos(cosines.clip(-1, 1)) / np.pi)


def _batch_slices(count: int, batch_size: int) -> Iterator[slice]:
    return (slice(start, start + batch_size) for start in range(0, count, batch_size))


def _euclidean_distance(firsts: np.ndarray, seconds: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(firsts - seconds).sum(1))


def _pairwise(
    metric: Callable[[np.ndarray, np.ndarray], np.ndarray],
    queries: np.ndarray,
    query_idx: np.ndarray,
    vectors: np.ndarray,
    row_idx: np.ndarray,
) -> np.ndarray:
    """Compute `metric` for each (`query_idx`, `row_idx`) pair in cache-sized batches."""
    results = np.empty(len(row_idx))
    for block in _batch_slices(len(row_idx), 1 + _VALUE_BATCH_SIZE // vectors.shape[1]):
        results[block] = metric(
            queries.take(query_idx[block], 0), vectors.take(row_idx[block], 0)
        )
    return results


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_zero = forall("embedding", lambda value: value == 0)
    valid_vectors = vectors.filter(isnotnull("vec_id") & is_finite & ~is_zero)
    size = F.size("embedding").alias("size")
    return valid_vectors.select(col("vec_id").cast("long"), "embedding", size)


def _dedup_by_id(vectors: DataFrame) -> DataFrame:
    min_vector = F.min(struct("embedding", "size")).alias("smallest")
    return vectors.groupBy("vec_id").agg(min_vector).select("vec_id", "smallest.*")


def _search_shard(
    k: int, recall: float, trees: int, _shard: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    """Index the shard's vectors, which precede the queries, then search each incoming query block."""
    forest = None
    for is_query, blocks in groupby(
        _iter_vector_blocks(batches), lambda block: block[0]
    ):
        if not is_query:
            _, ids, vectors = zip(*blocks, strict=True)
            forest = Forest(np.concatenate(ids), np.concatenate(vectors), trees)
        elif forest is not None:
            for _, ids, vectors in blocks:
                yield from forest.search(ids, vectors, k, recall)


def _iter_vector_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
    """Yield (is_query, ids, vector matrix) for each contiguous run of index or query rows."""
    for batch in batches:
        is_query = np.array(batch["is_query"])
        for start, length in zip(*arrays.find_runs(is_query), strict=True):
            block = batch.slice(start, length)
            vectors = np.array(block["embedding"].flatten(), float).reshape(length, -1)
            yield is_query[start], block["vec_id"].to_numpy(), vectors
