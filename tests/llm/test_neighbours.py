"""Test the recall of the forest index against brute-force nearest neighbour search."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import with_conflicting_columns
from topicsieve.llm.neighbours import Forest, nearest_neighbours

RNG = np.random.default_rng(1)
NOISE = RNG.standard_normal((6000, 32))
POINT_CLOUDS = {
    "sphere": NOISE / np.linalg.norm(NOISE, axis=1, keepdims=True),
    "far clusters": 500
    + 10 * RNG.standard_normal((30, 32)).repeat(200, axis=0)
    + NOISE,
    "mixed lengths": NOISE * RNG.lognormal(size=(6000, 1)),
}


def make_vectors_df(spark, rows):
    ids, vectors = zip(*rows, strict=True) if rows else ((), ())
    columns = [pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.float32()))]
    return with_conflicting_columns(
        spark.createDataFrame(pa.table(columns, ["vec_id", "embedding"]))
    )


def group_by_query(result_df):
    results = defaultdict(list)
    for row in result_df.orderBy("query_id", "rank").collect():
        results[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(results[row.query_id])
    return dict(results)


def recall(results, vectors):
    """Compute recall@10, asserting that the returned distances are exact and in ascending order."""
    hits = 0
    for query_id, neighbours in results.items():
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = math.inf
        ids, scores = map(list, zip(*neighbours, strict=True))
        assert len(set(ids)) == 10 and scores == sorted(scores)
        assert scores == pytest.approx(distances[ids], rel=1e-14)
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    return hits / len(results) / 10


@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_meets_recall_target_across_distributions(spark, cloud):
    vectors = POINT_CLOUDS[cloud].astype(np.float32)
    df = make_vectors_df(spark, list(enumerate(vectors)))
    results = group_by_query(
        nearest_neighbours(df, df.filter("vec_id % 50 = 0"), shard_values=10**5)
    )
    assert len(results) == 120 and recall(results, vectors.astype(float)) >= 0.95


def test_breaks_ties_between_duplicates_by_smallest_id(spark):
    df = make_vectors_df(
        spark, [(i, [1, 2, 3] if i % 2 else [i, 0, 9]) for i in range(900)]
    )
    results = group_by_query(
        nearest_neighbours(df, df.filter("vec_id = 5"), k=3, shard_values=500)
    )
    assert results == {5: [(1, 0), (3, 0), (7, 0)]}


def test_distinguishes_distances_below_float32_precision():
    vectors = NOISE[:20].repeat(30, axis=0) + 1e-9 * NOISE[:600]
    ids = np.arange(len(vectors))
    results = defaultdict(list)
    for batch in Forest(ids, vectors, trees=16).search(ids, vectors, k=10, recall=0.95):
        for query_id, vec_id, score in zip(*batch, strict=True):
            results[query_id].append((vec_id, score))
    assert len(results) == 600 and recall(results, vectors) == 1


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [-math.inf, 1]]
    rows = [
        (1, [3, 0]),
        (2, [0, 4]),
        (2, [0, 4]),
        (2, [9, 9]),
        (3, [-3, 0]),
        (4, [1, 1, 1]),
    ]
    rows = make_vectors_df(
        spark, [*rows, (None, [3, 0]), *enumerate(invalid_vectors, 10)]
    )
    expected = {1: [(2, 5), (3, 6)], 2: [(1, 5), (3, 5)], 3: [(2, 5), (1, 6)]}
    assert group_by_query(nearest_neighbours(rows, rows)) == expected


def test_empty_input_returns_no_rows(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1])])
    assert (
        group_by_query(nearest_neighbours(empty_df, single_row_df))
        == group_by_query(nearest_neighbours(single_row_df, empty_df))
        == {}
    )
