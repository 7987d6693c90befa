"""Test fingerprint feature selection against a reference, and check similarity scores."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import make_df
from topicsieve.llm import arrays, fingerprints
from topicsieve.llm.fingerprints import (
    entropy_ranks,
    fingerprint,
    fingerprint_similarity,
)


def score_pairs(spark, pairs):
    df = with_conflicting_columns(make_df(spark, "text string, other string", pairs))
    ranks = entropy_ranks(df)
    df = df.withColumns({name: fingerprint(name, ranks) for name in ("text", "other")})
    return df.withColumn("score", fingerprint_similarity(df.text, df.other)).collect()


def test_feature_selection_matches_brute_force():
    generator = TextGenerator(1)
    texts = [generator.text(count) for count in (90, 3, 0, 14, 200)] + ["ab" * 90]
    data, offsets = arrays.from_binary(pa.array(texts))
    classes = fingerprints._entropy_classes(data, offsets)
    ranks = np.append(np.random.default_rng(1).permutation(1001), 1001)

    min_rank_counts = Counter()
    for doc_start, doc_end in zip(offsets, offsets[1:], strict=False):
        window_starts = range(doc_start, doc_end - 63)
        for start in window_starts:
            probabilities = [
                count / 64 for count in Counter(data[start : start + 64]).values()
            ]
            entropy = -sum(p * math.log2(p) for p in probabilities)
            assert classes[start] == pytest.approx(1000 * entropy / 6, abs=1.01)
        for start in range(doc_start - 63, doc_end):
            if candidates := [
                pos for pos in range(start, start + 64) if pos in window_starts
            ]:
                min_rank_counts[
                    min(candidates, key=lambda pos: ranks[classes[pos]])
                ] += 1
    expected = sorted(start for start, count in min_rank_counts.items() if count >= 16)
    assert fingerprints._feature_starts(data, offsets, ranks).tolist() == expected


def test_most_frequent_entropy_class_ranks_last(spark):
    ranks = entropy_ranks(
        make_documents_df(spark, [(1, "a" * 5000), (2, "ab" * 500), (3, None)])
    )
    assert (ranks[0], ranks[167]) == (1000, 999)


def test_similarity_approximates_overlap_and_is_symmetric(spark):
    generator = TextGenerator(2)
    overlaps = [1, 0.9, 0.5, 0.25, 0]
    text = generator.text(1200)
    other = generator.text(1200)
    split_points = [int(overlap * len(text)) for overlap in overlaps]
    pairs = [(text, text[:pos] + other[pos : len(text)]) for pos in split_points]
    scores = [
        row.score for row in score_pairs(spark, pairs + [pair[::-1] for pair in pairs])
    ]
    assert scores[:5] == pytest.approx(overlaps, abs=0.12)
    assert scores[:5] == pytest.approx(scores[5:])


def test_fingerprint_does_not_truncate_long_text(spark):
    generator = TextGenerator(3)
    text = generator.text(200_000)
    (row,) = score_pairs(spark, [(text, text[:-2000] + generator.text(300))])
    assert len(row.text) > 100 * 256 and row.text != row.other and 0.99 < row.score < 1


def test_edge_case_texts_match_only_exact_duplicates(spark):
    pairs = [(left, right) for left in EDGE_CASE_TEXTS for right in EDGE_CASE_TEXTS]
    for (left, right), row in zip(pairs, score_pairs(spark, pairs), strict=True):
        assert row.score == (row.text == row.other) == ((left or "") == (right or ""))
        assert bool(row.text) == bool(left)


def test_empty_input_returns_no_rows(spark):
    assert score_pairs(spark, []) == []
