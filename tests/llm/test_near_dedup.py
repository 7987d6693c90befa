"""Test near-duplicate classes against a brute-force pairwise edit distance comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    edit_distance,
    words_of,
)
from topicsieve.llm import near_dedup
from topicsieve.llm.alignment import within_edit_distance
from topicsieve.llm.near_dedup import (
    OrderMinHash,
    drop_near_duplicates,
    near_duplicate_classes,
)


def brute_force(texts):
    """Return, for each text, the index of the first text in its near-duplicate class."""
    shingles = [
        [tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, bool(words)))]
        for words in map(words_of, texts)
    ]
    shingle_counts, class_ids = [Counter(seq) for seq in shingles], list(
        range(len(texts))
    )
    for i, j in itertools.combinations(range(len(texts)), 2):
        max_len = max(len(shingles[i]), len(shingles[j]))
        if class_ids[i] != class_ids[j] and (
            (texts[i] or "") == (texts[j] or "")
            or 5 * (shingle_counts[i] & shingle_counts[j]).total() >= 4 * max_len > 0
            and 5 * edit_distance(shingles[i], shingles[j]) <= max_len
        ):
            min_id, max_id = sorted([class_ids[i], class_ids[j]])
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return class_ids


def get_class_ids(spark, texts):
    rows = (
        near_duplicate_classes(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    sizes = Counter(row.class_id for row in rows)
    assert all(
        row.class_size == sizes[row.class_id] and row.node == "node" for row in rows
    )
    return [row.class_id for row in rows]


def make_near_duplicate_texts(seed):
    """Generate groups near the threshold, an edit chain, and overlapping and reordered texts."""
    generator, texts = TextGenerator(seed), []
    for size in (3, 6, 12, 40, 60, 90):
        base = generator.text(size)
        texts += [
            generator.edited(base, generator.randint(0, 1 + size // 15))
            for _ in range(10)
        ]
    for _ in range(12):
        texts.append(generator.edited(texts[-1], 2))
    passage = generator.text(50)
    halves = [generator.text(40), generator.text(40)]
    texts += [
        f"{passage} {generator.text(generator.randint(3, 40))}" for _ in range(40)
    ]
    texts += [
        " ".join(halves),
        " ".join(halves[::-1]),
        "ho " * 50,
        "ho " * 55,
        "ho " * 120,
    ]
    generator.shuffle(texts)
    return texts + EDGE_CASE_TEXTS * 2


@pytest.mark.parametrize(
    "symbols, longest, trials", [(2, 12, 600), (5, 40, 200), (4, 400, 6)]
)
def test_banded_edit_distance_matches_full_matrix(symbols, longest, trials):
    rng = random.Random(longest)
    for _ in range(trials):
        pair = [
            rng.choices(range(symbols), k=rng.randint(0, longest)) for _ in range(2)
        ]
        distance = edit_distance(*pair)
        for limit in {0, max(0, distance - 1), distance, distance + 1, longest - 1}:
            assert within_edit_distance(*map(np.array, pair), limit) == (
                distance <= limit
            )


def test_sketches_depend_on_order_and_repetition_but_not_on_batch():
    generator = TextGenerator(1)
    minhash = OrderMinHash()
    parts = [generator.text(300) for _ in range(6)]
    texts = [
        " ".join(parts),
        " ".join(parts).upper(),
        " ".join(parts[::-1]),
        " ".join(parts * 4),
    ]
    keys = minhash.sketches(pa.array(["", *texts])).to_pylist()
    uppercased, reordered, repeated = (
        len(set(keys[1]) & set(other)) for other in keys[2:]
    )
    assert keys[0] == [] and uppercased == 32 and reordered < 6 and repeated < 6
    assert minhash.sketches(pa.array(texts[2:3])).to_pylist() == keys[3:4]


def test_classes_match_brute_force(spark):
    texts = make_near_duplicate_texts(1)
    assert get_class_ids(spark, texts) == brute_force(texts)


def test_small_tiles_find_all_classes_without_leader_edges(spark, monkeypatch):
    empty_edges_df = spark.range(0).selectExpr("id AS node", "id AS peer")
    monkeypatch.setattr(near_dedup, "_links_to_leaders", lambda *_: empty_edges_df)
    monkeypatch.setattr(near_dedup, "SLICE_SHINGLES", 300)
    texts = make_near_duplicate_texts(2)
    assert get_class_ids(spark, texts) == brute_force(texts)


def test_keeps_one_row_per_class_with_long_texts_large_groups_and_edge_case_ids(spark):
    generator = TextGenerator(3)
    long_text = generator.text(100_000)
    base = generator.text(150)
    rows = [
        (1, long_text),
        (2, generator.edited(long_text, 30)),
        (3, long_text[:400_000] + generator.text(40_000)),
    ]
    rows += [
        (None, base),
        *((doc_id, generator.edited(base, 2)) for doc_id in range(10, 1500)),
    ]
    rows += [
        (4, "twice"),
        (4, "twice"),
        (4, "same id"),
        (None, "no id"),
        (5, None),
        (6, ""),
    ]
    docs = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [row.doc_id for row in deduped_df.orderBy("doc_id").collect()] == [
        None,
        1,
        3,
        4,
        4,
        5,
        10,
    ]


def test_empty_input_returns_no_rows(spark):
    assert get_class_ids(spark, []) == []
