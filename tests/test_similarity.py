"""Tests for one-edit search and connected components against brute-force implementations."""

import itertools
import random
from collections import Counter

from tests import brute_force
from tests.compare import assert_same, bag
from tests.support import make_df, make_keys_df
from topicsieve.misses.causes import suggest_keys
from topicsieve.operators import edits
from topicsieve.operators.components import connected_components
from topicsieve.upkeep.inspection import similar_key_groups

# Characters that take one, two and four bytes in UTF-8.
ALPHABET = "aä\N{PACKAGE}"


def get_suggestions(spark, misses, keys):
    misses_df = make_df(
        spark, "message string, miss_count bigint", [(text, 1) for text in misses]
    )
    return bag(
        suggest_keys(misses_df, make_keys_df(spark, *keys)), "message", "suggested_key"
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_match_edit_distance_for_all_short_strings(spark, either_size):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product(ALPHABET, repeat=length)
    ]
    misses, keys = texts[::2], texts[1::2]
    expected = Counter((a, b) for a in misses for b in keys if edit_distance(a, b) == 1)

    assert_same(Counter(brute_force.one_edit_pairs(misses, keys)), expected)
    assert_same(get_suggestions(spark, misses, keys), expected)


def test_finds_edits_at_every_position_and_around_chunk_boundaries(spark):
    rng = random.Random(3)
    boundaries = [
        chunk_size * num_chunks
        for chunk_size in edits.CHUNK_SIZES
        for num_chunks in (1, 2)
    ]
    lengths = [boundary + delta for boundary in boundaries for delta in (-2, -1, 0, 1)]
    keys = {"".join(rng.choices(ALPHABET, k=length)) for length in lengths}
    misses = {
        key[:position] + inserted + key[position + num_removed :]
        for key in keys
        for position in range(len(key) + 1)
        for inserted, num_removed in (("x", 0), ("x", 1), ("", 1), ("xx", 1), ("", 2))
    } - keys

    expected = Counter(brute_force.one_edit_pairs(misses, keys))
    assert 0 < len(expected) < len(misses)
    assert_same(get_suggestions(spark, misses, keys), expected)


def test_long_strings_are_compared_without_truncation(spark):
    key = "ä" * 20_000
    one_edit = [key[:-1], key + "x", key[:9_999] + "x" + key[10_000:]]
    two_edits = [key[:-2], "x" + key[2:] + "x"]
    assert get_suggestions(spark, one_edit + two_edits, [key]) == Counter(
        (text, key) for text in one_edit
    )


def test_keys_differing_at_one_position_are_grouped_with_linear_edge_count(spark):
    keys_df = make_keys_df(spark, *(f"code-{chr(0x4E00 + i)}" for i in range(2_000)))

    assert edits.build_one_edit_edges(edits.with_text_ids(keys_df)).count() == 1_999
    groups = bag(similar_key_groups(keys_df), "group_key", "group_size")
    assert groups == {(f"code-{chr(0x4E00)}", 2_000): 2_000}


def test_components_of_long_chains_and_sparse_graph(spark):
    rng = random.Random(5)
    sorted_chain = itertools.pairwise(range(300))
    shuffled_chain = itertools.pairwise(rng.sample(range(300, 600), 300))
    sparse_edges = [
        (rng.randrange(600, 1_000), rng.randrange(600, 1_000)) for _ in range(250)
    ]
    assert_components(
        spark, [*sorted_chain, *shuffled_chain, *sparse_edges, *sparse_edges, (-1, -1)]
    )


def test_components_with_high_degree_node(spark, large_tables):
    assert_components(spark, [(1_000, node) for node in range(2_000)])


def assert_components(spark, edges):
    components_df = connected_components(
        make_df(spark, "node bigint, peer bigint", edges)
    )
    assert_same(bag(components_df), Counter(brute_force.components(edges).items()))
