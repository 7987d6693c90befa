"""Test that sequence packing includes each token once, minimizes padding and balances cost."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, make_documents_df
from topicsieve.llm.packing import (
    assemble_sequences,
    assign_to_sequences,
    attention_cost,
    pack_documents,
)
from topicsieve.llm.queries import TOKENIZER_FILE
from topicsieve.llm.tokenizer import load_tokenizer


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(TOKENIZER_FILE)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 150), max_size=40), st.integers(1, 64), st.integers(1, 8)
)
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(
    lengths, capacity, min_piece
):
    seq_lengths = Counter(dict.fromkeys(range(-(-sum(lengths) // capacity)), 0))
    seq_costs = Counter()
    packed_tokens = Counter()
    prev_remaining = max(lengths, default=0)
    for piece in assign_to_sequences(lengths, capacity, attention_cost, min_piece):
        remaining = lengths[piece.doc] - piece.start
        assert (piece.start, piece.offset) == (
            packed_tokens[piece.doc],
            seq_lengths[piece.sequence],
        )
        assert (
            0 < piece.length <= remaining <= prev_remaining
            and piece.offset + piece.length <= capacity
        )
        if costs := [
            seq_costs[seq_id]
            for seq_id, used in seq_lengths.items()
            if used + remaining <= capacity
        ]:
            assert piece.length == remaining and seq_costs[piece.sequence] == min(costs)
        packed_tokens[piece.doc] += piece.length
        seq_lengths[piece.sequence] += piece.length
        seq_costs[piece.sequence] += attention_cost(piece.length)
        prev_remaining = remaining
    assert packed_tokens == dict(enumerate(lengths))


def test_padding_stays_low_even_when_no_two_documents_fit_in_one_sequence():
    rng = random.Random(1)
    for lengths in (
        [2100] * 500,
        [1 + int(rng.lognormvariate(6.5, 1)) for _ in range(3000)],
    ):
        sequences = {
            piece.sequence
            for piece in assign_to_sequences(lengths, 4096, attention_cost, 32)
        }
        assert sum(lengths) / len(sequences) / 4096 > 0.99


def test_pieces_reconstruct_documents_and_assemble_into_sequences(spark, tokenizer):
    generator = TextGenerator(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generator.text(60_000),
        *(generator.text(i % 90) for i in range(400)),
    ]
    docs = make_documents_df(spark, enumerate(texts))
    pieces_df = pack_documents(
        docs, tokenizer, end_id=2, capacity=200, group_bytes=20_000
    )
    by_doc = defaultdict(bytes)
    by_sequence = defaultdict(bytes)
    for row in pieces_df.orderBy("start").collect():
        assert 4 * row.start == len(by_doc[row.doc_id, row.doc_tokens])
        by_doc[row.doc_id, row.doc_tokens] += row.ids
    encoded = tokenizer.encode_batch(
        pa.array([text or "" for text in texts])
    ).to_pylist()
    expected = {
        (i, len(ids) + 1): np.array([*ids, 2], "<u4") for i, ids in enumerate(encoded)
    }
    assert by_doc == {key: ids.tobytes() for key, ids in expected.items()}

    for row in pieces_df.orderBy("offset").collect():
        assert (4 * row.offset, 4 * row.length) == (
            len(by_sequence[row.sequence_id]),
            len(row.ids),
        )
        by_sequence[row.sequence_id] += row.ids
    for row in assemble_sequences(pieces_df, pad_id=7, capacity=200).collect():
        padding = 0 if row.n_tokens.bit_count() == 1 else 200 - row.n_tokens
        assert row.ids == by_sequence.pop(row.sequence_id) + b"\7\0\0\0" * padding
        assert row.n_tokens <= 200 and row.boundaries[0] == 0
    assert not by_sequence


def test_packs_duplicate_rows_and_null_ids(spark, tokenizer):
    docs = make_documents_df(spark, [(None, "the")] * 300 + [(1, None)] * 2)
    rows = pack_documents(
        docs, tokenizer, end_id=2, capacity=16, group_bytes=1000
    ).collect()
    assert Counter((row.doc_id, row.length) for row in rows) == {
        (None, 2): 300,
        (1, 1): 2,
    }
    assert len({(row.sequence_id, row.offset) for row in rows}) == len(rows)


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        pack_documents(make_documents_df(spark, []), tokenizer, end_id=2).collect()
        == []
    )
