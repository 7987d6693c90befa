"""Tests for encoding and decoding, checked against naive BPE and the `tokenizers` library."""

import itertools
import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, make_documents_df
from topicsieve.llm import arrays
from topicsieve.llm.bpe import MergeTable
from topicsieve.llm.tokenizer import (
    Tokenizer,
    decode,
    encode,
    load_tokenizer,
    round_trip,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]

FRAGMENTS = [
    *"aeltsrmdvAS'.1 \n\x1c\x85é\u0301\u0323Σİẞ\u212a\u1100\u1161가豈😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def both(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return load_tokenizer(request.param), tokenizers.Tokenizer.from_file(path)


def assert_tokenizers_match(tokenizer_pair, texts):
    tokenizer, reference = tokenizer_pair
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = tokenizer.encode_batch(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert tokenizer.decode_batch(ids).to_pylist() == reference.decode_batch(
        expected, False
    )


def naive_bpe_merge(word, merges):
    word, ranks = list(word), {merge[:2]: rank for rank, merge in enumerate(merges)}
    while True:
        candidates = [
            (ranks[pair], pos)
            for pos, pair in enumerate(itertools.pairwise(word))
            if pair in ranks
        ]
        if not candidates:
            return word
        rank, pos = min(candidates)
        word[pos : pos + 2] = [merges[rank][2]]


@pytest.mark.parametrize("seed", range(8))
def test_pair_compatibility_and_encoding_match_naive_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    vocab = {0: [0], 1: [1]}
    pair_to_token = {}
    while len(vocab) < 24:
        pair = tuple(min(rng.choices(list(vocab), k=3)) for _ in range(2))
        if pair_to_token.setdefault(pair, len(vocab)) == len(vocab):
            vocab[len(vocab)] = vocab[pair[0]] + vocab[pair[1]]
    merges = [(*pair, token) for pair, token in pair_to_token.items()]
    merge_table = MergeTable(len(vocab), [0, 1], merges)

    reachable_tokens = [
        token
        for token, word in vocab.items()
        if naive_bpe_merge(word, merges) == [token]
    ]
    pairs = list(itertools.product(reachable_tokens, repeat=2))
    expected = [
        naive_bpe_merge(vocab[a] + vocab[b], merges) == [a, b] for a, b in pairs
    ]
    assert merge_table.compatible(*np.array(pairs).T).tolist() == expected

    words = [rng.choices([0, 1], k=rng.randint(0, 90)) for _ in range(200)]
    offsets = arrays.lengths_to_offsets(np.array([len(word) for word in words]))
    tokens, offsets = merge_table.encode(
        np.array(list(itertools.chain(*words))), offsets
    )
    actual = [word_tokens.tolist() for word_tokens in np.split(tokens, offsets[1:-1])]
    assert actual == [naive_bpe_merge(word, merges) for word in words]


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=8)
)
def test_matches_reference_on_arbitrary_text(both, texts):
    assert_tokenizers_match(both, texts)


def test_matches_reference_across_unicode_scripts_and_contexts(both):
    code_points = [*range(0x3400), *range(0xA000, 0xAC20), *range(0xF900, 0x1FB00, 5)]
    assert_tokenizers_match(
        both, [f"e{chr(cp)}{chr(cp)}!{chr(cp)}" for cp in code_points]
    )


def test_very_long_texts_and_words(both):
    generator = TextGenerator(1)
    assert_tokenizers_match(
        both, [generator.text(100_000), "".join(generator.words(5000)), "=" * 30_001]
    )


def test_column_functions_handle_edge_case_rows(spark, both):
    tokenizer, reference = both
    docs_df = make_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    ids_col = col("ids")
    encoded_df = docs_df.withColumn("ids", encode("text", tokenizer))
    rows = encoded_df.select(
        "text", ids_col, decode(ids_col, tokenizer), round_trip("text", tokenizer)
    ).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for text, token_ids, decoded, round_trip_result in rows:
        assert token_ids == reference.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(round_trip_result.ids, "<u4").tolist() == token_ids
        assert (
            decoded == round_trip_result.decoded == reference.decode(token_ids, False)
        )
    assert (
        make_documents_df(spark, []).select(encode("text", tokenizer)).collect() == []
    )


def test_null_and_unknown_ids_are_skipped(both):
    tokenizer, reference = both
    decoded = tokenizer.decode_batch(pa.array([None, [64, None, -1, 10**6, 65], []]))
    assert decoded.to_pylist() == ["", reference.decode([64, 65]), ""]


def test_rejects_unsupported_model():
    definition = json.loads(
        Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILES[0]).read_bytes()
    )
    definition["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        Tokenizer(definition)
