"""Tests for the predefined queries, run against the dataset's tables."""

import os
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pytest
import tokenizers

from tests.compare import assert_same, bag, collect_dicts, read_table_rows
from tests.llm import test_neighbours, test_suffix_dedup
from tests.llm.corpus import words_of
from topicsieve.llm import queries


@pytest.fixture(scope="module")
def docs(traffic_dir):
    return sorted(
        read_table_rows(traffic_dir, "documents"), key=lambda row: row["doc_id"]
    )


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    return tokenizers.Tokenizer.from_file(path)


@pytest.fixture
def beside_docs(spark, traffic_dir, docs):
    """Return a helper that runs a query and pairs each document with its single result row."""

    def run_query(query):
        rows = sorted(
            collect_dicts(query(spark, traffic_dir)), key=lambda row: row["doc_id"]
        )
        assert [row["doc_id"] for row in rows] == [doc["doc_id"] for doc in docs]
        return list(zip(docs, rows, strict=True))

    return run_query


def is_held_out(doc):
    return zlib.crc32(b"%d" % doc["doc_id"]) % 5 == 0


def test_deduplicated_lines_have_unique_word_sets(beside_docs):
    word_set_counts = Counter()
    for doc, row in beside_docs(queries.deduplicated_lines):
        lines = enumerate(doc["text"].split("\n"))
        kept_lines = [line for i, line in lines if i not in row["removed_lines"]]
        assert (row["kept_text"], row["n_lines"] - row["n_removed"]) == (
            "\n".join(kept_lines),
            len(kept_lines),
        )
        word_set_counts.update(
            filter(None, (frozenset(words_of(line)) for line in kept_lines))
        )
    assert set(word_set_counts.values()) == {1}


def test_repeated_passages(beside_docs, docs):
    expected = test_suffix_dedup.brute_force(doc["text"] for doc in docs)
    actual = beside_docs(queries.repeated_passages)
    for (doc, row), (spans, kept_bytes) in zip(actual, expected, strict=True):
        size = len(doc["text"].encode())
        expected_values = [
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        ]
        assert list(row.values())[1:] == expected_values


def test_token_round_trips(beside_docs, library):
    for doc, row in beside_docs(queries.token_round_trips):
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        digests = [
            sha256(np.array(ids, "<u4")),
            sha256(library.decode(ids, False).encode()),
        ]
        assert list(row.values())[1:] == [
            len(ids),
            *(digest.hexdigest() for digest in digests),
        ]


def test_near_duplicate_clusters_contain_all_copies_and_only_similar_texts(beside_docs):
    pairs = beside_docs(queries.near_duplicates)
    word_sets = {doc["doc_id"]: set(words_of(doc["text"])) for doc, _ in pairs}
    texts = {doc["text"] for doc, _ in pairs}
    assert len({(doc["text"], row["class_id"]) for doc, row in pairs}) == len(texts)
    assert sum(not row["is_duplicate"] for _, row in pairs) < len(texts)
    for _, row in pairs:
        doc_words = word_sets[row["doc_id"]]
        canonical_words = word_sets[row["class_id"]]
        assert len(doc_words & canonical_words) >= 0.6 * len(
            doc_words | canonical_words
        )


def test_nearest_embeddings(spark, traffic_dir):
    rows = sorted(
        read_table_rows(traffic_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    neighbours = test_neighbours.group_by_query(
        queries.nearest_embeddings(spark, traffic_dir)
    )
    assert list(neighbours) == list(range(0, len(rows), 100))
    assert (
        test_neighbours.recall(neighbours, np.array([row["embedding"] for row in rows]))
        >= 0.9
    )


def test_url_verdicts(spark, traffic_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(os.path.join(traffic_dir, "pages.parquet")).to_view(
            "pages"
        )
        expected = connection.sql(queries.URL_VERDICTS_SQL).to_arrow_table()
    actual = queries.url_verdicts(spark, traffic_dir)
    assert actual.columns == expected.column_names
    assert_same(bag(actual), bag(expected))


def test_toxicity_predictions_on_holdout_documents(beside_docs, traffic_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(traffic_dir, "labels")
    }
    pairs = beside_docs(queries.toxicity_scores)
    assert all(row["held_out"] == is_held_out(doc) for doc, row in pairs)
    holdout_rows = [
        row for _, row in pairs if row["held_out"] and row["doc_id"] in labels
    ]
    errors = sum(row["predicted"] != labels[row["doc_id"]] for row in holdout_rows)
    assert errors <= sum(labels[row["doc_id"]] for row in holdout_rows) / 2


def test_packed_pieces(spark, traffic_dir, docs, library):
    ids = {
        doc["doc_id"]: np.array([*library.encode(doc["text"]).ids, 2], "<u4")
        for doc in docs
    }
    tokens_per_doc = Counter()
    tokens_per_sequence = Counter()
    for row in queries.packed_pieces(spark, traffic_dir).orderBy("offset").collect():
        assert row.ids_crc32 == zlib.crc32(
            ids[row.doc_id][row.start : row.start + row.length]
        )
        assert (row.doc_tokens, row.offset) == (
            len(ids[row.doc_id]),
            tokens_per_sequence[row.sequence_id],
        )
        tokens_per_doc[row.doc_id] += row.length
        tokens_per_sequence[row.sequence_id] += row.length
    assert tokens_per_doc == {
        doc_id: len(token_ids) for doc_id, token_ids in ids.items()
    }
    assert max(
        tokens_per_sequence.values()
    ) == 4096 and tokens_per_sequence.total() > 0.99 * 4096 * len(tokens_per_sequence)


def test_language_predictions_on_holdout_documents(beside_docs):
    pairs = beside_docs(queries.document_languages)
    assert all(
        row["held_out"] == is_held_out(doc) and 0 <= row["score"] <= 1
        for doc, row in pairs
    )
    is_correct = [
        row["lang_pred"] == doc["lang"] for doc, row in pairs if row["held_out"]
    ]
    assert np.mean(is_correct) > 0.97
