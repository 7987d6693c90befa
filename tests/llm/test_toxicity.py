"""Tests for the toxicity model, using synthetic texts with placeholder words as insults."""

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, make_documents_df
from tests.support import make_df
from topicsieve.llm.toxicity import FtrlConfig, score_toxicity, train_toxicity

INSULTS = ["zorp", "quux", "wyrt"]


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id bigint, toxic bigint", rows)


def make_example(generator, index):
    """Return (text, label). One in five has an insult; one in ten is toxic by word order alone."""
    filler = generator.text(1)
    markers = [generator.choice(INSULTS)] if index % 5 == 0 else []
    markers.append(f"you {filler} rust" if index % 10 == 1 else f"rust {filler} you")
    parts = [
        generator.text(generator.randint(2, 30)),
        *markers,
        generator.text(generator.randint(2, 30)),
    ]
    return " ".join(parts), int(index % 5 == 0 or index % 10 == 1)


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator(1)
    texts, labels = zip(*(make_example(generator, i) for i in range(1200)), strict=True)
    docs_df = make_documents_df(
        spark,
        [*enumerate(texts), *enumerate(EDGE_CASE_TEXTS, 2000), (None, "zorp")] * 2,
    )
    edge_case_labels = [
        (None, 0),
        (0, None),
        (0, 0),
        (2, 7),
        (2000, 0),
        (2001, 0),
        (9999, 1),
    ]
    labels = make_labels_df(spark, [*enumerate(labels), *edge_case_labels])
    return train_toxicity(docs_df, labels, ftrl=FtrlConfig(shard_examples=500))


def test_ftrl_step_matches_published_update_rule():
    ftrl = FtrlConfig(alpha=0.5, beta=1, l1=1, l2=2)
    z, n = np.array([-7.0, 0.5]), np.array([1.0, 0.0])
    assert ftrl.weights(z, n).tolist() == [1, 0]
    error = 1 / (1 + np.exp(-1))
    z, n = ftrl.step(z, n, np.ones(2), 0)
    assert n == pytest.approx([1 + error**2, error**2])
    assert z == pytest.approx(
        [-7 + error - 2 * (np.sqrt(1 + error**2) - 1), 0.5 + error]
    )


def test_learns_words_and_skip_grams_with_sparse_weights(spark, model):
    generator = TextGenerator(1)
    generator.seed(2)
    texts, labels = zip(*(make_example(generator, i) for i in range(400)), strict=True)
    scored = score_toxicity(make_documents_df(spark, enumerate(texts)), model).collect()
    assert np.mean([row.predicted == labels[row.doc_id] for row in scored]) >= 0.98
    assert len(model.weights) < len(generator.vocabulary) / 2


def test_edge_case_texts_are_non_toxic_and_long_text_is_not_truncated(spark, model):
    long_text = "plain " * 200_000
    texts = [*EDGE_CASE_TEXTS, long_text, f"{long_text} zorp"]
    scored = score_toxicity(
        make_documents_df(spark, [(None, text) for text in texts]), model
    ).collect()
    assert [row.predicted for row in scored] == [0] * (len(texts) - 1) + [1]
    assert scored[0].score == scored[1].score and all(
        0 <= row.score <= 1 for row in scored
    )


def test_score_increases_with_insult_frequency(spark, model):
    texts = ["plain " * 8, "plain " * 7 + "zorp", "plain zorp " * 4]
    scored = (
        score_toxicity(make_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert scored[0].score < scored[1].score < scored[2].score


def test_generalizes_to_unseen_word_forms_with_known_stem(spark):
    generator = TextGenerator(3)

    def make_text(index):
        stem = "grumb" if index % 4 == 0 else "blith"
        return f"{generator.text(15)} {stem}{index} {generator.text(15)}"

    docs_df = make_documents_df(spark, [(i, make_text(i)) for i in range(500)])
    model = train_toxicity(
        docs_df, make_labels_df(spark, [(i, int(i % 4 == 0)) for i in range(400)])
    )
    scored = score_toxicity(docs_df.filter("doc_id >= 400"), model).collect()
    assert {row.doc_id for row in scored if row.predicted} == set(range(400, 500, 4))


def test_score_is_one_half_with_empty_training_set(spark):
    empty_model = train_toxicity(
        make_documents_df(spark, []), make_labels_df(spark, [])
    )
    assert (
        score_toxicity(make_documents_df(spark, [(1, "text")]), empty_model)
        .first()
        .score
        == 0.5
    )
    assert score_toxicity(make_documents_df(spark, []), empty_model).collect() == []
