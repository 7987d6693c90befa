"""Test language identification on synthetic languages and against a reference n-gram kernel."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import TextGenerator, make_documents_df, with_conflicting_columns
from tests.support import make_df
from topicsieve.llm.language import identify_language, train_language_model

LETTERS = {
    "one": "abcdefgh",
    "two": "abcdefgh",
    "greek": "αβγδε",
    "han": "山川日月木水火",
}


def writers():
    return {
        lang: TextGenerator(seed, 150, alphabet)
        for seed, (lang, alphabet) in enumerate(LETTERS.items())
    }


def make_examples_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "lang string, text string", rows))


def predict_languages(spark, model, texts):
    rows = identify_language(
        make_documents_df(spark, [(None, text) for text in texts]), model
    ).collect()
    return [(row.lang_pred, row.score) for row in rows]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generator.text(30))
        for lang, generator in writers().items()
        for _ in range(100)
    ]
    rows += [(None, "abc"), ("none", None), ("none", "123"), rows[0], rows[0]]
    return train_language_model(
        make_examples_df(spark, rows), examples_per_language=80, landmarks=40
    )


def test_matches_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    def compute_kernel(left, right):
        ngrams = {
            text: {
                text[pos : pos + size] for size in (1, 2, 3) for pos in range(len(text))
            }
            for text in left + right
        }
        overlap = np.array([[len(ngrams[a] & ngrams[b]) for b in right] for a in left])
        return overlap / np.sqrt(
            [[len(ngrams[a]) * len(ngrams[b]) for b in right] for a in left]
        )

    train_texts = ["aab", "abab b", "bbc", "cc bé"]
    labels = "xxyy"
    test_texts = ["abba", "cé", "q bc"]
    trained_model = train_language_model(
        make_examples_df(spark, list(zip(labels, train_texts, strict=True))),
        longest=3,
        ridge=0.5,
    )
    targets = np.array([[lang == "x", lang == "y"] for lang in labels])
    outputs = compute_kernel(test_texts, train_texts) @ np.linalg.solve(
        compute_kernel(train_texts, train_texts) + np.eye(4) / 2, targets
    )
    languages, scores = trained_model.classify(pa.array(test_texts))
    assert languages.to_pylist() == ["xy"[label_idx] for label_idx in outputs.argmax(1)]
    assert scores == pytest.approx(outputs.max(1), abs=1e-5)


def test_predicts_language_of_unseen_texts(spark, model):
    expected, texts = [], []
    for lang, generator in writers().items():
        generator.seed(99)
        expected += [lang] * 50
        texts += [generator.text(12) for _ in range(50)]
    assert [lang for lang, _ in predict_languages(spark, model, texts)] == expected
    assert model.languages == sorted(LETTERS)


def test_handles_texts_without_letters_and_long_numeric_prefix(spark, model):
    texts = [None, "", " 12 … 😀", "0123 " * 200_000 + writers()["greek"].text(40)]
    *undetermined, (lang, score) = predict_languages(spark, model, texts)
    assert undetermined == [("und", 0)] * 3 and lang == "greek" and 0.5 < score <= 1


def test_predicts_undetermined_without_training_data(spark):
    empty_model = train_language_model(make_examples_df(spark, []))
    assert predict_languages(spark, empty_model, ["text"]) == [("und", 0)]
    assert predict_languages(spark, empty_model, []) == []
