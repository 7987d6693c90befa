"""Language identification by kernel ridge regression on a string kernel (Ionescu et al., "Can
characters reveal your native language?", 2014).

The blended-spectrum presence kernel counts the distinct character n-grams, up to a maximum length,
that two texts share, normalized so that self-similarity is 1. The model approximates the kernel
with a few landmark texts per language (the Nystroem method) and has one output per language,
fitted to one-hot labels.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    regexp_like,
    when,
    xxhash64,
)

from topicsieve.llm import arrays, frames, tasks
from topicsieve.llm.words import code_points
from topicsieve.workspace import materialize

UNDETERMINED = "und"

# N-grams are hashed to this many bits, which also bounds the model size.
NGRAM_HASH_BITS = 20
MAX_LANGUAGES = 256

# Each training task returns a full landmark matrix, so amortize that cost over this many examples.
EXAMPLES_PER_TASK = 250

_TEXT_BATCH_SIZE = 32


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with per-language `weights` for the landmark n-grams in `grams`.

    The kernel-coefficient product has dimensions texts x n-grams x landmarks x languages. The last
    two matrices are multiplied in advance, so scoring a batch takes a single matrix product.
    """

    languages: list[str]
    longest: int
    grams: np.ndarray
    weights: np.ndarray

    def classify(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's top-scoring language and its score, clipped to [0, 1]."""
        blocks = _ngram_presence_blocks(texts, self.longest, self.grams)
        scores = np.concatenate(
            [presence @ self.weights[vocab_idx] for presence, vocab_idx in blocks]
        )
        return pa.array(self.languages).take(scores.argmax(1)), scores.max(1).clip(0, 1)


def train_language_model(
    examples: DataFrame,
    examples_per_language: int = 1000,
    landmarks: int = 512,
    longest: int = 4,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model to a sample of at most `examples_per_language` distinct texts per `lang`.

    `landmarks` is split evenly across languages, and `longest` is the maximum n-gram length. Rows
    with a null language or no letters in `text` are dropped, and duplicates count once. There must
    be fewer than `MAX_LANGUAGES` languages.
    """
    text = frames.sanitize_text("text").alias("text")
    valid_examples = examples.select("lang", text).filter(
        isnotnull("lang") & _has_letter("text")
    )
    with frames.working_space(examples.sparkSession):
        text_hash = xxhash64("text")
        sample = materialize(
            frames.sample_per_class(
                valid_examples, "lang", text_hash, examples_per_language
            )
        )
        languages = sorted(
            row.lang for row in sample.select("lang").distinct().take(MAX_LANGUAGES)
        )
        if len(languages) == MAX_LANGUAGES:
            raise ValueError(f"a model takes fewer than {MAX_LANGUAGES} languages")
        if not languages:
            return LanguageModel(
                [UNDETERMINED], longest, np.zeros(1, int), np.zeros((1, 1))
            )

        landmarks_df = frames.sample_per_class(
            sample, "lang", xxhash64(text_hash), max(1, landmarks // len(languages))
        )
        basis = _Landmarks(landmarks_df.orderBy("lang", text_hash), longest)
        covariance, moments = _normal_equations(sample, basis, languages)

    penalty = ridge * basis.gram_matrix() + 1e-8 * np.eye(basis.count)
    weights = basis.spread(np.linalg.solve(covariance + penalty, moments))
    return LanguageModel(languages, longest, basis.grams, weights)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each full `text`, adding `lang_pred` and a `score` from 0 to 1.

    Null texts and texts without letters get `und` and 0, as does every text if the model had no
    training data. Ties go to the language that sorts first. All rows are preserved, including
    duplicates, and empty input gives empty output. Existing output columns are overwritten.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def classify(texts):
        languages, scores = model_bc.value.classify(texts)
        return pa.StructArray.from_arrays(
            [languages, scores.round(6)], ["lang", "score"]
        )

    prediction = tasks.apply_arrow_udf(
        classify, "lang string, score double", frames.sanitize_text("text")
    )
    return docs.withColumn("score", when(_has_letter("text"), prediction)).withColumns(
        {
            "lang_pred": coalesce(col("score")["lang"], lit(UNDETERMINED)),
            "score": coalesce(col("score")["score"], lit(0.0)),
        }
    )


class _Landmarks:
    """Bit-packed n-gram presence matrix for the landmark texts."""

    def __init__(self, landmarks_df: DataFrame, longest: int):
        def to_bitmaps(texts):
            presence = np.zeros((len(texts), 2**NGRAM_HASH_BITS + 1), bool)
            text_idx, ngrams = _hash_ngrams(texts, longest)
            presence[text_idx, ngrams] = True
            return pa.array([np.packbits(row[:-1]).tobytes() for row in presence])

        bitmap_col = tasks.apply_arrow_udf(to_bitmaps, "binary", col("text"), size=1)
        bitmaps = [
            np.frombuffer(row[0], np.uint8)
            for row in landmarks_df.select(bitmap_col).collect()
        ]
        self.longest, self.count = longest, len(bitmaps)
        self.grams = np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(bitmaps)))
        self._scale = np.array(
            [np.bitwise_count(bitmap).sum() ** -0.5 for bitmap in bitmaps]
        )
        self._bits = np.zeros((len(self.grams), -(-self.count // 8)), np.uint8)
        for i, bitmap in enumerate(bitmaps):
            self._bits[:, i // 8] |= np.unpackbits(bitmap)[self.grams] << 7 - i % 8

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between `texts` and the landmarks."""
        blocks = _ngram_presence_blocks(texts, self.longest, self.grams)
        return np.concatenate(
            [
                sum(
                    presence[:, chunk] @ features
                    for chunk, features in self._features(vocab_idx)
                )
                for presence, vocab_idx in blocks
            ]
        )

    def gram_matrix(self) -> np.ndarray:
        """Compute the pairwise kernel matrix of the landmarks."""
        return sum(
            features.T @ features
            for _, features in self._features(np.arange(len(self.grams)))
        )

    def spread(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert landmark (dual) coefficients to n-gram (primal) weights."""
        chunks = self._features(np.arange(len(self.grams)))
        return np.concatenate(
            [features @ coefficients for _, features in chunks], dtype=np.float32
        )

    def _features(self, vocab_idx: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield (slice, normalized landmark features) for the given n-grams in chunks of 2,048."""
        for start in range(0, max(1, len(vocab_idx)), 2048):
            chunk = slice(start, start + 2048)
            yield chunk, np.unpackbits(
                self._bits[vocab_idx[chunk]], 1, self.count
            ) * self._scale


def _normal_equations(
    sample: DataFrame, basis: _Landmarks, languages: list[str]
) -> list[np.ndarray]:
    """Compute K'K and K'Y for the sample-landmark kernel matrix K and one-hot labels Y."""
    basis_bc = sample.sparkSession.sparkContext.broadcast(basis)
    width = basis.count + len(languages)

    def update_sums(sums, batch):
        kernel = basis_bc.value.kernel(batch["text"])
        labels = np.eye(len(languages))[pc.index_in(batch["lang"], pa.array(languages))]
        sums += (kernel.T @ np.hstack([kernel, labels])).ravel()

    repartitioned = sample.repartition(1 + sample.count() // EXAMPLES_PER_TASK)
    sums = tasks.ArrayAggregator(basis.count * width, np.float64).over(
        repartitioned, update_sums
    )
    return np.hsplit(sums.reshape(basis.count, width), [basis.count])


def _hash_ngrams(texts: pa.Array, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's text index and, per length, the hash of the n-gram starting there.

    N-grams that run past the end of their text get the sentinel value `2**NGRAM_HASH_BITS`.
    """
    lowercased = pc.utf8_lower(texts)
    lengths = pc.utf8_length(lowercased).to_numpy()
    chars = np.append(
        code_points(arrays.from_binary(lowercased)[0]), np.zeros(longest, np.uint32)
    )
    ends = np.cumsum(lengths)
    num_chars = len(chars) - longest
    ngrams = np.empty((longest, num_chars), np.intp)
    rolling_hash = np.zeros(num_chars, np.uint32)
    for offset, row in enumerate(ngrams):
        rolling_hash = (
            (rolling_hash ^ (rolling_hash >> 15)) + chars[offset : offset + num_chars]
        ) * 0x9E3779B1
        row[:] = rolling_hash >> 32 - NGRAM_HASH_BITS
        tail_lengths = np.minimum(lengths, offset)
        row[arrays.concat_ranges(ends - tail_lengths, tail_lengths)] = (
            2**NGRAM_HASH_BITS
        )
    return arrays.parent_indices(lengths), ngrams


def _ngram_presence_blocks(
    texts: pa.Array, longest: int, vocab: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield an n-gram presence matrix with L2-normalized rows for each block of texts.

    After normalization, only columns for n-grams in `vocab` are returned, along with their indices
    in `vocab`.
    """
    for start in range(0, len(texts), _TEXT_BATCH_SIZE):
        block = texts[start : start + _TEXT_BATCH_SIZE]
        text_idx, ngrams = _hash_ngrams(block, longest)
        seen = np.zeros(2**NGRAM_HASH_BITS + 1, bool)
        seen[ngrams], seen[-1] = True, True
        unique_ngrams = np.flatnonzero(seen)
        ngram_to_column = np.empty(len(seen), np.int32)
        ngram_to_column[unique_ngrams] = np.arange(len(unique_ngrams))
        presence = np.zeros((len(block), len(unique_ngrams)), bool)
        presence.ravel()[text_idx * len(unique_ngrams) + ngram_to_column[ngrams]] = True

        scale = (
            np.maximum(np.count_nonzero(presence[:, :-1], axis=1, keepdims=True), 1)
            ** -0.5
        )
        vocab_idx = np.minimum(np.searchsorted(vocab, unique_ngrams), len(vocab) - 1)
        columns = np.flatnonzero(vocab[vocab_idx] == unique_ngrams)
        yield presence.take(columns, axis=1) * scale, vocab_idx[columns]


def _has_letter(text_col: str) -> Column:
    return regexp_like(text_col, lit(r"\p{L}"))
