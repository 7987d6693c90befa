"""Toxicity scoring with logistic regression, trained by FTRL-proximal (McMahan et al., "Ad Click
Prediction: a View from the Trenches", 2013).

Features are hashed unigrams, word stems, bigrams and skip-grams with one or two words skipped.
Learning rates are per-coordinate, and L1 regularization keeps nearly all weights at zero, so the
model is small enough to broadcast.

A few words can make a long text toxic. To avoid diluting their signal, a feature's value is its
log-count ratio between the classes (Wang and Manning, "Baselines and Bigrams", 2012) multiplied by
its sublinear term frequency (TF) in the text: 1 + log(count).

Training runs on the executors using iterative parameter mixing. In each cycle, every shard starts
from the broadcast state and trains independently for several epochs, then the states are averaged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, pmod, xxhash64

from topicsieve.llm import arrays, frames, tasks
from topicsieve.llm.words import word_spans
from topicsieve.workspace import materialize

# Distance between the words of a pair: 1 for bigrams, greater for skip-grams.
PAIR_DISTANCES = (1, 2, 3)

# Prefix length in bytes used as a word's stem. Stems generalize to word forms unseen in training.
STEM_BYTES = 5

# Down-weights word pairs, which far outnumber words and stems. Only pairs have odd hashes.
PAIR_DISCOUNT = 0.25

# The intercept feature, present in every text.
BIAS = 0

# Additive smoothing: a pseudocount of examples per feature, split in proportion to class size.
SMOOTHING = 3

# Fixed-point resolution for averaging states, so the result is independent of summation order.
_RESOLUTION = 2.0**-16


@dataclass(frozen=True)
class FtrlConfig:
    """Training hyperparameters. `alpha` and `beta` control the learning rates."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.0
    cycles: int = 3
    epochs: int = 3
    shard_examples: int = 2500

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the adjusted gradient sums `z` and squared gradient sums `n`."""
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def step(
        self, z: np.ndarray, n: np.ndarray, values: np.ndarray, label: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one FTRL update and return the new `(z, n)` for the example's features."""
        weights = self.weights(z, n)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_n = n + gradient**2
        return (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights,
            new_n,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model: feature hashes and their nonzero weights, in log-odds per unit of TF."""

    features: pd.Index
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        text_idx, feature_idx, tf = _build_sparse_features(texts, self.features)
        return _sigmoid(
            np.bincount(text_idx, self.weights[feature_idx] * tf, len(texts))
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_features: int = 2**20,
    ftrl: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Train a model to predict `toxic` from `text` on at most `max_examples` labelled documents.

    Uses the `max_features` most common features that occur in at least two toxic examples. The
    inputs are joined on `doc_id`. Labels that are null or not 0 or 1 are ignored. Texts are
    deduplicated and count as toxic if any of their labels is 1. With no examples, all scores are 0.5.
    """
    sc = docs.sparkSession.sparkContext
    max_toxic = F.max("toxic").cast("int").alias("toxic")
    valid_labels = (
        labels.where(col("toxic").isin(0, 1)).groupBy("doc_id").agg(max_toxic)
    )
    sample = valid_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    texts = docs.select("doc_id", frames.sanitize_text("text").alias("text"))
    with frames.working_space(docs.sparkSession):
        examples = materialize(
            texts.join(broadcast(sample), "doc_id").groupBy("text").agg(max_toxic)
        )
        selected_features = _select_features(examples, max_features)
        features = sc.broadcast(selected_features)
        feature_scales = _log_count_ratios(examples, features, len(selected_features))
        feature_scales[selected_features % 2 == 1] *= PAIR_DISCOUNT
        weights = feature_scales * _fit(examples, features, feature_scales, ftrl)
    return ToxicityModel(selected_features[weights != 0], weights[weights != 0])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the full `text` is toxic, and `predicted` (1 if >= 0.5).

    Null or empty text is scored on the bias alone. All rows are kept, including duplicates, and
    empty input yields empty output. Existing columns with the same names are overwritten.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    score = tasks.apply_arrow_udf(
        lambda texts: pa.array(model_bc.value.scores(texts)),
        "double",
        frames.sanitize_text("text"),
    )
    scored = docs.withColumn("score", score)
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 40-bit hash of each feature occurrence."""
    data, starts, lengths, offsets = word_spans(texts)
    text_idx = arrays.parent_indices(np.diff(offsets))
    word_hashes = arrays.span_hashes(data, starts, lengths)
    long_word_idx = np.flatnonzero(lengths >= STEM_BYTES)
    stem_hashes = arrays.span_hashes(
        data, starts[long_word_idx], np.full(len(long_word_idx), STEM_BYTES), seed=1
    )
    text_idx_parts = [np.arange(len(texts)), text_idx, text_idx[long_word_idx]]
    hash_parts = [
        np.full(len(texts), BIAS),
        word_hashes >> 25 << 1,
        stem_hashes >> 25 << 1,
    ]
    for distance in PAIR_DISTANCES:
        is_same_text = text_idx[distance:] == text_idx[:-distance]
        pair_hashes = (
            word_hashes[:-distance] * (arrays.GOLDEN_RATIO_64 + 2 * distance)
            + word_hashes[distance:]
        )
        text_idx_parts.append(text_idx[distance:][is_same_text])
        hash_parts.append(pair_hashes[is_same_text] >> 24 | 1)
    return np.concatenate(text_idx_parts), np.concatenate(
        [part.view(np.int64) for part in hash_parts]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _build_sparse_features(
    texts: pa.Array, features: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted, deduplicated COO arrays: text index, feature index and sublinear TF."""
    text_idx, hashes = hash_features(texts)
    feature_idx = features.get_indexer(hashes)
    pairs = np.sort((text_idx << 32 | feature_idx)[feature_idx >= 0])
    run_starts, counts = arrays.find_runs(pairs)
    pairs = pairs[run_starts]
    return pairs >> 32, pairs.astype(np.int32), 1 + np.log(counts, dtype=np.float32)


def _select_features(examples: DataFrame, limit: int) -> pd.Index:
    def extract_features(batch):
        text_idx, hashes = hash_features(batch["text"])
        yield [arrays.sorted_distinct(text_idx << 40 | hashes) & 2**40 - 1]

    counts = tasks.map_batches(
        examples.where("toxic = 1"), extract_features, "feature long"
    )
    counts = counts.groupBy("feature").count().where(col("count") > 1)
    top_features = (
        counts.orderBy(desc("count"), "feature").limit(limit).toArrow()["feature"]
    )
    return pd.Index(arrays.sorted_distinct(np.append(top_features.to_numpy(), BIAS)))


def _log_count_ratios(
    examples: DataFrame, features: Broadcast, num_features: int
) -> np.ndarray:
    def update_counts(counts, batch):
        text_idx, feature_idx, _ = _build_sparse_features(batch["text"], features.value)
        np.add.at(
            counts, num_features * batch["toxic"].to_numpy()[text_idx] + feature_idx, 1
        )

    counts = (
        tasks.ArrayAggregator(2 * num_features)
        .over(examples, update_counts)
        .reshape(2, num_features)
    )
    class_totals = np.maximum(counts[:, [BIAS]], 1)
    clean_freq, toxic_freq = counts / class_totals + SMOOTHING / class_totals.sum()
    ratios = np.abs(np.log(toxic_freq / clean_freq))
    ratios[BIAS] = 1
    return ratios


def _fit(
    examples: DataFrame,
    features: Broadcast,
    feature_scales: np.ndarray,
    ftrl: FtrlConfig,
) -> np.ndarray:
    num_shards = 1 + examples.count() // ftrl.shard_examples
    examples = examples.withColumn("draw", xxhash64("text"))
    examples = examples.withColumn("shard", pmod("draw", lit(num_shards)))
    state = np.zeros((2, len(feature_scales)))
    changes = tasks.ArrayAggregator(2 * len(feature_scales))
    for _ in range(ftrl.cycles):
        state_bc = examples.sparkSession.sparkContext.broadcast((feature_scales, state))
        train_fn = partial(_train_shard, ftrl, features, state_bc, changes)
        shard_deltas = tasks.map_groups(
            examples, "shard", train_fn, tasks.PACKED_RECORDS_SCHEMA, order=["draw"]
        )
        state = (
            state
            + changes.result(shard_deltas).reshape(state.shape)
            * _RESOLUTION
            / num_shards
        )
        state_bc.destroy()
    return ftrl.weights(*state)


def _train_shard(
    ftrl: FtrlConfig,
    features: Broadcast,
    shared: Broadcast,
    changes: tasks.ArrayAggregator,
    _shard: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tasks.Columns]:
    """Train on one shard for `ftrl.epochs` epochs and yield the delta from the broadcast state."""
    examples, labels = [], []
    for batch in tasks.rebatch(batches, tasks.CACHE_BYTES):
        text_idx, feature_idx, tf = _build_sparse_features(
            batch["text"], features.value
        )
        boundaries = arrays.find_runs(text_idx)[0][1:]
        examples += zip(
            np.split(feature_idx, boundaries), np.split(tf, boundaries), strict=True
        )
        labels += batch["toxic"].to_pylist()

    feature_scales, initial_state = shared.value
    z, n = state = initial_state.copy()
    for _ in range(ftrl.epochs):
        for (feature_idx, tf), label in zip(examples, labels, strict=True):
            feature_values = feature_scales[feature_idx] * tf
            z[feature_idx], n[feature_idx] = ftrl.step(
                z[feature_idx], n[feature_idx], feature_values, label
            )
    yield changes.share(np.rint((state - initial_state).ravel() / _RESOLUTION))
