"""Classify misses as either plausible keys absent from the table or invalid messages.

The model is naive Bayes over message format features. It trains in one pass, has a fixed size
and scores without a shuffle.
"""

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, isnotnull, lit, transform

from topicsieve.functions.formats import character_ngrams, code_lengths, text_format

FEATURE_SLOTS = 1 << 14


def label_messages(messages: DataFrame, keys: DataFrame) -> DataFrame:
    """Return each distinct non-null message with `first_seen_at` and an `is_key` label."""
    distinct_messages = (
        messages.filter(isnotnull("message"))
        .groupBy("message")
        .agg(F.min("appended_at").alias("first_seen_at"))
    )
    key_labels = keys.select("message", lit(True).alias("is_key"))
    return distinct_messages.join(key_labels, "message", "left").fillna(
        False, ["is_key"]
    )


def train_key_classifier(examples: DataFrame, path: str) -> None:
    """Train a model to predict `is_key` from `message` and save it to `path`, which must not exist.

    One blank example is added per class. This smooths the class priors and guarantees a two-class
    model even if the training data is empty or contains only one class.
    """
    blank_examples = examples.sparkSession.range(2, numPartitions=1).select(
        lit(""), col("id") == 1
    )
    labelled = examples.select("message", "is_key").union(blank_examples)
    training = _with_features(labelled, FEATURE_SLOTS)
    NaiveBayes().fit(training.withColumn("label", col("is_key").cast("double"))).save(
        path
    )


def predict_key_scores(messages: DataFrame, path: str) -> DataFrame:
    """Add a `key_score` between 0 and 1 to non-null messages, using the model saved at `path`."""
    model = NaiveBayesModel.load(path)
    scored = model.transform(_with_features(messages, model.numFeatures))
    return scored.select(
        *messages.columns, vector_to_array("probability")[1].alias("key_score")
    )


def _with_features(messages: DataFrame, num_features: int) -> DataFrame:
    """Add `features`, hashed from the full format, its character bigrams and the code lengths."""
    terms = concat(
        array(concat(lit("format "), "format")),
        character_ngrams("format", 2),
        transform(code_lengths("message"), lambda length: concat(lit("code "), length)),
    )
    with_terms = messages.withColumn("format", text_format("message")).withColumn(
        "traits", terms
    )
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(with_terms)
