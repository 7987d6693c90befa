"""Cluster misses by format to discover unknown producers and new key types."""

from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, concat, count, lit, lower, struct

from topicsieve.functions.formats import character_ngrams, text_format
from topicsieve.functions.text import strip_padding
from topicsieve.operators.skew import lookup_join
from topicsieve.workspace import materialize

FEATURE_SLOTS = 1 << 10


def cluster_by_format(
    misses: DataFrame, clusters: int = 16, seed: int = 1, max_iter: int = 20
) -> DataFrame:
    """Add each message's `format`, its `cluster_no`, and the cluster's size and most common format.

    Messages with the same format always share a cluster, so only distinct formats are clustered,
    weighted by message count. A cluster groups a producer's format with its malformed variants.
    Each cluster split runs for up to `max_iter` iterations.
    """
    with_format = materialize(misses.withColumn("format", text_format("message")))
    format_counts = materialize(
        with_format.groupBy("format").agg(count("*").alias("messages"))
    )
    assignments = _assign_clusters(format_counts, clusters, seed, max_iter)
    cluster_stats = assignments.groupBy("cluster_no").agg(
        F.sum("messages").alias("cluster_size"),
        F.max(struct("messages", "format"))["format"].alias("cluster_format"),
    )
    cluster_lookup = assignments.drop("messages").join(
        broadcast(cluster_stats), "cluster_no"
    )
    return lookup_join(
        with_format, materialize(cluster_lookup), ["format"], "inner"
    ).select(*misses.columns, "format", *cluster_stats.columns)


def _assign_clusters(
    formats: DataFrame, clusters: int, seed: int, max_iter: int
) -> DataFrame:
    """Add `cluster_no`, ignoring padding and case because they do not identify the producer.

    Uses bisecting k-means because standard k-means ignores weights when initializing centroids
    and wastes clusters on rare variants.
    """
    if formats.isEmpty():
        return formats.withColumn("cluster_no", lit(0))
    normalized = lower(strip_padding("format"))
    ngrams = formats.withColumn(
        "grams", concat(*(character_ngrams(normalized, n) for n in (2, 3)))
    )
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="slots", numFeatures=FEATURE_SLOTS, binary=True
    )
    features = Normalizer(inputCol="slots", outputCol="features").transform(
        hashing_tf.transform(ngrams)
    )
    kmeans = BisectingKMeans(
        k=clusters,
        seed=seed,
        maxIter=max_iter,
        weightCol="messages",
        predictionCol="cluster_no",
    )
    return (
        kmeans.fit(features).transform(features).select(*formats.columns, "cluster_no")
    )
