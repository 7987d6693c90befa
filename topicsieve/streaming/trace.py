"""Audit trail of the records a job received and published, with per-batch counts."""

from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from topicsieve.functions.times import utc_date
from topicsieve.functions.verdicts import verdict_counts
from topicsieve.sources.schemas import POSITION_FIELDS
from topicsieve.sources.tables import AppendTable

# `key` is the published key. `verdict` is null for relay jobs, and `input_key` is set only by
# jobs that preserve their input keys.
AUDIT_TRAIL_SCHEMA = (
    f"{POSITION_FIELDS}, appended_at timestamp, message string, key string, verdict string, "
    "input_key binary"
)

# One row per batch and UTC append date. `keys` and `keys_found` count distinct non-null
# messages.
COUNTS_SCHEMA = (
    "batch string, append_date date, seen bigint, matches bigint, mismatches bigint, "
    "keys bigint, keys_found bigint"
)

# Number of key hash buckets used to reconcile an audit trail with the published output.
KEY_BUCKETS = 4_096


class Trace:
    """A job's audit tables, `trail` and `counts`, stored under one directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.trail = AppendTable(spark, join(path, "trail"), AUDIT_TRAIL_SCHEMA)
        self.counts = AppendTable(spark, join(path, "counts"), COUNTS_SCHEMA)

    def record(self, keyed_df: DataFrame, batch: str) -> DataFrame:
        """Store a batch of keyed messages and its counts, and return the stored batch.

        Jobs publish the returned DataFrame, so the audit trail, counts and output stay consistent
        even if a replay generates different random keys or the lookup table has changed.
        """
        missing_columns = {"verdict", "input_key"} - set(keyed_df.columns)
        self.trail.append(
            keyed_df.withColumns(dict.fromkeys(missing_columns, lit(None))), batch
        )
        stored_df = self.trail.read(batch)
        self.counts.append(
            _daily_counts(stored_df).withColumn("batch", lit(batch)), batch
        )
        return stored_df

    def follow(self, published_df: DataFrame) -> DataFrame:
        """Full outer join the audit trail, by key, to the output's `out_key` and `out_value`.

        Intended for jobs that assign each record a unique key. Both sides are fully scanned and
        aggregated per key bucket into a count and a 128-bit checksum of keys and values. Where
        these agree, the output matches the audit trail and no rows need to be shuffled. Only
        buckets with missing, extra, duplicate or modified records are shuffled and joined.
        """
        audit_df = self.trail.read()
        published_df = published_df.select("out_key", "out_value")
        expected_df = audit_df.withColumns(
            {"out_key": col("key"), "out_value": coalesce("verdict", "message")}
        )
        mismatched_buckets = _find_mismatched_buckets(expected_df, published_df)
        if not mismatched_buckets:
            return expected_df
        in_mismatched_bucket = _key_bucket().isin(mismatched_buckets)
        unverified_df = expected_df.filter(in_mismatched_bucket).select(
            *audit_df.columns
        )
        joined_df = unverified_df.join(
            published_df.filter(in_mismatched_bucket),
            col("key") == col("out_key"),
            "full",
        )
        return expected_df.filter(~in_mismatched_bucket).unionByName(joined_df)


def traced(keyed_df: DataFrame, batch: str, trace: Trace | None) -> DataFrame:
    """Record the batch in `trace` and return the stored copy, or the input if `trace` is None."""
    return keyed_df if trace is None else trace.record(keyed_df, batch)


def _daily_counts(audit_df: DataFrame) -> DataFrame:
    """Count verdicts and distinct messages per UTC append date.

    Aggregates by message first, since two distinct counts would shuffle matched messages twice.
    """
    by_message = audit_df.groupBy(
        utc_date("appended_at").alias("append_date"), "message"
    )
    return (
        by_message.agg(*verdict_counts())
        .groupBy("append_date")
        .agg(
            *(F.sum(name).alias(name) for name in ("seen", "matches", "mismatches")),
            count("message").alias("keys"),
            count(when(col("matches") > 0, col("message"))).alias("keys_found"),
        )
    )


def _key_bucket() -> Column:
    return pmod(F.hash("out_key"), lit(KEY_BUCKETS))


def _find_mismatched_buckets(
    expected_df: DataFrame, published_df: DataFrame
) -> list[int]:
    """Return the buckets, at most `KEY_BUCKETS`, whose row counts or checksums differ."""
    combined_df = expected_df.select(
        *published_df.columns, lit(1).alias("side")
    ).unionByName(published_df.withColumn("side", lit(-1)))
    hash_columns = ("out_key", isnull("out_value"), "out_value")
    bucket_diffs = combined_df.groupBy(_key_bucket().alias("bucket")).agg(
        F.sum("side").alias("surplus"),
        bit_xor(xxhash64(lit(1), *hash_columns)).alias("high"),
        bit_xor(xxhash64(lit(2), *hash_columns)).alias("low"),
    )
    mismatched_df = bucket_diffs.filter("surplus != 0 OR high != 0 OR low != 0")
    return [row.bucket for row in mismatched_df.select("bucket").collect()]
