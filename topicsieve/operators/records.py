"""Conversions between topic records and messages. All functions accept batch or streaming input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, current_timestamp, expr, spark_partition_id

from topicsieve.functions.keys import deterministic_uuid
from topicsieve.functions.text import decode_utf8, encode_utf8
from topicsieve.functions.verdicts import verdict_counts
from topicsieve.sources.schemas import POSITION_COLUMNS


def decode_messages(records: DataFrame) -> DataFrame:
    """Decode each payload into a `message` string, and drop the record key and payload."""
    return records.withColumn("message", decode_utf8("payload")).drop(
        "record_key", "payload"
    )


def assign_uuid_key(df: DataFrame, stable: bool = False) -> DataFrame:
    """Add `key`: a random UUID, or if `stable` is set, one derived from the record's position."""
    return df.withColumn("key", deterministic_uuid() if stable else expr("uuid()"))


def key_by_message(df: DataFrame) -> DataFrame:
    """Add `key` as a copy of `message`."""
    return df.withColumn("key", col("message"))


def to_topic_records(
    df: DataFrame, key: str = "key", value: str = "message", keep: Sequence[str] = ()
) -> DataFrame:
    """Build records from the UTF-8 encoded `key` and `value` columns, with the current timestamp.

    Each record retains its source record's position and the columns named in `keep`.
    """
    return df.select(
        *POSITION_COLUMNS,
        encode_utf8(key).alias("record_key"),
        encode_utf8(value).alias("payload"),
        current_timestamp().alias("created_at"),
        current_timestamp().alias("appended_at"),
        *keep,
    )


def rebalance(df: DataFrame, tasks: int) -> DataFrame:
    """Repartition round-robin into `tasks` partitions, and add the partition ID as `task_no`.

    This requires a shuffle and does not preserve row order.
    """
    return df.repartition(tasks).withColumn("task_no", spark_partition_id())


def trace_messages(verdicts: DataFrame, observation: str | Observation) -> DataFrame:
    """Observe message, match and mismatch counts without modifying or rescanning the data.

    A streaming query reports each batch's counts in its progress, under the name `observation`.
    """
    return verdicts.observe(observation, *verdict_counts())
