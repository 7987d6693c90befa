"""Sample a small, deterministic test fixture from a full set of records."""

from posixpath import join

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from topicsieve.functions.keys import position_digest
from topicsieve.functions.text import decode_utf8
from topicsieve.functions.verdicts import MATCH
from topicsieve.operators.lookup import KeyedStore
from topicsieve.operators.running import top_n_per_group
from topicsieve.sources.defaults import LOOKUP_TABLE
from topicsieve.sources.schemas import POSITION_COLUMNS, RECORD_COLUMNS
from topicsieve.workspace import materialize

# Fixture subdirectories, written alongside the lookup table.
RECORDS_FOLDER = "records"
EXPECTED_FOLDER = "expected"


def sample_records(records: DataFrame, store: KeyedStore, size: int) -> DataFrame:
    """Sample the `size` records with the lowest position digests per topic and verdict."""
    verdicts_df = store.judge(records.withColumn("message", decode_utf8("payload")))
    hashed_df = verdicts_df.withColumn("draw", position_digest())
    order_by = ["draw", "partition_id", "record_offset"]
    return top_n_per_group(
        hashed_df, ["topic", "verdict"], order_by, size, "place"
    ).drop("draw", "place")


def write_fixture(
    records: DataFrame, store: KeyedStore, path: str, size: int
) -> DataFrame:
    """Write a fixture to a new directory and return its expected verdicts.

    The fixture contains the sampled records for use as a job source, a lookup table with only
    the matched keys, and the expected verdict for each record.
    """
    sample_df = materialize(sample_records(records, store, size))
    matched_keys_df = (
        sample_df.filter(col("verdict") == MATCH).select("message").distinct()
    )
    expected_df = sample_df.select(*POSITION_COLUMNS, "message", "verdict")

    sample_df.select(*RECORD_COLUMNS).write.parquet(join(path, RECORDS_FOLDER))
    matched_keys_df.write.parquet(join(path, LOOKUP_TABLE))
    expected_df.write.parquet(join(path, EXPECTED_FOLDER))
    return records.sparkSession.read.schema(expected_df.schema).parquet(
        join(path, EXPECTED_FOLDER)
    )
