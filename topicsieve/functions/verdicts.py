"""Constants and column expressions for lookup verdicts."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_if, when

# Values that a lookup job publishes for a hit and a miss.
MATCH = "MATCH"
MISMATCH = "MISMATCH"


def to_verdict(found: Column) -> Column:
    """Return MATCH where `found` is true and MISMATCH where it is false or null."""
    return when(found, MATCH).otherwise(MISMATCH)


def verdict_counts() -> list[Column]:
    """Return the `seen`, `matches` and `mismatches` aggregates for the `verdict` column."""
    return [
        count("*").alias("seen"),
        count_if(col("verdict") == MATCH).alias("matches"),
        count_if(col("verdict") == MISMATCH).alias("mismatches"),
    ]
