"""Correct stored verdicts after the keyed table has changed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

from topicsieve.functions.verdicts import to_verdict
from topicsieve.operators.skew import lookup_join
from topicsieve.sources.schemas import POSITION_COLUMNS, POSITION_FIELDS
from topicsieve.sources.tables import UpsertTable
from topicsieve.upkeep.key_table import convert_changes_to_states, merge_key_states
from topicsieve.workspace import materialize

STORED_VERDICTS_SCHEMA = f"{POSITION_FIELDS}, message string, verdict string"


def merge_stored_verdicts(rows: DataFrame) -> DataFrame:
    """Deduplicate `STORED_VERDICTS_SCHEMA` rows by record position, keeping the latest write."""
    latest = max_by(struct("message", "verdict"), "table_version").alias("newest")
    return (
        rows.groupBy(*POSITION_COLUMNS)
        .agg(latest)
        .select(*POSITION_COLUMNS, "newest.*")
    )


def find_stale_verdicts(verdicts: DataFrame, changes: DataFrame) -> DataFrame:
    """Return verdicts invalidated by their key's latest change, with the new verdict and time."""
    latest_verdicts = merge_key_states(convert_changes_to_states(changes)).select(
        "message",
        to_verdict(col("is_present")).alias("new_verdict"),
        col("last_changed_at").alias("changed_at"),
    )
    old_verdicts = verdicts.select(
        *POSITION_COLUMNS, "message", col("verdict").alias("old_verdict")
    )
    return (
        lookup_join(old_verdicts, latest_verdicts, ["message"], "inner")
        .filter(col("old_verdict") != col("new_verdict"))
        .select(*old_verdicts.columns, "new_verdict", "changed_at")
    )


def correct_verdicts(verdict_table: UpsertTable, changes: DataFrame) -> DataFrame:
    """Upsert a correction for each stale verdict and return the corrections.

    `verdict_table` uses `STORED_VERDICTS_SCHEMA` and merges with `merge_stored_verdicts`. Only
    corrected rows are written.
    """
    corrections = materialize(find_stale_verdicts(verdict_table.read(), changes))
    verdict_table.upsert(
        corrections.withColumnRenamed("new_verdict", "verdict"), distinct_keys=True
    )
    return corrections
