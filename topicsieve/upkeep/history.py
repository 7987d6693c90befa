"""Reconstruct store history and compute point-in-time verdicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from topicsieve.functions.text import encode_utf8
from topicsieve.functions.verdicts import to_verdict
from topicsieve.operators.running import with_row_number, with_running_aggregates
from topicsieve.operators.skew import lookup_join, materialize_if_large
from topicsieve.sources.schemas import CELL_KEY_COLUMNS, POSITION_COLUMNS
from topicsieve.upkeep.cell_table import get_deletes, get_valid_puts
from topicsieve.upkeep.key_table import convert_changes_to_states, build_initial_states

PRESENCE_HISTORY_SCHEMA = (
    "message string, interval_no int, valid_from timestamp, valid_to timestamp"
)

# Sort order for the combined timeline of changes and records. Changes have no offset and nulls
# sort first, so a change is visible to records with the same timestamp.
_TIMELINE_ORDER_COLUMNS = ["at", "record_offset"]


def build_presence_intervals(keys: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each key's maximal intervals of continuous presence, in `PRESENCE_HISTORY_SCHEMA`.

    `valid_from` is inclusive and `valid_to` exclusive; null means unbounded. Inserts that
    follow the same delete belong to one interval, and the next delete closes it.
    """
    is_present = col("is_present")
    event_time = col("at")
    deleted_at = when(~is_present, event_time)
    states = _build_key_timeline(keys, changes)
    intervals = (
        with_running_aggregates(
            states, ["message"], ["at"], maxima={"absent_since": deleted_at}
        )
        .groupBy("message", "absent_since")
        .agg(
            bool_or(is_present).alias("was_present"),
            when(bool_and(isnotnull(event_time)), F.min(event_time)).alias(
                "valid_from"
            ),
            F.max(deleted_at).alias("valid_to"),
        )
        .filter("was_present")
        .select("message", "valid_from", "valid_to")
    )
    numbered = with_row_number(
        materialize_if_large(intervals), ["message"], ["valid_from"], "earlier"
    )
    interval_no = (col("earlier") + 1).cast("int").alias("interval_no")
    return numbered.select("message", interval_no, "valid_from", "valid_to")


def get_key_verdicts_as_of(
    messages: DataFrame, keys: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return each record's verdict against the keyed table as of its append time.

    `decided_at` is the timestamp of the change in effect, or null if the initial state applies.
    Records and changes are unioned into one timeline per key to avoid a range join.
    """
    lookups = messages.select(
        *POSITION_COLUMNS, "message", col("appended_at").alias("at")
    )
    timeline = lookups.unionByName(
        _build_key_timeline(keys, changes), allowMissingColumns=True
    )
    state = when(isnotnull("is_present"), struct("at", "is_present"))
    return (
        with_running_aggregates(
            materialize_if_large(timeline),
            ["message"],
            _TIMELINE_ORDER_COLUMNS,
            maxima={"state": state},
        )
        .filter(isnull("is_present"))
        .select(
            *POSITION_COLUMNS,
            to_verdict(col("state.is_present")).alias("verdict"),
            col("state.at").alias("decided_at"),
        )
    )


def get_row_verdicts_as_of(
    messages: DataFrame, cells: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return each record's verdict against the wide-column table as of its append time.

    A version is visible from its write until the first delete that covers it. A running sum of
    +1 and -1 deltas at those times gives a row's visible version count at any point in time.
    """
    versions = cells.select(*CELL_KEY_COLUMNS, "written_at").unionByName(
        get_valid_puts(changes).drop("cell_value")
    )
    increments = versions.select(
        "row_key", col("written_at").alias("at"), lit(1).alias("step")
    )
    decrements = _find_deleted_versions(versions, get_deletes(changes)).select(
        "row_key", col("hidden_at").alias("at"), (-col("copies")).alias("step")
    )
    deltas = (
        increments.unionByName(decrements)
        .groupBy("row_key", "at")
        .agg(F.sum("step").alias("step"))
    )

    lookups = messages.select(
        *POSITION_COLUMNS,
        encode_utf8("message").alias("row_key"),
        col("appended_at").alias("at"),
    )
    timeline = materialize_if_large(
        lookups.unionByName(deltas, allowMissingColumns=True)
    )
    return (
        with_running_aggregates(
            timeline,
            ["row_key"],
            _TIMELINE_ORDER_COLUMNS,
            sums={"visible": col("step")},
        )
        .filter(isnull("step"))
        .select(*POSITION_COLUMNS, to_verdict(col("visible") > 0).alias("verdict"))
    )


def _build_key_timeline(keys: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each key's state after each change timestamp `at`, which is null for initial keys."""
    states = build_initial_states(keys).unionByName(convert_changes_to_states(changes))
    return states.groupBy("message", col("last_changed_at").alias("at")).agg(
        bool_and("is_present").alias("is_present")
    )


def _find_deleted_versions(versions: DataFrame, deletes: DataFrame) -> DataFrame:
    """Return each deleted version with its row count (`copies`) and delete time (`hidden_at`).

    Each version is exploded into the four delete scopes that can cover it. With a scope sorted
    by descending time, the nearest preceding delete is the earliest at or after the version.
    """
    candidate_versions = (
        lookup_join(
            versions, deletes.select("row_key").distinct(), ["row_key"], "left_semi"
        )
        .groupBy(*CELL_KEY_COLUMNS, (-unix_micros("written_at")).alias("backwards"))
        .agg(count("*").alias("copies"))
    )
    scoped_versions = (
        materialize_if_large(candidate_versions)
        .withColumn("in_family", explode(array("col_family", lit(None))))
        .withColumn("in_qualifier", explode(array("qualifier", lit(None))))
    )
    scoped_deletes = deletes.distinct().select(
        "row_key",
        col("col_family").alias("in_family"),
        col("qualifier").alias("in_qualifier"),
        (-unix_micros("deleted_at")).alias("backwards"),
    )
    with_next_delete = with_running_aggregates(
        scoped_versions.unionByName(scoped_deletes, allowMissingColumns=True),
        groups=["row_key", "in_family", "in_qualifier"],
        order=["backwards", "col_family", "qualifier"],
        maxima={"next_delete": when(isnull("copies"), col("backwards"))},
    )
    return (
        with_next_delete.filter(isnotnull("copies") & isnotnull("next_delete"))
        .groupBy(*CELL_KEY_COLUMNS, "backwards", "copies")
        .agg(timestamp_micros(-F.max("next_delete")).alias("hidden_at"))
    )
