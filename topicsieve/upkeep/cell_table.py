"""Maintain the wide-column table from a changelog of puts and deletes.

A put adds a cell version. A delete masks versions written at or before it in its family and
qualifier, where null is a wildcard. Changes are ordered by `written_at`, not by arrival.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from topicsieve.operators.lookup import WideColumnStore
from topicsieve.operators.skew import lookup_join, materialize_if_large
from topicsieve.sources.schemas import CELL_KEY_COLUMNS, CELLS_SCHEMA
from topicsieve.sources.tables import SnapshotTable, UpsertTable
from topicsieve.streaming.consumer import Consumer
from topicsieve.streaming.writers import foreach_batch

# A cell's latest version and latest tombstone. A row with a null family or qualifier holds only
# a tombstone, which covers multiple cells.
CELL_STATES_SCHEMA = f"{CELLS_SCHEMA}, deleted_at timestamp"

# The columns a multi-cell delete can specify: the family, the qualifier or neither.
WIDE_DELETE_SCOPES = (["col_family"], ["qualifier"], [])


def get_valid_puts(changes: DataFrame) -> DataFrame:
    """Return the cell versions added by a changelog, replacing null values with empty bytes."""
    value = coalesce("cell_value", lit(b"")).alias("cell_value")
    return changes.filter(~col("is_delete") & _has_family_and_qualifier()).select(
        *CELL_KEY_COLUMNS, "written_at", value
    )


def get_invalid_puts(changes: DataFrame) -> DataFrame:
    """Return the puts that identify no cell because the family or qualifier is missing."""
    return changes.filter(~col("is_delete") & ~_has_family_and_qualifier())


def get_deletes(changes: DataFrame) -> DataFrame:
    """Return the deletes in a changelog, with their timestamp as `deleted_at`."""
    return changes.filter("is_delete").select(
        *CELL_KEY_COLUMNS, col("written_at").alias("deleted_at")
    )


def merge_cell_states(states: DataFrame) -> DataFrame:
    """Merge `CELL_STATES_SCHEMA` rows by cell. The greatest value wins a timestamp tie."""
    merged = states.groupBy(*CELL_KEY_COLUMNS).agg(
        F.max(struct("written_at", "cell_value")).alias("newest"),
        F.max("deleted_at").alias("deleted_at"),
    )
    return merged.select(*CELL_KEY_COLUMNS, "newest.*", "deleted_at")


def visible_cells(merged: DataFrame) -> DataFrame:
    """Return each cell's latest version from merged cell states, unless a tombstone masks it.

    Deletes are applied with one equi-join per scope, which avoids a Cartesian product of a row's
    cells and deletes. Large inputs are materialized to avoid recomputation.
    """
    merged = materialize_if_large(merged)
    wide_deletes = materialize_if_large(merged.filter(~_has_family_and_qualifier()))
    versions = merged.filter(_is_newer_than_tombstone()).drop("deleted_at")
    cells = versions
    for scope in WIDE_DELETE_SCOPES:
        join_keys = ["row_key", *scope]
        in_scope = isnotnull("col_family") == ("col_family" in scope)
        in_scope &= isnotnull("qualifier") == ("qualifier" in scope)
        deletes = wide_deletes.filter(in_scope).select(*join_keys, "deleted_at")
        cells = lookup_join(cells, deletes, join_keys, traffic=versions)
        cells = cells.filter(_is_newer_than_tombstone()).drop("deleted_at")
    return cells.select(*versions.columns)


def apply_cell_changes(cells: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply `changes` and return the latest version of each visible cell."""
    states = cells.unionByName(_changes_to_states(changes), allowMissingColumns=True)
    return visible_cells(merge_cell_states(states))


def merge_cells_into(
    table: SnapshotTable, quarantine: UpsertTable, cells: DataFrame, changes: DataFrame
) -> None:
    """Write `cells` with all `changes` applied to `table`, and invalid puts to `quarantine`.

    `quarantine` deduplicates with `drop_repeats`, so replaying a changelog adds no rows.
    """
    quarantine.upsert(get_invalid_puts(changes))
    table.replace(apply_cell_changes(cells, changes))


class CellTable(UpsertTable):
    """A persistent wide-column table. Retains tombstones so they also mask late-arriving puts."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, CELL_STATES_SCHEMA, merge_cell_states)

    def load(self, cells: DataFrame) -> None:
        """Load the initial cells. Subsequent calls are no-ops."""
        self.upsert(cells.withColumn("deleted_at", lit(None)), "initial-cells")

    def apply(self, changes: DataFrame, batch_id: str | None = None) -> None:
        """Merge puts and deletes into the table. Invalid puts are ignored."""
        self.upsert(_changes_to_states(changes), batch_id)

    def store(self, version: int | None = None) -> WideColumnStore:
        """Return a store of the visible cells at `version` (default: latest at each lookup)."""
        read = partial(self.read_existing, version)
        return WideColumnStore(read, resolve=visible_cells, load_narrowed=read)


def start_cell_upserts(
    changes: DataFrame, table: CellTable, quarantine: UpsertTable, consumer: Consumer
) -> StreamingQuery:
    """Apply a stream of cell changes to `table`, writing invalid puts to `quarantine`."""

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        quarantine.upsert(get_invalid_puts(batch_df), batch_id)
        table.apply(batch_df, batch_id)

    return consumer.launch(foreach_batch(changes, process_batch))


def _has_family_and_qualifier() -> Column:
    return isnotnull("col_family") & isnotnull("qualifier")


def _is_newer_than_tombstone() -> Column:
    return coalesce(col("written_at") > col("deleted_at"), isnotnull("written_at"))


def _changes_to_states(changes: DataFrame) -> DataFrame:
    return get_valid_puts(changes).unionByName(
        get_deletes(changes), allowMissingColumns=True
    )
