"""Reports on store contents, differences and usage."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    max_by,
    when,
)

from topicsieve.functions.text import encode_utf8, strict_utf8
from topicsieve.functions.times import utc_date
from topicsieve.functions.verdicts import to_verdict
from topicsieve.operators.components import connected_components
from topicsieve.operators.edits import build_one_edit_edges, with_text_ids
from topicsieve.operators.lookup import lookup_in_both
from topicsieve.operators.skew import lookup_join, materialize_if_large
from topicsieve.sources.schemas import CELL_KEY_COLUMNS
from topicsieve.sources.stores import ROW_COLUMNS
from topicsieve.sources.tables import SnapshotTable
from topicsieve.workspace import materialize


def export_rows(
    cells: DataFrame, columns: Mapping[str, str] = ROW_COLUMNS
) -> DataFrame:
    """Pivot cells by row key, with the latest value of each of `columns` (qualifier to family).

    `cell_count`, `version_count` and `last_written_at` cover all cells of the row. Versions are
    pre-aggregated per cell, which spreads the work for a very wide row across tasks.
    """

    def get_latest_value(qualifier: str, family: str) -> Column:
        matches_column = (col("qualifier") == qualifier) & (col("col_family") == family)
        return F.max(when(matches_column, col("cell_value"))).alias(qualifier)

    selected_value = when(col("qualifier").isin(*columns), col("cell_value"))
    latest_cells = cells.groupBy(*CELL_KEY_COLUMNS).agg(
        max_by(selected_value, "written_at").alias("cell_value"),
        F.max("written_at").alias("written_at"),
        count("*").alias("versions"),
    )
    return latest_cells.groupBy("row_key").agg(
        *(get_latest_value(qualifier, family) for qualifier, family in columns.items()),
        count("*").alias("cell_count"),
        F.sum("versions").alias("version_count"),
        F.max("written_at").alias("last_written_at"),
    )


def find_store_differences(keys: DataFrame, cells: DataFrame) -> DataFrame:
    """Return each `row_key` found in only one store, with `only_in` set to "keys" or "cells".

    `message` is the decoded key, or null if the key is not valid UTF-8.
    """
    in_keys = keys.select(
        encode_utf8("message").alias("row_key"), lit(True).alias("is_key")
    )
    in_cells = cells.select("row_key", lit(False).alias("is_key"))
    only_in = when(bool_and("is_key"), "keys").when(~bool_or("is_key"), "cells")
    return (
        in_keys.unionByName(in_cells)
        .groupBy("row_key")
        .agg(only_in.alias("only_in"))
        .filter(isnotnull("only_in"))
        .withColumn("message", strict_utf8("row_key"))
    )


def reconcile(
    keys: DataFrame,
    cells: DataFrame,
    keys_lack: SnapshotTable,
    cells_lack: SnapshotTable,
) -> DataFrame:
    """Write the valid UTF-8 keys missing from each store, and return all differences."""
    differences = materialize(find_store_differences(keys, cells))
    text_keys = differences.filter(isnotnull("message"))
    keys_lack.replace(text_keys.filter(col("only_in") == "cells"))
    cells_lack.replace(text_keys.filter(col("only_in") == "keys"))
    return differences


def summarize_verdict_agreement(
    messages: DataFrame, keys: DataFrame, cells: DataFrame
) -> DataFrame:
    """Count records and distinct messages per topic, day and verdict pair from the two stores.

    Records are pre-aggregated by message, so a frequent message is looked up once per topic and
    day rather than once per record.
    """
    group_columns = ["topic", "append_date"]
    daily_counts = (
        messages.withColumn("append_date", utc_date("appended_at"))
        .groupBy(*group_columns, "message")
        .agg(count("*").alias("records"))
    )
    return (
        lookup_in_both(materialize_if_large(daily_counts), keys, cells)
        .groupBy(
            *group_columns,
            to_verdict(col("in_keys")).alias("key_verdict"),
            to_verdict(col("in_cells")).alias("row_verdict"),
        )
        .agg(
            F.sum("records").alias("record_count"),
            count("message").alias("message_count"),
        )
    )


def aggregate_usage_by_key(keys: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each key's hit count, distinct topic count, and first and last hit times."""
    hits = messages.groupBy("message").agg(
        count("*").alias("hit_count"),
        count_distinct("topic").alias("topic_count"),
        F.min("appended_at").alias("first_hit_at"),
        F.max("appended_at").alias("last_hit_at"),
    )
    usage = keys.select("message").join(hits, "message", "left")
    return usage.fillna(0, ["hit_count", "topic_count"])


def similar_key_groups(keys: DataFrame) -> DataFrame:
    """Cluster keys transitively connected by single edits, adding `group_key` and `group_size`.

    `group_key` is the smallest key in the group. Keys with no similar key are excluded.
    """
    texts = with_text_ids(keys.select("message"))
    components = connected_components(build_one_edit_edges(texts))
    members = materialize(
        texts.join(components.withColumnRenamed("node", "text_id"), "text_id").drop(
            "text_id"
        )
    )
    groups = members.groupBy("component").agg(
        F.min("message").alias("group_key"), count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["component"], "inner").drop("component")
