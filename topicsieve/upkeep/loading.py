"""Load the lookup stores: the keyed table from SQL scripts, the wide-column table from keys."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, lit, max_by, regexp_extract, replace, when

from topicsieve.functions.text import encode_utf8
from topicsieve.operators.running import with_row_number
from topicsieve.sources.defaults import (
    ID_FAMILY,
    ID_QUALIFIER,
    KEY_COLUMN,
    LOOKUP_TABLE,
)
from topicsieve.sources.stores import UNVERSIONED_TIMESTAMP
from topicsieve.sources.tables import UpsertTable

LOADED_KEYS_SCHEMA = "message string, insert_lines bigint"

# Lines that contain no data: blank lines, comments and table definitions.
_SKIPPED_LINE_PATTERN = r"(?i)\A(?:\z|--|CREATE TABLE)"


def classify_lines(
    lines: DataFrame, table_name: str = LOOKUP_TABLE, key: str = KEY_COLUMN
) -> DataFrame:
    """Add `kind` (insert, skipped or rejected) to script lines, and an insert's key as `message`.

    An insert is a whole line `INSERT INTO table_name (key) VALUES ('text');`, in any ASCII case
    and spacing, with single quotes in the text escaped by doubling.
    """
    line = btrim("line_text", lit(" \t\r"))
    insert_pattern = _build_insert_pattern(table_name, key)
    kind = when(line.rlike(insert_pattern), "insert").when(
        line.rlike(_SKIPPED_LINE_PATTERN), "skipped"
    )
    key_text = replace(regexp_extract(line, insert_pattern, 1), lit("''"), lit("'"))
    classified = lines.withColumn("kind", kind.otherwise("rejected"))
    return classified.withColumn("message", when(col("kind") == "insert", key_text))


def merge_loaded_keys(rows: DataFrame) -> DataFrame:
    """Merge `LOADED_KEYS_SCHEMA` rows by key, summing `insert_lines` within its latest load."""
    counts_per_load = rows.groupBy("message", "table_version").agg(
        F.sum("insert_lines").alias("lines")
    )
    return counts_per_load.groupBy("message").agg(
        max_by("lines", "table_version").alias("insert_lines")
    )


def load_scripts(
    lines: DataFrame, key_table: UpsertTable, quarantine: UpsertTable
) -> None:
    """Upsert the keys from INSERT statements and quarantine lines that cannot be parsed.

    `key_table` uses `LOADED_KEYS_SCHEMA`, merges with `merge_loaded_keys` and is created if
    missing. `quarantine` deduplicates lines with `drop_repeats`. Loading is idempotent for both.
    """
    classified = classify_lines(lines)
    quarantine.upsert(classified.filter(col("kind") == "rejected"))
    key_table.upsert(
        classified.filter(col("kind") == "insert").withColumn("insert_lines", lit(1))
    )


def build_id_cells(
    keys: DataFrame, written_at: datetime = UNVERSIONED_TIMESTAMP
) -> DataFrame:
    """Build one ID cell for each of a set of messages, numbered from 0 in byte order.

    IDs are deterministic for a given set, so reloading it produces the same cells.
    """
    numbered_keys = with_row_number(
        keys.select(encode_utf8("message").alias("row_key")), [], ["row_key"], "id"
    )
    return numbered_keys.select(
        "row_key",
        lit(ID_FAMILY).alias("col_family"),
        lit(ID_QUALIFIER).alias("qualifier"),
        lit(written_at).alias("written_at"),
        encode_utf8("id").alias("cell_value"),
    )


def _build_insert_pattern(table_name: str, key: str) -> str:
    """Build the INSERT regex. Possessive quantifiers prevent a stack overflow on long literals."""
    tokens = [
        rf"(?i)\AINSERT[ \t]+INTO[ \t]+\Q{table_name}\E",
        *(r"\(", rf"\Q{key}\E", r"\)", "VALUES"),
        *(r"\(", r"'((?:[^']++|'')*+)'", r"\)", r";\z"),
    ]
    return r"[ \t]*".join(tokens)
