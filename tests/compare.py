"""Helpers to compare results against DuckDB queries and collect them as Python objects."""

from collections import Counter
from collections.abc import Sequence
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from topicsieve.plans.dataset import TABLES


@cache
def sql_result(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.sql("SET timezone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(name)
        return connection.sql(sql).to_arrow_table()


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a table from `data_dir` without Spark."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect DataFrame rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def bag(rows: DataFrame | pa.Table, *columns: str) -> Counter:
    """Return rows as a multiset of tuples, rounding floats to 12 significant digits."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in zip(*values, strict=True)
    )


def assert_same(actual: Counter, expected: Counter) -> None:
    """Assert that two multisets are equal, reporting a sample of mismatched rows on failure."""
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {str(extra[:3])[:800]}; "
        f"{len(missing)} missing rows, such as {str(missing[:3])[:800]}"
    )


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, ignored_columns: Sequence[str] = ()
) -> None:
    """Assert that column names, types and rows match the DuckDB query result.

    Use `ignored_columns` to exclude columns of `df` that cannot be computed in SQL.
    """
    actual = df.drop(*ignored_columns).toArrow()
    expected = sql_result(sql, data_dir)
    assert _column_types(actual) == _column_types(expected)
    assert_same(bag(actual), bag(expected))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]
