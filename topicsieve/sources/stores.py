"""Lookup tables backed by any Spark data source, and scans that prepare them for lookup joins."""

from collections.abc import Mapping
from dataclasses import dataclass
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct

from topicsieve.functions.times import EPOCH
from topicsieve.sources.defaults import (
    ID_FAMILY,
    ID_QUALIFIER,
    KEY_COLUMN,
    LOOKUP_TABLE,
)

# Known columns of a wide-column row, as a mapping of qualifier to column family.
ROW_COLUMNS = {
    ID_QUALIFIER: ID_FAMILY,
    "origin": "meta",
    "quota": "meta",
    "note": "meta",
}

# Default timestamp for unversioned cells, so that any real put or delete is newer.
UNVERSIONED_TIMESTAMP = EPOCH

# The usual ZooKeeper parent znode for an HBase cluster without Kerberos.
HBASE_ZNODE = "/hbase-unsecure"


@dataclass
class ExternalTable:
    """A table defined by a Spark data source `format` and its `options`."""

    spark: SparkSession
    format: str
    options: Mapping[str, str]

    def read(self) -> DataFrame:
        """Load the current state of the table.

        The schema is inferred from the source. With an explicit schema, a table missing its files
        or key column would read as empty and every message would become a lookup miss.
        """
        return self.spark.read.format(self.format).options(**self.options).load()


def parquet_table(
    spark: SparkSession, base_dir: str, table: str = LOOKUP_TABLE
) -> ExternalTable:
    """Define a table backed by the Parquet file or directory named `table` in `base_dir`."""
    return ExternalTable(spark, "parquet", {"path": join(base_dir, table)})


def jdbc_table(
    spark: SparkSession, url: str, table: str = LOOKUP_TABLE, **options: str
) -> ExternalTable:
    """Define a JDBC table. Large tables need the JDBC read partitioning `options`."""
    return ExternalTable(spark, "jdbc", {"url": url, "dbtable": table, **options})


def cassandra_table(
    spark: SparkSession, hosts: str, port: int, keyspace: str, table: str = LOOKUP_TABLE
) -> ExternalTable:
    """Define a table read through the Spark Cassandra connector. `hosts` is comma-separated."""
    options = {
        "spark.cassandra.connection.host": hosts,
        "spark.cassandra.connection.port": str(port),
        "keyspace": keyspace,
        "table": table,
    }
    return ExternalTable(spark, "org.apache.spark.sql.cassandra", options)


def hbase_table(
    spark: SparkSession,
    table: str = LOOKUP_TABLE,
    columns: Mapping[str, str] | None = None,
) -> ExternalTable:
    """Define a table read through the HBase Spark connector; see `hbase_settings` to connect.

    Without `columns` (qualifier to family), only the row key is mapped. The scan then covers all
    column families and returns every row that has a cell. Column filter pushdown is disabled
    because it requires the connector on the region servers; row key filters do not.
    """
    mapping = ["row_key BINARY :key"]
    mapping += [
        f"{name} BINARY {family}:{name}" for name, family in (columns or {}).items()
    ]
    options = {
        "hbase.table": table,
        "hbase.columns.mapping": ", ".join(mapping),
        "hbase.spark.use.hbasecontext": "false",
        "hbase.spark.pushdown.columnfilter": "false",
    }
    return ExternalTable(spark, "org.apache.hadoop.hbase.spark", options)


def hbase_settings(
    zookeeper: str, root_dir: str | None = None, znode_parent: str = HBASE_ZNODE
) -> dict[str, str]:
    """Return Spark session settings for the HBase connector. `zookeeper` is `hosts:port`."""
    hosts, _, port = zookeeper.rpartition(":")
    if not hosts or not port.isdigit():
        raise ValueError(f"expected hosts:port, got {zookeeper!r}")
    settings = {
        "hbase.zookeeper.quorum": hosts,
        "hbase.zookeeper.property.clientPort": port,
        "zookeeper.znode.parent": znode_parent,
        "hbase.rootdir": root_dir,
    }
    return {f"spark.hadoop.{name}": value for name, value in settings.items() if value}


def scan_keyed_table(df: DataFrame, key: str = KEY_COLUMN) -> DataFrame:
    """Select the table's key column as a string column named `message`."""
    return df.select(col(key).cast("string").alias("message"))


def scan_wide_column_table(
    df: DataFrame, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row per cell of a wide-column table, across all column families.

    Omit `columns` if the table already has one row per cell. To unpivot a table with one column
    per qualifier, map each qualifier to its family in `columns`; null values are dropped.
    """
    if columns is None:
        return df
    cells = (
        struct(
            lit(family).alias("col_family"),
            lit(qualifier).alias("qualifier"),
            lit(UNVERSIONED_TIMESTAMP).alias("written_at"),
            col(qualifier).cast("binary").alias("cell_value"),
        )
        for qualifier, family in columns.items()
    )
    return df.select("row_key", inline(array(*cells))).filter(isnotnull("cell_value"))
