"""Parquet tables with idempotent batch writes.

Each write has a batch ID and creates one new directory. An ID that was already written is
skipped, so replays are safe. Files are never modified or deleted, so readers need no locks.
`AppendTable` supports concurrent writers; the versioned tables require a single writer.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from posixpath import basename, join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from topicsieve.sources import filesystem

# An upsert table compacts this many directories of one tier into one of the next tier.
FAN_IN = 8

# Returns a subset of the input rows.
RowFilter = Callable[[DataFrame], DataFrame]


def generate_batch_id() -> str:
    """Generate a batch ID for a non-streaming write that will not be replayed."""
    return uuid.uuid4().hex


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with `schema` that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema)
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    )
    return spark.range(0).select(*null_columns).limit(0)


def drop_repeats(rows: DataFrame) -> DataFrame:
    """Deduplicate rows. Used as the merge function of an `UpsertTable` keyed on the whole row."""
    return rows.drop("table_version").distinct()


@dataclass
class AppendTable:
    """An append-only table."""

    spark: SparkSession
    path: str
    schema: str

    def append(self, rows: DataFrame, batch: str) -> None:
        """Append `rows`, unless this batch ID was already written."""
        filesystem.write_once(_cast_to_schema(rows, self.schema), self._folder(batch))

    def read(self, batch: str | None = None) -> DataFrame:
        """Read all rows, or only those of `batch`."""
        path = self.path if batch is None else self._folder(batch)
        if not filesystem.exists(self.spark, path):
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            path, recursiveFileLookup=True
        )

    def _folder(self, batch: str) -> str:
        return join(self.path, filesystem.folder_name(batch))


@dataclass
class VersionedTable:
    """A table whose batches are versioned from 0, in directories named `<version>-<batch>`."""

    spark: SparkSession
    path: str
    schema: str

    def version(self) -> int | None:
        """Return the latest version, or None if the table has never been written."""
        return max(self._folders(), default=None)

    def _folders(self) -> dict[int, str]:
        """Map each version to its directory, oldest first."""
        names = filesystem.children(self.spark, self.path)
        version_dirs = {
            int(name.partition("-")[0]): join(self.path, name) for name in names
        }
        if len(version_dirs) < len(names):
            raise OSError(f"{self.path} had two writers at once")
        return version_dirs

    def _scan(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path)

    def _add_version(
        self,
        rows: DataFrame,
        batch: str | None,
        version_dirs: dict[int, str],
        partition_by: Sequence[str] = (),
        finalize: Callable[[SparkSession, str], None] | None = None,
    ) -> None:
        """Write the next version after `version_dirs`, unless they already include `batch`."""
        batch = batch or generate_batch_id()
        if _find_batch_folder(batch, version_dirs) is None:
            dir_name = (
                f"{_next_version(version_dirs):010d}-{filesystem.folder_name(batch)}"
            )
            filesystem.write_once(
                rows, join(self.path, dir_name), partition_by, finalize
            )


class SnapshotTable(VersionedTable):
    """A table written as full snapshots; the latest version is its current state."""

    def replace(self, rows: DataFrame, batch: str | None = None) -> None:
        """Replace the table's contents with `rows`, which may be derived from the table itself."""
        self._add_version(_cast_to_schema(rows, self.schema), batch, self._folders())

    def read(self, batch: str | None = None) -> DataFrame:
        """Read the latest snapshot, or the one written by `batch`. Raise if it does not exist."""
        version_dirs = self._folders()
        path = (
            _find_batch_folder(batch, version_dirs)
            if batch
            else max(version_dirs.values(), default=None)
        )
        if path is None:
            raise FileNotFoundError(f"no such table or batch at {self.path}")
        return self._scan(path)

    def superseded(self) -> list[str]:
        """List the directories that a retention job may delete once they have no active readers."""
        return list(self._folders().values())[:-1]


@dataclass
class DailyTable(VersionedTable):
    """A date-partitioned table in which writing a date again overwrites that partition."""

    date_column: str

    def replace_dates(
        self, rows: DataFrame, dates: Iterable[date] = (), batch: str | None = None
    ) -> None:
        """Atomically overwrite the partitions in `rows`, and those in `dates` even if empty."""

        def create_partition_dirs(spark: SparkSession, path: str) -> None:
            for day in dates:
                filesystem.make_folder(spark, join(path, f"{self.date_column}={day}"))

        rows = _cast_to_schema(rows, self.schema)
        self._add_version(
            rows, batch, self._folders(), [self.date_column], create_partition_dirs
        )

    def read(self) -> DataFrame:
        """Read each date partition from the latest version that contains it."""
        dfs = [empty_dataframe(self.spark, self.schema)]
        seen_dates = set()
        for path in reversed(self._folders().values()):
            dates = set(filesystem.children(self.spark, path)) - seen_dates
            if dates:
                reader = self.spark.read.schema(self.schema).option("basePath", path)
                dfs.append(
                    reader.parquet(*(join(path, date) for date in sorted(dates)))
                )
                seen_dates |= dates
        return reduce(DataFrame.unionByName, dfs)


@dataclass
class UpsertTable(VersionedTable):
    """A merge-on-read table with one row per key, where upsert cost scales with batch size.

    `merge` combines rows with the same key into one. It must give the same result however the
    rows are split between calls, and may use the extra column `table_version` to prefer newer
    rows. An upsert writes only the affected keys, and reads merge them with earlier versions.
    Every `FAN_IN`-th upsert also compacts the preceding directories, so both write amplification
    and the number of directories to read grow logarithmically with the number of batches.
    """

    merge: Callable[[DataFrame], DataFrame]

    def upsert(
        self, rows: DataFrame, batch: str | None = None, distinct_keys: bool = False
    ) -> None:
        """Merge `rows` into the table, unless this batch ID was already written.

        Set `distinct_keys` if the keys in `rows` are unique, to avoid a deduplication shuffle.
        """
        version_dirs = self._folders()
        version = _next_version(version_dirs)
        dfs_to_compact = self._parts(
            version_dirs,
            _covering_versions(
                version - 1, oldest=version + 1 - _version_span(version)
            ),
        )
        rows = _cast_to_schema(rows, self.schema)
        if dfs_to_compact or not distinct_keys:
            rows = self._merged(
                [rows.withColumn("table_version", lit(version)), *dfs_to_compact]
            )
        self._add_version(rows, batch, version_dirs)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version` (default: latest). It is empty before the first upsert."""
        if self.version() is None:
            return empty_dataframe(self.spark, self.schema)
        return self.read_existing(version)

    def read_existing(
        self, version: int | None = None, key_filter: RowFilter | None = None
    ) -> DataFrame:
        """Like `read`, but raise if the table is missing, so lookups do not treat it as empty.

        `key_filter` runs before the merge shuffle. It must keep or drop all rows of a given key.
        """
        version_dirs = self._folders()
        target_version = max(version_dirs, default=0) if version is None else version
        dfs = self._parts(version_dirs, _covering_versions(target_version))
        combined_df = reduce(DataFrame.unionByName, dfs)
        rows = key_filter(combined_df) if key_filter else combined_df
        return self._merged([rows]) if len(dfs) > 1 else rows.drop("table_version")

    def superseded(self) -> list[str]:
        """List the directories that a retention job may delete once they have no active readers."""
        version_dirs = self._folders()
        active_versions = set(_covering_versions(max(version_dirs, default=0)))
        return [
            path
            for version, path in version_dirs.items()
            if version not in active_versions
        ]

    def _parts(
        self, version_dirs: dict[int, str], versions: Iterable[int]
    ) -> list[DataFrame]:
        dfs = []
        for version in versions:
            if version not in version_dirs:
                raise FileNotFoundError(f"{self.path} has no version {version}")
            dfs.append(
                self._scan(version_dirs[version]).withColumn(
                    "table_version", lit(version)
                )
            )
        return dfs

    def _merged(self, dfs: list[DataFrame]) -> DataFrame:
        return _cast_to_schema(
            self.merge(reduce(DataFrame.unionByName, dfs)), self.schema
        )


class CompactedTable:
    """An append-only table for jobs that reread it on every batch.

    Directories are compacted as in `UpsertTable`, so a read opens only a few. Compacted rows are
    sorted by `sort_by`, which lets a filter on that column skip most of the files.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, sort_by: str):
        self._writer = UpsertTable(
            spark,
            path,
            f"{schema}, batch string",
            merge=lambda rows: rows.orderBy(sort_by),
        )
        self._reader = replace(self._writer, merge=lambda rows: rows)

    def append(self, rows: DataFrame, batch: str) -> None:
        """Append `rows`, unless this batch ID was already written."""
        self._writer.upsert(
            rows.withColumn("batch", lit(batch)), batch, distinct_keys=True
        )

    def read(self, batch: str | None = None) -> DataFrame:
        """Read all rows, or only those of `batch`. The table is empty before the first append."""
        rows = self._reader.read()
        return (rows if batch is None else rows.filter(col("batch") == batch)).drop(
            "batch"
        )

    def read_existing(self) -> DataFrame:
        """Read all rows. Raise if the table is missing, so lookups do not treat it as empty."""
        return self._reader.read_existing().drop("batch")


def _next_version(version_dirs: dict[int, str]) -> int:
    return max(version_dirs, default=-1) + 1


def _find_batch_folder(batch: str, version_dirs: dict[int, str]) -> str | None:
    batch_dirs = {
        basename(path).partition("-")[2]: path for path in version_dirs.values()
    }
    return batch_dirs.get(filesystem.folder_name(batch))


def _covering_versions(newest: int, oldest: int = 0) -> Iterator[int]:
    """Yield the upsert table versions whose directories cover `newest` down to `oldest`."""
    while newest >= oldest:
        yield newest
        newest -= _version_span(newest)


def _version_span(version: int) -> int:
    """Return how many upsert table versions are compacted into `version`, including itself."""
    span = 1
    while (version + 1) % (span * FAN_IN) == 0:
        span *= FAN_IN
    return span


def _cast_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    fields = StructType.fromDDL(schema)
    return rows.select(*(col(field.name).cast(field.dataType) for field in fields))
