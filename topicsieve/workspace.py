"""Manage the shared directory for read offsets, working tables and lineage checkpoints."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from posixpath import join

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from topicsieve.sources import filesystem

# Staging directories created by `materialize` in the innermost active `scratch` block.
_staging_paths: ContextVar[list[str] | None] = ContextVar("stages", default=None)

# DataFrames persisted by `persist_on_disk` in that block.
_persisted_dfs: ContextVar[list[DataFrame] | None] = ContextVar("held", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="topicsieve-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def generate_temp_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory."""
    return join(get_shared_dir(spark), "topicsieve", f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared directory and read it back, so it is computed only once.

    The result survives executor loss and gives Spark accurate size statistics for planning
    downstream joins. Inside a `scratch` block, it is deleted when the block exits.
    """
    return _materialize_to_parquet(df, _staging_paths.get())


def persist_on_disk(df: DataFrame) -> None:
    """Lazily persist `df` on executor disks, so the next action caches it for later ones.

    It is unpersisted when the active `scratch` block exits; outside one, this is a no-op. Lost
    partitions are recomputed. A DataFrame the caller has already persisted is left unchanged.
    """
    persisted = _persisted_dfs.get()
    if persisted is not None and df.storageLevel == StorageLevel.NONE:
        persisted.append(df.persist(StorageLevel.DISK_ONLY))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, clean up data stored by `materialize` and `persist_on_disk` within the block.

    Yields a function for materializing results that must outlive the block.
    """
    outer_paths = _staging_paths.get()
    staging_paths = []
    persisted = []
    staging_token = _staging_paths.set(staging_paths)
    persisted_token = _persisted_dfs.set(persisted)
    try:
        yield lambda df: _materialize_to_parquet(df, outer_paths)
    finally:
        _staging_paths.reset(staging_token)
        _persisted_dfs.reset(persisted_token)
        for df in persisted:
            df.unpersist()
        for path in staging_paths:
            fs, hadoop_path = filesystem.resolve(spark, path)
            fs.delete(hadoop_path, True)


def _materialize_to_parquet(
    df: DataFrame, staging_paths: list[str] | None
) -> DataFrame:
    path = generate_temp_path(df.sparkSession, "stage")
    if staging_paths is not None:
        staging_paths.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
