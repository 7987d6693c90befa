"""Directory operations for any file system Spark supports: local, HDFS or an object store."""

import hashlib
import re
import time
import uuid
from collections.abc import Callable, Sequence
from posixpath import basename, dirname, join

from pyspark.sql import DataFrame, SparkSession

_SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]{0,199}")

# By default, Spark silently skips files more than a week older than the newest file.
STREAM_OPTIONS = {"maxFileAge": "36500d"}


def folder_name(name: str) -> str:
    """Return a directory name unique to `name`, visible to Spark and safe from path traversal."""
    if _SAFE_NAME_PATTERN.fullmatch(name):
        return name
    return f"named~{hashlib.sha256(name.encode()).hexdigest()}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, hadoop_path = resolve(spark, path)
    filesystem.mkdirs(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, excluding those Spark treats as hidden."""
    filesystem, hadoop_path = resolve(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    # Fetch the listing as one string; a Py4J call per entry is slow for large directories.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        filesystem.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    names = map(basename, listing.split("\0"))
    return sorted(name for name in names if name and not name.startswith(("_", ".")))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, raising `OSError` if `target` exists or the rename fails."""
    filesystem, source_path = resolve(spark, source)
    _, target_path = resolve(spark, target)
    filesystem.mkdirs(target_path.getParent())
    if filesystem.exists(target_path) or not filesystem.rename(
        source_path, target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def write_parquet(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new Parquet directory, using Zstandard unless the session configures a codec.

    Spark's default, Snappy, only compresses repeated sequences, so random keys stay at full size.
    """
    codec = rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    rows.write.partitionBy(*partition_by).parquet(path, compression=codec)


def write_once(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    finish: Callable[[SparkSession, str], None] | None = None,
) -> None:
    """Write a Parquet directory unless it already exists.

    Files are written to a hidden staging directory that is then renamed, so readers never see
    partial output and retries are idempotent. `finish` is called on the staging directory
    before the rename.
    """
    spark = rows.sparkSession
    if exists(spark, path):
        return
    staging_path = join(dirname(path), f"_staging-{uuid.uuid4().hex}")
    write_parquet(rows, staging_path, partition_by)
    if finish is not None:
        finish(spark, staging_path)
    move(spark, staging_path, path)


def date_in_order(spark: SparkSession, path: str) -> None:
    """Set increasing modification times on a write's part files, in task order.

    The file stream source processes files in order of modification time.
    """
    names = children(spark, path)
    now_ms = time.time_ns() // 1_000_000
    for name in names:
        if not name.startswith("part-"):
            date_in_order(spark, join(path, name))
        elif len(names) > 1:
            filesystem, file_path = resolve(spark, join(path, name))
            filesystem.setTimes(file_path, now_ms + int(name.split("-")[1]), -1)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Stream a Parquet directory or file. Spark only accepts a single file as a glob pattern."""
    if is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(schema)
        .options(**STREAM_OPTIONS | options)
        .parquet(path)
    )


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
