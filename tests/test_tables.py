"""Tests for the tables and directories that jobs write."""

from collections import Counter
from posixpath import basename, dirname
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, isnull

from tests.compare import bag
from tests.support import make_df, make_keys_df, read_values
from topicsieve.sources import filesystem, tables
from topicsieve.workspace import materialize, get_shared_dir

COUNTS_SCHEMA = "message string, n bigint"


def add_counts(rows):
    return rows.groupBy("message").agg(F.sum("n").alias("n"))


def test_folder_names_are_safe_and_unique():
    names = [
        "input",
        "Input",
        "",
        ".",
        "..",
        "../up",
        "_hidden",
        "a/b",
        "a=b",
        "*",
        "ü",
        "x" * 300,
    ]
    folders = [filesystem.folder_name(name) for name in names]

    assert folders[:2] == names[:2]
    assert len(set(folders)) == len(names)
    for folder in folders:
        assert (
            folder[0].isalnum() and len(folder) < 250 and not set(folder) & set("/=*")
        )


def test_append_is_idempotent_per_batch(spark, run):
    table = run.append_table("table", "message string")
    assert table.read().collect() == []
    for batch_id, message in (("one", "a"), ("two", "a"), ("one", "replayed")):
        table.append(make_keys_df(spark, message), batch_id)

    assert bag(table.read()) == {("a",): 2}
    assert bag(table.read("two")) == {("a",): 1}


def test_failed_append_exposes_no_partial_data(spark, run):
    table = run.append_table("table", "id bigint")
    failing_df = spark.range(100, numPartitions=4).filter(
        isnull(assert_true(col("id") < 90))
    )
    with pytest.raises(PySparkException):
        table.append(failing_df, "batch")
    assert table.read().count() == 0

    table.append(spark.range(100), "batch")
    assert table.read().count() == 100


def test_snapshot_can_be_derived_from_previous_version(spark, run):
    table = run.snapshot_table("table", "id bigint")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(1), "first")
    for _ in range(2):
        table.replace(table.read().withColumn("id", col("id") + 1), "second")

    assert (
        table.version(),
        table.read().first().id,
        table.read("first").first().id,
    ) == (1, 1, 0)
    assert table.superseded() == [f"{table.path}/0000000000-first"]


def test_detects_conflicting_writes_to_same_version(spark, run):
    table = run.snapshot_table("table", "id bigint")
    table.replace(spark.range(1))
    spark.range(1).write.parquet(f"{table.path}/0000000000-other")
    with pytest.raises(OSError, match="two writers"):
        table.read()


def test_upsert_merges_rows_and_compacts_older_versions(spark, run, monkeypatch):
    monkeypatch.setattr(tables, "FAN_IN", 2)
    table = run.upsert_table("table", COUNTS_SCHEMA, add_counts)
    expected = []
    for i in range(7):
        rows = [("always", 1), ("always", 1), (f"key {i % 3}", 1)]
        for _ in range(2):
            table.upsert(make_df(spark, COUNTS_SCHEMA, rows), f"batch {i}")
        expected.append(
            Counter(message for message, _ in rows) + (expected or [Counter()])[-1]
        )

    for version, counts in enumerate(expected):
        assert bag(table.read(version)) == Counter(counts.items())
    active = {basename(dirname(file)) for file in table.read().inputFiles()}
    superseded = set(map(basename, table.superseded()))
    assert (len(active), len(superseded), len(active | superseded)) == (3, 4, 7)


def test_compaction_preserves_all_batches_in_fewer_directories(spark, run, monkeypatch):
    monkeypatch.setattr(tables, "FAN_IN", 3)
    table = tables.CompactedTable(spark, run.path("table"), "id bigint", sort_by="id")
    for i in [*range(19), 18]:
        table.append(spark.range(2 * i, 2 * i + 2, 1, 1), f"batch {i}")

    assert bag(table.read()) == bag(spark.range(38))
    assert bag(table.read("batch 4")) == bag(spark.range(8, 10))
    assert len({dirname(file) for file in table.read().inputFiles()}) == 3


def test_missing_versions_are_tolerated_only_if_superseded(spark, run):
    table = run.upsert_table("table", COUNTS_SCHEMA, add_counts)
    df = make_df(spark, COUNTS_SCHEMA, [("a", 1)])
    df.write.parquet(f"{table.path}/0000000007-absorbed-all-before")
    table.upsert(df)
    assert (table.version(), table.read().first().n) == (8, 2)

    df.write.parquet(f"{table.path}/0000000010-after-a-lost-version")
    with pytest.raises(FileNotFoundError, match="no version 9"):
        table.read()


def test_missing_upsert_table_reads_empty_but_read_existing_raises(run):
    table = run.upsert_table("table", COUNTS_SCHEMA, add_counts)
    assert table.read().collect() == []
    with pytest.raises(FileNotFoundError):
        table.read_existing()


def test_routing_retry_completes_after_partial_failure(spark, run, monkeypatch):
    records = make_df(
        spark, "out_topic string, payload binary", [("a", b"1"), ("ü/+ %", b"2")]
    )
    original_move = filesystem.move

    def fail_at_topic_a(session, source, target):
        if dirname(target).endswith("/a"):
            raise OSError("the disk is gone")
        original_move(session, source, target)

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(filesystem, "move", fail_at_topic_a)
        run.topics.route(records, "batch")
    assert (read_values(run.topics, "a"), read_values(run.topics, "ü/+ %")) == (
        [],
        ["2"],
    )

    run.topics.route(records, "batch")
    assert (read_values(run.topics, "a"), read_values(run.topics, "ü/+ %")) == (
        ["1"],
        ["2"],
    )


def test_materialize_writes_to_shared_dir(spark):
    [file, *_] = materialize(spark.range(3)).inputFiles()
    assert urlparse(file).path.startswith(urlparse(get_shared_dir(spark)).path)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
