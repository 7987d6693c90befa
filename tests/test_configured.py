"""Tests for the start offsets of concurrent configured jobs and the scans needed to resolve them."""

from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.compare import assert_same, bag
from tests.support import (
    NOON,
    Producer,
    make_cells_df,
    make_df,
    make_keys_df,
    read_values,
)
from topicsieve import Consumer, KeyedStore, Latest, RecordTable, WideColumnStore
from topicsieve.jobs import configured
from topicsieve.sources import filesystem, schemas
from topicsieve.streaming.consumer import checkpoint_path

# One list of (topic, partition, offset, seconds after NOON) rows per table file. Includes a
# duplicate record, out-of-order timestamps and nulls.
FILES = [
    [
        ("a", 0, 0, 0),
        ("a", 0, 1, 1),
        ("a", 0, 1, 1),
        ("b", 0, 0, 0),
        ("unread", 0, 9, 0),
    ],
    [
        ("a", 0, 2, 7),
        ("a", 0, 3, 2),
        ("a", 1, 0, 5),
        ("a", 1, 1, None),
        (None, 0, 9, 0),
    ],
    [
        ("a", 0, 4, 9),
        ("a", None, 8, 0),
        ("a", 2, None, 0),
        ("b", 0, 1, 6),
        ("", 0, 3, 1),
    ],
]

# Maps each relay name to (topic, start time in seconds after NOON).
RELAYS = {
    "early": ("a", 0),
    "tied": ("a", 2),
    "late": ("a", 6),
    "other": ("b", 6),
    "nameless": ("", 1),
    "idle": ("missing", 2),
}


def at(seconds):
    return None if seconds is None else NOON + timedelta(seconds=seconds)


def make_records_df(spark, rows):
    records = [
        (*position, None, b"text", NOON, at(seconds)) for *position, seconds in rows
    ]
    return make_df(spark, schemas.RECORDS_SCHEMA, records).coalesce(1)


def run_relays(run, source, relays):
    spark = run.spark
    jobs = [
        (job, "relay", topic, job, at(start), False)
        for job, (topic, start) in relays.items()
    ]
    stores = KeyedStore(lambda: make_keys_df(spark)), WideColumnStore(
        lambda: make_cells_df(spark)
    )
    configs_df = make_df(spark, schemas.JOB_CONFIGS_SCHEMA, jobs)
    configured.run_jobs(configs_df, source, run.topics, *stores, run.positions)


@pytest.fixture(params=["table", "folders"])
def source(request, spark, run):
    for index, rows in enumerate(FILES):
        if request.param == "table":
            make_records_df(spark, rows).write.mode("append").parquet(
                run.path("records")
            )
        else:
            run.topics.publish(
                make_records_df(spark, rows), "a" if index else "b", str(index)
            )
    return (
        RecordTable(spark, run.path("records"))
        if request.param == "table"
        else run.topics
    )


def test_start_offsets_match_standalone_jobs_without_per_job_scans(
    spark, run, source, monkeypatch
):
    source_files = set(source.read().inputFiles())
    scanned_files = set()
    write_once = filesystem.write_once

    def write_once_spy(df, path, *args):
        if path.startswith(run.positions):
            scanned_files.update(df.inputFiles())
        write_once(df, path, *args)

    monkeypatch.setattr(filesystem, "write_once", write_once_spy)
    run_relays(run, source, RELAYS)

    for name, (topic, seconds) in RELAYS.items():
        standalone = Consumer(name, run.path("alone"), topic, Latest(at(seconds)))
        standalone.records(source)
        job_checkpoint = checkpoint_path(run.positions, topic, name)
        for subdir in filesystem.children(spark, standalone.checkpoint):
            dfs = (
                spark.read.parquet(f"{root}/{subdir}")
                for root in (job_checkpoint, standalone.checkpoint)
            )
            assert_same(*map(bag, dfs))
    assert scanned_files and not scanned_files & source_files


def test_restart_does_not_recompute_start_offsets(run, monkeypatch):
    relays = {"all": ("input", 0), "rest": ("input", 1)}
    outline_calls = []
    Producer(run).send("first", "second")
    run_relays(run, run.topics, relays)
    monkeypatch.setattr(
        configured, "outline_topics", lambda *args: outline_calls.append(args) or {}
    )
    run_relays(run, run.topics, relays)

    assert outline_calls == []
    assert read_values(run.topics, "all") == ["first", "second"]
    assert read_values(run.topics, "rest") == ["second"]


def test_unreadable_topic_or_missing_start_time_does_not_stop_other_jobs(run):
    producer = Producer(run)
    producer.send("first", "second")
    producer.send("lost", topic="damaged")
    [file] = run.topics.read("damaged").inputFiles()
    # Deliberately corrupt the file to make the topic unreadable.
    Path(urlparse(file).path).write_text("not a Parquet file")
    relays = {
        "fine": ("input", 1),
        "broken": ("damaged", 5),
        "timeless": ("input", None),
    }
    with pytest.raises(ExceptionGroup, match="jobs failed: broken, timeless"):
        run_relays(run, run.topics, relays)

    assert read_values(run.topics, "fine") == ["second"]
