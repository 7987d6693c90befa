"""Streaming tests for the relay and both lookup jobs: startup, shutdown, restarts and outages."""

import os
import re
import time
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    LOOKUPS,
    UUID_V4,
    Producer,
    make_cells_df,
    parametrize_functions,
    make_df,
    make_keys_df,
    read_key_values,
    send_hits_and_misses,
    shuffled_columns,
    read_values,
)
from topicsieve import (
    Consumer,
    Earliest,
    FromOffsets,
    KeyedStore,
    Latest,
    RecordTable,
    WideColumnStore,
    parquet_table,
    start_key_lookup,
    start_relay,
    start_row_lookup,
)
from topicsieve.jobs.ordered import start_ordered_key_lookup
from topicsieve.sources import filesystem
from topicsieve.streaming.start import START_OFFSETS_SCHEMA
from topicsieve.streaming.together import run_concurrently
from topicsieve.streaming.writers import foreach_batch
from topicsieve.workspace import materialize

# The lookup tables contain every message except the third.
MESSAGES = ["test data 1", "test data 2", "test data 3", "test data 4", "test data 5"]
KNOWN_KEYS = ["test data 1", "test data 2", "test data 4", "test data 5"]
VERDICTS = ["MATCH", "MATCH", "MISMATCH", "MATCH", "MATCH"]


@pytest.fixture
def producer(run):
    return Producer(run)


@pytest.fixture
def consumer(run):
    return Consumer("job", run.positions)


@pytest.fixture
def follower(consumer):
    return replace(consumer, interval="0 seconds")


def relay_once(run, consumer):
    start_relay(run.topics, run.topics, consumer).awaitTermination()


def keyed_store(run, *keys):
    make_keys_df(run.spark, *keys).write.parquet(run.path("lookup"))
    return KeyedStore(parquet_table(run.spark, run.folder).read)


def list_topic_files(run, topic):
    return sorted(Path(urlparse(run.topics.root).path, topic).rglob("*.parquet"))


def test_relay_copies_only_messages_sent_after_startup(run, producer, follower):
    producer.send("test-message-ignore")
    query = start_relay(
        run.topics, run.topics, replace(follower, job_name="nightly relay")
    )
    producer.send("test-message")
    query.processAllAvailable()

    [(key, value)] = read_key_values(run.topics)
    assert value == "test-message"
    assert re.fullmatch(UUID_V4, key)
    assert query.name == "nightly relay"


def test_key_lookup_publishes_verdicts_with_random_keys(run, producer, follower):
    producer.send(*MESSAGES)
    query = start_key_lookup(
        run.topics, run.topics, keyed_store(run, *KNOWN_KEYS), follower, "output"
    )
    producer.send(*MESSAGES)
    query.processAllAvailable()

    keys, values = zip(*read_key_values(run.topics), strict=True)
    assert list(values) == VERDICTS
    assert all(re.fullmatch(UUID_V4, key) for key in keys)


def test_row_lookup_publishes_verdicts_keyed_by_message(spark, run, producer, follower):
    make_cells_df(spark, *KNOWN_KEYS).write.parquet(run.path("lookup"))
    store = WideColumnStore(parquet_table(spark, run.folder).read)
    producer.send(*MESSAGES)
    query = start_row_lookup(run.topics, run.topics, store, follower, "output")
    producer.send(*MESSAGES)
    query.processAllAvailable()

    assert read_key_values(run.topics) == list(zip(MESSAGES, VERDICTS, strict=True))


@parametrize_functions("start", LOOKUPS)
def test_verdicts_are_written_in_message_order(run, start, every_join):
    expected, store = send_hits_and_misses(run, start)
    start(
        run.topics, run.topics, store, run.consumer("job", "input"), "output"
    ).awaitTermination()

    files = list_topic_files(run, "output")
    assert len(files) > 2 or every_join == "broadcast"
    assert files == sorted(files[::-1], key=os.path.getmtime)
    payloads = [
        value for file in files for value in pq.read_table(file)["payload"].to_pylist()
    ]
    assert payloads == expected * 2


@parametrize_functions("start", LOOKUPS)
def test_verdicts_are_sorted_before_conversion_to_records(
    run, start, writes, large_tables
):
    _, store = send_hits_and_misses(run, start)
    start(
        run.topics, run.topics, store, run.consumer("job", "input"), "output"
    ).awaitTermination()

    required_columns = {"topic", "partition_id", "record_offset", "verdict"}
    actual_columns = set(shuffled_columns(writes["output"])[0])
    assert actual_columns == (
        required_columns if start is start_key_lookup else required_columns | {"key"}
    )


def test_ordered_lookup_writes_contiguous_offset_range_per_file(run, every_join):
    _, store = send_hits_and_misses(run, start_key_lookup)
    consumer = run.consumer("job", "input")
    start_ordered_key_lookup(run.topics, run.topics, store, consumer).awaitTermination()

    tables = [
        pq.ParquetFile(file).read() for file in list_topic_files(run, "input_verdicts")
    ]
    offsets = [
        offset for table in tables for offset in table["record_offset"].to_pylist()
    ]
    assert len(tables) > 2 or every_join == "broadcast"
    assert offsets == [*range(200)] * 2


def test_file_with_old_modification_time_is_relayed(run, producer, consumer):
    consumer = replace(consumer, start=Earliest())
    for message in ("first", "late", "third"):
        existing_files = list_topic_files(run, "input")
        producer.send(message)
        if message == "late":
            [file] = set(list_topic_files(run, "input")) - set(existing_files)
            os.utime(file, (0, time.time() - 8 * 24 * 3600))
        relay_once(run, consumer)

    assert read_values(run.topics) == ["first", "late", "third"]


@pytest.mark.parametrize("by_offsets", [False, True])
def test_backlog_files_are_not_read(spark, run, producer, consumer, by_offsets):
    producer.send("old")
    producer.send("older")
    offsets_df = make_df(spark, START_OFFSETS_SCHEMA, [("input", 0, 2)])
    consumer = replace(
        consumer, start=FromOffsets(offsets_df) if by_offsets else Latest()
    )
    consumer.records(run.topics)
    for file in list_topic_files(run, "input"):
        file.write_text("corrupted for the test, so that reading it would fail")
    producer.send("new")
    producer.send("new partition", partition=1)
    relay_once(run, consumer)

    assert read_values(run.topics) == ["new", "new partition"]


def test_first_run_on_table_source_reads_no_records(spark, run, consumer, awkward_dir):
    source = RecordTable(spark, f"{awkward_dir}/topic_records.parquet")
    query = start_relay(source, run.topics, consumer)
    query.awaitTermination()
    assert sum(batch.numInputRows for batch in query.recentProgress) == 0


def test_materialized_files_are_deleted_after_batch(run, producer):
    producer.send("a")
    consumer, files = run.consumer("job"), []
    stream_df = consumer.records(run.topics)
    writer = foreach_batch(
        stream_df, lambda batch_df, _: files.extend(materialize(batch_df).inputFiles())
    )
    consumer.launch(writer).awaitTermination()
    assert files and not any(filesystem.exists(run.spark, file) for file in files)


def test_duplicate_messages_get_unique_keys_across_batches(run, producer, follower):
    query = start_relay(run.topics, run.topics, follower)
    for _ in range(3):
        producer.send("same", "same", None, "")
        query.processAllAvailable()

    assert read_values(run.topics) == ["same", "same", None, ""] * 3
    assert len({key for key, _ in read_key_values(run.topics)}) == 12


def test_running_job_picks_up_new_keys_and_preserves_earlier_verdicts(
    spark, run, producer, follower
):
    query = start_key_lookup(
        run.topics, run.topics, keyed_store(run, "a"), follower, "output"
    )
    producer.send("a", "b")
    query.processAllAvailable()
    make_keys_df(spark, "b").write.mode("append").parquet(run.path("lookup"))
    producer.send("a", "b")
    query.processAllAvailable()

    assert read_values(run.topics) == ["MATCH", "MISMATCH", "MATCH", "MATCH"]


def test_restart_catches_up_on_existing_and_new_partitions(run, producer, consumer):
    producer.send("backlog")
    relay_once(run, consumer)
    producer.send("meanwhile")
    producer.send("new partition", partition=1)
    relay_once(run, consumer)
    relay_once(run, consumer)

    assert read_values(run.topics) == ["meanwhile", "new partition"]


def test_new_consumer_id_skips_backlog_and_preserves_existing_checkpoint(
    run, producer, consumer
):
    relay_once(run, consumer)
    producer.send("for the old ID")
    relay_once(run, replace(consumer, consumer_id="other"))
    assert read_values(run.topics) == []

    relay_once(run, consumer)
    assert read_values(run.topics) == ["for the old ID"]


def test_late_writes_to_shared_topic_are_not_skipped_as_backlog(
    run, producer, consumer
):
    reader = replace(consumer, topic="output")
    producer.send("a")
    for writer_id in ("fast", "slow"):
        relay_once(run, replace(consumer, consumer_id=writer_id, start=Earliest()))
        start_relay(run.topics, run.topics, reader, "copy").awaitTermination()

    assert read_values(run.topics, "output") == ["a", "a"]
    assert read_values(run.topics, "copy") == ["a"]


def test_start_position_is_ignored_on_restart(run, producer, consumer):
    producer.send("first")
    relay_once(run, replace(consumer, start=Earliest()))
    producer.send("meanwhile")
    relay_once(run, consumer)

    assert read_values(run.topics) == ["first", "meanwhile"]


def test_job_starts_from_explicit_offsets(spark, run, producer, consumer):
    producer.send("done", "next", "last")
    offsets_df = make_df(spark, START_OFFSETS_SCHEMA, [("input", 0, 1)])
    relay_once(run, replace(consumer, start=FromOffsets(offsets_df)))

    assert read_values(run.topics) == ["next", "last"]


def test_run_with_new_checkpoint_is_not_treated_as_replay(run, producer, consumer):
    producer.send("again")
    for checkpoint_dir in ("old", "new"):
        relay_once(
            run, replace(consumer, start=Earliest(), positions=run.path(checkpoint_dir))
        )

    assert read_values(run.topics) == ["again", "again"]


def test_replay_does_not_duplicate_records_or_change_keys(
    run, disk, producer, consumer
):
    producer.send("a", "b")
    consumer = replace(consumer, start=Earliest())
    disk.crash(run, lambda: start_relay(run.topics, run.topics, consumer))
    before_replay = read_key_values(run.topics)
    relay_once(run, consumer)

    assert len(before_replay) == 2
    assert read_key_values(run.topics) == before_replay


@pytest.mark.parametrize("damage", ["gone", "no files", "no key column"])
def test_unreadable_lookup_table_fails_batch(spark, run, producer, consumer, damage):
    healthy_store = keyed_store(run, "a")
    if damage == "no files":
        filesystem.make_folder(spark, run.path("damaged"))
    if damage == "no key column":
        spark.range(1).write.parquet(run.path("damaged"))
    unreadable_store = KeyedStore(parquet_table(spark, run.folder, "damaged").read)
    consumer = replace(consumer, start=Earliest())
    producer.send("a", "b")

    with pytest.raises(StreamingQueryException):
        start_key_lookup(
            run.topics, run.topics, unreadable_store, consumer, "output"
        ).awaitTermination()
    assert read_values(run.topics) == []

    start_key_lookup(
        run.topics, run.topics, healthy_store, consumer, "output"
    ).awaitTermination()
    assert read_values(run.topics) == ["MATCH", "MISMATCH"]


def test_failing_job_does_not_stop_other_jobs(run, producer, consumer):
    def start_failing_job():
        raise OSError("no route to the store")

    producer.send("a")
    consumer = replace(consumer, start=Earliest())
    jobs = {
        "broken": start_failing_job,
        "fine": lambda: start_relay(run.topics, run.topics, consumer),
    }
    with pytest.raises(ExceptionGroup, match="jobs failed: broken"):
        run_concurrently(jobs)

    assert read_values(run.topics) == ["a"]
