"""Tests for reading an output topic in write order."""

from collections import Counter

import pytest

from tests.compare import assert_same, bag
from tests.support import NOON, make_df, settings, shuffled_columns
from topicsieve.jobs.pairing import read_in_write_order
from topicsieve.operators import skew
from topicsieve.sources import schemas

PARTITIONS = [
    ("input", 0),
    ("input", 1),
    ("", 0),
    ("input", None),
    (None, 0),
    (None, None),
]
VALUES = [b"MATCH", b"MATCH", None, b""]


def make_records(offsets):
    """Build one record per offset and partition, interleaving the partitions."""
    return [
        (*partition, offset, VALUES[offset % 3], VALUES[offset % 4], NOON, NOON)
        for offset in offsets
        for partition in PARTITIONS
    ]


def expected_row_numbers(records):
    partition_counts, expected = Counter(), Counter()
    for topic, partition, _, key, value, *_ in records:
        expected[topic, partition, key, value, partition_counts[topic, partition]] += 1
        partition_counts[topic, partition] += 1
    return expected


@pytest.fixture
def published(spark, run):
    """Publish two multi-file batches. The second has lower offsets, including duplicates."""
    batches = [make_records(range(100, 130)), make_records([0, 1, 1, 2, 7, 7, 8])]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for batch_id, records in enumerate(batches):
            run.topics.publish_in_order(
                make_df(spark, schemas.RECORDS_SCHEMA, records), "output", str(batch_id)
            )
    return [record for records in batches for record in records]


def test_ordered_output_is_numbered_without_shuffling_payloads(
    run, published, either_size
):
    numbered_df = read_in_write_order(run.topics, "output")

    assert_same(bag(numbered_df), expected_row_numbers(published))
    assert not any("payload" in columns for columns in shuffled_columns(numbered_df))


def test_row_numbers_are_unchanged_when_file_metadata_exceeds_broadcast_limit(
    run, published, large_tables, monkeypatch
):
    monkeypatch.setattr(skew, "BOOKKEEPING_BYTES", 0)
    assert_same(
        bag(read_in_write_order(run.topics, "output")), expected_row_numbers(published)
    )


def test_file_with_interleaved_partitions_is_numbered_in_write_order(
    spark, run, published, either_size
):
    interleaved = make_records([5, 3, 3, 4])
    run.topics.publish(
        make_df(spark, schemas.RECORDS_SCHEMA, interleaved).coalesce(1), "output", "2"
    )
    assert_same(
        bag(read_in_write_order(run.topics, "output")),
        expected_row_numbers(published + interleaved),
    )


def test_missing_or_empty_output_returns_no_rows(spark, run):
    run.topics.publish_in_order(
        make_df(spark, schemas.RECORDS_SCHEMA, []), "empty", "0"
    )
    for topic in ("missing", "empty"):
        numbered_df = read_in_write_order(run.topics, topic)
        assert numbered_df.isEmpty()
        assert numbered_df.dtypes[-1] == ("place", "bigint")
