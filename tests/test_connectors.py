"""Tests for the options and data passed to the Kafka, Cassandra and HBase connectors.

The connectors are not bundled with Spark and need running services, so they are not exercised.
Kafka is stubbed with Parquet directories that use the connector's schemas. All addresses are fake.
"""

import json
from collections import Counter
from datetime import UTC, datetime
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tests.compare import bag, collect_dicts
from tests.support import (
    LOOKUPS,
    NOON,
    make_cells_df,
    parametrize_functions,
    make_df,
    send_hits_and_misses,
)
from topicsieve import (
    Consumer,
    Earliest,
    KafkaTopics,
    Latest,
    WideColumnStore,
    start_row_lookup,
)
from topicsieve.cli import open_source, open_table
from topicsieve.sources import stores
from topicsieve.streaming.start import START_OFFSETS_SCHEMA, FromOffsets

KAFKA_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)


@pytest.fixture
def kafka_options(spark, run, monkeypatch):
    """Redirect the "kafka" format to Parquet directories and capture the options passed to it."""
    rows = [
        (b"\1", b"known", "input", 3, 7, NOON, 0),
        (None, b"other", "input", 3, 8, NOON, 1),
    ]
    spark.createDataFrame(rows, KAFKA_SCHEMA).write.parquet(run.path("incoming"))
    captured_options = []

    def patch_kafka_format(io_class, folder):
        original_format = io_class.format
        original_options = io_class.options

        def redirect_format(self, source):
            if source != "kafka":
                return original_format(self, source)
            builder = self if io_class is DataFrameWriter else self.schema(KAFKA_SCHEMA)
            return original_format(builder, "parquet").option("path", run.path(folder))

        def capture_options(self, **options):
            if "kafka.bootstrap.servers" in options:
                captured_options.append(options)
            return original_options(self, **options)

        monkeypatch.setattr(io_class, "format", redirect_format)
        monkeypatch.setattr(io_class, "options", capture_options)

    patch_kafka_format(DataFrameReader, "incoming")
    patch_kafka_format(DataStreamReader, "incoming")
    patch_kafka_format(DataFrameWriter, "outgoing")
    return captured_options


def test_lookup_with_kafka_source_and_sink(spark, run, kafka_options):
    kafka = open_source(spark, "kafka://a.invalid:9092,b.invalid:9092")
    store = WideColumnStore(lambda: make_cells_df(spark, "known"))
    start_row_lookup(
        kafka, kafka, store, Consumer("job", run.positions), "out"
    ).awaitTermination()

    servers = {"kafka.bootstrap.servers": "a.invalid:9092,b.invalid:9092"}
    rate_limit = {"maxOffsetsPerTrigger": "10000000"}
    ordering_options = {"kafka.max.in.flight.requests.per.connection": "1"}
    assert kafka_options == [
        {**servers, **rate_limit, "subscribe": "input", "startingOffsets": "latest"},
        {
            **servers,
            **ordering_options,
            "kafka.acks": "1",
            "kafka.enable.idempotence": "false",
        },
    ]
    published_df = spark.read.parquet(run.path("outgoing"))
    assert published_df.columns == ["topic", "key", "value"]
    assert bag(published_df) == Counter(
        [("out", b"known", b"MATCH"), ("out", b"other", b"MISMATCH")]
    )


def test_start_positions_map_to_kafka_options(spark, run, kafka_options):
    for start in (Earliest(), Latest(datetime(1970, 1, 1, 0, 0, 5, tzinfo=UTC))):
        Consumer("job", run.positions, start=start).records(
            KafkaTopics(spark, "a.invalid:9092")
        )

    earliest_options, timestamp_options = kafka_options
    assert earliest_options["startingOffsets"] == "earliest"
    assert timestamp_options["startingTimestamp"] == "5000"
    assert timestamp_options["startingOffsetsByTimestampStrategy"] == "latest"


def test_explicit_offsets_are_clamped_and_cover_every_partition(
    spark, run, kafka_options, monkeypatch
):
    ranges = {("input", partition): (5, 20) for partition in range(4)}
    monkeypatch.setattr(KafkaTopics, "offset_ranges", lambda self, topic: ranges)
    offsets_df = make_df(
        spark,
        START_OFFSETS_SCHEMA,
        [("input", 0, 2), ("input", 1, 99), ("input", 3, 8)],
    )
    consumer = Consumer("job", run.positions, start=FromOffsets(offsets_df))
    consumer.records(KafkaTopics(spark, "a.invalid:9092"))

    starting_offsets = json.loads(kafka_options[0]["startingOffsets"])
    assert starting_offsets == {"input": {"0": 5, "1": 20, "2": 5, "3": 8}}


@parametrize_functions("start", LOOKUPS)
def test_verdicts_are_written_to_kafka_in_order(
    spark, run, kafka_options, start, every_join
):
    expected, store = send_hits_and_misses(run, start)
    kafka = KafkaTopics(spark, "a.invalid:9092", keep_partitions=True)
    start(
        run.topics, kafka, store, run.consumer("job", "input"), "out"
    ).awaitTermination()

    published_rows = pq.read_table(urlparse(run.path("outgoing")).path).to_pylist()
    for partition in (0, 1):
        assert [
            row["value"] for row in published_rows if row["partition"] == partition
        ] == expected


def test_store_options_are_passed_to_connector(spark):
    partitioning = {
        "partitionColumn": "no",
        "lowerBound": "0",
        "upperBound": "99",
        "numPartitions": "8",
    }
    table = open_table(spark, "jdbc:none://a.invalid", "lookup", **partitioning)
    assert table.options == {
        "url": "jdbc:none://a.invalid",
        "dbtable": "lookup",
        **partitioning,
    }


def test_kafka_rows_map_to_record_schema(spark, kafka_options):
    records = collect_dicts(
        KafkaTopics(spark, "a.invalid:9092").read("input").orderBy("record_offset")
    )
    assert [tuple(record.values()) for record in records] == [
        ("input", 3, 7, b"\1", b"known", NOON, NOON),
        ("input", 3, 8, None, b"other", None, NOON),
    ]


def test_cassandra_address_maps_to_connector_options(spark):
    table = open_table(spark, "cassandra://a.invalid,b.invalid:9042/shop", "lookup")
    assert table.format == "org.apache.spark.sql.cassandra"
    assert table.options == {
        "spark.cassandra.connection.host": "a.invalid,b.invalid",
        "spark.cassandra.connection.port": "9042",
        "keyspace": "shop",
        "table": "lookup",
    }
    with pytest.raises(ValueError, match="KEYSPACE"):
        open_table(spark, "cassandra://a.invalid", "lookup")


def test_hbase_maps_only_row_key_unless_columns_are_specified(spark):
    key_only_table = open_table(spark, "hbase://a.invalid:2181", "lookup")
    table_with_id = stores.hbase_table(spark, columns={"dkkey": "lookup"})

    assert key_only_table.options["hbase.table"] == "lookup"
    assert key_only_table.options["hbase.columns.mapping"] == "row_key BINARY :key"
    assert table_with_id.options["hbase.columns.mapping"].endswith(
        ":key, dkkey BINARY lookup:dkkey"
    )


def test_hbase_address_maps_to_session_config():
    assert stores.hbase_settings("a.invalid:2181", "hdfs:///hbase") == {
        "spark.hadoop.hbase.zookeeper.quorum": "a.invalid",
        "spark.hadoop.hbase.zookeeper.property.clientPort": "2181",
        "spark.hadoop.zookeeper.znode.parent": "/hbase-unsecure",
        "spark.hadoop.hbase.rootdir": "hdfs:///hbase",
    }
    with pytest.raises(ValueError, match="hosts:port"):
        stores.hbase_settings("a.invalid")
