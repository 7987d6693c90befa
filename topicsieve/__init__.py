"""Relay message streams and check them against lookup tables with Spark."""

from topicsieve.jobs.lookups import start_key_lookup, start_row_lookup
from topicsieve.jobs.relay import start_relay
from topicsieve.operators.lookup import KeyedStore, WideColumnStore
from topicsieve.sources.kafka import KafkaTopics
from topicsieve.sources.stores import (
    cassandra_table,
    hbase_table,
    jdbc_table,
    parquet_table,
)
from topicsieve.sources.topics import ALL_TOPICS, FolderTopics, RecordTable
from topicsieve.streaming.consumer import Consumer
from topicsieve.streaming.start import Earliest, FromOffsets, Latest
from topicsieve.streaming.trace import Trace

__all__ = [
    "ALL_TOPICS",
    "Consumer",
    "Earliest",
    "FolderTopics",
    "FromOffsets",
    "KafkaTopics",
    "KeyedStore",
    "Latest",
    "RecordTable",
    "Trace",
    "WideColumnStore",
    "cassandra_table",
    "hbase_table",
    "jdbc_table",
    "parquet_table",
    "start_key_lookup",
    "start_relay",
    "start_row_lookup",
]
