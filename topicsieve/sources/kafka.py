"""Kafka source and sink. Requires Spark's Kafka connector on the classpath."""

import json
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from topicsieve.sources.schemas import PARTITION_COLUMNS, POSITION_COLUMNS
from topicsieve.sources.topics import ALL_TOPICS, Encoder

# Writes only wait for the partition leader's acknowledgement. Idempotence would require acks=all,
# so in-flight requests are limited to one to stop retries from reordering records.
PRODUCER_OPTIONS = {
    "kafka.acks": "1",
    "kafka.enable.idempotence": "false",
    "kafka.max.in.flight.requests.per.connection": "1",
}

# Limit the number of records per micro-batch when processing a backlog.
STREAM_OPTIONS = {"maxOffsetsPerTrigger": "10000000"}

_BYTE_ARRAY_DESERIALIZER = "org.apache.kafka.common.serialization.ByteArrayDeserializer"


@dataclass
class KafkaTopics:
    """A source and sink for the topics of a Kafka cluster.

    Delivery is at-least-once: a replayed batch is sent again, and deterministic keys let consumers
    deduplicate it. `options` are passed to the connector and override the defaults. With
    `keep_partitions`, records keep their source partition number instead of being partitioned by key.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    keep_partitions: bool = False

    def read(self, topic: str | None = ALL_TOPICS) -> DataFrame:
        """Read the topic's current contents as a batch DataFrame."""
        reader = self.spark.read.format("kafka").options(**self._subscription(topic))
        return _as_records(reader.load())

    def stream(self, topic: str | None = ALL_TOPICS) -> DataFrame:
        """Stream the topic from the earliest offsets."""
        return self._stream(topic, startingOffsets="earliest")

    def stream_latest(
        self, topic: str | None, as_of: datetime | None = None
    ) -> DataFrame:
        """Stream the topic from its current end offsets, or from those at `as_of` if given."""
        if as_of is None:
            return self._stream(topic, startingOffsets="latest")
        return self._stream(
            topic,
            startingTimestamp=str(int(as_of.timestamp() * 1000)),
            startingOffsetsByTimestampStrategy="latest",
        )

    def stream_from(
        self, topic: str | None, offsets: Mapping[tuple[str, int], int]
    ) -> DataFrame:
        """Stream the topic from `offsets`, clamped to each partition's available range.

        Partitions missing from `offsets` start at the earliest offset. The connector requires a
        valid offset for every partition, so the ranges are fetched from the broker first.
        """
        starting_offsets = defaultdict(dict)
        for (name, partition), (start, end) in self.offset_ranges(topic).items():
            starting_offsets[name][partition] = min(
                max(start, offsets.get((name, partition), start)), end
            )
        return self._stream(topic, startingOffsets=json.dumps(starting_offsets))

    def offset_ranges(
        self, topic: str | None
    ) -> dict[tuple[str, int], tuple[int, int]]:
        """Return each partition's start and end offsets, keyed by (topic, partition)."""
        kafka = self.spark._jvm.org.apache.kafka
        properties = self.spark._jvm.java.util.Properties()
        settings = {
            "kafka.key.deserializer": _BYTE_ARRAY_DESERIALIZER,
            "kafka.value.deserializer": _BYTE_ARRAY_DESERIALIZER,
        }
        for name, value in (self._subscription(topic) | settings).items():
            if name.startswith("kafka."):
                properties.put(name.removeprefix("kafka."), value)
        consumer = kafka.clients.consumer.KafkaConsumer(properties)
        try:
            partitions = [
                kafka.common.TopicPartition(name, partition_info.partition())
                for name, partition_infos in consumer.listTopics().items()
                if name == topic or topic is ALL_TOPICS and not name.startswith("__")
                for partition_info in partition_infos
            ]
            start_offsets = consumer.beginningOffsets(partitions)
            end_offsets = consumer.endOffsets(partitions)
            return {
                (tp.topic(), tp.partition()): (start_offsets[tp], end_offsets[tp])
                for tp in partitions
            }
        finally:
            consumer.close()

    def publish(self, records: DataFrame, topic: str, batch: str) -> None:
        """Send each record's key and payload to `topic`."""
        self.route(records.withColumn("out_topic", lit(topic)), batch)

    def publish_in_order(
        self, records: DataFrame, topic: str, batch: str, encode: Encoder | None = None
    ) -> None:
        """Publish records, preserving offset order within each source partition.

        Ordering is only guaranteed per producer, so a single task sends all of a partition's records
        in the batch. Kafka sources already limit batch size; set `maxBytesPerTrigger` on file sources.
        """
        sorted_records = records.repartition(*PARTITION_COLUMNS).sortWithinPartitions(
            *POSITION_COLUMNS
        )
        self.publish(encode(sorted_records) if encode else sorted_records, topic, batch)

    def route(self, records: DataFrame, batch: str) -> None:
        """Send each record's key and payload to the topic in its `out_topic` column."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            **PRODUCER_OPTIONS,
            **self.options,
        }
        columns = ["out_topic AS topic", "record_key AS key", "payload AS value"]
        if self.keep_partitions:
            columns.append("int(partition_id) AS partition")
        records.selectExpr(*columns).write.format("kafka").options(**options).mode(
            "append"
        ).save()

    def _stream(self, topic: str | None, **start_options: str) -> DataFrame:
        options = {**STREAM_OPTIONS, **start_options, **self._subscription(topic)}
        return _as_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def _subscription(self, topic: str | None) -> dict[str, str]:
        subscribe_options = (
            {"subscribePattern": ".*"} if topic is ALL_TOPICS else {"subscribe": topic}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            **subscribe_options,
            **self.options,
        }


def _as_records(kafka_records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the record schema.

    Kafka stores one timestamp per record; type 0 (CreateTime) means the producer set it.
    """
    return kafka_records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("record_offset"),
        col("key").alias("record_key"),
        col("value").alias("payload"),
        when(col("timestampType") == 0, col("timestamp")).alias("created_at"),
        col("timestamp").alias("appended_at"),
    )
