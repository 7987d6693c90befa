"""Consumer identity, checkpoint location and trigger configuration for streaming jobs."""

from dataclasses import dataclass
from posixpath import join

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from topicsieve.operators.records import decode_messages
from topicsieve.sources.defaults import TOPIC_IN
from topicsieve.sources.filesystem import folder_name
from topicsieve.sources.topics import ALL_TOPICS, TopicSource
from topicsieve.streaming.start import Latest, Start, stream_from


def checkpoint_path(root: str, topic: str | None, consumer_id: str) -> str:
    """Return a consumer's checkpoint path for a topic: `<root>/<topic>/<consumer_id>`."""
    topic_dir = "all~topics" if topic is ALL_TOPICS else folder_name(topic)
    return join(root, topic_dir, folder_name(consumer_id))


def with_checkpoint(
    writer: DataStreamWriter, root: str, topic: str | None, consumer_id: str
) -> DataStreamWriter:
    """Set the checkpoint location, so a restart with the same consumer ID resumes the stream."""
    return writer.option(
        "checkpointLocation", checkpoint_path(root, topic, consumer_id)
    )


@dataclass(frozen=True)
class Consumer:
    """Configuration for a streaming consumer of a topic.

    Attributes:
        consumer_id: Identifies the consumer's checkpoint. A restart with the same ID resumes
            from that checkpoint; a new ID begins at `start`.
        positions: The checkpoint root directory shared by all consumers.
        topic: The topic to read, or `ALL_TOPICS`.
        start: The start position when there is no checkpoint. The default skips the backlog.
        job_name: The name of this run, shown in Spark's progress reports and on published records.
        interval: The trigger interval, such as "5 seconds", for a long-running job.
            If None, the job processes the available data and stops.
    """

    consumer_id: str
    positions: str
    topic: str | None = TOPIC_IN
    start: Start = Latest()
    job_name: str | None = None
    interval: str | None = None

    @property
    def checkpoint(self) -> str:
        """This consumer's checkpoint directory."""
        return checkpoint_path(self.positions, self.topic, self.consumer_id)

    def records(self, source: TopicSource) -> DataFrame:
        """Stream records from this consumer's checkpoint or start position."""
        return stream_from(self.start, source, self.topic, self.checkpoint)

    def messages(self, source: TopicSource) -> DataFrame:
        """Stream this consumer's records as decoded messages."""
        return decode_messages(self.records(source))

    def sign(self, records: DataFrame) -> DataFrame:
        """Add `consumer_id` and `job_name` to identify the producer in a shared output topic."""
        job_name = lit(self.job_name).cast("string")
        return records.withColumns(
            {"consumer_id": lit(self.consumer_id), "job_name": job_name}
        )

    def launch(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query with this consumer's checkpoint, query name and trigger."""
        writer = with_checkpoint(writer, self.positions, self.topic, self.consumer_id)
        if self.job_name:
            writer = writer.queryName(self.job_name)
        if self.interval is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=self.interval).start()
