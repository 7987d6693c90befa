"""Jobs that forward messages without a lookup."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from topicsieve.operators.records import assign_uuid_key, rebalance, to_topic_records
from topicsieve.sources.defaults import TOPIC_OUT
from topicsieve.sources.schemas import POSITION_COLUMNS, POSITION_FIELDS
from topicsieve.sources.tables import AppendTable
from topicsieve.sources.topics import TopicSink, TopicSource
from topicsieve.streaming.consumer import Consumer
from topicsieve.streaming.trace import Trace, traced
from topicsieve.streaming.writers import append_to_table, foreach_batch

TASK_ASSIGNMENTS_SCHEMA = f"{POSITION_FIELDS}, message string, task_no int"


def start_relay(
    source: TopicSource,
    sink: TopicSink,
    consumer: Consumer,
    topic_out: str = TOPIC_OUT,
    stable_keys: bool = False,
    trace: Trace | None = None,
) -> StreamingQuery:
    """Copy each message from the consumer's topic to `topic_out` with a unique key.

    Keys are random UUIDs. With `stable_keys` they are derived from the record's position, so
    readers can drop the duplicates that a replay sends to a broker. No shuffle is required.
    """

    def publish_batch(keyed: DataFrame, batch_id: str) -> None:
        sink.publish(
            consumer.sign(to_topic_records(traced(keyed, batch_id, trace))),
            topic_out,
            batch_id,
        )

    keyed = assign_uuid_key(consumer.messages(source), stable_keys)
    return consumer.launch(foreach_batch(keyed, publish_batch))


def start_rebalance(
    source: TopicSource, assignments: AppendTable, consumer: Consumer, tasks: int
) -> StreamingQuery:
    """Spread messages evenly over `tasks` tasks, each writing a `TASK_ASSIGNMENTS_SCHEMA` file."""
    messages = consumer.messages(source).select(*POSITION_COLUMNS, "message")
    return consumer.launch(append_to_table(rebalance(messages, tasks), assignments))
