"""Streaming jobs that look up each message in a store and publish the result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, to_json, when
from pyspark.sql.streaming import StreamingQuery

from topicsieve.functions.keys import pack_uuid, unpack_uuid
from topicsieve.functions.text import decode_utf8
from topicsieve.operators.lookup import KeyedStore, WideColumnStore, lookup_in_both
from topicsieve.operators.records import (
    assign_uuid_key,
    decode_messages,
    key_by_message,
    to_topic_records,
)
from topicsieve.sources.defaults import ID_FAMILY, ID_QUALIFIER
from topicsieve.sources.topics import TopicSink, TopicSource
from topicsieve.streaming.consumer import Consumer
from topicsieve.streaming.trace import Trace, traced
from topicsieve.streaming.writers import foreach_batch, live_lookup


def key_verdict_records(verdicts_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build key lookup output records: the verdict with a random UUID key, omitting the message."""
    return to_topic_records(assign_uuid_key(verdicts_df), value="verdict", keep=keep)


def row_verdict_records(verdicts_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build row lookup output records: the verdict, keyed by its message."""
    return to_topic_records(key_by_message(verdicts_df), value="verdict", keep=keep)


def start_key_lookup(
    source: TopicSource,
    sink: TopicSink,
    store: KeyedStore,
    consumer: Consumer,
    topic_out: str,
    trace: Trace | None = None,
) -> StreamingQuery:
    """Publish whether each message exists in the keyed table at processing time.

    Verdicts preserve message order within each partition, regardless of table size.
    Downstream consumers can only correlate verdicts with messages by that order.
    """

    def encode_with_new_keys(sorted_df: DataFrame) -> DataFrame:
        return consumer.sign(key_verdict_records(sorted_df))

    def unpack_keys_and_encode(sorted_df: DataFrame) -> DataFrame:
        keyed_df = sorted_df.withColumn("key", unpack_uuid("key"))
        return consumer.sign(to_topic_records(keyed_df, value="verdict"))

    def publish_batch(verdicts_df: DataFrame, batch_id: str) -> None:
        # Random keys would dominate the shuffle size, so add them before the sort only when tracing.
        if trace is None:
            sink.publish_in_order(
                verdicts_df, topic_out, batch_id, encode_with_new_keys
            )
        else:
            traced_df = trace.record(assign_uuid_key(verdicts_df), batch_id)
            packed_df = traced_df.withColumn("key", pack_uuid("key"))
            sink.publish_in_order(
                packed_df, topic_out, batch_id, unpack_keys_and_encode
            )

    return consumer.launch(live_lookup(consumer.messages(source), store, publish_batch))


def start_row_lookup(
    source: TopicSource,
    sink: TopicSink,
    store: WideColumnStore,
    consumer: Consumer,
    topic_out: str,
    keep_input_key: bool = False,
    trace: Trace | None = None,
) -> StreamingQuery:
    """Publish whether each message has a row in the wide-column table at processing time.

    Verdicts preserve message order within each partition. With `keep_input_key`, file-based
    topics also store the original record key as `input_key`, which links each verdict to the
    upstream job's output.
    """
    extra_cols = {"input_key": col("record_key")} if keep_input_key else {}
    messages = decode_messages(consumer.records(source).withColumns(extra_cols))

    def encode(sorted_df: DataFrame) -> DataFrame:
        return consumer.sign(
            to_topic_records(sorted_df, value="verdict", keep=list(extra_cols))
        )

    def publish_batch(verdicts_df: DataFrame, batch_id: str) -> None:
        keyed_df = traced(key_by_message(verdicts_df), batch_id, trace)
        sink.publish_in_order(keyed_df, topic_out, batch_id, encode)

    return consumer.launch(live_lookup(messages, store, publish_batch))


def row_ids(cells: DataFrame) -> DataFrame:
    """Return the latest ID cell value per row key as `row_id_text`, or null if there is none."""
    is_id = (col("col_family") == ID_FAMILY) & (col("qualifier") == ID_QUALIFIER)
    latest_cell = F.max(when(is_id, struct("written_at", "cell_value")))
    return cells.groupBy("row_key").agg(
        decode_utf8(latest_cell["cell_value"]).alias("row_id_text")
    )


def start_enrichment(
    source: TopicSource,
    sink: TopicSink,
    store: WideColumnStore,
    consumer: Consumer,
    topic_out: str,
) -> StreamingQuery:
    """Publish each message's verdict and stored row ID as JSON, keyed by the message."""

    def publish_batch(messages: DataFrame, batch_id: str) -> None:
        enriched_df = key_by_message(store.fetch(messages, row_ids))
        json_df = enriched_df.withColumn(
            "answer", to_json(struct("verdict", "row_id_text"))
        )
        records = to_topic_records(
            json_df, value="answer", keep=["verdict", "row_id_text"]
        )
        sink.publish(consumer.sign(records), topic_out, batch_id)

    return consumer.launch(foreach_batch(consumer.messages(source), publish_batch))


def start_routing(
    source: TopicSource,
    sink: TopicSink,
    key_store: KeyedStore,
    row_store: WideColumnStore,
    consumer: Consumer,
    topic_matched: str = "matched",
    topic_unmatched: str = "unmatched",
) -> StreamingQuery:
    """Route messages found in either store to `topic_matched` and the rest to `topic_unmatched`.

    File-based topics also store `found_in`: "keys" (takes precedence), "cells", or null.
    """

    def route_batch(messages: DataFrame, batch_id: str) -> None:
        found_in = when(col("in_keys"), "keys").when(col("in_cells"), "cells")
        out_topic = when(isnull(found_in), topic_unmatched).otherwise(topic_matched)
        routed_df = lookup_in_both(
            messages, key_store.keys(), row_store.cells(messages)
        ).withColumns({"found_in": found_in, "out_topic": out_topic})
        records = to_topic_records(
            assign_uuid_key(routed_df), keep=["found_in", "out_topic"]
        )
        sink.route(consumer.sign(records), batch_id)

    return consumer.launch(foreach_batch(consumer.messages(source), route_batch))
