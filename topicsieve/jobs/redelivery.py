"""Reprocess records that traced jobs lost or never acknowledged."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, isnotnull, isnull

from topicsieve.jobs.configured import KEY_LOOKUP, RELAY, ROW_LOOKUP, validate_jobs
from topicsieve.jobs.lookups import key_verdict_records, row_verdict_records
from topicsieve.monitoring.deliveries import get_expected_records
from topicsieve.operators.lookup import KeyedStore, WideColumnStore
from topicsieve.operators.records import (
    assign_uuid_key,
    decode_messages,
    to_topic_records,
)
from topicsieve.operators.skew import broadcast_if_small
from topicsieve.sources.schemas import POSITION_COLUMNS
from topicsieve.sources.tables import AppendTable, generate_batch_id
from topicsieve.sources.topics import TopicSink
from topicsieve.workspace import materialize, scratch

_DELIVERY_KEY = ["consumer_id", *POSITION_COLUMNS]
_DESTINATION_KEY = ["consumer_id", "out_topic"]


def find_unacked_positions(
    records: DataFrame, jobs: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return each traced job's expected but unacknowledged positions, by `consumer_id`."""
    expected = get_expected_records(
        records.select(*POSITION_COLUMNS, "appended_at"), jobs
    ).select(*_DELIVERY_KEY)
    return expected.join(
        deliveries.filter(isnotnull("acked_at")), _DELIVERY_KEY, "left_anti"
    )


def redeliver(
    configs: DataFrame,
    records: DataFrame,
    deliveries: DataFrame,
    sink: TopicSink,
    keyed_store: KeyedStore,
    wide_column_store: WideColumnStore,
    redelivery_log: AppendTable,
) -> None:
    """Redeliver unacknowledged records for each valid, traced job, then log the acknowledgements.

    `redelivery_log` has the delivery log's schema and is treated as part of it, so a rerun
    publishes nothing. All lookups complete before anything is published. Unacknowledged records
    are identified by position, and only their payloads are decoded.
    """
    valid_jobs = validate_jobs(configs).filter(isnull("problem"))
    routes = valid_jobs.select(
        "consumer_id", "job_kind", col("topic_out").alias("out_topic")
    )
    with scratch(records.sparkSession):
        all_deliveries = deliveries.unionByName(redelivery_log.read())
        unacked = materialize(
            find_unacked_positions(records, valid_jobs, all_deliveries)
        )
        if unacked.isEmpty():
            return
        unacked = records.join(unacked, POSITION_COLUMNS).join(
            broadcast_if_small(routes), "consumer_id"
        )
        messages = materialize(decode_messages(unacked))

        def filter_by_kind(job_kind: str) -> DataFrame:
            return messages.filter(col("job_kind") == job_kind)

        outputs = [
            to_topic_records(
                assign_uuid_key(filter_by_kind(RELAY)), keep=_DESTINATION_KEY
            ),
            key_verdict_records(
                keyed_store.judge(filter_by_kind(KEY_LOOKUP)), _DESTINATION_KEY
            ),
            row_verdict_records(
                wide_column_store.judge(filter_by_kind(ROW_LOOKUP)), _DESTINATION_KEY
            ),
        ]
        outgoing = materialize(reduce(DataFrame.unionByName, outputs))
        batch_id = generate_batch_id()
        sink.route(outgoing, batch_id)
        timestamps = {"received_at": col("created_at"), "acked_at": current_timestamp()}
        redelivery_log.append(outgoing.withColumns(timestamps), batch_id)
