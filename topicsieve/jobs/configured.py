"""Run all relay and lookup jobs in a configuration table from a single entry point."""

import logging
import uuid
from collections.abc import Iterable
from functools import partial
from posixpath import join

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnull,
    lit,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from topicsieve.functions.text import decode_utf8
from topicsieve.functions.times import from_unix_micros
from topicsieve.functions.verdicts import MATCH
from topicsieve.jobs.lookups import start_key_lookup, start_row_lookup
from topicsieve.jobs.relay import start_relay
from topicsieve.operators.lookup import KeyedStore, WideColumnStore
from topicsieve.sources.defaults import TOPIC_IN, TOPIC_OUT
from topicsieve.sources.filesystem import children, folder_name
from topicsieve.sources.topics import (
    ALL_TOPICS,
    FolderTopics,
    RecordTable,
    TopicSink,
    TopicSource,
)
from topicsieve.streaming.consumer import Consumer, checkpoint_path
from topicsieve.streaming.start import Latest, outline_topics
from topicsieve.streaming.together import run_concurrently
from topicsieve.streaming.trace import Trace
from topicsieve.workspace import scratch

RELAY = "relay"
KEY_LOOKUP = "key_lookup"
ROW_LOOKUP = "row_lookup"

log = logging.getLogger(__name__)


def validate_jobs(configs: DataFrame) -> DataFrame:
    """Fill in default topics for relays and add a `problem` column, which is null for valid jobs."""
    kind = col("job_kind")
    with_defaults_df = configs.withColumns(
        {
            "topic_in": coalesce("topic_in", when(kind == RELAY, TOPIC_IN)),
            "topic_out": coalesce("topic_out", when(kind == RELAY, TOPIC_OUT)),
        }
    )
    validation_error = (
        when(isnull(kind), "no job kind")
        .when(
            ~kind.isin(RELAY, KEY_LOOKUP, ROW_LOOKUP),
            concat(lit("unknown kind "), kind),
        )
        .when(isnull("topic_in"), "no input topic")
        .when(isnull("topic_out"), "no output topic")
    )
    return with_defaults_df.withColumn("problem", validation_error)


def run_jobs(
    configs: DataFrame,
    source: TopicSource,
    sink: TopicSink,
    key_store: KeyedStore,
    row_store: WideColumnStore,
    positions: str,
    interval: str | None = None,
    trace_dir: str | None = None,
) -> None:
    """Run all valid jobs in `configs` concurrently, each with its own checkpoint.

    A job's first run starts from its `started_at`. Invalid jobs are logged and skipped. With a
    trigger `interval`, jobs run indefinitely; otherwise they process the available data and stop.
    If `trace_dir` is set, each job marked `traced` writes a trace there under its consumer ID.
    """
    run_id = uuid.uuid4().hex[:8]

    def start_job(job: Row, outline_df: DataFrame | None) -> StreamingQuery:
        start_position = Latest(from_unix_micros(job.started_micros), outline_df)
        name = f"{job.consumer_id} ({run_id})"
        consumer = Consumer(
            job.consumer_id, positions, job.topic_in, start_position, name, interval
        )
        trace = None
        if trace_dir and job.traced:
            trace = Trace(source.spark, join(trace_dir, folder_name(job.consumer_id)))
        if job.job_kind == KEY_LOOKUP:
            return start_key_lookup(
                source, sink, key_store, consumer, job.topic_out, trace=trace
            )
        if job.job_kind == ROW_LOOKUP:
            return start_row_lookup(
                source, sink, row_store, consumer, job.topic_out, trace=trace
            )
        return start_relay(source, sink, consumer, job.topic_out, trace=trace)

    valid_jobs = {}
    validated_df = validate_jobs(configs).withColumn(
        "started_micros", unix_micros("started_at")
    )
    for job in validated_df.drop("started_at").collect():
        if job.problem:
            log.warning("job %s is not started: %s", job.consumer_id, job.problem)
        else:
            valid_jobs[job.consumer_id] = job
    with scratch(source.spark):
        outlines = _shared_outlines(valid_jobs.values(), source, positions)
        launchers = {
            name: partial(start_job, job, outlines.get(job.topic_in))
            for name, job in valid_jobs.items()
        }
        run_concurrently(launchers, keep_running=interval is not None)


def build_job_report(configs: DataFrame, output: FolderTopics) -> DataFrame:
    """Return each job's `accepted` flag and its counts of published records and matches."""
    totals_df = (
        output.read(ALL_TOPICS, extra="consumer_id string")
        .groupBy("consumer_id")
        .agg(
            count("*").alias("published"),
            count_if(decode_utf8("payload") == MATCH).alias("matches"),
        )
    )
    is_valid = isnull("problem")
    is_lookup = is_valid & (col("job_kind") != RELAY)
    return (
        validate_jobs(configs)
        .join(totals_df, "consumer_id", "left")
        .select(
            "consumer_id",
            is_valid.alias("accepted"),
            when(is_valid, zeroifnull("published")).alias("published"),
            when(is_lookup, zeroifnull("matches")).alias("matches"),
        )
    )


def _shared_outlines(
    jobs: Iterable[Row], source: TopicSource, positions: str
) -> dict[str, DataFrame]:
    """Precompute topic summaries for resolving starting offsets when multiple jobs are new.

    On failure, each job scans its own topic, so an unreadable topic does not block other jobs.
    """

    def is_first_run(job: Row) -> bool:
        return not children(
            source.spark, checkpoint_path(positions, job.topic_in, job.consumer_id)
        )

    if not isinstance(source, FolderTopics | RecordTable):
        return {}
    try:
        new_jobs = [
            job for job in jobs if job.started_micros is not None and is_first_run(job)
        ]
        if len(new_jobs) < 2:
            return {}
        start_times = {from_unix_micros(job.started_micros) for job in new_jobs}
        return outline_topics(source, {job.topic_in for job in new_jobs}, start_times)
    except Exception:
        log.warning("each job has to find its own first offsets", exc_info=True)
        return {}
