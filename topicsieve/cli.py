"""Start a relay, a lookup, all configured jobs or a plan from the command line.

Topics are given as  kafka://HOST:PORT[,...],  as  records:PATH  for a Parquet table or archive of
records (source only), or as the root folder of folder topics.

Stores are given as  cassandra://HOST[,...]:PORT/KEYSPACE,  as  hbase://ZOOKEEPER_HOSTS:PORT,  as a
jdbc: URL, or as the folder that holds the table in Parquet.
"""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from topicsieve.jobs.configured import run_jobs
from topicsieve.jobs.lookups import start_key_lookup, start_row_lookup
from topicsieve.jobs.relay import start_relay
from topicsieve.operators.lookup import KeyedStore, WideColumnStore
from topicsieve.plans import lookups, misses, monitoring, relays, steps, upkeep
from topicsieve.session import build_session
from topicsieve.sources import defaults, schemas, stores
from topicsieve.sources.filesystem import folder_name
from topicsieve.sources.kafka import KafkaTopics
from topicsieve.sources.topics import FolderTopics, RecordTable, TopicSink, TopicSource
from topicsieve.streaming.consumer import Consumer
from topicsieve.streaming.start import Earliest, Latest
from topicsieve.streaming.trace import Trace

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: plan
    for module in (relays, lookups, upkeep, misses, monitoring, steps)
    for name, plan in inspect.getmembers(module, inspect.isfunction)
    if plan.__module__ == module.__name__ and not name.startswith("_")
}

PLAN_DATES = ("first_start", "period_start", "period_end")

# Cap file-source batch size, because a single task writes each partition of a batch to Kafka.
KAFKA_SINK_FILE_SOURCE_OPTIONS = {"maxBytesPerTrigger": str(2**30)}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv` and block until its jobs terminate."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("topicsieve").setLevel(logging.INFO)
    row_store = getattr(args, "row_store", "")
    settings = {}
    if row_store.startswith("hbase://"):
        zookeeper = row_store.removeprefix("hbase://")
        settings = stores.hbase_settings(zookeeper, args.hbase_root, args.hbase_znode)
    args.run(
        build_session(getattr(args, "job_name", None) or args.command, settings), args
    )


def open_source(spark: SparkSession, uri: str, **options: str) -> TopicSource:
    """Return the topic source for `uri`."""
    if uri.startswith("records:"):
        return RecordTable(spark, uri.removeprefix("records:"), options)
    return open_topics(spark, uri, **options)


def open_topics(
    spark: SparkSession, uri: str, **options: str
) -> KafkaTopics | FolderTopics:
    """Return the Kafka or file-based topics at `uri`, usable as a source or sink."""
    if uri.startswith("kafka://"):
        return KafkaTopics(spark, uri.removeprefix("kafka://"), options)
    return FolderTopics(spark, uri, options)


def open_table(
    spark: SparkSession, uri: str, table: str, /, **options: str
) -> stores.ExternalTable:
    """Return lookup table `table` from the store at `uri`, passing `options` to its connector."""
    external_table = _resolve_table(spark, uri, table)
    return replace(external_table, options={**external_table.options, **options})


def _resolve_table(spark: SparkSession, uri: str, table: str) -> stores.ExternalTable:
    if uri.startswith("cassandra://"):
        match = re.fullmatch(r"cassandra://([^/]+):(\d+)/(\w+)", uri)
        if not match:
            raise ValueError(f"expected cassandra://HOSTS:PORT/KEYSPACE, got {uri!r}")
        return stores.cassandra_table(spark, match[1], int(match[2]), match[3], table)
    if uri.startswith("hbase://"):
        return stores.hbase_table(spark, table)
    if uri.startswith("jdbc:"):
        return stores.jdbc_table(spark, uri, table)
    return stores.parquet_table(spark, uri, table)


def _relay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy new messages to another topic, each under a key of its own."""
    source, sink = _open_source_and_sink(spark, args)
    consumer = _build_consumer(spark, args)
    trace = _build_trace(spark, args)
    start_relay(
        source, sink, consumer, args.topic_out, args.stable_keys, trace
    ).awaitTermination()


def _key_lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish for each new message whether a keyed table holds it."""
    source, sink = _open_source_and_sink(spark, args)
    store = _open_keyed_store(spark, args)
    consumer = _build_consumer(spark, args)
    trace = _build_trace(spark, args)
    start_key_lookup(
        source, sink, store, consumer, args.topic_out, trace=trace
    ).awaitTermination()


def _row_lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish for each new message whether a wide-column table has its row."""
    source, sink = _open_source_and_sink(spark, args)
    store = _open_wide_column_store(spark, args)
    consumer = _build_consumer(spark, args)
    trace = _build_trace(spark, args)
    start_row_lookup(
        source, sink, store, consumer, args.topic_out, trace=trace
    ).awaitTermination()


def _configured(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run all relay and lookup jobs of a configuration table."""
    run_jobs(
        spark.read.schema(schemas.JOB_CONFIGS_SCHEMA).parquet(args.configs),
        *_open_source_and_sink(spark, args),
        _open_keyed_store(spark, args),
        _open_wide_column_store(spark, args),
        _checkpoint_dir(spark, args),
        args.interval,
        args.trace,
    )


def _plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made plan over a dataset folder."""
    plan = PLANS[args.name]
    dates = {name: value for name in PLAN_DATES if (value := getattr(args, name))}
    if unsupported := dates.keys() - inspect.signature(plan).parameters.keys():
        raise SystemExit(
            f"{args.name} does not depend on {', '.join(sorted(unsupported))}"
        )
    result_df = plan(spark, args.data_dir, **dates)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _open_source_and_sink(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[TopicSource, TopicSink]:
    options = dict(args.option)
    sink = open_topics(spark, args.sink, **options)
    if isinstance(sink, KafkaTopics):
        sink = replace(sink, keep_partitions=args.keep_partitions)
        if (
            not args.source.startswith("kafka://")
            and "maxFilesPerTrigger" not in options
        ):
            options = KAFKA_SINK_FILE_SOURCE_OPTIONS | options
    return open_source(spark, args.source, **options), sink


def _checkpoint_dir(spark: SparkSession, args: argparse.Namespace) -> str:
    """Return a durable checkpoint directory, so restarts don't skip records sent during downtime."""
    shared_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not args.positions and not shared_dir:
        raise SystemExit(
            "read positions must last: give --positions or set spark.checkpoint.dir"
        )
    return args.positions or join(shared_dir, "topicsieve", "positions")


def _build_trace(spark: SparkSession, args: argparse.Namespace) -> Trace | None:
    return (
        Trace(spark, join(args.trace, folder_name(args.consumer_id)))
        if args.trace
        else None
    )


def _build_consumer(spark: SparkSession, args: argparse.Namespace) -> Consumer:
    start = Earliest() if args.from_beginning else Latest()
    checkpoint_dir = _checkpoint_dir(spark, args)
    return Consumer(
        args.consumer_id,
        checkpoint_dir,
        args.topic_in,
        start,
        args.job_name,
        args.interval,
    )


def _open_keyed_store(spark: SparkSession, args: argparse.Namespace) -> KeyedStore:
    table = open_table(spark, args.key_store, args.key_table, **dict(args.key_option))
    return KeyedStore(table.read, args.key_column)


def _open_wide_column_store(
    spark: SparkSession, args: argparse.Namespace
) -> WideColumnStore:
    table = open_table(spark, args.row_store, args.row_table, **dict(args.row_option))
    return WideColumnStore(table.read)


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "topicsieve",
        description=__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    relay_parser = add_command("relay", _relay, _stream_options, _job_options)
    relay_parser.add_argument(
        "--stable-keys", action="store_true", help="keys that survive a replay"
    )
    add_command(
        "key-lookup", _key_lookup, _stream_options, _job_options, _key_store_options
    )
    add_command(
        "row-lookup", _row_lookup, _stream_options, _job_options, _row_store_options
    )
    jobs_parser = add_command(
        "configured",
        _configured,
        _stream_options,
        _key_store_options,
        _row_store_options,
    )
    jobs_parser.add_argument(
        "--configs", required=True, help="Parquet table with a row per job"
    )
    plan_parser = add_command("plan", _plan)
    plan_parser.add_argument(
        "name", choices=PLANS, metavar="NAME", help="one of: %(choices)s"
    )
    plan_parser.add_argument(
        "data_dir", help="folder with the dataset's Parquet tables"
    )
    plan_parser.add_argument(
        "--output", help="new folder for the result (default: show its first rows)"
    )
    for name in PLAN_DATES:
        plan_parser.add_argument(
            f"--{name.replace('_', '-')}", type=_instant, help="UTC date or time"
        )
    return parser


def _pairs(options: argparse.ArgumentParser, flag: str, help_text: str) -> None:
    options.add_argument(
        flag,
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help=f"{help_text}; may be repeated",
    )


def _stream_options(options: argparse.ArgumentParser) -> None:
    options.add_argument("--source", required=True, help="where the input topics are")
    options.add_argument("--sink", required=True, help="where the output topics are")
    options.add_argument(
        "--positions",
        help="folder for read positions (default: under spark.checkpoint.dir)",
    )
    _pairs(
        options, "--option", "for the topics' connector, such as maxFilesPerTrigger 100"
    )
    options.add_argument(
        "--trace", help="folder for each job's trail and counts, by consumer ID"
    )
    options.add_argument(
        "--keep-partitions",
        action="store_true",
        help="send each record to the Kafka partition with the number of the one it came from",
    )
    trigger_group = options.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--interval",
        default="1 second",
        help="time between batches (default: %(default)s)",
    )
    trigger_group.add_argument(
        "--once",
        dest="interval",
        action="store_const",
        const=None,
        help="catch up and stop",
    )


def _job_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--consumer-id", required=True, help="name of the stored read position"
    )
    options.add_argument("--job-name", help="name of this run")
    options.add_argument(
        "--topic-in", default=defaults.TOPIC_IN, help="default: %(default)s"
    )
    options.add_argument(
        "--topic-out", default=defaults.TOPIC_OUT, help="default: %(default)s"
    )
    options.add_argument(
        "--from-beginning",
        action="store_true",
        help="on the first start, read the backlog too",
    )


def _key_store_options(options: argparse.ArgumentParser) -> None:
    options.add_argument("--key-store", required=True, help="where the keyed table is")
    options.add_argument(
        "--key-table", default=defaults.LOOKUP_TABLE, help="default: %(default)s"
    )
    _pairs(
        options, "--key-option", "for its connector, such as JDBC's numPartitions 32"
    )
    options.add_argument(
        "--key-column", default=defaults.KEY_COLUMN, help="default: %(default)s"
    )


def _row_store_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--row-store", required=True, help="where the wide-column table is"
    )
    options.add_argument(
        "--row-table", default=defaults.LOOKUP_TABLE, help="default: %(default)s"
    )
    _pairs(options, "--row-option", "for its connector")
    options.add_argument("--hbase-root", help="HBase's root folder")
    options.add_argument(
        "--hbase-znode", default=stores.HBASE_ZNODE, help="default: %(default)s"
    )
