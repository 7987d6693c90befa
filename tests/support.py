"""Helpers for testing jobs: a message producer, input batching and write fault injection."""

import itertools
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id, xxhash64
from pyspark.sql.streaming import StreamingQuery

from topicsieve import KeyedStore, WideColumnStore, start_key_lookup, start_row_lookup
from topicsieve.operators import skew
from topicsieve.plans.dataset import Run, decode_published_columns
from topicsieve.sources import schemas
from topicsieve.sources.tables import generate_batch_id
from topicsieve.sources.topics import FolderTopics

NOON = datetime(2025, 9, 1, 12, tzinfo=UTC)
UUID_V4 = r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"

LOOKUPS = [start_key_lookup, start_row_lookup]

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def arrow_table(schema: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema string."""
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [()] * len(fields)
    return pa.table(
        {
            name: pa.array(values, _ARROW_TYPES[type_name])
            for (name, type_name), values in zip(fields, columns, strict=True)
        }
    )


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame via Arrow so that Spark has size statistics for it."""
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def make_cells_df(spark: SparkSession, *messages: str) -> DataFrame:
    """Create a wide-column DataFrame with one numbered row per message."""
    rows = [
        (m.encode(), "lookup", "dkkey", NOON, b"%d" % i) for i, m in enumerate(messages)
    ]
    return make_df(spark, schemas.CELLS_SCHEMA, rows)


def make_keys_df(spark: SparkSession, *messages: str | None) -> DataFrame:
    """Create a DataFrame with a single `message` column."""
    return make_df(spark, schemas.KEYS_SCHEMA, [(message,) for message in messages])


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan of `df` as a string, before or after execution."""
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(df: DataFrame) -> list[dict[str, str]]:
    """Return the column names and types of each shuffle in the plan, last shuffle first."""

    def iter_exchange_schemas(node) -> Iterator[dict[str, str]]:
        if node.nodeName() == "Exchange":
            yield {
                field.name(): field.dataType().typeName()
                for field in node.schema().fields()
            }
        for i in range(node.children().size()):
            yield from iter_exchange_schemas(node.children().apply(i))

    plan = df._jdf.queryExecution().executedPlan()
    return list(
        iter_exchange_schemas(
            plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
        )
    )


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of `df`."""
    partition_sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def without_broadcasts(spark: SparkSession):
    """Return a context manager that disables automatic broadcast joins."""
    return settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


@contextmanager
def large_table_plans(spark: SparkSession) -> Iterator[None]:
    """Disable auto-broadcast and raise the sampling rate to detect hot keys in small inputs."""
    with without_broadcasts(spark), pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "FIRST_DRAW", 1.0)
        yield


class Producer:
    """Publishes keyless messages to a run's folder topics, assigning offsets like a broker."""

    def __init__(self, run: Run):
        self.run = run
        self._offsets = itertools.count()

    def send(
        self, *messages: str | bytes | None, topic: str = "input", partition: int = 0
    ) -> None:
        rows = []
        for message, offset in zip(messages, self._offsets, strict=False):
            payload = message.encode() if isinstance(message, str) else message
            timestamp = NOON + timedelta(seconds=offset)
            rows.append((topic, partition, offset, None, payload, timestamp, timestamp))
        records_df = make_df(self.run.spark, schemas.RECORDS_SCHEMA, rows).coalesce(1)
        self.run.topics.publish(records_df, topic, generate_batch_id())


def send_hits_and_misses(
    run: Run, start_lookup: Callable
) -> tuple[list[bytes], KeyedStore | WideColumnStore]:
    """Send 200 messages to each of two partitions; return expected verdicts and the lookup store."""
    messages = [f"message {i}" for i in range(200)]
    producer = Producer(run)
    for batch, partition in itertools.product([messages[:50], messages[50:]], [0, 1]):
        producer.send(*batch, partition=partition)
    if start_lookup is start_key_lookup:
        store = KeyedStore(lambda: make_keys_df(run.spark, *messages[::2]))
    else:
        store = WideColumnStore(lambda: make_cells_df(run.spark, *messages[::2]))
    return [b"MATCH", b"MISMATCH"] * 100, store


def read_key_values(
    topics: FolderTopics, topic: str = "output"
) -> list[tuple[str | None, str | None]]:
    """Return a topic's (key, value) pairs, ordered by source message offset."""
    records_df = (
        topics.read(topic).orderBy("record_offset").select(*decode_published_columns())
    )
    return [tuple(row) for row in records_df.collect()]


def read_values(topics: FolderTopics, topic: str = "output") -> list[str | None]:
    """Return only the values from `read_key_values`."""
    return [value for _, value in read_key_values(topics, topic)]


def split_into_batches(
    df: DataFrame, order_by: Sequence[str], num_batches: int
) -> list[DataFrame]:
    """Split `df` into consecutive batches sorted by `order_by`, or by row hash if it is empty."""
    table = df.orderBy(*order_by or [xxhash64(*df.columns)]).toArrow()
    batch_size = -(-len(table) // num_batches)
    batches = (table.slice(i * batch_size, batch_size) for i in range(num_batches))
    return [
        df.sparkSession.createDataFrame(batch, df.schema).coalesce(1)
        for batch in batches
    ]


class FaultyDisk:
    """Wraps `filesystem.write_once` to inject a failure after a given write of a given run."""

    def __init__(self, write_once: Callable):
        self._write_once = write_once
        self._writes_left: dict[str, int] = {}

    def write_once(self, df: DataFrame, path: str, *args) -> None:
        self._write_once(df, path, *args)
        for folder in [
            folder for folder in list(self._writes_left) if path.startswith(folder)
        ]:
            self._writes_left[folder] -= 1
            if self._writes_left[folder] == 0:
                raise OSError("the disk is gone")

    def crash(
        self, run: Run, start_query: Callable[[], StreamingQuery], after_write: int = 1
    ) -> None:
        """Run a streaming query and make it fail right after write number `after_write` (1-based)."""
        self._writes_left[run.folder] = after_write
        with pytest.raises(StreamingQueryException, match="the disk is gone"):
            start_query().awaitTermination()


def run_concurrently(func: Callable, cases: Iterable[tuple]) -> dict[tuple, Future]:
    """Return a completed future per `func(*case)`. Uses threads, as one small job leaves cores idle."""
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {case: pool.submit(func, *case) for case in cases}


def selected_cases(request: pytest.FixtureRequest, *param_names: str) -> list[tuple]:
    """Return the values of `param_names` for each selected test that uses the requesting fixture."""
    return [
        tuple(item.callspec.params[name] for name in param_names)
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]


def parametrize_functions(param_name: str, functions: Iterable[Callable]):
    """Parametrize a test over `functions`, passing each as `param_name`."""
    return pytest.mark.parametrize(
        param_name, list(functions), ids=lambda function: function.__name__
    )
