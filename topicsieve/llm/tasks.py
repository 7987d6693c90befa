"""Run vectorized maps, grouped maps and aggregations in Spark tasks on size-bounded batches."""

import io
import itertools
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from posixpath import join
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import topicsieve
from topicsieve.llm import arrays
from topicsieve.sources import filesystem
from topicsieve.workspace import generate_temp_path

Columns = Sequence[np.ndarray | pa.Array | list]

# Size of the Arrow batches Spark sends to a task. Spark's default assumes ample executor memory.
TRANSFER_BYTES = 8 * 2**20

# Vectorized code is fastest when its temporary arrays fit in the CPU cache.
CACHE_BYTES = 128 * 2**10

# Estimated per-row overhead, so that rows with empty text still count toward the batch size.
ROW_BYTES = 32

# An aggregated array is merged in this many chunks, each in its own task.
_AGGREGATION_CHUNKS = 64

_prepared_sessions: WeakSet = WeakSet()
_prepare_lock = threading.Lock()


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors, and cap the Arrow batch size unless already set."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, TRANSFER_BYTES)
    package_dir = Path(topicsieve.__file__).parent
    with _prepare_lock:
        if spark.sparkContext in _prepared_sessions or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                name = source.relative_to(package_dir.parent).as_posix()
                archive.writestr(name, source.read_bytes())
        path = join(generate_temp_path(spark, "code"), "topicsieve-code.zip")
        fs, target = filesystem.resolve(spark, path)
        stream = fs.create(target)
        stream.write(zip_buffer.getvalue())
        stream.close()
        spark.sparkContext.addPyFile(fs.makeQualified(target).toString())
        _prepared_sessions.add(spark.sparkContext)


def rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches, ending each as soon as it reaches or exceeds `size` bytes."""
    # Once a large block has been freed, glibc reuses the memory of smaller ones. Until then it
    # allocates every temporary array from the kernel, which can take longer than filling it.
    np.empty(31 * 2**20, np.uint8)

    buffered, remaining_bytes = [], size
    for batch in batches:
        offsets = arrays.lengths_to_offsets(_row_bytes(batch))
        start = 0
        while (
            stop := np.searchsorted(offsets, offsets[start] + remaining_bytes)
        ) < len(offsets):
            yield _concat_batches([*buffered, batch[start:stop]])
            buffered, remaining_bytes, start = [], size, stop
        if start < len(batch):
            buffered.append(batch[start:])
            remaining_bytes -= offsets[-1] - offsets[start]
    if buffered:
        yield _concat_batches(buffered)


def apply_arrow_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    size: int = CACHE_BYTES,
) -> Column:
    """Apply `func` to chunks of `columns` as an Arrow UDF that returns `return_type`.

    The UDF is marked non-deterministic only so that Spark evaluates it once instead of inlining
    it into every filter and expression that uses it.
    """
    prepare_session(SparkSession.active())

    def apply_in_chunks(*values):
        batch = pa.record_batch(
            list(values), names=[str(i) for i in range(len(values))]
        )
        return pa.concat_arrays(
            [func(*chunk.columns) for chunk in rebatch([batch], size)]
        )

    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()(*columns)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    size: int = CACHE_BYTES,
) -> DataFrame:
    """Apply `func`, which yields columnar output, to each batch of about `size` bytes."""
    return _map_in_arrow(
        df,
        lambda batches: itertools.chain.from_iterable(
            map(func, rebatch(batches, size))
        ),
        schema,
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[int, Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Group `df` by the integer column `key` and apply `func` to each group.

    Each group is streamed to `func` in batches sorted by `order`, so it need not fit in memory.
    """

    def split_by_key(batches):
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, length in zip(*arrays.find_runs(keys), strict=True):
                yield int(keys[start]), batch.slice(start, length)

    def apply_per_group(batches):
        for key_value, group in itertools.groupby(
            split_by_key(batches), lambda pair: pair[0]
        ):
            yield from func(key_value, (batch for _, batch in group))

    return _map_in_arrow(
        df.repartition(key).sortWithinPartitions(key, *order), apply_per_group, schema
    )


PACKED_RECORDS_SCHEMA = "bucket long, parcel binary"


def pack_records(records: np.ndarray, buckets: np.ndarray) -> Columns:
    """Serialize each bucket's records into a compressed columnar `PACKED_RECORDS_SCHEMA` row.

    Spark's per-row overhead outweighs the few bytes in a record, so records are shuffled in bulk.
    """
    order = np.argsort(buckets)
    buckets, records = buckets[order], records.take(order)
    starts, lengths = arrays.find_runs(buckets)
    codec, payloads = pa.Codec("zstd", 1), []
    for start, length in zip(starts.tolist(), lengths.tolist(), strict=True):
        bucket_records = records[start : start + length]
        field_bytes = b"".join(
            bucket_records[name].tobytes() for name in records.dtype.names
        )
        payloads.append(length.to_bytes(4) + codec.compress(field_bytes, asbytes=True))
    return [buckets[starts].astype(np.int64), payloads]


def unpack_records(batch: pa.RecordBatch | pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialize `PACKED_RECORDS_SCHEMA` rows into a structured array."""
    payloads = batch["parcel"].to_pylist()
    codec = pa.Codec("zstd")
    offsets = arrays.lengths_to_offsets(
        np.array([int.from_bytes(payload[:4]) for payload in payloads], int)
    )
    records = np.empty(offsets[-1], dtype)
    for payload, chunk in zip(payloads, np.split(records, offsets[1:]), strict=False):
        field_bytes = codec.decompress(payload[4:], chunk.nbytes, asbytes=True)
        for name, (field_dtype, field_offset) in dtype.fields.items():
            chunk[name] = np.frombuffer(
                field_bytes, field_dtype, len(chunk), field_offset * len(chunk)
            )
    return records


@dataclass(frozen=True)
class ArrayAggregator:
    """Aggregates rows into an array of fixed `length`, such as counters or a Bloom filter.

    Each task builds a partial aggregate. These are merged chunk by chunk on the executors, and
    only the final result is collected to the driver.
    """

    length: int
    dtype: type = np.int64
    combine: np.ufunc = np.add

    def over(
        self,
        df: DataFrame,
        update_fn: Callable[[np.ndarray, pa.RecordBatch], None],
        size: int = CACHE_BYTES,
    ) -> np.ndarray:
        """Aggregate `df`, calling `update_fn` on each batch to mutate a zero-initialized array."""

        def accumulate(batches):
            values = np.zeros(self.length, self.dtype)
            for batch in rebatch(batches, size):
                update_fn(values, batch)
            yield self.share(values)

        return self.result(_map_in_arrow(df, accumulate, PACKED_RECORDS_SCHEMA))

    def share(self, values: np.ndarray, offset: int = 0) -> Columns:
        """Pack a partial aggregate starting at index `offset` into `PACKED_RECORDS_SCHEMA` rows."""
        nonzero_idx = np.flatnonzero(values != 0)
        entries = np.empty(len(nonzero_idx), self._cell)
        entries["index"], entries["value"] = offset + nonzero_idx, values[nonzero_idx]
        return pack_records(entries, entries["index"] // self._part)

    def result(self, partials_df: DataFrame) -> np.ndarray:
        """Merge the partial aggregates in `partials_df` and collect the final array."""

        def merge(bucket, batches):
            values = np.zeros(self._part, self.dtype)
            offset = bucket * self._part
            for batch in rebatch(batches, CACHE_BYTES):
                entries = unpack_records(batch, self._cell)
                self.combine.at(
                    values, entries["index"] - offset, entries["value"].copy()
                )
            yield self.share(values, offset)

        result = np.zeros(self.length, self.dtype)
        for batch in (
            map_groups(partials_df, "bucket", merge, PACKED_RECORDS_SCHEMA)
            .toArrow()
            .to_batches(1)
        ):
            entries = unpack_records(batch, self._cell)
            result[entries["index"]] = entries["value"]
        return result

    @property
    def _cell(self) -> np.dtype:
        return np.dtype([("index", "i8"), ("value", self.dtype)])

    @property
    def _part(self) -> int:
        return -(-self.length // _AGGREGATION_CHUNKS)


def _map_in_arrow(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches):
        for columns in func(batches):
            if len(columns[0]):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(len(batch), ROW_BYTES)
    for column in batch.columns:
        if pa.types.is_list(column.type):
            list_lengths = pc.list_value_length(column).fill_null(0).to_numpy()
            sizes += 8 * list_lengths
        elif not pa.types.is_primitive(column.type):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return sizes


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)
