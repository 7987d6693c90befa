"""Exact substring deduplication using a depth-limited radix sort of all suffixes.

A full suffix array sorts suffixes by their entire length. Finding duplicates of `threshold` bytes
only requires sorting to that depth, most significant digit first: suffixes that remain in the same
group start with the same window. Matches compare bytes; hashes are only used for partitioning.

The first digit, which Spark partitions the suffixes by, is the window's anchor (its minimizer): the
lowest hash of the n-grams it contains. Adjacent windows usually share an anchor, so they are
shuffled as one text segment, and the shuffle is a small multiple of the corpus size instead of
`threshold` times it. The remaining digits are the window's bytes, four at a time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, desc, octet_length

from topicsieve.llm import arrays, frames, tasks
from topicsieve.workspace import materialize

# Target amount of text per bucket. A task sorts the suffixes of one bucket at a time.
BUCKET_BYTES = 2 * 2**20

# An anchor is a hot key if a sample of the documents suggests it would fill about a quarter of a
# bucket. To avoid skew, its windows are partitioned by their own hashes. The choice of hot keys
# does not affect the result.
SAMPLE_SHARE = 0.001
HOT_SEGMENTS = 32
MAX_HOT_ANCHORS = 2**16

_SPLIT_BATCH_SIZE = 8192
_SPANS_SCHEMA = "doc_id long, variant int, span long"
_DEDUP_RESULT_SCHEMA = (
    "spans array<struct<start: int, end: int>>, kept_bytes binary, kept_text string"
)


def remove_duplicate_spans(
    docs_df: DataFrame, threshold: int = 50, waves: int = 2
) -> DataFrame:
    """Remove every window of `threshold` bytes that also occurs in an earlier document.

    `docs_df` must have `doc_id` and `text`. Adds the columns `spans`, the maximal removed ranges as
    `start` and `end` byte offsets; `kept_bytes`, the remaining UTF-8 bytes; and `kept_text`, the
    remaining text without partial characters at span boundaries. Windows never cross documents,
    and duplicates within a single document are kept.

    Earlier means a smaller `doc_id`. Different texts with the same id are ordered by a hash, and
    duplicate rows count as one document and get the same result. Rows with a null id are excluded
    from matching and keep their text. Null text is treated as empty, long text is not truncated,
    and empty input gives empty output. The added columns overwrite any with the same name.

    Buckets are processed in `waves` passes. Each pass rescans the texts, and more passes reduce
    peak shuffle space.
    """
    if threshold < 1 or waves < 1:
        raise ValueError("threshold and waves must be positive")
    spark = docs_df.sparkSession
    shape = _SegmentLayout(threshold)
    texts = frames.keyed_texts(docs_df)
    with frames.working_space(spark) as persist_result:
        num_buckets = waves * (
            1 + frames.total(texts, octet_length("text")) // BUCKET_BYTES // waves
        )
        hot_anchors = spark.sparkContext.broadcast(_find_hot_anchors(texts, shape))
        wave_dfs = []
        for wave in range(waves):
            partition_fn = partial(
                _partition_segments, shape, hot_anchors, range(wave, num_buckets, waves)
            )
            packed_df = tasks.map_batches(
                texts, partition_fn, tasks.PACKED_RECORDS_SCHEMA, tasks.TRANSFER_BYTES
            )
            spans_df = tasks.map_groups(
                packed_df,
                "bucket",
                partial(_find_bucket_duplicates, shape),
                _SPANS_SCHEMA,
            )
            wave_dfs.append(materialize(spans_df))
        spans_df = reduce(DataFrame.union, wave_dfs).groupBy("doc_id", "variant")
        spans_df = persist_result(spans_df.agg(collect_list("span").alias("spans")))

    joined_df = frames.left_join_on(docs_df, spans_df, frames.document_key())
    result_col = tasks.apply_arrow_udf(
        _remove_spans,
        _DEDUP_RESULT_SCHEMA,
        frames.sanitize_text("text").cast("binary"),
        col("spans"),
    )
    return joined_df.withColumn("spans", result_col).withColumns(
        {name: col("spans")[name] for name in ("spans", "kept_bytes", "kept_text")}
    )


def refine_suffix_groups(
    data: np.ndarray,
    starts: np.ndarray,
    depth: int,
    groups: np.ndarray,
    doc_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Refine `groups` of suffixes of `data` by their first `depth` bytes.

    Each pass sorts the remaining groups by the next four bytes. A group is dropped once all its
    suffixes have the same value in `doc_ids`. Returns the indices of the remaining suffixes,
    ordered by group, and their group ids.
    """
    digits = arrays.sliding_byte_view(data, ">u4")
    members, keys = np.arange(len(starts)), groups
    for offset in range(0, depth + 4, 4):
        order = np.argsort(keys)
        members = members[order]
        group_starts, group_sizes = arrays.find_runs(keys[order])
        member_doc_ids = doc_ids[members]
        is_multi_doc = np.minimum.reduceat(
            member_doc_ids, group_starts
        ) < np.maximum.reduceat(member_doc_ids, group_starts)
        members = members[np.repeat(is_multi_doc, group_sizes)]
        groups = arrays.parent_indices(group_sizes[is_multi_doc])
        if offset < depth:
            keys = groups << 32 | digits[starts[members] + offset] >> 8 * max(
                0, offset + 4 - depth
            )
    return members, groups


@dataclass(frozen=True)
class _SegmentLayout:
    """Segment dimensions and record layout for a given threshold."""

    threshold: int

    @property
    def anchor_bytes(self) -> int:
        """Length of the n-grams hashed to produce anchors; always a power of two."""
        return 1 << max(1, self.threshold // 2).bit_length() - 1

    @property
    def windows(self) -> int:
        """Maximum windows per segment: the number that can contain one n-gram occurrence."""
        return self.threshold - self.anchor_bytes + 1

    @property
    def width(self) -> int:
        return self.threshold + self.windows - 1

    @property
    def record(self) -> np.dtype:
        """Dtype of a segment record. `settled` marks a known duplicate, which needs no text."""
        numeric_fields = [
            ("doc_id", "i8"),
            ("variant", "i4"),
            ("start", "i4"),
            ("length", "i4"),
        ]
        return np.dtype(
            [
                *numeric_fields,
                ("anchor", "u4"),
                ("settled", "?"),
                ("text", f"V{self.width}"),
            ]
        )

    def texts(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Extract spans of `data`, zero-padded to the segment width."""
        spans = arrays.sliding_byte_view(data, f"V{self.width}")[starts]
        masks = np.tri(self.width + 1, self.width, -1, np.uint8)
        spans.view(np.uint8)[:] *= masks.take(lengths, axis=0).ravel()
        return spans


def _split_segments(
    shape: _SegmentLayout, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, length and anchor of each run of windows that share an anchor."""
    data, offsets = arrays.from_binary(texts)
    hashed_bytes = min(8, shape.anchor_bytes)
    hashes = arrays.sliding_byte_view(data, f"<u{hashed_bytes}") * np.uint64(
        arrays.GOLDEN_RATIO_64
    )
    while hashed_bytes < shape.anchor_bytes:
        hashes = (
            (hashes ^ (hashes >> 29))[:-hashed_bytes] + hashes[hashed_bytes:]
        ) * arrays.GOLDEN_RATIO_64
        hashed_bytes *= 2
    anchors = arrays.sliding_min(hashes, shape.windows)[
        : max(0, len(data) - shape.threshold + 1)
    ]

    # Reserve zero as the "no window" sentinel, which separates the runs of adjacent texts.
    anchors |= 1
    tail_lengths = np.minimum(np.diff(offsets), shape.threshold - 1)
    invalid_starts = arrays.concat_ranges(offsets[1:] - tail_lengths, tail_lengths)
    anchors[invalid_starts[invalid_starts < len(anchors)]] = 0
    starts = np.concatenate(
        [arrays.find_runs(anchors)[0], offsets[offsets < len(anchors)]]
    )
    starts = arrays.sorted_distinct(starts)
    ends = np.append(starts, len(anchors))[1:]

    # In periodic text a run can exceed the maximum segment length and must be split.
    num_segments = np.where(anchors[starts] > 0, -((starts - ends) // shape.windows), 0)
    starts = np.repeat(starts, num_segments) + shape.windows * arrays.concat_ranges(
        0, num_segments
    )
    num_windows = np.minimum(np.repeat(ends, num_segments) - starts, shape.windows)
    return (
        starts,
        num_windows + shape.threshold - 1,
        (arrays.mix64(anchors[starts]) >> 1).view(np.int64),
    )


def _find_segments(shape: _SegmentLayout, batch: pa.RecordBatch) -> list[np.ndarray]:
    """Apply `_split_segments` to a large batch in cache-sized chunks."""
    segments, byte_offset = [], 0
    for chunk in tasks.rebatch([batch], tasks.CACHE_BYTES):
        starts, lengths, anchors = _split_segments(shape, chunk["text"])
        segments.append((byte_offset + starts, lengths, anchors))
        byte_offset += arrays.from_binary(chunk["text"])[1][-1]
    return [np.concatenate(column) for column in zip(*segments, strict=True)]


def _build_segment_records(
    shape: _SegmentLayout,
    batch: pa.RecordBatch,
    starts: np.ndarray,
    lengths: np.ndarray,
    anchors,
) -> np.ndarray:
    """Build segment records, marking as `settled` those also in an earlier document of `batch`."""
    data, offsets = arrays.from_binary(batch["text"])
    row_idx = arrays.parent_indices(np.diff(np.searchsorted(starts, offsets)))
    records = np.zeros(len(starts), shape.record)
    for name in ("doc_id", "variant"):
        records[name] = batch[name].to_numpy()[row_idx]
    records["start"], records["length"] = starts - offsets[row_idx], lengths
    records["anchor"], records["text"] = anchors >> 31, shape.texts(
        data, starts, lengths
    )
    doc_ranks = _doc_ranks(records)
    records["settled"] = (
        doc_ranks[_find_first_occurrences(shape, records, doc_ranks)] < doc_ranks
    )
    records["text"][records["settled"]] = np.void(shape.width)
    return records


def _doc_ranks(records: np.ndarray) -> np.ndarray:
    """Return an integer sort key per record that preserves (`doc_id`, `variant`) order."""
    unique_ids, codes = arrays.factorize(np.ascontiguousarray(records["doc_id"]))
    return (np.argsort(np.argsort(unique_ids))[codes] << 32) + records["variant"]


def _find_first_occurrences(
    shape: _SegmentLayout, records: np.ndarray, doc_ranks: np.ndarray
) -> np.ndarray:
    """Map each segment to the index of an identical one in the earliest document containing it."""
    first_idx = np.arange(len(records))
    group_keys = records["length"].astype(np.int64) << 32 | records["anchor"]
    members, groups = refine_suffix_groups(
        _text_bytes(records),
        first_idx * shape.width,
        shape.width,
        group_keys,
        first_idx,
    )
    members = members[np.lexsort((doc_ranks[members], groups))]
    group_starts, group_sizes = arrays.find_runs(groups)
    first_idx[members] = np.repeat(members[group_starts], group_sizes)
    return first_idx


def _text_bytes(records: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(records["text"]).view(np.uint8)


def _find_hot_anchors(texts: DataFrame, shape: _SegmentLayout) -> np.ndarray:
    def extract_unresolved_anchors(batch):
        starts, lengths, anchors = _find_segments(shape, batch)
        yield [
            anchors[
                ~_build_segment_records(shape, batch, starts, lengths, anchors)[
                    "settled"
                ]
            ]
        ]

    sample_df = texts.sample(SAMPLE_SHARE, seed=1)
    anchors_df = tasks.map_batches(
        sample_df, extract_unresolved_anchors, "anchor long", tasks.TRANSFER_BYTES
    )
    hot_df = anchors_df.groupBy("anchor").count().filter(col("count") >= HOT_SEGMENTS)
    return (
        hot_df.orderBy(desc("count"))
        .limit(MAX_HOT_ANCHORS)
        .toArrow()["anchor"]
        .to_numpy()
    )


def _partition_segments(
    shape: _SegmentLayout, hot: Broadcast, wave: range, batch: pa.RecordBatch
) -> Iterator[tasks.Columns]:
    """Run the first radix sort pass: bucket the segments and emit those that belong to `wave`."""
    starts, lengths, anchors = _find_segments(shape, batch)
    is_hot = np.isin(anchors, hot.value)
    is_selected = is_hot | (anchors % wave.step == wave.start)
    anchors = anchors[is_selected]
    is_hot = is_hot[is_selected]
    records = _build_segment_records(
        shape, batch, starts[is_selected], lengths[is_selected], anchors
    )

    # Known duplicates need no further comparison, so they can go to any bucket.
    passthrough_buckets = (
        arrays.mix64(records["doc_id"] + records["start"]) >> 1
    ).view(np.int64)
    passthrough_buckets = passthrough_buckets % len(wave) * wave.step + wave.start
    buckets = np.where(records["settled"], passthrough_buckets, anchors % wave.stop)
    is_hot &= ~records["settled"]
    emit_unsplit = ~is_hot & (anchors % wave.step == wave.start)
    yield tasks.pack_records(records.compress(emit_unsplit), buckets[emit_unsplit])

    records = records.compress(is_hot)
    for start in range(0, len(records), _SPLIT_BATCH_SIZE):
        window_records, hashes = _explode_windows(
            shape, records[start : start + _SPLIT_BATCH_SIZE]
        )
        is_selected = hashes % wave.step == wave.start
        yield tasks.pack_records(
            window_records.compress(is_selected), hashes[is_selected] % wave.stop
        )


def _locate_windows(
    shape: _SegmentLayout, records: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's segment index and its offset within that segment."""
    num_windows = records["length"] - shape.threshold + 1
    return arrays.parent_indices(num_windows), arrays.concat_ranges(0, num_windows)


def _explode_windows(
    shape: _SegmentLayout, records: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one segment record per window, and the window hashes that replace the anchors."""
    segment_idx, offsets = _locate_windows(shape, records)
    data = _text_bytes(records)
    starts = segment_idx * shape.width + offsets
    window_records = records.take(segment_idx)
    lengths = np.full(len(starts), shape.threshold)
    hashes = (arrays.span_hashes(data, starts, lengths) >> 1).view(np.int64)
    window_records["start"] += offsets
    window_records["length"], window_records["anchor"] = lengths, hashes >> 31
    window_records["text"] = shape.texts(data, starts, lengths)
    return window_records, hashes


def _find_bucket_duplicates(
    shape: _SegmentLayout, _bucket: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    """Yield a bucket's duplicate spans, flushing duplicate segments per batch to limit memory."""
    buffered = np.empty(0, shape.record)
    for batch in tasks.rebatch(batches, tasks.TRANSFER_BYTES):
        incoming = tasks.unpack_records(batch, shape.record)
        yield _to_full_span_rows(incoming.compress(incoming["settled"]))
        buffered = np.concatenate([buffered, incoming.compress(~incoming["settled"])])
        doc_ranks = _doc_ranks(buffered)
        is_duplicate = (
            doc_ranks[_find_first_occurrences(shape, buffered, doc_ranks)] < doc_ranks
        )
        yield _to_full_span_rows(buffered.compress(is_duplicate))
        buffered = buffered.compress(~is_duplicate)

    starts = np.arange(len(buffered)) * shape.width
    buffered = buffered.take(
        refine_suffix_groups(
            _text_bytes(buffered), starts, 0, buffered["anchor"], _doc_ranks(buffered)
        )[0]
    )
    unique_idx, inverse_idx = np.unique(
        _find_first_occurrences(shape, buffered, _doc_ranks(buffered)),
        return_inverse=True,
    )
    low, high = (
        bound[inverse_idx]
        for bound in _find_duplicate_bounds(shape, buffered.take(unique_idx))
    )
    yield _to_span_rows(
        buffered.compress(low < high), low[low < high], high[low < high]
    )


def _find_duplicate_bounds(
    shape: _SegmentLayout, records: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's duplicate range. Its windows all overlap, so they form one span."""
    segment_idx, offsets = _locate_windows(shape, records)
    doc_ranks = _doc_ranks(records)[segment_idx]
    starts = segment_idx * shape.width + offsets
    members, groups = refine_suffix_groups(
        _text_bytes(records),
        starts,
        shape.threshold,
        records["anchor"][segment_idx],
        doc_ranks,
    )
    group_starts, group_sizes = arrays.find_runs(groups)
    duplicates = members[
        doc_ranks[members]
        > np.repeat(np.minimum.reduceat(doc_ranks[members], group_starts), group_sizes)
    ]
    low = np.full(len(records), shape.width)
    high = np.zeros(len(records), int)
    np.minimum.at(low, segment_idx[duplicates], offsets[duplicates])
    np.maximum.at(high, segment_idx[duplicates], offsets[duplicates] + shape.threshold)
    return low, high


def _to_full_span_rows(records: np.ndarray) -> tasks.Columns:
    return _to_span_rows(records, 0, records["length"])


def _to_span_rows(
    records: np.ndarray, low: np.ndarray | int, high: np.ndarray
) -> tasks.Columns:
    """Build `_SPANS_SCHEMA` rows. `span` packs the start (high 32 bits) and end (low 32 bits)."""
    start = records["start"].astype(np.int64)
    return [
        records["doc_id"].copy(),
        records["variant"].copy(),
        (start + low) << 32 | start + high,
    ]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent spans and remove them from each text."""
    row_keys = (
        arrays.parent_indices(spans.value_lengths().fill_null(0).to_numpy()) << 32
    )
    packed = spans.flatten().to_numpy()
    starts = np.sort(row_keys | packed >> 32)
    ends = np.sort(row_keys | packed & 0xFFFFFFFF)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    offsets = np.searchsorted(starts >> 32, np.arange(len(texts) + 1))
    starts = starts.astype(np.int32)
    ends = ends.astype(np.int32)

    kept_bytes, kept_text = [], []
    for text, first, last in zip(
        texts.to_pylist(), offsets[:-1], offsets[1:], strict=True
    ):
        gaps = zip(
            [0, *ends[first:last]], [*starts[first:last], len(text)], strict=True
        )
        fragments = [text[start:end] for start, end in gaps]
        kept_bytes.append(b"".join(fragments))
        kept_text.append(
            "".join(fragment.decode(errors="ignore") for fragment in fragments)
        )
    merged_spans = arrays.to_lists(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), offsets
    )
    return pa.StructArray.from_arrays(
        [
            merged_spans,
            pa.array(kept_bytes, pa.binary()),
            pa.array(kept_text, pa.string()),
        ],
        ["spans", "kept_bytes", "kept_text"],
    )
