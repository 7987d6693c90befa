"""Pack documents into training sequences with balanced compute cost.

Attention is restricted to each piece of a sequence, so its cost is quadratic in piece length, and
a sequence of a few long pieces becomes a straggler for the whole training step. Pieces are
therefore assigned longest first, each to the lowest-cost sequence with enough remaining capacity.

Documents are hash-partitioned into groups of a fixed target size. Each group is a representative
sample of the corpus and is packed independently, so costs are also balanced across groups.
"""

import heapq
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from topicsieve.llm import arrays, frames, tasks
from topicsieve.llm.tokenizer import Tokenizer

PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)


class Piece(NamedTuple):
    """A span of `length` tokens from `start` in document `doc`, placed at `offset` in `sequence`."""

    doc: int
    start: int
    length: int
    sequence: int
    offset: int


def attention_cost(length: int, hidden_size: int = 4096) -> float:
    """Estimate the compute cost of a piece, in units of the linear-layer cost of one token.

    A transformer layer takes 24 h² operations per token and 4 h per pair of tokens.
    """
    return length + length * length / (6 * hidden_size)


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    capacity: int = 4096,
    hidden_size: int = 4096,
    min_piece: int = 32,
    group_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and pack into sequences of at most `capacity` tokens.

    `docs` must have `doc_id` and `text`. Returns one row per piece: its `start` and `length` within
    the document's `doc_tokens` tokens, its `ids` as little-endian unsigned 32-bit integers, and its
    `offset` in the sequence `sequence_id`. Sequence ids are unique but not consecutive.

    All rows are packed, including duplicates and rows with a null id. Null or empty text produces
    only the end token. Length ties are broken by `doc_id`, and long texts are split as described
    in `assign_to_sequences`. Other columns are ignored, and empty input gives empty output.
    """
    if capacity < 1 or min_piece < 1:
        raise ValueError("capacity and min_piece must be positive")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    cost_fn = partial(attention_cost, hidden_size=hidden_size)

    def pack_group(group_id, batches):
        base_sequence_id = group_id << 32
        # A group only needs multiple batches when it is skewed by a heavily duplicated row.
        for batch in tasks.rebatch(batches, 2 * group_bytes):
            encoded = broadcast_tokenizer.value.encode_batch(batch["text"])
            ends = encoded.offsets.to_numpy()[1:]
            token_ids = np.insert(encoded.values.to_numpy().astype("<u4"), ends, end_id)
            lengths = np.diff(ends, prepend=0) + 1
            pieces = Piece(
                *np.array(
                    list(
                        assign_to_sequences(
                            lengths.tolist(), capacity, cost_fn, min_piece
                        )
                    )
                ).T
            )
            starts = arrays.lengths_to_offsets(lengths)[pieces.doc] + pieces.start
            spans = zip(starts, starts + pieces.length, strict=True)
            yield [
                batch["doc_id"].take(pieces.doc),
                pieces.start,
                pieces.length,
                pa.array(
                    [token_ids[start:end].tobytes() for start, end in spans],
                    pa.binary(),
                ),
                lengths[pieces.doc],
                base_sequence_id + pieces.sequence,
                pieces.offset,
            ]
            base_sequence_id += pieces.sequence.max() + 1

    texts = docs.select(
        col("doc_id").cast("long"), frames.sanitize_text("text").alias("text")
    )
    n_groups = (
        1 + frames.total(texts, octet_length("text") + tasks.ROW_BYTES) // group_bytes
    )
    texts = texts.withColumn("draw", xxhash64("doc_id", "text"))
    grouped = texts.withColumn("group", pmod("draw", lit(n_groups)))
    return tasks.map_groups(
        grouped, "group", pack_group, PIECES_SCHEMA, order=["doc_id", "draw"]
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per sequence with its `ids` as bytes, `n_tokens` and piece `boundaries`.

    Each sequence is padded to `capacity` with `pad_id`, unless its length is a power of two.
    """
    parts = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("n_tokens")
    )
    pad_length = when(bit_count("n_tokens") > 1, capacity - col("n_tokens")).otherwise(
        0
    )
    padding = unhex(
        repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return sequences.select(
        "sequence_id",
        concat(token_ids, padding).alias("ids"),
        "n_tokens",
        col("parts.offset").alias("boundaries"),
    )


def assign_to_sequences(
    lengths: list[int], capacity: int, cost_fn: Callable[[int], float], min_piece: int
) -> Iterator[Piece]:
    """Greedily assign documents, longest first, to the lowest-cost sequence they fit in.

    Starts with the minimum number of sequences that can hold all tokens. A document is split only
    if it fits in no sequence: it fills the one with the most free space, and the remainder is
    requeued. If that would make a piece shorter than `min_piece`, a new sequence is opened instead.
    """
    n_sequences = -(-sum(lengths) // capacity)
    free_space = [capacity] * n_sequences
    costs = [0.0] * n_sequences
    queue = sorted((-length, doc, 0) for doc, length in enumerate(lengths))

    # Piece lengths never increase, so a sequence with enough space stays in `cost_heap` until used.
    cost_heap: list[tuple[float, int]] = []
    space_heap = [(-capacity, sequence) for sequence in range(n_sequences)]
    while queue:
        neg_length, doc, start = heapq.heappop(queue)
        while space_heap and space_heap[0][0] <= neg_length:
            sequence = heapq.heappop(space_heap)[1]
            heapq.heappush(cost_heap, (costs[sequence], sequence))
        if cost_heap or -space_heap[0][0] >= min(min_piece, capacity):
            sequence = heapq.heappop(cost_heap or space_heap)[1]
        else:
            sequence = len(free_space)
            free_space.append(capacity)
            costs.append(0.0)

        length = min(-neg_length, free_space[sequence])
        yield Piece(doc, start, length, sequence, capacity - free_space[sequence])
        free_space[sequence] -= length
        costs[sequence] += cost_fn(length)
        heapq.heappush(space_heap, (-free_space[sequence], sequence))
        if neg_length + length:
            heapq.heappush(queue, (neg_length + length, doc, start + length))
