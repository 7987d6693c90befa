"""Bloom filter cascade for exact set membership (Larisch et al., "CRLite", 2017).

The first filter stores the member keys. The second stores the first filter's false positives from
a known universe, the third stores the members that are false positives of the second, and so on
until none remain. For any key in the universe, the first level that rejects it determines
membership exactly, at a cost of a few bytes per member.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, size

from topicsieve.llm import arrays, frames, tasks
from topicsieve.workspace import materialize


@dataclass(frozen=True)
class BloomFilterCascade:
    """Bloom filters with `hashes` hash functions each, seeded by level starting at `first`."""

    filters: list[np.ndarray]
    hashes: int
    first: int = 0

    def holds(self, keys: pa.Array) -> np.ndarray:
        """Return a membership mask. A key is a member if it passes an odd number of levels."""
        is_member = np.zeros(len(keys), bool)
        candidates = np.arange(len(keys))
        for level, bits in enumerate(self.filters, self.first):
            byte_idx, mask = _bit_positions(
                keys.take(candidates), level, len(bits), self.hashes
            )
            candidates = candidates[(bits[byte_idx] & mask).all(0)]
            is_member[candidates] ^= True
        return is_member

    def listed(self, keys: Column) -> Column:
        """Filter an array column to the keys that are members of the set."""
        cascade_bc = SparkSession.active().sparkContext.broadcast(self)

        def filter_members(key_lists):
            is_member = cascade_bc.value.holds(key_lists.flatten())
            offsets = arrays.lengths_to_offsets(
                key_lists.value_lengths().fill_null(0).to_numpy()
            )
            members = key_lists.flatten().filter(is_member)
            return arrays.to_lists(
                members, arrays.lengths_to_offsets(is_member)[offsets]
            )

        return tasks.apply_arrow_udf(filter_members, "array<string>", keys)


def build_cascade(
    members: DataFrame,
    universe: DataFrame,
    bits_per_key: int = 16,
    max_bytes: int = 2**27,
) -> BloomFilterCascade | None:
    """Build a cascade on the executors that is exact for every `key` in either DataFrame.

    Returns None if the cascade would exceed `max_bytes`, the broadcast size limit.
    """
    if bits_per_key < 2:
        raise ValueError("a filter needs at least two bits per key")
    num_hashes = round(bits_per_key * np.log(2))
    filters = []
    with frames.working_space(members.sparkSession):
        included, excluded = materialize(members.select("key").distinct()), universe
        while num_keys := included.count():
            num_bytes, level = 64 + num_keys * bits_per_key // 8, len(filters)
            if num_bytes + sum(map(len, filters)) > max_bytes:
                return None
            filters.append(_build_bloom_filter(included, level, num_bytes, num_hashes))
            positives = BloomFilterCascade(filters[-1:], num_hashes, level).listed(
                array("key")
            )
            positives = excluded.filter(size(positives) > 0).select("key").distinct()
            # Only level 0 needs the anti join. At later levels the two sets are disjoint.
            false_positives = (
                positives if level else positives.join(included, "key", "anti")
            )
            included, excluded = materialize(false_positives), included
    return BloomFilterCascade(filters, num_hashes)


def _build_bloom_filter(
    keys: DataFrame, level: int, num_bytes: int, num_hashes: int
) -> np.ndarray:
    def insert_keys(bits, batch):
        np.bitwise_or.at(
            bits, *_bit_positions(batch["key"], level, num_bytes, num_hashes)
        )

    return tasks.ArrayAggregator(num_bytes, np.uint8, np.bitwise_or).over(
        keys, insert_keys
    )


def _bit_positions(
    keys: pa.Array, level: int, num_bytes: int, num_hashes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte index and bitmask for each hash of each key in a filter of `num_bytes`."""
    data, offsets = arrays.from_binary(keys)
    base_hashes = arrays.span_hashes(data, offsets[:-1], np.diff(offsets), level)
    hashes = arrays.mix64(base_hashes + arrays.mix64(np.arange(num_hashes))[:, None])
    return ((hashes >> 3) % num_bytes).view(np.int64), 1 << (hashes & 7).astype(
        np.uint8
    )
