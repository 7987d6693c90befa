"""A Bloom filter over the keyed table that detects definite misses without a store lookup.

The filter is a table of 256-bit blocks, and all bits of a key lie in one block. It can therefore
be built with an aggregation and probed with a join, and never has to fit on one machine. It uses
2.5 bytes per key and has a false positive rate of about 0.2 percent.
"""

from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from topicsieve.operators.skew import lookup_join

KEY_SUMMARY_SCHEMA = "block_no bigint, words array<bigint>, block_count bigint"

KEYS_PER_BLOCK = 16
WORDS_PER_BLOCK = 4


def summarize_keys(keys: DataFrame) -> DataFrame:
    """Build the Bloom filter for a keyed table, in `KEY_SUMMARY_SCHEMA`."""
    block_count = max(1, ceil(keys.count() / KEYS_PER_BLOCK))
    words = array(*(bit_or(mask) for mask in _build_bit_masks()))
    blocks = keys.groupBy(_compute_block_index(block_count)).agg(words.alias("words"))
    return blocks.withColumn("block_count", lit(block_count).cast("bigint"))


def prefilter_messages(messages: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add `maybe_match` by probing the filter, with rare false positives and no false negatives."""
    first_block = bloom_filter.select("block_count").first()
    if first_block is None:
        return messages.withColumn("maybe_match", lit(False))

    with_block_index = messages.select(
        "*", _compute_block_index(first_block.block_count)
    )
    bit_checks = (
        col("words")[i].bitwiseAND(mask) == mask
        for i, mask in enumerate(_build_bit_masks())
    )
    maybe_match = coalesce(reduce(and_, bit_checks, isnotnull("message")), lit(False))
    return lookup_join(
        with_block_index, bloom_filter.select("block_no", "words"), ["block_no"]
    ).select(*messages.columns, maybe_match.alias("maybe_match"))


def _compute_block_index(block_count: int) -> Column:
    return pmod(xxhash64("message"), lit(block_count)).alias("block_no")


def _build_bit_masks() -> list[Column]:
    """Build a message's mask for each word: two bits selected by 6-bit slices of a second hash."""
    second_hash = xxhash64(lit("bits"), "message")

    def build_mask(slice_index: int) -> Column:
        bit_position = (
            shiftright(second_hash, 6 * slice_index).bitwiseAND(63).cast("int")
        )
        return call_function("shiftleft", lit(1).cast("bigint"), bit_position)

    return [
        build_mask(2 * word_index).bitwiseOR(build_mask(2 * word_index + 1))
        for word_index in range(WORDS_PER_BLOCK)
    ]
