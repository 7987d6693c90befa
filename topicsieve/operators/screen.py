"""Prefilter a large table by the keys of a batch, using a Bloom filter to avoid shuffling it."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

# Each key sets a few bits in one 64-bit word, giving a false positive rate of about 3%.
KEYS_PER_WORD = 8
BITS_PER_KEY = 4

# The filter is broadcast, so its size is capped. More keys only raise the false positive rate.
MAX_WORDS = 2**20


def screen(table: DataFrame, keys_df: DataFrame, key: str, key_count: int) -> DataFrame:
    """Return the rows of `table` whose `key` is in `keys_df`, plus Bloom filter false positives.

    `key_count` estimates the number of distinct keys in `keys_df`. An inaccurate estimate never
    causes false negatives.
    """
    word_count = min(key_count // KEYS_PER_WORD + 1, MAX_WORDS)
    key_hash = xxhash64(key)
    word_index = shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % word_count
    mask = reduce(
        Column.bitwiseOR, (_bit_mask(key_hash, i) for i in range(BITS_PER_KEY))
    )
    # Cast to the table's key type, since equal values of different types hash differently.
    cast_keys_df = keys_df.select(
        col(key).try_cast(table.schema[key].dataType).alias(key)
    )
    bloom_df = cast_keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return table.join(broadcast(bloom_df), might_contain, "left_semi")


def _bit_mask(key_hash: Column, chunk_index: int) -> Column:
    """Return a single-bit mask, using the given 6-bit chunk of the hash as the bit position."""
    bit_position = (
        shiftrightunsigned(key_hash, 6 * chunk_index).bitwiseAND(63).cast("int")
    )
    return call_function("shiftleft", lit(1).cast("bigint"), bit_position)
