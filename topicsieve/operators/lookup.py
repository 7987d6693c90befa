"""Existence lookups: flag whether each message is in a table, without dropping or duplicating rows.

Comparison is exact, with no trimming, case folding or normalization. The empty string is an
ordinary key, and a null message never matches.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    broadcast,
    col,
    count,
    isnotnull,
    least,
    lit,
    octet_length,
    when,
    zeroifnull,
)

from topicsieve.functions.text import encode_utf8, strict_utf8
from topicsieve.functions.verdicts import to_verdict
from topicsieve.operators.screen import screen
from topicsieve.operators.skew import (
    build_isin_filters,
    estimated_bytes,
    is_small,
    lookup_join,
)
from topicsieve.sources.defaults import KEY_COLUMN
from topicsieve.sources.stores import scan_keyed_table, scan_wide_column_table
from topicsieve.sources.tables import RowFilter
from topicsieve.workspace import persist_on_disk

# A batch's distinct keys are pushed down to the store as an IN list if they fit within these count
# and total size limits. A database receives them in requests of `KEYS_PER_REQUEST`.
POINT_LOOKUP_KEYS = 100_000
POINT_LOOKUP_BYTES = 32 * 1024 * 1024
KEYS_PER_REQUEST = 1_000

# A point read is assumed to cost as much as scanning this many bytes of the table.
POINT_READ_BYTES = 1_024

# Minimum table bytes per requested key for prefiltering with `screen` to be worthwhile.
SCREEN_BYTES = 16

_SHORT_KEY_BYTES = 128


def lookup_by_key(
    messages: DataFrame, table: DataFrame, key: str = KEY_COLUMN
) -> DataFrame:
    """Add `found`: whether the message exists in the table's `key` column."""
    keys = scan_keyed_table(table, key)
    _cache_if_reused(messages, keys)
    return _mark_found(messages, *_prefilter_table(keys, messages, "message"))


def lookup_by_row_key(
    messages: DataFrame, cells: DataFrame, prefiltered: bool = False
) -> DataFrame:
    """Add `found`: whether the row keyed by the message's UTF-8 bytes has any cell.

    Set `prefiltered` if `narrow_to` has already filtered the cells, to skip a second `screen`.
    """
    requests = _with_row_key(messages)
    row_keys = cells.select("row_key")
    _cache_if_reused(messages, row_keys)
    row_keys, is_point_lookup, row_count = _prefilter_table(
        row_keys, requests, "row_key", prefiltered
    )
    # The cast preserves the bytes. Joining as strings avoids shuffling a copy of each message.
    return _mark_found(
        messages, scan_keyed_table(row_keys, "row_key"), is_point_lookup, row_count
    )


def lookup_in_both(messages: DataFrame, keys: DataFrame, cells: DataFrame) -> DataFrame:
    """Add `in_keys` and `in_cells`, for a keyed and a wide-column table, with a single join."""
    in_keys = narrow_to(keys, messages, "message").select(
        "message", lit(True).alias("is_key")
    )
    in_cells = narrow_to(
        cells.select("row_key"), _with_row_key(messages), "row_key"
    ).select(strict_utf8("row_key").alias("message"), lit(False).alias("is_key"))
    membership = (
        in_keys.unionByName(in_cells)
        .groupBy("message")
        .agg(
            bool_or("is_key").alias("in_keys"),
            bool_or(~col("is_key")).alias("in_cells"),
        )
    )
    return lookup_join(messages, membership, ["message"]).fillna(
        False, ["in_keys", "in_cells"]
    )


def label_verdict(df: DataFrame, found_column: str = "found") -> DataFrame:
    """Replace the boolean `found_column` with `verdict`, either MATCH or MISMATCH."""
    return df.withColumn("verdict", to_verdict(col(found_column))).drop(found_column)


def filter_misses(messages: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose message is non-null and not in `keys`."""
    non_null_messages = messages.filter(isnotnull("message"))
    candidate_keys = narrow_to(keys.select("message"), non_null_messages, "message")
    return lookup_join(non_null_messages, candidate_keys, ["message"], "left_anti")


def narrow_to(table: DataFrame, asked: DataFrame, key: str) -> DataFrame:
    """Prefilter a large table by the keys in `asked`, to avoid a full scan or shuffle.

    If the keys are a small fraction of the table, they are pushed down as filters that the store
    serves with point reads, however many rows request them. Larger key sets are applied with
    `screen` during the scan. Only a large batch with about as many keys as the table gets it
    unfiltered. The subsequent join determines equality, so neither `screen` nor a store with
    looser comparison rules can cause a false match.
    """
    return _prefilter_table(table, asked, key)[0]


class LookupStore(Protocol):
    """A lookup table that is reloaded for every batch."""

    def judge(self, messages: DataFrame) -> DataFrame:
        """Add `verdict` from the table's current contents. Raise if the table is unreadable."""


@dataclass
class KeyedStore:
    """A table with a string primary key, read by calling `load`."""

    load: Callable[[], DataFrame]
    key: str = KEY_COLUMN

    def keys(self) -> DataFrame:
        """Return the table's current keys as a `message` column."""
        return scan_keyed_table(self.load(), self.key)

    def judge(self, messages: DataFrame) -> DataFrame:
        """Add `verdict`: whether the message is a key of the table."""
        return label_verdict(lookup_by_key(messages, self.load(), self.key))


@dataclass
class WideColumnStore:
    """A table of cells with binary row keys, read by calling `load`; see `scan_wide_column_table`.

    If the cells must be derived from the stored data, pass that transform as `resolve`. It is
    applied only to the rows that a lookup requests. If loading the table also requires a shuffle,
    `load_narrowed` loads it with the row filter applied before that shuffle.
    """

    load: Callable[[], DataFrame]
    columns: Mapping[str, str] | None = None
    resolve: Callable[[DataFrame], DataFrame] | None = None
    load_narrowed: Callable[[RowFilter], DataFrame] | None = None

    def cells(self, messages: DataFrame | None = None) -> DataFrame:
        """Return the table's current cells: all, or at least those requested by `messages`."""
        if self.resolve is None or messages is None:
            stored = self.load()
        else:
            row_filter = partial(
                narrow_to, asked=_with_row_key(messages), key="row_key"
            )
            stored = (
                self.load_narrowed(row_filter)
                if self.load_narrowed
                else row_filter(self.load())
            )
        return scan_wide_column_table(
            self.resolve(stored) if self.resolve else stored, self.columns
        )

    def judge(self, messages: DataFrame) -> DataFrame:
        """Add `verdict`: whether the message is the key of a row with any cell."""
        prefiltered = self.resolve is not None
        return label_verdict(
            lookup_by_row_key(messages, self.cells(messages), prefiltered)
        )

    def fetch(
        self, messages: DataFrame, summarize: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Add `verdict` and the output of `summarize`, which reduces cells to one row per `row_key`."""
        requests = _with_row_key(messages)
        summaries = summarize(narrow_to(self.cells(messages), requests, "row_key"))
        joined = lookup_join(
            requests, summaries.withColumn("found", lit(True)), ["row_key"]
        )
        return label_verdict(joined.drop("row_key"))


def _with_row_key(messages: DataFrame) -> DataFrame:
    return messages.withColumn("row_key", encode_utf8("message"))


def _cache_if_reused(messages: DataFrame, table: DataFrame) -> None:
    """Persist a large batch that a large-table lookup reuses to count, sample, filter and join."""
    if not (messages.isStreaming or is_small(table) or is_small(messages)):
        persist_on_disk(messages)


def _prefilter_table(
    table: DataFrame, asked: DataFrame, key: str, prefiltered: bool = False
) -> tuple[DataFrame, bool, int | None]:
    """Return the `narrow_to` result, a point-lookup flag and the row count of `asked`, if known."""
    if asked.isStreaming or is_small(table):
        return table, False, None
    requested_keys = asked.select(key).filter(isnotnull(key))
    row_count, key_count, list_bytes = _estimate_keys(asked.select(key))
    table_bytes = estimated_bytes(table)
    break_even_keys = max(KEYS_PER_REQUEST, table_bytes // POINT_READ_BYTES)
    if list_bytes <= POINT_LOOKUP_BYTES and key_count <= min(
        break_even_keys, POINT_LOOKUP_KEYS
    ):
        # File sources would be scanned once per filter, and accept an IN list of any length.
        keys_per_filter = None if table.inputFiles() else KEYS_PER_REQUEST
        filters = build_isin_filters(
            col(key), requested_keys.distinct(), keys_per_filter
        )
        return reduce(DataFrame.union, map(table.where, filters)), True, row_count
    if not prefiltered and (
        is_small(requested_keys) or key_count * SCREEN_BYTES <= table_bytes
    ):
        return screen(table, requested_keys, key, key_count), False, row_count
    return table, False, row_count


def _estimate_keys(asked: DataFrame) -> tuple[int, int, int]:
    """Return the row count, approximate distinct key count and estimated key list size in bytes.

    Uses a single pass without shuffling the keys. Long keys are sized separately from short ones.
    """
    key = asked[0]
    key_bytes = octet_length(key)
    is_long = key_bytes > _SHORT_KEY_BYTES
    long_bytes = least(
        F.sum(when(is_long, key_bytes)),
        approx_count_distinct(when(is_long, key)) * F.max(key_bytes),
    )
    row_count, key_count, long_bytes = asked.agg(
        count("*"), approx_count_distinct(key), zeroifnull(long_bytes)
    ).first()
    return row_count, key_count, key_count * _SHORT_KEY_BYTES + long_bytes


def _mark_found(
    messages: DataFrame, keys: DataFrame, is_point_lookup: bool, row_count: int | None
) -> DataFrame:
    """Add `found` by a left join to the distinct keys; an existence join cannot split a hot key.

    The result of a point lookup is bounded by the size of its key list, so it is broadcast.
    """
    distinct_keys = keys.distinct().withColumn("found", lit(True))
    if is_point_lookup:
        joined = messages.join(broadcast(distinct_keys), "message", "left")
    else:
        joined = lookup_join(messages, distinct_keys, ["message"], row_count=row_count)
    return joined.select(*messages.columns, isnotnull("found").alias("found"))
