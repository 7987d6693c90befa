"""Column expressions for generating and encoding record keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, lower, md5, replace, substring, unhex

# (1-based start, length) of each of the five groups in a UUID's 32 hex digits.
UUID_GROUPS = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))


def position_digest() -> Column:
    """Return the hex MD5 of `topic:partition:offset`, a deterministic, uniform record hash."""
    return md5(concat_ws(":", "topic", "partition_id", "record_offset"))


def deterministic_uuid() -> Column:
    """Format `position_digest` as a UUID, so a record gets the same key on replay."""
    return _format_uuid(position_digest())


def pack_uuid(column: str) -> Column:
    """Pack a UUID into 16 bytes. The 36-byte string form does not compress in a shuffle."""
    return unhex(replace(column, lit("-")))


def unpack_uuid(column: str) -> Column:
    """Convert the output of `pack_uuid` back to a lowercase UUID string."""
    return _format_uuid(lower(F.hex(column)))


def _format_uuid(hex_digits: Column) -> Column:
    return concat_ws(
        "-", *(substring(hex_digits, start, length) for start, length in UUID_GROUPS)
    )
