"""Column expressions for UTF-8 encoding, decoding and string normalization."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    pandas_udf,
    try_validate_utf8,
    when,
)

# Characters treated as leading or trailing padding in a message.
PADDING = " \t\r\n\N{NO-BREAK SPACE}\N{BYTE ORDER MARK}"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def decode_utf8(payload: Column | str) -> Column:
    """Decode UTF-8, replacing malformed sequences with U+FFFD so bad records cannot fail a job."""
    return make_valid_utf8(as_column(payload).cast("string"))


def strict_utf8(payload: Column | str) -> Column:
    """Decode UTF-8, returning null for malformed input."""
    return try_validate_utf8(as_column(payload).cast("string"))


def encode_utf8(text: Column | str) -> Column:
    """Encode a string as UTF-8 bytes."""
    return as_column(text).cast("string").cast("binary")


def strip_padding(text: Column | str) -> Column:
    """Trim `PADDING` characters from both ends of a string."""
    return btrim(text, lit(PADDING))


def normalize_nfc(text: Column | str) -> Column:
    """Normalize a string to Unicode NFC.

    Uses a pandas UDF because Spark has no built-in equivalent. ASCII strings are already
    normalized and are not sent to Python.
    """

    @pandas_udf("string")
    def nfc(series: pd.Series) -> pd.Series:
        return series.str.normalize("NFC")

    text = as_column(text)
    return coalesce(nfc(when(octet_length(text) > length(text), text)), text)
