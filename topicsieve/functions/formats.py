"""Column expressions for profiling the format of strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
)

from topicsieve.functions.text import as_column

# A complete ASCII alphanumeric token containing at least one digit.
_CODE_PATTERN = r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"

# Each matching run is replaced by one symbol, in this order: codes, uppercase, Latin, Cyrillic and
# other letters, words with combining marks, pictographs. Punctuation and whitespace are preserved.
_RUN_SYMBOLS = (
    (_CODE_PATTERN, "9"),
    (r"[A-Z]++", "A"),
    (r"[\p{IsLatin}&&[^A-Z]]++", "a"),
    (r"\p{IsCyrillic}++", "c"),
    (r"[\p{L}&&[^\p{ASCII}]]++", "l"),
    (r"(?<!\p{L})\p{L}++\p{M}[\p{L}\p{M}]*+", "m"),
    (r"[\p{So}&&[^\x{FFFD}]]++", "s"),
)


def text_format(text: Column | str) -> Column:
    """The format of a text: "itm-kobe-7x2p" and "itm-maluzi-41aa" both become "a-a-9"."""
    mask = as_column(text)
    for pattern, symbol in _RUN_SYMBOLS:
        mask = regexp_replace(mask, pattern, symbol)
    return mask


def code_lengths(text: Column | str) -> Column:
    """Return the length of each alphanumeric token that contains a digit."""
    return transform(
        regexp_extract_all(text, lit(_CODE_PATTERN), 0), lambda code: length(code)
    )


def character_ngrams(text: Column | str, n: int) -> Column:
    """Return all n-grams of `n` code points, after adding ^ and $ as start and end markers."""
    padded = concat(lit("^"), as_column(text), lit("$"))
    return regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))."), 1)
