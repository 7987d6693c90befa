"""Split batches of texts into words and compute their 64-bit hashes.

A word is a lowercased run of Unicode letters, marks and digits in any script.
"""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicsieve.llm import arrays


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the offset of each text's first word."""
    data, starts, lengths, offsets = word_spans(texts)
    return arrays.span_hashes(data, starts, lengths), offsets


def word_spans(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the lowercased bytes, each word's start and length, and each text's first word index."""
    data, offsets = arrays.from_binary(pc.utf8_lower(texts))
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = _is_word_byte(data)
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word[1:] & ~continues_word)
    ends = np.flatnonzero(in_word[:-1] & ~continues_word)
    return data, starts, ends - starts, np.searchsorted(starts, offsets)


def code_points(data: np.ndarray) -> np.ndarray:
    """Decode well-formed UTF-8 bytes into code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in lowercased UTF-8 text that belong to a word."""
    in_word = (data - ord("a") < 26) | (data - ord("0") < 10)
    non_ascii_idx = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii_idx]
    unique_points, inverse = arrays.factorize(code_points(non_ascii_bytes))
    is_word_char = np.array(
        [unicodedata.category(chr(point))[0] in "LMN" for point in unique_points], bool
    )
    in_word[non_ascii_idx] = is_word_char[inverse][
        np.cumsum(non_ascii_bytes >= 0xC0) - 1
    ]
    return in_word
