"""Encode and decode text with a byte-level BPE file from the `tokenizers` library.

`bpe.MergeTable` tokenizes each distinct word in a batch once. Normalization and pre-tokenization
depend on the library's Unicode tables, so they are delegated to it: once per distinct character,
and for whole chunks of text only when the result is context-dependent.
"""

import json
import os
import re
import unicodedata
from collections.abc import Callable
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, SparkSession

from topicsieve.llm import arrays, tasks
from topicsieve.llm.bpe import MergeTable
from topicsieve.llm.frames import sanitize_text
from topicsieve.llm.words import code_points

# The JSON config of a tokenizer that lowercases and drops whitespace. It enables a fast path: texts
# can be split into chunks on whitespace up front, and most chunks split by character class.
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_LETTER, _DIGIT, _SIGN, _DEPENDS = range(4)
_HANGUL_JAMO = range(0x1100, 0x1200)

# Byte-level alphabet: the byte of a visible Latin-1 character maps to that character, and all
# other bytes map to code points starting at 256.
_IS_VISIBLE = np.array(
    [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
)
_ALPHABET = np.where(_IS_VISIBLE, np.arange(256), 255 + np.cumsum(~_IS_VISIBLE))

# Added tokens become single-character placeholder words, starting here, above the byte alphabet.
_FIRST_PLACEHOLDER = 0x200

# Batch size in bytes of text. Larger batches deduplicate more words but use more memory.
ENCODE_BATCH_BYTES = 4 * 2**20


class Tokenizer:
    """A tokenizer built from a JSON definition. Truncation and padding settings are ignored."""

    def __init__(self, definition: dict):
        _check_supported(definition)
        model = definition["model"]
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        added_tokens = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | added_tokens).items()
        }
        self._names = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        pipeline = tokenizers.Tokenizer.from_str(json.dumps(definition | empty_model))
        self._normalizer = pipeline.normalizer
        self._splitter = pipeline.pre_tokenizer
        self._decoder = pipeline.decoder
        is_uncased = (definition["normalizer"] or {}).get(
            "normalizers"
        ) == _LOWERCASE_NORMALIZERS
        self._by_words = (
            is_uncased
            and definition["pre_tokenizer"].get("pretokenizers") == _WORD_PRE_TOKENIZERS
        )

        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._stand_ins = {
            token: chr(_FIRST_PLACEHOLDER + i) for i, token in enumerate(added_tokens)
        }
        # Symbol ID per code point: row 0 inside a word, row 1 at the end of a word.
        self._symbols = np.full((2, _FIRST_PLACEHOLDER + len(added_tokens)), -1)
        self._symbols[:, _FIRST_PLACEHOLDER:] = list(added_tokens.values())
        for char in map(chr, _ALPHABET):
            self._symbols[:, ord(char)] = vocabulary[char], vocabulary[char + suffix]

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self.merges = MergeTable(
            len(self._names), self._symbols[self._symbols >= 0].tolist(), merges
        )

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs."""
        if self._by_words:
            return _encode_distinct_parts(
                pc.ascii_split_whitespace(texts), self._encode_chunks
            )
        return self._encode_in_context(texts)

    def decode_batch(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token IDs to text, skipping out-of-vocabulary IDs."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self._names))
        flat_tokens = self._names.take(pa.array(flat_ids, mask=is_unknown))
        offsets = arrays.lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if flat_tokens.null_count:
            offsets = arrays.lengths_to_offsets(
                flat_tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = arrays.to_lists(flat_tokens.drop_null(), offsets)
        if self._decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            [self._decoder.decode(tokens) for tokens in token_lists.to_pylist()],
            pa.string(),
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks with no ASCII whitespace, splitting words where the character class changes."""
        unique_points, inverse = arrays.factorize(
            code_points(arrays.from_binary(chunks)[0])
        )
        char_info = np.array(
            [self._describe(chr(point)) for point in unique_points], "<u4"
        )
        normalized, classes = (column[inverse] for column in char_info.reshape(-1, 2).T)
        chunk_idx = arrays.parent_indices(pc.utf8_length(chunks).to_numpy())
        needs_context = np.zeros(len(chunks), bool)
        needs_context[chunk_idx[classes == _DEPENDS]] = True
        for added_token in self._stand_ins:
            needs_context |= pc.match_substring(chunks, added_token).to_numpy(
                zero_copy_only=False
            )

        normalized, classes, chunk_idx = (
            arr[~needs_context[chunk_idx]] for arr in (normalized, classes, chunk_idx)
        )
        is_word_start = classes == _DIGIT
        is_word_start[arrays.find_runs(chunk_idx << 2 | classes)[0]] = True
        data = np.frombuffer(
            normalized.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        starts = np.append(np.flatnonzero(data >> 6 != 0b10)[is_word_start], len(data))
        offsets = arrays.lengths_to_offsets(
            np.bincount(chunk_idx[is_word_start], minlength=len(chunks))
        )
        words = arrays.to_lists(arrays.to_binary(data, starts), offsets)

        fast_path_ids = _encode_distinct_parts(words, self._encode_bytes)
        all_ids = pa.concat_arrays(
            [fast_path_ids, self._encode_in_context(chunks.filter(needs_context))]
        )
        result_idx = np.arange(len(chunks))
        result_idx[needs_context] = np.arange(len(chunks), len(all_ids))
        return all_ids.take(result_idx)

    def _describe(self, character: str) -> tuple[int, int]:
        """Return the normalized code point and class, or `(0, _DEPENDS)` if context-dependent."""
        normalized = self._normalizer.normalize_str(character)
        category = unicodedata.category(character)
        may_combine = (
            category[0] == "M" or category == "Cn" or ord(character) in _HANGUL_JAMO
        )
        if may_combine or len(normalized) != 1 or normalized in " '":
            return 0, _DEPENDS
        for prefix, char_class in (("a", _LETTER), ("!", _SIGN)):
            if len(self._splitter.pre_tokenize_str(prefix + normalized)) == 1:
                return ord(normalized), char_class
        return ord(normalized), _DIGIT

    def _encode_in_context(self, texts: pa.Array) -> pa.Array:
        words = pa.array(map(self._words, texts.to_pylist()), pa.list_(pa.string()))
        return _encode_distinct_parts(words, self._encode_spelled)

    def _words(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text into words in the byte-level alphabet."""
        words = []
        for part in self._added.split(text):
            if part in self._stand_ins:
                words.append(self._stand_ins[part])
            elif part:
                part = (
                    part
                    if self._normalizer is None
                    else self._normalizer.normalize_str(part)
                )
                words += [word for word, _ in self._splitter.pre_tokenize_str(part)]
        return words

    def _encode_bytes(self, words: pa.Array) -> pa.Array:
        data, offsets = arrays.from_binary(words)
        return self._encode_letters(_ALPHABET[data], offsets)

    def _encode_spelled(self, words: pa.Array) -> pa.Array:
        offsets = arrays.lengths_to_offsets(pc.utf8_length(words).to_numpy())
        return self._encode_letters(code_points(arrays.from_binary(words)[0]), offsets)

    def _encode_letters(self, char_codes: np.ndarray, offsets: np.ndarray) -> pa.Array:
        symbols = self._symbols[0][char_codes]
        last_idx = offsets[1:] - 1
        symbols[last_idx] = self._symbols[1][char_codes[last_idx]]
        ids, offsets = self.merges.encode(symbols, offsets)
        return arrays.to_lists(ids.astype(np.int32), offsets)


def load_tokenizer(name: str, folder: str | None = None) -> Tokenizer:
    """Load a tokenizer from the local file `name` in `folder`, which defaults to $TOKENIZER_DIR.

    Its lookup tables (a few megabytes) are broadcast, so executors need no access to the file.
    """
    return _load(Path(folder or os.environ["TOKENIZER_DIR"], name))


def encode(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Encode text as token IDs, without truncating it or adding special tokens.

    Null or empty text yields an empty array. Each row is encoded independently of the others.
    """
    tokenizer_bc = SparkSession.active().sparkContext.broadcast(tokenizer)
    return tasks.apply_arrow_udf(
        lambda texts: tokenizer_bc.value.encode_batch(texts),
        "array<int>",
        sanitize_text(text),
        size=ENCODE_BATCH_BYTES,
    )


def decode(ids: Column, tokenizer: Tokenizer) -> Column:
    """Decode token IDs to text, keeping special tokens and skipping null and unknown IDs.

    If the tokenizer file defines no decoder, the tokens are joined with spaces.
    """
    tokenizer_bc = SparkSession.active().sparkContext.broadcast(tokenizer)
    return tasks.apply_arrow_udf(
        lambda id_lists: tokenizer_bc.value.decode_batch(id_lists), "string", ids
    )


def round_trip(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Encode and decode in a single UDF, using one Python worker per task instead of two.

    Returns a struct of `ids`, packed as little-endian uint32 values, and the `decoded` text.
    """
    tokenizer_bc = SparkSession.active().sparkContext.broadcast(tokenizer)

    def encode_and_decode(texts):
        ids = tokenizer_bc.value.encode_batch(texts)
        packed_ids = arrays.to_binary(
            np.array(ids.values, "<u4"), np.array(ids.offsets, np.int64)
        )
        return pa.StructArray.from_arrays(
            [packed_ids, tokenizer_bc.value.decode_batch(ids)], ["ids", "decoded"]
        )

    schema = "ids binary, decoded string"
    return tasks.apply_arrow_udf(
        encode_and_decode, schema, sanitize_text(text), size=ENCODE_BATCH_BYTES
    )


@cache
def _load(path: Path) -> Tokenizer:
    return Tokenizer(json.loads(path.read_bytes()))


def _check_supported(definition: dict) -> None:
    model = definition["model"]
    if model["type"] != "BPE" or '"ByteLevel"' not in json.dumps(
        definition["pre_tokenizer"]
    ):
        raise ValueError("only byte-level BPE is supported")
    for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
        if model.get(option):
            raise ValueError(f"the model option {option} is not supported")
    for token in definition["added_tokens"]:
        options = (
            token[option]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        if any(options) or re.search(r"\s", token["content"]):
            raise ValueError(
                f"the added token {token['content']!r} is not a plain word"
            )


def _encode_distinct_parts(
    part_lists: pa.Array, encode_parts: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode each distinct part once, then concatenate the token IDs for each list."""
    parts = part_lists.flatten().dictionary_encode()
    ids = encode_parts(parts.dictionary).take(parts.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(part_lists.offsets), ids.values)
