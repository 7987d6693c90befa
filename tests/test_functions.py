"""Tests for column expressions, using Python's text and datetime handling as the reference."""

import hashlib
import itertools
import uuid
from datetime import UTC, datetime

from pyspark.sql.functions import col

from tests.compare import collect_dicts
from tests.support import make_df, make_keys_df
from topicsieve.functions import formats, text, times
from topicsieve.functions.keys import deterministic_uuid
from topicsieve.jobs.quarantine import rejection_reason
from topicsieve.sources.schemas import POSITION_FIELDS

# The first and last byte of each range that UTF-8 treats differently.
UTF8_BOUNDARY_BYTES = bytes.fromhex(
    "00 7f 80 8f 90 9f a0 bf c0 c1 c2 df e0 e1 ec ed ee ef f0 f1 f3 f4 f5 ff"
)


def evaluate(df, expression):
    return [
        row["result"] for row in collect_dicts(df.select(expression.alias("result")))
    ]


def test_utf8_decoding_matches_python_on_boundary_byte_sequences(spark):
    payloads = [
        bytes(p)
        for size in range(5)
        for p in itertools.product(UTF8_BOUNDARY_BYTES, repeat=size)
    ]
    df = make_df(spark, "payload binary", [(payload,) for payload in payloads])

    expected_lenient = [payload.decode(errors="replace") for payload in payloads]
    expected_strict = [
        s if s.encode() == p else None
        for s, p in zip(expected_lenient, payloads, strict=True)
    ]
    assert evaluate(df, text.decode_utf8("payload")) == expected_lenient
    assert evaluate(df, text.strict_utf8("payload")) == expected_strict


def test_utf8_round_trip_preserves_text(spark):
    texts = [
        None,
        "",
        " a\0\r\n",
        "\N{BYTE ORDER MARK}x",
        "e\N{COMBINING ACUTE ACCENT}\N{PACKAGE}",
    ]
    round_trip = text.decode_utf8(text.encode_utf8("message"))
    assert evaluate(make_keys_df(spark, *texts), round_trip) == texts


def test_normalize_nfc_composes_characters_and_preserves_other_text(spark):
    df = make_keys_df(
        spark, None, "", "plain", "e\N{COMBINING ACUTE ACCENT}", "\N{OHM SIGN}"
    )
    composed = ["\N{LATIN SMALL LETTER E WITH ACUTE}", "\N{GREEK CAPITAL LETTER OMEGA}"]
    assert evaluate(df, text.normalize_nfc("message")) == [None, "", "plain", *composed]


def test_deterministic_uuid_is_md5_of_record_position(spark):
    expected = uuid.UUID(hashlib.md5("tö:pic:3:4294967301".encode()).hexdigest())
    df = make_df(spark, POSITION_FIELDS, [("tö:pic", 3, 2**32 + 5)])
    assert evaluate(df, deterministic_uuid()) == [str(expected)]


def test_dates_and_hours_use_utc_including_before_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
        datetime(1970, 1, 1, tzinfo=UTC),
        datetime(2025, 9, 1, 23, 59, 59, 999999, UTC),
    ]
    df = make_df(spark, "at timestamp", [(ts,) for ts in timestamps])

    assert evaluate(df, times.utc_date("at")) == [ts.date() for ts in timestamps]
    hours = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    assert evaluate(df, times.hour_start("at")) == hours


def test_text_format_preserves_punctuation_and_masks_words(spark):
    expected = {
        "itm-kobe-7x2p": "a-a-9",
        "KOBE_X72P\r": "A_9\r",
        "zämori дом ガパ \N{PACKAGE}": "a c l s",
        "cafe\N{COMBINING ACUTE ACCENT}s": "m",
        "x" * 100_000: "a",
        "": "",
    }
    df = make_keys_df(spark, *expected)
    assert evaluate(df, formats.text_format("message")) == list(expected.values())


def test_rejection_reason_returns_first_failed_check(spark):
    # The payloads containing 0xFF are intentionally invalid UTF-8.
    expected = {
        None: "missing",
        b"": "empty",
        b"\xff" * 32768: "too_long",
        b"a\xffb": "malformed",
        b"x" * 32767: None,
        b" \t": None,
        "\N{REPLACEMENT CHARACTER}".encode(): None,
    }
    df = make_df(spark, "payload binary", [(payload,) for payload in expected])
    assert evaluate(df, rejection_reason(col("payload"))) == list(expected.values())
