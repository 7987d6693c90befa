"""Generate a small synthetic test dataset consisting mostly of edge cases.

Values are drawn from small pools, so ties and duplicates are frequent. Timestamps cluster around
boundary conditions: full hours, job start times, and gaps of five minutes or one hour.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import arrow_table
from topicsieve.plans.dataset import TABLES

TOPICS = ["input", "input", "input", "Input", "_hidden", "a/b c%2F*", "007", ""]
FIRST_OFFSETS = {0: 0, 1: 2**32 - 20, 2**40: 2**62}

BOM, BOX = "\N{BYTE ORDER MARK}", "\N{PACKAGE}"
KEYS = [
    *(
        "",
        " ",
        "hot",
        "Hot",
        "hot ",
        "hit",
        "hat",
        "at",
        "it's",
        "a\nb",
        "nul\0",
        "MATCH",
        "null",
    ),
    *(
        "café",
        "οδος",
        "i\N{COMBINING DOT ABOVE}x",
        "a\N{REPLACEMENT CHARACTER}b",
        f"{BOM}mark",
    ),
    *(
        "\N{FULLWIDTH TILDE}",
        BOX,
        f"{BOX}x",
        "x" * 63,
        "x" * 64,
        "x" * 66,
        "ä" * 200 + "!",
    ),
]
NON_KEY_TEXTS = [
    *("HOT", "\thot\r\n", f"\N{NO-BREAK SPACE}hat{BOM}", "oht", "hott"),
    *(
        "cafe\N{COMBINING ACUTE ACCENT}",
        "CAFE\N{COMBINING ACUTE ACCENT} ",
        "İX",
        "ΟΔΟΣ",
    ),
    *("\N{E-MAIL SYMBOL}", "x" * 65, "ä" * 100 + "a" + "ä" * 99 + "!"),
    *(
        "late",
        "late",
        "late",
        "burst",
        "burst",
        "burst",
        "rowonly",
        "y" * 32767,
        "y" * 32768,
    ),
]
# Deliberately malformed UTF-8: invalid byte, truncated sequence, surrogate and overlong encoding.
MALFORMED_PAYLOADS = [
    b"a\xffb",
    b"a\xe2\x82b",
    b"\xed\xa0\x80",
    b"\xc0\xaf",
    b"\xff" * 32768,
]

FAMILIES = ["lookup", "meta", "Meta", ""]
QUALIFIERS = ["dkkey", "dkkey", "origin", "quota", "note", ""]
VALUES = [b"", b"7", b"12", b"\x00\x01", b"\xff", b"\x7f"]

INSERT_TEMPLATES = [
    "INSERT INTO lookup (message) VALUES ('{}');",
    " insert\tinto  LOOKUP(Message)values( '{}' )\t;\r",
    "INSERT INTO lookup (message) VALUES ('{}')",
    "INSERT INTO lookup (message) VALUES ('{}'');",
    "INSERT INTO lookup (message) VALUES ('{}');\n",
    "INSERT INTO lookup (message) VALUES ('{}'); -- note",
    "INSERT INTO lookup_old (message) VALUES ('{}');",
    "INSERTINTO lookup (message) VALUES ('{}');",
    "INSERT INTO loo\N{KELVIN SIGN}up (message) VALUES ('{}');",
    "-- INSERT INTO lookup (message) VALUES ('{}');",
    "create table lookup (message text);",
    " \t\r",
]


def write_dataset(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate shuffled rows for every table."""
    rng = random.Random(seed)
    records = _make_records(rng)
    jobs = _make_jobs(rng)
    texts = KEYS + NON_KEY_TEXTS[:-2]
    row_keys = [text.encode() for text in [*KEYS[::2], "rowonly"]] + MALFORMED_PAYLOADS[
        :2
    ]
    cells = {_cell(rng, row_keys): rng.choice(VALUES) for _ in range(50)}
    tables = {
        "topic_records": records,
        "job_configs": jobs,
        "lookup_keys": [(key,) for key in KEYS],
        "lookup_cells": [(*cell, value) for cell, value in cells.items()],
        "lookup_rows": [
            (key, *rng.choices([None] * 9 + VALUES, k=4)) for key in row_keys
        ],
        "key_changes": _with_duplicates(
            [
                (
                    rng.choice(texts),
                    rng.random() < 0.5,
                    _random_timestamp(rng),
                    _random_timestamp(rng),
                )
                for _ in range(250)
            ]
        ),
        "cell_changes": _with_duplicates(
            [_make_cell_change(rng, [*row_keys, b"late"]) for _ in range(250)]
        ),
        "script_lines": [
            (
                i % 3,
                i,
                rng.choice(INSERT_TEMPLATES).format(
                    rng.choice(KEYS).replace("'", "''")
                ),
            )
            for i in range(300)
        ],
        "offset_commits": _with_duplicates(
            [_make_commit(rng, records) for _ in range(200)]
        ),
        "delivery_log": _with_duplicates(
            [_make_delivery(rng, records, jobs) for _ in range(900)]
        ),
        "documents": [
            ((i - 50) * 2**40, rng.choice([None, *texts])) for i in range(200)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_timestamp(rng: random.Random) -> datetime:
    day = rng.choice([-1, 0, 2, 2, 2, 3, 5, 7, 8, 10, 11, 14])
    minutes = rng.choice([-60, -5, 0, 0, 0, 5, 10, 60])
    micros = rng.choice([-1, 0, 0, 0, 1])
    return datetime(2025, 9, 1, tzinfo=UTC) + timedelta(
        day, minutes=minutes, microseconds=micros
    )


def _with_duplicates(rows: list[tuple]) -> list[tuple]:
    return rows + rows[::7]


def _make_records(rng: random.Random) -> list[tuple]:
    payloads = [
        None,
        *MALFORMED_PAYLOADS,
        *(text.encode() for text in KEYS + NON_KEY_TEXTS),
    ]
    edge_timestamps = [
        None,
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
        datetime(2200, 1, 1, tzinfo=UTC),
    ]
    records = []
    for topic in dict.fromkeys(TOPICS):
        for partition, offset in FIRST_OFFSETS.items():
            append_times = sorted(
                _random_timestamp(rng)
                for _ in range(rng.choice([1, 40, 90]) * TOPICS.count(topic))
            )
            for appended_at in append_times:
                if rng.random() < 0.02:
                    appended_at = min(
                        appended_at, _random_timestamp(rng) + timedelta(days=1)
                    )
                offset += rng.choice([1, 1, 1, 1, 2, 64, 1000])
                payload = rng.choice(
                    [b"hot", rng.choice(payloads), rng.choice(payloads)]
                )
                if rng.random() < 0.03:
                    payload = f"new-{offset}".encode()
                created_at = rng.choice(
                    [
                        *edge_timestamps,
                        _random_timestamp(rng),
                        appended_at - timedelta(minutes=10),
                    ]
                )
                key = rng.choice([None, None, b"", b"\x00\x00\x00\x01"])
                records.append(
                    (topic, partition, offset, key, payload, created_at, appended_at)
                )
    return records


def _make_jobs(rng: random.Random) -> list[tuple]:
    jobs = [
        ("relay", "relay", None, None, True),
        ("../Relay", "relay", "a/b c%2F*", "input", True),
        ("", "key_lookup", "", "_verdicts", True),
        ("_rows", "row_lookup", "input", "_verdicts", False),
        ("idle", "row_lookup", "silent", "", True),
        ("no-output", "key_lookup", "Input", None, True),
        ("misspelt", "relay ", "input", "output", None),
        ("blank", None, None, None, None),
    ]
    return [(*job[:4], _random_timestamp(rng), job[4]) for job in jobs]


def _cell(rng: random.Random, row_keys: list[bytes]) -> tuple:
    return (
        rng.choice(row_keys),
        rng.choice(FAMILIES),
        rng.choice(QUALIFIERS),
        _random_timestamp(rng),
    )


def _make_cell_change(rng: random.Random, row_keys: list[bytes]) -> tuple:
    row_key, family, qualifier, written_at = _cell(rng, row_keys)
    family, qualifier = (rng.choice([name, name, None]) for name in (family, qualifier))
    is_delete = rng.random() < 0.6
    value = None if is_delete else rng.choice([None, *VALUES])
    return (
        row_key,
        family,
        qualifier,
        written_at,
        value,
        is_delete,
        _random_timestamp(rng),
    )


def _make_commit(rng: random.Random, records: list[tuple]) -> tuple:
    consumer, topic = rng.choice(
        [("a", "input"), ("a", "007"), ("A/", "input"), ("b", "silent")]
    )
    offsets = [row[1:3] for row in records if row[0] == topic and row[1] != 1] or [
        (0, 5)
    ]
    partition, offset = rng.choice(offsets)
    return (
        consumer,
        topic,
        partition,
        offset + rng.choice([-(10**6), 0, 0, 1, 1, 10**6]),
        _random_timestamp(rng),
    )


def _make_delivery(
    rng: random.Random, records: list[tuple], jobs: list[tuple]
) -> tuple:
    consumer = rng.choice(["relay", "relay", "relay", "stranger", rng.choice(jobs)[0]])
    topic, partition, offset = rng.choice(records)[:3]
    acked_at = rng.choice(
        [None, _random_timestamp(rng), _random_timestamp(rng), _random_timestamp(rng)]
    )
    return (
        consumer,
        topic,
        partition,
        offset + (rng.random() < 0.05),
        _random_timestamp(rng),
        acked_at,
    )
