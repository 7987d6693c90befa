"""Tests for duplicate span removal, checked against a brute-force sliding-window reference."""

import re

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, make_documents_df
from topicsieve.llm import suffix_dedup
from topicsieve.llm.suffix_dedup import refine_suffix_groups, remove_duplicate_spans


def brute_force(texts, threshold=50):
    seen_windows = set()
    for data in ((text or "").encode() for text in texts):
        windows = [
            data[pos : pos + threshold] for pos in range(len(data) - threshold + 1)
        ]
        removal_mask = bytearray(len(data))
        for pos, window in enumerate(windows):
            if window in seen_windows:
                removal_mask[pos : pos + threshold] = b"\1" * threshold
        seen_windows.update(windows)
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        yield [match.span() for match in re.finditer(b"\1+", removal_mask)], kept_bytes


def run_suffix_dedup(spark, texts, **options):
    result = remove_duplicate_spans(
        make_documents_df(spark, list(enumerate(texts, -3))[::-1]), **options
    )
    rows = result.orderBy("doc_id").collect()
    return [([tuple(span) for span in row.spans], row.kept_bytes) for row in rows]


def make_overlapping_texts(seed):
    """Generate texts that share substrings of varying length, plus periodic and edge-case texts."""
    generator = TextGenerator(seed)
    texts = [
        generator.text(60),
        "ab" * 100,
        "ba" * 26,
        "\0" * 70,
        "x" + "\0" * 50,
        "abcdefg" * 40,
    ]
    for _ in range(150):
        parts = []
        for source in generator.choices(texts, k=generator.randint(1, 4)):
            start = generator.randrange(len(source))
            parts += [
                source[start : start + generator.randint(30, 120)],
                generator.text(start % 3),
            ]
        texts.append("".join(parts))
    return texts + EDGE_CASE_TEXTS * 2


def test_radix_refinement_groups_equal_windows_across_documents():
    data = np.frombuffer(b"abcdefXabcdefYabcdeZqqqqqqq", np.uint8)
    starts = np.array([0, 7, 14, 20, 21])
    doc_ids = np.array([1, 2, 3, 4, 4])
    members, groups = refine_suffix_groups(data, starts, 6, np.zeros(5, int), doc_ids)
    assert sorted(members) == [0, 1] and len(set(groups)) == 1
    assert sorted(
        refine_suffix_groups(data, starts, 5, np.zeros(5, int), doc_ids)[0]
    ) == [0, 1, 2]


@pytest.mark.parametrize(("threshold", "waves"), [(50, 2), (7, 1), (1, 1)])
def test_removed_spans_match_brute_force(spark, threshold, waves):
    texts = make_overlapping_texts(threshold)
    actual = run_suffix_dedup(spark, texts, threshold=threshold, waves=waves)
    assert actual == list(brute_force(texts, threshold))


def test_many_buckets_and_hot_anchors_do_not_affect_result(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BUCKET_BYTES", 1000)
    monkeypatch.setattr(suffix_dedup, "SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(suffix_dedup, "HOT_SEGMENTS", 4)
    texts = make_overlapping_texts(2)
    assert run_suffix_dedup(spark, texts, waves=3) == list(brute_force(texts))


def test_very_long_texts(spark):
    text = " ".join(f"w{i}" for i in range(150_000))
    actual = run_suffix_dedup(
        spark, [text, f"<{text[9:]}>", "z" * 500_000, "z" * 600_000]
    )
    assert actual == [
        ([], text.encode()),
        ([(1, len(text) - 8)], b"<>"),
        ([], b"z" * 500_000),
        ([(0, 600_000)], b""),
    ]


def test_handles_null_ids_duplicate_ids_and_split_multibyte_characters(spark):
    first = TextGenerator(4).text(20)
    second = TextGenerator(5).text(20)
    rows = [(None, first), (1, f"{first}é"), (1, f"{first}é"), (2, f"{first}è!")]
    rows += [(3, f"{second}?"), (3, f"{second}!")]
    result = (
        remove_duplicate_spans(make_documents_df(spark, rows))
        .orderBy("doc_id", "spans")
        .collect()
    )
    assert [row.kept_text for row in result[:4]] == [
        first,
        f"{first}é",
        f"{first}é",
        "!",
    ]
    assert result[3].kept_bytes == "è!".encode()[1:]
    assert [len(row.kept_text) for row in result[4:]] == [len(second) + 1, 1]
    assert {(row.variant, row["_doc_id"]) for row in result} == {("variant", "_doc_id")}


def test_empty_input_returns_no_rows(spark):
    assert run_suffix_dedup(spark, []) == []
