"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

from fractions import Fraction

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, make_documents_df, words_of
from topicsieve.llm import line_dedup, set_join
from topicsieve.llm.line_dedup import dedup_lines


def brute_force(texts, threshold=0.8):
    seen_sets = []
    min_jaccard = Fraction(str(threshold))
    for text in texts:
        lines, removed_lines = (text or "").split("\n"), []
        for i, words in enumerate(set(words_of(line)) for line in lines):
            if words and any(
                len(words & seen) >= min_jaccard * len(words | seen)
                for seen in seen_sets
            ):
                removed_lines.append(i)
            seen_sets.append(words)
        kept_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_lines
        )
        yield kept_text, len(lines), removed_lines


def run_line_dedup(spark, texts, **options):
    result_df = dedup_lines(
        make_documents_df(spark, list(enumerate(texts, -3))[::-1]), **options
    )
    rows = (
        result_df.orderBy("doc_id")
        .select("kept_text", "n_lines", "removed_lines")
        .collect()
    )
    return [tuple(row) for row in rows]


def borderline_texts(seed):
    """Generate texts with lines of varying length and variants above and below the threshold."""
    generator, lines = TextGenerator(seed), []
    for size in [*range(1, 25), 40, 58, 64, 66, 72, 160, 175, 430, 1100]:
        lines.append(generator.text(size))
        lines += [
            generator.edited(lines[-1], generator.randint(0, 1 + size // 4))
            for _ in range(8)
        ]
    small_vocab_generator = TextGenerator(seed, vocabulary=9)
    lines += [
        small_vocab_generator.text(small_vocab_generator.randint(0, 12))
        for _ in range(200)
    ]
    generator.shuffle(lines)
    return ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]


@pytest.mark.parametrize("threshold", [0.8, 0.55])
def test_removed_lines_match_brute_force(spark, threshold):
    texts = borderline_texts(1) + EDGE_CASE_TEXTS * 2
    assert run_line_dedup(spark, texts, threshold=threshold) == list(
        brute_force(texts, threshold)
    )


def test_finds_all_matches_with_small_slices_and_multiple_search_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(set_join, "SLICE_ENTRIES", 4)
    monkeypatch.setattr(set_join, "BUCKET_ENTRIES", 500)
    monkeypatch.setattr(line_dedup, "FIRST_EFFORT", 1)
    monkeypatch.setattr(line_dedup, "EFFORT_GROWTH", 5)
    monkeypatch.setattr(line_dedup, "SHARED_EFFORT", 0)
    texts = borderline_texts(2)
    assert run_line_dedup(spark, texts) == list(brute_force(texts))


def test_deduplicates_long_lines_and_large_near_duplicate_group(spark):
    long_line = " ".join(f"w{i}" for i in range(100_000))
    prefix = TextGenerator(3).text(30)
    near_duplicates = "\n".join(f"{prefix} own{i}" for i in range(20_000))
    assert run_line_dedup(
        spark, [long_line, f"head\n{long_line[5000:]}", near_duplicates]
    ) == [
        (long_line, 1, []),
        ("head", 2, [1]),
        (f"{prefix} own0", 20_000, list(range(1, 20_000))),
    ]


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "B, A!"),
        (3, "c\nd"),
        (3, "c\ne"),
    ]
    result = (
        dedup_lines(make_documents_df(spark, rows))
        .orderBy("doc_id", "removed_lines")
        .collect()
    )
    assert [row.kept_text for row in result[:4]] == ["a b", "a b", "a b", ""]
    assert [row.removed_lines for row in result[4:]] == [[], [0]]
    assert {(row.variant, row.place, row["a.b"]) for row in result} == {
        ("variant", "place", "a.b")
    }


def test_empty_input_returns_no_rows(spark):
    assert run_line_dedup(spark, []) == []
