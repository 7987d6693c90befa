"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\n",
    "x",
    "?!… —",
    "12345 678",
    "a" * 300,
    "nul\0inside \0\0\0",
    "Ünïcode ΟΔΟΣ İstanbul e\u0301 漢字かな 한국어 😀👍🏽 \u00a0\u2003\u0085 ٣½",
]

# Output and intermediate column names used by the operators, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "variant _variant _doc_id node _node component place spans kept_text kept_bytes removed_lines "
    "n_lines numbers class_id keys key score predicted lang_pred toxic draw _draw _count group "
    "row shard size number rank ids start length offset host path rule verdict count a.b"
).split()


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) rows and add `CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", list(rows)).coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def words_of(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


class TextGenerator(random.Random):
    """Seeded generator of random words, texts and edits."""

    def __init__(
        self, seed: int, vocabulary: int = 2000, alphabet: str = "abcdefghijklmnopé"
    ):
        super().__init__(seed)
        words = (
            "".join(self.choices(alphabet, k=self.randint(2, 9)))
            for _ in range(vocabulary)
        )
        self.vocabulary = sorted(set(words))

    def words(self, count: int) -> list[str]:
        return self.choices(self.vocabulary, k=count)

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, text: str, num_edits: int) -> str:
        """Apply `num_edits` random word insertions, deletions or substitutions to `text`."""
        words = text.split(" ")
        for _ in range(num_edits):
            pos, (num_deleted, num_inserted) = self.randrange(
                len(words) + 1
            ), self.choice([(0, 1), (1, 0), (1, 1)])
            words[pos : pos + num_deleted] = self.words(num_inserted)
        return " ".join(words)


def edit_distance(left: Sequence, right: Sequence) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]
