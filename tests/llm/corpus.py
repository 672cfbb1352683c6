"""Small synthetic corpora for testing the corpus operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMN_NAMES = """
    address at bucket chunk count counts fingerprint key kept label n_words peers position row score
    secrets shard slot start words _rank _size _slice
""".split()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ren tu sa vel or ni da"
) -> str:
    """Generate ``n_words`` random words of one to four syllables each."""
    rng = random.Random(seed)
    choices = syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(n_words)
    )


# Null, empty, blank and very long texts, special characters, duplicate rows, null and duplicate ids.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "one"),
    (9005, "Ünï cödé \x00 😀 a b \x1c \x85 İ ▁ 漢字\r\nline\nline\n\n"),
    (9006, generate_text(9006, 60_000)),
    (9007, generate_text(9007, 70)),
    (9007, generate_text(9007, 70)),
    (9008, generate_text(9008, 70)),
    (9008, generate_text(9009, 30)),
    (None, generate_text(9010, 70)),
    (None, None),
    (-5, generate_text(9011, 70)),
]


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame, padding short rows with nulls and adding conflicting columns."""
    padded_rows = [(*row, *[None] * (5 - len(row))) for row in rows]
    extra_cols = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return (
        table(spark, padded_rows, DOCUMENTS_SCHEMA)
        .repartition(3)
        .withColumns(extra_cols)
    )
