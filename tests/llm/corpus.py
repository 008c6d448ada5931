"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": ["ka", "ki", "ku", "mo", "na", "shi", "to", "ra"],
    "bb": ["sch", "ung", "ein", "ber", "lü", "keit", "zw", "ach"],
    "cc": ["ого", "при", "на", "ство", "ли", "же", "ра", "ет"],
}

# Column names that the operators use internally, added to test inputs to detect name collisions.
CLASHING_COLUMNS = [
    "id",
    "digest",
    "_id",
    "_digest",
    "_result",
    "_number",
    "_spans",
    "lines",
    "words",
]
CLASHING_COLUMNS += ["seed", "slot", "path_", "others", "row", "training", "a.b"]


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate random words in a synthetic language."""
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty and very long texts, extreme and duplicate ids, and a duplicate row."""
    duplicate_text = generate_text(900, 60) + "\n" + generate_text(901, 60)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, generate_text(902, 30_000)),
        (9005, duplicate_text),
        (9005, duplicate_text),
        (9005, generate_text(903, 70) + "\n" + generate_text(901, 60)),
        (None, duplicate_text),
        (None, generate_text(904, 80)),
        (None, None),
        (-(2**63), "İ\u00a0ÀB \x00 😀\u2003x\x85y"),
        (2**62, duplicate_text.upper()),
    ]


def documents(spark: SparkSession, rows: list[tuple], schema: str = "") -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and any extra columns in ``schema``.

    Each of ``CLASHING_COLUMNS`` is added with the sentinel value 7.
    """
    docs = spark.createDataFrame(
        rows, ", ".join(filter(None, ["doc_id long, text string", schema]))
    )
    return docs.coalesce(2).withColumns(dict.fromkeys(CLASHING_COLUMNS, lit(7)))


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count rows by ``columns``, after asserting that ``CLASHING_COLUMNS`` are preserved."""
    rows = df.collect()
    assert all(row[name] == 7 for row in rows for name in CLASHING_COLUMNS)
    assert len(set(df.columns)) == len(df.columns)
    return Counter(tuple(row[name] for name in columns) for row in rows)


def rank(doc_id: int | None) -> float:
    """Return a sort key that orders ids ascending, nulls last."""
    return float("inf") if doc_id is None else doc_id


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()
