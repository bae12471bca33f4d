"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row row_key serial size length kept keep_id full_hash fingerprint shard payload count bucket "
    "copies each word score rank draw weight digest dimension number thread lines"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 300) -> str:
    """Generate text with Zipf-distributed word frequencies."""
    ranks = range(1, vocabulary + 1)
    sampled_ranks = random.Random(seed).choices(
        ranks, [1 / rank for rank in ranks], k=num_words
    )
    return " ".join(f"w{rank}" for rank in sampled_ranks)


def edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return (id, text) pairs with nulls, blanks, long texts, and duplicate texts, rows and ids."""
    text_a = generate_text(1, 120)
    text_b = generate_text(2, 90)
    return [
        (1, text_a),
        (1, text_a),
        (2, text_a.replace(" ", " \t\r\n", 7)),
        (3, text_a + " coda"),
        (4, text_a.upper()),
        (None, text_a),
        (None, text_b),
        (None, text_b),
        (None, None),
        (5, None),
        (6, ""),
        (7, " \n\x0b\x0c"),
        (8, "one"),
        (9, "two words"),
        (9, "Ünï code É \x00 \U0001f600 \x1f words"),
        (-(2**63), generate_text(3, 30)),
        (2**63 - 1, generate_text(3, 30)),
        (10, generate_text(4, 40_000)),
        (11, "x" * 3000 + " y " + "x" * 3000),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text[, lang[, source]]) tuples, adding conflicting columns."""
    padded_rows = [(*row, None, None, None)[:5] for row in rows]
    return with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, padded_rows).repartition(3)
    )


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def nulls_last(number: int | None) -> tuple[bool, int]:
    return number is None, number or 0
