"""Synthetic text and helpers for testing the corpus operators."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.runtime import create_small_df

SYLLABLES = "ka lo mi ne tu ra si po en ar é ün ñi zo".split()
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Synthetic edge cases covering nulls, whitespace, Unicode and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "ÉCOLE École école",
    "no break here 　 nor\x85there \x00 \x1c",
    "it's  they'RE we'll   \n\n done?!... 1234567 x9",
    "😀😀 漢字かな ẹ́ ΣΑΣ İ",
    "a <|endoftext|> b   <|endoftext|><|startoftext|>c <|endoftext",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id row key found draw size score fingerprint component block host copies _salt".split()


def prose(seed: int, n_words: int) -> str:
    """Generate random pseudo-word text with very few repeated n-grams."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(
    spark: SparkSession, rows: list[tuple], schema: str, parts: int = 3
) -> DataFrame:
    """Create a DataFrame with ``parts`` partitions and extra columns to expose name collisions."""
    names = create_small_df(spark, [], schema).columns
    df = create_small_df(spark, [dict(zip(names, row)) for row in rows], schema)
    extra_cols = [
        f"'extra' AS {name}" for name in CONFLICTING_COLUMNS if name not in names
    ]
    return df.selectExpr("*", *extra_cols).repartition(parts)


def create_documents_df(
    spark: SparkSession, rows: list[tuple], parts: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    return table(spark, rows, "doc_id long, text string", parts)


def canonicalize_rows(rows) -> list[str]:
    """Normalise rows for order-independent comparison, preserving duplicates."""
    return sorted(repr(tuple(row)) for row in rows)
