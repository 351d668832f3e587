"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tremorlake.session import create_small_dataframe

SYLLABLES = (
    "an",
    "be",
    "dor",
    "é",
    "fi",
    "gu",
    "ka",
    "lem",
    "mo",
    "nu",
    "ri",
    "sta",
    "to",
    "ve",
)
FUNCTION_WORDS = ("the", "of", "and", "to", "in", "is")

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " Two\x0bWORDS\n",
    "no\u00a0break\u2003here \x00 \U0001f30b É e\u0301 \x1c\x85",
)


def prose(seed: int, count: int) -> str:
    """Generate ``count`` random words grouped into sentences."""
    rng, words = random.Random(seed), []
    for index in range(count):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(FUNCTION_WORDS) if rng.random() < 0.3 else word
        word = word.capitalize() if index == 0 or words[-1].endswith(".") else word
        words.append(word + "." * (rng.random() < 0.1))
    return " ".join(words)


def junk(seed: int, count: int) -> str:
    """Generate low-quality text by corrupting prose in one of four ways."""
    words = prose(seed, count).split()
    variants = (
        [f"{word}$$$" for word in words],
        [f"{word.upper()}!!" for word in words],
        [f"{word} |" for word in words],
        [f"{word} {word} {word}" for word in words],
    )
    return " ".join(variants[seed % len(variants)])


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return create_small_dataframe(spark, list(rows), "doc_id long, text string")


def make_labelled_corpus(
    spark: SparkSession, count: int
) -> tuple[DataFrame, DataFrame]:
    """Create document and label DataFrames in which every fifth document is low quality."""
    rows = [(n, (prose if n % 5 else junk)(n, 60 + n % 200)) for n in range(count)]
    labels = [(n, int(n % 5 > 0)) for n in range(count)]
    return documents(spark, rows), create_small_dataframe(
        spark, labels, "doc_id long, quality int"
    )


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns that clash with internal names, a column with a dotted name, and a map column."""
    extra_columns = [lit("mine").alias(name) for name in ("row", "a.b", *column_names)]
    return df.select("*", *extra_columns, create_map(lit(1), lit(2)).alias("pairs"))
