"""Synthetic test texts generated from random syllables."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.session import create_small_df

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouäé"]
STOP_WORDS = ("the", "of", "and", "to", "in")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "a",
    "\N{FOG} \x00 Zoe\N{COMBINING DIAERESIS}",
    "x" * 50_000,
]


def words(rng: random.Random, count: int) -> list[str]:
    return [
        (
            rng.choice(STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def generate_prose(rng: random.Random, word_count: int) -> str:
    suffixes = ("",) * 12 + (",", ".", ".\n")
    return " ".join(
        word + rng.choice(suffixes) for word in words(rng, word_count)
    ).capitalize()


def replace_random_words(
    rng: random.Random, original: list[str], num_replacements: int
) -> list[str]:
    """Return a copy of ``original`` with ``num_replacements`` random words replaced by new ones."""
    edited = list(original)
    for index in rng.sample(range(len(edited)), num_replacements):
        edited[index] = f"edit{rng.getrandbits(32)}"
    return edited


def create_documents_df(
    spark: SparkSession, texts: list[str | None], *extra_columns: str
) -> DataFrame:
    """Create a documents DataFrame with IDs from 0 and extra columns to test name collisions."""
    df = create_small_df(spark, list(enumerate(texts)), "doc_id BIGINT, text STRING")
    return with_extra_columns(df, *extra_columns)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in names})
