"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Intermediate and output column names used by the operators, which may also appear in an input.
COLLIDING_COLUMN_NAMES = """score predicted label fingerprint component_id text_hash row doc found lines removed
    n_tokens block bytes cuts seed item_id a.b""".split()

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeioué"]


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def random_sentence(rng: random.Random, num_words: int = 9) -> str:
    return " ".join(words(rng, num_words)).capitalize() + "."


def random_text(rng: random.Random, num_lines: int = 4) -> str:
    return "\n".join(
        f"{random_sentence(rng)} {random_sentence(rng)}" for _ in range(num_lines)
    )


def table(spark: SparkSession, rows, **column_types: pa.DataType) -> DataFrame:
    """Create a DataFrame with three partitions from row tuples."""
    columns = list(zip(*rows)) or [[] for _ in column_types]
    return spark.createDataFrame(
        pa.table(columns, pa.schema(column_types))
    ).repartition(3)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows with extra columns to test name collisions."""
    docs_df = table(spark, rows, doc_id=pa.int64(), text=pa.string())
    return docs_df.selectExpr(
        "*", *(f"'own' AS `{name}`" for name in COLLIDING_COLUMN_NAMES)
    )


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return null, empty, blank and very long texts, null and shared IDs, and a duplicate row."""
    rng = random.Random(first_id)
    duplicate_row = (first_id + 4, random_text(rng))
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \n\t\n "),
        (first_id + 3, random_text(rng, 7000)),
        duplicate_row,
        duplicate_row,
        (first_id + 4, random_text(rng)),
        (None, random_text(rng)),
        (None, None),
        (first_id + 5, "漢字の文。\U0001f600 \x00 İß\r\n"),
    ]


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
