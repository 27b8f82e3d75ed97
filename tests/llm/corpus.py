"""Synthetic documents for tests."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetrust.session import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def words(count: int, seed: object) -> list[str]:
    """Generate random words, nearly all of them distinct."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(count)
    ]


def make_text(count: int, seed: object) -> str:
    return " ".join(words(count, seed))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_literal_df(
        spark,
        ((doc_id, text, None, None) for doc_id, text in enumerate(texts)),
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns set to "mine" whose names need quoting or collide with operators' own columns."""
    default_names = ("with.dot", "Fields", "row", "salt", "listed_id", "count")
    return df.withColumns(dict.fromkeys((*default_names, *names), F.lit("mine")))


def read_sample_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()
