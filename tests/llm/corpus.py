"""Synthetic documents for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "en": "the and ing th wh ly ed er ou sh of to",
    "de": "der und sch ein keit ung ch pf tz ü ä ge",
    "fr": "le eau aux que é è ment oi ç les elle ier",
}

# Column names that the operators also use for their intermediate or output columns.
CONFLICTING_COLUMN_NAMES = "digest content length salt key kept row size group node words spans score ids offset language text_hash"

# Nulls, empty and whitespace-only texts, a duplicate row, and an ID with two different texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "the same row twice over and over"),
    (4, "the same row twice over and over"),
    (5, "one id"),
    (5, "with another text"),
    (None, "no id at all"),
]


def generate_text(seed: int, n_words: int, language: str = "en") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns whose names collide with those the operators use."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 3), schema)
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES.split()
            if name not in df.columns
        }
    )


def run_reference_sql(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query against the documents and benchmark tables in `data_dir` and return its rows."""
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark"):
        connection.sql(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
        )
    return connection.sql(query).to_arrow_table().to_pylist()


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
