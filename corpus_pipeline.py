"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data folder. The four filter stages preserve all
input columns, regardless of name, and evaluate texts of any length without truncation. A null ID is treated as
one more ID value, and every stage accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestrata.llm.decontamination import drop_contaminated
from carestrata.llm.exact_dedup import drop_exact_duplicates
from carestrata.llm.jaccard.join import drop_near_duplicates
from carestrata.llm.jobs import build_packing_plan
from carestrata.llm.language.fusion import drop_unidentified
from carestrata.llm.language.text_model import train_text_model
from carestrata.sources.extracts import read_extract
from carestrata.sources.scratch import stored


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose language is among the data folder's labels, or all documents if there are no labels.

    Texts without letters, including null and empty ones, are dropped. A null `source` provides no language signal.
    Duplicate rows are kept or dropped together, and ties are broken by the first language code.
    """
    model = train_text_model(read_extract(spark, sf_dir, "documents"))
    return drop_unidentified(docs, model) if model.languages else docs


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest ID.

    Identical rows are reduced to one. Null, empty and blank texts count as duplicates of each other.
    """
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster, linked by 80% Jaccard similarity on 5-word shingles.

    Identical rows are reduced to one. Null, empty and blank texts never match and are kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain 10 consecutive words of a benchmark item, or the whole of a shorter item.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_extract(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including duplicates, into sequences of up to 2048 tokens.

    A null or empty text yields only the end token. Chunks of equal length are ordered by hash.
    """
    return build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("ngram_jaccard_join", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the data folder's documents, writing each stage's output as Parquet in the shared folder."""
    docs = read_extract(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
