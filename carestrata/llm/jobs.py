"""Jobs that run the text operators with production settings over a directory of Parquet tables.

The directory contains `documents` (doc_id, text, lang, source), `pages` (page_id, url, html), `benchmark`
(item_id, text) and `labels` (doc_id, quality).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.llm.decontamination import find_contamination
from carestrata.llm.exact_dedup import find_exact_duplicates
from carestrata.llm.extraction.layouts import generate_labelled_pages
from carestrata.llm.extraction.main_text import extract_main_text, train_extractor
from carestrata.llm.jaccard.join import find_near_duplicates
from carestrata.llm.language.evidence import (
    extract_document_evidence,
    extract_page_evidence,
)
from carestrata.llm.language.fusion import identify_languages
from carestrata.llm.language.text_model import train_text_model
from carestrata.llm.pii.surrogates import replace_personal_data
from carestrata.llm.quality import score_quality, train_quality_network
from carestrata.llm.tokens.counts import count_tokens
from carestrata.llm.tokens.packing import pack_pieces
from carestrata.llm.tokens.pieces import tokenize_into_pieces
from carestrata.llm.tokens.sentence_pieces import PieceModel
from carestrata.llm.tokens.vocabulary import Vocabulary
from carestrata.sources.extracts import read_extract

SURROGATE_KEY_SETTING = "spark.carestrata.surrogates.secret"


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group, ignoring whitespace differences."""
    groups = find_exact_duplicates(read_extract(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its connected component, at 80% similarity over 5-word shingles."""
    return find_near_duplicates(
        read_extract(spark, data_dir, "documents")
    ).members.drop("text_hash")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document piece a position in a 2048-token training sequence."""
    return build_packing_plan(read_extract(spark, data_dir, "documents"))


def build_packing_plan(
    documents: DataFrame, tokenizer: str = "word_bpe_49k.json", capacity: int = 2048
) -> DataFrame:
    """Tokenize and pack the documents, replacing each piece's token ids with their checksum."""
    pieces = tokenize_into_pieces(
        documents, Vocabulary.load(tokenizer), capacity=capacity, end_id=0
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=capacity
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    texts = extract_main_text(
        read_extract(spark, data_dir, "pages"),
        train_extractor(generate_labelled_pages(spark)),
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a network trained without the labels of the `held_out` third."""
    documents = read_extract(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = (
        read_extract(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    scores = score_quality(documents, train_quality_network(documents, labels))
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching benchmark items."""
    contamination = find_contamination(
        read_extract(spark, data_dir, "documents"),
        read_extract(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "size(spans) > 0 AS contaminated",
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII and secrets in each document with surrogates.

    The key comes from the session's `spark.carestrata.surrogates.secret`. If unset, it defaults to a digest of all
    original texts, which is deterministic and can only be computed by someone who already has the originals.
    """
    documents = read_extract(spark, data_dir, "documents")
    key = spark.conf.get(SURROGATE_KEY_SETTING, None) or _compute_corpus_digest(
        documents
    )
    return replace_personal_data(documents, key.encode()).withColumn(
        "n_entities", F.size("entities").cast("long")
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document (keyed by `doc_id`) and each page (keyed by `page_id`)."""
    documents, pages = (
        read_extract(spark, data_dir, table) for table in ("documents", "pages")
    )
    evidence = documents.select("doc_id", *extract_document_evidence()).unionByName(
        pages.select("page_id", *extract_page_evidence()), allowMissingColumns=True
    )
    return identify_languages(evidence, train_text_model(documents))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "byte_bpe_50k.json",
    limit: int = 1024,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents with more than `limit` tokens."""
    vocabulary = (PieceModel if tokenizer.endswith(".model") else Vocabulary).load(
        tokenizer
    )
    counts = count_tokens(read_extract(spark, data_dir, "documents"), vocabulary)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def _compute_corpus_digest(documents: DataFrame) -> str:
    parts = (
        F.conv(F.substring("digest", start, 16), 16, 10).cast("decimal(28, 0)")
        for start in range(1, 64, 16)
    )
    sums = (
        documents.select(F.sha2("text", 256).alias("digest"))
        .agg(*map(F.sum, parts))
        .first()
    )
    return " ".join(map(str, sums))
