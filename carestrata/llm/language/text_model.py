"""Naive Bayes language classifier over hashed byte trigrams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.llm.common.batches import map_partitions, slice_text_batches
from carestrata.llm.common.documents import encode_utf8
from carestrata.llm.common.ragged import to_lists
from carestrata.llm.common.words import SPACE, normalize_texts
from carestrata.sources.inline import array_literal

UNDETERMINED = "und"
MAX_LANGUAGES = 255

_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS
_NOT_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
# Fraction of each language's trigrams assumed to be foreign (names, quotations, noise).
_FOREIGN_SHARE = 0.05


@dataclass(frozen=True)
class TextModel:
    """Trigram model whose `weights` are log-likelihood ratios against a uniform baseline, per language and bucket."""

    languages: tuple[str, ...]
    weights: np.ndarray

    @property
    def classes(self) -> tuple[str, ...]:
        """The language codes, followed by `und` for texts that match none of them."""
        return *self.languages, UNDETERMINED

    def likelihoods(self, texts: pa.Array) -> dict:
        """Return each text's `has_letters` flag and per-class `likelihood`, normalized to sum to 1."""
        buckets, offsets = _hash_trigrams(texts)
        has_letters = np.diff(offsets) > 0
        logits = np.zeros((len(texts), len(self.classes)))
        for language_index, weights in enumerate(self.weights):
            logits[has_letters, language_index] = np.add.reduceat(
                weights[buckets], offsets[:-1][has_letters], dtype=np.float64
            )
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        probs = (odds / odds.sum(axis=1, keepdims=True)).ravel()
        return {
            "has_letters": has_letters,
            "likelihood": to_lists(probs, np.arange(len(texts) + 1) * odds.shape[1]),
        }


def train_text_model(documents: DataFrame) -> TextModel:
    """Train a model from the trigram counts of each full `text`, grouped by `lang`. Unlabelled rows are ignored.

    The model has a fixed size per language. Raises ValueError if there are more than MAX_LANGUAGES languages.
    """
    labelled = documents.select(
        language_code(F.col("lang")).alias("code"), encode_utf8("text").alias("text")
    )
    labelled = labelled.filter(F.col("code").isNotNull())
    languages = sorted(
        row.code
        for row in labelled.select("code").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the column lang names more than {MAX_LANGUAGES} languages")
    num_cells = len(languages) * _NUM_BUCKETS

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_cells, np.int64)
        for batch in slice_text_batches(batches):
            buckets, offsets = _hash_trigrams(batch["text"])
            np.add.at(
                totals,
                np.repeat(batch["language"].to_numpy() * _NUM_BUCKETS, np.diff(offsets))
                + buckets,
                1,
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    indexed = labelled.select(
        (
            F.array_position(array_literal(languages, "array<string>"), F.col("code"))
            - 1
        ).alias("language"),
        "text",
    )
    cell_totals = (
        map_partitions(indexed, count_trigrams, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros((len(languages), _NUM_BUCKETS), np.float32)
    counts.flat[cell_totals[0].to_numpy()] = cell_totals[1].to_numpy()
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    # Each byte appears in three overlapping trigrams, so divide by 3 to avoid overcounting.
    return TextModel(
        tuple(languages),
        np.log((1 - _FOREIGN_SHARE) * probs * _NUM_BUCKETS + _FOREIGN_SHARE) / 3,
    )


def language_code(tag: Column) -> Column:
    """Extract the lowercase language code from a tag such as `en-GB`, or null if it is missing or undetermined."""
    code = F.regexp_extract(
        F.lower(tag.cast("string")), r"^\s*([a-z]{2,8})(?![a-z])", 1
    )
    return F.when(~code.isin("", UNDETERMINED), code)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, along with per-text offsets."""
    content, offsets = normalize_texts(texts, _NOT_LETTERS)
    trigram_starts = np.flatnonzero(content[1:] != SPACE)
    uint32_windows = np.ndarray(len(content) - 3, "<u4", content, strides=(1,))
    hashes = (uint32_windows[trigram_starts] & np.uint32(0xFFFFFF)) * np.uint32(
        0x9E3779B1
    )
    return (hashes >> np.uint32(32 - _BUCKET_BITS)).astype(np.intp), np.searchsorted(
        trigram_starts, offsets
    )
