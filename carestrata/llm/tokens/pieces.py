"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carestrata.llm.common.batches import (
    map_partitions,
    schema_to_ddl,
    slice_text_batches,
)
from carestrata.llm.common.documents import encode_utf8
from carestrata.llm.common.ragged import (
    lengths_to_offsets,
    from_binary,
    ranges,
    to_binary,
)
from carestrata.llm.tokens.vocabulary import Vocabulary, WordTokenizer


def tokenize_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, *, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each `text` in full, append `end_id`, and split the result only if it exceeds `capacity`.

    Returns one row per piece: `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` (little-endian uint32). A null or empty text yields one piece containing only `end_id`. Duplicate rows and
    null ids each yield their own pieces, other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    encoder = documents.sparkSession.sparkContext.broadcast(_TokenEncoder(vocabulary))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            ids, offsets = encoder.value.encode(batch["text"])
            n_tokens = np.diff(offsets) + 1
            n_pieces = (n_tokens + capacity - 1) // capacity
            doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
            piece_idx = ranges(np.zeros_like(n_pieces), n_pieces)
            lengths = np.minimum(n_tokens[doc_idx] - piece_idx * capacity, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": to_binary(
                        np.insert(ids, offsets[1:], end_id), lengths_to_offsets(lengths)
                    ),
                }
            )

    texts = documents.select("doc_id", encode_utf8("text").alias("text"))
    return map_partitions(
        texts,
        tokenize_partition,
        f"{schema_to_ddl(texts.drop('text'))}, piece int, start long, length long, ids binary",
    )


class _TokenEncoder(WordTokenizer):
    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        encoded_words, word_indices, text_offsets = self.results(texts)
        ids, word_offsets = from_binary(
            pa.array(encoded_words, pa.large_binary()).take(word_indices), "<u4"
        )
        return ids, word_offsets[text_offsets]

    def of_pre_tokens(self, pre_tokens: list[str]) -> bytes:
        return self.of_ids(
            [token.id for pre_token in pre_tokens for token in self.merge(pre_token)]
        )

    def of_ids(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)
