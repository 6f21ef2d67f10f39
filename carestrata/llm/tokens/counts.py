"""Exact token counting that skips BPE merges for known single-token strings.

A vocabulary entry doesn't always encode to one token, because the merge order may split it differently. Each entry
is therefore encoded once up front. Pre-tokens that match a single-token entry count as 1; only the rest are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.llm.common.batches import map_texts
from carestrata.llm.common.documents import encode_utf8
from carestrata.llm.common.ragged import lengths_to_offsets
from carestrata.llm.tokens.sentence_pieces import PieceCounter, PieceModel
from carestrata.llm.tokens.vocabulary import Vocabulary, WordTokenizer


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary | PieceModel
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for the full `text` of each input row.

    No special tokens are added, and any already in the text are counted as the tokenizer library encodes them.
    Null and empty texts count as 0, and nothing is truncated. Duplicate rows and null ids are preserved, other
    columns are ignored, and empty input produces empty output.
    """
    counter = documents.sparkSession.sparkContext.broadcast(
        _create_token_counter(vocabulary)
    )
    texts = documents.select(
        "doc_id",
        F.octet_length(encode_utf8("text")).cast("long").alias("n_bytes"),
        encode_utf8("text").alias("text"),
    )
    return map_texts(
        texts, lambda batch: {"n_tokens": counter.value.count(batch)}, "n_tokens long"
    )


def find_single_token_strings(vocabulary: Vocabulary) -> frozenset[str]:
    """Return the vocabulary entries that encode to exactly one token as a standalone pre-token."""
    tokenizer = vocabulary.tokenizer()
    tokenize = tokenizer.model.tokenize
    return frozenset(
        entry
        for entry in tokenizer.get_vocab(with_added_tokens=False)
        if len(tokenize(entry)) == 1
    )


def _create_token_counter(
    vocabulary: Vocabulary | PieceModel,
) -> _TokenCounter | PieceCounter:
    if isinstance(vocabulary, PieceModel):
        return PieceCounter(vocabulary)
    return _TokenCounter(vocabulary, find_single_token_strings(vocabulary))


class _TokenCounter(WordTokenizer):
    def __init__(self, vocabulary: Vocabulary, whole: frozenset[str]):
        super().__init__(vocabulary)
        self._whole = whole

    def count(self, texts: pa.Array) -> np.ndarray:
        counts, word_indices, text_offsets = self.results(texts)
        return np.diff(
            lengths_to_offsets(np.array(counts, np.int64)[word_indices])[text_offsets]
        )

    def of_pre_tokens(self, pre_tokens: list[str]) -> int:
        return sum(
            1 if pre_token in self._whole else len(self.merge(pre_token))
            for pre_token in pre_tokens
        )

    def of_ids(self, ids: list[int]) -> int:
        return len(ids)
