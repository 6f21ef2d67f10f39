"""Token counting for SentencePiece models, with a fast path for single-token words.

SentencePiece has no pre-tokenizer. However, if no piece contains a whitespace marker after another character, tokens
cannot cross word boundaries, so the words of the normalized text can be used as pre-tokens.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from carestrata.llm.tokens.vocabulary import get_tokenizer_path

_WORD = re.compile("▁+[^▁]*|[^▁]+")
# Serialized `normalizer_spec { add_dummy_prefix: false remove_extra_whitespaces: false }`.
# Appending it overrides the model's settings, because protobuf keeps the last value of a field.
_KEEP_SPACES = b"\x1a\x04\x18\x00\x20\x00"


@dataclass(frozen=True)
class PieceModel:
    """A serialized SentencePiece model, its single-token pieces, and whether it preserves word boundaries."""

    definition: bytes
    whole: frozenset[str]
    keeps_words_apart: bool

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> PieceModel:
        """Load a `.model` file, resolved as in `Vocabulary.load`, and find the pieces that encode to one token."""
        definition = get_tokenizer_path(name, directory).read_bytes()
        processor = _merger(definition)
        pieces = processor.id_to_piece(list(range(processor.piece_size())))
        single_token_pieces = frozenset(
            piece for piece in pieces if len(processor.encode(piece)) == 1
        )
        return cls(definition, single_token_pieces, all(map(_WORD.fullmatch, pieces)))


class PieceCounter:
    """Token counter that encodes each distinct pre-token once per batch, skipping known single-token pieces."""

    def __init__(self, model: PieceModel):
        self._model = model

    def count(self, texts: pa.Array) -> np.ndarray:
        word_counts = [
            Counter(self._pre_tokens(text.decode(errors="replace")))
            for text in texts.to_pylist()
        ]
        to_encode = list(set().union(*word_counts) - self._model.whole)
        tokens_per_word = dict(
            zip(
                to_encode,
                map(len, self._merger.encode(to_encode, num_threads=1)),
                strict=True,
            )
        )
        totals = (
            sum(freq * tokens_per_word.get(word, 1) for word, freq in counts.items())
            for counts in word_counts
        )
        return np.fromiter(totals, np.int64, len(word_counts))

    @cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model.definition)

    @cached_property
    def _merger(self) -> SentencePieceProcessor:
        return _merger(self._model.definition)

    def _pre_tokens(self, text: str) -> list[str]:
        normalized = self._normalizer.normalize(text)
        return (
            _WORD.findall(normalized) if self._model.keeps_words_apart else [normalized]
        )


def _merger(definition: bytes) -> SentencePieceProcessor:
    """Create a processor for already normalized text, which neither adds nor removes spaces."""
    return SentencePieceProcessor(model_proto=definition + _KEEP_SPACES)
