"""Load tokenizers and split texts at boundaries that do not affect tokenization.

Tokenization is expensive and words repeat, so texts are split into words and each distinct word is tokenized once.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Token, Tokenizer

from carestrata.llm.common.ragged import from_binary, to_binary

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
REMEMBERED_BYTES = 48 << 20

_ENTRY_OVERHEAD_BYTES = 150
_PUNCTUATION = '.,;:!?)"#$%&*'
_IS_PUNCTUATION = bytes(chr(code) in _PUNCTUATION for code in range(256))

# Pre-tokenizer pattern used by vocabularies with an end-of-word suffix.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizers whose output for a word does not depend on the surrounding text.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
# Latin, Greek and Cyrillic letters. All except the dotted I remain letters after normalization.
_PLAIN_LETTERS = "".join(
    letter
    for letter in map(chr, range(0x500))
    if unicodedata.category(letter) in ("Lu", "Ll")
)
_PLAIN_WORD = re.compile(f" ?[{_PLAIN_LETTERS.replace('İ', '')}]+")


def get_tokenizer_path(name: str, directory: str | None) -> Path:
    return Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR]) / name


@dataclass(frozen=True)
class Vocabulary:
    """The JSON definition of a `tokenizers` tokenizer, sent to executors so they don't need the file."""

    definition: str
    keeps_words_apart: bool

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> Vocabulary:
        """Load a tokenizer file from `directory`, which defaults to the TOKENIZER_DIR environment variable."""
        return cls.of(get_tokenizer_path(name, directory).read_text(encoding="utf-8"))

    @classmethod
    def of(cls, definition: str) -> Vocabulary:
        config = json.loads(definition)
        if config["model"].get("dropout"):
            raise ValueError("a tokenizer with dropout gives no repeatable tokens")
        return cls(definition, _preserves_word_boundaries(config))

    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def cut(self, texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Return the distinct words, the dictionary index of each occurrence, and the offsets delimiting each text.

        Words end at whitespace or at punctuation that follows a letter. If the tokenizer isn't known to start a new
        token at those boundaries, each text is treated as a single word.
        """
        content, text_offsets = from_binary(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[text_offsets] = True
        if self.keeps_words_apart:
            is_boundary[_find_word_starts(content)] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary(content, word_offsets).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        return (
            distinct_words,
            words.indices.to_numpy(),
            np.searchsorted(word_offsets, text_offsets),
        )


class WordTokenizer(ABC):
    """Base class that computes a result for each distinct word and caches it for the lifetime of the worker.

    Once the cache exceeds half of REMEMBERED_BYTES, only words that repeat within a batch are added. Once it is full,
    uncached words are recomputed in every batch.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._known: dict[bytes, object] = {}
        self._used_bytes = 0

    @abstractmethod
    def of_pre_tokens(self, pre_tokens: list[str]) -> object:
        """Compute a word's result from its pre-tokens, which can be tokenized with `merge`."""

    @abstractmethod
    def of_ids(self, ids: list[int]) -> object:
        """Compute a word's result from its token ids. Used when a special token requires the full tokenizer."""

    def results(self, texts: pa.Array) -> tuple[list, np.ndarray, np.ndarray]:
        """Return the output of `Vocabulary.cut` with each distinct word replaced by its result."""
        words, word_indices, text_offsets = self._vocabulary.cut(texts)
        results = list(map(self._known.get, words))
        cache_misses = [index for index, result in enumerate(results) if result is None]
        for index in cache_misses:
            results[index] = self._compute(words[index].decode(errors="replace"))
        if self._used_bytes < REMEMBERED_BYTES:
            if self._used_bytes > REMEMBERED_BYTES // 2:
                cache_misses = np.compress(
                    np.bincount(word_indices)[cache_misses] > 1, cache_misses
                ).tolist()
            new_entries = {words[index]: results[index] for index in cache_misses}
            self._known |= new_entries
            self._used_bytes += 3 * sum(
                map(len, new_entries)
            ) + _ENTRY_OVERHEAD_BYTES * len(new_entries)
        return results, word_indices, text_offsets

    @cached_property
    def merge(self) -> Callable[[str], list[Token]]:
        return self._tokenizer.model.tokenize

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return self._vocabulary.tokenizer()

    @cached_property
    def _special_strings(self) -> list[str]:
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    @cached_property
    def _plain_spellings(self) -> dict[int, str]:
        """Translation table that pre-tokenizes words matching `_PLAIN_WORD`, which always form a single pre-token."""
        char_map = {
            ord(letter): self._split(self._normalize(letter))[0]
            for letter in _PLAIN_LETTERS
        }
        return char_map | {
            ord(" "): self._split(self._normalize(" a"))[0].removesuffix("a")
        }

    def _compute(self, word: str) -> object:
        if self._vocabulary.keeps_words_apart and _PLAIN_WORD.fullmatch(word):
            return self.of_pre_tokens([word.translate(self._plain_spellings)])
        normalized = self._normalize(word)
        if any(
            special in word or special in normalized
            for special in self._special_strings
        ):
            return self.of_ids(
                self._tokenizer.encode(word, add_special_tokens=False).ids
            )
        return self.of_pre_tokens(self._split(normalized))

    def _normalize(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        return text if normalizer is None else normalizer.normalize_str(text)

    def _split(self, text: str) -> list[str]:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return (
            [text]
            if pre_tokenizer is None
            else [pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


def _find_word_starts(content: np.ndarray) -> np.ndarray:
    def bytes_at(indices: np.ndarray) -> np.ndarray:
        return content.take(indices, mode="clip")

    def is_ascii_letter(codes: np.ndarray) -> np.ndarray:
        return (codes | 0x20) - np.uint8(ord("a")) < 26

    space_idx = np.flatnonzero((content == ord(" ")) | (content == ord("\n")))
    space_idx = space_idx[
        (bytes_at(space_idx - 1) > ord(" "))
        & ~np.isin(bytes_at(space_idx - 2), _WIDE_SPACE_BYTES)
    ]
    line_starts = space_idx[content[space_idx] == ord("\n")] + 1
    punct_idx = np.flatnonzero(
        np.frombuffer(content.tobytes().translate(_IS_PUNCTUATION), bool)
    )
    # UTF-8 lead byte C3 covers the accented Latin letters, plus × and ÷.
    after_accented = (
        (bytes_at(punct_idx - 2) == 0xC3)
        & ((bytes_at(punct_idx - 1) | 0x20) >= 0xA0)
        & ((bytes_at(punct_idx - 1) | 0x20) != 0xB7)
    )
    return np.concatenate(
        [
            space_idx,
            line_starts[is_ascii_letter(bytes_at(line_starts))],
            punct_idx[is_ascii_letter(bytes_at(punct_idx - 1)) | after_accented],
        ]
    )


def _preserves_word_boundaries(config: dict) -> bool:
    normalizers = _get_pipeline_steps(config["normalizer"])
    pre_tokenizers = _get_pipeline_steps(config["pre_tokenizer"])
    for token in config["added_tokens"]:
        if (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(f"{_PUNCTUATION} \n")
        ):
            return False
    match pre_tokenizers:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return not normalizers
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False},
        ]:
            return pattern == _WORD_PATTERN and all(
                step in _LOCAL_NORMALIZERS for step in normalizers
            )
    return False


def _get_pipeline_steps(component: dict | None) -> list[dict]:
    return (
        []
        if component is None
        else component.get("normalizers", component.get("pretokenizers", [component]))
    )
