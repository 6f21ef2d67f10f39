"""Vectorized word tokenization and 64-bit n-gram hashing, without creating a Python object per word."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from carestrata.llm.common.ragged import (
    lengths_to_offsets,
    from_binary,
    ranges,
    to_binary,
    to_lists,
)

SPACE = ord(" ")
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32


def normalize_texts(
    texts: pa.Array, separators: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, replace separators with spaces, and return the flat bytes and text offsets.

    Each text is prefixed with a space and the buffer is padded with eight more, so words never span texts.
    """
    table = bytes(SPACE if code in separators else code for code in range(256)).lower()
    empty, space = (pa.scalar(value, texts.type) for value in (b"", b" "))
    content, offsets = from_binary(pc.binary_join_element_wise(empty, texts, space))
    return (
        np.frombuffer(content.tobytes().translate(table) + b" " * 8, np.uint8),
        offsets,
    )


class Words:
    """A batch of texts tokenized into one flat word sequence. Text `i` spans words `bounds[i]:bounds[i + 1]`."""

    def __init__(self, texts: pa.Array, separators: bytes):
        self._bytes, text_offsets = normalize_texts(texts, separators)
        is_word_byte = self._bytes != SPACE
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self._starts = edges[::2] + 1
        self._lengths = edges[1::2] - edges[::2]
        self.bounds = np.searchsorted(self._starts, text_offsets)
        self.counts = np.diff(self.bounds)

    @cached_property
    def remaining(self) -> np.ndarray:
        """For each word, the number of words remaining in its text, including itself."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(self.bounds[-1])

    def run_hashes(self, width: int) -> np.ndarray:
        """Hash the n-gram of `width` words starting at each word, truncated at the end of its text."""
        ngram_hashes = self._hashes.copy()
        for offset in range(1, width):
            terms = self._hashes[offset:] * np.uint64(
                pow(_GOLDEN_RATIO_64, offset, 1 << 64)
            )
            np.add(
                ngram_hashes[:-offset],
                terms,
                out=ngram_hashes[:-offset],
                where=self.remaining[:-offset] > offset,
            )
        return ngram_hashes

    def spelled(self, starts: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Return a list array whose row `i` holds the `counts[i]` words beginning at word index `starts[i]`."""
        indices = ranges(starts, counts)
        lengths = self._lengths[indices]
        words = to_binary(
            self._bytes[ranges(self._starts[indices], lengths)],
            lengths_to_offsets(lengths),
        )
        return to_lists(words, lengths_to_offsets(counts))

    @cached_property
    def _hashes(self) -> np.ndarray:
        starts, lengths = self._starts, self._lengths
        uint64_view = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))
        first_chunk = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = _mix64(
            first_chunk ^ (lengths.astype(np.uint64) * np.uint64(_GOLDEN_RATIO_64))
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunk = (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = _mix64(hashes[pending] ^ chunk)
            pending = pending[remaining_bytes > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self._bytes[starts[index] : starts[index] + lengths[index]]
            )
        return hashes


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values
