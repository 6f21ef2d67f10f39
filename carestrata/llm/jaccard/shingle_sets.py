"""Build the shingle set of each distinct text, split into hash ranges, with its rarest shingles as the prefix.

Texts are hash-partitioned into blocks of bounded size. Each block is shingled twice, once to request shingle
frequencies and once to apply them, because the compressed texts are much smaller than their shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from carestrata.llm.common.batches import map_partitions
from carestrata.llm.common.ragged import lengths_to_offsets, ranges
from carestrata.llm.common.words import WHITE_SPACE, Words
from carestrata.llm.jaccard.frequencies import (
    REQUEST_SCHEMA,
    ShingleFrequencyCounter,
    assign_hash_ranges,
    decode_frequency_levels,
)

SKETCH_WORDS = 8
BLOCK_BYTES = 2 << 20
TALLY_BYTES = 8 << 20

_MAX_CACHED_DIGESTS = 200_000
_INT64_LIST_TYPE = pa.list_(pa.int64())
_SHINGLE_SET_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "size": pa.int64(),
        "unshared": pa.int64(),
        "segments": pa.list_(_INT64_LIST_TYPE),
        "prefix": _INT64_LIST_TYPE,
        "levels": pa.list_(pa.int16()),
        "sketch": _INT64_LIST_TYPE,
    }
)


@dataclass(frozen=True)
class ShingleSetBuilder:
    """Builds sets of `width`-word shingles, split into `fragments` hash ranges, for a `percent` similarity join."""

    width: int
    percent: int
    fragments: int

    def sets(self, texts: DataFrame, total_bytes: int) -> DataFrame:
        """Return one row per distinct `digest`, with its shingle set `size` and its count of `unshared` shingles.

        Sets with enough shared shingles to reach the threshold also get: `segments`, the shared shingles by hash
        range; `prefix`, the shingles of which any similar set must contain at least one, rarest first; their
        frequency `levels`; and `sketch`, a parity bitmap of the shared shingles over a few hundred bins.
        """
        parallelism = texts.sparkSession.sparkContext.defaultParallelism
        num_blocks, num_count_partitions = (
            max(parallelism, math.ceil(total_bytes / size))
            for size in (BLOCK_BYTES, TALLY_BYTES)
        )
        compressed = map_partitions(
            texts.select("digest", "text"),
            _deduplicate_and_compress,
            "digest binary, packed binary",
        )
        partitioned = (
            compressed.withColumn(
                "block", F.pmod(F.xxhash64("digest"), F.lit(num_blocks))
            )
            .repartition("block")
            .distinct()
        )
        counter = ShingleFrequencyCounter.of(num_count_partitions)
        requests = partitioned.groupBy("block").applyInArrow(
            lambda block: self._ask(block, counter), REQUEST_SCHEMA
        )
        cogrouped = partitioned.groupBy("block").cogroup(
            counter.answer(requests).groupBy("asker")
        )
        return cogrouped.applyInArrow(
            lambda block, responses: self._describe(block, responses),
            from_arrow_schema(_SHINGLE_SET_SCHEMA),
        )

    def _shingles(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
        decompress = zstandard.ZstdDecompressor().decompress
        words = Words(
            pa.array(map(decompress, block["packed"].to_pylist()), pa.binary()),
            WHITE_SPACE,
        )
        counts = np.maximum(words.counts - self.width + 1, words.counts > 0)
        shingles = words.run_hashes(self.width)[ranges(words.bounds[:-1], counts)]
        offsets = lengths_to_offsets(counts)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_new = np.ones(len(shingles) + 1, bool)
        is_new[1:-1] = shingles[1:] != shingles[:-1]
        is_new[offsets] = True
        distinct_indices = np.flatnonzero(is_new[:-1])
        return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)

    def _ask(self, block: pa.Table, counter: ShingleFrequencyCounter) -> pa.Table:
        return counter.ask(
            block["block"][0].as_py(),
            *np.unique(self._shingles(block)[0], return_counts=True),
        )

    def _describe(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        shingles, offsets = self._shingles(block)
        levels = decode_frequency_levels(responses)[
            np.unique(shingles, return_inverse=True)[1]
        ]
        rows = [
            {"digest": digest}
            | self._describe_set(shingles[start:end], levels[start:end])
            for digest, start, end in zip(
                block["digest"].to_pylist(), offsets[:-1], offsets[1:], strict=True
            )
        ]
        return pa.Table.from_pylist(rows, _SHINGLE_SET_SCHEMA)

    def _describe_set(self, shingles: np.ndarray, levels: np.ndarray) -> dict:
        size = len(shingles)
        shared_count = np.count_nonzero(levels)
        sizes = {"size": size, "unshared": size - shared_count}
        min_overlap = (self.percent * size + 99) // 100
        if not size or shared_count < min_overlap:
            return sizes
        shared = shingles[levels > 0]
        levels = levels[levels > 0]
        prefix_indices = np.argsort(levels, kind="stable")[
            : shared_count - min_overlap + 1
        ]
        split_indices = np.searchsorted(
            assign_hash_ranges(shared, self.fragments), np.arange(1, self.fragments)
        )
        signed_hashes = shared.view(np.int64)
        num_bins = 64 * SKETCH_WORDS
        return sizes | {
            "segments": np.split(signed_hashes, split_indices),
            "prefix": signed_hashes[prefix_indices],
            "levels": levels[prefix_indices].astype(np.int16),
            "sketch": np.packbits(
                np.bincount(signed_hashes % num_bins, minlength=num_bins) % 2
            ).view(np.int64),
        }


def _deduplicate_and_compress(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compress texts before the shuffle, skipping duplicates that this task emitted recently."""
    compress = zstandard.ZstdCompressor(level=1).compress
    seen: set[bytes] = set()
    for batch in batches:
        texts = dict(zip(batch["digest"].to_pylist(), batch["text"], strict=True))
        if unseen := [digest for digest in texts if digest not in seen]:
            yield pa.record_batch(
                {
                    "digest": unseen,
                    "packed": [compress(texts[digest].as_py()) for digest in unseen],
                }
            )
        if len(seen) > _MAX_CACHED_DIGESTS:
            seen.clear()
        seen.update(texts)
