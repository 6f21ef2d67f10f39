"""Benchmark contamination detection using a prefix-filtered set similarity join (after Xiao et al., 2008).

Each window of a benchmark item is represented as a set of word shingles and their offsets. A matching text must
contain one of the window's rarest shingles (its prefix), so only those are joined. Each join match gives a candidate
position for the window. If the window fits within the text there, the candidate is verified word by word.

The benchmark is never broadcast. A fixed-size Bloom filter drops almost all document shingles before the shuffles,
and a larger benchmark only lets more of them through to the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestrata.llm.common.batches import map_partitions, map_texts, slice_text_batches
from carestrata.llm.common.documents import (
    select_keyed_texts,
    encode_utf8,
    exclude_documents,
)
from carestrata.llm.common.ragged import (
    lengths_to_offsets,
    ranges,
    to_lists,
    to_structs,
)
from carestrata.llm.common.words import NOT_ALPHANUMERIC, Words
from carestrata.operators.joins import lookup_join
from carestrata.sources.scratch import stored

SIEVE_WORDS = 1 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    shingle: int = 3,
    percent: int = 100,
) -> DataFrame:
    """Find every occurrence in the documents of `window` consecutive words of a benchmark item (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item shorter than
    `window` forms one window. A span matches if at least `percent` percent of the window's shingles appear at the
    same offsets.

    Returns one row per input row: `doc_id`, `text_hash`, `n_words`, `spans` (the matched words as disjoint,
    zero-based [`start`, `end`) ranges) and the sorted distinct `item_ids` found. Null and empty texts have no
    words, and null and empty items have no windows. Texts are never truncated. Duplicate documents each get a
    row, duplicate items count once, and an item with a null id matches but isn't listed. Other columns are ignored.
    An empty benchmark matches nothing, and empty `documents` yield an empty result.
    """
    if not 0 < shingle <= window or not 0 < percent <= 100:
        raise ValueError("shingle must lie in 1..window, and percent in 1..100")
    texts = select_keyed_texts(documents)
    shingler = _WindowShingler(window, shingle)
    item_windows = stored(_build_item_windows(benchmark, shingler))
    windows = (
        item_windows.select("words", "tokens")
        .distinct()
        .withColumns(
            {
                "width": F.size("words") - F.size("tokens") + 1,
                "needed": F.expr(f"({percent} * size(tokens) + 99) DIV 100"),
            }
        )
    )
    shingles = windows.select("*", F.posexplode("tokens").alias("offset", "token"))
    prefixes = stored(
        _select_prefix_shingles(
            shingles, _count_corpus_shingles(texts, _BloomFilter.of(shingles))
        )
    )

    probe_type = "struct<token: long, position: long, context_start: long, context: array<binary>>"
    probed = map_texts(
        texts,
        partial(shingler.probes, sieve=_BloomFilter.of(prefixes)),
        f"n_words long, probes array<{probe_type}>",
    )
    probed = stored(probed.withColumn("row", F.monotonically_increasing_id()))
    occurrences = _verify_candidates(
        probed.select("row", "n_words", F.inline("probes")), prefixes
    )
    matches = _aggregate_by_document(
        lookup_join(
            occurrences, item_windows.select("words", "item_id").distinct(), ["words"]
        )
    )
    non_null_arrays = {
        name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")
    }
    return (
        probed.drop("probes")
        .join(matches, "row", "left")
        .withColumns(non_null_arrays)
        .drop("row")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the documents in which `find_contamination` finds a match, preserving all columns."""
    return exclude_documents(
        documents,
        find_contamination(documents, benchmark, **options).filter("size(spans) > 0"),
    )


@dataclass(frozen=True)
class _BloomFilter:
    """A blocked Bloom filter of shingle hashes, fixed at SIEVE_WORDS 64-bit blocks, plus the shingle widths."""

    bits: np.ndarray
    widths: list[int]

    @classmethod
    def of(cls, shingles: DataFrame) -> Broadcast:
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright(token, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
        by_block = shingles.groupBy(F.pmod("token", F.lit(SIEVE_WORDS)).alias("word"))
        blocks = by_block.agg(
            F.expr(f"bit_or({mask}) AS bits"), F.collect_set("width").alias("widths")
        ).toArrow()
        bits = np.zeros(SIEVE_WORDS, np.int64)
        bits[blocks["word"].to_numpy()] = blocks["bits"].to_numpy()
        widths = blocks["widths"].combine_chunks().flatten().unique().to_pylist()
        return shingles.sparkSession.sparkContext.broadcast(cls(bits, widths))

    def passing(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start word index, hash and width of each shingle that may be in the filter, in text order."""
        candidates = [np.empty((3, 0), np.int64)]
        is_nonzero = self.bits != 0
        for width in self.widths:
            hashes = words.run_hashes(width).view(np.int64)
            starts = np.flatnonzero(
                is_nonzero[hashes & (len(self.bits) - 1)] & (words.remaining >= width)
            )
            tokens = hashes[starts]
            mask = np.bitwise_or.reduce(
                [1 << ((tokens >> shift) & 63) for shift in (40, 46, 52)]
            )
            might_contain = self.bits[tokens & (len(self.bits) - 1)] & mask == mask
            candidates.append(
                np.stack([starts, tokens, np.full_like(starts, width)])[
                    :, might_contain
                ]
            )
        candidates = np.concatenate(candidates, axis=1)
        return tuple(np.ascontiguousarray(candidates[:, np.argsort(candidates[0])]))


@dataclass(frozen=True)
class _WindowShingler:
    window: int
    shingle: int

    def windows(self, texts: pa.Array) -> dict:
        """Return each text's sliding windows, with their words and shingle hashes."""
        words = Words(texts, NOT_ALPHANUMERIC)
        window_counts = np.maximum(words.counts - self.window + 1, words.counts > 0)
        starts = ranges(words.bounds[:-1], window_counts)
        lengths = np.minimum(words.remaining[starts], self.window)
        shingle_counts = np.maximum(lengths - self.shingle + 1, 1)
        tokens = to_lists(
            words.run_hashes(self.shingle).view(np.int64)[
                ranges(starts, shingle_counts)
            ],
            lengths_to_offsets(shingle_counts),
        )
        return {
            "windows": to_lists(
                to_structs(words=words.spelled(starts, lengths), tokens=tokens),
                lengths_to_offsets(window_counts),
            )
        }

    def probes(self, texts: pa.Array, sieve: Broadcast) -> dict:
        """Return each text's shingles that pass the Bloom filter, with enough context for any enclosing window."""
        words = Words(texts, NOT_ALPHANUMERIC)
        starts, tokens, widths = sieve.value.passing(words)
        offsets = np.searchsorted(starts, words.bounds)
        positions = starts - np.repeat(words.bounds[:-1], np.diff(offsets))
        context_radius = np.where(widths == self.shingle, self.window - self.shingle, 0)
        words_before = np.minimum(positions, context_radius)
        context = words.spelled(
            starts - words_before,
            words_before + np.minimum(words.remaining[starts], widths + context_radius),
        )
        probes = to_structs(
            token=tokens,
            position=positions,
            context_start=positions - words_before,
            context=context,
        )
        return {"n_words": words.counts, "probes": to_lists(probes, offsets)}


def _build_item_windows(benchmark: DataFrame, shingler: _WindowShingler) -> DataFrame:
    items = benchmark.select("item_id", encode_utf8("text").alias("text"))
    with_windows = map_texts(
        items,
        shingler.windows,
        "windows array<struct<words: array<binary>, tokens: array<long>>>",
    )
    return with_windows.select("item_id", F.inline("windows"))


def _count_corpus_shingles(texts: DataFrame, sieve: Broadcast) -> DataFrame:
    """Count the occurrences across all documents of each shingle that passes the benchmark's Bloom filter."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            _, tokens, _ = sieve.value.passing(Words(batch["text"], NOT_ALPHANUMERIC))
            yield pa.record_batch(
                list(np.unique(tokens, return_counts=True)),
                names=["token", "occurrences"],
            )

    partial_counts = map_partitions(
        texts.select("text"), count_shingles, "token long, occurrences long"
    )
    return partial_counts.groupBy("token").agg(
        F.sum("occurrences").alias("occurrences")
    )


def _select_prefix_shingles(shingles: DataFrame, counts: DataFrame) -> DataFrame:
    """Select each window's prefix: its k + 1 rarest shingles, where k is the number of mismatches allowed."""
    by_frequency = Window.partitionBy("words").orderBy(
        F.asc_nulls_first("occurrences"), "token", "offset"
    )
    ranked = lookup_join(shingles, counts, ["token"]).withColumn(
        "rank", F.row_number().over(by_frequency)
    )
    return ranked.filter("rank <= size(tokens) - needed + 1").select(
        "token", "offset", "words", "width", "needed"
    )


def _verify_candidates(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Verify candidate windows and return the document `row`, `start`, `end` and window `words` of each match."""
    candidates = probes.join(prefixes, "token").filter("n_words >= size(words)")
    aligned = candidates.selectExpr(
        "*", "position - offset AS start", "position - offset + size(words) AS end"
    )
    in_bounds = F.expr(
        "start >= context_start AND end <= context_start + size(context)"
    )
    slices_equal = "slice(context, int(start - context_start) + {first}, {length}) = slice(words, {first}, {length})"
    matching_shingles = f"filter(sequence(1, size(words) - width + 1), i -> {slices_equal.format(first='i', length='width')})"
    is_match = F.expr(
        f"{slices_equal.format(first=1, length='size(words)')} OR size({matching_shingles}) >= needed"
    )
    return aligned.filter(F.when(in_bounds, is_match)).select(
        "row", "start", "end", "words"
    )


def _aggregate_by_document(occurrences: DataFrame) -> DataFrame:
    by_start = Window.partitionBy("row").orderBy("start")
    previous_max_end = F.max("end").over(
        by_start.rangeBetween(Window.unboundedPreceding, -1)
    )
    with_span_starts = occurrences.withColumn(
        "opening",
        F.when(
            F.col("start") > F.coalesce(previous_max_end, F.lit(-1)), F.col("start")
        ),
    )
    spans = (
        with_span_starts.withColumn("start", F.max("opening").over(by_start))
        .groupBy("row", "start")
        .agg(F.max("end").alias("end"), F.collect_set("item_id").alias("item_ids"))
    )
    return spans.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
            "item_ids"
        ),
    )
