"""An exact edit-distance join that uses signature blocking to avoid comparing all pairs.

Each target string is split into a fixed number of segments. k edits affect at most k segments, so a string within
distance k matches the target everywhere outside some k segments. Each target is therefore indexed under one
signature per combination of k masked segments, and each probe looks up the signatures it would have if those
segments had changed length. Strings become candidates only if nearly all their characters match, so a common word
such as "HOSPITAL" does not create a large bucket, and the number of signatures is independent of string length.

Strings that differ only in a short substring, like the numbered campuses of a network, still share a bucket. These
hot buckets are subdivided: their strings become candidates only if deleting up to k characters from each makes
their masked substrings equal.

Candidate generation shuffles only signatures and string IDs, and the distance is computed once per candidate pair.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.operators.joins import lookup_join
from carestrata.operators.partitioning import repartition_for_explode
from carestrata.sources.inline import array_literal
from carestrata.sources.scratch import materialize, stored


def edit_distance_join(
    probes: DataFrame,
    targets: DataFrame,
    blocks: Sequence[str],
    text: str,
    max_distance: int = 2,
    segments: int = 12,
    crowded_above: int = 100,
) -> DataFrame:
    """Find all distinct string pairs that match on `blocks` and are within Levenshtein distance `max_distance`.

    Returns the blocking keys, `probe_text`, `target_text` and `edit_distance`. Nulls never match. A probe costs
    about ten times as much as a target, so `probes` should be the smaller side. A bucket is subdivided if both
    sides have more than `crowded_above` strings in it; like `segments`, this only affects performance.
    """
    if not 0 <= max_distance < segments:
        raise ValueError(
            "the distance must be at least 0 and less than the number of segments"
        )
    all_deltas = product(range(-max_distance, max_distance + 1), repeat=max_distance)
    length_deltas = [
        deltas for deltas in all_deltas if sum(map(abs, deltas)) <= max_distance
    ]
    probe_side = _JoinSide(probes, blocks, text, length_deltas, segments)
    target_side = _JoinSide(targets, blocks, text, [(0,) * max_distance], segments)

    def find_hot_buckets(df: DataFrame) -> DataFrame:
        return materialize(
            df.groupBy("signature")
            .count()
            .filter(F.col("count") > crowded_above)
            .drop("count")
        )

    probe_sigs = stored(probe_side.signatures())
    target_sigs = stored(
        lookup_join(
            target_side.signatures(),
            probe_sigs.select("signature"),
            ["signature"],
            "left_semi",
        )
    )
    hot_buckets = find_hot_buckets(target_sigs)
    if not hot_buckets.isEmpty():
        hot_buckets = find_hot_buckets(
            lookup_join(probe_sigs, hot_buckets, ["signature"], "left_semi")
        )
        probe_sigs = probe_side.divided(probe_sigs, hot_buckets)
        target_sigs = target_side.divided(target_sigs, hot_buckets)
    pairs_df = (
        probe_sigs.selectExpr("signature", "_text_id AS probe_id")
        .join(target_sigs.selectExpr("signature", "_text_id AS target_id"), "signature")
        .select("probe_id", "target_id")
        .distinct()
    )
    pairs_df = lookup_join(pairs_df, probe_side.named("probe"), ["probe_id"], "inner")
    pairs_df = lookup_join(
        pairs_df, target_side.named("target"), ["target_id", *blocks], "inner"
    )
    distance = F.levenshtein("probe_text", "target_text", max_distance).alias(
        "edit_distance"
    )
    return pairs_df.select(*blocks, "probe_text", "target_text", distance).filter(
        "edit_distance >= 0"
    )


class _JoinSide:
    """One side of the join: its distinct strings with IDs, and a mask per combination of segments and length deltas."""

    def __init__(
        self,
        rows: DataFrame,
        blocks: Sequence[str],
        text: str,
        length_deltas: Sequence[tuple[int, ...]],
        segments: int,
    ):
        distinct_df = rows.select(*blocks, text).dropna().distinct()
        self._texts = materialize(
            distinct_df.withColumn("_text_id", F.monotonically_increasing_id())
        )
        self._blocks = blocks
        self._blanks = len(length_deltas[0])
        mask_specs = product(combinations(range(segments), self._blanks), length_deltas)
        masks = [
            {"blank": segment_ids, "growth": deltas}
            for segment_ids, deltas in mask_specs
        ]
        self._mask_count = len(masks)
        self._masks = array_literal(
            masks, "array<struct<blank:array<int>,growth:array<int>>>"
        )
        self._signed = partial(
            _signed, blocks=blocks, text=text, blanks=self._blanks, segments=segments
        )

    def named(self, prefix: str) -> DataFrame:
        return self._texts.toDF(*self._blocks, f"{prefix}_text", f"{prefix}_id")

    def signatures(self) -> DataFrame:
        texts_df = repartition_for_explode(self._texts, self._mask_count)
        return self._signed(
            texts_df.select("*", F.posexplode(self._masks).alias("mask_id", "mask"))
        ).drop("blanked")

    def divided(self, signatures: DataFrame, hot_buckets: DataFrame) -> DataFrame:
        """Return the signatures with `hot_buckets` subdivided, looking up each affected string only once."""
        hot_df, other_df = (
            lookup_join(signatures, hot_buckets, ["signature"], how)
            for how in ("left_semi", "left_anti")
        )
        masks_df = hot_df.groupBy("_text_id").agg(
            F.collect_list("mask_id").alias("mask_ids")
        )
        exploded_df = self._texts.join(masks_df, "_text_id").withColumn(
            "mask_id", F.explode("mask_ids")
        )
        refined_df = _with_deletions(
            self._signed(exploded_df.withColumn("mask", self._masks[F.col("mask_id")])),
            self._blanks,
        )
        return other_df.union(refined_df.select(other_df.columns))


def _signed(
    masked: DataFrame, blocks: Sequence[str], text: str, blanks: int, segments: int
) -> DataFrame:
    """Hash the blocking keys and the text outside each row's `mask` into `signature`; put the rest in `blanked`."""

    def sum_deltas(count: int) -> str:
        return " + ".join(["0", *(f"growth[{i}]" for i in range(count))])

    # Derive the start and end offsets of each masked segment from the implied target length.
    target_length = f"(length({text}) - ({sum_deltas(blanks)}))"
    boundaries = [
        f"int((blank[{i}] + {end}) * {target_length} DIV {segments} + {sum_deltas(i + end)})"
        for i in range(blanks)
        for end in (0, 1)
    ]
    spans = zip(["0", *boundaries], [*boundaries, f"length({text})"], strict=True)
    substrings = [
        F.expr(f"substring({text}, {start} + 1, {stop} - {start})")
        for start, stop in spans
    ]
    signature = F.xxhash64(*blocks, F.expr(target_length), "blank", *substrings[::2])
    masked_text = F.concat(*substrings[1::2]).alias("blanked")
    return masked.select("*", "mask.*").select(
        "_text_id", "mask_id", signature.alias("signature"), masked_text
    )


def _with_deletions(rows: DataFrame, max_deletions: int) -> DataFrame:
    """Expand each signature into one per way of deleting up to `max_deletions` masked characters."""
    for _ in range(max_deletions):
        rows = rows.withColumn(
            "place", F.explode(F.sequence(F.lit(0), F.length("blanked")))
        )
        rows = rows.withColumn(
            "blanked", F.overlay("blanked", F.lit(""), F.col("place") + 1, 1)
        )
    return rows.withColumn("signature", F.xxhash64("signature", "blanked"))
