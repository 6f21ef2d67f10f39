"""Candidate pair generation for the Jaccard similarity join, using prefix filtering.

Two similar sets must share a prefix shingle. The sets that share one form a bucket, which can contain an entire group
of near duplicates. To avoid comparing all pairs, buckets are first connected using a few pairs per set. Sets left
unconnected are compared with progressively larger samples of their buckets, and only those still unmatched are
compared with the whole bucket. This final exhaustive pass guarantees that the groups are exact.
"""

from __future__ import annotations

from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestrata.llm.jaccard.frequencies import LEVELS_PER_DOUBLING
from carestrata.llm.jaccard.shingle_sets import SKETCH_WORDS
from carestrata.operators.joins import lookup_join

CELL_DOUBLINGS = 8
TILE_SETS = 1024

_SEARCH_GROWTH_FACTOR = 32


def hub_pairs(sets_df: DataFrame, percent: int) -> DataFrame:
    """Pair each set with the hub of each of its sub-buckets: the set with the most high-frequency shingles.

    Buckets are salted into sub-buckets of up to about 2 ** CELL_DOUBLINGS sets. Odd and even shingles use different
    salts, so the sub-buckets of a large group overlap and become connected.
    """
    num_salts = F.expr(
        f"shiftleft(1L, greatest(int(ceil(level / {LEVELS_PER_DOUBLING})) - {CELL_DOUBLINGS}, 0))"
    )
    salted_window = Window.partitionBy(
        "shingle", F.pmod(F.xxhash64("node", F.expr("shingle & 1")), num_salts)
    )
    centrality = F.struct("rest", (-F.col("size")).alias("brevity"), "node", "size")
    with_hub_df = _explode_prefixes(sets_df).withColumn(
        "hub", F.max(centrality).over(salted_window)
    )
    is_candidate = meets_jaccard_threshold(
        F.least("rest", "hub.rest"), F.col("size") + F.col("hub.size"), percent
    )
    candidates_df = with_hub_df.filter("node != hub.node").filter(is_candidate)
    return _deduplicate_pairs(
        candidates_df,
        *(
            F.expr(f"struct({endpoint} AS node, {endpoint} AS group)")
            for endpoint in ("node", "hub.node")
        ),
    )


def get_candidate_entries(sets_df: DataFrame, percent: int) -> DataFrame:
    """Return the prefix entries of buckets that span multiple groups.

    A positional filter drops entries too far into their prefix to match even the smallest set in the bucket.
    """
    entries_df = _explode_prefixes(sets_df, "group")
    buckets_df = entries_df.groupBy("shingle").agg(
        F.expr("min(size) AS smallest"), F.expr("min(group) < max(group) AS mixed")
    )
    multi_group_df = lookup_join(
        entries_df, buckets_df.filter("mixed"), ["shingle"], "inner"
    )
    candidates_df = multi_group_df.filter(
        meets_jaccard_threshold(
            F.col("rest"), F.col("size") + F.col("smallest"), percent
        )
    )
    sketches_df = sets_df.select("node", "unshared", "sketch")
    return lookup_join(
        candidates_df.select("shingle", "node", "group", "size", "rest"),
        sketches_df,
        ["node"],
        "inner",
    )


def plan_search_depths(entries_df: DataFrame) -> list[int | None]:
    """Return increasing tile row limits below the largest bucket's tile row count, then None for an exhaustive pass."""
    max_bucket_size = (
        entries_df.groupBy("shingle").count().agg(F.max("count")).first()[0]
    )
    depths = (_SEARCH_GROWTH_FACTOR**power for power in count())
    return (
        [*takewhile(lambda depth: depth * TILE_SETS < max_bucket_size, depths), None]
        if max_bucket_size
        else []
    )


def find_cross_group_pairs(
    entries_df: DataFrame, percent: int, max_tile_rows: int | None
) -> DataFrame:
    """Return cross-group pairs of `get_candidate_entries` rows that pass the positional and sketch filters.

    Within a bucket, sets are joined only to those outside its largest group. The join is split into tiles of bounded
    size to distribute it across tasks. If `max_tile_rows` is set, only that many tile rows are searched, and each set
    outside the largest group keeps only its best candidate.
    """
    group_counts_df = entries_df.groupBy("shingle", "group").count()
    tile_grids_df = group_counts_df.groupBy("shingle").agg(
        F.max(F.struct("count", "group"))["group"].alias("largest"),
        F.ceil(F.sum("count") / TILE_SETS).alias("tile_rows"),
        F.ceil((F.sum("count") - F.max("count")) / TILE_SETS).alias("tile_columns"),
    )
    targets_df = lookup_join(
        entries_df, tile_grids_df.filter("tile_columns > 0"), ["shingle"], "inner"
    )
    probes_df = targets_df.filter("group != largest")
    if max_tile_rows:
        targets_df = targets_df.filter(
            F.pmod(F.xxhash64("node"), F.col("tile_rows")) < max_tile_rows
        )
        probes_df = probes_df.withColumn(
            "tile_rows", F.least("tile_rows", F.lit(max_tile_rows))
        )
    tiled_targets_df = _replicate_across_tiles(
        targets_df, "a", own="tile_row", every="tile_column"
    )
    tiled_probes_df = _replicate_across_tiles(
        probes_df, "b", own="tile_column", every="tile_row"
    )

    total_size = F.col("a.size") + F.col("b.size")
    hamming_distance_sql = " + ".join(
        f"bit_count(a.sketch[{word}] ^ b.sketch[{word}])"
        for word in range(SKETCH_WORDS)
    )
    max_overlap = F.least(
        "a.rest",
        "b.rest",
        (total_size - F.expr(f"a.unshared + b.unshared + {hamming_distance_sql}")) / 2,
    )
    joined_df = tiled_targets_df.join(
        tiled_probes_df, ["shingle", "tile_row", "tile_column"]
    )
    candidates_df = joined_df.filter("a.group = a.largest OR a.group < b.group").filter(
        meets_jaccard_threshold(max_overlap, total_size, percent)
    )
    endpoints = [F.struct(f"{side}.node", f"{side}.group").alias(side) for side in "ab"]
    if max_tile_rows:
        candidates_df = candidates_df.groupBy(endpoints[1]).agg(
            F.max_by(endpoints[0], F.struct(max_overlap / total_size, "a.node")).alias(
                "a"
            )
        )
    return _deduplicate_pairs(candidates_df, *endpoints)


def meets_jaccard_threshold(
    overlap: Column, total_size: Column, percent: int
) -> Column:
    """Check whether two sets have a Jaccard similarity of at least `percent`, given their overlap and summed sizes."""
    return 100 * overlap >= percent * (total_size - overlap)


def _explode_prefixes(sets_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per prefix shingle. `rest` bounds the overlap with any set that shares no rarer shingle."""
    exploded_df = sets_df.select(
        "*", F.posexplode(F.arrays_zip("prefix", "levels")).alias("place", "entry")
    )
    return exploded_df.selectExpr(
        "node",
        "size",
        *extra_cols,
        "entry.prefix AS shingle",
        "entry.levels AS level",
        "size - unshared - place AS rest",
    )


def _replicate_across_tiles(
    entries_df: DataFrame, side: str, own: str, every: str
) -> DataFrame:
    return entries_df.select(
        "shingle",
        F.pmod(F.xxhash64("node"), F.col(f"{own}s")).alias(own),
        F.explode(F.expr(f"sequence(0L, {every}s - 1)")).alias(every),
        F.struct(
            "node", "group", "largest", "size", "rest", "unshared", "sketch"
        ).alias(side),
    )


def _deduplicate_pairs(rows: DataFrame, *endpoints: Column) -> DataFrame:
    ordered_pairs_df = rows.select(
        F.least(*endpoints).alias("one"), F.greatest(*endpoints).alias("other")
    )
    return (
        ordered_pairs_df.select("one.*", "other.*")
        .toDF("one", "one_group", "other", "other_group")
        .distinct()
    )
