"""Group near duplicates using a vertically partitioned Jaccard similarity join (based on Rong et al., 2017).

Shingles are globally ordered by their 64-bit hashes and range-partitioned into fragments. A candidate pair's overlap
is computed per fragment, and the partial counts are summed per pair. The result is not sampled or capped: the groups
match those of an all-pairs comparison, barring a hash collision between two compared texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.llm.common.documents import select_keyed_texts, filter_kept_documents
from carestrata.llm.jaccard.candidates import (
    hub_pairs,
    meets_jaccard_threshold,
    get_candidate_entries,
    find_cross_group_pairs,
    plan_search_depths,
)
from carestrata.llm.jaccard.groups import merge_connected_groups
from carestrata.llm.jaccard.shingle_sets import ShingleSetBuilder
from carestrata.operators.joins import lookup_join
from carestrata.sources.scratch import stored

_ROW_OVERHEAD_BYTES = 64
# Pairs, links and groups are much smaller than their source texts.
_TEXT_BYTES_PER_WRITER = 64 << 20


@dataclass(frozen=True)
class NearDuplicates:
    """Result of `find_near_duplicates`.

    `members` has one row per input row: `doc_id`, `n_shingles`, `component_id`, `kept` and `text_hash`.

    `links` has enough verified pairs of distinct texts to connect every group: `one_id`, `other_id` (the
    smallest `doc_id` of each text), `n_shared` and `n_union`.

    With `every_link`, `links` has every similar pair of distinct texts exactly once. `members` then also has
    `text_id`, the id of the row's text in `links`, and `n_links`, the number of other rows similar to it.
    """

    members: DataFrame
    links: DataFrame


def find_near_duplicates(
    documents_df: DataFrame,
    *,
    width: int = 5,
    percent: int = 80,
    fragments: int = 4,
    every_link: bool = False,
) -> NearDuplicates:
    """Link documents whose sets of `width`-word shingles have a Jaccard similarity of at least `percent`.

    Text is tokenized on ASCII whitespace, and A-Z is lowercased. A text shorter than `width` words is one shingle.
    `component_id` is the smallest `doc_id` in the connected component (nulls last), and that document is marked `kept`.
    `every_link` also verifies pairs that are already connected, which can be quadratic in the group size.

    Null and blank texts have no shingles and never match. Long texts are not truncated. Duplicate rows get the same
    result, and rows that share only an id are evaluated independently. Other columns are ignored, and empty input
    produces empty output.
    """
    if not 0 < percent <= 100 or width < 1 or fragments < 1:
        raise ValueError(
            "percent must lie in 1..100, and width and fragments must be positive"
        )
    texts_df = select_keyed_texts(documents_df).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    metadata_df = stored(
        texts_df.withColumn("n_bytes", F.octet_length("text")).drop("text")
    )
    total_bytes = (
        metadata_df.agg(F.sum(F.col("n_bytes") + _ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    sets_df = ShingleSetBuilder(width, percent, fragments).sets(texts_df, total_bytes)
    nodes_df = stored(
        sets_df.withColumn("node", F.monotonically_increasing_id())
    ).withColumn("group", F.col("node"))
    linkable_df = nodes_df.filter("prefix IS NOT NULL")
    num_partitions = max(
        documents_df.sparkSession.sparkContext.defaultParallelism,
        total_bytes // _TEXT_BYTES_PER_WRITER,
    )
    link_dfs, merge_dfs = [], []

    def coalesce_and_store(df: DataFrame) -> DataFrame:
        return stored(df.coalesce(num_partitions))

    def verify_and_merge(pairs_df: DataFrame) -> DataFrame:
        link_dfs.append(
            coalesce_and_store(
                _verify_candidate_pairs(
                    coalesce_and_store(pairs_df), linkable_df, fragments, percent
                )
            )
        )
        merge_dfs.append(merge_connected_groups(link_dfs[-1]))
        return merge_dfs[-1]

    if every_link:
        pairs_df = stored(
            find_cross_group_pairs(
                coalesce_and_store(get_candidate_entries(linkable_df, percent)),
                percent,
                None,
            )
        )
        link_dfs.append(
            stored(_verify_candidate_pairs(pairs_df, linkable_df, fragments, percent))
        )
        merge_dfs.append(merge_connected_groups(link_dfs[-1]))
    else:
        entries_df = coalesce_and_store(
            get_candidate_entries(
                _apply_group_merges(
                    linkable_df, verify_and_merge(hub_pairs(linkable_df, percent))
                ),
                percent,
            )
        )
        for max_tile_rows in plan_search_depths(entries_df):
            entries_df = _apply_group_merges(
                entries_df,
                verify_and_merge(
                    find_cross_group_pairs(entries_df, percent, max_tile_rows)
                ),
            )
    merged_df = reduce(
        _apply_group_merges,
        merge_dfs,
        nodes_df.select("digest", "size", "node", "group"),
    )
    text_groups_df = coalesce_and_store(
        merged_df.join(
            metadata_df.groupBy("digest").agg(
                F.min(_representative_sort_key()).alias("first")
            ),
            "digest",
        )
    )
    links_df = reduce(DataFrame.union, link_dfs)
    members_df = _assign_representatives(
        (
            _with_link_counts(metadata_df, links_df, text_groups_df)
            if every_link
            else metadata_df
        ),
        text_groups_df,
    )
    return NearDuplicates(members_df, _to_document_links(links_df, text_groups_df))


def drop_near_duplicates(documents_df: DataFrame, **options) -> DataFrame:
    """Keep one row per group found by `find_near_duplicates`, preserving all columns."""
    return filter_kept_documents(
        documents_df, find_near_duplicates(documents_df, **options).members
    )


def _verify_candidate_pairs(
    pairs_df: DataFrame, sets_df: DataFrame, fragments: int, percent: int
) -> DataFrame:
    """Sum each pair's overlap across fragments and keep the pairs that meet the Jaccard threshold."""
    segments_df = sets_df.select(
        "node", "size", F.posexplode("segments").alias("fragment", "segment")
    )
    pair_fragments_df = pairs_df.withColumn(
        "fragment", F.explode(F.sequence(F.lit(0), F.lit(fragments - 1)))
    )
    for side in ("one", "other"):
        side_segments_df = segments_df.toDF(
            side, f"{side}_size", "fragment", f"{side}_segment"
        )
        pair_fragments_df = lookup_join(
            pair_fragments_df, side_segments_df, [side, "fragment"], "inner"
        )
    partial_overlap = F.size(F.array_intersect("one_segment", "other_segment"))
    overlaps_df = pair_fragments_df.groupBy(
        "one",
        "other",
        "one_group",
        "other_group",
        F.expr("one_size + other_size AS sizes"),
    ).agg(F.sum(partial_overlap).alias("n_shared"))
    return overlaps_df.filter(
        meets_jaccard_threshold(F.col("n_shared"), F.col("sizes"), percent)
    )


def _apply_group_merges(rows: DataFrame, merges: DataFrame) -> DataFrame:
    joined_df = lookup_join(rows, merges, ["group"])
    return joined_df.withColumn("group", F.coalesce("merged_into", "group")).drop(
        "merged_into"
    )


def _representative_sort_key() -> Column:
    return F.struct(F.isnull("doc_id").alias("is_unnamed"), "doc_id", "text_hash")


def _assign_representatives(rows: DataFrame, text_groups_df: DataFrame) -> DataFrame:
    """Assign each row its group's representative: the document with the smallest sort key (`first`) in the group."""
    representatives_df = lookup_join(
        text_groups_df,
        text_groups_df.groupBy("group").agg(F.min("first").alias("leader")),
        ["group"],
        "inner",
    )
    representative = F.when(F.col("size") > 0, F.col("leader")).otherwise(
        _representative_sort_key()
    )
    return lookup_join(
        rows, representatives_df.select("digest", "size", "leader"), ["digest"]
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        representative["doc_id"].alias("component_id"),
        (representative == _representative_sort_key()).alias("kept"),
        *rows.drop("doc_id", "digest", "n_bytes").columns,
    )


def _with_link_counts(
    rows: DataFrame, links_df: DataFrame, text_groups_df: DataFrame
) -> DataFrame:
    """Add `text_id` and `n_links`. Exact duplicates are never paired, so links are weighted by each text's row count."""
    texts_df = text_groups_df.join(
        rows.groupBy("digest").agg(F.count("*").alias("copies")), "digest"
    )
    bidirectional_links_df = links_df.selectExpr(
        "stack(2, one, other, other, one) AS (node, partner)"
    )
    weighted_links_df = lookup_join(
        bidirectional_links_df,
        texts_df.selectExpr("node AS partner", "copies"),
        ["partner"],
    )
    link_counts_df = texts_df.join(
        weighted_links_df.groupBy("node").agg(F.sum("copies").alias("partners")),
        "node",
        "left",
    ).selectExpr(
        "digest",
        "first.doc_id AS text_id",
        "IF(size > 0, copies - 1, 0) + coalesce(partners, 0) AS n_links",
    )
    return lookup_join(rows, link_counts_df, ["digest"])


def _to_document_links(links_df: DataFrame, text_groups_df: DataFrame) -> DataFrame:
    for side in ("one", "other"):
        links_df = lookup_join(
            links_df,
            text_groups_df.selectExpr(f"node AS {side}", f"first.doc_id AS {side}_id"),
            [side],
        )
    return links_df.selectExpr(
        "one_id", "other_id", "n_shared", "sizes - n_shared AS n_union"
    )
