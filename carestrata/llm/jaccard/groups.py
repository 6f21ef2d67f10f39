"""Merge linked groups using connected components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from carestrata.llm.common.batches import map_partitions
from carestrata.operators.components import connected_components
from carestrata.sources.scratch import stored

LINKS_PER_TASK = 500_000


def merge_connected_groups(links_df: DataFrame) -> DataFrame:
    """Map each `group` to the smallest group in its connected component (`merged_into`), omitting self-mappings.

    `links_df` holds materialized (`one_group`, `other_group`) edges. Each task first contracts its partition into
    star graphs, like a map-side combiner, so the distributed algorithm needs only a few iterations.
    """
    edges_df = links_df.select("one_group", "other_group")
    num_partitions = math.ceil(edges_df.count() / LINKS_PER_TASK)
    if num_partitions:
        contracted_df = map_partitions(
            edges_df.repartition(num_partitions),
            _contract_edges,
            "one_group long, other_group long",
        )
        edges_df = stored(
            connected_components(contracted_df, "one_group", "other_group").coalesce(
                num_partitions
            )
        )
    return edges_df.toDF("group", "merged_into")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = node = parents.get(parent, parent)
        return node

    for batch in batches:
        for edge in zip(
            batch["one_group"].to_pylist(),
            batch["other_group"].to_pylist(),
            strict=True,
        ):
            min_root, max_root = sorted(map(find_root, edge))
            parents[max_root] = min_root
    if parents:
        yield pa.record_batch(
            {
                "one_group": list(parents),
                "other_group": [find_root(node) for node in parents],
            }
        )
