"""Best-fit decreasing bin packing of pieces into sequences (based on Ding et al., 2024).

Pieces are hash-partitioned into shards of bounded size, each with the corpus's length distribution. Shards are
packed independently, at the cost of about one partially filled sequence per shard.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.llm.common.batches import map_partitions, schema_to_ddl
from carestrata.sources.scratch import stored

PIECES_PER_SHARD = 50_000

_SHARD_SHIFT = 32


def pack_pieces(
    pieces: DataFrame, *, capacity: int, pieces_per_shard: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign each row a `sequence_id` and `offset`, filling sequences contiguously up to `capacity`.

    Rows must have a `length` from 1 to `capacity`. Existing `sequence_id` and `offset` columns are replaced, and all
    others are preserved. Ties are broken by row hash, so the result is independent of input order and partitioning.
    Duplicate rows are packed separately, and empty input produces empty output.
    """
    input_df = stored(pieces.drop("sequence_id", "offset"))
    num_shards = max(1, math.ceil(input_df.count() / pieces_per_shard))
    row_hash = F.xxhash64(*(F.col(f"`{name}`") for name in input_df.columns))
    shard_base_id = F.shiftleft(F.pmod(row_hash, F.lit(num_shards)), _SHARD_SHIFT)
    sharded_df = input_df.withColumn("sequence_id", shard_base_id).repartition(
        "sequence_id"
    )
    sorted_df = sharded_df.sortWithinPartitions(
        "sequence_id", F.desc("length"), row_hash
    )
    return map_partitions(
        sorted_df,
        lambda batches: _place(batches, capacity),
        f"{schema_to_ddl(sorted_df)}, offset long",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its pieces' concatenated `ids`, `doc_ids` and `offsets` in offset order."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


class OpenBins:
    """Bins indexed by remaining capacity, with a segment tree for best-fit lookup in logarithmic time.

    Leaf `r` stores `r` if any bin has exactly that capacity left, else 0. Internal nodes store their children's max.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Add a piece to the best-fit bin, opening a new one if none fits. Return the bin id and the piece's offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of length {length} doesn't fit a sequence of {self._capacity}"
            )
        if self._tree[1] >= length:
            remaining = self._tightest(length)
            bin_id = self._with_room[remaining].pop()
            self._refresh(remaining)
        else:
            remaining, bin_id = self._capacity, self._opened
            self._opened += 1
        if remaining > length:
            self._with_room[remaining - length].append(bin_id)
            self._refresh(remaining - length)
        return bin_id, self._capacity - remaining

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node if self._tree[2 * node] >= length else 2 * node + 1
        return node - self._leaves

    def _refresh(self, remaining: int) -> None:
        tree = self._tree
        node = self._leaves + remaining
        subtree_max = remaining if self._with_room[remaining] else 0
        while node and tree[node] != subtree_max:
            tree[node] = subtree_max
            subtree_max = max(subtree_max, tree[node ^ 1])
            node //= 2


def _place(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Pack each shard. Expects rows sorted by shard and descending length, with the shard base id as `sequence_id`."""
    current_shard, bins = None, None
    for batch in batches:
        assignments = np.empty((2, len(batch)), np.int64)
        for row, (shard, length) in enumerate(
            zip(batch["sequence_id"].to_pylist(), batch["length"].to_pylist())
        ):
            if shard != current_shard:
                current_shard, bins = shard, OpenBins(capacity)
            bin_id, offset = bins.place(length)
            assignments[:, row] = shard + bin_id, offset
        passthrough = batch.drop_columns("sequence_id")
        yield passthrough.append_column(
            "sequence_id", pa.array(assignments[0])
        ).append_column("offset", pa.array(assignments[1]))
