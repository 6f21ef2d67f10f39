"""Exact deduplication, aggregated in three stages to avoid skew from large duplicate groups.

1. Pre-aggregate each batch of a partition to one row per distinct content, listing its member documents.
2. Group those rows by digest and salt, and select a representative (`winner`) for each group.
3. Merge only the representatives, at most one per salt, by the unsalted digest.

Every stage groups by the full content as well as its digest, so hash collisions never merge different texts. Content
is losslessly compressed for the shuffle; all executors must run the same version of zstandard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestrata.llm.common.batches import map_partitions, slice_text_batches
from carestrata.llm.common.documents import select_keyed_texts, filter_kept_documents
from carestrata.llm.common.ragged import lengths_to_offsets, to_lists
from carestrata.llm.common.words import WHITE_SPACE
from carestrata.operators.partitioning import get_shuffle_partitions

_LOCAL_BATCH_BYTES = 16 << 20


def _sha256(content: bytes) -> bytes:
    return hashlib.sha256(content).digest()


def find_exact_duplicates(
    documents: DataFrame,
    *,
    ignored: bytes = WHITE_SPACE,
    salts: int | None = None,
    digest: Callable[[bytes], bytes] = _sha256,
) -> DataFrame:
    """Group the documents whose `text` is identical after removing the ASCII characters in `ignored`.

    Returns one row per input row: `doc_id`, `keep_id`, `group_size`, `kept`, `digest` (of the compared content)
    and `text_hash`. The row with the most code points is kept, with ties broken by smallest `doc_id`, nulls last.

    Null, empty and blank texts form one group. Texts are never truncated. Duplicate rows each count toward
    `group_size`, and exactly one row per group is `kept`. Other columns are ignored. Empty input yields no rows.
    """
    texts = select_keyed_texts(documents).withColumn(
        "length", F.length(F.col("text").cast("string"))
    )
    member_type = texts.select(F.struct("doc_id", "text_hash")).dtypes[0][1]
    local_groups = map_partitions(
        texts,
        partial(_combine_locally, ignored=ignored, digest=digest),
        f"digest binary, content binary, length int, members array<{member_type}>",
    )
    return _explode_group_members(
        _merge_across_salts(
            _merge_salted(local_groups, salts or get_shuffle_partitions(documents))
        )
    )


def drop_exact_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Return the kept row of each `find_exact_duplicates` group, preserving all columns."""
    return filter_kept_documents(documents, find_exact_duplicates(documents, **options))


def _combine_locally(
    batches: Iterator[pa.RecordBatch], ignored: bytes, digest: Callable[[bytes], bytes]
) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in slice_text_batches(batches, _LOCAL_BATCH_BYTES):
        ranked = batch.sort_by(
            [
                ("length", "descending"),
                ("doc_id", "ascending"),
                ("text_hash", "ascending"),
            ]
        )
        groups: dict[bytes, list[int]] = {}
        for index, text in enumerate(ranked["text"]):
            groups.setdefault(text.as_py().translate(None, ignored), []).append(index)
        indices = np.concatenate(list(groups.values()))
        offsets = lengths_to_offsets([len(group) for group in groups.values()])
        yield pa.record_batch(
            {
                "digest": [digest(content) for content in groups],
                "content": [compress(content) for content in groups],
                "length": ranked["length"].take(indices[offsets[:-1]]),
                "members": to_lists(
                    ranked.select(["doc_id", "text_hash"])
                    .take(indices)
                    .to_struct_array(),
                    offsets,
                ),
            }
        )


def _merge_salted(local_groups: DataFrame, salts: int) -> DataFrame:
    """Return the local rows with null content, plus one representative row per salted group that retains it.

    The salt is derived from the input partition id, so a retried task assigns the same salts regardless of batching.
    """
    top_member = F.col("members")[0]
    sort_key = F.struct(
        (-F.col("length")).alias("shortness"),
        top_member["doc_id"].isNull().alias("is_unnamed"),
        top_member["doc_id"].alias("doc_id"),
        top_member["text_hash"].alias("text_hash"),
    )
    window = Window.partitionBy("digest", "salt", "content").orderBy("rank")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged = local_groups.withColumns(
        {"salt": F.spark_partition_id() % salts, "rank": sort_key}
    ).withColumns(
        {
            "place": F.row_number().over(window),
            "winner": F.min("rank").over(full_window),
            "size": F.sum(F.size("members")).over(full_window),
        }
    )
    exploded = merged.withColumn(
        "advances", F.explode(F.expr("IF(place = 1, array(false, true), array(false))"))
    )
    return exploded.drop("rank", "length").withColumns(
        {
            "content": F.expr("IF(advances, content, NULL)"),
            "members": F.expr("IF(advances, NULL, members)"),
        }
    )


def _merge_across_salts(salted: DataFrame) -> DataFrame:
    """Merge representatives across salts. Other rows pass through salted, avoiding a second scan of the texts."""
    window = Window.partitionBy("digest", F.expr("IF(advances, NULL, salt)"), "content")
    outcome = F.struct(
        F.min(F.struct("winner", "salt")).over(window).alias("best"),
        F.sum("size").over(window).alias("size"),
    )
    return salted.withColumn("outcome", F.when(F.col("advances"), outcome)).drop(
        "content", "size"
    )


def _explode_group_members(combined: DataFrame) -> DataFrame:
    with_outcome = combined.withColumn(
        "outcome", F.max("outcome").over(Window.partitionBy("digest", "salt", "winner"))
    )
    return with_outcome.select(
        "*", F.posexplode("members").alias("position", "member")
    ).selectExpr(
        "member.doc_id",
        "outcome.best.winner.doc_id AS keep_id",
        "outcome.size AS group_size",
        "position = 0 AND place = 1 AND outcome.best = struct(winner, salt) AS kept",
        "digest",
        "member.text_hash",
    )
