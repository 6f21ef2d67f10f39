"""Helpers for selecting `doc_id` and `text`, and for filtering full rows by an operator's keep/drop decisions.

Decisions are keyed by `doc_id` and `text_hash`, so ids may be duplicated or null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.operators.latest import first_per_key
from carestrata.sources.scratch import stored

BROADCAST_KEY_BYTES = 16 << 20

_KEY_OVERHEAD_BYTES = 48


def encode_utf8(column: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def text_hash(text: Column | str = "text") -> Column:
    return F.xxhash64(text).alias("text_hash")


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id`, `text_hash` and `text` as bytes. All other input columns are dropped, regardless of name."""
    return documents.select("doc_id", text_hash(), encode_utf8("text").alias("text"))


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose key is not in `rejected`, preserving all columns."""
    return _join_on_document_keys(
        documents,
        stored(rejected.select("doc_id", "text_hash").distinct()),
        "left_anti",
    )


def filter_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked `kept`, deduplicated by `doc_id` and `text`."""
    decisions_by_key = decisions.groupBy("doc_id", "text_hash").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_keys = stored(decisions_by_key.filter("NOT kept OR rows > 1"))
    unaffected = _join_on_document_keys(documents, affected_keys, "left_anti")
    if affected_keys.filter("kept").isEmpty():
        return unaffected
    duplicates = _join_on_document_keys(
        documents, affected_keys.filter("kept"), "left_semi"
    )
    return unaffected.union(
        first_per_key(duplicates, ["doc_id", "text"], [F.to_json(F.struct("*"))])
    )


def _join_on_document_keys(
    documents: DataFrame, lookup: DataFrame, how: str
) -> DataFrame:
    """Join on `doc_id` and `text_hash`, broadcasting the keys when small enough to avoid shuffling the texts."""
    estimated_bytes = (
        lookup.agg(
            F.sum(F.octet_length(encode_utf8("doc_id")) + _KEY_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    keys = lookup.select(F.struct("doc_id", "text_hash").alias("key"))
    join_key = F.struct(documents["doc_id"], text_hash(documents["text"]))
    return documents.join(
        F.broadcast(keys) if estimated_bytes <= BROADCAST_KEY_BYTES else keys,
        join_key == keys["key"],
        how,
    )
