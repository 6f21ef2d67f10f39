"""Incremental upserts of bronze batches into a silver table, avoiding a rebuild from the full history."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.feeds.spec import Feed
from carestrata.functions.keys import key_to_hex
from carestrata.operators.joins import BROADCAST_BYTES, lookup_join
from carestrata.operators.latest import merge_latest
from carestrata.operators.partitioning import estimate_task_count, reduce_skewed_keys
from carestrata.operators.sieve import KeyBloomFilter
from carestrata.plans.keyed_tables import KEY_BUCKETS, PARTITION_COLUMNS, KeyedTable
from carestrata.plans.silver import add_key_hash, require_parseable
from carestrata.sources.lakehouse import Layer
from carestrata.sources.scratch import materialize, stage_for_shuffle

Summary = Callable[[DataFrame, DataFrame], DataFrame]

_METADATA_COLUMNS = ("inserted_batch", "winning_batch", "rows_seen", *PARTITION_COLUMNS)


def get_merged_table_name(feed: Feed) -> str:
    """Return the name of the silver table that the feed's batches are merged into."""
    return f"{feed.name}_merged"


class MergedSilver:
    """An incrementally merged silver table with one row per key, matching a full rebuild regardless of batch order.

    Besides the business columns, each row stores its lineage (`source_file`, `loaded_at` and the raw `delivered`
    values, which determine precedence in later merges), `inserted_batch`, `winning_batch` and `rows_seen`. A merge
    reads and rewrites only the partitions containing the batch's keys, and compares only existing rows that may match.
    Those rows and the batch are shuffled once, as raw values with a binary key hash, and parsed afterwards.

    To avoid storing strings twice, a `delivered` field is null when its business column holds the same value.
    """

    def __init__(self, layer: Layer, feed: Feed, buckets: int = KEY_BUCKETS):
        self.feed = feed
        self._texts = {
            field.source: field.name
            for field in feed.fields
            if field.dtype == field.source_type == "string"
        }
        columns = {
            feed.hash_column: "string",
            **feed.types,
            "source_file": "string",
            "loaded_at": "timestamp",
            "delivered": f"struct<{','.join(f'{field.source}:{field.source_type}' for field in feed.fields)}>",
            "inserted_batch": "int",
            "winning_batch": "int",
            "rows_seen": "bigint",
        }
        self._keyed = KeyedTable(
            layer, get_merged_table_name(feed), feed, columns, buckets
        )
        self.table = self._keyed.table

    def read(self, *metadata_columns: str) -> DataFrame:
        """Read the key hash, business columns, lineage columns and the requested `metadata_columns`."""
        columns = [
            self.feed.hash_column,
            *self.feed.types,
            "source_file",
            "loaded_at",
            *metadata_columns,
        ]
        return self.table.read().select(*columns)

    def merge(
        self, bronze: DataFrame, batch_id: int, summarize: Summary | None = None
    ) -> None:
        """Upsert a batch in a single commit, inserting new keys and replacing superseded rows.

        Already merged batch IDs are skipped, so all IDs must come from a single stream or caller.
        `summarize` receives the affected partitions before and after the merge; its result is committed as the
        batch's companion.
        """
        if self.table.has_batch(batch_id):
            # The previous attempt may have failed before updating the catalog.
            self.table.declare()
            return
        feed = self.feed
        key = self.feed.hash_column
        incoming = stage_for_shuffle(self._placed(bronze))
        if feed.strict:
            require_parseable(self._winners(incoming), feed)
        existing, incoming_count = self._keyed.rows_beside(incoming)
        candidates = existing
        unchanged = existing.limit(0)
        if self.table.folder_counts():
            candidates, unchanged = KeyBloomFilter(
                incoming, [key], incoming_count, BROADCAST_BYTES
            ).split(existing)

        bronze_columns = self._origin()
        if list(bronze_columns) == feed.precedence:
            incoming = reduce_skewed_keys(incoming, incoming_count, key, self._winners)
        else:
            # Deduplicate first: within a batch, this feed ranks rows by columns that the table doesn't store.
            incoming = self._winners(incoming)
        binary_key, batch = F.unhex(key), F.lit(batch_id)
        merged = merge_latest(
            candidates.select(
                binary_key.alias(key),
                *(value.alias(name) for name, value in bronze_columns.items()),
                *_METADATA_COLUMNS,
            ),
            incoming.withColumns(
                {key: binary_key, "inserted_batch": batch, "winning_batch": batch}
            ),
            key,
            list(bronze_columns),
            {"inserted_batch": F.coalesce},
            summed=["rows_seen"],
            clustered_by=PARTITION_COLUMNS,
            tasks=estimate_task_count(incoming, 2 * incoming_count),
        ).withColumn(key, key_to_hex(F.col(key)))
        self._keyed.replace(
            unchanged,
            self._typed(merged),
            batch_id,
            summarize and partial(summarize, existing),
        )

    def withdraw(
        self, files: DataFrame, active_rows: DataFrame, summarize: Summary | None = None
    ) -> None:
        """Replace each row sourced from `files` with its key's highest-precedence bronze row in `active_rows`.

        Keys with no active row are deleted. Only the affected partitions are rewritten, in a single commit.
        A restored row has a null `winning_batch`, and its `rows_seen` still includes the withdrawn rows.
        See `merge` for `summarize`.
        """
        key = self.feed.hash_column
        history_columns = ["inserted_batch", "rows_seen"]
        removed = materialize(
            lookup_join(
                self.table.read(),
                files.toDF("source_file"),
                ["source_file"],
                "left_semi",
            )
        )
        candidates = lookup_join(
            self._placed(active_rows), removed.select(key), [key], "left_semi"
        )
        latest = (
            self._winners(candidates)
            .drop(*history_columns)
            .join(removed.select(key, *history_columns), key)
        )
        restored = materialize(
            self._typed(latest.withColumn("winning_batch", F.lit(None).cast("int")))
        )
        self._keyed.repair(
            removed, restored, [key], summarize and summarize(removed, restored)
        )

    def _placed(self, bronze: DataFrame) -> DataFrame:
        """Add the key hash, partition columns and an initial `rows_seen` of 1 to bronze rows."""
        feed = self.feed
        rows_seen = F.lit(1).cast("bigint").alias("rows_seen")
        columns = [
            feed.hash_column,
            *feed.precedence,
            rows_seen,
            *self._keyed.partition_values(),
        ]
        return add_key_hash(bronze, feed).select(*columns)

    def _winners(self, keyed_rows: DataFrame) -> DataFrame:
        group_columns = [self.feed.hash_column, *PARTITION_COLUMNS]
        return (
            keyed_rows.groupBy(*group_columns)
            .agg(
                F.max(F.struct(*self.feed.precedence)).alias("best"),
                F.sum("rows_seen").alias("rows_seen"),
            )
            .select(*group_columns, "best.*", "rows_seen")
        )

    def _origin(self) -> dict[str, Column]:
        """Return expressions that reconstruct a stored row's bronze columns, in precedence order."""
        feed = self.feed
        raw_values = {source: F.col("delivered")[source] for source in feed.sources}
        raw_values |= {
            source: F.coalesce(raw_values[source], name)
            for source, name in self._texts.items()
        }
        return {
            "load_timestamp": F.col("loaded_at"),
            "source_data": F.col("source_file"),
            **dict(
                zip(
                    feed.tie_values,
                    map(F.col, dict.fromkeys(feed.tie_breakers)),
                    strict=True,
                )
            ),
            **raw_values,
        }

    def _typed(self, latest_rows: DataFrame) -> DataFrame:
        feed = self.feed
        raw_values = {source: F.col(source) for source in feed.sources}
        raw_values |= {
            source: F.nullif(raw_values[source], feed.values[name])
            for source, name in self._texts.items()
        }
        return latest_rows.select(
            feed.hash_column,
            *feed.values.values(),
            F.col("source_data").alias("source_file"),
            F.col("load_timestamp").alias("loaded_at"),
            F.struct(
                *(value.alias(source) for source, value in raw_values.items())
            ).alias("delivered"),
            *_METADATA_COLUMNS,
        )
