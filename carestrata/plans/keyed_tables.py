"""Tables updated by business key, partitioned so that a small batch affects only a few partitions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carestrata.feeds.spec import Feed
from carestrata.sources.lakehouse import Layer
from carestrata.sources.tables import Companion, PartitionedTable

KEY_BUCKETS = 8
MOST_FOLDERS = 16
PARTITION_COLUMNS = ("key_year", "key_bucket")


class KeyedTable:
    """A table partitioned by the year in a feed's business key and by key hash range.

    The number of `buckets` per year is fixed when the table is first declared; later values are ignored.
    """

    def __init__(
        self,
        layer: Layer,
        name: str,
        feed: Feed,
        columns: Mapping[str, str],
        buckets: int = KEY_BUCKETS,
    ):
        buckets_file = layer.root / f"{name}/_buckets"
        if not buckets_file.exists():
            buckets_file.write_text(str(buckets))
        self._feed = feed
        self._buckets = int(buckets_file.read_text())
        column_types = {**columns, **dict.fromkeys(PARTITION_COLUMNS, "int")}
        schema = StructType.fromDDL(
            ", ".join(f"{column} {dtype}" for column, dtype in column_types.items())
        )
        self.table = layer.declare(
            PartitionedTable, name, schema, partition_by=PARTITION_COLUMNS
        )

    def partition_values(self) -> list[Column]:
        """Return the partition column expressions for bronze rows that have a key hash.

        The year is extracted from the hash input (defaulting to 0), so a key always maps to the same partition.
        """
        feed = self._feed
        year = (
            F.regexp_extract(feed.key_text, feed.key_year, 1).try_cast("int")
            if feed.key_year
            else F.lit(0)
        )
        hash_prefix = F.conv(F.substring(feed.hash_column, 1, 8), 16, 10).cast("bigint")
        bucket = F.shiftright(hash_prefix * self._buckets, 32).cast("int")
        return [F.zeroifnull(year).alias("key_year"), bucket.alias("key_bucket")]

    def rows_beside(self, incoming: DataFrame) -> tuple[DataFrame, int]:
        """Return the existing rows in the partitions affected by `incoming`, and the incoming row count."""
        row_counts = _count_rows_per_partition(incoming)
        return self.table.read(row_counts), sum(row_counts.values())

    def replace(
        self,
        unchanged: DataFrame,
        changed: DataFrame,
        batch_id: int,
        companion: Companion | None = None,
    ) -> None:
        """Overwrite the affected partitions without a shuffle; `changed` should already be clustered by partition."""
        self.table.replace_partitions(
            unchanged.unionByName(changed), batch_id, companion
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append rows. Existing rows are rewritten only to compact partitions spread across too many folders."""
        affected = _count_rows_per_partition(df).keys()
        folder_counts = self.table.folder_counts()
        fragmented = {
            partition
            for partition in affected
            if folder_counts[partition] >= MOST_FOLDERS
        }
        self.table.replace_partitions(
            _union_for_write(self.table.read(fragmented), df),
            batch_id,
            extended=affected - fragmented,
        )

    def repair(
        self,
        removed: DataFrame,
        added: DataFrame,
        join_keys: Sequence[str],
        companion: DataFrame | None = None,
    ) -> None:
        """Replace `removed` rows with `added` rows for the same keys in one commit, without consuming a batch ID."""
        affected = _count_rows_per_partition(removed).keys()
        if not affected:
            # A previous attempt may have failed before updating the catalog.
            self.table.declare()
            return
        unchanged = self.table.read(affected).join(
            removed, list(join_keys), "left_anti"
        )
        self.table.replace_partitions(
            _union_for_write(unchanged, added), None, companion, cleared=affected
        )


def _count_rows_per_partition(df: DataFrame) -> dict[tuple[int, ...], int]:
    return {
        tuple(partition): count
        for *partition, count in df.groupBy(*PARTITION_COLUMNS).count().collect()
    }


def _union_for_write(unchanged: DataFrame, changed: DataFrame) -> DataFrame:
    return unchanged.unionByName(changed.hint("rebalance", *PARTITION_COLUMNS))
