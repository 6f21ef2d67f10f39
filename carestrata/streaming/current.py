"""Incremental updates of silver tables and their aggregates from a bronze stream.

Corrections can arrive years late, so there is no watermark. State lives in the silver table itself rather than
in a state store, which would retain a second copy of every key indefinitely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carestrata.feeds import READMISSION
from carestrata.functions.measures import total
from carestrata.plans.gold import UNKNOWN_CONDITION
from carestrata.plans.incremental import MergedSilver
from carestrata.plans.keyed_tables import KEY_BUCKETS
from carestrata.sources.lakehouse import Lakehouse
from carestrata.sources.tables import SnapshotTable
from carestrata.streaming.triggers import start_with_checkpoint_validation

_GROUP_COLUMNS = ("performance_year", "condition_name")


def start_merging(bronze: DataFrame, merged: MergedSilver) -> StreamingQuery:
    """Upsert each micro-batch of a bronze stream into a silver table."""
    return start_with_checkpoint_validation(bronze, merged.table, merged.merge)


def condition_totals(readmissions_df: DataFrame) -> DataFrame:
    """Aggregate measure counts, excess counts, readmissions and discharges by year and condition."""
    return (
        readmissions_df.dropna(subset="performance_year")
        .fillna({"condition_name": UNKNOWN_CONDITION})
        .groupBy(*_GROUP_COLUMNS)
        .agg(
            F.count("*").alias("measure_count"),
            F.count_if("is_excess_readmission").alias("excess_count"),
            total("number_of_readmissions").alias("readmissions"),
            total("number_of_discharges").alias("discharges"),
        )
    )


class ConditionTotals:
    """Maintains a gold table of `condition_totals` over the current record for each key.

    Each batch adds its upserted records and subtracts those they replace. The updated totals are committed atomically
    with the merge, so every batch is counted exactly once. The gold table is a copy of the latest committed totals.
    """

    NAME = "condition_totals"

    def __init__(self, lakehouse: Lakehouse, buckets: int = KEY_BUCKETS):
        self.winners = MergedSilver(lakehouse.silver, READMISSION, buckets)
        schema = condition_totals(self.winners.table.read(partitions=[])).schema
        self.table = lakehouse.gold.declare(SnapshotTable, self.NAME, schema)

    def read(self) -> DataFrame:
        return self.table.read()

    def start(self, bronze: DataFrame) -> StreamingQuery:
        return start_with_checkpoint_validation(bronze, self.winners.table, self.update)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.winners.merge(batch_df, batch_id, self._moved)
        self.table.replace(self._committed())

    def withdraw(self, files_df: DataFrame, active_bronze_df: DataFrame) -> None:
        """Retract the given files' records from the totals and add their replacements from `active_bronze_df`."""
        self.winners.withdraw(files_df, active_bronze_df, self._moved)
        self.table.replace(self._committed())

    def _committed(self) -> DataFrame:
        """Return the totals committed with the last merge, or recompute them from silver if there are none."""
        return self.winners.table.companion(self.table.schema) or condition_totals(
            self.winners.read()
        )

    def _moved(self, before_df: DataFrame, after_df: DataFrame) -> DataFrame:
        metrics = [
            name for name in self.table.schema.names if name not in _GROUP_COLUMNS
        ]
        negated_df = condition_totals(before_df).select(
            *_GROUP_COLUMNS, *(-F.col(name) for name in metrics)
        )
        signed_df = (
            self._committed().union(condition_totals(after_df)).union(negated_df)
        )
        return (
            signed_df.groupBy(*_GROUP_COLUMNS)
            .agg(*(F.sum(name).alias(name) for name in metrics))
            .filter("measure_count > 0")
        )
