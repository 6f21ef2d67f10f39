"""Alerts for high excess readmission ratios at rural hospitals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carestrata.feeds import READMISSION
from carestrata.functions.measures import is_finite
from carestrata.operators.joins import lookup_join
from carestrata.plans.keyed_tables import KEY_BUCKETS, PARTITION_COLUMNS, KeyedTable
from carestrata.plans.silver import clean_rows, add_key_hash, cast_to_silver_types
from carestrata.sources.lakehouse import Layer
from carestrata.sources.scratch import materialize
from carestrata.streaming.triggers import start_with_checkpoint_validation

_ALERT_KEY_TYPES = {
    "readmission_bk_hash": "string",
    "facility_id": "string",
    "excess_readmission_ratio": "float",
}
_HOSPITAL_COLUMN_TYPES = {
    "facility_name": "string",
    "state_code": "string",
    "bed_count": "int",
}


class ExcessAlerts:
    """Appends one alert per readmission key and ratio, tagged with its `raised_batch`.

    Alerts are deduplicated against the table itself, so duplicates are caught however late they arrive. Each batch
    scans only the partitions for its keys.
    """

    NAME = "excess_alerts"

    def __init__(
        self,
        layer: Layer,
        providers_df: DataFrame,
        min_ratio: float = 1.1,
        buckets: int = KEY_BUCKETS,
    ):
        rural_df = providers_df.filter(F.col("cbsa_urban_rural_ind_std") == "R")
        self._hospitals = materialize(
            rural_df.select(
                F.col("provider_number").alias("facility_id"), *_HOSPITAL_COLUMN_TYPES
            )
        )
        self._lowest_ratio = min_ratio
        column_types = {
            **_ALERT_KEY_TYPES,
            **_HOSPITAL_COLUMN_TYPES,
            "raised_batch": "int",
        }
        self._keyed = KeyedTable(layer, self.NAME, READMISSION, column_types, buckets)
        self.table = self._keyed.table

    def read(self) -> DataFrame:
        return self.table.read().select(*_ALERT_KEY_TYPES, *_HOSPITAL_COLUMN_TYPES)

    def start(self, bronze_df: DataFrame) -> StreamingQuery:
        ratio = F.col("excess_readmission_ratio")
        meets_threshold = is_finite(ratio) & (
            ratio >= F.lit(self._lowest_ratio).cast("float")
        )
        typed_df = cast_to_silver_types(
            add_key_hash(bronze_df, READMISSION),
            READMISSION,
            *self._keyed.partition_values(),
        )
        return start_with_checkpoint_validation(
            typed_df.filter(meets_threshold).select(
                *_ALERT_KEY_TYPES, *PARTITION_COLUMNS
            ),
            self.table,
            self._raise_new,
        )

    def retract_unfounded(self, active_bronze_df: DataFrame) -> None:
        """Delete alerts with no matching key and ratio in `active_bronze_df`. A later batch may raise them again."""
        active_keys_df = (
            clean_rows(active_bronze_df, READMISSION)
            .select(*_ALERT_KEY_TYPES)
            .distinct()
        )
        orphaned_df = materialize(
            self.table.read().join(active_keys_df, list(_ALERT_KEY_TYPES), "left_anti")
        )
        self._keyed.repair(orphaned_df, orphaned_df.limit(0), list(_ALERT_KEY_TYPES))

    def _raise_new(self, high_ratio_df: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            self.table.declare()
            return
        alerts_df = materialize(
            lookup_join(
                high_ratio_df.distinct(), self._hospitals, ["facility_id"], "inner"
            )
        )
        new_df = materialize(
            alerts_df.join(
                self._keyed.rows_beside(alerts_df)[0],
                list(_ALERT_KEY_TYPES),
                "left_anti",
            )
        )
        self._keyed.append(new_df.withColumn("raised_batch", F.lit(batch_id)), batch_id)
