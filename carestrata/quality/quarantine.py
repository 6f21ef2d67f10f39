"""A strict silver load that quarantines invalid readmission rows instead of nulling their values."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.feeds import READMISSION
from carestrata.functions.parsing import NUMERIC_PATTERNS
from carestrata.functions.text import concat_matching_names, null_if_empty
from carestrata.operators.surrogate_keys import with_unique_keys
from carestrata.plans import silver
from carestrata.sources.lakehouse import Layer
from carestrata.sources.scratch import stage_for_shuffle

LOADED_TABLE = "readmission_strict"
QUARANTINE_TABLE = "readmission_quarantine"


def get_validation_errors() -> Column:
    """Return a bronze readmission row's comma-separated errors, or null if none. Suppressed values are valid."""
    parsed_cols = READMISSION.values
    parse_failures = (
        READMISSION.text(field.source).isNotNull() & parsed_cols[field.name].isNull()
        for field in READMISSION.fields
        if field.dtype in NUMERIC_PATTERNS
    )
    return concat_matching_names(
        {
            "no_facility": parsed_cols["facility_id"].isNull(),
            "no_condition": null_if_empty(parsed_cols["condition_code"]).isNull(),
            "no_period": parsed_cols["start_date"].isNull()
            | parsed_cols["end_date"].isNull(),
            "bad_number": reduce(operator.or_, parse_failures),
        }
    )


class ValidatedRows:
    """Accumulated bronze rows: invalid (`faulty`), valid (`faultless`) and latest valid per key (`winners`)."""

    def __init__(self) -> None:
        self._rows: DataFrame | None = None
        self.winners: DataFrame | None = None

    @property
    def faulty(self) -> DataFrame:
        return self._rows.filter("is_faulty")

    @property
    def faultless(self) -> DataFrame:
        return self._rows.filter("NOT is_faulty")

    def add(self, bronze: DataFrame) -> None:
        """Validate and append new rows, assigning each a unique `row_id`."""
        hashed_df = silver.add_key_hash(bronze, READMISSION, "rescued_data").withColumn(
            "faults", get_validation_errors()
        )
        max_row_id = (
            self._rows.agg(F.zeroifnull(F.max("row_id"))).first()[0]
            if self._rows
            else 0
        )
        metadata_cols = {
            "row_id": F.col("row_id") + max_row_id,
            "is_faulty": F.isnotnull("faults"),
        }
        new_df = stage_for_shuffle(
            with_unique_keys(hashed_df, "row_id").withColumns(metadata_cols),
            "is_faulty",
        )
        self._rows = self._rows.unionByName(new_df) if self._rows else new_df
        self.winners = self._winners_with(new_df.filter("NOT is_faulty"))

    def lenient_winners(self) -> DataFrame:
        """Return the latest row per key across both valid and invalid rows, as in the standard silver load."""
        return self._winners_with(self.faulty)

    def _winners_with(self, df: DataFrame) -> DataFrame:
        return silver.merge_latest_rows(
            self.winners, df.drop("rescued_data", "faults", "is_faulty"), READMISSION
        )


def load_with_quarantine(
    layer: Layer, bronze: DataFrame, validated: ValidatedRows | None = None
) -> DataFrame:
    """Overwrite LOADED_TABLE with the latest valid row per key, and QUARANTINE_TABLE with the invalid raw rows.

    Returns every bronze row in silver format with its `faults` and `outcome`: loaded, superseded or
    quarantined. Row IDs are assigned once, so only one of several identical rows is marked as loaded. Only
    valid rows, pruned to the columns the caller selects, are joined with the loaded row IDs.

    If `validated` holds rows from an earlier load, they are included and `bronze` is added to it in place.
    """
    feed = READMISSION
    validated = validated or ValidatedRows()
    validated.add(bronze)
    invalid_df = validated.faulty
    valid_df = validated.faultless
    latest_df = silver.cast_to_silver_types(validated.winners, feed, "row_id")
    layer.replace(QUARANTINE_TABLE, invalid_df.drop("row_id", "is_faulty"))
    silver.write_table(layer, feed, latest_df, name=LOADED_TABLE)

    labeled_df = valid_df.join(
        latest_df.selectExpr("row_id", "'loaded' AS outcome"), "row_id", "left"
    )
    outcomes_df = labeled_df.fillna({"outcome": "superseded"}).unionByName(
        invalid_df.withColumn("outcome", F.lit("quarantined"))
    )
    return silver.cast_to_silver_types(outcomes_df, feed, "outcome", "faults")
