"""Change tracking for published values that were revised by later loads."""

from __future__ import annotations

from datetime import datetime
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestrata.feeds import MEDICARE, READMISSION, Feed
from carestrata.functions.instants import utc_date
from carestrata.functions.keys import key_to_hex
from carestrata.operators.timeline import Timeline
from carestrata.plans.silver import clean_rows, get_current_rows, deduplicate_per_load

_PUBLISHED_METRICS = {
    "ratio": "excess_readmission_ratio",
    "discharges": "number_of_discharges",
    "readmissions": "number_of_readmissions",
}


def get_rows_as_of(bronze: DataFrame, feed: Feed, as_of: datetime) -> DataFrame:
    """Return the latest row per key among rows loaded strictly before `as_of`."""
    return get_current_rows(bronze.filter(F.col("load_timestamp") < as_of), feed)


def with_change_columns(before: DataFrame, after: DataFrame, feed: Feed) -> DataFrame:
    """Add `change_type` and a `previous` struct of prior values to the refreshed silver rows in `after`."""
    key = feed.hash_column
    values = F.struct(*feed.types)
    previous = F.col("previous")
    change_type = (
        F.when(previous.isNull(), "inserted")
        .when(previous == values, "unchanged")
        .otherwise("updated")
    )
    previous_rows = before.select(F.unhex(key).alias(key), values.alias("previous"))
    joined = after.withColumn(key, F.unhex(key)).join(previous_rows, key, "left")
    return joined.withColumns({key: key_to_hex(F.col(key)), "change_type": change_type})


def classify_withdrawal_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify each result that was current before a withdrawal as `kept`, `restored` from another file or `removed`."""

    def select_metrics(
        snapshot: DataFrame, suffix: str, *extra_columns: str
    ) -> DataFrame:
        return snapshot.selectExpr(
            READMISSION.hash_column,
            *extra_columns,
            f"source_data AS file_{suffix}",
            f"excess_readmission_ratio AS ratio_{suffix}",
            f"number_of_readmissions AS readmissions_{suffix}",
        )

    joined = select_metrics(before, "before", "facility_id").join(
        select_metrics(after, "after"), READMISSION.hash_column, "left"
    )
    outcome = F.when(F.isnull("file_after"), "removed").when(
        F.expr("file_after = file_before"), "kept"
    )
    return joined.select(
        *joined.columns[:2],
        outcome.otherwise("restored").alias("outcome"),
        *joined.columns[2:],
    )


def compare_spending_snapshots(bronze: DataFrame, as_of: datetime) -> DataFrame:
    """Compare rates and payments in the `as_of` spending snapshot with their current values."""

    def build_metric_exprs(suffix: str) -> list[str]:
        return [
            f"acute_readmission_pct AS rate_{suffix}",
            f"standardized_medicare_payment_per_capita AS payment_{suffix}",
        ]

    lineage_exprs = ["source_data AS source_file", "load_timestamp AS loaded_at"]
    snapshot = get_rows_as_of(bronze, MEDICARE, as_of)
    historical = snapshot.selectExpr(
        MEDICARE.hash_column, *MEDICARE.key, *lineage_exprs, *build_metric_exprs("then")
    )
    current = get_current_rows(bronze, MEDICARE).selectExpr(
        MEDICARE.hash_column, *build_metric_exprs("now")
    )
    is_restated = F.expr(
        "NOT (rate_then <=> rate_now AND payment_then <=> payment_now)"
    )
    return historical.join(current, MEDICARE.hash_column).withColumn(
        "is_restated", is_restated
    )


def find_restatements(bronze: DataFrame) -> DataFrame:
    """Return one row per result and load in which the ratio, discharges or readmissions changed."""
    timeline = Timeline(bronze, READMISSION.hash_column, "load_timestamp")
    published_values = F.struct(
        "load_timestamp", "is_excess_readmission", *_PUBLISHED_METRICS.values()
    )
    loads = timeline.with_lag(
        deduplicate_per_load(bronze, READMISSION), "previous", published_values
    )
    unchanged_predicate = " AND ".join(
        f"previous.{name} <=> {name}" for name in _PUBLISHED_METRICS.values()
    )
    old_new_exprs = [
        (f"previous.{name} AS old_{alias}", f"{name} AS new_{alias}")
        for alias, name in _PUBLISHED_METRICS.items()
    ]
    return loads.filter(
        f"previous IS NOT NULL AND NOT ({unchanged_predicate})"
    ).selectExpr(
        READMISSION.hash_column,
        "load_timestamp",
        "previous.load_timestamp AS previous_load",
        "facility_id",
        *chain.from_iterable(old_new_exprs),
        "(previous.is_excess_readmission != is_excess_readmission) IS TRUE AS flag_flipped",
    )


def compute_arrival_lags(bronze: DataFrame) -> DataFrame:
    """Count results by period end year and by the lag in calendar months from period end to first load.

    `arrived_share` is the cumulative share of the year's results, showing when a year is complete enough to report.
    """
    first_seen = (
        clean_rows(bronze, READMISSION)
        .dropna(subset="end_date")
        .groupBy(READMISSION.hash_column, "end_date")
        .agg(utc_date(F.min("load_timestamp")).alias("arrived"))
    )
    lag_months = F.expr(
        "12 * (year(arrived) - year(end_date)) + month(arrived) - month(end_date) AS lag_months"
    )
    lag_counts = first_seen.groupBy(
        F.year("end_date").alias("period_year"), lag_months
    ).agg(F.count("*").alias("results"))
    year_window = Window.partitionBy("period_year")
    result_count = F.sum("results")
    return lag_counts.withColumn(
        "arrived_share",
        result_count.over(year_window.orderBy("lag_months"))
        / result_count.over(year_window),
    )
