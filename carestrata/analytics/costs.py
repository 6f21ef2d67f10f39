"""Cost estimates for excess readmissions, based on each hospital's average payment per stay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.analytics.hospitals import scaled_excess_readmissions
from carestrata.functions.measures import positive_or_null, total
from carestrata.operators.latest import latest_per_key

_HOSPITAL_YEAR_KEYS = ["facility_id", "performance_year"]
_STATEMENT_KEYS = [*_HOSPITAL_YEAR_KEYS, "condition_code"]


def get_latest_statements(payments: DataFrame) -> DataFrame:
    """Return the latest payment statement per hospital, year and condition, dropping rows with null keys."""
    return latest_per_key(
        _group_by_condition(payments).dropna(subset=_STATEMENT_KEYS),
        _STATEMENT_KEYS,
        ["reported_at", "payment_id"],
    )


def compute_excess_costs(readmissions: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute payments, dual-eligible share, excess readmissions and their cost per hospital and year.

    Excess readmissions without a valid payment per stay are reported as unpriced. Both inputs are reduced
    to one row per hospital, year and condition before the join.
    """
    scaled_excess = (
        _group_by_condition(readmissions)
        .select(*_STATEMENT_KEYS, scaled_excess_readmissions())
        .dropna(subset=[*_HOSPITAL_YEAR_KEYS, "points"])
    )
    excess_totals = scaled_excess.groupBy(_STATEMENT_KEYS).agg(
        (F.sum("points") / 100).alias("excess")
    )
    stays, dual_stays, payment_cents, excess = map(
        F.col, ("stays", "dual_stays", "payment_cents", "excess")
    )
    has_valid_stays = (stays > 0) & dual_stays.between(0, stays)
    payment_per_stay = positive_or_null(payment_cents) / 100 / positive_or_null(stays)
    return (
        get_latest_statements(payments)
        .join(excess_totals, _STATEMENT_KEYS, "full")
        .groupBy(_HOSPITAL_YEAR_KEYS)
        .agg(
            (total(payment_cents.cast("decimal(20, 0)")).cast("double") / 100).alias(
                "payments"
            ),
            (
                F.sum(F.when(has_valid_stays, dual_stays))
                / F.sum(F.when(has_valid_stays, stays))
            ).alias("dual_share"),
            total(excess).alias("excess_readmissions"),
            total(excess * payment_per_stay).alias("excess_cost"),
            total(F.when(payment_per_stay.isNull(), excess)).alias(
                "unpriced_readmissions"
            ),
        )
    )


def _group_by_condition(df: DataFrame) -> DataFrame:
    """Normalize the hip/knee condition code, since the two sources adopted the newer code in different years."""
    return df.replace("THA/TKA", "HIP-KNEE", "condition_code")
