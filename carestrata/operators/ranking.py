"""Exact ranks, running totals and quantiles in groups of any size.

A window function sorts each group in a single task, which fails when a group is a year or a whole table. These
operators first aggregate equal values, split the value range into slices of roughly equal size, sort each slice
independently, and add the totals of the preceding slices as an offset. Slice boundaries only affect load
balancing, not the results.

The input is scanned several times, so pass a stored or materialized DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestrata.operators.joins import lookup_join
from carestrata.operators.partitioning import get_shuffle_partitions

SLICE = "_slice"
_SLICES_PER_TASK = 4
_MAX_SLICES = 8192


def build_quantile_bucketizer(df: DataFrame, value_col: str) -> Bucketizer:
    """Build a Bucketizer that adds `SLICE`, splitting a numeric column into ranges with similar row counts."""
    num_slices = min(_SLICES_PER_TASK * get_shuffle_partitions(df), _MAX_SLICES)
    boundaries = df.approxQuantile(
        value_col, [i / num_slices for i in range(1, num_slices)], 0.5 / num_slices
    )
    return Bucketizer(
        splits=sorted({-math.inf, 0.0, *boundaries, math.inf}),
        inputCol=value_col,
        outputCol=SLICE,
    )


def compute_running_sums(
    df: DataFrame, group_cols: Sequence[str], order_col: str, weights: Sequence[str]
) -> DataFrame:
    """Compute running sums per group. Rows must be distinct in `order_col` and have a `SLICE` that increases with it.

    For each weight column `w`, adds `w_through` (sum up to and including the row) and `w_total` (group total).
    """
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy(SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_totals_df = df.groupBy(*group_cols, SLICE).agg(
        *(F.sum(name).alias(name) for name in weights)
    )
    offsets_df = slice_totals_df.select(
        *group_cols,
        SLICE,
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"{name}_through"
            )
            for name in weights
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in weights),
    )
    running_window = (
        Window.partitionBy(*group_cols, SLICE)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums_df = df.withColumns(
        {f"_{name}_within": F.sum(name).over(running_window) for name in weights}
    )
    return (
        lookup_join(
            local_sums_df, offsets_df, [*group_cols, SLICE], "inner", match_nulls=True
        )
        .withColumns(
            {
                f"{name}_through": F.expr(f"{name}_through + _{name}_within")
                for name in weights
            }
        )
        .drop(SLICE, *(f"_{name}_within" for name in weights))
    )


def compute_distribution(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weights: Mapping[str, Column],
) -> DataFrame:
    """Return one row per group and distinct number in `value_col`. Nulls are excluded and NaN is not allowed.

    Each weight `w` produces `w` (sum at this value), `w_through` (cumulative sum including this value) and
    `w_total` (group total).
    """
    non_null_df = df.filter(F.col(value_col).isNotNull())
    totals_df = non_null_df.groupBy(*group_cols, value_col).agg(
        *(F.sum(w).alias(name) for name, w in weights.items())
    )
    return compute_running_sums(
        build_quantile_bucketizer(non_null_df, value_col).transform(totals_df),
        group_cols,
        value_col,
        list(weights),
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weights: Mapping[str, Column],
) -> DataFrame:
    """Add the `compute_distribution` columns for each row's group and value. Tied rows get the same totals."""
    return lookup_join(
        df,
        compute_distribution(df, group_cols, value_col, weights),
        [*group_cols, value_col],
        match_nulls=True,
    )


def compute_exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with non-null values, containing `value_count` and each named quantile.

    The quantile for probability p is interpolated linearly at position p * (n - 1) of the n sorted values.
    """

    def value_at(index: str) -> str:
        return f"max(IF(n_through - n <= {index} AND {index} < n_through, `{value_col}`, NULL))"

    def quantile_expr(probability: float) -> Column:
        position = f"{probability!r}D * (n_total - 1)"
        lower = value_at(f"floor({position})")
        upper = value_at(f"ceil({position})")
        return F.expr(
            f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
        )

    return (
        compute_distribution(df, group_cols, value_col, {"n": F.lit(1)})
        .groupBy(*group_cols)
        .agg(
            F.max("n_total").alias("value_count"),
            *(quantile_expr(p).alias(name) for name, p in probabilities.items()),
        )
    )
