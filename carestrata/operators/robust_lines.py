"""Huber regression of one column on another, fitted for all groups at once.

The loss is piecewise quadratic, so Newton's method reaches the minimum as soon as the inliers are identified.
It can overshoot before that, whereas iteratively reweighted least squares (IRLS) always reduces the loss but
converges slowly. Each iteration therefore tries several blends of the two and keeps the best for each group.
The coefficients stay in a DataFrame throughout, so the number of groups is not limited.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.functions.measures import slope
from carestrata.operators.joins import lookup_join
from carestrata.operators.latest import first_per_key
from carestrata.sources.scratch import materialize

# Contribution of outliers to the Hessian, from almost none (Newton) to full (IRLS).
_BLEND_FACTORS = (1e-9, 1e-6, 1e-4, 1e-3, 1e-2, 0.1, 0.3, 1.0)
_TOLERANCE = 1e-12


def fit_huber_lines(
    df: DataFrame, group_cols: Sequence[str], x_col: str, y_col: str, delta: float
) -> DataFrame:
    """Return `intercept`, `slope` and `total_loss` for each group where `x_col` varies. Scans `df` once per iteration.

    The loss for a residual r is r * r / 2 if |r| <= `delta`, and delta * (|r| - delta / 2) otherwise.
    """
    points_df = df.selectExpr(*group_cols, f"{x_col} AS x", f"{y_col} AS y").dropna(
        subset=["x", "y"]
    )
    # Parameterize each line by its slope and its `level` at the group's mean x to keep the equations well conditioned.
    candidates_df = (
        points_df.groupBy(*group_cols)
        .agg(
            F.avg("x").alias("centre"),
            F.avg("y").alias("level"),
            slope(F.col("x"), F.col("y")).alias("slope"),
        )
        .dropna(subset="slope")
        .selectExpr(
            *group_cols,
            "centre",
            "double('inf') AS loss_before",
            "array(struct(level, slope)) AS lines",
        )
    )
    results_df = None
    while True:
        best_df = materialize(
            _select_best_candidates(points_df, candidates_df, group_cols, delta)
        )
        converged_df = best_df.filter("is_final")
        results_df = (
            converged_df if results_df is None else results_df.union(converged_df)
        )
        if best_df.filter("NOT is_final").isEmpty():
            return results_df.selectExpr(
                *group_cols,
                "level - slope * centre AS intercept",
                "slope",
                "loss AS total_loss",
            )
        candidates_df = best_df.filter("NOT is_final").selectExpr(
            *group_cols,
            "centre",
            "loss AS loss_before",
            "transform(steps, step -> struct(level + step.up AS level, slope + step.tilt AS slope)) AS lines",
        )


def _select_best_candidates(
    points_df: DataFrame,
    candidates_df: DataFrame,
    group_cols: Sequence[str],
    delta: float,
) -> DataFrame:
    """Return each group's lowest-loss candidate, the `steps` to try next, and the `is_final` convergence flag."""
    delta_sql = f"{delta!r}D"
    residuals_df = (
        lookup_join(points_df, candidates_df, group_cols, "inner", match_nulls=True)
        .selectExpr(
            *group_cols,
            "centre",
            "loss_before",
            "x - centre AS dx",
            "y",
            "posexplode(lines) AS (number, line)",
        )
        .selectExpr(
            "*", "line.level", "line.slope", "y - line.level - line.slope * dx AS r"
        )
        .selectExpr(
            "*",
            f"greatest(-{delta_sql}, least({delta_sql}, r)) AS pull",
            f"double(abs(r) <= {delta_sql}) AS near",
            f"IF(abs(r) <= {delta_sql}, 0D, {delta_sql} / abs(r)) AS far",
        )
    )
    powers = ("1", "dx", "dx * dx")
    sums_df = residuals_df.groupBy(
        *group_cols, "centre", "loss_before", "number", "level", "slope"
    ).agg(
        F.expr("sum(pull * (r - pull / 2)) AS loss"),
        *(
            F.expr(f"sum(pull * {power}) AS pull{i}")
            for i, power in enumerate(powers[:2])
        ),
        *(
            F.expr(f"sum({weight} * {power}) AS {weight}{i}")
            for weight in ("near", "far")
            for i, power in enumerate(powers)
        ),
    )
    steps_sql = f"filter(array({', '.join(map(_build_step_sql, _BLEND_FACTORS))}), step -> abs(step.up + step.tilt) < double('inf'))"
    # The dot product of the gradient and a step bounds how much that step can reduce the loss.
    can_improve = f"exists(steps, step -> pull0 * step.up + pull1 * step.tilt > {_TOLERANCE}D * loss)"
    return (
        first_per_key(sums_df, group_cols, ["loss", "number"])
        .withColumn("steps", F.expr(steps_sql))
        .withColumn("is_final", F.expr(f"NOT (loss < loss_before AND {can_improve})"))
    )


def _build_step_sql(blend: float) -> str:
    """Build SQL that solves the 2x2 system for the update step, using the blended Hessian."""
    h0, h1, h2 = (f"(near{i} + {blend!r}D * far{i})" for i in range(3))
    determinant = f"{h0} * {h2} - {h1} * {h1}"
    return (
        f"struct(try_divide({h2} * pull0 - {h1} * pull1, {determinant}) AS up,"
        f" try_divide({h0} * pull1 - {h1} * pull0, {determinant}) AS tilt)"
    )
