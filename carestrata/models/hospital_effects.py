"""Hospital effects adjusted for condition and year: ratio = hospital effect + cell level + noise.

A cell is a (condition, year) pair and its level is its fixed effect. Given the levels, a hospital's penalized
effect is sum(residuals) / (count + penalty). Substituting this back gives a linear system in the levels alone,
solved by conjugate gradient with one pass over the hospitals per iteration. The system has one unknown per cell,
so its size is bounded by the six conditions and four-digit years, regardless of the number of hospitals.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.operators.joins import lookup_join
from carestrata.plans.gold import rated_results
from carestrata.sources.inline import array_literal, create_inline_table
from carestrata.sources.scratch import materialize

_CELL_COLUMNS = ["condition_name", "performance_year"]
_TOLERANCE = 1e-12


def compute_adjusted_ratios(readmissions: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Return each hospital's raw mean ratio and adjusted ratio (overall mean plus hospital effect).

    `penalty` is the L2 regularization strength, which shrinks hospitals with few results toward the mean.
    """
    if penalty <= 0:
        raise ValueError("without a positive penalty the effects aren't unique")
    hospital_cells = materialize(
        rated_results(readmissions)
        .dropna(subset="condition_name")
        .groupBy("facility_id", *_CELL_COLUMNS)
        .agg(F.count("*").alias("n"), F.sum("ratio").alias("ratio_sum"))
    )
    cells = sorted(
        hospital_cells.groupBy(*_CELL_COLUMNS)
        .agg(F.sum("n").alias("n"), F.sum("ratio_sum").alias("ratio_sum"))
        .collect()
    )
    counts = np.array([cell.n for cell in cells], float)
    sums = np.array([cell.ratio_sum for cell in cells], float)
    indexed_cells = [
        (cell.condition_name, cell.performance_year, index)
        for index, cell in enumerate(cells)
    ]
    cell_index_df = create_inline_table(
        hospital_cells.sparkSession,
        indexed_cells,
        "condition_name string, performance_year int, cell int",
    )
    hospitals = materialize(
        lookup_join(hospital_cells, F.broadcast(cell_index_df), _CELL_COLUMNS)
        .groupBy("facility_id")
        .agg(
            F.sum("n").alias("measure_count"),
            F.sum("ratio_sum").alias("ratio_sum"),
            F.sort_array(F.collect_list(F.struct("cell", "n"))).alias("cells"),
        )
    )
    penalized_count = F.col("measure_count") + penalty

    def sum_by_cell(effect: Column) -> np.ndarray:
        """Sum a hospital-level value over the rows of each cell."""
        exploded_df = hospitals.withColumn("effect", effect).select(
            "effect", F.inline("cells")
        )
        totals = exploded_df.groupBy("cell").agg(F.sum(F.col("effect") * F.col("n")))
        return np.array([value for _, value in sorted(totals.collect())], float)

    def compute_hospital_effect(levels: np.ndarray) -> Column:
        return (F.col("ratio_sum") - _sum_levels(levels)) / penalized_count

    levels = sums / counts
    levels += _solve_conjugate_gradient(
        lambda direction: counts * direction
        - sum_by_cell(_sum_levels(direction) / penalized_count),
        -sum_by_cell(compute_hospital_effect(levels)),
        counts,
        _TOLERANCE * np.abs(levels).max(initial=1),
    )
    overall_mean = float(sums.sum() / max(counts.sum(), 1))
    return hospitals.select(
        "facility_id",
        "measure_count",
        (F.col("ratio_sum") / F.col("measure_count")).alias("raw_mean"),
        (overall_mean + compute_hospital_effect(levels)).alias("adjusted_ratio"),
    )


def _sum_levels(levels: np.ndarray) -> Column:
    """Sum the cell levels over a hospital's rows."""
    vector = array_literal(levels.tolist(), "array<double>")
    return F.aggregate(
        "cells",
        F.lit(0.0),
        lambda acc, entry: acc + entry["n"] * F.get(vector, entry["cell"]),
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve matvec(x) = rhs for a positive definite system, preconditioned by `diagonal`."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / diagonal
    while np.abs(residual / diagonal).max(initial=0) > tolerance:
        product = matvec(direction)
        residual_norm_sq = residual @ (residual / diagonal)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = (
            residual / diagonal
            + residual @ (residual / diagonal) / residual_norm_sq * direction
        )
    return solution
