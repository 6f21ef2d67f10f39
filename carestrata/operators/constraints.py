"""Checks for NOT NULL and UNIQUE constraints, which Parquet tables don't enforce."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(ValueError):
    """Raised when rows violate a table constraint."""


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls in the given columns, returning one (`column_name`, `null_rows`) row per column.

    The filter is pushed down to the Parquet scan, which skips row groups whose statistics show no nulls.
    """
    null_rows_df = df.filter(reduce(operator.or_, (F.isnull(name) for name in columns)))
    null_counts = null_rows_df.agg(
        *(F.count_if(F.isnull(name)).alias(name) for name in columns)
    )
    return null_counts.unpivot([], list(columns), "column_name", "null_rows")


def require_not_null(df: DataFrame, columns: Sequence[str]) -> None:
    if columns and (
        null_counts := dict(count_nulls(df, columns).filter("null_rows > 0").collect())
    ):
        raise ConstraintViolation(f"required columns hold nulls: {null_counts}")


def require_unique(df: DataFrame, key_col: str) -> None:
    duplicate = (
        df.groupBy(key_col).agg(F.count("*").alias("_uses")).filter("_uses > 1").first()
    )
    if duplicate is not None:
        raise ConstraintViolation(
            f"{key_col} must be unique, but {duplicate[0]!r} occurs {duplicate[1]} times"
        )
