"""Deduplication and upserts that keep one row per key."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in the given sort order.

    Spark optimizes this pattern into a window group limit that also runs before the shuffle. Each task
    emits at most one row per key, so skewed keys add no extra cost.
    """
    row_number_col = "_place"
    while row_number_col in map(str.lower, df.columns):
        row_number_col += "_"
    ranked_df = df.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
    )
    return ranked_df.filter(f"{row_number_col} = 1").drop(row_number_col)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, sorting by `order_cols` descending with nulls last."""
    return first_per_key(df, keys, [F.desc(name) for name in order_cols])


def merge_latest(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    combiners: Mapping[str, Callable[[Column, Column], Column]] | None = None,
    *,
    summed: Sequence[str] = (),
    clustered_by: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Upsert `incoming_df` into `existing_df`, which has the same columns and one row per key, in a single shuffle.

    The latest incoming row for a key replaces the existing row only if it is strictly greater by `order_cols`.
    Columns in `combiners` are computed from the existing and incoming values, either of which may be null. Columns in
    `summed` are summed over all rows for the key.

    If `tasks` is set, the data is range-partitioned by `clustered_by`, which must be functionally dependent on the key,
    so the result can be written without repartitioning. Hot keys are then not pre-aggregated before the shuffle.
    """
    group_cols = [*clustered_by, key]
    is_new = F.col("_is_new")
    union_df = existing_df.withColumn("_is_new", F.lit(False)).union(
        incoming_df.select(*existing_df.columns, F.lit(True))
    )
    if tasks:
        union_df = union_df.repartitionByRange(tasks, *group_cols)
    row_struct = F.struct(*existing_df.columns)
    paired_df = union_df.groupBy(*group_cols).agg(
        F.first(F.when(~is_new, row_struct), ignorenulls=True).alias("old"),
        F.max_by(row_struct, F.when(is_new, F.struct(*order_cols))).alias("new"),
        *(F.sum(name).alias(name) for name in summed),
    )
    old_sort_key, new_sort_key = (
        ", ".join(f"{side}.`{name}`" for name in order_cols) for side in ("old", "new")
    )
    replace_condition = f"old IS NULL OR (new IS NOT NULL AND struct({new_sort_key}) > struct({old_sort_key}))"
    output_cols = {
        name: F.col(name if name in summed else f"kept.`{name}`")
        for name in existing_df.columns
    }
    for name, combiner in (combiners or {}).items():
        output_cols[name] = combiner(
            F.col(f"old.`{name}`"), F.col(f"new.`{name}`")
        ).alias(name)
    return paired_df.withColumn(
        "kept", F.expr(f"IF({replace_condition}, new, old)")
    ).select(*output_cols.values())
