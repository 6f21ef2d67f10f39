"""Time-ordered lag, lead and running sums that scale to any number of rows per key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestrata.operators.ranking import (
    SLICE,
    compute_running_sums,
    build_quantile_bucketizer,
)

ROWS_PER_WINDOW = 10_000

_MICROS = "_micros"


class Timeline:
    """Window functions for DataFrames with at most one row per key and timestamp, using timestamps from `source_df`.

    The distinct timestamp count bounds the rows per key, so it is estimated first. If it is small, as is typical
    for load timestamps, each key is a single window partition. Otherwise the time range is split into slices that
    are processed independently, and only the first and last row of each slice are windowed across slices.
    """

    def __init__(self, source_df: DataFrame, key: str, timestamp_col: str):
        self._key, self._moment = key, timestamp_col
        micros_df = source_df.select(F.unix_micros(timestamp_col).alias(_MICROS))
        needs_slicing = (
            micros_df.agg(F.approx_count_distinct(_MICROS)).first()[0] > ROWS_PER_WINDOW
        )
        self._slicer = (
            build_quantile_bucketizer(micros_df, _MICROS) if needs_slicing else None
        )

    def with_lag(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add `value` from the key's previous row, or null for its first row."""
        return self._with_neighbour(df, output_col, value, 1)

    def with_lead(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add `value` from the key's next row, or null for its last row."""
        return self._with_neighbour(df, output_col, value, -1)

    def with_sums(self, df: DataFrame, weights: Mapping[str, Column]) -> DataFrame:
        """For each weight `w`, add its running sum as `w_through` and its per-key total as `w_total`."""
        if self._slicer:
            sliced_df = self._sliced(df).withColumns(dict(weights))
            return compute_running_sums(
                sliced_df, [self._key], self._moment, list(weights)
            ).drop(*weights)
        key_window = Window.partitionBy(self._key)
        windows = {"through": key_window.orderBy(self._moment), "total": key_window}
        return df.withColumns(
            {
                f"{name}_{suffix}": F.sum(w).over(window)
                for suffix, window in windows.items()
                for name, w in weights.items()
            }
        )

    def _with_neighbour(
        self, df: DataFrame, output_col: str, value: Column, offset: int
    ) -> DataFrame:
        if not self._slicer:
            return df.withColumn(output_col, F.lag(value, offset).over(self._window()))
        slice_window = self._window(SLICE)
        has_neighbour, has_opposite = (
            F.lag(F.lit(True), n, False).over(slice_window) for n in (offset, -offset)
        )
        sliced_df = self._sliced(df).withColumns(
            {
                output_col: F.lag(value, offset).over(slice_window),
                "_found": has_neighbour,
                "_inner_slice": F.when(has_neighbour & has_opposite, F.col(SLICE)),
            }
        )
        cross_slice_value = F.lag(value, offset).over(self._window("_inner_slice"))
        return sliced_df.select(
            *df.columns,
            F.when(F.col("_found"), F.col(output_col))
            .otherwise(cross_slice_value)
            .alias(output_col),
        )

    def _window(self, *partition_cols: str):
        return Window.partitionBy(self._key, *partition_cols).orderBy(self._moment)

    def _sliced(self, df: DataFrame) -> DataFrame:
        return self._slicer.transform(
            df.withColumn(_MICROS, F.unix_micros(self._moment))
        ).drop(_MICROS)
