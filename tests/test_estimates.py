"""Tests that compare sketch estimates and column profiles with exact results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from carestrata.feeds import FEEDS, READMISSION
from carestrata.jobs import JOBS
from carestrata.plans.dataset import Dataset
from carestrata.quality import sketches
from tests.support import (
    assert_same_rows,
    expected,
    collect_records,
    collect_sorted_tuples,
)


def test_distinct_estimates_are_close_at_every_grain(spark, data_dir):
    groups = defaultdict(list)
    for row in collect_records(expected(data_dir, "clean_readmission")):
        if (state := row["state_code"]) is not None:
            year = row["load_timestamp"].year
            for group in [
                ("state_year", state, year),
                ("state", state, None),
                ("all", None, None),
            ]:
                groups[group].append(row)
    actual_rows = collect_sorted_tuples(
        JOBS["approx_distinct_facilities"](spark, data_dir)
    )
    assert Counter(row[:3] for row in actual_rows) == Counter(groups.keys())
    for *group, row_count, facility_estimate, key_estimate in actual_rows:
        rows = groups[tuple(group)]
        exact_counts = [
            len({row[column] for row in rows} - {None})
            for column in ("facility_id", "readmission_bk_hash")
        ]
        assert (row_count, [facility_estimate, key_estimate]) == (
            len(rows),
            pytest.approx(exact_counts, rel=0.03, abs=1),
        )


def test_hll_sketches_merge_across_loads(spark, messy_dir):
    bronze_df = Dataset(spark, messy_dir).bronze(READMISSION)
    first_sketches_df, second_sketches_df = (
        sketches.build_hll_sketches(split_df)
        for split_df in bronze_df.randomSplit([1.0, 1.0], seed=1)
    )
    merged_df, expected_df = (
        sketches.estimate_distinct_counts(df)
        for df in (
            first_sketches_df.union(second_sketches_df),
            sketches.build_hll_sketches(bronze_df),
        )
    )
    assert collect_sorted_tuples(
        merged_df.drop("key_estimate")
    ) == collect_sorted_tuples(expected_df.drop("key_estimate"))


def test_ratio_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for row in collect_records(expected(data_dir, "silver_readmission")):
        group, ratio = (row["performance_year"], row["condition_name"]), row[
            "excess_readmission_ratio"
        ]
        if None not in (*group, ratio) and math.isfinite(ratio):
            groups[group].append(ratio)
    actual_rows = collect_sorted_tuples(JOBS["approx_ratio_quantiles"](spark, data_dir))
    percentiles = (10, 25, 50, 75, 90, 99)
    assert [row[:3] for row in actual_rows] == [
        (*group, percentile) for group in sorted(groups) for percentile in percentiles
    ]
    for year, condition, percentile, count, estimate in actual_rows:
        ratios = groups[year, condition]
        assert count == len(ratios) and estimate in ratios
        assert (
            sum(ratio < estimate for ratio in ratios)
            <= (percentile / 100 + 0.002) * count + 1
        )
        assert (
            sum(ratio <= estimate for ratio in ratios)
            >= (percentile / 100 - 0.002) * count - 1
        )


def test_heavy_hitter_estimates_are_within_error_bounds(spark, data_dir):
    table = pq.read_table(
        f"{data_dir}/raw_readmission.parquet",
        columns=["facility_id", "facility_name", "state"],
    )
    exact_counts = Counter(
        item for row in table.to_pylist() for item in row.items() if item[1] is not None
    )
    heavy_hitters = collect_sorted_tuples(JOBS["approx_heavy_keys"](spark, data_dir))
    assert {row[:2] for row in heavy_hitters} >= {
        item for item, count in exact_counts.items() if count >= 0.01 * len(table)
    }
    for column, value, estimate, row_count in heavy_hitters:
        assert row_count == len(table) and exact_counts[column, value] >= 0.005 * len(
            table
        )
        assert abs(estimate - exact_counts[column, value]) <= 0.0025 * len(table)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = """CASE WHEN id % 100 = 0 THEN 'spread' WHEN id < 4100 THEN 'early'
                    WHEN id % 205 = 1 THEN 'light' ELSE string(id) END"""
    heavy_hitters = collect_sorted_tuples(
        sketches.find_heavy_hitters(
            spark.range(0, 400_000, 1, 9).selectExpr(f"{value_expr} AS v"), ["v"]
        )
    )
    assert {row[1]: row[2] for row in heavy_hitters} == pytest.approx(
        {"early": 4059, "spread": 4000}, abs=1000
    )


def test_column_profile(spark, data_dir):
    expected_rows = []
    for feed in FEEDS:
        table = expected(data_dir, f"silver_{feed.name}")
        for column in feed.types:
            values = table[column].drop_null().to_pylist()
            finite_values = [
                float(value)
                for value in values
                if type(value) in (int, float) and math.isfinite(value)
            ]
            expected_rows.append(
                {
                    "feed": feed.name,
                    "column_name": column,
                    "row_count": len(table),
                    "null_count": len(table) - len(values),
                    "distinct_count": len(
                        {value if value == value else "NaN" for value in values}
                    ),
                    "min_value": min(finite_values, default=None),
                    "max_value": max(finite_values, default=None),
                    "mean_value": (
                        math.fsum(finite_values) / len(finite_values)
                        if finite_values
                        else None
                    ),
                }
            )
    assert_same_rows(
        collect_records(JOBS["silver_column_profile"](spark, data_dir)), expected_rows
    )
