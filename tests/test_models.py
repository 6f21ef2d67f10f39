"""Validate the models against reference solutions or by their error on held-out data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from carestrata.analytics.spending import PAYMENT_COLUMN
from carestrata.jobs import JOBS
from carestrata.models import counties, prediction, rural_gap
from carestrata.plans.dataset import Dataset
from carestrata.sources.inline import create_inline_table
from carestrata.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    expected,
    collect_records,
    collect_sorted_tuples,
)


def table(data_dir: str, name: str, *non_null_columns: str) -> pd.DataFrame:
    return expected(data_dir, name).to_pandas().dropna(subset=list(non_null_columns))


def result(spark, data_dir: str, job: str) -> pd.DataFrame:
    return JOBS[job](spark, data_dir).toArrow().to_pandas()


def compute_mean_squared_errors(actual: pd.Series, *predictions) -> list[float]:
    return [((predicted - actual) ** 2).mean() for predicted in predictions]


def test_hospital_effects_match_penalized_least_squares_solution(spark, data_dir):
    input_pdf = table(data_dir, "rated_results", "condition_name")
    actual_pdf = (
        result(spark, data_dir, "hospital_adjusted_effects")
        .set_index("facility_id")
        .sort_index()
    )
    hospital_dummies = pd.get_dummies(input_pdf.facility_id, dtype=float)
    assert list(actual_pdf.index) == list(hospital_dummies.columns)
    condition_year_dummies = pd.get_dummies(
        input_pdf.condition_name + input_pdf.performance_year.astype(str), dtype=float
    )
    design = np.hstack([hospital_dummies, condition_year_dummies])
    penalty = np.diag(5.0 * (np.arange(design.shape[1]) < len(actual_pdf)))
    effects = np.linalg.solve(design.T @ design + penalty, design.T @ input_pdf.ratio)[
        : len(actual_pdf)
    ]
    assert actual_pdf.adjusted_ratio.to_numpy() == pytest.approx(
        input_pdf.ratio.mean() + effects, abs=1e-9
    )
    assert actual_pdf.raw_mean.to_numpy() == pytest.approx(
        input_pdf.groupby("facility_id").ratio.mean().to_numpy()
    )
    assert list(actual_pdf.measure_count) == list(hospital_dummies.sum())


def test_expected_spending_matches_least_squares_fit(spark, data_dir):
    input_pdf = table(
        data_dir, "county_years", PAYMENT_COLUMN, *counties.SPENDING_FEATURES
    )
    actual_pdf = result(spark, data_dir, "county_spending_model").merge(
        input_pdf, how="outer", validate="1:1"
    )
    features = actual_pdf[list(counties.SPENDING_FEATURES)].astype(float)
    design = np.column_stack([np.ones(len(input_pdf)), features - features.mean()])
    fitted = design @ np.linalg.lstsq(design, actual_pdf[PAYMENT_COLUMN])[0]
    assert actual_pdf.expected_payment.to_numpy() == pytest.approx(fitted, rel=1e-9)
    assert actual_pdf.spending_index.to_numpy() == pytest.approx(
        actual_pdf[PAYMENT_COLUMN].to_numpy() / fitted
    )


def test_medicaid_regressions_converge_to_zero_gradient(spark, data_dir):
    by_year = table(
        data_dir, "county_years", "dual_eligible_pct", "acute_readmission_pct"
    ).groupby("performance_year")
    actual = collect_sorted_tuples(JOBS["robust_medicaid_slope"](spark, data_dir))
    assert [row[:2] for row in actual] == list(by_year.size().items())
    for year, _, intercept, slope, total_loss in actual:
        x = by_year.get_group(year).dual_eligible_pct
        y = by_year.get_group(year).acute_readmission_pct
        if len(x) < 3 or x.nunique() == 1:
            assert (intercept, slope, total_loss) == (None, None, None)
            continue
        residuals = y - intercept - slope * x
        clipped_residuals = residuals.clip(-0.01, 0.01)
        assert (clipped_residuals.sum(), clipped_residuals @ x) == pytest.approx(
            (0, 0), abs=1e-6
        )
        losses = np.where(
            abs(residuals) <= 0.01, residuals**2 / 2, 0.01 * (abs(residuals) - 0.005)
        )
        assert total_loss == pytest.approx(losses.sum())


def test_medicaid_regression_requires_three_counties_and_two_distinct_shares(spark):
    points = [
        (2020, 0.1, 0.1),
        (2020, 0.2, 0.3),
        (2022, None, 0.1),
        *((2021, 0.1, y) for y in (0.1, 0.2, 0.3)),
    ]
    df = create_inline_table(
        spark,
        points,
        "performance_year int, dual_eligible_pct double, acute_readmission_pct double",
    )
    assert collect_sorted_tuples(counties.fit_medicaid_regressions(df)) == [
        (2020, 2, None, None, None),
        (2021, 3, None, None, None),
    ]


def test_peer_clusters_converge_with_lower_inertia_than_quintiles(spark, data_dir):
    features = list(counties.PEER_FEATURES)
    latest_pdf = (
        table(data_dir, "county_years", *features)
        .sort_values("performance_year")
        .groupby("county_code")
        .tail(1)
    )
    actual_pdf = result(spark, data_dir, "county_peer_clusters").merge(
        latest_pdf, how="outer", validate="1:1"
    )
    assert len(actual_pdf) == len(latest_pdf) and sorted(
        set(actual_pdf.cluster_id)
    ) == list(range(min(5, len(latest_pdf))))
    if len(latest_pdf):
        points = (actual_pdf[features] - actual_pdf[features].mean()) / actual_pdf[
            features
        ].std(ddof=0)
        distances = (
            (
                points.to_numpy()[:, None]
                - points.groupby(actual_pdf.cluster_id).mean().to_numpy()
            )
            ** 2
        ).sum(axis=2)
        assert actual_pdf.squared_distance.to_numpy() == pytest.approx(
            distances[actual_pdf.index, actual_pdf.cluster_id]
        )
        assert (distances.argmin(axis=1) == actual_pdf.cluster_id).mean() >= 0.99
        quintiles = (
            (points.dual_eligible_pct.rank(method="first") - 1) * 5 // len(points)
        )
        assert (
            actual_pdf.squared_distance.sum()
            < ((points - points.groupby(quintiles).transform("mean")) ** 2).sum().sum()
        )


def test_bootstrap_intervals_match_normal_approximation(spark, data_dir):
    rated_pdf = table(data_dir, "gold_readmission_fact", "ratio")
    input_pdf = rated_pdf.query(
        "area_type != 'unknown' and condition_name != 'Unknown'"
    )
    mean_ratios = input_pdf.groupby(
        ["condition_name", "area_type", "facility_id"]
    ).ratio.mean()
    actual = collect_sorted_tuples(JOBS["bootstrap_rural_gap"](spark, data_dir))
    assert [row[0] for row in actual] == sorted(set(input_pdf.condition_name))
    for condition, rural_count, urban_count, gap, ci_lower, ci_upper in actual:
        rural = mean_ratios[condition, "rural"]
        urban = mean_ratios[condition, "urban"]
        assert (rural_count, urban_count, gap) == (
            len(rural),
            len(urban),
            pytest.approx(rural.mean() - urban.mean()),
        )
        assert ci_lower < gap < ci_upper
        if min(rural_count, urban_count) >= 30:
            std_error = (
                rural.var(ddof=0) / len(rural) + urban.var(ddof=0) / len(urban)
            ) ** 0.5
            assert (ci_lower, ci_upper) == pytest.approx(
                (gap - 1.96 * std_error, gap + 1.96 * std_error), abs=0.5 * std_error
            )


def test_bootstrap_does_not_depend_on_partitioning(spark, messy_dir):
    results_df = Dataset(spark, messy_dir).results
    assert_same_rows(
        *(
            collect_records(
                rural_gap.compute_bootstrap_intervals(
                    results_df.repartition(num_partitions)
                )
            )
            for num_partitions in (1, 5)
        )
    )


def test_matching_controls_for_hospital_size_and_medicaid_share(spark):
    """Matching recovers the true rural effect of 0.02 when small size and high Medicaid share also raise the ratio."""
    profile_counts = {
        ("rural", 20, 0.31): 6,
        ("rural", 300, 0.11): 2,
        ("rural", 25, 0.31): 1,
        ("rural", 5000, None): 1,
    }
    profile_counts |= {
        ("urban", 20, 0.31): 2,
        ("urban", 300, 0.11): 9,
        ("urban", 20, 0.11): 4,
        ("unknown", 20, 0.31): 3,
    }
    hospitals = [
        profile for profile, count in profile_counts.items() for _ in range(count)
    ]
    ratios = [
        0.9
        + 0.02 * (area == "rural")
        + 0.1 * (beds < 100)
        + 0.05 * (dual_share == 0.31)
        for area, beds, dual_share in hospitals
    ]
    fact_df = create_inline_table(
        spark,
        [
            (str(i), 2020, "Pneumonia", 10, ratios[i], *profile)
            for i, profile in enumerate(hospitals)
        ],
        "facility_id string, performance_year int, condition_name string, number_of_discharges int, ratio double, "
        "area_type string, bed_count int, dual_eligible_pct double",
    )
    (actual,) = rural_gap.matched_gap(fact_df).collect()
    raw_gap = np.mean(ratios[:10]) - np.mean(ratios[10:25])
    assert (actual.rural_hospitals, actual.urban_hospitals, actual.matched_rural) == (
        10,
        15,
        9,
    )
    assert (
        actual.raw_gap,
        actual.matched_gap,
        actual.share_remaining,
    ) == pytest.approx((raw_gap, 0.02, 0.02 / raw_gap))
    assert actual.dual_share_gap == pytest.approx(0) and actual.standard_error > 0


def test_matching_reports_unadjusted_gap(spark, data_dir):
    input_pdf = table(
        data_dir, "gold_readmission_fact", "ratio", "performance_year"
    ).query("area_type != 'unknown'")
    mean_ratios = input_pdf.groupby(
        ["performance_year", "area_type", "facility_id"]
    ).ratio.mean()
    actual = JOBS["rural_effect_matched"](spark, data_dir).collect()
    assert sorted(row.performance_year for row in actual) == sorted(
        set(input_pdf.performance_year)
    )
    for row in actual:
        rural, urban = (
            mean_ratios[row.performance_year, area_type]
            for area_type in ("rural", "urban")
        )
        assert row.matched_rural <= row.rural_hospitals == len(rural)
        assert row.raw_gap == pytest.approx(rural.mean() - urban.mean())


@pytest.mark.parametrize(
    ("job", "source", "years", "key", "predicted"),
    [
        (
            "excess_risk_model",
            "gold_readmission_fact",
            ">= 2023",
            ["readmission_bk_hash"],
            "excess_probability",
        ),
        (
            "next_year_ratio_forecast",
            "gold_hospital_scorecard",
            "== 2023",
            ["facility_id"],
            "forecast_ratio",
        ),
        (
            "county_rate_imputation",
            "county_years",
            "< inf",
            ["county_code", "performance_year"],
            "estimated_rate",
        ),
    ],
)
def test_every_row_in_scope_gets_a_prediction(
    spark, data_dir, job, source, years, key, predicted
):
    actual_pdf = result(spark, data_dir, job)
    in_scope_pdf = table(data_dir, source).query(f"performance_year {years}")
    assert sorted(actual_pdf[key].values.tolist()) == sorted(
        in_scope_pdf[key].values.tolist()
    )
    assert np.isfinite(actual_pdf[predicted]).all()
    assert predicted == "forecast_ratio" or actual_pdf[predicted].between(0, 1).all()


def test_excess_risk_beats_base_rate_without_label_leakage(spark, sample_dir):
    fact_df = materialize(Dataset(spark, sample_dir).fact)
    predictions_df, metrics_df = prediction.predict_excess_risk(fact_df)
    test_pdf = predictions_df.dropna().toPandas()
    labelled_pdf = table(sample_dir, "gold_readmission_fact", "is_excess")
    base_rate = labelled_pdf.query("performance_year <= 2022").is_excess.mean()
    model_mse, baseline_mse = compute_mean_squared_errors(
        test_pdf.is_excess, test_pdf.excess_probability, base_rate
    )
    assert (
        tuple(metrics_df.first())
        == pytest.approx((len(test_pdf), model_mse, baseline_mse))
        and model_mse < 0.95 * baseline_mse
    )
    flipped_result = prediction.predict_excess_risk(
        fact_df.withColumn(
            "is_excess", F.expr("is_excess != (performance_year > 2022)")
        )
    )
    assert_same_rows(
        collect_records(flipped_result.rows),
        collect_records(predictions_df.drop("is_excess")),
    )


def test_forecast_beats_last_ratio_without_target_year_leakage(spark, sample_dir):
    scorecard_df = materialize(Dataset(spark, sample_dir).scorecard)
    predictions_df, metrics_df = prediction.forecast_ratios(scorecard_df)
    test_pdf = predictions_df.dropna().toPandas()
    model_mse, baseline_mse = compute_mean_squared_errors(
        test_pdf.actual_ratio, test_pdf.forecast_ratio, test_pdf.last_ratio
    )
    assert (
        tuple(metrics_df.first())
        == pytest.approx((len(test_pdf), model_mse, baseline_mse))
        and model_mse < 0.9 * baseline_mse
    )
    history_only_result = prediction.forecast_ratios(
        scorecard_df.where("performance_year < 2024")
    )
    assert_same_rows(
        collect_records(history_only_result.rows),
        collect_records(predictions_df.drop("actual_ratio")),
    )


def test_forecast_handles_single_year_of_history(spark):
    scorecard_df = create_inline_table(
        spark,
        [("1", 2023, 1.2)],
        "facility_id string, performance_year int, mean_ratio double",
    )
    assert collect_sorted_tuples(prediction.forecast_ratios(scorecard_df).rows) == [
        ("1", 1, 1.2, None, pytest.approx(1.1))
    ]


def test_imputation_beats_mean_without_holdout_leakage(spark, sample_dir):
    county_years_df = materialize(Dataset(spark, sample_dir).county_years)
    predictions_df, metrics_df = prediction.impute_rates(county_years_df)
    test_pdf, train_pdf = (
        predictions_df.where(F.col("row_role") == role).toPandas()
        for role in ("held_out", "training")
    )
    model_mse, baseline_mse = compute_mean_squared_errors(
        test_pdf.observed_rate, test_pdf.estimated_rate, train_pdf.observed_rate.mean()
    )
    assert (
        tuple(metrics_df.first())
        == pytest.approx((len(test_pdf), model_mse, baseline_mse))
        and model_mse < 0.5 * baseline_mse
    )
    perturbed_rate = F.expr(
        "acute_readmission_pct * IF(performance_year % 4 = 0, 3, 1)"
    )
    perturbed_result = prediction.impute_rates(
        county_years_df.withColumn("acute_readmission_pct", perturbed_rate)
    )
    assert_same_rows(
        collect_records(perturbed_result.rows),
        collect_records(predictions_df.drop("observed_rate", "filled_rate")),
    )
