"""Predictive models, each fitted on a training set and evaluated on a holdout set."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestrata.functions.measures import positive_or_null
from carestrata.operators.joins import lookup_join
from carestrata.operators.regression import fit_least_squares, fit_logistic
from carestrata.plans.gold import COUNTY_YEAR_KEY
from carestrata.sources.lakehouse import Layer
from carestrata.sources.scratch import materialize

log = logging.getLogger(__name__)

RATE_FEATURES = (
    "performance_year",
    "dual_eligible_pct",
    "female_beneficiary_pct",
    "black_beneficiary_pct",
    "hispanic_beneficiary_pct",
    "er_visits_per_1000_beneficiaries",
    "standardized_medicare_payment_per_capita",
)


class Prediction(NamedTuple):
    """Predicted `rows` and a single-row `errors` summary: tested_rows, model_error and baseline_error."""

    rows: DataFrame
    errors: DataFrame

    def report(self, layer: Layer, model_name: str) -> DataFrame:
        """Write the metrics to `<model_name>_errors` and return the rows; warn if the baseline isn't beaten."""
        test_count, model_mse, baseline_mse = layer.replace(
            f"{model_name}_errors", self.errors
        ).first()
        level = (
            logging.WARNING
            if None not in (model_mse, baseline_mse) and model_mse >= baseline_mse
            else logging.INFO
        )
        log.log(
            level,
            "%s: mean squared error %s against a baseline of %s on %d rows",
            model_name,
            model_mse,
            baseline_mse,
            test_count,
        )
        return self.rows


def predict_excess_risk(
    fact_df: DataFrame, last_training_year: int = 2022, prior_weight: int = 50
) -> Prediction:
    """Predict the probability of excess readmissions in later years from hospital and county features.

    Uses logistic regression. State and condition are target-encoded with their excess rate in the training
    years, smoothed toward the base rate by `prior_weight` pseudo-rows, which handles high cardinality and unseen
    states. The baseline always predicts the base rate.
    """
    results = materialize(
        fact_df.dropna(subset="performance_year").select(
            "readmission_bk_hash",
            "performance_year",
            "is_excess",
            "state_code",
            "condition_name",
            "dual_eligible_pct",
            F.log(positive_or_null(F.col("bed_count"))).alias("log_beds"),
            F.expr("double(area_type = 'rural') AS rural"),
            F.expr("double(area_type = 'urban') AS urban"),
            F.expr("IF(area_type = 'rural', dual_eligible_pct, 0) AS rural_dual"),
        )
    )
    is_training_year = F.col("performance_year") <= last_training_year
    label = F.col("is_excess").cast("double")
    train_df = results.filter(is_training_year).dropna(subset="is_excess")
    base_rate = F.lit(train_df.agg(F.avg(label)).first()[0]).cast("double")
    encodings = {
        category_col: materialize(
            _compute_shrunken_means(
                train_df,
                category_col,
                label - base_rate,
                prior_weight,
                f"{category_col}_lift",
            )
        )
        for category_col in ("state_code", "condition_name")
    }

    def with_target_encodings(df: DataFrame) -> DataFrame:
        for category_col, encoding_df in encodings.items():
            df = lookup_join(df, encoding_df, [category_col])
        return df

    features = [
        "dual_eligible_pct",
        "log_beds",
        "rural",
        "urban",
        "rural_dual",
        *(f"{name}_lift" for name in encodings),
    ]
    model = fit_logistic(
        materialize(with_target_encodings(train_df).select(*features, "is_excess")),
        features,
        "is_excess",
    )
    predictions = materialize(
        with_target_encodings(results.filter(~is_training_year)).select(
            "readmission_bk_hash",
            "performance_year",
            "is_excess",
            model.probability().alias("excess_probability"),
        )
    )
    return Prediction(
        predictions,
        _compute_mse(predictions, label, F.col("excess_probability"), base_rate),
    )


def forecast_ratios(scorecard_df: DataFrame, target_year: int = 2024) -> Prediction:
    """Forecast each hospital's mean ratio for `target_year` from its history through the previous year.

    Fits a linear model on all earlier pairs of consecutive years. The features are the latest, recent and
    long-run excess, with the long-run value shrunk less for longer histories. The baseline carries the latest
    ratio forward.
    """
    history_window = Window.partitionBy("facility_id").orderBy("performance_year")
    excess = F.col("mean_ratio") - 1
    year_count = F.count("*").over(history_window)
    features = {
        "latest": excess,
        "recent": F.avg(excess).over(history_window.rangeBetween(-2, 0)),
        "long_run": F.sum(excess).over(history_window) / (year_count + 1),
    }
    histories = materialize(
        scorecard_df.select(
            "facility_id",
            "performance_year",
            year_count.alias("history_years"),
            F.col("mean_ratio").alias("last_ratio"),
            F.max("mean_ratio")
            .over(history_window.rangeBetween(1, 1))
            .alias("actual_ratio"),
            *(value.alias(name) for name, value in features.items()),
        )
    )
    next_year = F.col("performance_year") + 1
    train_df = histories.filter(next_year < target_year).dropna(subset="actual_ratio")
    model = fit_least_squares(train_df, list(features), "actual_ratio", ridge=10)
    forecast = F.coalesce(model.predict(), 1 + F.col("long_run")).alias(
        "forecast_ratio"
    )
    latest_df = histories.filter(next_year == target_year)
    predictions = latest_df.select(
        "facility_id", "history_years", "last_ratio", "actual_ratio", forecast
    )
    return Prediction(
        predictions,
        _compute_mse(
            predictions,
            F.col("actual_ratio"),
            F.col("forecast_ratio"),
            F.col("last_ratio"),
        ),
    )


def impute_rates(
    county_years: DataFrame, holdout_interval: int = 4, prior_weight: int = 3
) -> Prediction:
    """Estimate a readmission rate for every county-year and impute the suppressed rates.

    The estimate is a linear prediction from the county's other features plus its mean residual, shrunk toward 0
    by `prior_weight` pseudo-years. Years divisible by `holdout_interval` are held out of training for
    evaluation. The baseline is the mean training rate.
    """
    observed = F.col("observed_rate")
    is_held_out = F.col("performance_year") % holdout_interval == 0
    row_role = (
        F.when(observed.isNull(), "missing")
        .when(is_held_out, "held_out")
        .otherwise("training")
    )
    counties = materialize(
        county_years.select(
            "county_code",
            *RATE_FEATURES,
            F.col("acute_readmission_pct").alias("observed_rate"),
        )
    ).withColumn("row_role", row_role)
    train_df = counties.filter("row_role = 'training'")
    model = fit_least_squares(train_df, RATE_FEATURES, "observed_rate", ridge=10)
    county_effects = _compute_shrunken_means(
        train_df, "county_code", observed - model.predict(), prior_weight, "own_level"
    )

    estimate = model.predict() + F.zeroifnull("own_level")
    clipped_estimate = (
        F.when(estimate < 0, 0.0).when(estimate > 1, 1.0).otherwise(estimate)
    )
    predictions = materialize(
        counties.join(county_effects, "county_code", "left")
        .select(
            *COUNTY_YEAR_KEY,
            "row_role",
            observed,
            clipped_estimate.alias("estimated_rate"),
        )
        .withColumn("filled_rate", F.coalesce(observed, "estimated_rate"))
    )
    test_df = predictions.filter("row_role = 'held_out'")
    return Prediction(
        predictions,
        _compute_mse(
            test_df, observed, F.col("estimated_rate"), F.lit(model.intercept)
        ),
    )


def _compute_shrunken_means(
    df: DataFrame, group_col: str, deviation: Column, prior_weight: int, output_col: str
) -> DataFrame:
    return df.groupBy(group_col).agg(
        (F.sum(deviation) / (F.count("*") + prior_weight)).alias(output_col)
    )


def _compute_mse(
    df: DataFrame, actual: Column, predicted: Column, baseline: Column
) -> DataFrame:
    """Compute the model and baseline mean squared errors over rows with a non-null actual value."""
    return df.agg(
        F.count(actual).alias("tested_rows"),
        F.avg(F.pow(predicted - actual, 2)).alias("model_error"),
        F.avg(F.pow(baseline - actual, 2)).alias("baseline_error"),
    )
