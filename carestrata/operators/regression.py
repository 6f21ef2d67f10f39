"""Linear and logistic models whose predictions are plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.functions.measures import finite_or_null, has_variation

# Directions with less than this fraction of the largest variance are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class FeatureScaler:
    """Standardizes features to mean 0 and population standard deviation 1. Nulls and constant features become 0."""

    row_count: int
    moments: dict[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> FeatureScaler:
        moments = (
            F.struct(
                F.avg(f),
                F.when(has_variation(F.col(f)), finite_or_null(F.stddev_pop(f))),
            )
            for f in features
        )
        row_count, *feature_stats = df.agg(F.count("*"), *moments).first()
        return cls(
            row_count, dict(zip(features, map(tuple, feature_stats), strict=True))
        )

    def terms(self) -> list[str]:
        """Return a SQL expression for each scaled feature."""
        return [
            f"coalesce(({name} - {mean!r}D) / {stddev!r}D, 0D)" if stddev else "0D"
            for name, (mean, stddev) in self.moments.items()
        ]


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per scaled feature. Predicts null if there were no training rows."""

    scaling: FeatureScaler
    intercept: float | None = None
    weights: Sequence[float] = ()

    def predict(self) -> Column:
        if self.intercept is None:
            return F.lit(None).cast("double")
        weighted_terms = (
            f"{w!r}D * {term}"
            for w, term in zip(self.weights, self.scaling.terms(), strict=True)
        )
        return F.expr(" + ".join(weighted_terms)) + self.intercept

    def probability(self) -> Column:
        """Convert the predicted log-odds to a probability."""
        return 1 / (1 + F.exp(-self.predict()))


def fit_least_squares(
    df: DataFrame, features: Sequence[str], label_col: str, ridge: float = 0.0
) -> LinearModel:
    """Solve the normal equations in two passes over labelled rows. Collinear features are supported.

    `ridge` is the L2 penalty, which shrinks the weights toward 0 as that many uninformative rows would.
    """
    scaler = FeatureScaler.fit(df, features)
    if not scaler.row_count:
        return LinearModel(scaler)
    terms = [*scaler.terms(), label_col]
    index_pairs = list(combinations_with_replacement(range(len(terms)), 2))
    scaled_df = df.selectExpr(*(f"{term} AS x{i}" for i, term in enumerate(terms)))
    label_mean, *sums = scaled_df.selectExpr(
        f"avg(x{len(features)})", *(f"sum(x{i} * x{j})" for i, j in index_pairs)
    ).first()
    cross_products = np.zeros((len(terms), len(terms)))
    for (i, j), value in zip(index_pairs, sums, strict=True):
        cross_products[i, j] = cross_products[j, i] = value
    gram = cross_products[:-1, :-1] + ridge * np.eye(len(features))
    weights = (
        np.linalg.pinv(gram, rcond=_COLLINEARITY_TOLERANCE, hermitian=True)
        @ cross_products[:-1, -1]
    )
    return LinearModel(scaler, label_mean, weights.tolist())


def fit_logistic(
    df: DataFrame, features: Sequence[str], label_col: str, ridge: float = 1.0
) -> LinearModel:
    """Fit a logistic regression with MLlib. Every row must have a non-null boolean label."""
    scaler = FeatureScaler.fit(df, features)
    if not scaler.row_count:
        return LinearModel(scaler)
    feature_vector = array_to_vector(F.expr(f"array({', '.join(scaler.terms())})"))
    training_df = df.select(
        feature_vector.alias("features"), F.col(label_col).cast("double").alias("label")
    )
    model = LogisticRegression(
        regParam=ridge / scaler.row_count, family="binomial"
    ).fit(training_df)
    # Round for reproducibility: the last digits depend on the order in which tasks finish.
    return LinearModel(
        scaler,
        round(model.intercept, 6),
        model.coefficients.toArray().round(6).tolist(),
    )
