"""Fit linear and logistic models with MLlib, and apply them as plain SQL expressions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from aeroclime.functions.text import comma_join


def _coalesce_to_zero(feature: str) -> str:
    return f"coalesce(CAST({feature} AS DOUBLE), 0D)"


@dataclass(frozen=True)
class LinearModel:
    """A weighted sum of `features`, which are SQL expressions. Null features are treated as zero."""

    intercept: float
    features: Sequence[str] = ()
    weights: Sequence[float] = ()

    def value(self) -> str:
        """Return the linear predictor as a SQL expression that is never null."""
        terms = [
            f"{weight!r}D * {_coalesce_to_zero(feature)}"
            for feature, weight in zip(self.features, self.weights)
        ]
        return f"({' + '.join([f'{self.intercept!r}D', *terms])})"

    def probability(self) -> str:
        """Return a logistic model's predicted probability as a SQL expression."""
        return f"1 / (1 + exp(-{self.value()}))"


def _build_training_data(
    df: DataFrame, label: str, features: Sequence[str]
) -> DataFrame:
    training_df = df.selectExpr(
        f"CAST({label} AS DOUBLE) AS label",
        f"array({comma_join(map(_coalesce_to_zero, features))}) AS x",
    )
    return training_df.filter("label IS NOT NULL").select(
        "label", array_to_vector("x").alias("features")
    )


def fit_least_squares(
    df: DataFrame, label: str, features: Sequence[str], prior_sample_size: float = 20.0
) -> LinearModel:
    """Fit a ridge regression using the normal equations. Regularization decays as `prior_sample_size` / row count."""
    training_df = _build_training_data(df, label, features)
    n_rows, min_label, max_label = training_df.selectExpr(
        "count(*)", "min(label)", "max(label)"
    ).first()
    if min_label == max_label:
        return LinearModel(min_label or 0.0)
    model = LinearRegression(
        solver="normal", regParam=max(prior_sample_size / n_rows, 1e-6)
    ).fit(training_df)
    return LinearModel(model.intercept, features, model.coefficients.toArray().tolist())


def fit_logistic(
    df: DataFrame, label: str, features: Sequence[str], prior_sample_size: float = 5.0
) -> LinearModel:
    """Fit a regularized binary logistic regression. Fall back to a smoothed base rate if either class is missing."""
    training_df = _build_training_data(df, label, features)
    n_positive, n_negative = training_df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not (n_positive and n_negative):
        return LinearModel(math.log((n_positive + 1) / (n_negative + 1)))
    model = LogisticRegression(
        regParam=prior_sample_size / (n_positive + n_negative), maxIter=50, tol=1e-4
    ).fit(training_df)
    return LinearModel(model.intercept, features, model.coefficients.toArray().tolist())
