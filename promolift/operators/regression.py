"""Linear and logistic regression on a few features. Only aggregates and coefficients are collected to the driver."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolift.operators.shaping import named, pad_groups, stack_cases
from promolift.sources.storage import materialize

# Terms are treated as collinear if their correlation matrix has an eigenvalue below this threshold.
COLLINEARITY_TOLERANCE = 1e-11
# A fit is treated as perfect if the residual sum of squares is below this fraction of the sum of squared outcomes.
PERFECT_FIT_TOLERANCE = 1e-22

ESTIMATE_COLUMNS = ("coefficient", "std_error", "z_stat")


def fit_ols(df: DataFrame, outcome: Column, terms: Mapping[str, Column]) -> DataFrame:
    """Fit an OLS model and return one row for "intercept" and each ``term``, with robust (HC1) standard errors.

    MLlib does not provide robust standard errors, and spend is strongly heteroscedastic. The first pass computes
    the centred normal equations and the second computes the standard errors. All estimates are null if the terms
    are collinear or there are no more rows than coefficients.
    """
    columns = {**terms, "_outcome": outcome}
    numeric_df = materialize(
        df.select(
            *(column.cast("double").alias(name) for name, column in columns.items())
        )
    )
    model = _fit_linear_model(numeric_df, list(terms))
    if model is None:
        empty_df = numeric_df.limit(0).select(
            *(F.lit(None).cast("double").alias(name) for name in ESTIMATE_COLUMNS)
        )
        return pad_groups(empty_df, term=["intercept", *terms]).select(
            "term", *ESTIMATE_COLUMNS
        )

    residual = F.col("_outcome") - model.linear(model.level, model.slopes)
    has_residuals = F.sum(residual**2) > PERFECT_FIT_TOLERANCE * F.sum(
        F.col("_outcome") ** 2
    )
    hc1_scale = has_residuals.cast("int") / (
        float(model.size) * (model.size - len(terms) - 1)
    )
    std_errors, cases = {}, {}
    for term, coefficient, influence in model.estimates():
        std_errors[term] = F.sqrt(F.sum((influence * residual) ** 2) * hc1_scale)
        cases[term] = {"coefficient": F.lit(coefficient), "std_error": F.col(term)}
    estimates_df = numeric_df.agg(*named(**std_errors)).select(
        stack_cases("term", cases)
    )
    return estimates_df.withColumn("z_stat", F.try_divide("coefficient", "std_error"))


@dataclass(frozen=True)
class _LinearModel:
    """A fitted linear model, where ``centre`` holds the term means and ``level`` is the prediction at those means."""

    terms: list[str]
    size: int
    centre: np.ndarray
    level: float
    slopes: np.ndarray
    inverse_covariance: np.ndarray

    def linear(self, constant: float, weights: np.ndarray) -> Column:
        """Return ``constant`` plus the weighted sum of the mean-centred terms."""
        components = zip(self.terms, self.centre.tolist(), weights.tolist())
        return sum(
            ((F.col(term) - mean) * weight for term, mean, weight in components),
            F.lit(constant),
        )

    def estimates(self) -> Iterator[tuple[str, float, Column]]:
        """Yield each term, its coefficient and its per-row influence, where coefficient = mean(outcome * influence)."""
        intercept = self.level - float(self.centre @ self.slopes)
        yield "intercept", intercept, self.linear(
            1.0, -self.centre @ self.inverse_covariance
        )
        for term, slope, weights in zip(
            self.terms, self.slopes.tolist(), self.inverse_covariance
        ):
            yield term, slope, self.linear(0.0, weights)


def _fit_linear_model(df: DataFrame, terms: list[str]) -> _LinearModel | None:
    """Regress the last column of ``df`` on the preceding ``terms``. Return None for collinear terms or too few rows."""
    stats = df.selectExpr(
        "count(*) AS size",
        f"{' AND '.join(f'min({term}) < max({term})' for term in terms)} AS varied",
        f"array({', '.join(f'avg({name})' for name in df.columns)}) AS means",
        f"array({', '.join(f'covar_pop({a}, {b})' for a in terms for b in df.columns)}) AS covariances",
    ).first()
    if stats.size <= len(terms) + 1 or not stats.varied:
        return None
    covariances = np.array(stats.covariances).reshape(len(terms), -1)
    # Convert to correlations so that the collinearity check is scale-invariant.
    std_devs = np.sqrt(covariances.diagonal())
    std_products = np.outer(std_devs, std_devs)
    correlation = covariances[:, :-1] / std_products
    if np.linalg.eigvalsh(correlation).min() <= COLLINEARITY_TOLERANCE:
        return None
    inv_cov = np.linalg.inv(correlation) / std_products
    return _LinearModel(
        terms,
        stats.size,
        np.array(stats.means[:-1]),
        stats.means[-1],
        inv_cov @ covariances[:, -1],
        inv_cov,
    )


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model that scores rows with a native column expression."""

    intercept: float
    weights: Mapping[str, float]

    def probability(self, features: Mapping[str, Column]) -> Column:
        """Return the predicted probability of the positive class."""
        terms = (
            _to_double_or_zero(features[name]) * weight
            for name, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def fit_logistic(
    df: DataFrame, label: Column, features: Mapping[str, Column]
) -> LogisticModel:
    """Fit a logistic regression by iteratively reweighted least squares, which needs only a few passes over ``df``.

    Features should be roughly unit scale; nulls are treated as 0. L2 regularization (a standard normal prior)
    keeps the weights finite when the classes are separable, and weakens as the row count grows. If either class
    is missing or all features are constant, return an intercept-only model that predicts the smoothed base rate.
    """
    feature_cols = (
        _to_double_or_zero(feature).alias(name) for name, feature in features.items()
    )
    numeric_df = df.select(label.cast("double").alias("_label"), *feature_cols)
    stats = numeric_df.selectExpr(
        "count(*) AS _rows",
        "count_if(_label = 1) AS _hits",
        *(f"min({name}) < max({name}) AS {name}" for name in features),
    ).first()
    num_rows = stats["_rows"]
    num_positives = stats["_hits"]
    varying_cols = [name for name in features if stats[name]]
    if not varying_cols or num_positives in (0, num_rows):
        return LogisticModel(
            math.log((num_positives + 0.5) / (num_rows - num_positives + 0.5)), {}
        )
    train_df = numeric_df.select(
        F.col("_label").alias("label"),
        array_to_vector(F.array(*varying_cols)).alias("features"),
    )
    model = GeneralizedLinearRegression(family="binomial", regParam=1 / num_rows).fit(
        train_df
    )
    # The trailing digits depend on task completion order, so round the coefficients to make scores reproducible.
    return LogisticModel(
        round(model.intercept, 6),
        dict(zip(varying_cols, model.coefficients.toArray().round(6).tolist())),
    )


def _to_double_or_zero(feature: Column) -> Column:
    return F.coalesce(feature.cast("double"), F.lit(0.0))
