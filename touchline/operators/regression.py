"""Non-negative least squares (NNLS) regression with cross-validation, for a small number of groups.

A single aggregation computes the means and covariances per group and fold. These can be pooled for any set of folds,
so every model is fitted from a few small matrices. A second pass computes the out-of-fold prediction for each row.
"""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    broadcast,
    col,
    covar_pop,
    expr,
    posexplode,
    sqrt,
)

from touchline.operators.frames import collect_at_most, create_local_df

_MAX_COVARIANCES = 1_000_000
# Minimum correlation with the residuals for a feature to enter the model.
_GAIN_TOLERANCE = 1e-11


class Moments(NamedTuple):
    """Row count, means, centred cross-product sums and ranges of the features, followed by the target."""

    rows: int
    means: np.ndarray
    products: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def pooled(cls, parts: Iterable["Moments"]) -> "Moments":
        """Combine the moments of several disjoint sets of rows."""
        counts, means, products, minima, maxima = map(
            np.array, zip(*parts, strict=True)
        )
        pooled_mean = counts @ means / counts.sum()
        between_scatter = (means - pooled_mean).T * counts @ (means - pooled_mean)
        return cls(
            int(counts.sum()),
            pooled_mean,
            products.sum(axis=0) + between_scatter,
            minima.min(axis=0),
            maxima.max(axis=0),
        )


class Line(NamedTuple):
    """A fitted linear model."""

    intercept: float
    coefficients: list[float]


def solve_nnls(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimise ``x @ gram @ x - 2 * target @ x`` subject to ``x >= 0``, using the Lawson-Hanson active set method."""
    solution = np.zeros(len(target))
    is_free = np.zeros(len(target), bool)
    for _ in range(30 * len(target)):
        neg_gradient = np.where(is_free, 0, target - gram @ solution)
        if neg_gradient.max() <= _GAIN_TOLERANCE:
            break
        is_free[neg_gradient.argmax()] = True
        while True:
            candidate = np.zeros(len(target))
            candidate[is_free] = np.linalg.lstsq(
                gram[np.ix_(is_free, is_free)], target[is_free]
            )[0]
            if not len(blocking := np.flatnonzero(candidate < 0)):
                break
            step_sizes = solution[blocking] / (solution[blocking] - candidate[blocking])
            solution += step_sizes.min() * (candidate - solution)
            is_free[blocking[step_sizes.argmin()]] = False
        solution = candidate
    return solution


def fit_non_negative(moments: Moments) -> Line:
    """Fit an NNLS model with an unconstrained intercept. Constant features get a coefficient of 0."""
    has_variance = moments.lows < moments.highs
    coefficients = np.zeros(len(moments.means) - 1)
    if has_variance[-1]:
        products = moments.products[np.ix_(has_variance, has_variance)]
        scales = np.sqrt(products.diagonal())
        correlations = products / np.outer(scales, scales)
        standardised = solve_nnls(correlations[:-1, :-1], correlations[-1, :-1])
        coefficients[has_variance[:-1]] = standardised * scales[-1] / scales[:-1]
    return Line(
        float(moments.means[-1] - moments.means[:-1] @ coefficients),
        coefficients.tolist(),
    )


def compute_fold_moments(df: DataFrame) -> dict[str, dict[int, Moments]]:
    """Compute the moments of the ``features`` array and ``target`` for each ``group`` and ``fold``."""
    values = array_append("features", col("target"))
    pairs = df.select("*", posexplode(values).alias("i", "x")).select(
        "*", posexplode(values).alias("j", "y")
    )
    pair_stats = pairs.filter("i <= j").groupBy(
        "group", "fold", F.size(values), "i", "j"
    )
    pair_stats = pair_stats.agg(
        F.count("*"), covar_pop("x", "y"), avg("x"), F.min("x"), F.max("x")
    )
    moments_by_group = {}
    for group, fold, size, i, j, count, covariance, *stats in collect_at_most(
        pair_stats, _MAX_COVARIANCES, "covariances"
    ):
        initial = Moments(
            count,
            np.zeros(size),
            np.zeros((size, size)),
            np.zeros(size),
            np.zeros(size),
        )
        moments = moments_by_group.setdefault(group, {}).setdefault(fold, initial)
        moments.products[i, j] = moments.products[j, i] = covariance * count
        moments.means[i], moments.lows[i], moments.highs[i] = stats
    return {
        group: dict(sorted(folds.items())) for group, folds in moments_by_group.items()
    }


def cross_validate_rmse(
    df: DataFrame, moments: Mapping[str, Mapping[int, Moments]]
) -> dict[str, float]:
    """Return the RMSE for each group in ``moments``, predicting each fold with a model fitted on the other folds."""
    models = [
        (
            group,
            fold,
            *fit_non_negative(
                Moments.pooled(
                    part for other_fold, part in folds.items() if other_fold != fold
                )
            ),
        )
        for group, folds in moments.items()
        for fold in folds
    ]
    models = create_local_df(
        df.sparkSession,
        models,
        "group STRING, fold INT, intercept DOUBLE, slopes ARRAY<DOUBLE>",
    )
    prediction = expr(
        "aggregate(zip_with(features, slopes, (x, slope) -> x * slope), intercept, (a, b) -> a + b)"
    )
    per_group = df.join(broadcast(models), ["group", "fold"]).groupBy("group")
    rmse = per_group.agg(sqrt(avg(F.pow(col("target") - prediction, 2))))
    return dict(collect_at_most(rmse, len(moments), "groups"))
