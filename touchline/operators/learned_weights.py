"""Learn scorecard weights from subsequent playing time and evaluate them against the manually set weights."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from touchline.operators.backtest import MIN_ROWS
from touchline.operators.frames import materialize
from touchline.operators.ranking import with_row_number
from touchline.operators.regression import (
    Line,
    Moments,
    fit_non_negative,
    compute_fold_moments,
    cross_validate_rmse,
)
from touchline.operators.scorecard import Scorecard
from touchline.session import run_concurrently

FOLDS = 5
LEARNED_SCORECARD = "learned"
LEARNED_TERMS_SCHEMA = """term_id BIGINT, role_code STRING, metric STRING, weight DOUBLE, panel_rows BIGINT, intercept DOUBLE,
    coefficient DOUBLE, learned_weight DOUBLE, learned_rmse DOUBLE, hand_rmse DOUBLE"""


class LearnedTerm(NamedTuple):
    """A term with its manual weight and its role's regression results, which are None if the role has too few rows."""

    term_id: int
    role_code: str
    metric: str
    weight: float
    panel_rows: int
    intercept: float | None = None
    coefficient: float | None = None
    learned_weight: float | None = None
    learned_rmse: float | None = None
    hand_rmse: float | None = None


class _RoleFit(NamedTuple):
    rows: int = 0
    line: Line | None = None
    rmse: float | None = None


def _fit_roles(df: DataFrame) -> dict[str, _RoleFit]:
    fold_moments = compute_fold_moments(df)
    pooled_moments = {
        role: Moments.pooled(folds.values()) for role, folds in fold_moments.items()
    }
    rmse_by_role = cross_validate_rmse(
        df,
        {
            role: fold_moments[role]
            for role in fold_moments
            if pooled_moments[role].rows >= MIN_ROWS
        },
    )
    return {
        role: _RoleFit(moments.rows, fit_non_negative(moments), rmse_by_role.get(role))
        for role, moments in pooled_moments.items()
    }


def learn_weights(panel_df: DataFrame, scorecard: Scorecard) -> list[LearnedTerm]:
    """Regress each role's ``next_min_pct`` on its ``features``, and on its ``raw_score`` alone as a baseline.

    Each role's rows are assigned to folds round-robin in ``row_id`` order, so the result is deterministic.
    """
    df = panel_df.selectExpr(
        "row_id",
        "role_code AS group",
        "features",
        "raw_score",
        "next_min_pct AS target",
    )
    df = with_row_number(materialize(df), ["row_id"], "turn", by=["group"]).withColumn(
        "fold", col("turn") % FOLDS
    )
    learned_fits, baseline_fits = run_concurrently(
        panel_df.sparkSession,
        lambda: _fit_roles(df),
        lambda: _fit_roles(df.withColumn("features", array("raw_score"))),
    )
    terms = []
    for term in scorecard.terms:
        fit = learned_fits.get(term.role_code, _RoleFit())
        fit_results = ()
        if fit.rows >= MIN_ROWS:
            intercept, coefficients = fit.line
            coefficient = coefficients[
                sum(previous.role_code == term.role_code for previous in terms)
            ]
            total = sum(coefficients)
            fit_results = (
                intercept,
                coefficient,
                coefficient / total if total else None,
                fit.rmse,
                baseline_fits[term.role_code].rmse,
            )
        terms.append(
            LearnedTerm(
                term.term_id,
                term.role_code,
                term.metric,
                term.weight,
                fit.rows,
                *fit_results
            )
        )
    return terms


def with_learned_weights(
    scorecard: Scorecard, learned_terms: list[LearnedTerm]
) -> Scorecard:
    """Return a scorecard with the learned weights and the same caps. Roles without any keep their manual weights."""
    weights = (
        term.weight if term.learned_weight is None else term.learned_weight
        for term in learned_terms
    )
    terms = (
        replace(term, weight=weight)
        for term, weight in zip(scorecard.terms, weights, strict=True)
    )
    return Scorecard(LEARNED_SCORECARD, tuple(terms))
