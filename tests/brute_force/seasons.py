"""Reference implementation of the backtest, using all-pairs name matching and NumPy and pandas for the statistics."""

import math
from collections import defaultdict
from functools import cache
from itertools import product
from statistics import fmean, variance

import numpy as np
import pandas as pd

from tests.brute_force.measures import ratio, rounded
from tests.support.compare import by, select_columns, sql_rows
from touchline.plans import backtest_sql

SCOPES = ("ALL", "FW", "MF", "DF")


@cache
def link_seasons(data_dir: str) -> list[dict]:
    query = "SELECT player_name FROM fact_stats JOIN dim_player USING (player_id) GROUP BY 1 ORDER BY min(stat_id)"
    stored_names = [
        row["player_name"]
        for row in sql_rows(data_dir, query)
        if row["player_name"] is not None
    ]
    rows = []
    for prior in sql_rows(data_dir, backtest_sql.BACKTEST_SCORES):
        name = prior["player_name"]
        scored = [
            (candidate, ratio(name.lower(), candidate.lower()))
            for candidate in stored_names
            if name is not None
        ]
        best_match = max(
            (pair for pair in scored if pair[1] >= 85),
            key=lambda pair: pair[1],
            default=(None, None),
        )
        rows.append(
            select_columns(prior, "row_id", "player_name")
            | {"matched_name": best_match[0], "name_ratio": best_match[1]}
        )
    return rows


def season_panel(data_dir: str) -> list[dict]:
    min_pcts_by_name = defaultdict(list)
    for fact in sql_rows(
        data_dir,
        "FROM fact_stats JOIN dim_player USING (player_id) WHERE player_name IS NOT NULL",
    ):
        if fact["minutes"] is not None and fact["matches_played"]:
            min_pcts_by_name[fact["player_name"]].append(
                round(fact["minutes"] * 100 / (fact["matches_played"] * 90) * 10) / 10
            )
    scores = by(sql_rows(data_dir, backtest_sql.BACKTEST_SCORES), "row_id")
    rows = []
    for link in link_seasons(data_dir):
        if min_pcts := min_pcts_by_name[link["matched_name"]]:
            prior = scores[link["row_id"]]
            mean = sum(min_pcts) / len(min_pcts)
            change = {
                "prior_min_pct": prior["min_pct"],
                "next_min_pct": rounded(mean, 6),
                "delta_min_pct": rounded(mean - prior["min_pct"], 6),
            }
            rows.append(
                select_columns(link, "row_id", "player_name", "matched_name")
                | select_columns(prior, "position", "score")
                | change
            )
    return rows


def two_sided_p_value(r: float, rows: int) -> float:
    """Return the two-sided t-test p-value for correlation ``r`` by integrating the null density of ``asin(r)``."""
    angles = np.linspace(math.asin(min(abs(r), 1.0)), math.pi / 2, 400_001)
    scale = (
        2
        * math.exp(math.lgamma((rows - 1) / 2) - math.lgamma((rows - 2) / 2))
        / math.sqrt(math.pi)
    )
    p = float(scale * np.trapezoid(np.cos(angles) ** (rows - 3), angles))
    return p if p >= 1e-12 else 0.0


def spearman(rows: list[dict], x: str, y: str, fewest: int = 3) -> dict:
    xs, ys = (
        pd.Series([row[column] for row in rows], dtype=float) for column in (x, y)
    )
    if len(rows) < fewest or xs.nunique() < 2 or ys.nunique() < 2:
        return dict.fromkeys(("spearman_r", "p_value", "slope", "intercept"))
    r = round(float(np.corrcoef(xs.rank(), ys.rank())[0, 1]), 14)
    slope, intercept = np.polyfit(xs, ys, 1).tolist()
    return {
        "spearman_r": r,
        "p_value": two_sided_p_value(r, len(rows)),
        "slope": slope,
        "intercept": intercept,
    }


def _filter_by_scope(rows: list[dict], scope: str) -> list[dict]:
    return [row for row in rows if scope in ("ALL", row["position"])]


def season_backtest(data_dir: str) -> list[dict]:
    scores = sql_rows(data_dir, backtest_sql.BACKTEST_SCORES)
    panel = season_panel(data_dir)
    rows = []
    for scope in SCOPES:
        scored_count = len(_filter_by_scope(scores, scope))
        panel_rows = _filter_by_scope(panel, scope)
        summary = {
            "scope": scope,
            "scored_rows": scored_count,
            "panel_rows": len(panel_rows),
        }
        summary |= {
            "attrition": 1 - len(panel_rows) / scored_count if scored_count else None,
            "small_sample": len(panel_rows) < 15,
        }
        rows.append(
            summary
            | spearman(
                panel_rows, "score", "delta_min_pct", 3 if scope == "ALL" else 10
            )
        )
    return rows


def mean_reversion_check(data_dir: str) -> list[dict]:
    panel = season_panel(data_dir)
    return [
        {"x_name": x, "y_name": y, "panel_rows": len(panel)}
        | select_columns(spearman(panel, x, y), "spearman_r", "p_value")
        for x, y in (
            ("score", "delta_min_pct"),
            ("prior_min_pct", "delta_min_pct"),
            ("score", "next_min_pct"),
        )
    ]


def fit_least_squares(panel: list[dict]) -> list[dict]:
    rows = []
    for scope in SCOPES:
        panel_rows, fit_stats = _filter_by_scope(panel, scope), [None] * 5
        design = np.array(
            [[1.0, row["score"], row["prior_min_pct"]] for row in panel_rows]
        )
        target = np.array([row["next_min_pct"] for row in panel_rows])
        if (
            len(panel_rows) >= 10
            and np.ptp(target)
            and np.linalg.matrix_rank(design) == 3
        ):
            coefficients = np.linalg.lstsq(design, target)[0]
            mse = float(np.mean((target - design @ coefficients) ** 2))
            fit_stats = [
                *coefficients.tolist(),
                1 - mse / float(target.var()),
                math.sqrt(mse),
            ]
        columns = ("intercept", "score_coef", "prior_coef", "r_squared", "rmse")
        rows.append(
            {"scope": scope, "panel_rows": len(panel_rows)}
            | dict(zip(columns, fit_stats, strict=True))
        )
    return rows


def fit_next_share(data_dir: str) -> list[dict]:
    return fit_least_squares(season_panel(data_dir))


def survivor_bias(data_dir: str) -> list[dict]:
    panel_row_ids = {row["row_id"] for row in season_panel(data_dir)}
    rows = []
    for scope in SCOPES:
        scored_rows = _filter_by_scope(
            sql_rows(data_dir, backtest_sql.BACKTEST_SCORES), scope
        )
        panel_scores = [
            row["score"] for row in scored_rows if row["row_id"] in panel_row_ids
        ]
        lost_scores = [
            row["score"] for row in scored_rows if row["row_id"] not in panel_row_ids
        ]
        has_enough_rows = min(len(panel_scores), len(lost_scores)) > 1
        std_error = has_enough_rows and math.sqrt(
            variance(panel_scores) / len(panel_scores)
            + variance(lost_scores) / len(lost_scores)
        )
        rows.append(
            {
                "scope": scope,
                "panel_rows": len(panel_scores),
                "lost_rows": len(lost_scores),
                "panel_mean_score": fmean(panel_scores) if panel_scores else None,
                "lost_mean_score": fmean(lost_scores) if lost_scores else None,
                "welch_t": (
                    (fmean(panel_scores) - fmean(lost_scores)) / std_error
                    if std_error
                    else None
                ),
            }
        )
    return rows


def fit_non_negative_least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Fit OLS on every feature subset; return the intercept and slopes of the best fit with no negative slope."""
    design = np.column_stack([np.ones(len(y)), x])
    fits = []
    for feature_mask in map(
        np.array,
        product(
            [True], *({False, has_variance} for has_variance in np.ptp(x, axis=0) > 0)
        ),
    ):
        fits.append(np.zeros(len(feature_mask)))
        fits[-1][feature_mask] = np.linalg.lstsq(design[:, feature_mask], y)[0]
    return min(
        (fit for fit in fits if all(fit[1:] >= 0)),
        key=lambda fit: ((design @ fit - y) ** 2).sum(),
    )


def _cross_validated_rmse(x: np.ndarray, y: np.ndarray) -> float:
    sum_squared_errors = 0.0
    for test_mask in (np.arange(len(y)) % 5 == fold for fold in range(5)):
        fit = fit_non_negative_least_squares(x[~test_mask], y[~test_mask])
        sum_squared_errors += (
            (fit[0] + x[test_mask] @ fit[1:] - y[test_mask]) ** 2
        ).sum()
    return math.sqrt(sum_squared_errors / len(y))


def learn_score_weights(data_dir: str) -> list[dict]:
    query = f"FROM ({backtest_sql.BACKTEST_SCORES}) JOIN ({backtest_sql.UNWEIGHTED_POINTS}) USING (row_id)"
    scores = by(sql_rows(data_dir, query), "row_id")
    panel = sorted(
        (row | scores[row["row_id"]] for row in season_panel(data_dir)),
        key=lambda row: row["row_id"],
    )
    terms = sql_rows(
        data_dir, "FROM scorecards WHERE scorecard = 'backtest' ORDER BY term_id"
    )
    results = []
    for role in {term["role_code"] for term in terms}:
        rows, role_terms = (
            [record for record in table if record["role_code"] == role]
            for table in (panel, terms)
        )
        fit_stats = [[None] * 5] * len(role_terms)
        if len(rows) >= 10:
            x, raw_scores, y = (
                np.array([row[name] for row in rows])
                for name in ("features", "raw_score", "next_min_pct")
            )
            intercept, *slopes = fit_non_negative_least_squares(x, y).tolist()
            rmses = _cross_validated_rmse(x, y), _cross_validated_rmse(
                raw_scores[:, None], y
            )
            fit_stats = [
                (intercept, slope, slope / sum(slopes) if any(slopes) else None, *rmses)
                for slope in slopes
            ]
        columns = (
            "panel_rows",
            "intercept",
            "coefficient",
            "learned_weight",
            "learned_rmse",
            "hand_rmse",
        )
        for term, values in zip(role_terms, fit_stats, strict=True):
            term_fields = select_columns(
                term, "term_id", "role_code", "metric", "weight"
            )
            results.append(
                term_fields | dict(zip(columns, (len(rows), *values), strict=True))
            )
    return results
