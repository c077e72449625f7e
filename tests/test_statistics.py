"""Edge case tests for correlation, regression and PCA."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from tests.brute_force import dense_styles, seasons
from tests.support.compare import assert_same_rows, by, rows_of
from touchline.errors import MalformedFileError
from touchline.operators.backtest import regress_next_share
from touchline.operators.frames import create_local_df
from touchline.operators.statistics import rank_correlation
from touchline.operators.style_space import (
    PCA_COLUMNS,
    FEATURES,
    fit_space,
    has_finite_features,
    place,
)
from touchline.operators.styles import project_role_groups


def test_rank_correlation_with_ties_and_degenerate_groups(spark):
    rng = np.random.default_rng(0)
    groups = {
        "tied": rng.integers(-3, 4, (40, 2)) / 2,
        "perfect": np.array([[x, -(x**3)] for x in range(6)], float),
        "constant": np.array([[0.1, y] for y in range(6)]),
        "too few": np.array([[0.0, 1.0], [1.0, 0.0]]),
    }
    rows = [
        (name, *point) for name, points in groups.items() for point in points.tolist()
    ]

    result_df = rank_correlation(
        create_local_df(spark, rows, "kind STRING, x DOUBLE, y DOUBLE"), "kind"
    )

    expected = [
        {"kind": name}
        | seasons.spearman([{"x": x, "y": y} for x, y in points], "x", "y")
        for name, points in groups.items()
    ]
    assert_same_rows(
        result_df.select("kind", "spearman_r", "p_value", "slope", "intercept"),
        expected,
    )
    assert by(expected, "kind")["perfect"]["p_value"] == 0


def test_regression_without_unique_solution_returns_null(spark):
    rng = np.random.default_rng(1)
    panel = [("FW", x / 10, 3 * x / 10 + 1, rng.uniform()) for x in range(12)]
    panel += [("MF", *rng.uniform(size=2), 0.3) for _ in range(12)]
    panel += [("DF", *rng.uniform(size=3)) for _ in range(9)]
    panel_df = create_local_df(
        spark,
        panel,
        "position STRING, score DOUBLE, prior_min_pct DOUBLE, next_min_pct DOUBLE",
    )

    fits = rows_of(regress_next_share(panel_df))

    assert_same_rows(fits, seasons.fit_least_squares(rows_of(panel_df)))
    assert [fit["scope"] for fit in fits if fit["rmse"] is not None] == ["ALL"]


def features(spark, num_rows: int):
    values = np.random.default_rng(2).uniform(size=(num_rows, len(FEATURES)))
    values[:, 0] = 0.1
    schema = ", ".join(
        ["stat_id BIGINT", *(f"{feature} DOUBLE" for feature in FEATURES)]
    )
    return create_local_df(
        spark, [(index, *row) for index, row in enumerate(values.tolist())], schema
    )


def test_pca_components_are_uncorrelated_and_ignore_constant_feature(spark):
    features_df = features(spark, 50)
    pca_model = fit_space(features_df)
    projected_rows = rows_of(place(features_df, pca_model))
    covariance = np.cov(
        dense_styles.to_matrix(projected_rows, PCA_COLUMNS).T, bias=True
    )
    assert {row["z_goals"] for row in projected_rows} == {0}
    assert covariance == pytest.approx(
        np.diag(pca_model.explained_shares) * (len(FEATURES) - 1)
    )


def test_infinite_feature_is_treated_as_missing(spark):
    features_df = features(spark, 3).withColumn(
        "ppm", expr("array(double('inf'), NULL, 1.5D)[stat_id]")
    )
    assert [row.ppm for row in features_df.filter(has_finite_features()).collect()] == [
        1.5
    ]


def test_pca_keeps_large_values_and_raises_on_variance_overflow(spark):
    def fit_with_outlier(value: float):
        features_df = features(spark, 4).withColumn(
            "ppm", when(col("stat_id") == 0, value).otherwise(1.0)
        )
        return fit_space(features_df.filter(has_finite_features()))

    assert fit_with_outlier(1e150).row_count == 4
    with pytest.raises(MalformedFileError, match="variance"):
        fit_with_outlier(1e300)


def test_pca_on_two_rows_has_no_loadings(spark):
    assert fit_space(features(spark, 2)).loading_rows() == []


def test_role_group_requires_at_least_six_rows(spark):
    position_expr = "IF(stat_id < 6, 'CB', 'CF') AS position_detail"
    player_exprs = (
        "19 AS age",
        "900 AS minutes",
        "'' AS player_name",
        "'' AS team_name",
        "'' AS market_value",
    )
    projected_df = project_role_groups(
        features(spark, 11).selectExpr("*", position_expr, *player_exprs)
    )
    assert dict(projected_df.groupBy("role_group").count().collect()) == {
        "Défenseurs": 6,
        None: 5,
    }
