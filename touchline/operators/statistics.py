"""Compute correlations and regressions from mergeable moments, so each task emits a small partial aggregate per group."""

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    covar_pop,
    greatest,
    least,
    lit,
    posexplode,
    reflect,
    regr_intercept,
    regr_slope,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from touchline.functions.expressions import named
from touchline.operators.frames import create_local_df
from touchline.operators.ranking import with_average_ranks

ColumnPairs = Sequence[tuple[str, str]]

# Smaller p-values are reported as 0.
MIN_P_VALUE = 1e-12
# Two regressors are treated as collinear when their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12


def _has_variance(column: str) -> Column:
    """Return whether the column varies. Uses min and max because rounding can give a constant column a non-zero variance."""
    return F.min(column) < F.max(column)


def pearson(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null if either column is constant (where ``F.corr`` fails)."""
    correlation = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    return when(
        _has_variance(x) & _has_variance(y),
        least(lit(1.0), greatest(lit(-1.0), correlation)),
    )


def stack_pairs(
    df: DataFrame, pairs: ColumnPairs, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot column pairs into rows of ``pair`` (the index), ``x`` and ``y``, dropping rows where either value is null."""
    x_cols, y_cols = zip(*pairs, strict=True)
    return (
        df.select(*group_cols, array(*x_cols).alias("x"), array(*y_cols).alias("y"))
        .select(*group_cols, posexplode(arrays_zip("x", "y")).alias("pair", "point"))
        .select(*group_cols, "pair", "point.*")
        .filter("x IS NOT NULL AND y IS NOT NULL")
    )


def covariances(
    df: DataFrame, pairs: ColumnPairs, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count``, population ``covariance``, and x's ``mean`` and ``varies`` flag per group and ``pair``."""
    moments = {
        "row_count": count("*"),
        "covariance": covar_pop("x", "y"),
        "mean": avg("x"),
        "varies": _has_variance("x"),
    }
    return (
        stack_pairs(df, pairs, group_cols)
        .groupBy(*group_cols, "pair")
        .agg(*named(moments))
    )


def join_pair_names(
    pair_stats: DataFrame, pairs: ColumnPairs, x_name_col: str, y_name_col: str
) -> DataFrame:
    """List every pair's column names in ``x_name_col`` and ``y_name_col``, and left join ``pair_stats`` to them."""
    indexed_pairs = [(index, *pair) for index, pair in enumerate(pairs)]
    pairs_df = create_local_df(
        pair_stats.sparkSession,
        indexed_pairs,
        f"pair INT, {x_name_col} STRING, {y_name_col} STRING",
    )
    return pairs_df.join(pair_stats, "pair", "left").drop("pair")


def correlation_matrix(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Compute Pearson's r for every pair of ``columns``, using the rows where both are non-null."""
    pairs = list(combinations(sorted(columns), 2))
    by_pair = stack_pairs(df, pairs).groupBy("pair")
    pair_stats = by_pair.agg(
        count("*").alias("pair_rows"), pearson("x", "y").alias("pearson_r")
    )
    return join_pair_names(pair_stats, pairs, "metric_a", "metric_b").fillna(
        0, ["pair_rows"]
    )


def _two_sided_p(correlation: Column, row_count: Column) -> Column:
    """Compute a correlation's two-sided t-test p-value with the incomplete beta function from Spark's bundled Commons Math."""
    beta_method = lit("org.apache.commons.math3.special.Beta"), lit("regularizedBeta")
    p_value = reflect(
        *beta_method, 1 - correlation * correlation, (row_count - 2) / 2, lit(0.5)
    ).cast("DOUBLE")
    return (
        when(correlation.isNull(), None)
        .when(p_value < MIN_P_VALUE, 0.0)
        .otherwise(p_value)
    )


def rank_correlation(
    points: DataFrame, group_col: str, min_rows: Column | int = 3
) -> DataFrame:
    """Compute ``row_count``, ``spearman_r``, ``p_value``, ``slope`` and ``intercept`` per group of (``x``, ``y``) points.

    All but the count are null if either variable is constant or the group has fewer than ``min_rows`` rows.
    """
    is_computable = (count("*") >= min_rows) & _has_variance("x") & _has_variance("y")
    ranked_df = with_average_ranks(points, group_col, ["x", "y"])
    summary = ranked_df.groupBy(group_col).agg(
        count("*").alias("row_count"),
        when(is_computable, pearson("x_rank", "y_rank")).alias("spearman_r"),
        when(is_computable, regr_slope("y", "x")).alias("slope"),
        when(is_computable, regr_intercept("y", "x")).alias("intercept"),
    )
    return summary.withColumn(
        "p_value", _two_sided_p(col("spearman_r"), col("row_count"))
    )


def fit_two_feature_ols(
    df: DataFrame, group_col: str, y: str, x1: str, x2: str, min_rows: int
) -> DataFrame:
    """Fit an ordinary least squares regression of ``y`` on ``x1`` and ``x2`` per group, solved from their covariances.

    Returns ``row_count``, ``intercept``, ``first_coef``, ``second_coef``, ``r_squared`` and ``rmse``. All but the
    count are null if the group has fewer than ``min_rows`` rows, ``y`` is constant, or the solution is not unique.
    """
    var_x1 = var_pop(x1)
    var_x2 = var_pop(x2)
    cov_x1_x2 = covar_pop(x1, x2)
    cov_y_x1 = covar_pop(y, x1)
    cov_y_x2 = covar_pop(y, x2)
    determinant = var_x1 * var_x2 - cov_x1_x2 * cov_x1_x2
    first_coef = (cov_y_x1 * var_x2 - cov_y_x2 * cov_x1_x2) / determinant
    second_coef = (cov_y_x2 * var_x1 - cov_y_x1 * cov_x1_x2) / determinant
    residual_variance = F.abs(
        var_pop(y) - first_coef * cov_y_x1 - second_coef * cov_y_x2
    )
    fit_stats = {
        "intercept": avg(y) - first_coef * avg(x1) - second_coef * avg(x2),
        "first_coef": first_coef,
        "second_coef": second_coef,
        "r_squared": 1 - residual_variance / var_pop(y),
        "rmse": sqrt(residual_variance),
    }
    all_have_variance = _has_variance(y) & _has_variance(x1) & _has_variance(x2)
    is_solvable = (
        (count("*") >= min_rows)
        & all_have_variance
        & (determinant > _COLLINEARITY_TOLERANCE * var_x1 * var_x2)
    )
    aggregates = {name: when(is_solvable, stat) for name, stat in fit_stats.items()}
    return df.groupBy(group_col).agg(count("*").alias("row_count"), *named(aggregates))
