"""Jobs that compute the score, explain it, and check its calibration."""

from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from touchline.domain import LEADERBOARD_SIZE
from touchline.errors import MissingTableError
from touchline.operators import calibration
from touchline.operators.cleaning import stage
from touchline.operators.frames import materialize
from touchline.operators.metrics import METRICS
from touchline.operators.quality import check_mart
from touchline.operators.scoring import (
    CONTEXT_COLUMNS,
    PLAYER_COLUMNS,
    SCORE_COLUMNS,
    compute_contributions,
    with_warehouse_scores,
)
from touchline.plans.season import SCORING_TABLES, STAR_TABLES, Season
from touchline.reporting import report_examples
from touchline.schemas import TABLES
from touchline.sources.store import Store

__all__ = [
    "calibrate_caps",
    "calibrate_caps_approx",
    "mart_tests",
    "player_metrics",
    "player_scores",
    "rank_shift_coefficients",
    "rank_shift_recalibrated",
    "reliability_by_age",
    "role_balance",
    "run_sql",
    "score_contributions",
    "score_drift",
    "score_factors",
    "score_mart",
]

LEADERBOARD_FILE = str(Path(__file__).with_name("leaderboard.sql"))
SCORE_VIEW = "player_scores"
METRICS_VIEW = "player_metrics"
METRIC_COLUMNS = (*PLAYER_COLUMNS, "team_id", *CONTEXT_COLUMNS, *METRICS)


def player_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-90 rates, playing-time share and shot accuracy for every fact row with a matching player and team."""
    return Season.at(spark, data_dir).metrics.select(*METRIC_COLUMNS)


def score_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scoring role, age bonus, reliability and club factor for each young outfield row."""
    return Season.at(spark, data_dir).factors.select(
        "stat_id",
        "mf_type",
        "role_code",
        "age_bonus",
        "reliability",
        "club_coef",
        "club_factor",
    )


def register_score_view(scores: DataFrame) -> DataFrame:
    """Register ``scores`` as the session's score view, replacing any existing one."""
    scores.createOrReplaceTempView(SCORE_VIEW)
    return scores


def get_score_view(spark: SparkSession) -> DataFrame:
    """Return the session's score view, or raise ``MissingTableError`` if it is not registered."""
    if not spark.catalog.tableExists(SCORE_VIEW):
        raise MissingTableError(
            f"The view {SCORE_VIEW} does not exist; run the job of that name first."
        )
    return spark.table(SCORE_VIEW)


def player_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the young outfield rows and register the result as the ``player_scores`` view. Unscored rows are kept."""
    return register_score_view(Season.at(spark, data_dir).score_view)


def run_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    sql_file: str = LEADERBOARD_FILE,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run the query in ``sql_file``, by default the leaderboard, against the stored tables and two temporary views.

    The views are ``player_metrics`` and ``player_scores``. ``parameters`` are bound to the query's ``:name`` markers;
    ``:places`` defaults to 10.
    """
    season = Season.at(spark, data_dir)
    season.store.require(*SCORING_TABLES)
    for name in filter(season.store.has, TABLES):
        season.table(name).createOrReplaceTempView(name)
    season.metrics.select(*METRIC_COLUMNS).createOrReplaceTempView(METRICS_VIEW)
    register_score_view(season.score_view)
    query_args = {"places": LEADERBOARD_SIZE, **dict(parameters or {})}
    return spark.sql(Path(sql_file).read_text(encoding="utf-8"), args=query_args)


def _build_mart(store: Store) -> DataFrame:
    """Stage the star schema as ``staged_<table>`` views, register the metrics view, and compute warehouse scores."""
    staged = {
        name: stage(store.read_as_stored(name), TABLES[name])
        for name in (*STAR_TABLES, "team_points")
    }
    for name, table in staged.items():
        table.createOrReplaceTempView(f"staged_{name}")
    season = Season(store, staged)
    season.rated_metrics.select(*METRIC_COLUMNS).createOrReplaceTempView(METRICS_VIEW)
    return with_warehouse_scores(season.factors, season.scorecard).select(
        *SCORE_COLUMNS
    )


def score_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the warehouse score mart, in which a null metric gets maximum points. Failed tests only warn."""
    mart = Store.for_output(spark, out_dir).replace(
        "score_mart", _build_mart(Store(spark, data_dir))
    )
    report_examples(
        "Failed mart tests",
        check_mart(mart).filter("NOT passed").select("test", "violations"),
    )
    return mart


def mart_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the warehouse's five data quality tests on the score mart, without writing it."""
    mart = _build_mart(Store(spark, data_dir)).select(
        "player_id", "player_name", "position", "score"
    )
    return check_mart(materialize(mart))


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rows whose score or rank differs between the mart and the view."""
    season = Season.at(spark, data_dir)
    return calibration.warehouse_drift(season.scores, season.scorecard)


def score_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each raw score into the points contributed by each metric."""
    season = Season.at(spark, data_dir)
    return compute_contributions(season.scored, season.scorecard)


def calibrate_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tuned cap with the range and exact 95th percentile of its metric."""
    season = Season.at(spark, data_dir)
    return calibration.cap_statistics(season.scored, season.scorecard)


def calibrate_caps_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tuned metric's 95th percentile, with a relative rank error of at most 0.05%."""
    season = Season.at(spark, data_dir)
    return calibration.cap_estimates(season.scored, season.scorecard)


def rank_shift_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's rank change when either reliability or the club factor is excluded from the score."""
    return calibration.rank_shift_without_coefficients(
        Season.at(spark, data_dir).scored
    )


def rank_shift_recalibrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute scores with the tuned caps set to this season's 95th percentiles, and report the rank changes."""
    season = Season.at(spark, data_dir)
    input_columns = (
        "stat_id",
        "role_code",
        "minutes",
        *METRICS,
        "age_bonus",
        "reliability",
        "club_factor",
        "score",
    )
    scored = materialize(season.scored.select(*input_columns))
    return calibration.compare_scorecards(
        scored, calibration.recalibrate(scored, season.scorecard)
    )


def reliability_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each age group's rank gain from needing fewer minutes than adults to reach full reliability."""
    return calibration.rank_shift_by_age(Season.at(spark, data_dir).scored)


def role_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean points per role and scorecard term, to identify roles disadvantaged by their caps."""
    season = Season.at(spark, data_dir)
    return calibration.term_score_shares(season.scored, season.scorecard)
