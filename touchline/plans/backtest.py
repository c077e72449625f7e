"""Jobs that backtest prior-season scores against current-season playing time."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import backtest, learned_weights
from touchline.operators.frames import create_local_df, materialize
from touchline.operators.landed import merge_families
from touchline.operators.metrics import with_metrics
from touchline.operators.scorecard import Scorecard
from touchline.plans.ingest import PRIOR_SEASON_EXPORT
from touchline.plans.season import Season
from touchline.reporting import log, report
from touchline.schemas import TABLES, to_ddl
from touchline.session import run_concurrently
from touchline.sources.season_file import read_prior_season
from touchline.sources.store import Store
from touchline.sources.text_files import export_csv

__all__ = [
    "backtest_scores",
    "fit_next_share",
    "learn_score_weights",
    "link_seasons",
    "mean_reversion_check",
    "rate_repeatability",
    "season_backtest",
    "season_panel",
    "survivor_bias",
]

BACKTEST_SCORECARD = "backtest"
LEARNED_SCORECARD_TABLE = "learned_scorecard"


def _compute_prior_scores(
    season: Season, prior_df: DataFrame | None = None
) -> DataFrame:
    if prior_df is None:
        prior_df = merge_families(season.table("stat_families"))
    return backtest.score_prior_season(
        prior_df, Scorecard.load(season.table("scorecards"), BACKTEST_SCORECARD)
    )


def build_season_links(season: Season, prior_df: DataFrame | None = None) -> DataFrame:
    """Return each scored prior-season row with its match in the stored season, if any."""
    return backtest.link_to_stored_season(
        _compute_prior_scores(season, prior_df), season.facts, season.players
    )


def backtest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the prior season's young players with the backtest scorecard."""
    return _compute_prior_scores(Season.at(spark, data_dir))


def link_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match scored prior-season players to the stored season, requiring a name similarity of at least 85."""
    return build_season_links(Season.at(spark, data_dir)).select(
        "row_id", "player_name", "matched_name", "name_ratio"
    )


def season_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a panel of each player's prior-season score and subsequent change in playing-time share."""
    return backtest.build_panel(build_season_links(Season.at(spark, data_dir)))


def season_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    prior_season_file: str | None = None,
) -> DataFrame:
    """Test whether the score predicts the change in playing time, overall and per position, and export the panel.

    The prior season is read from the flat CSV ``prior_season_file``. If omitted, the CSV is first generated from
    ``stat_families``.
    """
    season = Season.at(spark, data_dir)
    target = Store.for_output(spark, out_dir)
    if prior_season_file is None:
        export_csv(
            target, PRIOR_SEASON_EXPORT, merge_families(season.table("stat_families"))
        )
        prior_season_file = target.path(PRIOR_SEASON_EXPORT)
    links_df = materialize(
        build_season_links(season, read_prior_season(spark, prior_season_file))
    )
    panel_row_count, summary_df = run_concurrently(
        spark,
        lambda: export_csv(target, "backtest_panel", backtest.build_panel(links_df)),
        lambda: backtest.backtest_summary(links_df),
    )
    if panel_row_count < backtest.SMALL_SAMPLE_THRESHOLD:
        log.warning(
            "Only %d players were found in both seasons, too few to conclude anything.",
            panel_row_count,
        )
    return summary_df


def mean_reversion_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether regression to the mean explains the backtest's correlation."""
    return backtest.mean_reversion(materialize(season_panel(spark, data_dir)))


def fit_next_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress next season's playing-time share on the score and the baseline share, overall and per position."""
    return backtest.regress_next_share(season_panel(spark, data_dir))


def learn_score_weights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit each role's weights to next season's playing-time share and compare them with the manual weights.

    The share is regressed on the backtest scorecard's terms with non-negative coefficients, which are normalised to
    sum to 1. Both sets of weights are evaluated by five-fold cross-validation. Roles with fewer than ten players get
    no result. The weights are written to ``learned_scorecard``, whose rows can be appended to ``scorecards``. This
    job does not modify ``scorecards``.
    """
    season = Season.at(spark, data_dir)
    scorecard = Scorecard.load(season.table("scorecards"), BACKTEST_SCORECARD)
    features = scorecard.unweighted_points().alias("features")
    scores_df = backtest.score_prior_season(
        merge_families(season.table("stat_families")), scorecard, features
    )
    links_df = backtest.link_to_stored_season(scores_df, season.facts, season.players)
    terms = learned_weights.learn_weights(
        backtest.build_panel(links_df, "role_code", "raw_score", "features"), scorecard
    )
    for role, term in {term.role_code: term for term in terms}.items():
        report(
            f"Held-out error of {role}",
            {"learned": term.learned_rmse, "hand_set": term.hand_rmse},
        )

    (max_term_id,) = (
        season.table("scorecards").selectExpr("coalesce(max(term_id), 0)").first()
    )
    scorecard_rows = learned_weights.with_learned_weights(scorecard, terms).settings(
        max_term_id + 1
    )
    target = Store.for_output(spark, out_dir)
    target.replace(
        LEARNED_SCORECARD_TABLE,
        create_local_df(spark, scorecard_rows, to_ddl(TABLES["scorecards"])),
    )
    return create_local_df(spark, terms, learned_weights.LEARNED_TERMS_SCHEMA)


def survivor_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for survivorship bias by comparing the prior-season scores of matched and unmatched players."""
    return backtest.compare_attrition_scores(
        build_season_links(Season.at(spark, data_dir))
    )


def rate_repeatability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each rate's season-to-season correlation by age and minutes played, to calibrate reliability.

    Players are joined on normalised name, using only names that appear exactly once in each season.
    """
    season = Season.at(spark, data_dir)
    prior_df = backtest.align_to_fact_schema(
        merge_families(season.table("stat_families"))
    )
    return backtest.repeatability(with_metrics(prior_df), season.metrics)
