"""Data quality and profiling jobs for a stored season."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from touchline.operators import audits, quality
from touchline.operators.crosswalk import build_crosswalk
from touchline.operators.frames import collect_at_most, create_local_df, materialize
from touchline.operators.metrics import METRICS
from touchline.operators.scoring import SCORE_COLUMNS, with_factors, with_scores
from touchline.plans.backtest import build_season_links
from touchline.plans.enrichment import cascade_of
from touchline.plans.profiles import build_profile_links
from touchline.plans.scores import SCORE_VIEW
from touchline.plans.season import SCORING_TABLES, STAR_TABLES, Season
from touchline.reporting import report
from touchline.session import run_concurrently
from touchline.sources.store import Store

__all__ = [
    "catalog_inventory",
    "lookup_players",
    "player_crosswalk",
    "population_summary",
    "quality_gate",
    "quality_violations",
    "role_frequencies",
    "scorecard_checks",
]

_MAX_RULES = 1000


def run_quality_gate(season: Season, scored: DataFrame) -> DataFrame:
    """Evaluate every quality rule for a season. ``scored`` should already be materialised."""
    scorecards_df = season.table("scorecards")
    return quality.gate(
        season.facts,
        season.players,
        season.teams,
        season.coefficients,
        scored,
        scorecards_df,
        season.scorecard,
    )


def report_blocking_failures(gate: DataFrame) -> list[Row]:
    """Log the result of every quality rule and return the failures that block publishing."""
    results = collect_at_most(materialize(gate), _MAX_RULES, "rules")
    for result in results:
        report("Quality", result.asDict())
    return [
        result for result in results if result.severity == "block" and not result.passed
    ]


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all nineteen data and formula rules. The season can be published if no blocking rule fails."""
    season = Season.at(spark, data_dir)
    season.store.require(*SCORING_TABLES)
    scored_df = season.scored.select(
        "stat_id",
        "role_code",
        *METRICS,
        "club_coef",
        "club_factor",
        "raw_score",
        "score"
    )
    return run_quality_gate(season, materialize(scored_df))


def quality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule and record id of every row-level rule violation."""
    season = Season.at(spark, data_dir)
    return quality.violations(
        season.facts, season.players, season.teams, season.coefficients, season.scored
    )


def scorecard_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each role's weights sum to 1 and that observed values come close to each cap."""
    season = Season.at(spark, data_dir)
    return quality.check_scorecards(
        season.table("scorecards"), season.scorecard, season.scored
    )


def catalog_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completeness of every column in the star schema tables and the score view."""
    season = Season.at(spark, data_dir)
    season.store.require(*SCORING_TABLES)
    tables = {
        **{name: season.store.read_as_stored(name) for name in STAR_TABLES},
        SCORE_VIEW: season.score_view,
    }
    return audits.column_completeness(tables).withColumn(
        "in_score_view", col("column_name").isin(*SCORE_COLUMNS)
    )


def role_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count players by position and detailed role."""
    return audits.count_detailed_roles(Store(spark, data_dir).read("dim_player"))


def population_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count players, young-player rows, enriched rows and scored rows per competition."""
    season = Season.at(spark, data_dir)
    return audits.summarize_populations(
        with_scores(with_factors(season.rated_metrics), season.scorecard)
    )


def lookup_players(
    spark: SparkSession, data_dir: str, *, names: Sequence[str] = ()
) -> DataFrame:
    """Look up all stored player statistics by exact name, using ``scout_requests`` if ``names`` is empty."""
    season = Season.at(spark, data_dir)
    if names:
        names_df = create_local_df(
            spark, [(name,) for name in names], "player_name STRING"
        )
    else:
        names_df = season.table("scout_requests").selectExpr(
            "query_text AS player_name"
        )
    return audits.get_player_statistics(names_df, season.players, season.facts)


def player_crosswalk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    approximate: bool = False
) -> DataFrame:
    """Write a crosswalk table that maps each player to their provider row, profile and prior-season row."""
    season = Season.at(spark, data_dir)
    link_dfs = run_concurrently(
        spark,
        lambda: cascade_of(season, approximate).links,
        lambda: materialize(build_profile_links(season)),
        lambda: materialize(build_season_links(season)),
    )
    crosswalk_df = build_crosswalk(season.players, season.facts, *link_dfs)
    return Store.for_output(spark, out_dir).replace("player_crosswalk", crosswalk_df)
