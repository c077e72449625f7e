"""End-to-end scouting pipeline for a new season, starting from its raw file."""

from pyspark.sql import DataFrame, SparkSession

from touchline.domain import LEADERBOARD_SIZE, OUTFIELD_POSITIONS
from touchline.functions.fields import age_in_years
from touchline.operators import profiles
from touchline.operators.frames import collect_at_most, materialize
from touchline.operators.ranking import score_desc_order, leaders
from touchline.operators.star import join_star_schema
from touchline.operators.style_space import PCA_COLUMNS
from touchline.plans.ingest import load_star_schema, store_coefficients
from touchline.plans.profiles import store_profiles
from touchline.plans.styles import export_clusters, store_coordinates
from touchline.reporting import report
from touchline.session import run_concurrently
from touchline.sources.store import Store

__all__ = ["analyse_new_season"]


def _report_top_players(scored: DataFrame) -> None:
    top_players = leaders(
        scored, ["position"], score_desc_order(), LEADERBOARD_SIZE, "place"
    ).orderBy("place")
    rows = collect_at_most(
        top_players, LEADERBOARD_SIZE * len(OUTFIELD_POSITIONS), "leaders"
    )
    for position in OUTFIELD_POSITIONS:
        leaderboard = {
            row.place: f"{row.player_name} {row.score}"
            for row in rows
            if row.position == position
        }
        report(f"Best {position}", leaderboard)


def analyse_new_season(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    season_file: str | None = None,
) -> DataFrame:
    """Load a new season, match players to profiles, run style PCA and clustering, and compute scores.

    Writes the same outputs as the individual jobs. Returns every new fact row with its profile, style and score
    columns, which are null where a step excludes the row. Both models are fitted on the new season only.
    """
    source = Store(spark, data_dir)
    target = Store.for_output(spark, out_dir)
    source.require("site_pages", "team_points", "scorecards")
    season = load_star_schema(source, target, season_file)
    players, coefficients = run_concurrently(
        spark,
        lambda: store_profiles(season, season.players, target),
        lambda: store_coefficients(season, target),
    )
    season = season.using(dim_player=players, club_coefficients=coefficients)
    coordinates, clusters, scored = run_concurrently(
        spark,
        lambda: store_coordinates(season, target),
        lambda: export_clusters(season, target),
        lambda: materialize(
            season.scored.select("stat_id", "player_name", "position", "score")
        ),
    )
    _report_top_players(scored)
    base_cols = (
        "stat_id",
        "player_id",
        "player_name",
        "team_name",
        age_in_years("age").alias("age"),
        "position",
        "flag",
    )
    return (
        join_star_schema(season.facts, players, season.teams)
        .select(*base_cols, *profiles.PROFILE_COLUMNS)
        .join(coordinates.select("stat_id", *PCA_COLUMNS), "stat_id", "left")
        .join(
            clusters.select("stat_id", "role_group", "cluster_no", "cluster_label"),
            "stat_id",
            "left",
        )
        .join(scored.select("stat_id", "score"), "stat_id", "left")
    )
