"""Leaderboards and reports on the scored players. Ties are always broken by ascending ``stat_id``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from touchline.domain import LEADERBOARD_SIZE
from touchline.functions.populations import is_regular
from touchline.operators.frames import materialize
from touchline.operators.market import value_gaps
from touchline.operators.ranking import score_desc_order, leaders, with_row_number
from touchline.operators.scoring import filter_young_outfield
from touchline.plans.season import Season

__all__ = [
    "finishing_report",
    "overall_rank",
    "scores_by_detailed_role",
    "top_attacking_midfielders",
    "top_per_position",
    "undervalued_players",
]


def top_per_position(
    spark: SparkSession, data_dir: str, *, places: int = LEADERBOARD_SIZE
) -> DataFrame:
    """List the top young forwards, midfielders and defenders by score."""
    top_players = leaders(
        Season.at(spark, data_dir).scored,
        ["position"],
        score_desc_order(),
        places,
        "position_rank",
    )
    return top_players.select(
        "position",
        "position_rank",
        "stat_id",
        "player_name",
        "age",
        "mf_type",
        "team_name",
        "competition",
        "minutes",
        "score",
    )


def overall_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all scored rows globally, across positions and leagues."""
    scored = Season.at(spark, data_dir).scored
    ranking_input = materialize(
        scored.select("stat_id", "player_name", "position", "score")
    )
    return with_row_number(ranking_input, score_desc_order(), "overall_rank")


def top_attacking_midfielders(
    spark: SparkSession, data_dir: str, *, places: int = 12
) -> DataFrame:
    """List the top players scored as attacking midfielders, with their per-90 attacking rates."""
    midfielders = Season.at(spark, data_dir).scored.filter(
        "position = 'MF' AND mf_type = 'MF_OFF'"
    )
    return leaders(
        midfielders, ["mf_type"], score_desc_order(), places, "place"
    ).select(
        "place",
        "stat_id",
        "player_name",
        "age",
        "team_name",
        "competition",
        "minutes",
        "goals_p90",
        "assists_p90",
        "shots_p90",
        "fouls_drawn_p90",
        "score",
    )


def scores_by_detailed_role(
    spark: SparkSession, data_dir: str, *, role: str = "AM"
) -> DataFrame:
    """Rank the scored players with the given role on the profile site, regardless of their scoring formula."""
    player_columns = ("player_name", "age", "team_name", "role_code", "minutes")
    output_columns = (*player_columns, "assists_p90", "goals_p90", "shots_p90", "score")
    role_scores = Season.at(spark, data_dir).scored.filter(
        col("position_detail") == role
    )
    ranked = with_row_number(
        materialize(role_scores.select("stat_id", *output_columns)),
        score_desc_order(),
        "place",
    )
    return ranked.select("stat_id", "place", *output_columns)


def finishing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare young regulars' non-penalty goals with npxG, per 90. A positive gap means more goals than expected."""
    gap = F.round(col("np_goals_p90") - col("npxg_p90"), 2)
    return (
        filter_young_outfield(Season.at(spark, data_dir).metrics)
        .filter(is_regular())
        .withColumns({"gap": gap, "has_npxg": isnotnull("npxg")})
        .select(
            "stat_id",
            "player_name",
            "position",
            "team_name",
            "np_goals_p90",
            "npxg_p90",
            "gap",
            "has_npxg",
        )
    )


def undervalued_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's score and market value percentiles. A large ``gap`` indicates an undervalued player."""
    return value_gaps(Season.at(spark, data_dir).scored)
