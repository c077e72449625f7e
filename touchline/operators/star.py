"""Build a season's star schema (team, player and fact tables) from its cleaned source lines.

Surrogate keys start at 1 and follow the order of first appearance in the file. They depend only on ``line_no``, so
reloading the same file produces the same keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, min_by, struct, try_sum, when

from touchline.functions.expressions import all_of
from touchline.operators.cleaning import STATISTICS, stage
from touchline.operators.frames import Sized, with_estimated_size
from touchline.operators.joins import Bucketed, to_dataframe, lookup_join
from touchline.operators.ranking import with_row_number
from touchline.schemas import TABLES
from touchline.session import run_concurrently

PLAYER_KEY = ("player_name", "birth_year")


def season_players(lines: DataFrame) -> DataFrame:
    """Aggregate to one row per name and birth year, taking attributes from the first line. Supports streaming input."""
    players = lines.groupBy(*PLAYER_KEY).agg(
        F.min("line_no").alias("first_line_no"),
        min_by(struct("nation", "position", "age", "team_name"), "line_no").alias(
            "first_line"
        ),
        count("*").alias("line_count"),
        try_sum("minutes").alias("total_minutes"),
    )
    return players.select(
        *PLAYER_KEY, "first_line_no", "first_line.*", "line_count", "total_minutes"
    )


def _with_team_ids(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Add the lowest ``team_id`` matching the team name on each player's first line."""
    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct("team_name")
    team_lookup = teams.groupBy(join_key.alias("club")).agg(
        F.min("team_id").alias("team_id")
    )
    return lookup_join(
        players.withColumn("club", join_key), team_lookup, "club", spread_by="player_id"
    )


def build_star_schema(lines: DataFrame) -> dict[str, DataFrame]:
    """Build the dimension and fact tables, keyed by table name.

    There is one team per name and competition, one player per name and birth year, and one fact per line, so a
    transferred player has several facts. Expected goals are null until the facts are enriched.
    """
    distinct_teams = lines.groupBy("team_name", "competition").agg(
        F.min("line_no").alias("first_line_no")
    )
    teams, players, facts = run_concurrently(
        lines.sparkSession,
        lambda: with_row_number(distinct_teams, ["first_line_no"], "team_id"),
        lambda: with_row_number(season_players(lines), ["first_line_no"], "player_id"),
        lambda: with_row_number(
            lines.select("line_no", *PLAYER_KEY, *STATISTICS), ["line_no"], "stat_id"
        ),
    )
    natural_key = when(all_of(map(isnotnull, PLAYER_KEY)), struct(*PLAYER_KEY)).alias(
        "who"
    )
    facts = lookup_join(
        facts.select("*", natural_key),
        players.select(natural_key, "player_id"),
        "who",
        spread_by="stat_id",
    )
    return {
        "dim_team": stage(teams, TABLES["dim_team"]),
        "dim_player": stage(_with_team_ids(players, teams), TABLES["dim_player"]),
        "fact_stats": stage(facts, {**TABLES["fact_stats"], "line_no": "BIGINT"}),
    }


def with_team(
    df: DataFrame, teams: DataFrame | Sized, spread_by: str = "player_id"
) -> DataFrame:
    """Inner join the team dimension on ``team_id``, spreading large teams across tasks to avoid skew."""
    return lookup_join(df, teams, "team_id", spread_by, "inner")


def join_star_schema(
    facts: DataFrame | Bucketed, players: DataFrame, teams: DataFrame | Sized
) -> DataFrame:
    """Join each fact to its player and the player's team. ``players`` is not materialized, to allow filter pushdown."""
    if isinstance(facts, Bucketed) and facts.key == "player_id":
        player_facts = facts.join(players)
    else:
        player_facts = lookup_join(
            to_dataframe(facts),
            with_estimated_size(players),
            "player_id",
            "stat_id",
            "inner",
        )
    return with_team(player_facts, teams, "stat_id")


def roster(facts: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the ``join_star_schema`` rows, plus a row with null statistics for each player with a known team but no facts.

    This is equivalent to a left join, which is avoided because a skewed key on its right side cannot be split.
    """
    players_without_facts = players.join(
        facts.select("player_id").distinct(), "player_id", "left_anti"
    )
    return join_star_schema(facts, players, teams).unionByName(
        with_team(players_without_facts, teams), allowMissingColumns=True
    )
