"""Club coefficients, which boost players at weaker, under-scouted clubs and discount those at stronger clubs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from touchline.functions.expressions import round_half_even, sum_or_zero
from touchline.functions.fields import league_matchdays
from touchline.functions.names import folded
from touchline.operators.frames import Sized, materialize, materialize_with_size
from touchline.operators.joins import lookup_join
from touchline.operators.name_join import find_similar_names
from touchline.operators.ranking import first_per_key

# Coefficients of the strongest and weakest clubs across all leagues, and the difference between them.
MIN_COEFFICIENT = 0.70
MAX_COEFFICIENT = 1.15
COEFFICIENT_SPAN = 0.45
# Minimum name similarity for suggesting a points entry. A six-letter name still matches with "FC" added.
SAME_CLUB_RATIO = 80

COEFFICIENT_COLUMNS = (
    "team_id",
    "team_name",
    "rounds",
    "points_per_match",
    "club_coef",
)


def rate_clubs(teams: DataFrame, points: DataFrame) -> Sized:
    """Compute each team's points per match and coefficient. Both are null if no points entry matches its name.

    The minimum and maximum points per match are collected in the same pass that materialises the teams.
    """
    matchdays = league_matchdays("competition")
    ppm = col("points_per_match")
    rated = teams.join(points, "team_name", "left").withColumns(
        {
            "rounds": matchdays,
            "points_per_match": round_half_even(col("points") / matchdays, 2),
        }
    )
    sized = materialize_with_size(rated, lowest=F.min(ppm), highest=F.max(ppm))
    min_ppm = sized.figures["lowest"] or 0.0
    max_ppm = sized.figures["highest"] or 0.0
    discount = try_divide(COEFFICIENT_SPAN * (ppm - min_ppm), lit(max_ppm - min_ppm))
    return sized._replace(
        rows=sized.rows.withColumn(
            "club_coef", round_half_even(MAX_COEFFICIENT - discount, 3)
        )
    )


def coefficient_table(rated: DataFrame) -> DataFrame:
    """Select the coefficient columns from the ``rate_clubs`` output for teams that have points."""
    return rated.filter("points_per_match IS NOT NULL").select(*COEFFICIENT_COLUMNS)


def unrated_clubs(teams: DataFrame, points: DataFrame, players: DataFrame) -> DataFrame:
    """Return club names without points, with the number of players who default to a neutral coefficient."""
    unrated = teams.filter("team_name IS NOT NULL").join(
        points, "team_name", "left_anti"
    )
    squad_sizes = players.groupBy("team_id").count()
    return (
        unrated.join(squad_sizes, "team_id", "left")
        .groupBy("team_name")
        .agg(sum_or_zero("count").alias("players"))
    )


def suggest_points_matches(teams: DataFrame, points: DataFrame) -> DataFrame:
    """Suggest the most similar unmatched points entry for each club without points, or nulls if none is close."""
    clubs = (
        teams.filter("team_name IS NOT NULL")
        .select("team_name", lit(True).alias("is_club"))
        .distinct()
    )
    unmatched = clubs.join(points, "team_name", "full").filter(
        "is_club IS NULL OR points IS NULL"
    )
    unmatched = materialize(unmatched.withColumn("name", folded("team_name")))
    unrated = unmatched.filter("is_club").select("team_name", "name")
    unused = unmatched.filter("is_club IS NULL").selectExpr(
        "points", "team_name AS entered_name", "name AS match"
    )

    candidates = first_per_key(unused, ["match"], "entered_name")
    matches = find_similar_names(
        unrated.select("name").distinct(), candidates, SAME_CLUB_RATIO
    )
    best_matches = first_per_key(matches, ["name"], -col("name_ratio"), "entered_name")
    suggestions = lookup_join(unrated, best_matches, "name", spread_by="team_name")
    return suggestions.select("team_name", "entered_name", "points", "name_ratio")
