"""Crosswalk table that maps each stored player to their records in the other sources."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, min_by, struct

from touchline.functions.expressions import sum_columns
from touchline.operators.joins import lookup_join

_SOURCE_COLUMNS = ("provider_row_id", "profile_path", "prior_row_id")


def build_crosswalk(
    players: DataFrame,
    facts: DataFrame,
    provider_links: DataFrame,
    profile_links: DataFrame,
    season_links: DataFrame,
) -> DataFrame:
    """Map each player to the provider row that enriches their facts, their accepted profile and prior-season row."""
    enriched = provider_links.join(
        facts.select("player_id").distinct(), "player_id", "left_semi"
    )
    enriched = enriched.selectExpr(
        "player_id", "stage AS provider_stage", "source_row_id AS provider_row_id"
    )
    accepted_profiles = profile_links.filter("flag = 'accepted'").select(
        "player_id", "profile_path"
    )
    prior_season = season_links.groupBy(col("matched_name").alias("player_name")).agg(
        min_by("row_id", struct(-col("name_ratio"), "row_id")).alias("prior_row_id")
    )
    return (
        lookup_join(players, prior_season, "player_name", spread_by="player_id")
        .join(enriched, "player_id", "left")
        .join(accepted_profiles, "player_id", "left")
        .select("player_id", "player_name", "provider_stage", *_SOURCE_COLUMNS)
        .fillna("none", ["provider_stage"])
        .withColumn(
            "sources",
            sum_columns(isnotnull(source).cast("INT") for source in _SOURCE_COLUMNS),
        )
    )
