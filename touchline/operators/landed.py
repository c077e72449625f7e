"""Deduplicate landed source statistics, which include repeats and corrections, to the latest row per player."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, max_by, struct, when

from touchline.domain import PRIOR_SEASON, PROVIDER_CODES, STORED_SEASON
from touchline.functions.expressions import without_nan
from touchline.operators.ranking import last_per_key
from touchline.schemas import PRIOR_SEASON_SCHEMA

# Grouping on this key sorts the rows, which is fastest with the highest-cardinality column first.
SOURCE_KEY = ("player", "team", "league")

# For each statistic family, maps the flat output columns to their paths in the source's two-level header.
FAMILY_COLUMNS = {
    "standard": {
        "row_id": "row_id",
        "position": "pos",
        "age": "age",
        "matches_played": "playing_time.mp",
        "minutes": "playing_time.mins",
        "nineties": "playing_time.n90s",
        "goals": "performance.gls",
        "assists": "performance.ast",
        "yellow_cards": "performance.crdy",
        "red_cards": "performance.crdr",
    },
    "misc": {
        "interceptions": "performance.intc",
        "tackles_won": "performance.tklw",
        "fouls_committed": "performance.fls",
        "fouls_drawn": "performance.fld",
        "crosses": "performance.crs",
    },
    "shooting": {"shots": "standard.sh", "shots_on_target": "standard.sot"},
}

# The column names the provider has used for each measure, in order of preference.
MEASURE_NAMES = {
    "xg": ("xg",),
    "xa": ("xa",),
    "npxg": ("npxg", "np_xg"),
    "np_goals": ("np_goals", "npg"),
    "xg_buildup": ("xg_buildup", "xgbuildup"),
}
PROVIDER_DETAILS = ("position", "minutes", "goals", *MEASURE_NAMES)


def _filter_season_and_leagues(
    df: DataFrame, season: str, leagues: Sequence[str]
) -> DataFrame:
    return df.filter((col("season") == season) & col("league").isin(*leagues))


def _latest_family_stats(family: str) -> Column:
    statistics = struct(
        *(col(source).alias(name) for name, source in FAMILY_COLUMNS[family].items())
    )
    return max_by(statistics, when(col("stat_type") == family, col("row_id")))


def merge_families(
    families_df: DataFrame,
    season: str = PRIOR_SEASON,
    leagues: Sequence[str] = PROVIDER_CODES,
) -> DataFrame:
    """Merge the latest row of each family into one flat row per player and club that has a standard row.

    A single aggregation replaces two joins: it needs one scan and one shuffle, and treats null names as equal.
    """
    return (
        _filter_season_and_leagues(families_df, season, leagues)
        .filter(col("stat_type").isin(*FAMILY_COLUMNS))
        .groupBy(*SOURCE_KEY)
        .agg(*(_latest_family_stats(family).alias(family) for family in FAMILY_COLUMNS))
        .filter("standard IS NOT NULL")
        .select(*SOURCE_KEY, *(f"{family}.*" for family in FAMILY_COLUMNS))
        .withColumnsRenamed(
            {"league": "competition", "team": "team_name", "player": "player_name"}
        )
        .select(*PRIOR_SEASON_SCHEMA)
    )


def get_latest_totals(
    pulls_df: DataFrame,
    season: str = STORED_SEASON,
    leagues: Sequence[str] = PROVIDER_CODES,
    details: Sequence[str] = PROVIDER_DETAILS,
) -> DataFrame:
    """Return the most recently fetched provider row for each player and club. Supports streaming input.

    Spark cannot prune columns through the whole-row deduplication, so pass only the ``details`` that are needed.
    """
    measures = {
        name: coalesce(*map(without_nan, aliases))
        for name, aliases in MEASURE_NAMES.items()
    }
    columns = ("row_id", "league", "team", "player", *details)
    totals_df = (
        _filter_season_and_leagues(pulls_df, season, leagues)
        .withColumns(measures)
        .select("fetched_at", *columns)
    )
    return last_per_key(totals_df, SOURCE_KEY, "fetched_at", "row_id").select(*columns)
