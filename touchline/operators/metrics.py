"""Convert season totals to rates that are comparable across players."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, try_divide, zeroifnull

from touchline.functions.expressions import RoundFunction, without_nan
from touchline.functions.fields import age_in_years

# Maps each per-90-minute rate to the season total it is derived from.
RATE_TOTALS = {
    "goals_p90": "goals",
    "assists_p90": "assists",
    "shots_p90": "shots",
    "tackles_p90": "tackles_won",
    "interceptions_p90": "interceptions",
    "fouls_drawn_p90": "fouls_drawn",
    "fouls_committed_p90": "fouls_committed",
    "crosses_p90": "crosses",
    "xg_p90": "xg",
    "xa_p90": "xa",
    "np_goals_p90": "np_goals",
    "npxg_p90": "npxg",
}
METRICS = ("min_pct", "ppm", *RATE_TOTALS, "shot_accuracy")

_NAN_PRONE_COLUMNS = ("nineties", "points_per_match", "xg", "xa", "npxg", "np_goals")


def minutes_share(rounding: RoundFunction) -> Column:
    """Return minutes played as a percentage of the minutes available in the player's appearances."""
    return rounding(try_divide(col("minutes") * 100.0, col("matches_played") * 90.0), 1)


@cache
def _metric_expressions(rounding: RoundFunction) -> dict[str, Column]:
    # Without provider data, non-penalty goals fall back to total goals and npxG defaults to zero.
    totals = RATE_TOTALS | {
        "np_goals_p90": coalesce("np_goals", "goals"),
        "npxg_p90": zeroifnull("npxg"),
    }
    return {
        "min_pct": minutes_share(rounding),
        "ppm": rounding(col("points_per_match"), 2),
        **{
            rate: rounding(try_divide(total, "nineties"), 2)
            for rate, total in totals.items()
        },
        "shot_accuracy": rounding(
            try_divide(zeroifnull("shots_on_target"), "shots"), 3
        ),
    }


def with_metrics(df: DataFrame, rounding: RoundFunction = F.round) -> DataFrame:
    """Add ``METRICS`` to rows of season totals, parse ``age`` as a number, and replace NaN with null."""
    cleaned_cols = {
        "age": age_in_years("age"),
        **{column: without_nan(column) for column in _NAN_PRONE_COLUMNS},
    }
    return df.withColumns(cleaned_cols).withColumns(_metric_expressions(rounding))
