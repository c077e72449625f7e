"""Score young outfield players as raw score * reliability * club factor."""

from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, least, lit, try_divide, when

from touchline.functions.expressions import MinFunction, at_most, case_when, map_lookup
from touchline.functions.populations import is_outfield, is_young
from touchline.operators.frames import prevent_filter_pushdown, in_new_method
from touchline.operators.metrics import METRICS
from touchline.operators.scorecard import Scorecard


class AgeBand(NamedTuple):
    """The youth bonus and minutes divisor for an age band. Reliability is 1 once minutes reach half the divisor."""

    bonus: float
    minutes_divisor: float


# Keyed by inclusive maximum age. The youngest get few minutes because of their age, so their reliability rises faster.
AGE_BANDS = {
    17: AgeBand(2.0, 1200.0),
    18: AgeBand(1.7, 1800.0),
    19: AgeBand(1.4, 2400.0),
    20: AgeBand(1.1, 3000.0),
}
DEFAULT_AGE_BAND = AgeBand(0.8, 3000.0)
# Minimum minutes required to be scored, by role.
MINIMUM_MINUTES = {"FW": 300, "MF_DEF": 400, "MF_OFF": 400, "DF": 500}
# A midfielder is defensive when tackles won plus interceptions exceed this multiple of goals plus assists.
DEFENSIVE_RATIO = 3.0
# A full season of 34 matches.
SEASON_MINUTES = 3060.0

PLAYER_COLUMNS = ("stat_id", "player_id", "player_name", "position")
CONTEXT_COLUMNS = (
    "team_name",
    "competition",
    "age",
    "minutes",
    "nineties",
    "matches_played",
)
FACTOR_COLUMNS = ("age_bonus", "reliability", "club_coef", "mf_type", "role_code")
SCORE_COLUMNS = (
    *PLAYER_COLUMNS,
    *CONTEXT_COLUMNS,
    *METRICS,
    *FACTOR_COLUMNS,
    "raw_score",
    "score",
)


def age_band_value(field_name: str) -> Column:
    """Return the given ``AgeBand`` field for the row's age."""
    age = col("age")
    branches = (
        (age <= max_age, getattr(band, field_name))
        for max_age, band in AGE_BANDS.items()
    )
    return case_when(branches, otherwise=getattr(DEFAULT_AGE_BAND, field_name))


def meets_minimum_minutes() -> Column:
    """Return whether the row meets the minimum minutes for its role."""
    return col("minutes") >= map_lookup("role_code", MINIMUM_MINUTES, "BIGINT")


def filter_young_outfield(metrics: DataFrame) -> DataFrame:
    """Filter to young outfield players, regardless of minutes played."""
    return metrics.filter(is_young() & is_outfield())


def role_columns(defence_rate: Column, attack_rate: Column) -> dict[str, Column]:
    """Build ``mf_type`` and ``role_code``, classifying midfielders by ``defence_rate`` and ``attack_rate``."""
    position = col("position")
    mf_type = when(
        position == "MF",
        when(defence_rate > attack_rate * DEFENSIVE_RATIO, "MF_DEF").otherwise(
            "MF_OFF"
        ),
    )
    return {
        "mf_type": mf_type,
        "role_code": when(position.isin("FW", "DF"), position).otherwise(mf_type),
    }


def reliability(divisor: Column | float, minimum: MinFunction = at_most) -> Column:
    """Return the reliability factor for a player's rates, which rises from 0.5 at zero minutes to at most 1."""
    return minimum(0.5 + col("minutes") / divisor, lit(1.0))


@cache
def _factor_columns(minimum: MinFunction) -> dict[str, Column]:
    defence_rate = try_divide(
        col("tackles_won").cast("DOUBLE") + col("interceptions"), "nineties"
    )
    attack_rate = try_divide(col("goals").cast("DOUBLE") + col("assists"), "nineties")
    club_coef = coalesce("club_coef", lit(1.0))
    # Playing time indicates ability at any club, so minutes shrink the club coefficient towards 1 by up to 25% of the gap.
    season_share = minimum(col("minutes") / SEASON_MINUTES, lit(0.5))
    return {
        **role_columns(defence_rate, attack_rate),
        "age_bonus": age_band_value("bonus"),
        "reliability": reliability(age_band_value("minutes_divisor"), minimum),
        "club_coef": club_coef,
        "club_factor": club_coef + (1 - club_coef) * season_share * 0.5,
    }


def with_factors(metrics: DataFrame, minimum: MinFunction = at_most) -> DataFrame:
    """Add the role, age bonus, reliability and club factor columns. A null ``club_coef`` defaults to 1 (neutral)."""
    return metrics.withColumns(_factor_columns(minimum))


def final_score(*factors: str) -> Column:
    """Multiply the raw score by ``factors``. The result is not clamped and can exceed 10."""
    product = col("raw_score")
    for factor in factors:
        product *= col(factor)
    return F.round(product, 1)


def with_scores(factors: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Add ``raw_score`` and ``score``. Both are null below the role's minimum minutes or if a required metric is null."""
    return _score(factors, meets_minimum_minutes(), scorecard.total())


def with_warehouse_scores(factors: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Add scores using SQL warehouse semantics: LEAST skips nulls, so null metrics or minutes get full credit."""
    return _score(
        with_factors(factors, least),
        isnull("minutes") | meets_minimum_minutes(),
        scorecard.total(least),
    )


def _score(factors: DataFrame, is_eligible: Column, total: Column) -> DataFrame:
    raw_scores = in_new_method(factors).withColumn(
        "raw_score", when(is_eligible, F.round(total, 1))
    )
    return raw_scores.withColumn("score", final_score("reliability", "club_factor"))


def filter_scored(scores: DataFrame) -> DataFrame:
    """Filter to rows with a non-null score. The lowest minutes threshold of any role can be pushed down to the scan."""
    candidates = scores.filter(col("minutes") >= min(MINIMUM_MINUTES.values()))
    return prevent_filter_pushdown(candidates, "score").filter("score IS NOT NULL")


def compute_contributions(scored_df: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Return the metric value, points and maximum points for each scored row and term of its role."""
    value, term = col("metric_value"), col("term")
    return scorecard.rows_per_term(scored_df).select(
        "stat_id",
        "term.term_id",
        "role_code",
        "term.metric",
        value,
        "points",
        (10 * term["weight"]).alias("max_points"),
        coalesce(value > term["cap"], lit(False)).alias("capped"),
    )
