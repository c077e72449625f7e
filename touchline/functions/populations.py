"""Filter predicates shared across jobs. A null age, position or minutes never matches a predicate on that column."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from touchline.domain import MIN_REGULAR_MINUTES, YOUNG_AGE_THRESHOLD
from touchline.functions.expressions import without_nan


def is_young() -> Column:
    """Match players in the age range that the score targets. ``age`` must already be numeric."""
    return col("age") <= YOUNG_AGE_THRESHOLD


def is_outfield() -> Column:
    """Match players with a position other than goalkeeper."""
    return col("position") != "GK"


def is_regular() -> Column:
    """Match rows with enough minutes for their rates to be meaningful."""
    return col("minutes") >= MIN_REGULAR_MINUTES


def has_xg() -> Column:
    """Match rows whose expected goals (xG) value is neither null nor NaN."""
    return without_nan("xg").isNotNull()


def needs_xg() -> Column:
    """Match regular players' rows that are missing expected goals."""
    return is_regular() & ~has_xg()
