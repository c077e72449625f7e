"""Find the players at the extremes of each style axis, to help interpret the axis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, when

from touchline.functions.expressions import constant
from touchline.functions.populations import is_young
from touchline.operators.ranking import SortOrder, top_n_per_group


def _top_and_bottom_rows(
    df: DataFrame, group_col: str, order: SortOrder, n_high: int, n_low: int
) -> DataFrame:
    """Return each group's extremes with ``side`` and ``place``. ``order`` can use ``sign``: -1 for high, 1 for low."""
    sides = explode(constant({"low": 1, "high": -1}, "MAP<STRING, INT>")).alias(
        "side", "sign"
    )
    ranked = top_n_per_group(
        df.select("*", sides), [group_col, "side"], order, max(n_high, n_low), "place"
    )
    return ranked.filter(
        col("place") <= when(col("side") == "high", n_high).otherwise(n_low)
    )


def get_axis_extremes(
    scores: DataFrame,
    axes: Sequence[str] = ("pc1", "pc3"),
    n_high: int = 6,
    n_low: int = 4,
) -> DataFrame:
    """Return the young-player rows with the ``n_high`` highest and ``n_low`` lowest coordinates on each axis."""
    coordinates = scores.filter(is_young()).unpivot(
        ["stat_id", "player_name"], list(axes), "axis", "coordinate"
    )
    extremes = _top_and_bottom_rows(
        coordinates, "axis", [col("sign") * col("coordinate"), "stat_id"], n_high, n_low
    )
    return extremes.select(
        "axis", "side", "place", "stat_id", "player_name", "coordinate"
    )


def flag_group_extremes(
    scores: DataFrame, group_col: str, n_high: int = 3, n_low: int = 2
) -> DataFrame:
    """Add ``extreme``: 'low' for each group's first rows and 'high' for its last, ordered by ``pc1``, ``stat_id``."""
    order = [col("sign") * col("pc1"), col("sign") * col("stat_id")]
    flags = _top_and_bottom_rows(scores, group_col, order, n_high, n_low).select(
        "stat_id", col("side").alias("extreme")
    )
    # Safe to broadcast: there are few groups and only a few rows per group.
    return scores.join(broadcast(flags), "stat_id", "left")
