"""Compare player scores with their market values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from touchline.functions.fields import millions
from touchline.operators.frames import materialize
from touchline.operators.ranking import with_average_ranks


def value_gaps(scored_df: DataFrame) -> DataFrame:
    """Compute within-role score and value percentiles, and their difference, for each row with a market value."""
    market_value = millions("market_value").alias("value_millions")
    valued_df = scored_df.select(
        "stat_id", "player_name", "team_name", "role_code", "score", market_value
    )
    valued_df = materialize(valued_df.filter("value_millions IS NOT NULL"))
    return (
        with_average_ranks(valued_df, "role_code", ["score", "value_millions"])
        .select(
            *valued_df.columns,
            "score_percentile",
            col("value_millions_percentile").alias("value_percentile")
        )
        .withColumn("gap", col("score_percentile") - col("value_percentile"))
    )
