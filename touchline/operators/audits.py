"""Data profiling summaries for manually auditing a stored season."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    row_number,
    when,
)

from touchline.functions.expressions import without_nan
from touchline.functions.populations import has_xg, is_young
from touchline.operators.frames import materialize, union_all
from touchline.operators.joins import semi_join


def _table_completeness(table_name: str, df: DataFrame) -> DataFrame:
    values = {
        column: without_nan(column) if dtype in ("double", "float") else column
        for column, dtype in df.dtypes
    }
    non_null_counts = [count(value).alias(column) for column, value in values.items()]
    return (
        df.agg(count("*").alias("total_rows"), *non_null_counts)
        .unpivot("total_rows", None, "column_name", "filled_rows")
        .select(
            lit(table_name).alias("table_name"),
            "column_name",
            "total_rows",
            "filled_rows",
        )
    )


def column_completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count total and populated (non-null, non-NaN) rows for every column, scanning each table once."""
    return union_all(
        _table_completeness(table_name, df) for table_name, df in tables.items()
    )


def count_detailed_roles(players: DataFrame) -> DataFrame:
    """Count players by stored position and detailed role, and rank the roles by frequency within each position."""
    counts = players.groupBy("position", "position_detail").agg(
        count("*").alias("players")
    )
    frequency_window = Window.partitionBy("position").orderBy(
        desc("players"), asc_nulls_last("position_detail")
    )
    return counts.withColumn("frequency_rank", row_number().over(frequency_window))


def summarize_populations(all_age_scores: DataFrame) -> DataFrame:
    """Return total, young, enriched and scored row counts, player counts and score statistics per competition."""
    derived_columns = {
        "young": is_young(),
        "enriched": has_xg(),
        "score": when(is_young(), col("score")),
    }
    # Materialize first: counting players directly after the player_id join would prevent Spark's skew join optimization.
    population = materialize(
        all_age_scores.withColumns(derived_columns).select(
            "competition", "player_id", *derived_columns
        )
    )
    return population.groupBy("competition").agg(
        count("*").alias("fact_rows"),
        count_distinct("player_id").alias("players"),
        count_if("young").alias("young_rows"),
        count_if("enriched").alias("enriched_rows"),
        count("score").alias("scored_rows"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        avg("score").alias("mean_score"),
    )


def get_player_statistics(
    names: DataFrame, players: DataFrame, facts: DataFrame
) -> DataFrame:
    """Unpivot each fact to one row per statistic, for the players whose ``player_name`` is in ``names``."""
    selected_players = semi_join(players, names, "player_name").select(
        "player_id", "player_name"
    )
    return (
        facts.join(selected_players, "player_id")
        .unpivot(["stat_id", "player_id", "player_name"], None, "field", "field_value")
        .select("stat_id", "field", "player_id", "player_name", "field_value")
    )
