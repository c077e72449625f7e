"""Repair known data quality issues in a stored season and quarantine the records that cannot be repaired."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, expr, lit, struct, to_json

from touchline.functions.expressions import all_matching_labels
from touchline.functions.fields import age_in_years, primary_position
from touchline.operators.frames import materialize
from touchline.operators.joins import lookup_join
from touchline.operators.quality import (
    WARNING_RULES,
    Rules,
    fact_rules,
    player_rules,
    with_parent_flag,
)

_IS_VALID = "size(broken) = 0"


class RepairResult(NamedTuple):
    """The valid records, plus one quarantine row per rejected record and violated rule."""

    players: DataFrame
    facts: DataFrame
    quarantine: DataFrame


def _judge(df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``broken``, an array of the blocking rules that each row violates."""
    blocking_rules = {
        name: condition
        for name, condition in rules.items()
        if name not in WARNING_RULES
    }
    return df.withColumn("broken", all_matching_labels(blocking_rules)).drop(
        "has_parent"
    )


def _flag_duplicate_facts(facts: DataFrame) -> DataFrame:
    """Flag each player's valid facts after the first as violating ``repeated_player``."""
    first_stat_ids = (
        facts.filter(_IS_VALID)
        .groupBy("player_id")
        .agg(F.min("stat_id").alias("first_stat_id"))
    )
    is_duplicate = expr(_IS_VALID) & (col("stat_id") > col("first_stat_id"))
    violations = concat(
        "broken", all_matching_labels({"repeated_player": is_duplicate})
    )
    return (
        lookup_join(facts, first_stat_ids, "player_id", spread_by="stat_id")
        .withColumn("broken", violations)
        .drop("first_stat_id")
    )


def _build_quarantine_rows(
    checked_df: DataFrame, table_name: str, id_col: str, columns: Sequence[str]
) -> DataFrame:
    return checked_df.select(
        lit(table_name).alias("table_name"),
        col(id_col).alias("row_ref"),
        explode("broken").alias("rule"),
        to_json(struct(*columns)).alias("record"),
    )


def repair_tables(
    facts: DataFrame, players: DataFrame, teams: DataFrame
) -> RepairResult:
    """Normalize positions and ages, quarantine rows that still violate a blocking rule, and keep each player's first valid fact."""
    cleaned_players = players.withColumns(
        {
            "position": primary_position("position"),
            "age": age_in_years("age").cast("STRING"),
        }
    )
    checked_players = materialize(
        _judge(
            with_parent_flag(cleaned_players, teams, "team_id", "player_id"),
            player_rules(),
        )
    )
    valid_players = checked_players.filter(_IS_VALID).drop("broken")

    checked_facts = _judge(
        with_parent_flag(facts, valid_players, "player_id", "stat_id"), fact_rules()
    )
    checked_facts = materialize(_flag_duplicate_facts(checked_facts))
    valid_facts = checked_facts.filter(_IS_VALID).drop("broken")

    quarantined_players = _build_quarantine_rows(
        checked_players, "dim_player", "player_id", players.columns
    )
    quarantined_facts = _build_quarantine_rows(
        checked_facts, "fact_stats", "stat_id", facts.columns
    )
    return RepairResult(
        valid_players, valid_facts, quarantined_players.unionByName(quarantined_facts)
    )
