"""Manually maintained name matching rules: ``block``, ``override`` and ``alias``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by


def get_latest_rules(name_rules_df: DataFrame, rule_kind: str) -> DataFrame:
    """Return ``other_name`` from the latest rule of the given kind for each ``player_name``, even if it is null."""
    rules_df = name_rules_df.filter(col("rule_kind") == rule_kind)
    return rules_df.groupBy("player_name").agg(
        max_by("other_name", "rule_id").alias("other_name")
    )
