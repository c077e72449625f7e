"""Parse raw season exports into typed rows, and conform tables with schema drift to their declared types."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, nullif, zeroifnull

from touchline.domain import EXPORT_CODES
from touchline.functions.expressions import all_of, first_matching_label, named
from touchline.functions.fields import (
    age_in_years,
    nation_code,
    number,
    primary_position,
)
from touchline.functions.populations import is_young
from touchline.schemas import Columns


class NumericField(NamedTuple):
    """A numeric export column, its SQL type, and whether unparseable values become 0 or null."""

    cell: str
    sql_type: str
    zero_if_unreadable: bool

    def value(self) -> Column:
        """Parse the source column as a number."""
        parsed = number(col(self.cell), self.sql_type)
        return zeroifnull(parsed) if self.zero_if_unreadable else parsed


BIRTH_YEAR = NumericField("born", "INT", True)
STATISTICS = {
    "matches_played": NumericField("mp", "BIGINT", True),
    "minutes": NumericField("mins", "BIGINT", True),
    "nineties": NumericField("n90s", "DOUBLE", True),
    "goals": NumericField("gls", "BIGINT", True),
    "assists": NumericField("ast", "BIGINT", True),
    "shots": NumericField("sh", "BIGINT", True),
    "shots_on_target": NumericField("sot", "BIGINT", True),
    "interceptions": NumericField("intc", "BIGINT", True),
    "tackles_won": NumericField("tklw", "BIGINT", True),
    "yellow_cards": NumericField("crdy", "BIGINT", True),
    "red_cards": NumericField("crdr", "BIGINT", True),
    "fouls_committed": NumericField("fls", "BIGINT", False),
    "fouls_drawn": NumericField("fld", "BIGINT", False),
    "crosses": NumericField("crs", "BIGINT", False),
    "min_per_match": NumericField("mn_mp", "DOUBLE", False),
    "plus_minus": NumericField("plus_minus", "DOUBLE", False),
    "points_per_match": NumericField("ppm", "DOUBLE", False),
}


def _drop_conditions() -> dict[str, Column]:
    """Map drop reasons to conditions. The export repeats its header and adds totals for players with 2 or 3 clubs."""
    player = col("player")
    squad = col("squad")
    comp = col("comp")
    return {
        "no_name": player.isNull() | (player == ""),
        "header": player == "Player",
        "multi_club_total": squad.isNotNull() & squad.isin("2TM", "3TM"),
        "other_league": comp.isNull() | ~comp.isin(*EXPORT_CODES),
    }


def clean_lines(export: DataFrame) -> DataFrame:
    """Return typed player rows for the tracked leagues, without deduplicating."""
    return export.filter(
        all_of(~condition for condition in _drop_conditions().values())
    ).select(
        "line_no",
        col("player").alias("player_name"),
        nation_code("nation").alias("nation"),
        primary_position("pos").alias("position"),
        nullif("squad", lit("")).alias("team_name"),
        col("comp").alias("competition"),
        age_in_years("age").alias("age"),
        BIRTH_YEAR.value().alias("birth_year"),
        *(field.value().alias(name) for name, field in STATISTICS.items()),
    )


def count_line_outcomes(export: DataFrame) -> DataFrame:
    """Count the lines kept and the lines dropped for each reason, per competition."""
    outcome = first_matching_label(_drop_conditions(), otherwise="kept")
    lines = export.withColumns(
        {
            "comp": nullif("comp", lit("")),
            "outcome": outcome,
            "age": age_in_years("age"),
        }
    )
    return lines.groupBy("comp", "outcome").agg(
        count("*").alias("line_count"),
        count_if(is_young()).alias("young_lines"),
        F.min("line_no").alias("first_line_no"),
    )


def ensure_columns(df: DataFrame, columns: Columns) -> DataFrame:
    """Add any missing ``columns`` as typed nulls, leaving existing columns unchanged."""
    existing = {column.lower() for column in df.columns}
    missing = {
        name: lit(None).cast(sql_type)
        for name, sql_type in columns.items()
        if name not in existing
    }
    return df.select("*", *named(missing))


def stage(df: DataFrame, columns: Columns) -> DataFrame:
    """Select ``columns`` and cast them to their declared types. Numeric strings are parsed; empty ones become null."""
    df = ensure_columns(df, columns).select(*columns)
    mismatched = [
        name for name, actual_type in df.dtypes if actual_type.upper() != columns[name]
    ]
    return df.withColumns(
        {name: col(name).try_cast(columns[name]) for name in mismatched}
    )
