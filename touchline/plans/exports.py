"""CSV exports for the dashboard and for manual name review. All files start with a byte-order mark (BOM)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, lit

from touchline.domain import MIN_REGULAR_MINUTES
from touchline.functions.populations import needs_xg
from touchline.operators.frames import materialize
from touchline.operators.landed import get_latest_totals
from touchline.operators.ranking import score_desc_order, with_row_number
from touchline.operators.star import roster, join_star_schema
from touchline.plans.scores import register_score_view, get_score_view
from touchline.plans.season import Season
from touchline.reporting import ObservedMetrics
from touchline.sources.provider_feed import read_provider_feed
from touchline.sources.store import Store
from touchline.sources.text_files import export_csv, read_csv, write_csv

__all__ = [
    "export_bi_table",
    "export_provider_roster",
    "export_roster",
    "export_unmatched_worklist",
]

_WHO = ("player_name", "team_name", "competition", "age", "position")
_PROVIDER_ROSTER = (
    "row_id",
    "player",
    "team",
    "league",
    "position",
    "minutes",
    "goals",
    "xg",
)


def write_bi_table(
    spark: SparkSession, path: str, min_minutes: int = MIN_REGULAR_MINUTES
) -> int:
    """Write the registered score view to ``path`` and return the exported row count.

    Only rows with at least ``min_minutes`` are written, sorted by descending score.
    """
    # Materialise first: sorting samples its input, which would otherwise compute the scores twice.
    sorted_df = materialize(
        get_score_view(spark).filter(col("minutes") >= min_minutes)
    ).orderBy(*score_desc_order())
    metrics = ObservedMetrics(sorted_df, exported=count("*"), scored=count("score"))
    write_csv(metrics.rows, path, byte_order_mark=True)
    return metrics.report(f"Wrote {path}")["exported"]


def export_bi_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_minutes: int = MIN_REGULAR_MINUTES,
) -> DataFrame:
    """Export the dashboard's flat table, including unscored rows, and return the data read back from the CSV."""
    scores_df = register_score_view(Season.at(spark, data_dir).score_view)
    with Store.for_output(spark, out_dir).new_version("bi_table") as path:
        write_bi_table(spark, path, min_minutes)
    return read_csv(spark, path, scores_df.schema)


def export_roster(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all players with a known team, sorted by name, with the minutes and xG of each of their fact rows."""
    season = Season.at(spark, data_dir)
    roster_df = roster(season.facts, season.players, season.teams)
    export_df = materialize(
        roster_df.select("player_id", "stat_id", *_WHO, "minutes", "xg")
    )
    sorted_df = export_df.orderBy("player_name", "player_id", "stat_id")
    export_csv(
        Store.for_output(spark, out_dir), "roster", sorted_df, byte_order_mark=True
    )
    return export_df


def export_unmatched_worklist(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export regular players' fact rows that are missing xG, with a blank column for the provider's player name."""
    season = Season.at(spark, data_dir)
    unmatched_df = join_star_schema(
        season.facts.filter(needs_xg()), season.players, season.teams
    )
    worklist_df = materialize(
        unmatched_df.select(
            "stat_id", "player_id", *_WHO, lit("").alias("provider_match")
        )
    )
    sorted_df = worklist_df.orderBy("player_name", "stat_id")
    export_csv(
        Store.for_output(spark, out_dir),
        "unmatched_worklist",
        sorted_df,
        byte_order_mark=True,
    )
    return worklist_df


def export_provider_roster(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the provider's current players, sorted by name, with the roster columns present in the feed."""
    feed = read_provider_feed(Store(spark, data_dir))
    columns = [
        column for column in _PROVIDER_ROSTER if column in feed.delivered_columns
    ]
    snapshot_df = get_latest_totals(feed.pulls).select(*columns)
    export_df = with_row_number(
        snapshot_df, [asc_nulls_last("player"), "row_id"], "line_no"
    ).select("line_no", *columns)
    export_csv(
        Store.for_output(spark, out_dir),
        "provider_roster",
        export_df,
        byte_order_mark=True,
    )
    return export_df
