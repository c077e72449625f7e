"""Streaming job over a season export that arrives incrementally."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.cleaning import clean_lines
from touchline.operators.star import PLAYER_KEY, season_players
from touchline.sources.store import Store
from touchline.streaming.runner import AVAILABLE_NOW, TriggerConfig, maintain_table

__all__ = ["stream_season_players"]


def stream_season_players(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain a table of players, with each player's first export line and total minutes, as export files arrive."""
    lines = clean_lines(
        Store(spark, data_dir).read_stream("season_export", pace.files_per_batch)
    )
    return maintain_table(
        season_players(lines),
        PLAYER_KEY,
        Store.for_output(spark, out_dir),
        "season_players",
        pace,
    )
