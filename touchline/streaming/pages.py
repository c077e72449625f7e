"""Streaming jobs over pages fetched from the profile site."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.frames import materialize, repartition_across_cores
from touchline.operators.pages import current_searches, fetch_health, fetch_succeeded
from touchline.operators.profiles import profile_links, select_players_to_search
from touchline.plans.season import Season
from touchline.sources.store import Store
from touchline.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    consume_changes,
    maintain_table,
    read_maintained_table,
)

__all__ = ["stream_fetch_health", "stream_profile_links"]

LINKS_TABLE = "live_profile_links"
LINK_COLUMNS = {
    "player_id": "BIGINT",
    "fetch_id": "BIGINT",
    "site_name": "STRING",
    "position_detail": "STRING",
    "market_value": "STRING",
    "match_score": "DOUBLE",
    "flag": "STRING",
}


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain daily counts of fetches, failures, rate-limited requests and timeouts as pages arrive."""
    health = fetch_health(
        Store(spark, data_dir).read_stream("site_pages", pace.files_per_batch)
    )
    return maintain_table(
        health,
        ("fetch_day", "page_kind"),
        Store.for_output(spark, out_dir),
        "fetch_health",
        pace,
    )


def stream_profile_links(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain each young player's profile link. A micro-batch rescores only players whose search page it contains."""
    season = Season.at(spark, data_dir)
    target = Store.for_output(spark, out_dir)
    searched_players = select_players_to_search(season.players, season.teams)

    def upsert_links(searches: DataFrame) -> None:
        links = profile_links(searched_players, materialize(searches)).filter(
            "fetch_id IS NOT NULL"
        )
        target.upsert(LINKS_TABLE, links.select(*LINK_COLUMNS), ("player_id",))

    fetches = season.store.read_stream("site_pages", pace.files_per_batch).filter(
        fetch_succeeded()
    )
    if pace != AVAILABLE_NOW or season.store.leaves_cores_idle("site_pages"):
        fetches = repartition_across_cores(fetches, "fetch_id")
    consume_changes(current_searches(fetches), upsert_links, target, LINKS_TABLE, pace)
    return read_maintained_table(target, LINKS_TABLE, LINK_COLUMNS)
