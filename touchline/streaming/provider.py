"""Streaming jobs over the expected-goals (xG) provider feed.

Lookup tables are sorted by a hash partition of the normalized name, ``name_part``, so that a micro-batch reads only the
row groups containing its names and writes only the rows that it changes.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from touchline.domain import XG_METRICS, LEADERBOARD_SIZE
from touchline.operators.cleaning import ensure_columns
from touchline.operators.enrichment import (
    apply_links,
    select_links,
    match_exact_names,
    first_player_per_name,
    with_normalized_name,
)
from touchline.operators.frames import collect_at_most
from touchline.operators.joins import semi_join, lookup_join
from touchline.operators.landed import SOURCE_KEY, get_latest_totals
from touchline.operators.ranking import score_desc_order, leaders
from touchline.operators.upserts import apply_upserts
from touchline.plans.season import Season
from touchline.sources.store import Store
from touchline.streaming.runner import AVAILABLE_NOW, TriggerConfig, consume_changes

__all__ = ["stream_enrichment", "stream_leaderboard"]

SCORES_TABLE = "live_scores"
LEADERBOARD_TABLE = "leaderboard"
_SHOWN = ("stat_id", "player_name", "team_name", "npxg_p90", "score")
NAME_PARTS = 4096


def _with_name_partition(rows: DataFrame) -> DataFrame:
    return rows.withColumn("name_part", pmod(F.hash("folded"), lit(NAME_PARTS)))


def _facts_by_name(
    season: Season, facts: DataFrame, target: Store, table: str
) -> DataFrame:
    """Return the facts a provider row can match, keyed by normalized player name and materialized once per stream."""
    if not target.has(table):
        named_facts = lookup_join(
            facts,
            first_player_per_name(season.players),
            "player_id",
            "stat_id",
            "inner",
        )
        target.replace(
            table, _with_name_partition(named_facts).orderBy("name_part", "stat_id")
        )
    return target.read(table)


def _stream_enriched_facts(
    season: Season,
    facts: DataFrame,
    on_change: Callable[[DataFrame], None],
    target: Store,
    job: str,
    pace: TriggerConfig,
) -> None:
    """Call ``on_change`` with the enriched ``facts`` of the players affected by each micro-batch.

    A player's values come from the last of the current provider rows matching their name, which may not be in the
    batch. Provider rows are therefore persisted in a table, and every affected name is matched again from that table.
    """
    provider_table = f"{job}_provider_rows"
    named_facts = _facts_by_name(season, facts, target, f"{job}_facts_by_name")

    def enrich_batch(updates: DataFrame) -> None:
        updates = _with_name_partition(with_normalized_name(updates, "player"))
        updates = target.upsert(provider_table, updates, ("name_part", *SOURCE_KEY))
        partitions = collect_at_most(
            updates.select("name_part").distinct(), NAME_PARTS, "name parts"
        )
        if partitions:
            predicate = f"name_part IN ({', '.join(str(partition) for (partition,) in partitions)})"
            candidates = semi_join(
                target.read(provider_table, updates.schema).filter(predicate),
                updates,
                "folded",
            )
            pruned_facts = named_facts.filter(predicate)
            links = select_links(
                match_exact_names(
                    candidates, pruned_facts.select("folded", "player_id").distinct()
                )
            )
            on_change(
                apply_links(pruned_facts, links).filter("source_row_id IS NOT NULL")
            )

    xg_feed = season.store.read_stream("xg_feed", pace.files_per_batch)
    consume_changes(
        get_latest_totals(xg_feed, details=XG_METRICS), enrich_batch, target, job, pace
    )


def stream_enrichment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update the fact table's xG metrics from the feed. A micro-batch upserts only the facts of affected players."""
    season = Season.at(spark, data_dir)
    target = Store.for_output(spark, out_dir)
    facts = ensure_columns(season.facts_to_update, {"source_row_id": "BIGINT"})
    if not target.has("fact_stats"):
        target.replace("fact_stats", facts)

    def upsert_facts(updates: DataFrame) -> None:
        target.upsert("fact_stats", updates.select(*facts.columns), ("stat_id",))

    _stream_enriched_facts(season, facts, upsert_facts, target, "enrichment", pace)
    return target.read("fact_stats", facts.schema).select(
        "stat_id", "player_id", *XG_METRICS, "source_row_id"
    )


def stream_leaderboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    places: int = LEADERBOARD_SIZE,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a leaderboard of the top young players per position as feed files arrive.

    A micro-batch rescores only the affected players and ranks them against the current leaderboard. All scores are
    re-ranked only when a leader's score drops or becomes null, since another player may then qualify.
    """
    season = Season.at(spark, data_dir)
    target = Store.for_output(spark, out_dir)
    initial = season.scores.select("position", *_SHOWN)

    def publish_leaderboard(candidates: DataFrame) -> None:
        top_n = leaders(
            candidates.filter("score IS NOT NULL"),
            ["position"],
            score_desc_order(),
            places,
            "position_rank",
        )
        target.replace(
            LEADERBOARD_TABLE, top_n.select("position", "position_rank", *_SHOWN)
        )

    def rescore_batch(updates: DataFrame) -> None:
        updates = target.upsert(
            SCORES_TABLE,
            season.with_facts(updates).scores.select(*initial.columns),
            ("stat_id",),
        )
        leaderboard = target.read(LEADERBOARD_TABLE).drop("position_rank")
        rescored_leaders = leaderboard.selectExpr("stat_id", "score AS old_score").join(
            updates, "stat_id"
        )
        if rescored_leaders.filter("score IS NULL OR score < old_score").isEmpty():
            publish_leaderboard(apply_upserts(leaderboard, [updates], ["stat_id"]))
        else:
            publish_leaderboard(target.read(SCORES_TABLE, initial.schema))

    if not target.has(SCORES_TABLE):
        target.replace(SCORES_TABLE, initial)
    publish_leaderboard(target.read(SCORES_TABLE, initial.schema))
    _stream_enriched_facts(
        season, season.facts, rescore_batch, target, LEADERBOARD_TABLE, pace
    )
    return target.read(LEADERBOARD_TABLE)
