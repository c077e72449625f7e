"""Jobs that link stored players to the expected-goals (xG) provider and update their fact rows.

With ``approximate``, each player is compared only with likely candidate rows. Use it when so many players are missing
xG that comparing each with every provider row would be too slow. With ``remember``, the search stays exact but caches
its results in the output store, so the next run only searches what has changed.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, when

from touchline.domain import XG_METRICS
from touchline.errors import ConfigurationError
from touchline.functions.expressions import sum_or_zero
from touchline.operators import enrichment
from touchline.operators.best_match import (
    BANDS,
    Search,
    approximate_winners,
    find_best_matches,
    exact_winners,
)
from touchline.operators.frames import materialize, materialize_with_metrics
from touchline.operators.landed import get_latest_totals
from touchline.operators.link_memory import LinkMemory
from touchline.plans.season import Season
from touchline.reporting import ObservedMetrics, count_by_value, report
from touchline.sources.provider_feed import read_provider_feed
from touchline.sources.store import Store

__all__ = [
    "club_link_coverage",
    "contested_provider_rows",
    "enrich_cascade",
    "enrich_exact_names",
    "enrich_name_and_club",
    "enrich_overrides",
    "homonym_collisions",
    "link_name_and_club",
    "link_name_and_club_approx",
    "link_name_and_club_from_75",
    "refresh_provider_links",
]

MEMORY_TABLES = ("link_memory_winners", "link_memory_searched")


def _read_provider_snapshot(
    season: Season, details: Sequence[str] = XG_METRICS
) -> DataFrame:
    return get_latest_totals(read_provider_feed(season.store).pulls, details=details)


def _get_unlinked_players(season: Season) -> DataFrame:
    return enrichment.find_unlinked_players(season.facts, season.players, season.teams)


def _get_uncached_search(approximate: bool) -> Search:
    return approximate_winners if approximate else exact_winners


@contextmanager
def _open_search(
    target: Store, *, remember: bool, approximate: bool = False
) -> Iterator[Search]:
    """Yield the configured search function. With ``remember``, save its cache only if the block exits without error."""
    if not remember:
        yield _get_uncached_search(approximate)
        return
    if approximate:
        raise ConfigurationError("Only the exact search can be remembered.")
    cache_exists = all(map(target.has, MEMORY_TABLES))
    cache = (
        LinkMemory(*map(target.read, MEMORY_TABLES))
        if cache_exists
        else LinkMemory.empty(target.spark)
    )
    yield cache.search
    target.replace_together(
        dict(zip(MEMORY_TABLES, (cache.winners, cache.searched), strict=True))
    )


def _update_facts(
    season: Season, links_df: DataFrame, target: Store, **counts: Column
) -> tuple[DataFrame, int]:
    """Apply ``links_df`` and write the fact table. Return the facts with the link columns and the updated row count."""
    updated_df = enrichment.apply_links(season.facts_to_update, links_df)
    metrics = ObservedMetrics(
        updated_df, facts=count("*"), updated=count("source_row_id"), **counts
    )
    target.replace(
        "fact_stats",
        metrics.rows.select(*season.facts_to_update.drop("source_row_id").columns),
    )
    return updated_df, metrics.report("Facts stored")["updated"]


def update_by_exact_names(season: Season, target: Store) -> tuple[DataFrame, int]:
    """Link on normalised name and write the facts. Return them with ``source_row_id``, and the linked row count."""
    provider_df = enrichment.with_normalized_name(
        _read_provider_snapshot(season), "player"
    )
    matches_df, provider_counts = materialize_with_metrics(
        enrichment.match_exact_names(
            provider_df, enrichment.first_player_per_name(season.players)
        ),
        linked=sum_or_zero(when(isnotnull("player_id"), col("provider_rows"))),
        unlinked=sum_or_zero(when(isnull("player_id"), col("provider_rows"))),
    )
    report("Provider rows", provider_counts)
    return _update_facts(season, enrichment.select_links(matches_df), target)


def enrich_exact_names(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the fact rows of players whose name matches a provider row, ignoring accents and case."""
    season = Season.at(spark, data_dir)
    updated_df, _ = update_by_exact_names(season, season.store.output(out_dir))
    return updated_df.select("stat_id", "player_id", *XG_METRICS, "source_row_id")


def _build_graded_links(
    season: Season, snapshot_df: DataFrame, search: Search
) -> DataFrame:
    links_df = find_best_matches(_get_unlinked_players(season), snapshot_df, search)
    links_df, band_counts = materialize_with_metrics(
        links_df, **count_by_value("band", BANDS)
    )
    report("Players without expected goals", band_counts)
    return links_df.selectExpr(
        "player_id",
        "player_name",
        "team_name",
        "row_id",
        "player AS provider_name",
        "team AS provider_team",
        "match_score",
        "band",
    )


def link_name_and_club(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best provider match for each regular player missing xG, and assign it a confidence band."""
    season = Season.at(spark, data_dir)
    return _build_graded_links(
        season, _read_provider_snapshot(season, details=()), exact_winners
    ).fillna(0, ["match_score"])


def link_name_and_club_from_75(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best provider match for each regular player missing xG, requiring a match score of at least 75."""
    season = Season.at(spark, data_dir)
    return _build_graded_links(
        season,
        _read_provider_snapshot(season, details=()),
        partial(exact_winners, min_score=BANDS["uncertain"]),
    )


def update_provider_links(
    season: Season, snapshot_df: DataFrame, target: Store
) -> DataFrame:
    """Write and return the graded links to ``snapshot_df``, reusing the search results cached in ``target``."""
    with _open_search(target, remember=True) as search:
        return target.replace(
            "provider_links",
            _build_graded_links(season, snapshot_df, search).fillna(0, ["match_score"]),
        )


def refresh_provider_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the result of ``link_name_and_club`` to a table, searching only what has changed since the last run."""
    season = Season.at(spark, data_dir)
    return update_provider_links(
        season,
        _read_provider_snapshot(season, details=()),
        season.store.output(out_dir),
    )


def link_name_and_club_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find an approximate provider match for each regular player missing xG, comparing only likely candidates."""
    season = Season.at(spark, data_dir)
    matches_df = find_best_matches(
        _get_unlinked_players(season),
        _read_provider_snapshot(season, details=()),
        approximate_winners,
    )
    return matches_df.select("player_id", "player_name", "row_id", "match_score")


def enrich_name_and_club(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    approximate: bool = False,
    remember: bool = False
) -> DataFrame:
    """Fill missing xG from each player's best provider match, regardless of score, unless a name rule blocks it."""
    season = Season.at(spark, data_dir)
    target = season.store.output(out_dir)
    with _open_search(target, remember=remember, approximate=approximate) as search:
        matches_df, outcome_counts = materialize_with_metrics(
            enrichment.match_name_and_club(
                _get_unlinked_players(season),
                _read_provider_snapshot(season),
                season.table("name_rules"),
                search,
            ),
            **count_by_value("outcome", ("linked", "blocked", "no_candidate")),
        )
    report("Players without expected goals", outcome_counts)
    updated_df, _ = _update_facts(season, matches_df, target)
    result_df = updated_df.select(
        "stat_id", "player_id", "outcome", *XG_METRICS, "source_row_id"
    )
    return result_df.fillna("untouched", ["outcome"])


def enrich_overrides(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the manual name overrides and return the status of each."""
    season = Season.at(spark, data_dir)
    overrides_df = materialize(
        enrichment.match_overrides(
            season.table("name_rules"), _read_provider_snapshot(season), season.players
        )
    )
    _update_facts(
        season, enrichment.select_links(overrides_df), season.store.output(out_dir)
    )
    return enrichment.with_updated_counts(overrides_df, season.facts).select(
        "player_name",
        "other_name",
        "status",
        "player_id",
        "source_row_id",
        "facts_updated",
        *XG_METRICS,
    )


def _build_cascade(season: Season, search: Search) -> enrichment.CascadeResult:
    rules_df = season.table("name_rules")
    return enrichment.run_link_cascade(
        season.facts,
        season.players,
        season.teams,
        _read_provider_snapshot(season),
        rules_df,
        search,
    )


def cascade_of(season: Season, approximate: bool) -> enrichment.CascadeResult:
    """Run all three linking stages on a stored season."""
    return _build_cascade(season, _get_uncached_search(approximate))


def enrich_cascade(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    approximate: bool = False,
    remember: bool = False
) -> DataFrame:
    """Enrich by exact name, then by name and club, then by manual overrides, and write the fact table once."""
    season = Season.at(spark, data_dir)
    target = season.store.output(out_dir)
    with _open_search(target, remember=remember, approximate=approximate) as search:
        cascade = _build_cascade(season, search)
    updated_df, _ = _update_facts(
        season, cascade.links, target, **count_by_value("stage", enrichment.STAGES)
    )
    report(
        "Not linked",
        {
            "blocked_players": cascade.blocked_players,
            "missed_overrides": cascade.missed_overrides,
        },
    )
    return updated_df.fillna("none", ["stage"]).select(
        "stat_id", "player_id", "stage", "source_row_id", *XG_METRICS
    )


def homonym_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List names shared by multiple players. Linking by name only updates the first player with each name."""
    season = Season.at(spark, data_dir)
    return enrichment.find_ambiguous_names(
        season.players, _read_provider_snapshot(season, details=())
    )


def club_link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's xG coverage before and after linking by exact name."""
    season = Season.at(spark, data_dir)
    links_df = enrichment.exact_links(_read_provider_snapshot(season), season.players)
    return enrichment.coverage_by_club(
        season.facts, season.players, season.teams, links_df
    )


def contested_provider_rows(
    spark: SparkSession, data_dir: str, *, approximate: bool = False
) -> DataFrame:
    """List players the cascade would link to the same provider row, to identify names that need a block rule."""
    season = Season.at(spark, data_dir)
    return enrichment.find_conflicting_links(
        cascade_of(season, approximate).links, season.facts, season.players
    )
