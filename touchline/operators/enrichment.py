"""Enrich stored facts with the provider's expected goals (xG) metrics.

Every matching stage produces the same narrow table of *links*: one row per player with ``source_row_id`` and the five
metrics. The wide fact table is joined to the links once, regardless of how many stages are combined.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    try_divide,
    when,
    zeroifnull,
)

from touchline.domain import COVERAGE_TARGET, XG_METRICS
from touchline.functions.expressions import first_matching_label, named
from touchline.functions.names import folded
from touchline.functions.populations import has_xg, is_regular, needs_xg
from touchline.operators.best_match import Search, find_best_matches, exact_winners
from touchline.operators.frames import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    union_all,
)
from touchline.operators.joins import lookup_join, bloom_filter_by_keys
from touchline.operators.name_rules import get_latest_rules
from touchline.operators.ranking import first_per_key, last_per_key
from touchline.operators.star import with_team
from touchline.session import run_concurrently

LINK_COLUMNS = ("player_id", "source_row_id", *XG_METRICS)
# Matching stages in the order they are applied; later stages take precedence.
STAGES = ("exact", "name_and_club", "override")


def with_normalized_name(df: DataFrame, name_col: str) -> DataFrame:
    """Add the ``folded`` join key by normalising ``name_col``."""
    return df.withColumn("folded", folded(name_col))


def first_player_per_name(players: DataFrame) -> DataFrame:
    """Return the lowest ``player_id`` for each normalised name."""
    return (
        with_normalized_name(players, "player_name")
        .groupBy("folded")
        .agg(F.min("player_id").alias("player_id"))
    )


def match_exact_names(
    normalized_snapshot: DataFrame, player_lookup: DataFrame
) -> DataFrame:
    """Return the last row, ``provider_rows`` count and matching player (or null) per normalised provider name.

    Both sides are deduplicated by name before the join, so common names do not cause skew.
    """
    provider_lookup = normalized_snapshot.groupBy("folded").agg(
        F.max("row_id").alias("source_row_id"),
        *(max_by(metric, "row_id").alias(metric) for metric in XG_METRICS),
        count("*").alias("provider_rows"),
    )
    return provider_lookup.join(player_lookup, "folded", "left").drop("folded")


def select_links(matches: DataFrame) -> DataFrame:
    """Select the link columns for matches that have both a player and a provider row."""
    return matches.filter("player_id IS NOT NULL AND source_row_id IS NOT NULL").select(
        *LINK_COLUMNS
    )


def exact_links(snapshot: DataFrame, players: DataFrame) -> DataFrame:
    """Link players to provider rows by exact name, ignoring accents and case."""
    return select_links(
        match_exact_names(
            with_normalized_name(snapshot, "player"), first_player_per_name(players)
        )
    )


def apply_links(facts: DataFrame, links: DataFrame) -> DataFrame:
    """Overwrite the xG metrics on all facts of linked players, even with nulls, and add the other link columns."""
    renames = {metric: f"new_{metric}" for metric in XG_METRICS}
    joined = lookup_join(
        facts.drop("source_row_id"),
        links.withColumnsRenamed(renames),
        "player_id",
        spread_by="stat_id",
    )
    is_linked = isnotnull("source_row_id")
    updates = {
        metric: when(is_linked, col(new)).otherwise(col(metric))
        for metric, new in renames.items()
    }
    return joined.withColumns(updates).drop(*renames.values())


def find_unlinked_players(
    facts: DataFrame, players: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return players with a known team who have a regular-player fact row with missing xG."""
    missing_xg = materialize(facts.filter(needs_xg()).select("player_id").distinct())
    unlinked = bloom_filter_by_keys(players, missing_xg, "player_id").join(
        missing_xg, "player_id", "left_semi"
    )
    return with_team(unlinked, teams).select("player_id", "player_name", "team_name")


def match_name_and_club(
    unlinked: DataFrame,
    snapshot: DataFrame,
    name_rules: DataFrame,
    search: Search = exact_winners,
) -> DataFrame:
    """Return the link columns and an ``outcome`` per unlinked player. Blocked names are excluded from the search."""
    blocklist = get_latest_rules(name_rules, "block").select(
        "player_name", lit(True).alias("blocked")
    )
    flagged = lookup_join(unlinked, blocklist, "player_name", spread_by="player_id")
    queries = flagged.withColumn(
        "player_name", when(isnull("blocked"), col("player_name"))
    )
    best_matches = find_best_matches(queries, snapshot, search).withColumnRenamed(
        "row_id", "source_row_id"
    )
    outcome = first_matching_label(
        {"blocked": col("blocked"), "no_candidate": isnull("source_row_id")},
        otherwise="linked",
    )
    return best_matches.select(*LINK_COLUMNS, outcome.alias("outcome"))


def match_overrides(
    name_rules: DataFrame, snapshot: DataFrame, players: DataFrame
) -> DataFrame:
    """Resolve each manual override to the first matching player and provider row, and add its ``status``."""
    rules = get_latest_rules(name_rules, "override")
    candidates = snapshot.selectExpr(
        "player AS other_name", "row_id AS source_row_id", *XG_METRICS
    )
    candidates = first_per_key(
        bloom_filter_by_keys(candidates, rules, "other_name"),
        ["other_name"],
        "source_row_id",
    )
    filtered_players = bloom_filter_by_keys(players, rules, "player_name")
    player_lookup = filtered_players.groupBy("player_name").agg(
        F.min("player_id").alias("player_id")
    )
    pairs = rules.join(player_lookup, "player_name", "left")
    pairs = lookup_join(pairs, candidates, "other_name", spread_by="player_name")

    failures = {
        "missing_in_provider": isnull("source_row_id"),
        "missing_in_players": isnull("player_id"),
    }
    metric_columns = {
        metric: when(isnotnull("player_id"), col(metric)) for metric in XG_METRICS
    }
    return pairs.withColumns(
        {
            "status": first_matching_label(failures, otherwise="applied"),
            **metric_columns,
        }
    )


def with_updated_counts(overrides: DataFrame, facts: DataFrame) -> DataFrame:
    """Add the number of fact rows each override updates to the ``match_overrides`` output."""
    with_counts = lookup_join(
        overrides,
        facts.groupBy("player_id").count(),
        "player_id",
        spread_by="player_name",
    )
    updated_count = zeroifnull(when(col("status") == "applied", col("count")))
    return with_counts.withColumn("facts_updated", updated_count).drop("count")


class CascadeResult(NamedTuple):
    """The final links with their ``stage``, plus counts of blocked players and unmatched overrides."""

    links: DataFrame
    blocked_players: int
    missed_overrides: int


def run_link_cascade(
    facts: DataFrame,
    players: DataFrame,
    teams: DataFrame,
    snapshot: DataFrame,
    name_rules: DataFrame,
    search: Search = exact_winners,
) -> CascadeResult:
    """Link by exact name, then by name and club for players still or newly missing xG, then apply overrides."""
    snapshot = materialize(snapshot)
    override_matches = match_overrides(name_rules, snapshot, players)
    exact, (overrides, missed) = run_concurrently(
        facts.sparkSession,
        lambda: materialize(exact_links(snapshot, players)),
        lambda: materialize_with_metrics(
            override_matches, overrides=count_if(col("status") != "applied")
        ),
    )
    unlinked = find_unlinked_players(apply_links(facts, exact), players, teams)
    fuzzy = match_name_and_club(unlinked, snapshot, name_rules, search)
    fuzzy, blocked = materialize_with_metrics(
        fuzzy, players=count_if(col("outcome") == "blocked")
    )
    candidate_links = union_all(
        select_links(matches).withColumns(
            {"stage": lit(stage), "precedence": lit(STAGES.index(stage))}
        )
        for stage, matches in zip(STAGES, (exact, fuzzy, overrides), strict=True)
    )
    links = last_per_key(candidate_links, ["player_id"], "precedence").drop(
        "precedence"
    )
    return CascadeResult(links, blocked["players"], missed["overrides"])


def find_conflicting_links(
    links: DataFrame, facts: DataFrame, players: DataFrame
) -> DataFrame:
    """Return links whose provider row maps to multiple players. At most one of its ``claimants`` can be correct."""
    links = links.select("player_id", "source_row_id", "stage")
    links = materialize(
        links.join(facts.select("player_id").distinct(), "player_id", "left_semi")
    )
    duplicates = (
        links.groupBy("source_row_id")
        .agg(count("*").alias("claimants"))
        .filter("claimants > 1")
    )
    conflicts = materialize(links.join(broadcast_if_small(duplicates), "source_row_id"))
    conflicts = conflicts.join(
        bloom_filter_by_keys(players, conflicts, "player_id"), "player_id"
    )
    return conflicts.select(
        "source_row_id", "claimants", "player_id", "player_name", "stage"
    )


def find_ambiguous_names(players: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return normalised names shared by multiple players, with the number of matching provider rows."""
    named_players = with_normalized_name(
        players.filter("player_name IS NOT NULL"), "player_name"
    )
    name_stats = named_players.groupBy("folded").agg(
        count("*").alias("players"),
        count_distinct("birth_year").alias("birth_years"),
        count_distinct("team_id").alias("teams"),
        F.min("player_id").alias("first_player_id"),
    )
    row_counts = (
        with_normalized_name(snapshot, "player")
        .groupBy("folded")
        .agg(count("*").alias("provider_rows"))
    )
    return (
        name_stats.filter("players > 1")
        .join(row_counts, "folded", "left")
        .fillna(0, ["provider_rows"])
    )


def coverage_by_club(
    facts: DataFrame, players: DataFrame, teams: DataFrame, links: DataFrame
) -> DataFrame:
    """Compute each team's xG coverage of regular-player rows before and after applying ``links``."""
    enriched = apply_links(
        facts.filter(is_regular()).withColumn("had_xg", has_xg()), links
    )
    counts = {
        "regular_rows": count("*"),
        "with_xg_before": count_if("had_xg"),
        "with_xg_after": count_if(has_xg()),
        "refreshed_rows": count("source_row_id"),
    }
    per_team = (
        enriched.join(players, "player_id").groupBy("team_id").agg(*named(counts))
    )
    return (
        teams.select("team_id", "team_name")
        .join(per_team, "team_id", "left")
        .fillna(0, list(counts))
        .withColumn("coverage", try_divide("with_xg_after", "regular_rows"))
        .withColumn(
            "below_target", coalesce(col("coverage") < COVERAGE_TARGET, lit(False))
        )
    )
