"""Rows that nobody asks for are neither shuffled nor parsed. All names are made up."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from tests.support.compare import assert_same_rows
from tests.support.expected import REFERENCES
from touchline.domain import XG_METRICS
from touchline.jobs import JOBS
from touchline.operators import best_match, enrichment, joins, pages
from touchline.operators.frames import create_local_df, materialize
from touchline.operators.link_memory import LinkMemory

MANY, FEW = 2000, 200


def count_rows_written(plan) -> int:
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    own = metric.get().value() if metric.isDefined() else 0
    return own + sum(
        count_rows_written(children.apply(place)) for place in range(children.size())
    )


@pytest.fixture
def with_shuffled_rows(spark, as_if_large, configure, monkeypatch) -> Callable:
    """Collect what a step returns, and count the rows that it and its checkpoints shuffle."""
    configure("spark.sql.adaptive.enabled", "false")
    kind = type(spark.range(0))
    checkpoint = kind.checkpoint

    def run(step: Callable[[], DataFrame]) -> tuple[list, int]:
        computed = []
        monkeypatch.setattr(
            kind,
            "checkpoint",
            lambda frame: computed.append(frame) or checkpoint(frame),
        )
        computed.append(result := step())
        return result.collect(), sum(
            count_rows_written(frame._jdf.queryExecution().executedPlan())
            for frame in computed
        )

    return run


@pytest.fixture
def players(spark) -> DataFrame:
    """Many players, of whom only the first is called Kavo Ten."""
    name = "IF(id = 0, 'kavo ten', translate(id + 10000, '0123456789', 'bcdfghjlmp')) AS player_name"
    return spark.range(MANY).selectExpr("id AS player_id", name, "1L AS team_id")


@pytest.fixture
def snapshot(players) -> DataFrame:
    measures = (f"1D AS {measure}" for measure in XG_METRICS)
    return players.selectExpr(
        "player_id AS row_id", "player_name AS player", "'ombra' AS team", *measures
    )


@pytest.mark.parametrize("words", [1, 64, 1 << 20])
def test_a_sieve_of_any_size_keeps_every_wanted_row_once(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    rows = spark.range(-MANY, MANY).selectExpr("nullif(id, 1) AS key")
    keys = spark.range(-MANY, MANY, 50).selectExpr(
        "explode(array(INT(id), INT(id), NULL)) AS key"
    )
    kept = [
        row["key"] for row in joins.bloom_filter_by_keys(rows, keys, "key").collect()
    ]
    assert set(kept) >= set(range(-MANY, MANY, 50))
    assert len(set(kept)) == len(kept) < (FEW if words > 1 else 2 * MANY)


def test_overrides_move_only_the_names_that_they_mention(
    spark, with_shuffled_rows, players, snapshot
):
    schema = "rule_id BIGINT, rule_kind STRING, player_name STRING, other_name STRING"
    rules = create_local_df(
        spark,
        [(1, "override", "kavo ten", "cbbbc"), (2, "override", "cbbbd", None)],
        schema,
    )
    found, shuffled = with_shuffled_rows(
        lambda: enrichment.match_overrides(rules, snapshot, players)
    )
    outcomes = sorted(
        (row["player_id"], row["source_row_id"], row["status"]) for row in found
    )
    assert outcomes == [(0, 1, "applied"), (2, None, "missing_in_provider")]
    assert shuffled < FEW


def test_contested_links_move_only_the_players_who_contest(
    spark, with_shuffled_rows, players
):
    rows = [(0, 7, "exact"), (1, 7, "override"), (2, 8, "exact")]
    links = create_local_df(
        spark, rows, "player_id BIGINT, source_row_id BIGINT, stage STRING"
    )
    found, shuffled = with_shuffled_rows(
        lambda: enrichment.find_conflicting_links(links, links, players)
    )
    assert sorted(found) == [
        (7, 2, 0, "kavo ten", "exact"),
        (7, 2, 1, "cbbbc", "override"),
    ]
    assert shuffled < FEW


def test_candidates_move_only_under_keys_that_a_probe_has(
    spark, with_shuffled_rows, snapshot
):
    probes = create_local_df(spark, [("kavo ten", "ombra")], "name STRING, club STRING")
    candidates = snapshot.selectExpr("player AS match", "team AS match_club", "row_id")
    found, shuffled = with_shuffled_rows(
        lambda: best_match.approximate_winners(probes, candidates)
    )
    assert found == [("kavo ten", "ombra", 0, 0, 100)]
    assert shuffled < FEW


def test_a_refresh_moves_the_spellings_only_to_find_the_new_ones(
    spark, with_shuffled_rows, snapshot
):
    probes = create_local_df(spark, [("kavo ten", "ombra")], "name STRING, club STRING")
    candidates = snapshot.selectExpr("player AS match", "team AS match_club", "row_id")
    first = LinkMemory.empty(spark)
    first.search(probes, candidates)
    memory = LinkMemory(materialize(first.winners), materialize(first.searched))

    def refreshed() -> DataFrame:
        memory.search(probes, candidates)
        return memory.winners

    found, shuffled = with_shuffled_rows(refreshed)
    assert found == [(("kavo ten", "ombra"), ("kavo ten", "ombra"), 100)]
    assert shuffled < 2 * MANY + FEW


def test_only_the_winning_provider_rows_move_to_their_players(
    spark, with_shuffled_rows, snapshot
):
    asking = create_local_df(
        spark,
        [(5, "Kavo Ten", "Ombra")],
        "player_id BIGINT, player_name STRING, team_name STRING",
    )

    def search(probes: DataFrame, _: DataFrame) -> DataFrame:
        return probes.selectExpr("*", "0L AS row_id", "100D AS match_score")

    found, shuffled = with_shuffled_rows(
        lambda: best_match.find_best_matches(asking, snapshot, search)
    )
    assert [(row["player_id"], row["player"], row["band"]) for row in found] == [
        (5, "kavo ten", "recoverable")
    ]
    assert shuffled < MANY + FEW


def test_only_the_players_without_expected_goals_move_to_the_search(
    spark, with_shuffled_rows, players
):
    facts = create_local_df(
        spark,
        [(0, 900, None), (1, 900, 1.5)],
        "player_id BIGINT, minutes BIGINT, xg DOUBLE",
    )
    teams = create_local_df(
        spark,
        [(1, "Ombra", "xx Liga")],
        "team_id BIGINT, team_name STRING, competition STRING",
    )
    found, shuffled = with_shuffled_rows(
        lambda: enrichment.find_unlinked_players(facts, players, teams)
    )
    assert found == [(0, "kavo ten", "Ombra")]
    assert shuffled < FEW


def test_portraits_are_found_without_reading_pages_that_nobody_needs(
    spark, odd_dir, monkeypatch
):
    read = {}

    def noting(reader: Callable) -> Callable:
        def noted(fetches: DataFrame) -> DataFrame:
            read[reader.__name__] = set(fetches.agg(collect_set("page_key")).first()[0])
            return reader(fetches)

        return noted

    for reader in (pages.current_searches, pages.portraits):
        monkeypatch.setattr(pages, reader.__name__, noting(reader))
    expected = REFERENCES["resolve_player_photos"](odd_dir)
    assert_same_rows(JOBS["resolve_player_photos"](spark, odd_dir), expected)
    lacking = [row for row in expected if row["status"] != "present"]
    assert (
        set()
        < read["current_searches"]
        <= {(row["search_name"] or "").replace(" ", "+") for row in lacking}
    )
    assert set() < read["portraits"] <= {row["profile_path"] for row in lacking}
