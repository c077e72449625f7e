"""Tests for incrementally loading seasons into a store."""

import pytest

from tests.support import made_up
from tests.support.compare import assert_same_rows, rows_of
from touchline.errors import ConfigurationError
from touchline.plans.ingest import CAREER_TABLES, roll_over_season
from touchline.schemas import TABLES
from touchline.sources.store import Store


def line(
    player: str, squad: str | None, born: str | None = "2006", goals: int = 0
) -> dict:
    return {
        "player": player,
        "squad": squad,
        "born": born,
        "comp": "fr Ligue 1",
        "gls": str(goals),
    }


@pytest.fixture
def data_dir(store_of) -> str:
    players = [
        ("Kavo", 2006, 1),
        ("Kavo", 2006, 1),
        ("Zuvo", 0, 99),
        ("Meïk", 2006, 1),
        ("Ten", None, 1),
        (None, 0, 1),
    ]
    players = [
        dict(zip(("player_name", "birth_year", "team_id"), player), market_value="€1m")
        for player in players
    ]
    export_rows = [
        line("Meik", "Rusa", goals=1),
        line("Kavo", "Talo", goals=2),
        line("Kavo", "Rusa", goals=3),
    ]
    export_rows += [
        line("Zuvo", None, None),
        line("Ten", "Rusa", None),
        line("Meik", "Rusa", goals=1),
    ]
    return store_of(
        dim_team=[{"team_id": 1, "team_name": "Rusa"}],
        dim_player=made_up.numbered("player_id", players),
        fact_stats=made_up.numbered(
            "stat_id",
            [{"player_id": player_id, "xg": 0.5} for player_id in (1, 1, None, 40)],
        ),
        season_export=made_up.numbered("line_no", export_rows),
    )


def test_rollover_preserves_ids_and_facts_and_is_idempotent(spark, data_dir, reported):
    player_changes = rows_of(roll_over_season(spark, data_dir, data_dir))
    store = Store(spark, data_dir)
    departed = dict.fromkeys((2, 4, 5, 6), ("left", 0, 0))
    expected = {
        1: ("moved", 2, 2),
        3: ("stayed", 0, 1),
        41: ("arrived", 0, 2),
        42: ("arrived", 0, 1),
    } | departed
    assert {
        row["player_id"]: (row["status"], row["old_facts"], row["new_facts"])
        for row in player_changes
    } == expected
    assert "stayed=1, moved=1, arrived=2, left=4" in reported.text

    facts_df = store.read("career_facts")
    assert_same_rows(
        facts_df.filter("season = '2526'").select(*TABLES["fact_stats"]),
        rows_of(store.read("fact_stats")),
    )
    new_facts = sorted(
        facts_df.filter("season = '2627'")
        .select("stat_id", "player_id", "goals")
        .collect()
    )
    assert new_facts == [
        (5, 41, 1),
        (6, 1, 2),
        (7, 1, 3),
        (8, 3, 0),
        (9, 42, 0),
        (10, 41, 1),
    ]

    snapshots = [rows_of(store.read(name)) for name in CAREER_TABLES]
    assert_same_rows(roll_over_season(spark, data_dir, data_dir), player_changes)
    for name, rows in zip(CAREER_TABLES, snapshots, strict=True):
        assert_same_rows(store.read(name), rows)


def test_third_season_matches_players_from_both_prior_seasons(
    spark, data_dir, tmp_path
):
    file = tmp_path / "season.csv"
    names = ("Meik", "Meïk", "Kavo", "Bo")
    file.write_text(
        "Player,Squad,Comp,Born\n"
        + "".join(f"{name},Rusa,fr Ligue 1,2006\n" for name in names),
        "utf-8",
    )
    roll_over_season(spark, data_dir, data_dir)
    changes_df = roll_over_season(
        spark, data_dir, data_dir, season="2728", season_file=str(file)
    ).filter("status != 'left'")
    assert {
        row.player_id: (row.status, row.old_team, row.market_value)
        for row in changes_df.collect()
    } == {
        41: ("stayed", "Rusa", None),
        4: ("stayed", "Rusa", "€1m"),
        1: ("moved", "Talo", "€1m"),
        43: ("arrived", None, None),
    }
    with pytest.raises(ConfigurationError, match="cannot follow season 2728"):
        roll_over_season(spark, data_dir, data_dir)
