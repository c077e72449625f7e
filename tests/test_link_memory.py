"""Tests for incremental matching against a brute-force search of all pairs. All names are synthetic."""

import random
import re

import pytest

from tests.brute_force import provider
from tests.support import made_up
from tests.support.compare import assert_same_rows
from touchline.errors import ConfigurationError
from touchline.operators import best_match
from touchline.operators.frames import create_local_df
from touchline.operators.link_memory import LinkMemory
from touchline.plans import enrichment
from touchline.sources.store import Store


def assert_search_is_exact(
    spark, memory: LinkMemory, players: list[tuple], candidates: list[tuple]
) -> None:
    """Assert that the search matches brute force. Both inputs are (name, club) tuples, with IDs assigned in order."""
    players_df, snapshot_df = (
        create_local_df(
            spark, [(index, *row) for index, row in enumerate(rows)], schema
        )
        for rows, schema in (
            (players, "player_id BIGINT, player_name STRING, team_name STRING"),
            (candidates, "row_id BIGINT, player STRING, team STRING"),
        )
    )
    links = best_match.find_best_matches(
        players_df, snapshot_df, memory.search
    ).collect()
    rows = snapshot_df.collect()
    assert len(links) == len(players)
    for link in links:
        best, score = provider.find_best_match(link, rows)
        assert (link.row_id, link.match_score) == (
            (best.row_id, score) if best else (None, None)
        )


def get_last_search_stats(reported: pytest.LogCaptureFixture) -> tuple[int, ...]:
    """Return the last logged counts of cached probes, fully searched probes and new candidates."""
    line = [
        message
        for message in reported.messages
        if message.startswith("Since the last search")
    ][-1]
    return tuple(map(int, re.findall(r"\d+", line)))


def test_incremental_search_recomputes_only_changes(spark, reported):
    players = [
        ("kavo ten", "ombra"),
        ("mira sol", None),
        ("dunel pax", "verro"),
        ("жж", None),
        ("lio bex", "uvo"),
    ]
    candidates = [
        ("kavo tan", "ombra"),
        ("mira sal", None),
        ("dunel pix", "verro"),
        ("lio q", "uvo"),
        ("lio z", "uvo"),
    ]
    memory = LinkMemory.empty(spark)
    assert_search_is_exact(spark, memory, players, candidates)
    assert get_last_search_stats(reported) == (0, 5, 5)
    # Reassigning the row IDs reverses the tie-break.
    assert_search_is_exact(spark, memory, players, candidates[::-1])
    assert get_last_search_stats(reported) == (4, 1, 0)
    # One best match is deleted, one is outscored, one is tied by a lower ID, and a new player is added.
    added_candidates = [("mira sol", "ombra"), ("dunel pox", "verro"), ("ж", None)]
    assert_search_is_exact(
        spark,
        memory,
        [*players, ("dunel pix", "verro")],
        added_candidates + candidates[1:],
    )
    assert get_last_search_stats(reported) == (3, 3, 3)


@pytest.mark.usefixtures("as_if_large")
def test_incremental_search_matches_full_search_after_random_changes(
    spark, monkeypatch
):
    monkeypatch.setattr(best_match, "TILE_CANDIDATES", 20)
    rng = random.Random(1)
    memory = LinkMemory.empty(spark)
    names = [
        "".join(rng.choices("abcd ", k=rng.choice([0, 3, 5, 8, 13])))
        for _ in range(110)
    ]
    rows = [
        (name, rng.choice([None, "", "ab", "abc", "dcba"]))
        for name in [None, *names, None]
    ]
    for num_players, num_candidates in ((40, 50), (45, 40), (45, 55)):
        assert_search_is_exact(
            spark,
            memory,
            rng.sample(rows[:50], num_players),
            rng.sample(rows[50:], num_candidates),
        )


def test_refresh_updates_stored_links_when_feed_changes(
    spark, odd_dir, store_of, tmp_path, reported
):
    season = made_up.make_dirty_season()
    enrichment.refresh_provider_links(
        spark, store_of(**season | {"xg_feed": season["xg_feed"][::2]}), str(tmp_path)
    )
    enrichment.refresh_provider_links(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        Store(spark, str(tmp_path)).read("provider_links"),
        provider.link_name_and_club(odd_dir),
    )
    cached_probes, searched_probes, new_candidates = get_last_search_stats(reported)
    assert cached_probes > searched_probes and new_candidates


@pytest.mark.parametrize("job", ["enrich_cascade", "enrich_name_and_club"])
def test_enrichment_with_cached_links_matches_reference(
    spark, odd_dir, tmp_path, reported, job
):
    for _ in range(2):
        facts_df = getattr(enrichment, job)(
            spark, odd_dir, str(tmp_path), remember=True
        )
    assert_same_rows(facts_df, getattr(provider, job)(odd_dir))
    cached_probes, searched_probes, new_candidates = get_last_search_stats(reported)
    assert cached_probes > searched_probes and not new_candidates


def test_approximate_search_rejects_link_caching(spark, odd_dir):
    with pytest.raises(ConfigurationError):
        enrichment.enrich_cascade(spark, odd_dir, approximate=True, remember=True)
