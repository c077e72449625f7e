"""Tests for the similarity joins against a brute-force comparison of all pairs."""

import random
import string

import pyarrow as pa
import pytest

from tests.brute_force import measures, provider
from tests.support import made_up
from tests.support.compare import assert_same_rows, by, rows_of, sql_rows
from touchline.functions import letter_index
from touchline.operators import best_match, joins
from touchline.operators.frames import create_local_df
from touchline.operators.gram_join import prefix_filter_join, prefix_keys
from touchline.operators.name_join import (
    MAX_SHORT_NAME_LENGTH,
    segment_lookup_keys,
    find_similar_names,
)
from touchline.plans import enrichment, ingest_sql


def add_typos(name: str, rng: random.Random) -> str:
    for _ in range(rng.randint(0, 5)):
        pos = rng.randint(0, len(name))
        name = (
            name[:pos]
            + rng.choice(["", "a", "z", "😀"])
            + name[pos + rng.randint(0, 1) :]
        )
    return name


def assert_join_is_complete(spark, threshold: int) -> None:
    rng = random.Random(threshold)
    candidates = [made_up.random_full_name(rng) for _ in range(120)] + [
        "",
        "a",
        "ab",
        "abc",
        "aaaaaaa",
        "x" * 64,
        "xy" * 33,
    ]
    long_names = [
        " ".join(made_up.random_full_name(rng) for _ in range(2 + i % 9))
        for i in range(20)
    ]
    names_with_deletions = {
        "".join(char for char in name if rng.random() > 0.24) for name in long_names * 2
    }
    names, candidates = {
        add_typos(name, rng) for name in candidates * 2 + long_names
    } | names_with_deletions | {""}, candidates + long_names
    matches_df = find_similar_names(
        create_local_df(spark, [(name,) for name in names], "name STRING"),
        create_local_df(spark, [(name,) for name in set(candidates)], "match STRING"),
        threshold,
    )
    all_pairs = [
        {"name": a, "match": b, "name_ratio": measures.ratio(a, b)}
        for a in names
        for b in set(candidates)
    ]
    assert_same_rows(
        matches_df, [pair for pair in all_pairs if pair["name_ratio"] >= threshold]
    )


@pytest.mark.parametrize("threshold", [60, 70, 85, 100])
def test_similarity_join_matches_brute_force(spark, threshold):
    assert_join_is_complete(spark, threshold)


@pytest.mark.usefixtures("as_if_large")
def test_salted_similarity_join_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(joins, "BLOCK_ROWS", 2)
    assert_join_is_complete(spark, 85)


def test_very_long_names_join_exactly_with_bounded_key_count(spark):
    rng = random.Random(1)
    candidates = [
        " ".join(made_up.random_full_name(rng) for _ in range(300))[:2000]
        for _ in range(3)
    ]

    def substitute_chars(name: str, num_edits: int) -> str:
        """Replace evenly spaced characters in the name to alter as many n-grams as possible."""
        return "".join(
            "#" if pos % 6 == 0 and pos < 6 * num_edits else char
            for pos, char in enumerate(name)
        )

    expected = {
        substitute_chars(candidates[0], 300): (candidates[0], 85.0),
        candidates[1][:1479]: (candidates[1], 200 * 1479 / 3479),
    }
    names_df = create_local_df(
        spark,
        zip([*expected, substitute_chars(candidates[0], 301), candidates[1][:1478]]),
        "name STRING",
    )
    candidates_df = create_local_df(spark, zip(candidates), "match STRING")
    assert {
        row.name: row[1:]
        for row in find_similar_names(names_df, candidates_df, 85).collect()
    } == expected
    key_counts = (
        prefix_keys(names_df, candidates_df, 85)
        .groupBy("digest", "length")
        .count()
        .collect()
    )
    assert all(row["count"] < 0.7 * row.length for row in key_counts)
    assert (
        segment_lookup_keys(
            create_local_df(spark, [("x" * MAX_SHORT_NAME_LENGTH,)], "name STRING"), 85
        ).count()
        < 30 * MAX_SHORT_NAME_LENGTH
    )


def test_prefix_filter_generates_few_candidate_pairs_for_long_names(spark):
    rng = random.Random(2)
    candidates = [
        "".join(rng.choices(string.ascii_lowercase, range(26, 0, -1), k=80))
        for _ in range(400)
    ]
    candidates_df = create_local_df(spark, zip(candidates), "match STRING")
    assert (
        400
        <= prefix_filter_join(candidates_df.toDF("name"), candidates_df, 85).count()
        < 0.01 * 400**2
    )


@pytest.fixture
def tiny_tiles(monkeypatch):
    monkeypatch.setattr(best_match, "TILE_PROBES", 7)
    monkeypatch.setattr(best_match, "TILE_CANDIDATES", 20)


@pytest.mark.usefixtures("tiny_tiles")
def test_best_match_is_exact_when_indexed_and_tiled(spark, odd_dir):
    assert_same_rows(
        enrichment.link_name_and_club(spark, odd_dir),
        provider.link_name_and_club(odd_dir),
    )


def assert_high_recall(spark, data_dir: str, exact_links: dict) -> None:
    snapshot = by(sql_rows(data_dir, ingest_sql.PROVIDER_SNAPSHOT), "row_id")
    approx_links = by(
        enrichment.link_name_and_club_approx(spark, data_dir), "player_id"
    )
    assert approx_links.keys() == exact_links.keys()
    for player_id, approx_link in approx_links.items():
        candidate = snapshot.get(approx_link["row_id"])
        assert approx_link["match_score"] == (
            candidate and provider.score_pair(exact_links[player_id], candidate)
        )
    for min_score, max_miss_rate in ((90, 0.02), (75, 0.10)):
        strong_links = [
            link for link in exact_links.values() if link["match_score"] >= min_score
        ]
        missed_links = [
            link
            for link in strong_links
            if approx_links[link["player_id"]]["match_score"] != link["match_score"]
        ]
        assert strong_links
        assert len(missed_links) <= max_miss_rate * len(strong_links)


@pytest.mark.usefixtures("tiny_tiles")
def test_approximate_search_has_high_recall_on_dirty_names(spark, odd_dir):
    assert_high_recall(
        spark, odd_dir, by(provider.link_name_and_club(odd_dir), "player_id")
    )


def test_blocking_keys_give_high_recall_on_larger_dataset(spark, larger_dir):
    exact_links = by(enrichment.link_name_and_club(spark, larger_dir), "player_id")
    assert_high_recall(spark, larger_dir, exact_links)


def test_blocking_keys_generate_few_candidate_pairs(spark):
    rng = random.Random(1)
    clubs = [made_up.word(rng).lower() for _ in range(100)]
    rows = [
        (made_up.random_full_name(rng).lower(), rng.choice(clubs), row_id)
        for row_id in range(3000)
    ]
    candidates_df = create_local_df(
        spark, rows, "match STRING, match_club STRING, row_id BIGINT"
    )
    probes_df = candidates_df.filter("row_id < 300").selectExpr(
        "match AS name", "match_club AS club"
    )
    assert (
        300
        <= best_match.generate_candidate_pairs(probes_df, candidates_df)
        .distinct()
        .count()
        < 0.01 * 300 * 3000
    )


def test_unrelated_provider_rows_do_not_change_approximate_links(
    spark, odd_dir, store_of
):
    season = made_up.make_dirty_season()
    template_row = next(
        row
        for row in season["xg_feed"]
        if row["season"] == "2526" and row["league"] != "XXX-Sixth"
    )
    season["xg_feed"] += [
        template_row | {"row_id": 10**6 + n, "player": f"{n} q{n}", "team": "Qqq"}
        for n in range(5000)
    ]
    link_dfs = (
        enrichment.link_name_and_club_approx(spark, data_dir)
        for data_dir in (odd_dir, store_of(**season))
    )
    assert_same_rows(*map(rows_of, link_dfs))


def test_probes_are_unresolved_only_if_dissimilar_name_could_be_best_match(spark):
    rows = [
        ("a", "club", 89.6),
        ("b", "club", 85.0),
        ("c", None, 0.0),
        ("d", "club", 0.0),
    ]
    probes_df = best_match.find_unresolved_probes(
        create_local_df(spark, rows, "name STRING, club STRING, match_score DOUBLE"), 75
    )
    assert dict(probes_df.select("name", "floor").collect()) == {"b": 85, "d": 75}


def run_tile_search(
    players: list[tuple], candidates: list[tuple], min_score: float
) -> list[dict]:
    probe_table = pa.Table.from_pylist(
        [{"name": name, "club": club, "floor": min_score} for name, club in players]
    )
    candidate_rows = [
        {"match": name, "match_club": club, "row_id": row_id}
        for row_id, (name, club) in enumerate(candidates)
    ]
    return letter_index.find_best_matches_in_tile(
        probe_table, pa.Table.from_pylist(candidate_rows), known_from=85
    ).to_pylist()


@pytest.mark.parametrize("floor", [0.0, 60.0])
@pytest.mark.parametrize(
    "alphabet", ["abc", "abcdefghij 😀", "".join(map(chr, range(0x400, 0x480)))]
)
def test_index_finds_all_best_matches_below_similarity_join_threshold(
    monkeypatch, alphabet, floor
):
    monkeypatch.setattr(letter_index, "NODE_NAMES", 3)
    monkeypatch.setattr(letter_index, "_NODES_AT_ONCE", 5)
    monkeypatch.setattr(letter_index, "_WAITING_PAIRS", 200)
    rng = random.Random(len(alphabet))
    texts = [
        "".join(rng.choices(alphabet, k=rng.choice([0, 1, 4, 6, 9, 12, 70])))
        for _ in range(150)
    ]
    rows = list(
        dict.fromkeys((name, rng.choice([None, "", *texts[:6]])) for name in texts)
    )
    players, candidates = rows[:30], rows[30:]
    matched_ids = {
        (row["name"], row["club"]): row["row_id"]
        for row in run_tile_search(players, candidates, floor)
    }
    for name, club in players:
        scores = [
            round(0.7 * measures.ratio(name, a) + 0.3 * measures.partial(club, b), 6)
            for a, b in candidates
        ]
        best_id = scores.index(max(scores))
        if measures.ratio(name, candidates[best_id][0]) < 85:
            assert matched_ids.get((name, club)) == (
                best_id if scores[best_id] >= floor else None
            )


def test_fraction_of_names_compared_is_small_and_decreases_with_size():
    rng, compared_fractions = random.Random(1), []
    for size in (2000, 20_000):
        clubs = [made_up.word(rng).lower() for _ in range(size // 20)]
        rows = [
            (made_up.random_full_name(rng).lower(), rng.choice(clubs))
            for _ in range(size + 100)
        ]
        compared_fractions.append(
            run_tile_search(rows[:100], rows[100:], 0.0)[-1]["names_compared"]
            / (100 * size)
        )
    assert compared_fractions[1] < compared_fractions[0] < 0.1


def test_approximate_cascade_differs_only_in_name_and_club_stage(spark, odd_dir):
    approx_facts = by(
        enrichment.enrich_cascade(spark, odd_dir, approximate=True), "stat_id"
    )
    low_score_ids = {
        link["player_id"]
        for link in provider.link_name_and_club(odd_dir)
        if link["match_score"] < 75
    }
    exact_facts = [
        fact
        for fact in provider.enrich_cascade(odd_dir)
        if fact["player_id"] not in low_score_ids
    ]
    mismatches = [
        fact
        for fact in exact_facts
        if approx_facts[fact["stat_id"]]["source_row_id"] != fact["source_row_id"]
    ]
    assert {fact["stage"] for fact in mismatches} <= {"name_and_club"}
    assert len(mismatches) <= 0.1 * sum(
        fact["stage"] == "name_and_club" for fact in exact_facts
    )
