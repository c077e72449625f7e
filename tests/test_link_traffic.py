"""Tests for the data shuffled during name matching. All names are synthetic."""

import random
import re

import pyarrow as pa
import pytest

from tests.brute_force import measures
from tests.support.compare import assert_same_rows
from tests.support.expected import REFERENCES
from touchline.functions import best_pairs
from touchline.jobs import JOBS
from touchline.operators import best_match
from touchline.operators.frames import create_local_df
from touchline.operators.name_join import find_similar_names

EXACT_JOBS = [
    "enrich_name_and_club",
    "enrich_cascade",
    "contested_provider_rows",
    "player_crosswalk",
    "refresh_provider_links",
    "link_name_and_club",
    "link_name_and_club_from_75",
]


@pytest.fixture
def many_probes(monkeypatch) -> None:
    """Simulate having too many probes to broadcast their segments or to fit them in one tile."""
    monkeypatch.setattr(best_match, "FEW_PROBES", 0)
    monkeypatch.setattr(best_match, "TILE_PROBES", 7)
    monkeypatch.setattr(best_match, "TILE_CANDIDATES", 8)
    monkeypatch.setattr(best_match, "PARTS_PER_CORE", 1)


@pytest.mark.usefixtures("many_probes")
@pytest.mark.parametrize("job", EXACT_JOBS)
def test_many_probes_match_exactly_without_replicating_index(
    spark, odd_dir, monkeypatch, job
):
    df_class = type(spark.range(0))
    replica_counts = set()
    original_repartition = df_class.repartitionById

    def repartition_spy(df, *args):
        if "match" in df.columns:
            replica_counts.update(
                row["count"]
                for row in df.dropna(subset="row_id")
                .groupBy("row_id")
                .count()
                .collect()
            )
        return original_repartition(df, *args)

    monkeypatch.setattr(df_class, "repartitionById", repartition_spy)
    assert_same_rows(JOBS[job](spark, odd_dir), REFERENCES[job](odd_dir))
    assert replica_counts == {1}


@pytest.mark.parametrize("held", [3, 1000])
def test_task_keeps_best_pairs_with_min_and_max_tied_row_ids(monkeypatch, held):
    monkeypatch.setattr(best_pairs, "_PAIRS_AT_ONCE", 150)
    monkeypatch.setattr(best_pairs, "_HELD_LEADERS", held)
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("abc😀", k=rng.choice([0, 1, 3, 5, 9]))) for _ in range(80)
    ]
    rows = list(
        dict.fromkeys((name, rng.choice([None, "", *texts[:6]])) for name in texts)
    )
    players = rows[:15]
    candidates = rows[15:]
    columns = ("name", "club", "match", "match_club", "row_id")
    pairs = [
        dict(zip(columns, (*player, *row, row_id)))
        for player in players
        for row_id, row in enumerate(candidates)
    ]
    batches = pa.Table.from_pylist(rng.sample(pairs * 2, 2 * len(pairs))).to_batches(70)
    top_pairs = pa.Table.from_batches(best_pairs.leading_pairs(batches)).to_pylist()
    assert len(top_pairs) < (
        2 * len(players) if held > len(players) else len(pairs) / 2
    )
    for name, club in players:
        scores = [
            round(0.7 * measures.ratio(name, a) + 0.3 * measures.partial(club, b), 6)
            for a, b in candidates
        ]
        tied_ids = [
            row_id for row_id, score in enumerate(scores) if score == max(scores)
        ]
        player_rows = [
            row for row in top_pairs if (row["name"], row["club"]) == (name, club)
        ]
        best = [
            row for row in player_rows if round(row["match_score"], 6) == max(scores)
        ]
        assert (
            min(row["row_id"] for row in best),
            max(row["last_tie"] for row in best),
        ) == (tied_ids[0], tied_ids[-1])


def get_plan_between_join_and_udf(df, capsys) -> str:
    df.explain()
    return re.search(r"Arrow(.*?)Join", capsys.readouterr().out, re.DOTALL)[1]


@pytest.mark.usefixtures("as_if_large")
def test_no_shuffle_between_segment_join_and_scoring(spark, capsys):
    names_df = create_local_df(
        spark, [("kavo tenuri",), ("kavo tanuri",)], "name STRING"
    )
    matches_df = find_similar_names(names_df, names_df.toDF("match"), 85)
    assert "Exchange" not in get_plan_between_join_and_udf(matches_df, capsys)
    assert matches_df.count() == 4


@pytest.mark.usefixtures("as_if_large")
def test_no_shuffle_between_blocking_key_join_and_scoring(spark, capsys):
    probes_df = create_local_df(
        spark, [("kavo ten", "ombra")], "name STRING, club STRING"
    )
    rows = [
        ("kavo tur", "ombra", 1),
        ("kavo tan", "ombra", 2),
        ("kavo tin", "ombra", 3),
    ]
    candidates_df = create_local_df(
        spark, rows, "match STRING, match_club STRING, row_id BIGINT"
    )
    matches_df = best_match.approximate_winners(probes_df, candidates_df)
    assert "Exchange" not in get_plan_between_join_and_udf(matches_df, capsys)
    assert matches_df.collect() == [("kavo ten", "ombra", 2, 3, 91.25)]


@pytest.mark.usefixtures("many_probes", "as_if_large")
def test_search_is_exact_with_multiple_probe_blocks(
    spark, odd_dir, monkeypatch, configure
):
    monkeypatch.setattr(best_match, "TILES_PER_BLOCK", 2)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    assert_same_rows(
        JOBS["link_name_and_club"](spark, odd_dir),
        REFERENCES["link_name_and_club"](odd_dir),
    )
