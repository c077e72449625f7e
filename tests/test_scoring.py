"""Tests for player scoring against hand-calculated examples."""

import math

import pytest

from tests.support import made_up
from tests.support.compare import assert_same_rows, by, rows_of, sql_rows
from touchline.operators.frames import create_local_df
from touchline.operators.metrics import with_metrics
from touchline.operators.scorecard import Scorecard, Term
from touchline.operators.scoring import with_factors, with_scores, with_warehouse_scores
from touchline.plans import rankings_sql, scores, scores_sql, upkeep
from touchline.schemas import TABLES, to_ddl

COLUMNS = {
    **TABLES["fact_stats"],
    "position": "STRING",
    "age": "STRING",
    "club_coef": "DOUBLE",
}
DEFAULT_SCORECARD = Scorecard(
    "current",
    tuple(
        Term(row["term_id"], row["role_code"], row["metric"], row["cap"], row["weight"])
        for row in made_up.scorecards()
        if row["scorecard"] == "current"
    ),
)

# Each tuple index corresponds to one synthetic player.
WORKED_EXAMPLES = {
    "position": ("FW", "FW", "MF", "MF", "DF", "FW"),
    "age": ("18", "17", "20", "19", "20", "17"),
    "matches_played": (15, 10, 20, 12, 30, 10),
    "minutes": (900, 360, 1080, 720, 2700, 900),
    "nineties": (10.0, 4.0, 12.0, 8.0, 30.0, 10.0),
    "goals": (5, 0, 1, 2, 1, 10),
    "assists": (2, 1, 1, 2, 2, 5),
    "shots": (30, 0, 9, 16, 12, 50),
    "shots_on_target": (12, 0, 3, 6, 3, 50),
    "tackles_won": (4, 1, 24, 8, 45, 0),
    "interceptions": (2, 0, 15, 4, 36, 0),
    "fouls_drawn": (12, 3, 18, 12, 21, 0),
    "fouls_committed": (9, 2, 21, 6, 33, 0),
    "crosses": (10, 1, 5, 10, 30, 0),
    "points_per_match": (1.5, 1.0, 2.1, 1.2, 1.8, 3.0),
    "np_goals": (4.0, None, 1.0, 2.0, 1.0, 10.0),
    "npxg": (4.2, None, 0.8, 1.9, 0.9, 9.0),
    "club_coef": (1.0, None, 0.70, 1.15, 0.85, 1.15),
}
PLAYERS = [
    dict(zip(WORKED_EXAMPLES, values, strict=True))
    for values in zip(*WORKED_EXAMPLES.values(), strict=True)
]
FORWARD, _, HOLDER, PLAYMAKER, DEFENDER, _ = PLAYERS


def scored(
    spark,
    players: list[dict],
    score_fn=with_scores,
    scorecard: Scorecard = DEFAULT_SCORECARD,
) -> dict[str, list]:
    df = create_local_df(
        spark,
        [[player.get(column) for column in COLUMNS] for player in players],
        to_ddl(COLUMNS),
    )
    return score_fn(with_factors(with_metrics(df)), scorecard).toArrow().to_pydict()


def test_scores_match_worked_examples(spark):
    result = scored(spark, PLAYERS)
    assert result["role_code"] == ["FW", "FW", "MF_DEF", "MF_OFF", "DF", "FW"]
    assert result["raw_score"] == [6.6, 3.9, 7.1, 5.9, 6.2, 10.0]
    assert result["reliability"] == pytest.approx([1.0, 0.8, 0.86, 0.8, 1.0, 1.0])
    assert result["club_factor"] == pytest.approx(
        [1.0, 1.0, 0.7529, 1.1324, 0.8875, 1.1279], abs=1e-4
    )
    assert result["score"] == [6.6, 3.1, 4.6, 5.3, 5.5, 11.3]


def test_applies_minimum_minutes_per_role(spark):
    thresholds = ((FORWARD, 300), (HOLDER, 400), (PLAYMAKER, 400), (DEFENDER, 500))
    players = [
        player | {"minutes": minutes + offset}
        for player, minutes in thresholds
        for offset in (-1, 0)
    ]
    assert [score is not None for score in scored(spark, players)["score"]] == [
        False,
        True,
    ] * 4


def test_rates_use_decimal_half_up_rounding(spark):
    assert scored(
        spark, [FORWARD | {"points_per_match": ppm} for ppm in (1.005, -0.125)]
    )["ppm"] == [1.01, -0.13]


def test_missing_metric_yields_null_score_in_view_and_uses_cap_in_warehouse(spark):
    players = [
        FORWARD | {"points_per_match": None},
        FORWARD | {"points_per_match": math.nan},
    ]
    assert scored(spark, players)["score"] == [None, None]
    assert scored(spark, players, with_warehouse_scores)["score"] == [6.9, 6.9]


def test_midfielder_type_at_three_to_one_boundary_uses_double_arithmetic(spark):
    boundary_player = HOLDER | {
        "tackles_won": 3,
        "interceptions": 0,
        "goals": 1,
        "assists": 0,
    }
    result = scored(
        spark,
        [boundary_player | {"nineties": nineties} for nineties in (8.0, 6.3, 0.0)],
    )
    assert result["mf_type"] == ["MF_OFF", "MF_DEF", "MF_OFF"]


def test_invalid_term_nulls_scores_only_for_its_role(spark):
    terms = (
        Term(1, "FW", "goals_p90", 1.0, 1.0),
        Term(2, "MF_DEF", "no_such_metric", 1.0, 1.0),
        Term(3, "MF_OFF", "goals_p90", 0.0, 1.0),
    )
    result = scored(
        spark,
        [FORWARD, HOLDER, PLAYMAKER, DEFENDER],
        scorecard=Scorecard("trial", terms),
    )
    assert result["raw_score"] == [5.0, None, None, None]


def test_empty_scorecard_yields_null_scores(spark):
    assert scored(spark, [FORWARD], scorecard=Scorecard("empty", ()))["score"] == [None]


def test_install_seeds_new_store_with_sample_scorecards(spark, sample_dir, tmp_path):
    assert_same_rows(
        upkeep.install_scorecards(spark, str(tmp_path)),
        sql_rows(sample_dir, "FROM scorecards"),
    )


def test_install_preserves_existing_scorecards(spark, store_of):
    assert (
        upkeep.install_scorecards(
            spark, store_of(scorecards=made_up.scorecards()[:3])
        ).count()
        == 3
    )


def test_view_reflects_most_recently_scored_season(spark, sample_dir, odd_dir):
    scores.player_scores(spark, sample_dir)
    scores.player_scores(spark, odd_dir)
    assert_same_rows(
        spark.sql("SELECT * FROM player_scores"),
        sql_rows(odd_dir, scores_sql.PLAYER_SCORES),
    )


def test_leaderboard_sql_file_matches_reference(spark, odd_dir):
    assert_same_rows(
        scores.run_sql(spark, odd_dir), sql_rows(odd_dir, rankings_sql.TOP_PER_POSITION)
    )


def test_approximate_caps_are_within_half_percent_rank_error(spark, larger_dir):
    query = f"SELECT term_id, list(metric_value) AS readings FROM ({scores_sql.SCORE_CONTRIBUTIONS}) GROUP BY 1"
    terms_by_id = by(sql_rows(larger_dir, query), "term_id")
    estimates = rows_of(scores.calibrate_caps_approx(spark, larger_dir))
    assert len(estimates) == len(DEFAULT_SCORECARD.tuned().terms)
    for estimate in estimates:
        values = sorted(terms_by_id[estimate["term_id"]]["readings"])
        assert estimate["value_count"] == len(values)
        assert (
            estimate["p95_estimate"]
            in values[
                math.floor(0.945 * len(values)) - 1 : math.ceil(0.955 * len(values))
            ]
        )
