"""End-to-end tests that compare job output with SQL or brute-force reference implementations."""

import pytest

from tests.support import made_up
from tests.support.compare import assert_same_rows, rows_of
from tests.support.expected import BRUTE_FORCE_REFERENCES, SQL_REFERENCES, REFERENCES
from touchline.jobs import JOBS
from touchline.schemas import TABLES

# These jobs have no unique expected result or need their own input files. Other test modules cover their behaviour.
PROPERTY_TESTED_JOBS = {
    "analyse_new_season",
    "calibrate_caps_approx",
    "cluster_stability",
    "cluster_summary",
    "cut_out_photos",
    "import_table",
    "install_scorecards",
    "link_name_and_club_approx",
    "rebuild_showcase",
    "refresh_and_publish",
    "run_sql",
    "similar_players_approx",
    "style_clusters",
    "style_silhouettes",
    "superseded_versions",
}


def test_every_job_has_a_test():
    assert set(JOBS) - set(REFERENCES) == PROPERTY_TESTED_JOBS


@pytest.mark.parametrize(
    ("job", "column", "outcomes"),
    [
        ("diagnose_missing_photos", "outcome", 7),
        ("enrich_cascade", "stage", 4),
        ("enrich_name_and_club", "outcome", 4),
        ("enrich_overrides", "status", 3),
        ("link_name_and_club", "band", 3),
        ("link_player_profiles", "flag", 3),
        ("quality_violations", "rule", 11),
        ("resolve_player_photos", "status", 5),
        ("resolve_requests", "match_kind", 3),
        ("roll_over_season", "status", 4),
        ("score_drift", "cause", 2),
        ("season_load_report", "outcome", 5),
    ],
)
def test_dirty_season_covers_every_outcome(odd_dir, job, column, outcomes):
    assert len({row[column] for row in REFERENCES[job](odd_dir)}) >= outcomes


@pytest.mark.parametrize("job", REFERENCES)
def test_matches_reference_on_dirty_season(spark, odd_dir, job):
    assert_same_rows(JOBS[job](spark, odd_dir), REFERENCES[job](odd_dir))


@pytest.mark.parametrize("job", SQL_REFERENCES)
def test_matches_sql_reference_on_larger_sample(spark, larger_dir, job):
    assert_same_rows(JOBS[job](spark, larger_dir), SQL_REFERENCES[job](larger_dir))


@pytest.mark.parametrize("job", BRUTE_FORCE_REFERENCES)
def test_matches_brute_force_reference_on_sample(spark, sample_dir, job):
    assert_same_rows(
        JOBS[job](spark, sample_dir), BRUTE_FORCE_REFERENCES[job](sample_dir)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "job",
    [
        "export_player_cards",
        "player_crosswalk",
        "rebuild_season_scores",
        "resolve_requests",
        "score_drift",
    ],
)
def test_matches_reference_without_broadcast_joins(spark, odd_dir, job):
    assert_same_rows(JOBS[job](spark, odd_dir), REFERENCES[job](odd_dir))


@pytest.mark.usefixtures("as_if_large", "losing_executors")
def test_ids_and_counts_are_stable_after_executor_loss(spark, odd_dir, reported):
    loaded_rows = rows_of(JOBS["load_season_star"](spark, odd_dir))
    assert_same_rows(loaded_rows, REFERENCES["load_season_star"](odd_dir))
    assert f"fact_stats={len(loaded_rows)}" in reported.text


@pytest.fixture
def empty_dir(store_of):
    return store_of(
        **{name: [] for name in TABLES} | {"scorecards": made_up.scorecards()}
    )


@pytest.mark.parametrize(
    "job",
    [
        "calibrate_caps",
        "learn_score_weights",
        "metric_correlations",
        "quality_gate",
        "season_backtest",
    ],
)
def test_empty_season_still_returns_summary_rows(spark, empty_dir, job):
    assert_same_rows(JOBS[job](spark, empty_dir), REFERENCES[job](empty_dir))


@pytest.mark.parametrize(
    "job",
    [
        "audit_photo_files",
        "browse_cards",
        "bucket_season",
        "cluster_stability",
        "cut_out_photos",
        "link_name_and_club_approx",
        "player_crosswalk",
        "rebuild_season_scores",
        "refresh_provider_links",
        "roll_over_season",
        "similar_players",
        "similar_players_all",
        "stream_leaderboard",
        "style_clusters",
        "style_silhouettes",
    ],
)
def test_empty_season_returns_no_rows(spark, empty_dir, job):
    assert JOBS[job](spark, empty_dir).collect() == []
