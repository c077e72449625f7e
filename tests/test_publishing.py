"""Tests for the data quality gate and the publishing pipeline."""

from pathlib import Path

import pytest

from tests.brute_force import site
from tests.support import made_up
from tests.support.compare import by, sql_rows
from touchline.errors import MissingTableError
from touchline.operators import quality
from touchline.operators.frames import create_local_df
from touchline.plans import (
    audits,
    audits_sql,
    enrichment_sql,
    exports_sql,
    ingest_sql,
    publishing,
    scores_sql,
)
from touchline.plans.season import Season
from touchline.plans.shared_sql import override_tables
from touchline.sources.store import Store


def get_failed_rules(spark, data_dir: str) -> dict[str, int]:
    return dict(
        audits.quality_gate(spark, data_dir)
        .filter("NOT passed")
        .select("rule", "violations")
        .collect()
    )


def collect_stage_results(result_df) -> dict[str, tuple]:
    return {row.stage: (row.status, row.row_count) for row in result_df.collect()}


def test_each_injected_defect_fails_matching_rule(spark, store_of):
    season = made_up.make_clean_season()
    assert get_failed_rules(spark, store_of(**season)) == {}

    facts = season["fact_stats"]
    players = season["dim_player"]
    terms = season["scorecards"]
    facts[0]["player_id"] = None
    facts[1] |= {"shots": 5, "shots_on_target": 6}
    facts[2]["nineties"] += 1
    facts[3]["npxg"] = facts[3]["xg"] + 0.02
    facts[4]["matches_played"] = 39
    facts[5]["player_id"] = facts[6]["player_id"]
    missing_xg_facts = [fact for fact in facts[10:30] if fact["minutes"] >= 200]
    for fact in missing_xg_facts:
        fact["xg"] = None
    (
        players[0]["team_id"],
        players[1]["position"],
        players[2]["age"],
        players[3]["age"],
    ) = (404, "MF,FW", "19-290", "57")
    terms[0] |= {"cap": 50.0, "weight": 0.3}

    rules = "fact_orphan on_target_above_shots accuracy_range nineties_mismatch npxg_above_xg match_volume".split()
    rules += "repeated_player player_orphan position_value age_format age_range weights_total caps_reachable".split()
    assert get_failed_rules(spark, store_of(**season)) == dict.fromkeys(rules, 1) | {
        "xg_coverage": len(missing_xg_facts)
    }


def test_rules_detect_invalid_computed_values(spark, store_of):
    season = Season.at(spark, store_of(**made_up.make_clean_season()))
    coefficients_df = create_local_df(
        spark,
        [(1, 0.7), (2, 1.15), (3, 1.16), (4, None)],
        "team_id BIGINT, club_coef DOUBLE",
    )
    scored_df = create_local_df(
        spark,
        [
            (1, 10.0, 11.5, 1.0, 0.9),
            (2, 10.1, 5.0, 0.8, 0.9),
            (3, 4.0, 4.7, 1.1, 1.1),
            (4, 4.0, 4.0, 1.1, 0.9),
        ],
        "stat_id BIGINT, raw_score DOUBLE, score DOUBLE, club_coef DOUBLE, club_factor DOUBLE",
    )
    violations_df = quality.violations(
        season.facts, season.players, season.teams, coefficients_df, scored_df
    )
    assert sorted(violations_df.collect()) == [
        ("coef_range", 3),
        ("factor_side", 4),
        ("raw_range", 2),
        ("score_band", 3),
    ]


def test_all_zero_shot_accuracy_fails_quality_gate(spark, store_of):
    season = made_up.make_clean_season()
    for fact in season["fact_stats"]:
        fact["shots_on_target"] = 0
    assert list(get_failed_rules(spark, store_of(**season))) == ["accuracy_spread"]


def test_publishes_valid_season_despite_warning(spark, store_of, tmp_path, reported):
    season = made_up.make_clean_season()
    season["fact_stats"][0]["matches_played"] = 39
    data_dir = store_of(**season)
    enriched_facts = sql_rows(data_dir, enrichment_sql.ENRICHED_FACTS)
    enriched_dir = store_of(**season | {"fact_stats": enriched_facts})

    stage_results = collect_stage_results(
        publishing.refresh_and_publish(spark, data_dir, str(tmp_path))
    )

    expected_counts = {
        "prior_season": len(sql_rows(data_dir, ingest_sql.MERGE_PRIOR_SEASON)),
        "enrich": sum(fact["source_row_id"] is not None for fact in enriched_facts),
        "scores": len(sql_rows(enriched_dir, scores_sql.PLAYER_SCORES)),
        "gate": 0,
        "bi_export": len(sql_rows(enriched_dir, exports_sql.EXPORT_BI_TABLE)),
        "photos": sum(
            row["status"] == "to_download"
            for row in site.resolve_player_photos(enriched_dir)
        ),
        "cards": len(sql_rows(enriched_dir, scores_sql.SCORED)),
    }
    assert stage_results == {
        stage: ("done", count) for stage, count in expected_counts.items()
    }
    release_dir = Path(Store(spark, str(tmp_path)).path("release"))
    assert {path.parent.name for path in release_dir.glob("*/part-*")} == {
        "bi_table",
        "cards",
        "photo_downloads",
    }
    assert reported.text.count("Quality: rule=") == 19


@pytest.fixture
def earlier_release(spark, tmp_path) -> str:
    with Store(spark, str(tmp_path)).new_version("release") as path:
        return path


def test_failed_quality_gate_keeps_previous_release(
    spark, odd_dir, tmp_path, earlier_release
):
    gate_rows = sql_rows(
        odd_dir,
        override_tables(
            audits_sql.QUALITY_GATE, fact_stats=enrichment_sql.ENRICHED_FACTS
        ),
    )
    stage_results = collect_stage_results(
        publishing.refresh_and_publish(spark, odd_dir, str(tmp_path))
    )
    assert stage_results["gate"] == (
        "failed",
        sum(rule["severity"] == "block" and not rule["passed"] for rule in gate_rows),
    )
    assert {stage_results[stage] for stage in ("bi_export", "photos", "cards")} == {
        ("skipped", None)
    }
    assert Store(spark, str(tmp_path)).path("release") == earlier_release


def test_failure_between_exports_publishes_nothing(
    spark, store_of, tmp_path, earlier_release, monkeypatch
):
    def fail_export(*_):
        raise OSError("planted failure")

    monkeypatch.setattr(publishing, "write_player_cards", fail_export)
    with pytest.raises(OSError, match="planted failure"):
        publishing.refresh_and_publish(
            spark,
            store_of(**made_up.make_clean_season()),
            str(tmp_path),
            skip_refresh=True,
        )
    assert Store(spark, str(tmp_path)).path("release") == earlier_release
    assert not Store(spark, str(tmp_path)).has("fact_stats")


def test_missing_tables_raise_before_any_write(spark, store_of, tmp_path):
    with pytest.raises(MissingTableError, match="dim_player, fact_stats"):
        publishing.refresh_and_publish(spark, store_of(dim_team=[]), str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_stage_is_retried_up_to_retry_limit():
    def make_flaky_stage(num_failures: int):
        failures = [OSError("planted failure")] * num_failures

        def run_stage() -> str:
            if failures:
                raise failures.pop()
            return "done"

        return run_stage

    assert (
        publishing.with_retries(make_flaky_stage(2), retries=2, delay_seconds=0)
        == "done"
    )
    with pytest.raises(OSError, match="planted failure"):
        publishing.with_retries(make_flaky_stage(3), retries=2, delay_seconds=0)


def test_repair_quarantines_unrepairable_rows(spark, store_of, tmp_path):
    season = made_up.make_clean_season()
    players = season["dim_player"]
    facts = season["fact_stats"]
    players[0] |= {"position": "FW,MF", "age": "19-290"}
    players[1]["age"] = "57"
    facts[2]["nineties"] += 1
    facts.append(facts[3] | {"stat_id": 999})

    rows_by_id = by(
        publishing.repair_and_publish(spark, store_of(**season), str(tmp_path)),
        "stat_id",
    )

    target_store = Store(spark, str(tmp_path))
    assert (
        rows_by_id[1]["position"],
        rows_by_id[1]["age"],
        rows_by_id[1]["published"],
    ) == ("FW", 19, True)
    assert target_store.has("release")
    assert {tuple(row[:3]) for row in target_store.read("quarantine").collect()} == {
        ("dim_player", 2, "age_range"),
        ("fact_stats", 2, "fact_orphan"),
        ("fact_stats", 3, "nineties_mismatch"),
        ("fact_stats", 999, "repeated_player"),
    }


def test_repair_does_not_publish_if_quality_gate_still_fails(spark, odd_dir, tmp_path):
    assert {
        row.published
        for row in publishing.repair_and_publish(
            spark, odd_dir, str(tmp_path)
        ).collect()
    } == {False}
    assert not Store(spark, str(tmp_path)).has("release")
