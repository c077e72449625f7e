"""Tests for the command-line interface."""

import pytest

from tests.support import made_up
from touchline import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _master: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.JOBS) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_saves_result(spark, sample_dir, tmp_path):
    assert (
        cli.main(
            [
                "top_per_position",
                "--data",
                sample_dir,
                "--places",
                "2",
                "--save",
                str(tmp_path / "top"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 6


def test_runs_sql_file_with_parameters(sample_dir, tmp_path, capsys):
    file = tmp_path / "query.sql"
    file.write_text(
        "SELECT :label, max(s.age) + :years FROM player_scores s JOIN dim_player USING (player_id)"
    )
    options = ["--sql-file", str(file), "--parameters", "label=oldest", "years=100"]
    assert cli.main(["run_sql", "--data", sample_dir, *options]) == 0
    assert "|oldest|120" in capsys.readouterr().out


def test_streaming_job_accepts_files_per_batch(sample_dir, tmp_path):
    store_args = ["--data", sample_dir, "--out", str(tmp_path)]
    assert cli.main(["stream_fetch_health", *store_args, "--files-per-batch", "1"]) == 0


def test_quality_gate_exits_nonzero_only_for_blocking_rules(
    store_of, odd_dir, tmp_path
):
    season = made_up.make_clean_season()
    season["fact_stats"][0]["matches_played"] = 39
    assert cli.main(["quality_gate", "--data", store_of(**season)]) == 0
    assert cli.main(["quality_gate", "--data", odd_dir]) == cli.EXIT_BLOCKED
    store_args = ["--data", odd_dir, "--out", str(tmp_path)]
    assert (
        cli.main(["refresh_and_publish", *store_args, "--skip-refresh"])
        == cli.EXIT_BLOCKED
    )


def test_missing_table_is_reported_without_traceback(tmp_path, reported):
    assert cli.main(["catalog_inventory", "--data", str(tmp_path)]) == cli.EXIT_UNUSABLE
    assert "dim_team, dim_player, fact_stats" in reported.text
