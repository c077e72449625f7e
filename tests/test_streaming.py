"""Tests that streaming output is independent of micro-batch boundaries, file arrival order and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import made_up
from tests.support.compare import assert_same_rows
from tests.support.expected import REFERENCES
from touchline.jobs import JOBS
from touchline.sources.store import Store
from touchline.streaming.runner import TriggerConfig

SOURCE_TABLE_BY_JOB = {
    "stream_enrichment": "xg_feed",
    "stream_fetch_health": "site_pages",
    "stream_leaderboard": "xg_feed",
    "stream_profile_links": "site_pages",
    "stream_season_players": "season_export",
}


@pytest.mark.parametrize("job", SOURCE_TABLE_BY_JOB)
def test_matches_reference_after_out_of_order_batches_and_crash(
    spark, store_of, odd_dir, tmp_path, monkeypatch, job
):
    season = made_up.make_dirty_season()
    source_table = SOURCE_TABLE_BY_JOB[job]
    rows = season.pop(source_table)
    data_dir = store_of(**season)
    original_upsert = Store.upsert

    def write_source_file(index: int) -> None:
        made_up.write_rows(
            Path(data_dir, f"{source_table}.parquet", f"piece-{index}.parquet"),
            source_table,
            rows[index::3],
        )

    def run_stream():
        return JOBS[job](
            spark, data_dir, str(tmp_path), pace=TriggerConfig(files_per_batch=1)
        )

    def upsert_and_crash(*args):
        original_upsert(*args)
        raise OSError("planted failure")

    write_source_file(0)
    run_stream()
    write_source_file(1)
    write_source_file(2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="planted failure"
    ):
        patch.setattr(Store, "upsert", upsert_and_crash)
        run_stream()
    assert_same_rows(run_stream(), REFERENCES[job](odd_dir))


def test_polling_stream_processes_new_files_until_stopped(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    pages = made_up.make_clean_season()["site_pages"]

    def write_source_file(filename: str, rows: list[dict]) -> None:
        made_up.write_rows(
            tmp_path / "site_pages.parquet" / f".{filename}", "site_pages", rows
        )
        (tmp_path / "site_pages.parquet" / f".{filename}").rename(
            tmp_path / "site_pages.parquet" / filename
        )

    def wait_for_fetch_count(expected: int) -> None:
        deadline = time.monotonic() + 120
        while (
            not store.has("fetch_health")
            or store.read("fetch_health").agg({"fetches": "sum"}).first()[0] != expected
        ):
            assert time.monotonic() < deadline
            time.sleep(0.2)

    write_source_file("first.parquet", pages[:10])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            JOBS["stream_fetch_health"],
            spark,
            store.root,
            store.root,
            pace=TriggerConfig(poll_seconds=1),
        )
        try:
            wait_for_fetch_count(10)
            write_source_file("second.parquet", pages[10:])
            wait_for_fetch_count(len(pages))
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result().agg({"fetches": "sum"}).first()[0] == len(pages)
