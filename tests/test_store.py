"""Tests for replacing, upserting and copying tables."""

import threading
from contextlib import suppress

import pytest

from tests.support.compare import assert_same_rows, rows_of
from touchline.errors import ConfigurationError, MissingTableError, WriteConflictError
from touchline.operators.frames import create_local_df
from touchline.plans import upkeep
from touchline.session import run_concurrently
from touchline.sources import store as store_module
from touchline.sources.buckets import BucketSpec
from touchline.sources.filesystem import FileSystem
from touchline.sources.store import Store


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def test_replace_can_read_from_target_table(spark, store):
    store.replace("numbers", spark.range(3))
    store.replace("numbers", store.read("numbers").selectExpr("id + 10 AS id"))
    assert sorted(row.id for row in store.read("numbers").collect()) == [10, 11, 12]


def test_multi_table_replace_is_atomic(spark, store):
    store.replace("first", spark.range(1))
    failing_df = spark.range(5).selectExpr(
        "IF(id = 4, raise_error('planted failure'), id) AS id"
    )
    with pytest.raises(Exception, match="planted failure"):
        store.replace_together({"first": spark.range(9), "second": failing_df})
    assert store.read("first").count() == 1
    assert not store.has("second")


@pytest.mark.parametrize("files_before_the_stop", range(5))
def test_interrupted_commit_is_atomic_and_does_not_block_later_writes(
    spark, store, monkeypatch, files_before_the_stop
):
    tables = ("teams", "players", "facts")
    original_create = FileSystem.create_once
    created_paths = []

    def create_until_failure(fs: FileSystem, path: str) -> bool:
        if len(created_paths) == files_before_the_stop:
            raise OSError("planted failure")
        created_paths.append(path)
        return original_create(fs, path)

    store.replace_together(dict.fromkeys(tables, spark.range(1)))
    with monkeypatch.context() as patch, suppress(OSError):
        patch.setattr(FileSystem, "create_once", create_until_failure)
        store.replace_together(dict.fromkeys(tables, spark.range(2)))
    assert {store.read(name).count() for name in tables} == {
        2 if len(created_paths) > len(tables) else 1
    }
    store.replace_together(dict.fromkeys(tables, spark.range(3)))
    assert {store.read(name).count() for name in tables} == {3}


@pytest.mark.parametrize("attempt", range(5))
def test_exactly_one_concurrent_commit_succeeds(spark, store, attempt):
    commit_barrier = threading.Barrier(6)

    def write() -> str | None:
        with suppress(WriteConflictError):
            with Store(spark, store.root).new_version("export") as path:
                commit_barrier.wait()
            return path

    assert list(filter(None, run_concurrently(spark, *[write] * 6))) == [
        store.path("export")
    ]


@pytest.mark.parametrize("behind_mount_table", [False, True])
def test_write_after_stale_read_raises_conflict(
    spark, store, tmp_path, behind_mount_table
):
    if behind_mount_table:
        spark._jsc.hadoopConfiguration().set(
            "fs.viewfs.mounttable.tables.link./mounted", tmp_path.as_uri()
        )
        store = Store(spark, "viewfs://tables/mounted/store")
    store.replace("numbers", spark.range(1))
    stale_df = store.read("numbers")
    Store(spark, store.root).upsert("numbers", spark.range(5, 6), ("id",))
    with pytest.raises(WriteConflictError, match="numbers"):
        store.output(f"{store.root}/").replace_together(
            {"another": stale_df, "numbers": stale_df}
        )
    assert not store.has("another")
    store.replace("numbers", store.read("numbers").selectExpr("id + 10 AS id"))
    assert sorted(row.id for row in store.read("numbers").collect()) == [10, 15]


def test_writer_stalled_before_commit_is_fenced_off(spark, store, monkeypatch):
    original_create = FileSystem.create_once

    def create_after_competing_write(fs: FileSystem, path: str) -> bool:
        if path.endswith("_COMMITTED"):
            monkeypatch.undo()
            Store(spark, store.root).replace("numbers", spark.range(2))
        return original_create(fs, path)

    monkeypatch.setattr(FileSystem, "create_once", create_after_competing_write)
    with pytest.raises(WriteConflictError):
        store.replace("numbers", spark.range(1))
    assert store.read("numbers").count() == 2


def test_replace_preserves_bucketing_and_stays_readable_as_plain_parquet(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path / "it's 100% here"))
    skewed_df = spark.range(9000).selectExpr(
        "id", "int(CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END) AS key"
    )
    store.replace_together({"numbers": skewed_df.limit(5)}, BucketSpec("key", 4))
    store.replace("numbers", skewed_df)
    bucketed_table = store.read_for_join("numbers")
    assert (len(bucketed_table.even.inputFiles()), bucketed_table.hot.count()) == (
        4,
        6001,
    )
    for actual_df in (
        store.read("numbers"),
        spark.read.parquet(store.path("numbers")).select("id", "key"),
    ):
        assert sorted(actual_df.collect()) == sorted(skewed_df.collect())
    assert not any(
        table.name.startswith("touchline") for table in spark.catalog.listTables()
    )


def test_small_upserts_are_merged_without_rewriting_the_table(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_UPSERTS", 2)
    base_files = set(
        store.replace(
            "numbers", spark.range(50_000).selectExpr("id", "0 AS batch")
        ).inputFiles()
    )
    for batch in range(1, 6):
        store.upsert(
            "numbers",
            spark.range(batch, batch + 2).selectExpr("id", f"{batch} AS batch"),
            ("id",),
        )
    numbers_df = store.read("numbers")
    assert dict(numbers_df.filter("batch > 0").collect()) == {
        1: 1,
        2: 2,
        3: 3,
        4: 4,
        5: 5,
        6: 5,
    }
    assert base_files <= set(numbers_df.inputFiles())
    assert len({file.rpartition("/")[0] for file in numbers_df.inputFiles()}) == 2


def test_upserts_replace_by_key_before_and_after_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_UPSERTS", 3)
    expected = {}
    for changes in (
        {"a": 1, None: 1},
        {"b": 2, None: 2},
        {"b": 2, None: 2},
        {"a": None},
        {"c": 5},
    ):
        store.upsert(
            "totals",
            create_local_df(spark, changes.items(), "key STRING, total INT"),
            ("key",),
        )
        expected |= changes
        assert_same_rows(
            store.read("totals"),
            [{"key": key, "total": total} for key, total in expected.items()],
        )


def test_only_unreferenced_versions_are_superseded(spark, store):
    store.replace("numbers", spark.range(1))
    first_version_path = store.path("numbers")
    store.replace("numbers", spark.range(2))
    store.upsert("numbers", spark.range(3), ("id",))
    assert rows_of(upkeep.superseded_versions(spark, store.root)) == [
        {"name": "numbers", "path": first_version_path}
    ]


def test_require_reports_all_missing_tables(store):
    with pytest.raises(MissingTableError, match="dim_team, fact_stats"):
        store.require("dim_team", "fact_stats")


def test_copy_is_lossless_and_idempotent(spark, odd_dir, tmp_path):
    tables = ("dim_player", "fact_stats")
    reports = [
        rows_of(upkeep.copy_store_tables(spark, odd_dir, str(tmp_path), tables=tables))
        for _ in range(2)
    ]
    assert reports[0] == reports[1]
    for name in tables:
        source_df = Store(spark, odd_dir).read(name)
        copied_df = Store(spark, str(tmp_path), "orc").read_as_stored(name)
        assert copied_df.dtypes == source_df.dtypes
        assert_same_rows(copied_df, rows_of(source_df))


def test_copy_rejects_missing_source_and_invalid_target(spark, odd_dir, tmp_path):
    (tmp_path / "a_file").touch()
    with pytest.raises(ConfigurationError, match="no store"):
        upkeep.copy_store_tables(
            spark, str(tmp_path / "nowhere"), str(tmp_path / "target")
        )
    with pytest.raises(ConfigurationError, match="Cannot write"):
        upkeep.copy_store_tables(spark, odd_dir, str(tmp_path / "a_file"))
    with pytest.raises(ConfigurationError, match="folder of its own"):
        upkeep.copy_store_tables(spark, str(tmp_path), f"file://{tmp_path}/")
    assert not (tmp_path / "target").exists()
