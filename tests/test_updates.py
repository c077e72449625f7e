"""Tests for in-place store updates and source schema drift."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import made_up
from tests.support.compare import assert_same_rows, by, select_columns, rows_of
from tests.support.expected import REFERENCES
from touchline.domain import XG_METRICS
from touchline.errors import MissingColumnError
from touchline.jobs import JOBS
from touchline.plans import enrichment, exports, ingest, scores
from touchline.sources.store import Store


@pytest.fixture
def own_dir(store_of):
    return store_of(**made_up.make_dirty_season())


def reshape(data_dir: str, table: str, transform) -> None:
    path = f"{data_dir}/{table}.parquet"
    pq.write_table(transform(pq.read_table(path)), path)


@pytest.mark.parametrize(
    ("job", "table", "key", "updated"),
    [
        ("enrich_exact_names", "fact_stats", "stat_id", XG_METRICS),
        ("enrich_name_and_club", "fact_stats", "stat_id", XG_METRICS),
        ("enrich_cascade", "fact_stats", "stat_id", XG_METRICS),
        (
            "attach_profiles",
            "dim_player",
            "player_id",
            ("position_detail", "market_value"),
        ),
    ],
)
def test_update_changes_only_target_columns(spark, own_dir, job, table, key, updated):
    store = Store(spark, own_dir)
    updates = by(REFERENCES[job](own_dir), key)
    expected = [
        row | select_columns(updates[row[key]], *updated)
        for row in rows_of(store.read(table))
    ]
    JOBS[job](spark, own_dir, own_dir)
    assert_same_rows(store.read_as_stored(table), expected)


@pytest.mark.parametrize("job", ["enrich_exact_names", "enrich_overrides"])
def test_update_is_idempotent(spark, own_dir, job):
    store = Store(spark, own_dir)
    original_df = store.read("fact_stats")
    JOBS[job](spark, own_dir, own_dir)
    first_run_df = store.read("fact_stats")
    JOBS[job](spark, own_dir, own_dir)
    assert not first_run_df.exceptAll(original_df).isEmpty()
    assert_same_rows(store.read("fact_stats"), rows_of(first_run_df))


def test_enrichment_adds_missing_metrics_and_preserves_extra_columns(
    spark, own_dir, reported
):
    reshape(
        own_dir,
        "fact_stats",
        lambda facts: facts.drop_columns(list(XG_METRICS)).append_column(
            "note", facts["goals"]
        ),
    )
    enrichment.enrich_exact_names(spark, own_dir, own_dir)
    stored_df = Store(spark, own_dir).read_as_stored("fact_stats")
    assert stored_df.columns[-6:] == ["note", *XG_METRICS]
    assert stored_df.filter("xg IS NOT NULL").count() > 50
    assert "Provider rows: linked=" in reported.text


def test_provider_columns_are_case_insensitive_and_optional(spark, own_dir, odd_dir):
    reshape(
        own_dir,
        "xg_feed",
        lambda feed: feed.drop_columns(["xa", "position"]).rename_columns(
            {"xg": "xG", "np_xg": "NP_XG"}
        ),
    )
    expected = [
        row | {"xa": None, "position": None}
        for row in REFERENCES["provider_snapshot"](odd_dir)
    ]
    assert_same_rows(ingest.provider_snapshot(spark, own_dir), expected)
    assert "position" not in exports.export_provider_roster(spark, own_dir).columns


def test_feed_without_xg_column_raises(spark, own_dir):
    reshape(own_dir, "xg_feed", lambda feed: feed.drop_columns("xg"))
    with pytest.raises(MissingColumnError, match="no column xg"):
        enrichment.enrich_exact_names(spark, own_dir)


def test_score_mart_casts_numbers_stored_as_strings(spark, own_dir, odd_dir, reported):
    def cast_to_string(facts: pa.Table) -> pa.Table:
        return facts.drop_columns("np_goals").append_column(
            "np_goals", facts["np_goals"].cast("string").fill_null("")
        )

    reshape(own_dir, "fact_stats", cast_to_string)
    assert_same_rows(
        scores.score_mart(spark, own_dir), REFERENCES["score_mart"](odd_dir)
    )
    assert "Failed mart tests" in reported.text


def test_partitioned_feed_supports_partition_pruning_and_streaming(
    spark, store_of, odd_dir, capsys
):
    data_dir = store_of(
        **{
            name: rows
            for name, rows in made_up.make_dirty_season().items()
            if name != "xg_feed"
        }
    )
    Store(spark, odd_dir).read("xg_feed").write.partitionBy("season", "league").parquet(
        f"{data_dir}/xg_feed.parquet"
    )
    snapshot = ingest.provider_snapshot(spark, data_dir)
    snapshot.explain()
    assert re.search(
        r"PartitionFilters: \[[^]]*season#\d+ = 2526", capsys.readouterr().out
    )
    assert_same_rows(snapshot, REFERENCES["provider_snapshot"](odd_dir))
    assert_same_rows(
        JOBS["stream_enrichment"](spark, data_dir),
        REFERENCES["stream_enrichment"](odd_dir),
    )
