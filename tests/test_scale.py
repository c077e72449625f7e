"""Scalability tests for large and skewed tables: distributed ranking, broadcast limits, pushdown and column pruning."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest

from tests.support import made_up
from tests.support.compare import assert_same_rows, sql_rows
from touchline.errors import ConfigurationError
from touchline.jobs import JOBS
from touchline.operators import frames, joins
from touchline.operators.frames import (
    broadcast_if_small,
    collect_at_most,
    create_local_df,
)
from touchline.operators.joins import lookup_join
from touchline.operators.ranking import (
    compute_average_ranks,
    score_desc_order,
    leaders,
    with_row_number,
)
from touchline.operators.requests import join_by_substring
from touchline.operators.star import join_star_schema
from touchline.plans.upkeep_sql import BUCKET_SEASON
from touchline.session import get_shared_dir
from touchline.sources.store import Store


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "10000")

    def explain(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = Counter(
        row.task for row in df.selectExpr("*", "spark_partition_id() AS task").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def tied_scores(spark):
    """Return skewed scores where most rows share one position and half are tied on score."""
    position_expr = (
        "CASE id % 10 WHEN 0 THEN NULL WHEN 1 THEN 'FW' ELSE 'MF' END AS position"
    )
    return spark.range(6000).selectExpr(
        "id AS stat_id", position_expr, "IF(id % 4 < 2, 5D, id % 97 / 10D) AS score"
    )


@pytest.mark.usefixtures("as_if_large")
def test_ranking_splits_skewed_group_across_partitions(tied_scores):
    ranked_df = with_row_number(
        tied_scores, score_desc_order(), "place", by=["position"]
    )
    expected_df = tied_scores.selectExpr(
        "*", "row_number() OVER (PARTITION BY position ORDER BY score DESC, stat_id)"
    )
    assert sorted(ranked_df.collect()) == sorted(expected_df.collect())
    assert max_partition_share(ranked_df) < 0.25


def test_large_top_n_avoids_window_operator(tied_scores, plan_of):
    top_n_df = leaders(tied_scores, ["position"], score_desc_order(), 2000, "place")
    assert "Window" not in plan_of(top_n_df)
    assert dict(top_n_df.groupBy("position").max("place").collect()) == {
        None: 600,
        "FW": 600,
        "MF": 2000,
    }


def test_ties_get_average_rank(spark):
    df = spark.sql(
        "FROM VALUES ('a', 1D), ('a', 2D), ('a', 2D), ('a', 3D), ('lone', -0.5D) AS t(peers, value)"
    )
    ranks_df = compute_average_ranks(df, ["peers"], "value").select(
        "value", "percentile"
    )
    assert dict(ranks_df.collect()) == {1: 25, 2: 62, 3: 100, -0.5: 100}


@pytest.fixture
def unaided(as_if_large, configure):
    """Disable broadcast joins and adaptive query execution so Spark does not mitigate skew itself."""
    configure("spark.sql.adaptive.enabled", "false")


@pytest.mark.usefixtures("unaided")
@pytest.mark.parametrize("hot_key", ["NULL", "7"])
def test_lookup_join_distributes_hot_key(spark, hot_key):
    skewed_df = spark.range(0, 40000, numPartitions=8).selectExpr(
        "id", f"IF(id % 10 < 8, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(40000).selectExpr("int(id) AS key").groupBy("key").count()
    joined_df = lookup_join(skewed_df, lookup_df, "key", spread_by="id")
    assert max_partition_share(joined_df) < 0.25
    assert Counter(joined_df.collect()) == Counter(
        skewed_df.join(lookup_df, "key", "left").collect()
    )


@pytest.mark.usefixtures("unaided")
def test_substring_join_distributes_common_letters_and_prefixes(spark, monkeypatch):
    monkeypatch.setattr(joins, "BLOCK_ROWS", 64)
    names = [f"kavo {i:x}😀" for i in range(6000)]
    substrings = {
        "",
        "k",
        "av",
        "kavo",
        "😀",
        "f😀",
        "1f😀",
        "kavo zz",
        *(f"kavo {i:x}" for i in range(300, 900)),
    }
    joined_df = join_by_substring(
        create_local_df(spark, zip(substrings), "text STRING"),
        create_local_df(spark, zip(names), "name STRING"),
    )
    matches = joined_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert sorted(row[:2] for row in matches) == sorted(
        (text, name) for text in substrings for name in names if text in name
    )
    assert max(
        Counter(row.task for row in matches if row.text == "k").values()
    ) < 0.25 * len(names)


@pytest.mark.usefixtures("unaided")
def test_bucketed_fact_player_join_avoids_shuffle_after_update(
    spark, store_of, plan_of
):
    data_dir = store_of(**made_up.make_dirty_season())
    assert "hashpartitioning(player_id" in plan_of(
        JOBS["player_metrics"](spark, data_dir)
    )
    JOBS["bucket_season"](spark, data_dir, data_dir, buckets=4)
    JOBS["enrich_overrides"](spark, data_dir, data_dir)
    plan = plan_of(JOBS["player_scores"](spark, data_dir))
    assert plan.count("Bucketed: true") == 2
    assert "hashpartitioning(player_id" not in plan


@pytest.mark.usefixtures("unaided")
def test_hot_player_key_is_excluded_from_buckets(spark, store_of):
    season = made_up.make_clean_season()
    facts = [season["fact_stats"][i % 160 if i % 3 else 0] for i in range(4500)]
    data_dir = store_of(**season | {"fact_stats": made_up.numbered("stat_id", facts)})
    assert_same_rows(
        JOBS["bucket_season"](spark, data_dir, data_dir, buckets=8),
        sql_rows(data_dir, BUCKET_SEASON),
    )
    assert Store(spark, data_dir).read_for_join("fact_stats").even.count() < 3000


@pytest.mark.usefixtures("unaided")
def test_star_join_distributes_hot_team_key(spark):
    facts_df = spark.range(40000).selectExpr(
        "id AS stat_id", "IF(id % 3 = 0, 0, id) AS player_id"
    )
    players_df = spark.range(40000).selectExpr(
        "id AS player_id", "IF(id % 2 = 0, 0, id % 500) AS team_id"
    )
    assert (
        max_partition_share(
            join_star_schema(facts_df, players_df, spark.range(500).toDF("team_id"))
        )
        < 0.25
    )


def test_broadcast_depends_on_measured_size(spark, plan_of, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 10_000)
    for width, expected_join in ((1, "BroadcastHashJoin"), (5000, "SortMergeJoin")):
        lookup_df = broadcast_if_small(
            spark.range(10).selectExpr("id", f"repeat('x', {width}) AS text")
        )
        assert expected_join in plan_of(spark.range(1000).join(lookup_df, "id"))


def test_collect_at_most_raises_above_row_limit(spark):
    with pytest.raises(ConfigurationError, match="More than 3 terms"):
        collect_at_most(spark.range(4), 3, "terms")


def test_cluster_requires_checkpoint_dir():
    # Stub a SparkSession running on a cluster.
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_dir(session)


def test_materialize_depends_only_on_checkpoint_dir(spark, tmp_path):
    source_path = tmp_path / "lines.txt"
    source_path.write_text("before")
    materialized_df = frames.materialize(spark.read.text(str(source_path)))
    source_path.write_text("after!")
    assert materialized_df.first().value == "before"
    assert not materialized_df.is_cached
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_dir(spark)


def test_leaderboard_prunes_scan_and_limits_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(JOBS["top_per_position"](spark, sample_dir))
    assert "GreaterThanOrEqual(minutes,300)" in plan
    assert "row_number(), 10, Partial" in plan
    assert not re.search("yellow_cards|market_value|Cartesian|NestedLoop|Python", plan)


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        ("provider_snapshot", "EqualTo(season,2526)"),
        ("clean_season_rows", "In(comp,"),
        ("search_candidates", "EqualTo(page_kind,search)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_dir, plan_of, job, pushed):
    assert pushed in plan_of(JOBS[job](spark, sample_dir))


def test_homonym_collisions_prunes_metric_columns(spark, sample_dir, plan_of):
    assert "npxg" not in plan_of(JOBS["homonym_collisions"](spark, sample_dir))


def test_score_uses_whole_stage_codegen_without_lambdas(
    spark, sample_dir, plan_of, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.debug.maxToStringFields", "1000")
    plan = plan_of(JOBS["player_scores"](spark, sample_dir), "simple")
    assert re.search(r"\*\(\d+\) Project .* AS raw_score", plan)
    assert "lambdafunction" not in plan


def test_profile_html_is_not_passed_to_python_udf(spark, sample_dir, plan_of):
    (udf_node,) = re.findall(
        "ArrowEvalPython.*",
        plan_of(JOBS["profile_images"](spark, sample_dir), "simple"),
    )
    assert "html" not in udf_node


def test_exact_linking_uses_no_python_udfs(spark, sample_dir, plan_of):
    assert "Python" not in plan_of(JOBS["club_link_coverage"](spark, sample_dir))


@pytest.mark.parametrize(
    "job", ["backtest_scores", "clean_season_rows", "player_scores", "top_per_position"]
)
def test_generated_methods_stay_under_jit_size_limit(
    spark, sample_dir, plan_of, configure, job
):
    configure("spark.sql.adaptive.enabled", "false")
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(JOBS[job](spark, sample_dir), "codegen")
    )
    assert max(map(int, method_sizes)) < 8000
