"""Tests for clustering and nearest neighbours, using synthetic data, k-means invariants and brute-force references."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.brute_force import dense_styles, site
from tests.support import made_up
from tests.support.compare import (
    assert_same_rows,
    by,
    select_columns,
    rows_of,
    sql_rows,
)
from touchline.functions.cell_tree import CellTree
from touchline.operators import kmeans, point_cloud
from touchline.operators.frames import create_local_df
from touchline.operators.neighbours import (
    DIRECTION_COLUMNS,
    NeighbourIndex,
    nearest,
    with_direction,
)
from touchline.operators.point_cloud import PointCloud
from touchline.operators.silhouettes import with_silhouettes
from touchline.operators.styles import ROLE_GROUPS
from touchline.plans import ingest_sql, study, styles
from touchline.sources.store import Store


def fit_models(spark, points: dict[str, np.ndarray]) -> dict[str, kmeans.Model]:
    rows = [
        (group, *point)
        for group, members in points.items()
        for point in members.tolist()
    ]
    df = create_local_df(
        spark,
        [(index, *row) for index, row in enumerate(rows)],
        "id BIGINT, kind STRING, a DOUBLE, b DOUBLE",
    )
    return {
        model.group: model
        for model in kmeans.fit_kmeans(
            df, "kind", ["a", "b"], "id", [kmeans.FitConfig(42)]
        )
    }


def test_kmeans_recovers_synthetic_clusters(spark):
    rng = np.random.default_rng(0)
    centres = np.array([[-4.0, 0.0], [0.0, 5.0], [4.0, 0.0]])
    synthetic = centres[:, None] + rng.normal(0, 0.4, (3, 400, 2))
    duplicates = np.array([[0.0, 0.0]] * 2000 + [[1.0, 0.0], [2.0, 9.0]])

    models = fit_models(
        spark,
        {
            "planted": synthetic.reshape(-1, 2),
            "copies": duplicates,
            "one point": duplicates[:9],
        },
    )

    assert models["planted"].ordered_by(0).centres == pytest.approx(
        synthetic.mean(axis=1)
    )
    assert models["copies"].ordered_by(0).sizes.tolist() == [2000, 1, 1]
    assert models["one point"].ordered_by(0).sizes.tolist() == [9, 0, 0]


def reference_min_inertia(z: np.ndarray) -> float:
    """Return the lowest inertia over many random restarts of Lloyd's algorithm."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(30):
        centres = rng.permutation(np.unique(z, axis=0))[:3]
        for _ in range(40):
            distances = ((z[:, None] - centres) ** 2).sum(axis=2)
            nearest_centre = distances.argmin(axis=1)
            centres = np.array(
                [
                    z[nearest_centre == cluster].mean(axis=0)
                    for cluster in set(nearest_centre)
                ]
            )
        inertias.append(distances.min(axis=1).sum())
    return min(inertias)


def test_kmeans_converges_on_all_rows_of_large_group(spark):
    rng = np.random.default_rng(0)
    points = np.vstack(
        [
            rng.normal(centre, 1, (5000, 2))
            for centre in ([0, 0], [3, 0], [0, 6], [8, 3], [9, 7])
        ]
    )
    model = fit_models(spark, {"large": points})["large"]
    distances = ((points[:, None] - model.centres) ** 2).sum(axis=2)
    clusters = distances.argmin(axis=1)
    assert model.sizes.tolist() == np.bincount(clusters).tolist()
    assert (
        np.mean(
            ((points[:, None] - model.means) ** 2).sum(axis=2).argmin(axis=1)
            == clusters
        )
        >= 0.99
    )
    assert model.error == pytest.approx(distances.min(axis=1).sum())
    assert model.error <= 1.001 * reference_min_inertia(points)


def test_cell_tree_returns_exact_totals_and_prunes_most_points():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(15_001, 3))
    weights = rng.exponential(size=(15_001, 2))
    points[:5000] = points[0]
    centres = rng.normal(size=(3, 3)) + rng.normal(0, 0.05, (4, 3, 3))
    weight_indices = np.array([0, 1, 1, 0])
    centres[3, 2] = centres[3, 0]
    tree = CellTree.from_row(CellTree.grow(points, weights)[0].stored())
    totals, num_scanned = tree.totals(centres, weight_indices)
    for model, weight, actual in zip(
        centres, weights.T[weight_indices], totals, strict=True
    ):
        clusters = ((points[:, None] - model) ** 2).sum(axis=2).argmin(axis=1)
        moments = np.column_stack(
            [weight, weight[:, None] * points, weight * (points**2).sum(axis=1)]
        )
        assert actual == pytest.approx(
            np.array([moments[clusters == cluster].sum(axis=0) for cluster in range(3)])
        )
    assert 0 < num_scanned < 0.25 * len(points)


@pytest.fixture
def blob(spark):
    """Two skewed groups (90% and 10% of rows) with no cluster structure, where a third of the rows share one point."""
    features = [
        f"IF(id % 3 = 0, 0.5, xxhash64(id, {axis}) / 5e18) AS {name}"
        for axis, name in enumerate("ab")
    ]
    return spark.range(0, 60_000, numPartitions=5).selectExpr(
        "id", "IF(id % 10 = 0, 'few', 'many') AS kind", *features
    )


@pytest.mark.usefixtures("as_if_large")
def test_iteration_runs_one_job_with_balanced_tasks_over_all_rows(spark, blob):
    cloud = PointCloud(blob, "kind", ["a", "b"], "id", [lit(1)], 1)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("lloyd", "one step")
    totals = cloud.totals(
        dict.fromkeys(["few", "many"], (np.eye(3, 2)[None], np.array([0])))
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    (job,) = tracker.getJobIdsForGroup("lloyd")
    (stage,) = tracker.getJobInfo(job).stageIds
    assert tracker.getStageInfo(stage).numTasks == 8
    assert {name: sums[..., 0].sum() for name, sums in totals.items()} == {
        "few": 6000,
        "many": 54_000,
    }
    assert cloud.points_looked_at < 0.1 * cloud.points_passed == 6000


def test_clusters_are_independent_of_partitioning_with_coarse_initialisation(
    blob, configure, monkeypatch
):
    monkeypatch.setattr(point_cloud, "SITES_PER_ROUND", 4)
    baseline = kmeans.fit_kmeans(blob, "kind", ["a", "b"], "id", [kmeans.FitConfig(-7)])
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for model, refitted in zip(
        baseline,
        kmeans.fit_kmeans(blob, "kind", ["a", "b"], "id", [kmeans.FitConfig(-7)]),
        strict=True,
    ):
        assert model.sizes.tolist() == refitted.sizes.tolist()
        assert model.centres == pytest.approx(refitted.centres)
        assert model.centres == pytest.approx(model.means, abs=kmeans.TOLERANCE)


def test_logs_when_iteration_limit_is_reached(spark, monkeypatch, reported):
    monkeypatch.setattr(kmeans, "MAX_STEPS", 1)
    fit_models(spark, {"blob": np.random.default_rng(0).normal(size=(200, 2))})
    assert "had not converged after 1 steps" in reported.text


@pytest.mark.parametrize("season", ["odd_dir", "larger_dir"])
def test_style_clusters_satisfy_kmeans_invariants(spark, request, season):
    data_dir = request.getfixturevalue(season)
    clustered = by(styles.style_clusters(spark, data_dir), "stat_id")
    groups = dense_styles.group_by_role(data_dir)
    group_by_id = {
        row["stat_id"]: name for name, members in groups.items() for row in members
    }
    expected = {
        row["stat_id"]: group_by_id.get(row["stat_id"])
        for row in dense_styles.get_cluster_candidates(data_dir)
    }
    assert {
        stat_id: row["role_group"] for stat_id, row in clustered.items()
    } == expected
    assert all(
        row["cluster_label"] is None
        for row in clustered.values()
        if row["role_group"] is None
    )

    for name, members in groups.items():
        z, actual = dense_styles.z_scores(members), [
            clustered[row["stat_id"]] for row in members
        ]
        assignments = np.array([row["cluster_no"] for row in actual]) - 1
        means = np.array(
            [z[assignments == cluster].mean(axis=0) for cluster in range(3)]
        )
        distances = ((z[:, None] - means) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == assignments).mean() >= 0.99
        assert distances.min(axis=1).sum() <= 1.03 * reference_min_inertia(z)
        assert np.all(np.diff(means[:, dense_styles.FEATURES.index("shots_p90")]) >= 0)
        assert [row["cluster_label"] for row in actual] == [
            ROLE_GROUPS[name].labels[index] for index in assignments
        ]


def test_summary_and_stability_match_cluster_assignments(spark, odd_dir):
    clustered = by(
        styles.style_clusters(spark, odd_dir).filter("cluster_no > 0"), "stat_id"
    )
    members = defaultdict(list)
    for row in dense_styles.get_cluster_candidates(odd_dir):
        if row["stat_id"] in clustered:
            members[clustered[row["stat_id"]]["cluster_label"]].append(row)

    summary = by(styles.cluster_summary(spark, odd_dir), "cluster_label")
    assert summary.keys() == members.keys()
    for label, rows in members.items():
        means = [
            value
            for column, value in summary[label].items()
            if column.startswith("mean_")
        ]
        assert summary[label]["members"] == len(rows)
        assert means == pytest.approx(
            dense_styles.to_matrix(rows, dense_styles.FEATURES).mean(axis=0)
        )
        names = [row["player_name"] for row in rows if row["player_name"]]
        assert summary[label]["first_names"] == ", ".join(names[:8])

    stability = by(
        styles.cluster_stability(spark, odd_dir, reseeds=2, resamples=3), "stat_id"
    )
    assert stability.keys() == clustered.keys()
    for stat_id, row in stability.items():
        assert (
            row["cluster_label"]
            == clustered[stat_id]["cluster_label"]
            != row["runner_up_label"]
        )
        assert row["stability"] == (row["kept_on_reseed"] + row["kept_on_resample"]) / 5
        assert (row["runner_up_label"] is None) == (row["stability"] == 1)
    assert 0.4 < np.mean([row["stability"] for row in stability.values()]) < 1


def test_silhouettes_match_pairwise_reference(spark, larger_dir):
    actual = by(styles.style_silhouettes(spark, larger_dir), "stat_id")
    clusters = by(
        styles.style_clusters(spark, larger_dir).filter("cluster_no IS NOT NULL"),
        "stat_id",
    )
    assert actual.keys() == clusters.keys() != set()
    for rows in dense_styles.group_by_role(larger_dir).values():
        z, labels = dense_styles.z_scores(rows), np.array(
            [clusters[row["stat_id"]]["cluster_label"] for row in rows]
        )
        for row, label, distances in zip(
            rows, labels, ((z[:, None] - z) ** 2).sum(axis=2), strict=True
        ):
            intra_distances = distances[labels == label]
            inter_mean, next_label = min(
                (distances[labels == other].mean(), other)
                for other in set(labels) - {label}
            )
            intra_mean = (
                intra_distances.sum() / (len(intra_distances) - 1)
                if len(intra_distances) > 1
                else inter_mean
            )
            expected = [
                label,
                next_label,
                pytest.approx((inter_mean - intra_mean) / max(intra_mean, inter_mean)),
            ]
            assert [
                actual[row["stat_id"]][name]
                for name in ("cluster_label", "next_label", "silhouette")
            ] == expected


@pytest.mark.usefixtures("as_if_large")
def test_silhouettes_handle_singletons_duplicates_and_single_cluster(spark):
    points = [
        ("a", 1, 0.0),
        ("a", 1, 0.0),
        ("a", 2, 5.0),
        ("b", 1, 1.0),
        ("b", 1, 1.0),
        ("b", 2, 1.0),
        ("c", 1, 3.0),
    ]
    rows = [(index, *point) for index, point in enumerate(points)]
    df = create_local_df(spark, rows, "id INT, kind STRING, cluster INT, x DOUBLE")
    actual = (
        with_silhouettes(df, "kind", "cluster", ["x"], "id").orderBy("id").collect()
    )
    assert [row.silhouette for row in actual] == [1, 1, 0, 0, 0, 0, None]
    assert [row.next_cluster for row in actual] == [2, 2, 1, 2, 2, 1, None]


def test_neighbours_are_exact_with_duplicates_zero_vectors_and_dense_cluster(spark):
    rng = np.random.default_rng(1)
    dense_cluster = np.array([1.0, 2.0, 3.0]) + rng.normal(0, 1e-2, (300, 3))
    vectors = np.vstack(
        [
            rng.normal(size=(300, 3)),
            dense_cluster,
            np.tile([0.5, -1.0, 2.0], (300, 1)),
            np.zeros((3, 3)),
            np.eye(3),
        ]
    )
    rows = [
        dict(zip(("stat_id", *dense_styles.AXES), (index, *vector), strict=True))
        for index, vector in enumerate(rng.permutation(vectors).tolist())
    ]
    df = create_local_df(
        spark,
        [row.values() for row in rows],
        "stat_id BIGINT, pc1 DOUBLE, pc2 DOUBLE, pc3 DOUBLE",
    )
    unit_df = with_direction(df, dense_styles.AXES)
    probes_df = unit_df.selectExpr(
        "stat_id AS probe_id", "stat_id AS own_id", "4 AS wanted", *DIRECTION_COLUMNS
    )

    for num_candidates in (len(rows), 3):
        actual = nearest(probes_df, unit_df.filter(f"stat_id < {num_candidates}"))
        actual = actual.selectExpr(
            "probe_id AS stat_id",
            "neighbour_rank",
            "stat_id AS neighbour_stat_id",
            "cosine",
        )
        assert_same_rows(
            actual, dense_styles.build_neighbour_table(rows, rows[:num_candidates], 4)
        )


def test_neighbour_index_is_reusable_for_small_and_large_k(spark):
    vectors = np.random.default_rng(2).normal(size=(1300, 3))
    rows = [(index, *vector) for index, vector in enumerate(vectors.tolist())]
    df = create_local_df(
        spark, rows, "stat_id BIGINT, pc1 DOUBLE, pc2 DOUBLE, pc3 DOUBLE"
    )
    unit_df = with_direction(df, dense_styles.AXES)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    index = NeighbourIndex(unit_df, fewest=2, most_short=9, most=1100)

    for probe_id, k in (0, 2), (1, 9), (2, 1100):
        columns = (
            "stat_id AS probe_id",
            "stat_id AS own_id",
            f"{k} AS wanted",
            *DIRECTION_COLUMNS,
        )
        actual = (
            index.search(unit_df.filter(f"stat_id = {probe_id}").selectExpr(*columns))
            .orderBy("neighbour_rank")
            .collect()
        )
        assert [row.stat_id for row in actual] == np.argsort(-units @ units[probe_id])[
            1 : k + 1
        ].tolist()


@pytest.mark.parametrize("season", ["odd_dir", "larger_dir"])
def test_approximate_search_has_at_least_90_percent_recall(spark, request, season):
    data_dir = request.getfixturevalue(season)
    rows = dense_styles.get_style_population(data_dir)
    index = dense_styles.BruteForceIndex(rows)
    actual = defaultdict(list)
    for pair in rows_of(
        styles.similar_players_approx(spark, data_dir).orderBy("neighbour_rank")
    ):
        actual[pair["stat_id"]].append(pair)
    young_players = list(filter(dense_styles.is_young, rows))
    hits = []
    assert actual.keys() == {row["stat_id"] for row in young_players}
    for probe in young_players:
        cosines = {
            row["stat_id"]: cosine for row, cosine in index.nearest(probe, len(rows))
        }
        pairs = by(actual[probe["stat_id"]], "neighbour_stat_id")
        assert [pair["neighbour_rank"] for pair in pairs.values()] == list(range(1, 21))
        true_cosines = sorted(map(cosines.get, pairs), reverse=True)
        assert [pair["cosine"] for pair in pairs.values()] == pytest.approx(
            true_cosines
        )
        hits += [
            cosines[neighbour_id] >= list(cosines.values())[19] - 1e-12
            for neighbour_id in pairs
        ]
    assert np.mean(hits) >= 0.9


def test_reports_unmatched_and_ambiguous_names_and_handles_large_top_n(
    spark, store_of, tmp_path, reported
):
    queries = [{"query_text": f"Nobody {number}"} for number in range(120)]
    queries += [
        {"query_text": "Zuvo", "top_n": top_n, "include_seniors": True}
        for top_n in (2, 2**31 - 1)
    ]
    data_dir = store_of(
        **made_up.make_dirty_season()
        | {"scout_requests": made_up.numbered("request_id", queries)}
    )
    assert_same_rows(
        styles.similar_players(spark, data_dir, str(tmp_path)),
        dense_styles.similar_players(data_dir),
    )
    flagged_df = Store(spark, str(tmp_path)).read(styles.DOUBTFUL_REQUESTS_TABLE)
    assert sorted(row.query_text for row in flagged_df.collect()) == sorted(
        query["query_text"] for query in queries
    )
    assert "absent=120, ambiguous=2" in reported.text


def test_new_season_analysis_matches_individual_steps(
    spark, odd_dir, store_of, tmp_path, reported
):
    actual = by(study.analyse_new_season(spark, odd_dir, str(tmp_path)), "stat_id")
    outputs = Store(spark, str(tmp_path))
    tables = {
        name: rows_of(outputs.read(name))
        for name in ("dim_team", "dim_player", "fact_stats")
    }
    new_dir = store_of(**made_up.make_dirty_season() | tables)

    def assert_columns_match(reference: list[dict], *columns: str) -> None:
        reference = by(reference, "stat_id")
        expected = [
            {"stat_id": stat_id} | select_columns(reference.get(stat_id), *columns)
            for stat_id in actual.keys() | reference
        ]
        assert_same_rows(
            [select_columns(row, "stat_id", *columns) for row in actual.values()],
            expected,
        )

    loaded = sql_rows(odd_dir, ingest_sql.LOAD_SEASON_STAR)
    assert_columns_match(
        loaded, "player_id", "player_name", "team_name", "age", "position"
    )
    assert_columns_match(sql_rows(odd_dir, ingest_sql.REBUILD_SEASON_SCORES), "score")
    assert_columns_match(dense_styles.style_components(new_dir), *dense_styles.AXES)
    profiles = by(site.attach_profiles(new_dir), "player_id")
    assert_columns_match(
        [row | profiles[row["player_id"]] for row in loaded],
        "flag",
        "position_detail",
        "market_value",
    )
    groups = dense_styles.group_by_role(new_dir)
    assert_columns_match(
        [row | {"role_group": name} for name, rows in groups.items() for row in rows],
        "role_group",
    )
    assert groups
    assert all(
        (row["cluster_label"] is None) == (row["role_group"] is None)
        for row in actual.values()
    )
    assert all(map(outputs.has, ("club_coefficients", "style_clusters")))
    assert all(
        message in reported.text
        for message in ("Style axis pc1", "Clubs without points", "Best FW: 1=")
    )


def test_single_name_query_uses_stored_coordinates(spark, odd_dir, tmp_path, reported):
    styles.style_components(spark, odd_dir, str(tmp_path))
    rows = dense_styles.get_style_population(odd_dir)
    first_match = next(row for row in rows if row["player_name"] == "Zuvo")

    result_df = styles.similar_players(
        spark,
        str(tmp_path),
        name="zuvo",
        top_n=3,
        include_seniors=True,
        stored_coordinates=True,
    )

    expected = [
        row["stat_id"]
        for row, _ in dense_styles.BruteForceIndex(rows).nearest(first_match, 3)
    ]
    assert [
        row.stat_id for row in result_df.orderBy("neighbour_rank").collect()
    ] == expected
    assert "zuvo is ambiguous" in reported.text
    assert "Style axis pc1: explained_share=" in reported.text
