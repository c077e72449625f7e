"""Tests for hard negative mining and shared-list search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.made_up import query_corpus, with_conflicting_columns
from tests.support.compare import assert_same_rows
from touchline.errors import ConfigurationError
from touchline.llm import hard_negatives, queries, shared_lists
from touchline.llm.hard_negatives import MiningConfig, mine_hard_negatives
from touchline.llm.queries_sql import HARD_NEGATIVES
from touchline.llm.shared_lists import (
    Search,
    Vectors,
    cluster_anchors,
    cluster_directions,
)

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, topic STRING"


def reference_triplets(
    rows: list[tuple], anchors: set[int], config: MiningConfig
) -> list[tuple]:
    quantized = {
        vec_id: ([math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
    }
    triplets = []
    for anchor in anchors & quantized.keys():
        anchor_vector, label = quantized[anchor]
        scores = {
            other: sum(x * y for x, y in zip(anchor_vector, quantized[other][0]))
            for other in quantized.keys() - {anchor}
        }
        ranked = sorted(scores, key=lambda other: (-scores[other], other))
        for positive in [other for other in ranked if quantized[other][1] == label][
            : config.positives
        ]:
            low, high = (
                config.low_percent * scores[positive],
                config.high_percent * scores[positive],
            )
            negatives = [
                other
                for other in ranked
                if quantized[other][1] != label and low <= 100 * scores[other] <= high
            ]
            for rank, negative in enumerate(negatives[: config.negatives], 1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets)


def collect_triplets(
    df, anchor_step: int, config: MiningConfig = MiningConfig()
) -> list[tuple]:
    triplets_df = mine_hard_negatives(
        with_conflicting_columns(df),
        col("vec_id") % anchor_step == 0,
        config,
        label_col="topic",
    )
    return sorted(map(tuple, triplets_df.collect()))


def generate_clustered_vectors(
    rng: np.random.Generator, count: int, dim: int, noise_std: float
) -> np.ndarray:
    centroids = rng.normal(size=(12, dim))
    return centroids[rng.integers(12, size=count)] + rng.normal(
        0, noise_std, (count, dim)
    )


@pytest.mark.parametrize(
    "rule",
    [MiningConfig(), MiningConfig(2, 7, 50, 110, scale=2)],
    ids=["usual", "coarse"],
)
def test_triplets_match_reference_with_small_blocks_and_duplicate_vectors(
    frame_of, monkeypatch, as_if_large, rule
):
    monkeypatch.setattr(hard_negatives, "BLOCK_COMPONENTS", 32 * 40)
    monkeypatch.setattr(hard_negatives, "LIST_COMPONENTS", 32 * 150)
    monkeypatch.setattr(hard_negatives, "BLOCKS_PER_SHUFFLE", 2)
    monkeypatch.setattr(shared_lists, "CLUSTER_ANCHORS", 3)
    monkeypatch.setattr(shared_lists, "FIRST_STRETCH", 2)
    rng = np.random.default_rng(1)
    vectors = generate_clustered_vectors(rng, 900, 5, 0.3) * rng.uniform(
        0.2, 2, (900, 1)
    )
    vectors[:300], vectors[300:310] = vectors[0], 0
    ids = rng.permutation(900) - 100
    labels = rng.choice(list("aaabc"), 900)
    rows = list(zip(ids.tolist(), vectors.tolist(), labels.tolist(), strict=True))
    expected = reference_triplets(rows, set(range(-99, 900, 9)), rule)
    assert collect_triplets(frame_of(rows, VECTORS_SCHEMA), 9, rule) == expected != []


def test_anchor_blocks_reuse_one_candidate_shuffle(frame_of, monkeypatch, capsys):
    monkeypatch.setattr(hard_negatives, "BLOCK_COMPONENTS", 32 * 15)
    rows = [
        (vec_id, [1.0, vec_id / 200], "ab"[vec_id % 3 == 0]) for vec_id in range(200)
    ]
    triplets_df = mine_hard_negatives(
        frame_of(rows, VECTORS_SCHEMA), col("vec_id") % 4 == 0, label_col="topic"
    )
    assert sorted(map(tuple, triplets_df.collect())) == reference_triplets(
        rows, set(range(0, 200, 4)), MiningConfig()
    )
    triplets_df.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    num_blocks = 4
    assert plan.count("MapInArrow") == num_blocks
    assert plan.count("- Exchange hashpartitioning(shard") == num_blocks + 1


def test_score_bound_prunes_most_pairs_on_clustered_vectors():
    rng = np.random.default_rng(2)
    vectors = generate_clustered_vectors(rng, 20_000, 32, 0.1)
    vectors = np.floor(
        256 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ).astype(np.int64)
    batch = pa.record_batch(
        {"id": np.arange(20_000), "label": ["a"] * 20_000, "vector": list(vectors)}
    )
    anchors = batch[:1000].append_column(
        "cluster", pa.array(cluster_directions(Vectors(batch[:1000]).directions))
    )
    anchors = anchors.append_column(
        "quests", pa.array([[{"low": -(10**9), "high": 10**9}]] * 1000)
    )
    search = Search(anchors.sort_by("cluster"), 3, same_label=True)
    search.visit(batch)
    scores = vectors[:1000].astype(float) @ vectors.T - 1e9 * np.eye(1000, 20_000)
    neighbors = search.found()
    top_ids = neighbors["id"].reshape(-1, 3)[np.argsort(neighbors["anchor_id"][::3])]
    assert np.array_equal(top_ids, np.argsort(-scores, axis=1, kind="stable")[:, :3])
    assert search.scored_pairs < 0.2 * scores.size


@pytest.mark.parametrize(
    ("largest", "kind"), [(700, np.float32), (10**6, np.float64), (10**8, np.int64)]
)
def test_positive_search_is_exact_for_each_dtype_and_limited_to_same_label(
    largest, kind
):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-largest, largest, (3000, 16))
    labels = rng.choice(list("abcd"), 3000)
    labels[::100] = "r"
    batch = pa.record_batch(
        {"id": np.arange(3000), "label": labels, "vector": list(vectors)}
    )
    anchors = batch[:400].append_column(
        "cluster", pa.array(cluster_anchors(Vectors(batch[:400])))
    )
    anchors = anchors.append_column(
        "quests", pa.array([[{"low": 1 - 2**63, "high": 2**63 - 1}]] * 400)
    )
    search = Search(anchors.sort_by("cluster"), 3, same_label=True)
    search.visit(batch)
    eligible = (labels[:400, None] == labels) & ~np.eye(400, 3000, dtype=bool)
    expected = np.sort(
        np.where(eligible, vectors[:400] @ vectors.T, -(2**62)), axis=1
    )[:, :-4:-1]
    neighbors = search.found()
    assert np.array_equal(
        neighbors["score"].reshape(-1, 3)[np.argsort(neighbors["anchor_id"][::3])],
        expected,
    )
    assert search.anchors.exact_type(Vectors(batch)) is kind
    assert search.scored_pairs <= eligible.sum() + 400


def test_drops_invalid_rows_pads_short_vectors_and_deduplicates_ids(frame_of):
    large_value = 2**30 / 256
    valid_rows = [
        (0, [1.0, 1.0], "a"),
        (1, [1.0], "a"),
        (2, [0.5, 0.4, 9.0], "b"),
        (3, [], "a"),
        (4, [], "b"),
    ]
    valid_rows += [
        (5, [-1.0, -1.0], "a"),
        (6, [-1.0, -1.0], "b"),
        (7, [0.001] * 5000, ""),
        (20, [3.0], "alone"),
    ]
    valid_rows += [
        (10, [large_value, 1 / 256], "c"),
        *((11 + n, [large_value, n / 256], "dcdd"[n]) for n in range(4)),
    ]
    invalid_rows = [
        (None, [1.0], "a"),
        (30, None, "a"),
        (31, [1.0], None),
        (32, [1.0, None], "b"),
        (33, [1e300], "b"),
    ]
    invalid_rows += [(40, [math.nan, 1.0], "a"), (41, [-math.inf], "b")]
    expected = reference_triplets(valid_rows, {0, 10, 20}, MiningConfig())
    assert (
        collect_triplets(
            frame_of(valid_rows * 2 + invalid_rows + [(1, [2.0], "z")], VECTORS_SCHEMA),
            10,
        )
        == expected
    )
    assert (10, 12, 1, 11, 2**60 + 1, 2**60) in expected


def test_empty_input_or_no_anchors_returns_no_triplets(frame_of):
    assert (
        collect_triplets(frame_of([], VECTORS_SCHEMA), 1)
        == collect_triplets(frame_of([(1, [1.0], "a")], VECTORS_SCHEMA), 2)
        == []
    )
    with pytest.raises(ConfigurationError):
        MiningConfig(negatives=0)


def test_query_matches_reference_sql(spark, larger_dir):
    expected = query_corpus(larger_dir, HARD_NEGATIVES)
    assert expected
    assert_same_rows(queries.hard_negatives(spark, larger_dir), expected)
