"""Tests for ProbMinHash and near-duplicate clustering against exact similarity and an all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, spark_partition_id

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    query_corpus,
    with_conflicting_columns,
)
from touchline.llm import near_dedup
from touchline.llm.groups import components, with_group_aggregates
from touchline.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from touchline.llm.prob_minhash import (
    Bags,
    probability_jaccard,
    compute_signatures,
    similarity_bounds,
)
from touchline.llm.queries import near_duplicates


def shingles(text: str | None, size: int = 5) -> Counter:
    words = (text or "").lower().encode().split()
    return Counter(
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    )


def similarity(x: Counter, y: Counter) -> float:
    count_pairs = (
        Counter((x[shingle], y[shingle]) for shingle in x.keys() | y.keys())
        if x.keys() & y.keys()
        else {}
    )
    return sum(
        n / sum(m * max(c / a, d / b) for (c, d), m in count_pairs.items())
        for (a, b), n in count_pairs.items()
        if a and b
    )


def reference_connected_components(ids, edges) -> dict[int, int]:
    labels = {node: node for node in ids}
    for a, b in edges:
        low, high = sorted([labels[a], labels[b]])
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def reference_duplicate_clusters(rows: list[tuple]) -> dict[int, int]:
    bags = {doc_id: shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(bags, 2)
        if similarity(bags[a], bags[b]) > 0.8 - 1e-9
    ]
    return reference_connected_components(bags, edges)


@pytest.mark.parametrize("seed", range(5))
def test_signatures_estimate_similarity_and_upper_bound_holds(seed):
    rng = random.Random(seed)
    texts = [
        " ".join(
            rng.choices("abcdefghijkl", [rng.random() ** 3 for _ in range(12)], k=60)
        )
        for _ in "xy"
    ]
    bags = Bags.of(pa.array(texts), 1)
    expected = similarity(*(shingles(text, 1) for text in texts))
    assert probability_jaccard(bags.part(0, 1), bags.part(1, 2)) == pytest.approx(
        expected
    )
    assert similarity_bounds(bags.part(0, 1), bags.part(1, 2))[0, 0] >= expected - 1e-6
    assert np.mean(np.equal(*compute_signatures(bags, 4096))) == pytest.approx(
        expected, abs=0.03
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [generate_text(1, 200), "two words", "", generate_text(2, 30)]
    unbatched_signatures = [
        compute_signatures(Bags.of(pa.array([text]), 5), 160)[0] for text in texts
    ]
    assert np.array_equal(
        compute_signatures(Bags.of(pa.array(texts), 5), 160), unbatched_signatures
    )


def test_pages_sharing_a_template_avoid_all_pairs_comparison(frame_of, monkeypatch):
    pair_counts = []
    original_verified = near_dedup._verified

    def spy_verified(members_df, *args):
        pairs_per_hub_df = members_df.groupBy("hub").agg(
            count_if("is_probe") * count_if("is_target")
        )
        pair_counts.append(sum(count for _, count in pairs_per_hub_df.collect()))
        return original_verified(members_df, *args)

    monkeypatch.setattr(near_dedup, "_verified", spy_verified)
    monkeypatch.setattr(near_dedup, "CROWDED_STAR", 20)
    texts = [
        f"{generate_text(0, 200)} {generate_text(seed, 35)}" for seed in range(1, 601)
    ]
    result_rows = cluster_near_duplicates(
        frame_of(list(enumerate([*texts, replace_random_words(texts[7], 1, 2)])))
    ).collect()
    assert [row[:2] for row in result_rows if not row.is_representative] == [(600, 7)]
    assert sum(pair_counts) < 40 * len(texts)


def test_sparse_and_chained_clusters_match_reference_with_small_tiles(
    frame_of, monkeypatch, as_if_large
):
    monkeypatch.setattr(near_dedup, "CROWDED_STAR", 3)
    monkeypatch.setattr(near_dedup, "TILE_BYTES", 30_000)
    texts = [
        replace_random_words(generate_text(1, 150), seed, 1 + seed % 4)
        for seed in range(70)
    ] + [generate_text(2, 120)]
    for step in range(12):
        texts.append(replace_random_words(texts[-1], 100 + step, 2))
    at_threshold = generate_text(3, 14)
    texts += [
        *EDGE_CASE_TEXTS,
        "ONE",
        *[generate_text(4, 80)] * 40,
        at_threshold,
        at_threshold.rsplit(maxsplit=2)[0],
    ]
    rows = list(zip(random.Random(1).sample(range(-99, 10**12), len(texts)), texts))
    result_rows = cluster_near_duplicates(frame_of(rows)).collect()
    expected = reference_duplicate_clusters(rows)
    assert {row.doc_id: row.class_id for row in result_rows} == expected
    assert {row.doc_id for row in result_rows if row.is_representative} == set(
        expected.values()
    )
    assert expected[rows[-1][0]] == expected[rows[-2][0]]


def test_keeps_one_row_per_cluster_and_preserves_columns(frame_of):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        (3, replace_random_words(text, 1, 1)),
        (3, replace_random_words(text, 1, 1)),
        (None, text),
        (8, None),
        (9, ""),
        (7, "x"),
    ]
    docs_df = with_conflicting_columns(frame_of(rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row.doc_id or 0, row.key) for row in deduplicated_df.collect()) == [
        (doc_id, "mine") for doc_id in (0, 3, 7, 8)
    ]
    assert drop_near_duplicates(frame_of([])).collect() == []


def test_connected_components_of_path_star_and_random_graphs(frame_of):
    rng = random.Random(1)
    path = rng.sample(range(1000, 2000), 40)
    edges = [
        *zip(path, path[1:]),
        *((3000, node) for node in range(2500, 2600)),
        (7, 7),
    ]
    edges += [(rng.randrange(150), rng.randrange(150)) for _ in range(100)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = sorted(
        map(tuple, components(frame_of(edges, "a BIGINT, b BIGINT")).collect())
    )
    assert actual == sorted(
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    )


def test_skewed_group_is_spread_across_partitions(spark, as_if_large):
    skewed_df = spark.range(9000).withColumn("group", expr("IF(id % 3 = 0, -1, id)"))
    aggregated_df = with_group_aggregates(
        skewed_df, "group", "id", members=F.count("*")
    ).withColumn("task", spark_partition_id())
    rows_per_partition = Counter(
        row.task for row in aggregated_df.collect() if row.members == 3000
    )
    assert sum(rows_per_partition.values()) == 3000
    assert max(rows_per_partition.values()) < 1000


def test_query_matches_all_pairs_reference(spark, sample_dir):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in query_corpus(sample_dir, "FROM documents")
    ]
    expected = reference_duplicate_clusters(rows)
    assert {
        row.doc_id: row.class_id for row in near_duplicates(spark, sample_dir).collect()
    } == expected
