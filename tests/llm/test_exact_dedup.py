"""Tests for word-level and byte-level substring deduplication, against brute-force sliding window references."""

import hashlib
import random
import re
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, spark_partition_id

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    generate_overlapping_docs,
    generate_text,
    query_corpus,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, rows_of
from touchline.llm import (
    excerpts,
    queries,
    queries_sql,
    suffix_arrays,
    suffix_dedup,
    suffix_index,
)
from touchline.llm.substring_dedup import remove_repeated_words
from touchline.llm.suffix_dedup import remove_repeated_bytes
from touchline.llm.suffix_index import SuffixIndex
from touchline.llm.units import Words
from touchline.sources.store import Store

WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def _summarize_removals(units: list | bytes, removed: set[int]) -> tuple[dict, list]:
    runs = [
        list(run)
        for is_removed, run in groupby(range(len(units)), removed.__contains__)
        if is_removed
    ]
    spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
    retained = [unit for pos, unit in enumerate(units) if pos not in removed]
    return {"n_removed": len(removed), "spans": spans}, retained


def reference_word_dedup(rows: list[tuple], size: int = 13) -> list[dict]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        words = WORD_PATTERN.findall(text or "")
        windows = [
            tuple(words[pos : pos + size]) for pos in range(len(words) - size + 1)
        ]
        removed = {
            pos + offset
            for pos, window in enumerate(windows)
            if window in seen
            for offset in range(size)
        }
        seen.update(windows)
        summary, retained = _summarize_removals(words, removed)
        results.append(
            {"doc_id": doc_id, "n_words": len(words), **summary, "kept_text": retained}
        )
    return results


def reference_byte_dedup(rows: list[tuple], size: int = 100) -> list[dict]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data, removed = (text or "").encode(), set()
        for pos in range(len(data) - size + 1):
            if data[pos : pos + size] in seen:
                removed.update(range(pos, pos + size))
            seen.add(data[pos : pos + size])
        summary, retained = _summarize_removals(data, removed)
        results.append(
            {"doc_id": doc_id, "n_bytes": len(data), **summary, "kept": bytes(retained)}
        )
    return results


def _collect_with_kept_words(df) -> list[dict]:
    return [
        row | {"kept_text": WORD_PATTERN.findall(row["kept_text"])}
        for row in rows_of(df)
    ]


@pytest.fixture
def tiny_shards(monkeypatch) -> None:
    """Spread small inputs over many shards, batches and levels, and treat half of the anchors as hot keys."""
    monkeypatch.setattr(excerpts, "SHARD_EXCERPTS", 40)
    monkeypatch.setattr(suffix_dedup, "BATCH_EXCERPTS", 3)

    def select_odd_anchors(corpus, seeds, total) -> list[int]:
        return [anchor for row in seeds.collect() for anchor in row.seeds if anchor % 2]

    monkeypatch.setattr(excerpts.PartitionedCorpus, "hot_anchors", select_odd_anchors)


def test_word_dedup_matches_brute_force(frame_of):
    rows = [
        *generate_overlapping_docs(1),
        (-100, EDGE_CASE_TEXTS[-1]),
        (-99, EDGE_CASE_TEXTS[-2]),
    ]
    result = remove_repeated_words(with_conflicting_columns(frame_of(rows)))
    assert_same_rows(_collect_with_kept_words(result), reference_word_dedup(rows))


def test_byte_dedup_matches_brute_force(frame_of):
    rows = [
        *generate_overlapping_docs(2),
        (-100, EDGE_CASE_TEXTS[-1]),
        (-99, EDGE_CASE_TEXTS[-2]),
        (-98, "\x00" * 150),
    ]
    assert_same_rows(
        remove_repeated_bytes(with_conflicting_columns(frame_of(rows))),
        reference_byte_dedup(rows),
    )


@pytest.mark.parametrize(("size", "anchor"), [(13, 5), (14, 14)])
def test_word_dedup_is_independent_of_sharding_and_hot_anchors(
    frame_of, tiny_shards, size, anchor
):
    rows = generate_overlapping_docs(3)
    result = remove_repeated_words(frame_of(rows), min_words=size, anchor_words=anchor)
    assert_same_rows(_collect_with_kept_words(result), reference_word_dedup(rows, size))


@pytest.mark.parametrize(("size", "anchor"), [(100, 24), (90, 7)])
def test_byte_dedup_is_independent_of_sharding_and_hot_anchors(
    frame_of, tiny_shards, size, anchor
):
    rows = generate_overlapping_docs(4)
    result = remove_repeated_bytes(frame_of(rows), min_bytes=size, anchor_bytes=anchor)
    assert_same_rows(result, reference_byte_dedup(rows, size))


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_identical_rows_and_null_id_rows_are_not_deduplicated_against_each_other(
    frame_of, remove
):
    text = generate_text(1, 60)
    other_text = generate_text(2, 60)
    result = remove(
        frame_of(
            [
                (None, text),
                (None, other_text),
                (1, text),
                (1, text),
                (2, text),
                (2, other_text),
            ]
        )
    ).collect()
    removed_fractions = sorted(
        (row.doc_id or 0, row.n_removed / row[1]) for row in result
    )
    assert removed_fractions == [(0, 0), (0, 0), (1, 0), (1, 0), (2, 0), (2, 1)]
    assert remove(frame_of([])).collect() == []


def test_preserves_whitespace_in_retained_text(frame_of):
    rows = [(1, "b c d"), (2, "a\n\nb  c\td\ne  f")]
    result = remove_repeated_words(frame_of(rows), min_words=3, anchor_words=2)
    assert result.filter("doc_id = 2").first().kept_text == "a\n\n\ne  f"


def test_boilerplate_does_not_cause_skew_and_texts_are_shuffled_once(frame_of):
    docs = frame_of(
        [
            (
                i,
                f"{generate_text(i, 15)} {generate_text(-1, 11)} {generate_text(-i - 2000, 15)}",
            )
            for i in range(2, 1200)
        ]
    )
    corpus = excerpts.PartitionedCorpus(
        docs,
        excerpts.WinnowingConfig(Words, 13, 5, within_document=False),
        "doc_id",
        "text",
    )
    seeds, total = corpus.seeds()
    route_counts = (
        corpus.excerpts(seeds, corpus.hot_anchors(seeds, total))
        .groupBy("route")
        .count()
    )
    assert (
        route_counts.agg(F.max("count")).first()[0]
        <= excerpts.LEAST_HOT_DOCUMENTS
        < total
    )
    result = remove_repeated_words(docs)
    result.collect()
    assert "ReusedExchange" in result._jdf.queryExecution().executedPlan().toString()


def test_partition_count_exceeds_session_parallelism_for_large_corpus(
    frame_of, monkeypatch
):
    rows = generate_overlapping_docs(5)
    monkeypatch.setattr(
        excerpts,
        "TASK_BYTES",
        sum(len((text or "").encode()) for _, text in rows) // 24 + 1,
    )
    monkeypatch.setattr(excerpts, "task_count", lambda spark: 2)
    result = remove_repeated_bytes(frame_of(rows))
    assert_same_rows(result, reference_byte_dedup(rows))
    assert 12 < result.select(spark_partition_id()).distinct().count() <= 24


def test_levels_merge_like_a_binary_counter_and_stay_sorted(monkeypatch):
    monkeypatch.setattr(suffix_arrays, "_SCANNED_AT_ONCE", 5)
    rng = random.Random(1)
    levels = suffix_arrays.SuffixArrayLevels(6)
    seen = set()
    for n_batches in range(1, 14):
        text = bytes(rng.choices(b"\x00a\xff", k=45))
        expected = []
        for pos in range(40):
            expected.append(text[pos : pos + 6] in seen)
            seen.add(text[pos : pos + 6])
        assert (
            levels.add(np.frombuffer(text, np.uint8), np.arange(40)).tolist()
            == expected
        )
        assert sum(2**level for level in levels.arrays) == n_batches
        indexed = [
            [array.text[pos : pos + 6].tobytes() for pos in array.starts]
            for array in levels.arrays.values()
        ]
        assert all(strings == sorted(strings) for strings in indexed)
        assert sorted(sum(indexed, [])) == sorted(seen)


def test_incremental_dedup_with_persisted_index_matches_full_run(
    spark, frame_of, tmp_path
):
    rows = sorted(generate_overlapping_docs(5))
    store = Store(spark, str(tmp_path))
    results = [
        SuffixIndex(store, shards=5).add(frame_of(batch))
        for batch in (rows[:30], [], rows[30:60], rows[60:])
    ]
    assert_same_rows(
        [row for result in results for row in rows_of(result)],
        reference_byte_dedup(rows),
    )
    texts = [text.encode() for _, text in rows if text]
    distinct_windows = {
        text[pos : pos + 100] for text in texts for pos in range(len(text) - 99)
    }
    assert store.read("suffix_level_2").agg(F.sum(length("starts"))).first()[
        0
    ] == 8 * len(distinct_windows)


def test_persisted_index_splits_shards_as_it_grows(
    spark, frame_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(suffix_index, "SHARD_BYTES", 40_000)
    texts = [generate_text(seed, 150) for seed in range(40)]
    rows = list(
        enumerate(
            [*texts[:4], *texts[2:20], *(text[37:] for text in texts[::3]), *texts[20:]]
        )
    )
    store = Store(spark, str(tmp_path))
    actual = []
    shard_counts = []
    for batch in (rows[:4], rows[4:22], rows[22:]):
        actual += rows_of(SuffixIndex(store, shards=1).add(frame_of(batch)))
        shard_counts.append(store.read("suffix_index").first().shards)
    assert_same_rows(actual, reference_byte_dedup(rows))
    assert shard_counts[0] < shard_counts[1] < shard_counts[2]
    for level in (0, 1):
        shard_sizes = (
            store.read(f"suffix_level_{level}")
            .select(length("text") + length("starts"))
            .collect()
        )
        assert max(size for (size,) in shard_sizes) < 2 * suffix_index.SHARD_BYTES


def test_word_query_matches_reference_sql(spark, larger_dir):
    assert_same_rows(
        queries.repeated_words(spark, larger_dir),
        query_corpus(larger_dir, queries_sql.REPEATED_WORDS),
    )


def test_byte_query_matches_brute_force_despite_executor_loss(
    spark, sample_dir, losing_executors
):
    expected = reference_byte_dedup(
        [
            (doc["doc_id"], doc["text"])
            for doc in query_corpus(sample_dir, "FROM documents")
        ]
    )
    for row in expected:
        row |= {
            "n_spans": len(row.pop("spans")),
            "kept_sha256": hashlib.sha256(row.pop("kept")).hexdigest(),
        }
    assert_same_rows(queries.repeated_bytes(spark, sample_dir), expected)
