"""Tests for q-gram filtering and alignment, against a reference that computes the full edit distance matrix."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    generate_text,
    query_corpus,
    with_conflicting_columns,
)
from touchline.llm import decontamination, qgram_filter
from touchline.llm.decontamination import find_contamination
from touchline.llm.qgram_filter import MatchRule, PassageIndex
from touchline.llm.queries import benchmark_leaks

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"


def min_edit_distance(item: str, text: str, rule: MatchRule) -> int | None:
    """Return the minimum edit distance over all item passages that match the text within budget, or None."""
    chars = np.array(list(text), "U1")
    positions = np.arange(len(text) + 1)
    # Keep one DP row for each start offset in the item seen so far.
    rows = np.empty((0, len(positions)), int)
    within_budget = []
    for end, char in enumerate(item, 1):
        rows = np.vstack([rows, np.zeros_like(positions)])
        rows = np.hstack(
            [
                rows[:, :1] + 1,
                np.minimum(rows[:, 1:] + 1, rows[:, :-1] + (chars != char)),
            ]
        )
        rows = np.minimum.accumulate(rows - positions, axis=1) + positions
        edits = rows.min(axis=1)
        lengths = end - np.arange(end)
        within_budget += edits[
            (lengths >= min(rule.passage_chars, len(item)))
            & (edits <= rule.budget(lengths))
        ].tolist()
    return min(within_budget, default=None)


def search_passages(
    items: list[str], texts: list[str], rule: MatchRule = MatchRule()
) -> list[list[dict]]:
    return (
        PassageIndex(range(len(items)), pa.array(items), rule)
        .search(pa.array(texts))["matches"]
        .to_pylist()
    )


def add_typos(text: str, rng: random.Random, n_edits: int, edit_types: str) -> str:
    """Apply random substitutions ("s"), insertions ("i") or deletions ("d") to the text."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        edit_type = rng.choice(edit_types)
        text = text[:pos] + "q" * (edit_type != "d") + text[pos + (edit_type != "i") :]
    return text


@pytest.mark.parametrize("rule", [MatchRule(), MatchRule(passage_chars=100)])
@pytest.mark.parametrize("hits_at_once", [50, 1 << 20])
def test_finds_exactly_the_passages_within_edit_budget(monkeypatch, hits_at_once, rule):
    monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(hits_at_once)

    def random_string(length: int) -> str:
        return "".join(rng.choices("abcé", k=length))

    items = [random_string(size) for size in (30, 47, 64, 81, 100, 100)]
    edit_types = ["s", "i", "d", "sid"]
    copies = [
        add_typos(rng.choice(items), rng, n % 14, rng.choice(edit_types))
        for n in range(200)
    ]
    texts = [
        random_string(rng.choice([0, 3, 70]))
        + copy
        + random_string(rng.choice([0, 40]))
        for copy in copies
    ]
    results = search_passages(items, texts, rule)
    for text, matches in zip(texts, results, strict=True):
        edits = {
            item_id: min_edit_distance(item, text, rule)
            for item_id, item in enumerate(items)
        }
        expected = {item_id: n for item_id, n in edits.items() if n is not None}
        assert {match["item_id"]: match["edits"] for match in matches} == expected
    assert 50 < sum(map(bool, results)) < 180


@pytest.mark.parametrize("rule", [MatchRule(), MatchRule(20, 0.25, quotable_chars=1)])
def test_short_items_of_every_length_get_full_edit_budget(rule):
    rng = random.Random(3)
    items = [
        "".join(rng.choices("abcdé", k=size)) for size in range(rule.quotable_chars, 34)
    ]
    copies = [
        add_typos(item * 2, rng, n, rng.choice(["s", "sid"]))
        for item in items[4:]
        for n in (1, 4, 7)
    ]
    texts = [
        *items,
        *copies,
        "".join("q" if pos % 8 == 7 else char for pos, char in enumerate(items[-4])),
    ]
    for text, matches in zip(texts, search_passages(items, texts, rule), strict=True):
        edits = {
            item_id: min_edit_distance(item, text, rule)
            for item_id, item in enumerate(items)
        }
        actual = {
            match["item_id"]: match["edits"]
            for match in sorted(matches, key=lambda match: -match["edits"])
        }
        assert actual == {item_id: n for item_id, n in edits.items() if n is not None}
    assert len(items) - 4 in actual


def test_item_below_quotable_length_matches_only_whole_text():
    results = search_passages(
        ["B", " a  b", "", "What is the capital of Peru?"],
        ["b\n", "A \t B", "a b c", "", "be"],
    )
    assert [[match["item_id"] for match in matches] for matches in results] == [
        [0],
        [1],
        [],
        [],
        [],
    ]


@pytest.mark.parametrize("rule", [MatchRule(), MatchRule(passage_chars=100)])
def test_finds_minimum_length_passage_at_every_offset(rule):
    item = generate_text(1, 60)
    size = rule.passage_chars
    texts = [
        f"{generate_text(-2, 9)}{item[pos : pos + size]}{generate_text(-3, 9)}"
        for pos in range(len(item) - size + 1)
    ]
    assert [
        [match["edits"] for match in matches]
        for matches in search_passages([item], texts, rule)
    ] == [[0]] * len(texts)


def test_finds_13_gram_overlap_at_every_offset():
    words = generate_text(1, 200).split()
    assert all(
        search_passages(
            [" ".join(words)],
            [" ".join(words[pos : pos + 13]) for pos in range(len(words) - 12)],
        )
    )


def test_long_passage_allows_contiguous_edits():
    item = generate_text(1, 60)
    # Corrupt the middle so that only the full passage is within the error rate.
    texts = [item[25:70] + "#" * edits + item[70 + edits : 125] for edits in (10, 12)]
    assert [
        [match["edits"] for match in matches]
        for matches in search_passages([item], texts)
    ] == [[10], []]


def test_partial_fuzzy_matches_equal_reference_regardless_of_batch():
    rng = random.Random(7)
    item = generate_text(7, 30).lower().replace("\n", " ")
    quotes = [item[pos : pos + rng.randint(45, 130)] for pos in range(len(item) - 45)]
    texts = [
        add_typos(quote, rng, rng.randrange(14), rng.choice(["i", "d", "sid"]))
        for quote in quotes
    ]
    results = search_passages([item], texts)
    for text, matches in zip(texts, results, strict=True):
        assert min(
            (match["edits"] for match in matches), default=None
        ) == min_edit_distance(item, text, MatchRule())
        assert [matches] == search_passages([item], [text])
    assert 30 < sum(map(bool, results)) < len(texts) - 30


def test_detects_partial_quotes_and_ignores_case_and_whitespace(
    frame_of, monkeypatch, as_if_large
):
    monkeypatch.setattr(decontamination, "SCAN_CHARS", 500)
    item = generate_text(1, 60)
    short_item = generate_text(2, 9)
    filler = generate_text(3, 30_000)
    benchmark = frame_of(
        [
            (1, item),
            (2, short_item),
            (2, short_item),
            (3, None),
            (4, ""),
            (5, "Ka"),
            (None, generate_text(4, 9)),
        ],
        BENCHMARK_SCHEMA,
    )
    leaks = {
        100: (f"{filler} {short_item}", [2]),
        101: (item.upper().replace(" ", " \n "), [1]),
        102: (f"{generate_text(5, 40)} {item[120:280]}", [1]),
        103: (
            f"{short_item} and {generate_text(6, 20)} {short_item} {item}",
            [1, 2, 2],
        ),
        None: (generate_text(4, 9), [None]),
    }
    rows = list(enumerate([*EDGE_CASE_TEXTS, filler, short_item[:30], short_item[30:]]))
    rows += [(doc_id, text) for doc_id, (text, _) in leaks.items()]
    results = find_contamination(
        with_conflicting_columns(frame_of([*rows, rows[-2]])), benchmark
    ).collect()
    assert len(results) == len(rows) + 1
    for row in results:
        assert [match.item_id for match in row.matches] == leaks.get(
            row.doc_id, ("", [])
        )[1]
        assert (row.contaminated, row.key) == (row.doc_id in leaks, "mine")
    (match,) = next(row.matches for row in results if row.doc_id == 100)
    assert (leaks[100][0][match.start : match.end], match.edits) == (short_item, 0)


def test_searches_each_benchmark_chunk_before_fetching_next(
    spark, frame_of, monkeypatch
):
    n_searched = spark.sparkContext.accumulator(0)
    n_searched_at_fetch = []

    class CountingIndex(PassageIndex):
        def search(self, texts):
            n_searched.add(len(texts))
            return super().search(texts)

    def build_counting_index(*args):
        n_searched_at_fetch.append(n_searched.value)
        return CountingIndex(*args)

    items = [(item_id, generate_text(item_id, 40)[:150]) for item_id in range(3)]
    monkeypatch.setattr(decontamination, "SCAN_CHARS", 200)
    monkeypatch.setattr(decontamination, "PassageIndex", build_counting_index)
    results = find_contamination(
        frame_of(items), frame_of(items, BENCHMARK_SCHEMA)
    ).collect()
    assert {
        row.doc_id: [match.item_id for match in row.matches] for row in results
    } == {0: [0], 1: [1], 2: [2]}
    assert (n_searched_at_fetch, n_searched.value) == ([0, 3, 6], 9)


def test_scans_corpus_once_for_five_million_character_benchmark(spark, frame_of):
    n_scanned = spark.sparkContext.accumulator(0)
    rng = random.Random(1)

    def count_rows(batches):
        for batch in batches:
            n_scanned.add(len(batch))
            yield batch

    items = [(item_id, rng.randbytes(500).hex()) for item_id in range(5300)]
    docs = frame_of(
        [
            (item_id, f"{generate_text(item_id, 20)} {text[100:200]}")
            for item_id, text in items[::100]
        ]
    )
    results = find_contamination(
        docs.mapInArrow(count_rows, docs.schema), frame_of(items, BENCHMARK_SCHEMA)
    ).collect()
    assert all(
        [match.item_id for match in row.matches] == [row.doc_id] for row in results
    )
    assert n_scanned.value == len(results) == 53


def test_empty_inputs_report_no_contamination(frame_of):
    assert (
        not find_contamination(
            frame_of([(1, generate_text(1, 50))]), frame_of([], BENCHMARK_SCHEMA)
        )
        .first()
        .contaminated
    )
    assert (
        find_contamination(
            frame_of([]), frame_of([(1, generate_text(1, 50))], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )


def test_query_finds_documents_containing_benchmark_items(spark, larger_dir):
    expected_rows = query_corpus(
        larger_dir,
        "SELECT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)",
    )
    actual_ids = {
        row.doc_id
        for row in benchmark_leaks(spark, larger_dir)
        .filter("contaminated AND n_items > 0")
        .collect()
    }
    assert actual_ids == {row["doc_id"] for row in expected_rows} != set()
