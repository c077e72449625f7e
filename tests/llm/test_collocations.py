"""Tests for phrase counts and collocations, against a reference that counts each n-gram order separately."""

import random
import re
from collections import Counter

import pytest

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    generate_text,
    query_corpus,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from touchline.errors import ConfigurationError
from touchline.llm import collocations, phrase_sieve
from touchline.llm.collocations import (
    CollocationConfig,
    find_collocations,
    phrase_counts,
)
from touchline.llm.phrase_sieve import fit_ngram_filter
from touchline.llm.queries import strongest_phrases
from touchline.llm.queries_sql import STRONGEST_PHRASES

DOCS_SCHEMA = "text STRING, lang STRING"


def generate_docs() -> list[tuple]:
    rng = random.Random(1)
    phrases = [
        "New York",
        "new york city hall",
        "to be or not to be or",
        "É é\xa0x 🙂 ｚ",
        *"abcde",
    ]
    separators = [" "] * 9 + ["  ", " \t", ".", ", ", "\n", "\v", "?!"]
    texts = [
        "".join(
            rng.choice([*phrases, f"rare{rng.random()}"[:9]]) + rng.choice(separators)
            for _ in range(60)
        )
        for _ in range(60)
    ]
    texts += [*EDGE_CASE_TEXTS, *[" ".join(map(str, range(70)))] * 16]
    return [(text, rng.choice(["en", "en", "", None, "und"])) for text in texts]


def reference_ngram_counts(docs: list[tuple], max_words: int) -> Counter:
    counts = Counter()
    for text, lang in docs:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for pos in range(len(words)):
                sizes = range(min(max_words, len(words) - pos) + 1)
                counts.update(
                    ("und" if lang is None else lang, " ".join(words[pos : pos + size]))
                    for size in sizes
                )
    return counts


def reference_collocations(docs: list[tuple], config: CollocationConfig) -> list[dict]:
    counts = reference_ngram_counts(docs, config.max_words)
    rows = []
    candidates = [
        (lang, phrase, freq)
        for (lang, phrase), freq in counts.items()
        if " " in phrase and freq >= config.min_count
    ]
    for lang, phrase, freq in candidates:
        containing_freqs = [
            other_freq
            for other_lang, other, other_freq in candidates
            if other_lang == lang and other != phrase and f" {phrase} " in f" {other} "
        ]
        if all(
            100 * other_freq < config.fragment_percent * freq
            for other_freq in containing_freqs
        ):
            words, total = phrase.split(" "), counts[lang, ""]
            split_counts = {
                k: [counts[lang, " ".join(part)] for part in (words[:k], words[k:])]
                for k in range(1, len(words))
            }
            score, split = min(
                (1000 * freq * total // (left * right), k)
                for k, (left, right) in split_counts.items()
            )
            rows.append(
                (
                    lang,
                    -score,
                    -freq,
                    phrase.encode(),
                    *split_counts[split],
                    total,
                    split,
                )
            )
    ranks, ranked = Counter(), []
    for lang, score, freq, phrase, left, right, total, split in sorted(rows):
        ranks[lang] += 1
        values = (
            lang,
            ranks[lang],
            phrase.decode(),
            -freq,
            left,
            right,
            total,
            -score,
            split,
        )
        ranked.append(
            dict(
                zip(
                    ("lang", "rank", "phrase", "a", "l", "r", "n", "score", "cut"),
                    values,
                    strict=True,
                )
            )
        )
    return [row for row in ranked if row["rank"] <= (config.per_language or len(rows))]


@pytest.mark.parametrize("min_count", [1, 6])
def test_rollup_counts_all_frequent_phrases(frame_of, monkeypatch, min_count):
    monkeypatch.setattr(phrase_sieve, "STRIPES", 1)
    monkeypatch.setattr(phrase_sieve, "_GRAMS_AT_ONCE", 500)
    monkeypatch.setattr(phrase_sieve, "_CUT_BYTES", 2000)
    docs = generate_docs()
    actual = {
        row[:2]: row.occurrences
        for row in phrase_counts(frame_of(docs, DOCS_SCHEMA), 5, min_count).collect()
    }
    assert actual == {
        key: count
        for key, count in reference_ngram_counts(docs, 5).items()
        if count >= min_count
    }


@pytest.mark.parametrize(
    "rule",
    [
        CollocationConfig(5, 4, 100, 30),
        CollocationConfig(3, 3, 60, None),
        CollocationConfig(2, 5),
    ],
    ids=["cut", "all", "pairs"],
)
def test_collocations_match_reference(frame_of, as_if_large, rule):
    docs = generate_docs()
    actual = find_collocations(
        with_conflicting_columns(frame_of(docs, DOCS_SCHEMA)), rule
    )
    assert_same_rows(actual, reference_collocations(docs, rule))


def test_scores_are_exact_beyond_64_bits(frame_of, monkeypatch):
    freq = 10**13 + 1
    left = 3 * 10**13 + 3
    right = 10**14 + 7
    total = 3 * (10**14 + 7) * 11 - 1
    counts = [
        ("en", "", total),
        ("en", "x", left),
        ("en", "y", right),
        ("en", "x y", freq),
    ]
    counts = frame_of(counts, "lang STRING, phrase STRING, occurrences BIGINT")
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_, **__: counts)
    assert (
        find_collocations(counts).first().score
        == 1000 * freq * total // (left * right)
        == 10_999
    )


def test_windows_without_frequent_phrase_are_truncated_to_first_word(frame_of):
    docs = frame_of(
        [(generate_text(seed, 300), "en") for seed in range(20)], DOCS_SCHEMA
    )
    segments = fit_ngram_filter(docs, 50).stretches(docs, 5).collect()
    assert sum(row.windows * row.occurrences for row in segments) == 6000
    assert not any(" " in row.stretch for row in segments)


def test_plan_uses_one_window_and_one_rollup_for_all_ngram_orders(frame_of):
    plan = (
        phrase_counts(frame_of([], DOCS_SCHEMA))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert [
        plan.count(node)
        for node in ("Generate", "Window ", "Expand", "hashpartitioning")
    ] == [1, 1, 1, 3]


def test_input_without_phrases_returns_no_rows(frame_of):
    assert find_collocations(frame_of([], DOCS_SCHEMA)).collect() == []
    assert (
        find_collocations(
            frame_of([(None, None), ("", "en"), ("...", "en")], DOCS_SCHEMA)
        ).collect()
        == []
    )
    with pytest.raises(ConfigurationError):
        CollocationConfig(max_words=1)


def test_query_matches_reference_sql(spark, larger_dir):
    expected = query_corpus(larger_dir, STRONGEST_PHRASES)
    assert expected
    assert_same_rows(strongest_phrases(spark, larger_dir), expected)
