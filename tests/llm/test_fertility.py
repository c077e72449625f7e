"""Tests for word counts (against SQL), fertility metrics (against the tokeniser libraries) and outlier bounds."""

import base64
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor

from tests.brute_force.measures import rounded
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    generate_text,
    query_corpus,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, by, select_columns, rows_of
from touchline.llm import fertility
from touchline.llm.fertility import Vocabularies, apply_fertility_rules
from touchline.llm.piece_model import read_vocabulary_file
from touchline.llm.queries import fertility_verdicts
from touchline.llm.queries_sql import WORD_COUNTS
from touchline.llm.text_statistics import word_counts

DOCS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"


@pytest.fixture(scope="module")
def vocabularies(spark) -> Vocabularies:
    return Vocabularies.read(spark)


def normalized_entropy(ids: list[int]) -> float:
    n_blocks = math.ceil(len(ids) / fertility.ENTROPY_BLOCK_TOKENS)
    blocks = [
        ids[i * len(ids) // n_blocks : (i + 1) * len(ids) // n_blocks]
        for i in range(n_blocks)
    ]
    bits = sum(
        -n * math.log2(n / len(block))
        for block in blocks
        for n in Counter(block).values()
    )
    return bits / max(sum(len(block) * math.log2(len(block)) for block in blocks), 1)


def test_metrics_match_tokeniser_libraries_on_whole_texts(
    spark, vocabularies, piece_model
):
    lines = read_vocabulary_file(spark, None, fertility.DEFAULT_RANKS_FILE).splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    bpe_encoding = tiktoken.Encoding(
        "whole",
        pat_str=fertility.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    processor = SentencePieceProcessor(model_proto=piece_model.content)
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        generate_text(1, 300),
        *("".join(rng.choices("<> \n\xa0's1é🦔a", k=60)) for _ in range(200)),
    ]
    for text, metrics in zip(
        texts, pa.table(vocabularies.measure(pa.array(texts))).to_pylist(), strict=True
    ):
        ids = processor.encode(text)
        n_fallbacks = sum(
            processor.is_byte(token_id) and processor.decode([token_id]) not in "\t\n\r"
            for token_id in ids
        )
        assert metrics["chars_per_token"] == len(text) / max(
            len(bpe_encoding.encode_ordinary(text)), 1
        )
        assert metrics["chars_per_piece"] == len(text) / max(len(ids), 1)
        assert metrics["fallback_share"] == n_fallbacks / max(len(ids), 1)
        assert metrics["token_entropy"] == pytest.approx(normalized_entropy(ids))


def test_repeats_are_counted_within_each_text():
    texts = ["a b c x\n \n \na b c x\na b c x\r\né#", "a b c", "", "a a a a"]
    assert pa.table(word_counts(pa.array(texts))).to_pydict() == {
        "n_words": [13, 3, 0, 4],
        "word_chars": [14, 3, 0, 4],
        "n_symbols": [1, 0, 0, 0],
        "n_dup_lines": [1, 0, 0, 0],
        "n_repeat_words": [12, 0, 0, 4],
    }


def test_outlier_bounds_are_computed_per_language_and_script(
    frame_of, vocabularies, as_if_large
):
    to_greek = str.maketrans("abdeghiklmnoprstuv", "αβδεγηικλμνοπρστυω")
    to_accented = str.maketrans("aeiou", "ąęįőű")
    valid_rows = [(seed, generate_text(seed, 150), "xx") for seed in range(100, 190)]
    valid_rows += [
        (seed, generate_text(seed, 150).translate(to_accented), "yy")
        for seed in range(200, 222)
    ]
    valid_rows += [
        (seed, generate_text(seed, 150).translate(to_greek), "xx")
        for seed in range(300, 305)
    ]
    valid_rows += [
        (400, generate_text(400, 150), None),
        (None, generate_text(401, 50), "rare"),
    ]
    # Deliberately corrupted texts. The first has enough copies to determine the median unless deduplicated.
    invalid_rows = [
        (1000 + i, generate_text(1, 150).replace(" ", " | "), "xx") for i in range(150)
    ]
    invalid_rows += [
        (20, generate_text(2, 150).translate(to_accented), "xx"),
        (21, generate_text(3, 150).replace("a", "🦔"), None),
    ]
    invalid_rows += [
        (doc_id, text, "xx")
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, generate_text(4, 49)])
    ]
    actual = by(
        apply_fertility_rules(
            with_conflicting_columns(frame_of(valid_rows + invalid_rows, DOCS_SCHEMA)),
            vocabularies,
        ),
        "doc_id",
    )
    assert {doc_id for doc_id, row in actual.items() if row["kept"]} == {
        doc_id for doc_id, *_ in valid_rows
    }
    assert (actual[300]["script"], actual[0]["script"], actual[0]["n_words"]) == (
        "GREEK",
        "",
        0,
    )
    assert "token_entropy" in actual[1000]["out_of_band"]
    assert "fallback_share" in actual[21]["out_of_band"]
    assert (
        apply_fertility_rules(frame_of([]), vocabularies, lang_col=None).collect() == []
    )


def reference_rejections(rows: list[dict]) -> dict[int, str]:
    """Return each document's outlier metrics, using per-language-and-script bounds with a per-script fallback."""
    groups, bounds = defaultdict(dict), {}
    for row in (row for row in rows if not row["base_failed"]):
        groups[row["script"], row["lang"]][row["text"]] = groups[row["script"], None][
            row["lang"], row["text"]
        ] = row
    for (script, lang), members in groups.items():
        for metric in (
            fertility.FERTILITY_METRICS if lang is None or len(members) >= 20 else ()
        ):
            q1, median, q3 = np.quantile(
                [rounded(row[metric], 3) for row in members.values()], [0.25, 0.5, 0.75]
            )
            min_tolerance = {"fallback_share": 0.1, "token_entropy": 0.05}.get(
                metric, 0.2 * median
            )
            bounds.setdefault((script, lang), []).append(
                (metric, median, max(3 * (q3 - q1), min_tolerance))
            )

    def find_outlier_metrics(row: dict) -> str:
        group_bounds = bounds.get((row["script"], row["lang"])) or bounds.get(
            (row["script"], None), []
        )
        return ",".join(
            metric
            for metric, median, tolerance in group_bounds
            if abs(row[metric] - median) > tolerance
        )

    return {row["doc_id"]: find_outlier_metrics(row) for row in rows}


def test_query_matches_reference_sql_and_quality_labels(spark, larger_dir):
    actual = rows_of(fertility_verdicts(spark, larger_dir))
    expected = query_corpus(larger_dir, WORD_COUNTS)
    assert_same_rows([select_columns(row, *expected[0]) for row in actual], expected)
    docs = by(query_corpus(larger_dir, "FROM documents"), "doc_id")
    rejections = reference_rejections([row | docs[row["doc_id"]] for row in actual])
    assert {row["doc_id"]: row["out_of_band"] for row in actual} == rejections
    assert all(
        row["kept"] == (not row["base_failed"] and not rejections[row["doc_id"]])
        for row in actual
    )
    quality_labels = {
        row["doc_id"]: row["quality"] for row in query_corpus(larger_dir, "FROM labels")
    }
    confusion_matrix = Counter(
        (quality_labels.get(row["doc_id"]), row["kept"])
        for row in actual
        if not row["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
