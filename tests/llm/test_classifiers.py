"""Tests for the toxicity GRU and the line quality CRF: numerical correctness, held-out accuracy and edge cases."""

import re
from functools import partial
from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    generate_text,
    query_corpus,
    with_conflicting_columns,
)
from tests.support.memory import measure_peak_memory
from touchline.llm import line_quality, queries
from touchline.llm.arrays import Ragged
from touchline.llm.line_quality import (
    LineModel,
    forward_backward,
    likelihood_gradients,
    score_quality,
    train_quality,
)
from touchline.llm.toxicity import (
    NetworkConfig,
    ToxicityModel,
    _Windows,
    score_toxicity,
    train_toxicity,
)
from touchline.llm.training import (
    SampleLimit,
    in_fold,
    collect_labelled_sample,
    sigmoid,
)
from touchline.llm.word_features import Tokens

LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"


def generate_toxic_text(seed: int, suffix: str = "") -> str:
    """Generate text containing one synthetic toxic word."""
    return f"{generate_text(seed, 10 + seed % 70)} zorgflub{suffix or 'aeiou'[seed % 5]} {generate_text(seed + 5000, 30)}"


def generate_low_quality_text(seed: int) -> str:
    """Generate text that is deliberately corrupted into a pipe-separated list."""
    return generate_text(seed, 90).replace(" ", " | ")


@pytest.fixture(scope="module")
def network() -> ToxicityModel:
    texts = [
        (
            generate_toxic_text(seed)
            if seed % 3 == 0
            else generate_text(seed, 40 + seed % 70)
        )
        for seed in range(360)
    ]
    return ToxicityModel.fit(
        pa.array(texts),
        (np.arange(360) % 3 == 0).astype(int),
        NetworkConfig(step_bytes=20_000),
    )


@pytest.fixture(scope="module")
def field() -> LineModel:
    texts = [
        generate_text(seed, 90) if seed % 2 else generate_low_quality_text(seed)
        for seed in range(80)
    ]
    return LineModel.fit(pa.array(texts), np.arange(80) % 2)


def assert_gradients(parameters: dict, gradients: dict, loss_fn) -> None:
    rng = np.random.default_rng(1)
    for name, values in parameters.items():
        step = rng.normal(0, 1e-6, values.shape)
        losses = []
        for multiplier in (1, -2, 1):
            values += multiplier * step
            losses.append(loss_fn())
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradients[name] * step).sum(), rel=1e-4
        ), name


def test_toxicity_gradients_match_finite_differences(network):
    parameters = {
        name: values.astype(np.float64) / 2
        for name, values in network.parameters.items()
    }
    model = ToxicityModel(
        network.network,
        network.vocabulary,
        network.embeddings.astype(np.float64),
        parameters,
    )
    texts = pa.array([generate_toxic_text(1), generate_text(2, 130), "ka"])
    labels = np.array([0, 1, 1])
    gradients = model.gradients(
        _Windows(texts, model.vocabulary, model.network), labels
    )
    assert_gradients(
        parameters | {"embeddings": model.embeddings},
        gradients,
        lambda: -np.log(abs(1 - labels - model.score(texts))).sum(),
    )


def plain_toxicity(model: ToxicityModel, text: str) -> float:
    """Compute the reference toxicity score by looping over each window, direction and word."""
    config, weights = model.network, model.parameters

    def sliding_slices(count: int, size: int, stride: int) -> list[slice]:
        return [
            slice(start, start + size)
            for start in [*range(0, count - size, stride), max(count - size, 0)]
        ]

    def gru_states(inputs: list[np.ndarray], direction: int):
        state = np.zeros(config.hidden_size)
        for vector in inputs:
            input_proj = np.split(
                weights["input"][direction] @ vector
                + weights["gate_bias"][direction, :, 0],
                3,
            )
            hidden_proj = np.split(weights["recurrent"][direction] @ state, 3)
            reset, update = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (0, 1)
            )
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield state

    words = re.findall("[0-9a-z\x80-\U0010ffff]+", text.lower())
    features = {
        word: Tokens.of(pa.array([word])).known_features(model.vocabulary).values
        for word in set(words)
    }
    inputs = [model.embeddings[features[word]].sum(axis=0) for word in words]
    windows = []
    for span in sliding_slices(
        len(words), config.window_words, config.window_words - config.overlap_words
    ):
        windows.append(
            np.hstack(
                [
                    list(gru_states(inputs[span], 0)),
                    list(gru_states(inputs[span][::-1], 1))[::-1],
                ]
            )
        )
    logits = []
    for span in sliding_slices(
        len(windows), config.passage_windows, config.passage_windows // 2
    ):
        passage = np.vstack(windows[span])
        logits.append(
            weights["heads"][1]
            @ np.average(passage, 0, np.exp(passage @ weights["heads"][0]))
        )
    return 1 / (1 + np.exp(-max(logits) - weights["bias"][0]))


def test_toxicity_scores_match_reference(network):
    texts = [
        "Ka",
        generate_text(1, 48),
        generate_text(2, 49),
        generate_toxic_text(3),
        f"{generate_text(4, 900)} {generate_toxic_text(5)}",
        generate_text(6, 700),
    ]
    expected = [plain_toxicity(network, text) for text in texts]
    assert network.score(pa.array(texts)) == pytest.approx(expected, rel=1e-3, abs=1e-6)


def test_detects_toxic_word_in_unseen_spelling_and_anywhere_in_long_text(network):
    long_text = generate_text(900, 30_000)
    texts = [
        generate_toxic_text(901, "ingly").upper(),
        f"{long_text} {generate_toxic_text(902)}",
        f"{generate_toxic_text(903)} {long_text}",
    ]
    texts += [long_text, generate_text(904, 5)]
    assert (network.score(pa.array(texts)) >= 0.7).tolist() == [
        True,
        True,
        True,
        False,
        False,
    ]


def _sequence_score(labels, emissions: np.ndarray, transitions: np.ndarray) -> float:
    return np.dot(labels, emissions) + sum(
        transitions[pair] for pair in zip(labels, labels[1:])
    )


def test_crf_marginals_and_gradients_match_brute_force():
    rng = np.random.default_rng(1)
    sequences = Ragged(rng.normal(size=(10, 3)), np.array([0, 1, 6, 10]))
    labels = rng.integers(0, 2, 10)
    shapes = {"weights": 3, "bias": 1, "transitions": (2, 2)}
    parameters = {name: rng.normal(size=shape) for name, shape in shapes.items()}

    def run_brute_force() -> tuple[float, np.ndarray, np.ndarray]:
        loss = 0
        marginals = []
        emissions = sequences.values @ parameters["weights"] + parameters["bias"]
        for span in map(slice, sequences.offsets, sequences.offsets[1:]):
            paths = list(product((0, 1), repeat=len(emissions[span])))
            weights = np.exp(
                [
                    _sequence_score(path, emissions[span], parameters["transitions"])
                    for path in paths
                ]
            )
            loss += np.log(weights.sum()) - _sequence_score(
                labels[span], emissions[span], parameters["transitions"]
            )
            marginals += list(weights @ paths / weights.sum())
        return loss, np.array(marginals), emissions

    _, marginals, emissions = run_brute_force()
    messages = forward_backward(emissions, sequences.offsets, parameters["transitions"])
    assert sigmoid(emissions + sum(messages)) == pytest.approx(marginals)
    assert_gradients(
        parameters,
        likelihood_gradients(parameters, sequences, labels),
        lambda: run_brute_force()[0],
    )


def plain_features(line: bytes) -> list[float]:
    byte_classes = [
        range(0x80, 0x100),
        range(65, 91),
        b"0123456789",
        b".,;:'\"-()",
        b"!?",
        b"|/\\_=~^+",
        b"#*$%&@",
        b"<>[]{}",
    ]
    words = line.split()
    n_short = sum(len(word) <= 3 for word in words)
    n_adjacent_repeats = sum(a == b for a, b in pairwise(words))
    return [
        *(
            sum(byte in byte_class for byte in line) / (len(line) + 32)
            for byte_class in byte_classes
        ),
        *np.log([len(line), len(words)]),
        *(
            count / (len(words) + 8)
            for count in (n_short, n_adjacent_repeats, len(words) - len(set(words)))
        ),
        line[:1].islower(),
        line[-1] in b".!?",
    ]


def plain_quality(model: LineModel, text: str) -> float:
    """Compute the reference CRF quality score line by line, using probabilities instead of log odds."""
    lines = [line.strip() for line in text.encode().split(b"\n") if line.strip()]
    base = np.array(list(map(plain_features, lines)))
    transitions = np.exp(model.transitions)
    features = np.hstack(
        [
            base,
            np.vstack([base[:1], base[:-1]]) - base,
            np.vstack([base[1:], base[-1:]]) - base,
        ]
    )
    odds = np.exp(features @ model.weights + model.bias)
    forward = [np.ones(2)]
    backward = [np.ones(2)]
    for prev_odds, next_odds in zip(odds[:-1], odds[:0:-1], strict=True):
        forward.append(forward[-1] * [1, prev_odds] @ transitions / forward[-1].sum())
        backward.append(
            transitions @ (backward[-1] * [1, next_odds]) / backward[-1].sum()
        )
    bad, good = (np.array(forward) * backward[::-1]).T
    return np.average(
        good * odds / (bad + good * odds),
        weights=[len(line.decode()) for line in lines],
    )


@pytest.mark.parametrize("block_lines", [1, 3, 256])
def test_blocked_scan_matches_sequential_reference(field, monkeypatch, block_lines):
    monkeypatch.setattr(line_quality, "_BLOCK_LINES", block_lines)
    texts = [
        "one",
        f" {generate_low_quality_text(1)}\n\n{generate_text(2, 300)}\r\n",
        generate_text(3, 3000).replace(", ", " | 7\n").replace(". ", ".\n"),
    ]
    expected = [plain_quality(field, text) for text in texts]
    assert field.score(pa.array(["", *texts]))[0] == pytest.approx(
        [0, *expected], abs=1e-5
    )


def test_scan_step_count_stays_low_for_text_with_many_lines(field, monkeypatch):
    calls, original_logaddexp = [], np.logaddexp
    monkeypatch.setattr(
        np, "logaddexp", lambda *args: calls.append(1) or original_logaddexp(*args)
    )
    assert len(field.score(pa.array(["ab\n" * 200_000]))[1].values) == 200_000
    assert len(calls) < 3000


def test_quality_and_toxicity_queries_match_reference(spark, sample_dir):
    docs, labels = (
        spark.read.parquet(f"{sample_dir}/{table}.parquet")
        for table in ("documents", "labels")
    )
    quality_model = train_quality(
        docs, labels.filter(~in_fold("doc_id", *queries.QUALITY_HOLD_OUT))
    )
    texts = {row.doc_id: row.text for row in docs.collect()}
    for query, reference_fn in (
        (queries.quality_scores, partial(plain_quality, quality_model)),
        (
            queries.toxicity_scores,
            partial(plain_toxicity, queries.toxicity_model(spark, sample_dir)),
        ),
    ):
        actual = {row.doc_id: row.score for row in query(spark, sample_dir).collect()}
        assert actual == pytest.approx(
            {doc_id: reference_fn(text) for doc_id, text in texts.items()}, abs=1e-4
        )


def test_quality_is_length_weighted_mean_of_line_scores(field):
    lines = [
        text.replace("\n", " ")
        for text in (
            generate_text(200, 60),
            generate_text(201, 60),
            generate_low_quality_text(202),
            generate_text(203, 60),
        )
    ]
    (quality,), line_scores = field.score(pa.array(["\n\n".join(lines)]))
    assert (line_scores.values > 0.5).tolist() == [True, True, False, True]
    assert quality == pytest.approx(
        np.average(line_scores.values, weights=list(map(len, lines)))
    )


def test_scores_edge_case_rows(frame_of, network, field):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (4, "one")]
    scored = score_quality(
        score_toxicity(with_conflicting_columns(frame_of(rows)), network), field
    ).collect()
    assert len(scored) == len(rows)
    assert all(
        0 <= row.toxicity < 0.7 and 0 <= row.quality <= 1 and row.score == "mine"
        for row in scored
    )
    assert [
        (row.toxicity, row.quality) for row in scored if not (row.text or "").strip()
    ] == [(0, 0)] * 4
    assert score_quality(score_toxicity(frame_of([]), network), field).collect() == []


def test_models_return_neutral_scores_without_valid_labels(frame_of):
    docs = frame_of([(1, None), (2, "word"), (None, "word")])
    text = pa.array([generate_text(1, 50)])
    labels = frame_of([(1, 1, 1), (2, None, 7), (None, 1, 1)], LABELS_SCHEMA)
    assert train_toxicity(docs, labels).score(text) == pytest.approx(0.5, abs=0.05)
    assert train_quality(frame_of([]), labels).score(text)[0] == pytest.approx(0.5)


def test_sample_is_bounded_deduplicated_and_not_truncated(frame_of):
    texts = [generate_text(i % 150, 20 if i % 2 else 200) for i in range(300)]
    docs = frame_of(list(enumerate(texts)))
    labels = frame_of([(i, 0, i % 2) for i in range(300)], LABELS_SCHEMA)
    limit = SampleLimit(documents=40, text_bytes=9000)
    sample, sample_labels = collect_labelled_sample(
        with_conflicting_columns(docs), labels, "toxic", limit, "doc_id", "text"
    )
    assert len(set(sample.to_pylist()) & set(texts)) == len(sample)
    assert 25 < sample_labels.sum() <= 40
    assert (
        7000
        < sum(
            len(text.encode()) for text in sample.filter(sample_labels == 0).to_pylist()
        )
        <= 9000
    )


@pytest.mark.parametrize(
    ("query", "label", "hold_out"),
    [
        (queries.toxicity_scores, "toxic", (3, 1)),
        (queries.quality_scores, "quality", (4, 2)),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, larger_dir, tmp_path, query, label, hold_out
):
    labels = spark.read.parquet(f"{larger_dir}/labels.parquet")
    flipped = when(in_fold("doc_id", *hold_out), 1 - col(label)).otherwise(col(label))
    labels.withColumn(label, flipped).write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{larger_dir}/documents.parquet")
    scored = sorted(query(spark, larger_dir).collect())
    assert scored == sorted(query(spark, str(tmp_path)).collect())
    true_labels = {
        row["doc_id"]: row[label] for row in query_corpus(larger_dir, "FROM labels")
    }
    for target_class, min_recall in {
        "toxic": {0: 0.95, 1: 0.7},
        "quality": {0: 0.95, 1: 0.95},
    }[label].items():
        held_out = [
            row
            for row in scored
            if row.held_out and true_labels.get(row.doc_id) == target_class
        ]
        assert (
            np.mean([row.predicted == target_class for row in held_out]) >= min_recall
        )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % hold_out[0] == hold_out[1])
        for row in scored
    )
    assert all(row.predicted == (row.score >= 0.7) for row in scored)


def test_toxicity_training_runs_on_executor_and_matches_local_fit(frame_of):
    texts = [
        generate_toxic_text(seed) if seed % 3 == 0 else generate_text(seed, 400)
        for seed in range(120)
    ]
    docs = frame_of(list(enumerate(texts)))
    labels = frame_of([(i, 0, int(i % 3 == 0)) for i in range(120)], LABELS_SCHEMA)
    config = NetworkConfig(epochs=1)
    sample = collect_labelled_sample(
        docs, labels, "toxic", SampleLimit(), "doc_id", "text"
    )
    local_model, local_bytes = measure_peak_memory(
        lambda: ToxicityModel.fit(*sample, config)
    )
    executor_model, driver_bytes = measure_peak_memory(
        lambda: train_toxicity(docs, labels, network=config)
    )
    assert executor_model.vocabulary.equals(local_model.vocabulary)
    assert executor_model.score(pa.array(texts)) == pytest.approx(
        local_model.score(pa.array(texts)), abs=1e-5
    )
    assert driver_bytes < local_bytes / 3
