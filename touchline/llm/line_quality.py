"""Text quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line has a binary label, good or bad. Emission scores come from the features of the line and its neighbours, and
transition weights encourage adjacent lines to share a label. Forward-backward computes each line's marginal
probability of being good, and a text's quality is the length-weighted mean of those probabilities.
The CRF is fitted on a bounded sample and shipped to the executors, so scoring needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm.arrays import Ragged, lengths_to_offsets, concat_ranges, sums
from touchline.llm.batches import apply_text_kernel, text_chunk_slices, expand_struct
from touchline.llm.line_features import extract_line_features
from touchline.llm.training import (
    Adam,
    Parameters,
    SampleLimit,
    collect_labelled_sample,
    sigmoid,
)

# Training: mean lines per run, lines per sequence, and the line length at or above which a line is always sampled.
_RUN_LINES = 3
_CHAIN_LINES = 24
_TELLING_CHARS = 200
_STEPS, _LEARNING_RATE, _RIDGE = 150, 0.1, 3e-4
_SCORED_BYTES = 2 << 20
_BLOCK_LINES = 256


def _block_transfer_matrices(
    emissions: np.ndarray, block_starts: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return log transfer matrices for full blocks, indexed by (first label, label after the block, block)."""
    log_weights = np.where(np.eye(2), 0, -np.inf)[..., None]
    for step in range(_BLOCK_LINES if len(block_starts) else 1):
        via_good = log_weights[:, 1:] + emissions[block_starts + step]
        log_weights = np.logaddexp(
            log_weights[:, :1] + transitions[0][:, None],
            via_good + transitions[1][:, None],
        )
    return log_weights


def _forward_messages(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return each line's forward message: the log odds of being good contributed by the preceding lines.

    Sequences are split into blocks that are processed in lockstep. Each block's incoming message is first propagated
    across the earlier blocks at one step per block, so a million-line text takes only a few thousand steps.
    """
    block_counts = -(-np.diff(offsets) // _BLOCK_LINES)
    messages = np.zeros(len(emissions))
    block_indices = concat_ranges(0, block_counts)
    block_starts = np.repeat(offsets[:-1], block_counts) + block_indices * _BLOCK_LINES
    sequence_ends = np.repeat(offsets[1:], block_counts)
    has_next = block_starts + _BLOCK_LINES < sequence_ends
    source_starts, block_indices = block_starts[has_next], block_indices[has_next]
    transfers = _block_transfer_matrices(emissions, source_starts, transitions)
    for blocks in (
        np.flatnonzero(block_indices == index)
        for index in range(block_counts.max(initial=0) - 1)
    ):
        to_bad, to_good = np.logaddexp(
            transfers[0][:, blocks],
            transfers[1][:, blocks] + messages[source_starts[blocks]],
        )
        messages[source_starts[blocks] + _BLOCK_LINES] = to_good - to_bad

    positions = block_starts + 1
    block_ends = np.minimum(block_starts + _BLOCK_LINES, sequence_ends)
    while (active := positions < block_ends).any():
        positions = positions[active]
        block_ends = block_ends[active]
        belief = messages[positions - 1] + emissions[positions - 1]
        to_bad, to_good = np.logaddexp(
            transitions[0][:, None], transitions[1][:, None] + belief
        )
        messages[positions] = to_good - to_bad
        positions = positions + 1
    return messages


def forward_backward(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the forward and backward messages for each line, as log odds of being good."""
    backward = _forward_messages(
        emissions[::-1], len(emissions) - offsets[::-1], transitions.T
    )[::-1]
    return _forward_messages(emissions, offsets, transitions), backward


def likelihood_gradients(
    parameters: Parameters, sequences: Ragged, labels: np.ndarray
) -> Parameters:
    """Compute the gradients of the negative log-likelihood: expected minus observed feature counts."""
    emissions = (
        sequences.values @ parameters["weights"].astype(sequences.values.dtype)
        + parameters["bias"]
    )
    forward, backward = forward_backward(
        emissions, sequences.offsets, parameters["transitions"]
    )
    errors = sigmoid(forward + emissions + backward) - labels
    successors = concat_ranges(sequences.offsets[:-1] + 1, sequences.lengths - 1)
    left = (forward + emissions)[successors - 1]
    right = (emissions + backward)[successors]
    pair_scores = parameters["transitions"].reshape(4, 1) + np.stack(
        [np.zeros(len(successors)), right, left, left + right]
    )
    pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
    expected = (pair_scores / pair_scores.sum(axis=0)).sum(axis=1)
    return {
        "weights": errors.astype(sequences.values.dtype) @ sequences.values,
        "bias": errors.sum(keepdims=True),
        "transitions": (
            expected
            - np.bincount(2 * labels[successors - 1] + labels[successors], minlength=4)
        ).reshape(2, 2),
    }


def _training_order(
    lengths: np.ndarray, labels: np.ndarray, offsets: np.ndarray, seed: int
) -> np.ndarray:
    """Sample training lines and return their indices in the order used to build sequences.

    Labels are per text, so a short line in a bad text may be mislabelled; such lines are sampled with a probability
    that grows with their length. Labels also never change within a text, so texts are split into runs and shuffled to
    produce label transitions.
    """
    rng = np.random.default_rng(seed)
    run_bounds = np.union1d(
        offsets, np.flatnonzero(rng.random(len(lengths)) < 1 / _RUN_LINES)
    )
    shuffled = rng.permutation(len(run_bounds) - 1)
    order = concat_ranges(run_bounds[shuffled], np.diff(run_bounds)[shuffled])
    return order[
        (labels[order] == 1)
        | (rng.random(len(order)) < (lengths[order] / _TELLING_CHARS) ** 2)
    ]


@dataclass(frozen=True)
class LineModel:
    """A fitted CRF: feature weights and a bias for the good label, and ``transitions[label, next label]``."""

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def score(self, texts: pa.Array) -> tuple[np.ndarray, Ragged]:
        """Return each text's quality score and the probability that each of its non-blank lines is good."""
        features, lengths = extract_line_features(texts)
        emissions = features.values @ self.weights + self.bias
        line_probs = sigmoid(
            emissions
            + sum(forward_backward(emissions, features.offsets, self.transitions))
        )
        quality = sums(line_probs * lengths, features.offsets) / np.maximum(
            sums(lengths, features.offsets), 1
        )
        return quality, Ragged(line_probs, features.offsets)

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray, seed: int = 7) -> "LineModel":
        """Maximise the L2-regularised likelihood, with each line inheriting its text's 0 or 1 label."""
        chunks, lengths = zip(
            *(
                extract_line_features(texts[chunk])
                for chunk in [slice(0, 0), *text_chunk_slices(texts)]
            )
        )
        features = np.vstack([chunk.values for chunk in chunks])
        line_counts = np.hstack([chunk.lengths for chunk in chunks])
        labels = np.repeat(labels, line_counts)
        order = _training_order(
            np.hstack(lengths), labels, lengths_to_offsets(line_counts), seed
        )
        features = features[order]
        labels = labels[order]
        n_samples = max(len(order), 1)
        mean = features.sum(axis=0, dtype=np.float64) / n_samples
        features -= mean
        scale = np.sqrt(np.einsum("ij,ij->j", features, features) / n_samples) + 0.05
        features /= scale
        sequences = Ragged(
            features,
            np.unique(
                np.append(np.arange(0, len(features), _CHAIN_LINES), len(features))
            ),
        )
        parameters = {
            "weights": np.zeros(len(mean)),
            "bias": np.zeros(1),
            "transitions": np.zeros((2, 2)),
        }
        optimiser = Adam(parameters)
        for step in range(_STEPS):
            gradients = likelihood_gradients(parameters, sequences, labels)
            regularised = {
                name: gradients[name] / n_samples + _RIDGE * values
                for name, values in parameters.items()
            }
            optimiser.step(regularised, _LEARNING_RATE * (1 - step / _STEPS))
        weights = parameters["weights"] / scale
        return cls(
            weights,
            float(parameters["bias"][0] - mean @ weights),
            parameters["transitions"],
        )


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "quality",
    sample_limit: SampleLimit = SampleLimit(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LineModel:
    """Fit a model on documents labelled 0 (bad) or 1 (good), sampled up to ``sample_limit``.

    Features come from the text alone. Null labels and blank texts are dropped, and duplicates count once. With no
    training data, the model scores every line 0.5.
    """
    return LineModel.fit(
        *collect_labelled_sample(
            docs, labels, label_col, sample_limit, id_col, text_col
        )
    )


def score_quality(
    docs: DataFrame, model: LineModel, *, threshold: float = 0.7, text_col: str = "text"
) -> DataFrame:
    """Add ``quality`` (0 to 1), ``is_good`` (quality >= ``threshold``) and ``line_quality`` (per non-blank line).

    Texts are never truncated, and null or blank texts score 0. All rows are kept, including duplicates, and empty input
    gives empty output. Other columns pass through, except that those named like an output column are replaced.
    """

    def score_batch(texts: pa.Array) -> dict:
        scores, line_scores = model.score(texts)
        return {
            "quality": scores,
            "is_good": scores >= threshold,
            "line_quality": line_scores.to_lists(),
        }

    schema = "quality DOUBLE, is_good BOOLEAN, line_quality ARRAY<DOUBLE>"
    return expand_struct(
        docs, apply_text_kernel(score_batch, schema, text_col, _SCORED_BYTES)
    )
