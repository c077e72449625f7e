"""Toxicity scoring with a bidirectional GRU and attention pooling.

Each word is embedded as the sum of learned vectors for the word and its character n-grams, so the model generalizes to
unseen spellings and inflections. Overlapping windows cover the whole text, and attention pools them into overlapping
passages. The score is the maximum over passages, so benign text cannot dilute a toxic passage. The model is trained on
a bounded sample on one executor and then distributed to all executors; scoring requires no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.linalg import norm
from pyspark.sql import DataFrame

from touchline.llm.arrays import (
    sliding_windows,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    sums,
)
from touchline.llm.batches import apply_text_kernel, text_chunk_slices, expand_struct
from touchline.llm.gru import Pooled, ForwardPass, init_parameters
from touchline.llm.training import (
    Adam,
    Parameters,
    SampleLimit,
    fit_on_executor,
    sample_rows,
    sigmoid,
)
from touchline.llm.word_features import Tokens, compute_label_association

_SCORE_BATCH_BYTES = 2 << 20
_WINDOW_BATCH_SIZE = 512
# One embedding dimension is initialized to the feature's log odds times this scale, to warm-start attention.
_INITIAL_WEIGHT_SCALE = 0.1
# Learning rate multiplier for embeddings, which use clipped SGD. Adam would update spurious features as fast as
# frequent ones.
_EMBEDDING_LR_MULTIPLIER = 20


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions, window sizes and training hyperparameters.

    The vocabulary holds the top ``common_features`` by document frequency, plus up to ``telling_features``
    discriminative features. Their likelihood ratio threshold is set so that at most about ``chance_features`` would
    pass it by chance. Weaker features would only cause overfitting.
    """

    embedding_size: int = 8
    hidden_size: int = 8
    window_words: int = 48
    overlap_words: int = 8
    passage_windows: int = 16
    common_features: int = 500
    telling_features: int = 20_000
    chance_features: int = 150
    epochs: int = 12
    most_steps: int = 400
    step_bytes: int = 64 << 10
    learning_rate: float = 0.02
    seed: int = 7


class _Windows:
    """Overlapping windows over a batch of texts, encoded as word ids. Texts without words have no windows."""

    def __init__(self, texts: pa.Array, vocabulary: pd.Index, network: NetworkConfig):
        tokens = Tokens.of(texts)
        self.features = tokens.known_features(vocabulary)
        self._words = tokens.numbers
        self._size = network.window_words
        self.worded = np.flatnonzero(self._words.lengths)
        stride = self._size - network.overlap_words
        self.texts, self._starts, self._lengths = sliding_windows(
            self._words.offsets, self._size, stride
        )
        self.passages = sliding_windows(
            run_offsets(self.texts),
            network.passage_windows,
            -(-network.passage_windows // 2),
        )

    def blocks(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield batches of windows as (slice, word id per time step, mask of non-padding steps)."""
        for start in range(0, len(self._starts), _WINDOW_BATCH_SIZE):
            block = slice(start, start + _WINDOW_BATCH_SIZE)
            steps = np.arange(self._size)[:, None]
            yield block, self._words.values.take(
                self._starts[block] + steps, mode="clip"
            ), steps < self._lengths[block]


def _scatter_add(indices: np.ndarray, vectors: np.ndarray, size: int) -> np.ndarray:
    """Sum ``vectors`` by index into an array of ``size`` rows."""
    return np.stack(
        [np.bincount(indices, column, size) for column in vectors.T], axis=1
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier. Its size is bounded by ``network``, regardless of the training data."""

    network: NetworkConfig
    vocabulary: pd.Index
    embeddings: np.ndarray
    parameters: Parameters

    def _read(
        self, windows: _Windows, learning: bool = False
    ) -> Iterator[tuple[slice, np.ndarray, ForwardPass]]:
        word_vectors = sums(
            self.embeddings[windows.features.values], windows.features.offsets
        )
        for block, word_ids, mask in windows.blocks():
            yield block, word_ids, ForwardPass(
                self.parameters,
                word_vectors.take(word_ids, axis=0).mT,
                mask,
                learning=learning,
            )

    def _judge(
        self, forward_passes: Iterable[ForwardPass], windows: _Windows
    ) -> tuple[np.ndarray, Pooled, np.ndarray]:
        """Return the score, top-scoring passage and that passage's window indices for each text with words."""
        outputs = [
            (output.relevance, output.verdicts)
            for output in map(Pooled.per_window, forward_passes)
        ]
        per_window, (text_ids, starts, lengths) = (
            Pooled(*map(np.concatenate, zip(*outputs))),
            windows.passages,
        )
        top_passages = np.lexsort(
            (per_window.per_run(starts, lengths).verdicts, text_ids)
        )[run_offsets(text_ids)[1:] - 1]
        pooled = per_window.per_run(starts[top_passages], lengths[top_passages])
        return (
            sigmoid(pooled.verdicts + self.parameters["bias"]),
            pooled,
            concat_ranges(starts[top_passages], lengths[top_passages]),
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 for texts without words."""
        windows = _Windows(texts, self.vocabulary, self.network)
        scores = np.zeros(len(texts))
        if len(windows.worded):
            scores[windows.worded] = self._judge(
                (forward for _, _, forward in self._read(windows)), windows
            )[0]
        return scores

    def gradients(self, windows: _Windows, labels: np.ndarray) -> Parameters:
        """Compute the gradients of the summed cross-entropy loss with respect to the parameters and ``embeddings``."""
        forward_passes = list(self._read(windows, learning=True))
        scores, pooled, top_windows = self._judge(
            [forward for _, _, forward in forward_passes], windows
        )
        errors = scores - labels[windows.worded]
        text_ids = windows.worded.searchsorted(windows.texts)
        window_errors = np.bincount(
            top_windows, errors[text_ids[top_windows]], len(text_ids)
        )
        total_grads, grad_words = {"bias": errors.sum(keepdims=True)}, 0
        for block, word_ids, forward in forward_passes:
            attention = np.exp(
                np.minimum(forward.relevance - pooled.relevance[text_ids[block]], 0)
            )
            grad_logits = window_errors[block] * attention
            grad_relevance = grad_logits * (
                forward.verdicts - pooled.verdicts[text_ids[block]]
            )
            block_grads, grad_inputs = forward.gradients(grad_relevance, grad_logits)
            total_grads |= {
                name: total_grads.get(name, 0) + gradient
                for name, gradient in block_grads.items()
            }
            grad_words += _scatter_add(
                word_ids.ravel(),
                grad_inputs.mT.reshape(word_ids.size, -1),
                len(windows.features),
            )
        grad_features = grad_words[offsets_to_segment_ids(windows.features.offsets)]
        return total_grads | {
            "embeddings": _scatter_add(
                windows.features.values, grad_features, len(self.embeddings)
            )
        }

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        network: NetworkConfig = NetworkConfig(),
    ) -> "ToxicityModel":
        """Train on already shuffled texts with labels of 0 or 1."""
        rng = np.random.default_rng(network.seed)
        features = compute_label_association(texts, labels)
        min_ratio = 2 * np.log(1 + len(features) / network.chance_features)
        discriminative = features[features.ratio >= min_ratio].nlargest(
            network.telling_features, "ratio"
        )
        vocabulary = discriminative.index.union(
            features.nlargest(network.common_features, "documents").index
        )
        embeddings = rng.normal(
            0, 0.01, (len(vocabulary), network.embedding_size)
        ).astype(np.float32)
        embeddings[vocabulary.get_indexer(discriminative.index), 0] = (
            _INITIAL_WEIGHT_SCALE * discriminative.log_odds
        )
        parameters = init_parameters(network.embedding_size, network.hidden_size, rng)
        model = cls(network, vocabulary, embeddings, parameters)
        chunks = text_chunk_slices(texts, network.step_bytes)
        batches = [
            (_Windows(texts[chunk], vocabulary, network), labels[chunk])
            for chunk in chunks
        ]
        batches = [
            (windows, batch_labels)
            for windows, batch_labels in batches
            if len(windows.worded)
        ]
        order = np.concatenate(
            [rng.permutation(len(batches)) for _ in range(network.epochs)]
        )[: network.most_steps]
        optimizer = Adam(parameters)
        for step, batch_index in enumerate(order):
            gradients = model.gradients(*batches[batch_index])
            learning_rate = network.learning_rate * (1 - step / len(order))
            optimizer.step(gradients, learning_rate)
            embeddings -= (
                learning_rate
                * _EMBEDDING_LR_MULTIPLIER
                * gradients["embeddings"]
                / max(norm(gradients["embeddings"]), 1)
            )
        return model


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "toxic",
    sample_limit: SampleLimit = SampleLimit(),
    network: NetworkConfig = NetworkConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train a model on documents labeled 0 or 1, sampled up to ``sample_limit``. Features come from the text only.

    Null labels and blank texts are dropped, and duplicates count once. With no training data, scores stay near 0.5.
    """

    def fit(texts: pa.Array, sample_labels: np.ndarray) -> Parameters:
        model = ToxicityModel.fit(texts, sample_labels, network)
        return {
            "vocabulary": model.vocabulary.to_numpy(),
            "embeddings": model.embeddings,
            **model.parameters,
        }

    arrays = fit_on_executor(
        sample_rows(docs, labels, label_col, sample_limit, id_col, text_col), fit
    )
    return ToxicityModel(
        network, pd.Index(arrays.pop("vocabulary")), arrays.pop("embeddings"), arrays
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = 0.7,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, and an ``is_toxic`` flag for scores of at least ``threshold``.

    Texts are never truncated. Null texts and texts without words score 0. All rows are kept, including duplicates, and
    empty input produces empty output. Other columns pass through; those named like an output column are overwritten.
    """

    def score_batch(texts: pa.Array) -> dict:
        scores = model.score(texts)
        return {"toxicity": scores, "is_toxic": scores >= threshold}

    return expand_struct(
        docs,
        apply_text_kernel(
            score_batch,
            "toxicity DOUBLE, is_toxic BOOLEAN",
            text_col,
            _SCORE_BATCH_BYTES,
        ),
    )
