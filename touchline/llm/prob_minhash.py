"""Weighted word shingles, ProbMinHash signatures, and the probability Jaccard similarity the signatures estimate.

See Ertl, "ProbMinHash" (2020), and Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index of
Probability Distributions" (2018).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    mix64,
    offsets_to_segment_ids,
    run_offsets,
)
from touchline.llm.units import Words, window_starts

# Shingle hashes use 48 bits so that (row, shingle) packs into a single 64-bit sort key.
_SHINGLE_BITS = 48
_COLUMN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class Bags:
    """The sorted, distinct ``shingles`` of each text, with ``weights`` normalized to sum to one per text."""

    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "Bags":
        """Count lowercased shingles for up to 65,536 texts. A text with too few words becomes a single shingle."""
        words = Words(Ragged.of_texts(pc.utf8_lower(texts)))
        windows = window_starts(words, shingle_words)
        word_counts = np.diff(words.offsets)
        short_rows = np.flatnonzero(word_counts < shingle_words)
        short_hashes = np.zeros(len(short_rows), np.uint64)
        for i in range(shingle_words - 1):
            has_word = word_counts[short_rows] > i
            short_hashes[has_word] = mix64(
                short_hashes[has_word]
                + words.hashes[words.offsets[short_rows[has_word]] + i]
            )
        rows = np.concatenate(
            [offsets_to_segment_ids(windows.offsets), short_rows]
        ).astype(np.uint64)
        hashes = np.concatenate(
            [words.grams(shingle_words)[windows.values], short_hashes]
        )
        keys = np.sort(rows << _SHINGLE_BITS | hashes >> (64 - _SHINGLE_BITS))
        key_offsets = run_offsets(keys)
        rows, shingles = np.divmod(
            keys[key_offsets[:-1]], np.uint64(1 << _SHINGLE_BITS)
        )
        weights = np.diff(key_offsets) / np.maximum(windows.lengths, 1)[rows]
        return cls(
            shingles,
            weights,
            rows.searchsorted(np.arange(len(word_counts) + 1, dtype=np.uint64)),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def part(self, start_row: int, end_row: int) -> "Bags":
        """Return the bags from ``start_row`` (inclusive) to ``end_row`` (exclusive)."""
        start = self.offsets[start_row]
        end = self.offsets[end_row]
        return Bags(
            self.shingles[start:end],
            self.weights[start:end],
            self.offsets[start_row : end_row + 1] - start,
        )


def compute_signatures(bags: Bags, num_registers: int) -> np.ndarray:
    """Compute each bag's ProbMinHash signature: the shingle with the earliest arrival time in each register.

    Each shingle seeds a Poisson process whose rate is its weight, and each arrival is assigned to a random register.
    A shingle is pruned once its arrival time exceeds every register's minimum, since it can no longer update any.
    The probability that two bags collide in a register equals their probability Jaccard similarity.
    """
    min_times = np.full((len(bags), num_registers), np.inf)
    signatures = np.zeros((len(bags), num_registers), np.uint64)
    rows = offsets_to_segment_ids(bags.offsets)
    shingles = bags.shingles
    weights = bags.weights
    last_arrivals = np.zeros(len(shingles))
    num_draws = 0
    while len(shingles):
        draws = (
            np.arange(
                num_draws, num_draws + min(max(num_draws, 1), 64), dtype=np.uint64
            )
            + 1
        )
        random_bits = mix64(shingles + draws[:, None] * GOLDEN_RATIO_64)
        arrivals = (
            last_arrivals
            + np.cumsum(-np.log(((random_bits >> 24) + 0.5) / 2.0**40), axis=0)
            / weights
        )
        registers = rows * num_registers + (
            (random_bits & 0xFFFFFF) * num_registers >> 24
        ).astype(np.int64)
        np.minimum.at(min_times.ravel(), registers.ravel(), arrivals.ravel())
        is_min = arrivals == min_times.ravel()[registers]
        signatures.ravel()[registers[is_min]] = np.broadcast_to(shingles, is_min.shape)[
            is_min
        ]
        active = np.flatnonzero(arrivals[-1] < min_times.max(axis=1)[rows])
        rows = rows[active]
        shingles = shingles[active]
        weights = weights[active]
        last_arrivals = arrivals[-1][active]
        num_draws += len(draws)
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature, using a different seed per band."""
    keys = np.arange(1, num_bands + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    for register in signatures.reshape(len(signatures), num_bands, -1).transpose(
        2, 0, 1
    ):
        keys = mix64(keys + register)
    return keys.view(np.int64)


def probability_jaccard(x: Bags, y: Bags) -> float:
    """Compute the exact probability Jaccard similarity of two bags. Equals plain Jaccard if no shingle repeats."""
    y_indices = np.minimum(y.shingles.searchsorted(x.shingles), len(y.shingles) - 1)
    is_shared = y.shingles[y_indices] == x.shingles
    a = x.weights[is_shared]
    b = y.weights[y_indices[is_shared]]
    order = np.argsort(a / b)
    a, b = a[order], b[order]
    # max(x[j] / x[i], y[j] / y[i]) is the y term when shingle j has a lower weight ratio than i, otherwise the x term.
    return float(
        np.sum(1 / ((1 - np.cumsum(a)) / a + (1 - b.sum() + np.cumsum(b)) / b))
    )


def similarity_bounds(left: Bags, right: Bags) -> np.ndarray:
    """Compute an upper bound on the similarity of every left/right pair of bags. Exact if no shingle repeats.

    The bound is the similarity after merging all of a pair's shared shingles into one element, which cannot lower it.
    """
    shared_shingles = np.unique(left.shingles[np.isin(left.shingles, right.shingles)])
    left_overlap, right_overlap = np.zeros((2, len(left), len(right)))
    for start in range(0, len(shared_shingles), _COLUMN_BATCH_SIZE):
        x, y = (
            _to_dense_matrix(bags, shared_shingles[start : start + _COLUMN_BATCH_SIZE])
            for bags in (left, right)
        )
        left_overlap += x @ np.sign(y).T
        right_overlap += np.sign(x) @ y.T
    with np.errstate(divide="ignore"):
        return 1 / (1 / left_overlap + 1 / right_overlap - 1)


def _to_dense_matrix(bags: Bags, columns: np.ndarray) -> np.ndarray:
    in_range = np.flatnonzero(
        (bags.shingles >= columns[0]) & (bags.shingles <= columns[-1])
    )
    col_indices = columns.searchsorted(bags.shingles[in_range])
    is_match = columns[col_indices] == bags.shingles[in_range]
    matrix = np.zeros((len(bags), len(columns)), np.float32)
    matrix[
        offsets_to_segment_ids(bags.offsets)[in_range[is_match]], col_indices[is_match]
    ] = bags.weights[in_range[is_match]]
    return matrix
