"""Vectorised name similarity, scored from 0 to 100 over batches of pairs.

The *ratio* is 200 * longest common subsequence (LCS) length / sum of lengths. The *partial ratio* is the best ratio of
the shorter string against a sliding window over the longer one, including partial overlaps at either end, so ``Lyon``
fully matches ``FC Lyon 09``. Two empty strings score 100, and a null always scores 0. LCS lengths are computed with the
bit-vector recurrence of Crochemore et al. (2001), using one machine word per pair.
"""

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType

from touchline.functions.batched import register_pickle_by_value

register_pickle_by_value(__name__)

# Letters per working array, kept small enough to fit in the CPU cache.
_CHUNK_LETTERS = 1 << 15
_NULL_INDEX = 0
# Empty strings are encoded as a code point that never occurs in valid text, so they match only each other.
_EMPTY_SENTINEL = chr(0xD800)


def _lcs_lengths(masks: Iterator[np.ndarray]) -> np.ndarray:
    """Compute LCS lengths from bitmasks of where each successive letter of one string occurs in the other."""
    first = next(masks)
    state = ~(first & -first)
    matched = np.empty_like(state)
    carried = np.empty_like(state)
    for mask in masks:
        np.bitwise_and(state, mask, out=matched)
        np.add(state, matched, out=carried)
        state -= matched
        state |= carried
    return np.bitwise_count(~state).astype(np.float32)


class TextComparator:
    """Two string columns, encoded so that any left row can be compared with any right row.

    Distinct strings are assigned ids in order of length, and each distinct pair is scored only once.
    """

    def __init__(self, left: pa.Array, right: pa.Array):
        encoded = pa.concat_arrays([left, right]).dictionary_encode()
        texts = [
            "",
            *(
                text or _EMPTY_SENTINEL
                for text in encoded.dictionary.to_numpy(zero_copy_only=False)
            ),
        ]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        length_order = np.argsort(lengths, kind="stable")
        self._lengths = lengths[length_order]
        self._starts = (lengths.cumsum() - lengths)[length_order]
        text_ids = np.argsort(length_order)[
            encoded.indices.fill_null(-1).to_numpy() + 1
        ]
        self._left, self._right = np.split(text_ids, [len(left)])
        self.left_lengths, self.right_lengths = np.split(
            self._lengths[text_ids].astype(np.float32), [len(left)]
        )

        # Concatenate all strings and map letters to ids starting at 1. The trailing 0 is padding that never matches.
        code_points = np.frombuffer(
            "".join(texts).encode("utf-32-le", "surrogatepass"), np.int32
        )
        letter_ids = np.cumsum(np.bincount(code_points, minlength=1) > 0)
        self._alphabet_size = letter_ids[-1] + 1
        self._spelling = np.append(letter_ids[code_points], 0)

    def ratio(self, left_rows: np.ndarray, right_rows: np.ndarray) -> np.ndarray:
        """Compute the ratio for each pair of rows."""
        return self._measure(self._whole_texts, left_rows, right_rows)

    def partial_ratio(
        self, left_rows: np.ndarray, right_rows: np.ndarray
    ) -> np.ndarray:
        """Compute the partial ratio for each pair of rows. Equal-length strings are compared in both directions."""
        return self._measure(self._sliding_either_way, left_rows, right_rows)

    def common_lengths(self, left_rows: np.ndarray) -> np.ndarray:
        """Compute LCS lengths between a small set of left rows (first axis) and every right row (second axis)."""
        mask_chunks, row_to_column = self._right_masks
        letters = self._letters(self._left[left_rows])
        lcs_chunks = [
            _lcs_lengths(masks.take(letter, axis=0) for letter in letters)
            for masks in mask_chunks
        ]
        return np.hstack(lcs_chunks).take(row_to_column, axis=1)

    @cached_property
    def _right_masks(self) -> tuple[list[np.ndarray], np.ndarray]:
        text_ids, row_to_column = np.unique(self._right, return_inverse=True)
        return [
            self._masks(text_ids[chunk]) for chunk in self._chunks(text_ids)
        ], row_to_column

    def _chunks(self, text_ids: np.ndarray) -> Iterator[slice]:
        """Split sorted text ids into chunks of similar length, so that one long string does not inflate the padding."""
        lengths, start = self._lengths[text_ids], 0
        while start < len(text_ids):
            width = max(16, 1 << int(lengths[start] - 1).bit_length())
            end = min(
                start + 1 + _CHUNK_LETTERS // width,
                np.searchsorted(lengths, width, side="right"),
            )
            yield slice(start, end)
            start = end

    def _letters(self, text_ids: np.ndarray) -> np.ndarray:
        """Return zero-padded letter ids, indexed by (position, text)."""
        positions = np.arange(max(self._lengths[text_ids].max(), 1))[:, None]
        return self._spelling[
            np.where(
                positions < self._lengths[text_ids],
                self._starts[text_ids] + positions,
                -1,
            )
        ]

    def _masks(self, text_ids: np.ndarray) -> np.ndarray:
        """Build bitmasks indexed by (letter, text), with a bit set at each position where the letter occurs."""
        letters = self._letters(text_ids)
        columns = np.arange(len(text_ids))
        masks = np.zeros(
            (self._alphabet_size, len(text_ids)),
            np.min_scalar_type((1 << len(letters)) - 1),
        )
        for position, letter in enumerate(letters):
            masks[letter, columns] |= 1 << position
        masks[0] = 0
        return masks

    def _paired_masks(self, short: np.ndarray, long: np.ndarray) -> np.ndarray:
        """Return bitmasks of where each letter of ``long`` occurs in ``short``, indexed by (position, pair)."""
        text_ids, pair_to_column = np.unique(short, return_inverse=True)
        return self._masks(text_ids)[self._letters(long), pair_to_column]

    def _measure(
        self, scorer: Callable, left_rows: np.ndarray, right_rows: np.ndarray
    ) -> np.ndarray:
        left = self._left[left_rows]
        right = self._right[right_rows]
        count = len(self._lengths)
        pairs, row_to_pair = np.unique(
            np.maximum(left, right) * count + np.minimum(left, right),
            return_inverse=True,
        )
        long, short = np.divmod(pairs, count)
        scores = np.where(short == _NULL_INDEX, 0.0, 100.0)
        unequal = np.flatnonzero((short != long) & (short != _NULL_INDEX))
        for chunk in self._chunks(long[unequal]):
            scores[unequal[chunk]] = scorer(short[unequal[chunk]], long[unequal[chunk]])
        return scores[row_to_pair]

    def _whole_texts(self, short: np.ndarray, long: np.ndarray) -> np.ndarray:
        lcs = _lcs_lengths(iter(self._paired_masks(short, long)))
        return 200.0 * lcs.astype(float) / (self._lengths[short] + self._lengths[long])

    def _sliding(self, short: np.ndarray, long: np.ndarray) -> np.ndarray:
        width = self._lengths[short]
        length = self._lengths[long]
        masks, steps = self._paired_masks(short, long), max(width.max(), 1)
        starts = np.arange(1 - steps, len(masks))[:, None]
        padding = np.zeros((steps - 1, len(short)), masks.dtype)
        masks = np.concatenate([padding, masks, padding])
        lcs = _lcs_lengths(
            masks[step : step + len(starts)] * (step < width) for step in range(steps)
        )
        overlap = np.minimum(starts + width, length) - np.maximum(starts, 0)
        return (200.0 * lcs.astype(float) / np.maximum(width + overlap, 1)).max(axis=0)

    def _sliding_either_way(self, short: np.ndarray, long: np.ndarray) -> np.ndarray:
        best = self._sliding(short, long)
        same_length = self._lengths[short] == self._lengths[long]
        if same_length.any():
            best[same_length] = np.maximum(
                best[same_length], self._sliding(long[same_length], short[same_length])
            )
        return best


SimilarityMeasure = Callable[[TextComparator, np.ndarray, np.ndarray], np.ndarray]


def similarity(
    measure: SimilarityMeasure, left: Column | str, right: Column | str
) -> Column:
    """Score two string columns with ``TextComparator.ratio`` or ``TextComparator.partial_ratio``."""

    def compare(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        rows = np.arange(len(left_texts))
        return pa.array(measure(TextComparator(left_texts, right_texts), rows, rows))

    return arrow_udf(compare, DoubleType())(left, right)


def similarity_to_each(
    measure: SimilarityMeasure, text: Column | str, candidates: Column | str
) -> Column:
    """Score a string against each element of a non-null array with ``measure``, returning an array of scores."""

    def compare_with_each(texts: pa.Array, candidate_lists: pa.Array) -> pa.Array:
        sizes = candidate_lists.value_lengths().to_numpy()
        parent_rows = np.repeat(np.arange(len(sizes)), sizes)
        scores = measure(
            TextComparator(texts, candidate_lists.flatten()),
            parent_rows,
            np.arange(len(parent_rows)),
        )
        return pa.ListArray.from_arrays(
            np.append(0, sizes.cumsum()).astype(np.int32), scores
        )

    return arrow_udf(compare_with_each, ArrayType(DoubleType()))(text, candidates)
