"""NumPy helpers for ragged arrays stored in Arrow's layout: a flat values array plus offsets."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_GATHER_BATCH_SIZE = 1 << 18


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each sequence along the first axis. Empty sequences sum to zero."""
    dtype = (
        values.dtype
        if values.dtype.kind == "f" or values.dtype == np.uint64
        else np.int64
    )
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def chunk_slices(offsets: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Yield slices of consecutive sequences totalling at most ``max_elements``. A longer one gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(offsets.searchsorted(offsets[start] + max_elements, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sliding_windows(
    offsets: np.ndarray, size: int, stride: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each sequence into sliding windows of up to ``size`` elements, aligning the last window with its end.

    Returns the sequence index, start and length of every window. Empty sequences produce no windows.
    """
    lengths = np.diff(offsets)
    counts = (lengths > 0) - (-np.maximum(lengths - size, 0) // stride)
    segment_ids = offsets_to_segment_ids(lengths_to_offsets(counts))
    sizes = np.minimum(lengths, size)[segment_ids]
    return (
        segment_ids,
        offsets[segment_ids]
        + np.minimum(concat_ranges(0, counts) * stride, lengths[segment_ids] - sizes),
        sizes,
    )


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per group. Group ids and positions must be small non-negative integers.

    Returns the index of the first input span and the end of each merged span, ordered by group and start.
    """
    shift = group_ids.astype(np.int64) * (int(ends.max(initial=0)) + 1)
    order = np.argsort(shift + starts, kind="stable")
    running_max_end = np.maximum.accumulate((shift + ends)[order])
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = (shift + starts)[order[1:]] > running_max_end[:-1]
    first_indices = order[is_boundary[:-1]]
    return first_indices, running_max_end[is_boundary[1:]] - shift[first_indices]


@dataclass(frozen=True)
class Ragged:
    """A ragged array, where sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged byte array from an Arrow string or binary array without nulls."""
        texts = (
            texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        ).cast(pa.large_binary())
        if not len(texts):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        offsets = np.frombuffer(
            texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
        )
        return cls(
            np.frombuffer(texts.buffers()[2] or b"", np.uint8)[
                offsets[0] : offsets[-1]
            ],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array | list[list[int]]) -> "Ragged":
        """Build a ragged array from lists of 32-bit integers, treating null lists as empty."""
        lists = pa.array(lists, pa.list_(pa.int32()))
        return cls(
            np.asarray(lists.flatten()),
            lengths_to_offsets(lists.value_lengths().fill_null(0)),
        )

    @classmethod
    def of_slices(
        cls, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> "Ragged":
        """Build a ragged array by copying slices of ``values``, which may overlap."""
        offsets = lengths_to_offsets(lengths)
        parts = [
            values[concat_ranges(starts[chunk], lengths[chunk])]
            for chunk in chunk_slices(offsets, _GATHER_BATCH_SIZE)
        ]
        return cls(np.concatenate([values[:0], *parts]), offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of elements in each sequence."""
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the sequences at ``indices``, in that order."""
        starts = self.offsets[indices]
        return self.of_slices(self.values, starts, self.offsets[indices + 1] - starts)

    def joined(self, group_offsets: np.ndarray) -> "Ragged":
        """Concatenate the sequences within each group delimited by ``group_offsets``."""
        return Ragged(self.values, self.offsets[group_offsets])

    def to_binary(self) -> pa.Array:
        """Convert byte sequences to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        """Convert numeric sequences to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets, self.values)
