"""Fixed-depth suffix arrays and a log-structured index that merges them in levels."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from touchline.llm.arrays import run_offsets

# Number of prefixes a merge scan materializes at a time from each side.
_SCANNED_AT_ONCE = 1 << 13


@dataclass(frozen=True)
class SuffixArray:
    """Suffix offsets into ``text``, sorted by their first ``depth`` bytes. These prefixes are unique."""

    text: np.ndarray
    starts: np.ndarray
    depth: int

    @classmethod
    def build(cls, text: np.ndarray, starts: np.ndarray, depth: int) -> "SuffixArray":
        """Sort the suffixes at ``starts`` (ascending), keeping only the first occurrence of each prefix."""
        prefixes = cls(text, starts, depth).prefixes(slice(None))
        order = np.argsort(prefixes, kind="stable")
        return cls(text, starts[order[run_offsets(prefixes[order])[:-1]]], depth)

    def __len__(self) -> int:
        return len(self.starts)

    def prefixes(self, part: slice) -> np.ndarray:
        """Return the first ``depth`` bytes of each suffix in the slice ``part``."""
        windows = np.ndarray(
            max(len(self.text) - self.depth + 1, 0),
            f"S{self.depth}",
            self.text,
            strides=(1,),
        )
        return windows[self.starts[part]]

    def scan(self, other: "SuffixArray") -> tuple[np.ndarray, np.ndarray]:
        """Merge-scan both arrays, returning each suffix's insertion index in ``other`` and whether it has a match."""
        ranks = np.full(len(self), len(other))
        found = np.zeros(len(self), bool)
        left_pos = right_pos = 0
        while left_pos < len(self) and right_pos < len(other):
            left = self.prefixes(slice(left_pos, left_pos + _SCANNED_AT_ONCE))
            right = other.prefixes(slice(right_pos, right_pos + _SCANNED_AT_ONCE))
            in_range = left[: left.searchsorted(right[-1:], "right")[0]]
            indices = right.searchsorted(in_range)
            ranks[left_pos : left_pos + len(in_range)] = right_pos + indices
            found[left_pos : left_pos + len(in_range)] = right[indices] == in_range
            left_pos += len(in_range)
            right_pos += len(right) if len(in_range) < len(left) else indices[-1]
        return ranks, found

    def without(self, other: "SuffixArray") -> "SuffixArray":
        """Return the suffixes whose prefix does not occur in ``other``."""
        return SuffixArray(self.text, self.starts[~self.scan(other)[1]], self.depth)

    def merged(self, newer: "SuffixArray") -> "SuffixArray":
        """Merge two arrays into one over their concatenated texts. They must not share any prefix."""
        starts = np.insert(
            self.starts, newer.scan(self)[0], newer.starts + len(self.text)
        )
        return SuffixArray(np.concatenate([self.text, newer.text]), starts, self.depth)


class SuffixArrayLevels:
    """A leveled index of all substrings seen so far. Level ``n``, if present, holds those new in ``2 ** n`` batches.

    Each batch is therefore scanned against O(log batches) arrays, and each suffix is merged O(log batches) times.
    Substrings in the ``older`` arrays also count as seen.
    """

    def __init__(self, depth: int, older: Sequence[SuffixArray] = ()):
        self.depth, self._older = depth, older
        self.arrays: dict[int, SuffixArray] = {}

    def add(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Index a batch and return a mask of the ``starts`` whose substring has been seen before."""
        batch = SuffixArray.build(text, starts, self.depth)
        for array in [*self._older, *self.arrays.values()]:
            batch = batch.without(array)
        is_duplicate = np.ones(len(text), bool)
        is_duplicate[batch.starts] = False
        level = 0
        while level in self.arrays:
            batch = self.arrays.pop(level).merged(batch)
            level = level + 1
        self.arrays[level] = batch
        return is_duplicate[starts]
