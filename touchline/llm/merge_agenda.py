"""BPE-style merging of adjacent symbols in score order, vectorised across segments."""

from heapq import heappop, heappush

import numpy as np
import pandas as pd

from touchline.llm.arrays import Ragged, lengths_to_offsets, chunk_slices

_NO_SYMBOL, _NO_PAIR = -1, -1
_NO_RANK = 1 << 30
_POSITION_MASK = 0xFFFFFFFF
# One heap pop costs as much as scanning this many entries in a vectorised pass.
_HEAP_COST = 1000
# Symbols per merge queue, small enough to fit in the CPU cache.
_AGENDA_SYMBOLS = 1 << 15


class MergeRules:
    """A lookup table of symbol-pair merges and their ranks. ``rules`` maps (left, right) to (merged, score)."""

    def __init__(self, rules: dict[tuple[int, int], tuple[int, float]]):
        self._numbers = {
            left << 32 | right: rule_id for rule_id, (left, right) in enumerate(rules)
        }
        self._index = pd.Index(list(self._numbers), np.int64)
        self.merged = np.array([*(symbol for symbol, _ in rules.values()), _NO_SYMBOL])
        self.ranks = np.append(
            np.unique([-score for _, score in rules.values()], return_inverse=True)[1],
            _NO_RANK,
        )

    def find(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
        """Look up the rule index for one pair or an array of pairs, returning ``_NO_PAIR`` where there is none."""
        keys = left << 32 | right
        return (
            self._index.get_indexer(keys)
            if isinstance(keys, np.ndarray)
            else self._numbers.get(keys, _NO_PAIR)
        )


class _MergeQueue:
    """A doubly linked list of symbols. Each has an entry, ``rank << 32 | position``, for its pair with the next."""

    def __init__(self, symbols: np.ndarray, rules: MergeRules):
        self.symbols, self._rules = symbols, rules
        positions = np.arange(len(symbols))
        self._next = np.roll(positions, -1)
        self._previous = np.roll(positions, 1)
        self._pairs = np.empty_like(positions)
        self.entries = np.empty_like(positions)
        self._schedule(positions)

    def _schedule(self, left: np.ndarray | int) -> None:
        self._pairs[left] = rule_ids = self._rules.find(
            self.symbols[left], self.symbols[self._next[left]]
        )
        self.entries[left] = self._rules.ranks[rule_ids] << 32 | left

    def merge(self, left: np.ndarray | int) -> tuple:
        """Merge the pair at one position, or one position per segment, and return the entries of the two new pairs."""
        right = self._next[left]
        predecessor = self._previous[left]
        self.symbols[left], self.symbols[right] = (
            self._rules.merged[self._pairs[left]],
            _NO_SYMBOL,
        )
        self.entries[right] = _NO_RANK << 32
        self._next[left] = successor = self._next[right]
        self._previous[successor] = left
        self._schedule(predecessor)
        self._schedule(left)
        return self.entries[predecessor], self.entries[left]


def _run_merges(segments: Ragged, rules: MergeRules) -> Ragged:
    """Apply the best-ranked merge of every segment in lockstep.

    Once only a few segments are still active, the remaining merges run from a heap, so a very long segment costs only
    O(n log n).
    """
    bounds = segments.offsets + np.arange(len(segments) + 1)
    queue = _MergeQueue(
        np.insert(segments.values.astype(np.int64), segments.offsets[1:], _NO_SYMBOL),
        rules,
    )
    while True:
        best = np.minimum.reduceat(queue.entries, bounds[:-1])
        best = best[best >> 32 != _NO_RANK]
        if len(best) * _HEAP_COST <= len(queue.entries):
            break
        queue.merge(best & _POSITION_MASK)
    heap = sorted(queue.entries[queue.entries >> 32 != _NO_RANK].tolist())
    while heap:
        entry = heappop(heap)
        if queue.entries[entry & _POSITION_MASK] == entry:
            for new_entry in map(int, queue.merge(entry & _POSITION_MASK)):
                if new_entry >> 32 != _NO_RANK:
                    heappush(heap, new_entry)
    remaining = np.flatnonzero(queue.symbols != _NO_SYMBOL)
    return Ragged(queue.symbols[remaining], remaining.searchsorted(bounds))


def merge_symbols(segments: Ragged, rules: MergeRules) -> Ragged:
    """Repeatedly merge each segment's highest-scoring pair, leftmost on ties, until no rule applies."""
    # Batch segments of similar length into one queue, because they finish at about the same time.
    order = np.argsort(segments.lengths)
    chunks = [
        slice(0, 0),
        *chunk_slices(lengths_to_offsets(segments.lengths[order]), _AGENDA_SYMBOLS),
    ]
    merged = [_run_merges(segments.take(order[chunk]), rules) for chunk in chunks]
    lengths = np.concatenate([part.lengths for part in merged])
    return Ragged(
        np.concatenate([part.values for part in merged]), lengths_to_offsets(lengths)
    ).take(np.argsort(order))
