"""Approximate passage matching within an edit budget, using a q-gram filter over diagonal bands and banded alignment.

A passage of ``m`` characters shares at least ``m + 1 - q * (k + 1)`` q-grams with any text within ``k`` edits of it
(the q-gram lemma), and its alignment lies on ``k + 1`` adjacent diagonals. Counting shared q-grams in a sliding window
over overlapping diagonal bands therefore has no false negatives. See Rasmussen, Stoye and Myers, "Efficient q-Gram
Filters for Finding All e-Matches over a Given Length" (2006).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.arrays import (
    Ragged,
    merge_spans,
    lengths_to_offsets,
    offsets_to_segment_ids,
    chunk_slices,
    concat_ranges,
    run_offsets,
)
from touchline.llm.units import is_space

# Separator between texts: a Unicode noncharacter that never matches a character in a passage.
_GAP = "\uffff"
_MULTIPLIER = np.uint32(0x9E3779B1)
_HITS_AT_ONCE = 1 << 20
_ALIGNED_AT_ONCE = 2048
# Tile size: the number of consecutive passage start positions processed together in one band.
_TILE = 64


@dataclass(frozen=True)
class MatchRule:
    """Contamination criteria: a text must match a passage of an item with at most ``error_rate`` edits per character.

    A passage is any substring of an item with at least ``passage_chars`` characters. The default is the length of
    thirteen short words. A shorter item is treated as a single passage. An item shorter than ``quotable_chars``, such
    as the answer "B", occurs in nearly every text by chance, so it only counts when it matches the entire text.
    ``gram_chars`` affects performance only, not the result.
    """

    passage_chars: int = 56
    error_rate: float = 0.1
    gram_chars: int = 8
    quotable_chars: int = 5

    def budget(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum number of edits allowed in a passage of the given length."""
        return np.floor(length * self.error_rate + 1e-9).astype(np.int64)

    def gram_size(self, length: np.ndarray) -> np.ndarray:
        """Return a q that leaves at least one q-gram intact. Smaller sizes are powers of two to limit their number."""
        max_q = np.maximum(length // (self.budget(length) + 1), 1)
        return np.where(
            max_q >= self.gram_chars,
            self.gram_chars,
            1 << np.log2(max_q).astype(np.int64),
        )

    def lengths(self) -> np.ndarray:
        """Return the passage lengths to search: the shortest for each edit budget, below twice ``passage_chars``.

        If a longer passage is within the error rate, so is at least one of its halves.
        """
        lengths = np.arange(self.passage_chars, 2 * self.passage_chars)
        return lengths[run_offsets(self.budget(lengths))[:-1]]


def _normalise_texts(
    texts: pa.Array, gap: int, grid: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate the texts as lowercase code points separated by gaps, collapsing each whitespace run to one space.

    Gaps are padded so that each text starts at a multiple of ``grid``, making its bands independent of adjacent texts.
    Also returns the offsets of each code point and of each text's start before whitespace was collapsed.
    """
    lowered = pc.utf8_lower(texts)
    codes = np.frombuffer(
        (_GAP * gap).join(["", *lowered.to_pylist(), ""]).encode("utf-32-le"), np.uint32
    )
    space_mask = is_space(codes)
    raw_offsets = np.flatnonzero(~(space_mask & np.roll(space_mask, 1)))
    starts = gap + lengths_to_offsets(np.asarray(pc.utf8_length(lowered)) + gap)
    boundaries = raw_offsets.searchsorted(starts)
    pad_positions = np.repeat(boundaries, -np.diff(boundaries, prepend=0) % grid)
    raw_offsets = np.insert(raw_offsets, pad_positions, raw_offsets[pad_positions - 1])
    return (
        np.where(space_mask, np.uint32(0x20), codes)[raw_offsets],
        raw_offsets,
        starts,
    )


def _iter_alignment_batches(columns: np.ndarray) -> Iterator[np.ndarray]:
    return (
        columns[:, i : i + _ALIGNED_AT_ONCE]
        for i in range(0, columns.shape[1], _ALIGNED_AT_ONCE)
    )


def _merge_overlapping_spans(span_batches: Iterable[np.ndarray]) -> np.ndarray:
    """Merge each item's overlapping spans, keeping the minimum edit count. Rows are item, start, end and edits."""
    spans = np.concatenate([np.empty((4, 0), np.int64), *span_batches], axis=1)
    items, starts, ends, edits = spans[:, np.lexsort((spans[1], spans[0]))]
    first_idx, ends = merge_spans(items, starts, ends)
    return np.stack(
        [
            items[first_idx],
            starts[first_idx],
            ends,
            np.minimum.reduceat(edits, first_idx),
        ]
    )


class _QGramIndex(NamedTuple):
    """Inverted q-gram index: a posting list id per hash slot (0 if empty), the postings, and minimum hits per match."""

    q: int
    lists: np.ndarray
    postings: Ragged
    fewest: int


def _collapse_whitespace(text: str, max_splits: int) -> bytes:
    return b" ".join(text.encode().split(maxsplit=max_splits))


class PassageIndex:
    """Positional q-gram index of benchmark items. Its tables are built lazily in the first task that needs them."""

    def __init__(
        self, item_ids: Iterable[int | None], texts: pa.Array, rule: MatchRule
    ):
        self.rule = rule
        self._item_ids = pa.array(item_ids, pa.int64())
        self._longest = int(rule.lengths()[-1])
        self._most_edits = int(rule.budget(self._longest))
        self._band_bits = self._most_edits.bit_length()
        # Bands overlap by the maximum edit budget, so every alignment is fully contained in one band.
        self._width = (1 << self._band_bits) + self._most_edits
        texts = pc.ascii_trim_whitespace(pc.replace_substring(texts, _GAP, ""))
        self._codes, raw_offsets, starts = _normalise_texts(
            texts, 1, 1 << self._band_bits
        )
        self._starts = raw_offsets.searchsorted(starts[:-1])
        self._ends = raw_offsets.searchsorted(starts[1:] - 1)
        self._is_quotable = self._ends - self._starts >= max(rule.quotable_chars, 1)
        # One row per searched passage length, one column per item.
        self._lengths = np.minimum(rule.lengths()[:, None], self._ends - self._starts)
        self._budgets = rule.budget(self._lengths)
        self._slot_bits = min(math.ceil(math.log2(len(self._codes) + 1)) + 6, 24)

    def _slots(self, codes: np.ndarray, q: int) -> np.ndarray:
        """Hash the q-gram at each position. Collisions can only increase hit counts, so no match is missed."""
        n_grams = max(len(codes) - q + 1, 0)
        hashes = np.zeros(n_grams, np.uint32)
        for offset in range(q):
            hashes += codes[offset : offset + n_grams]
            hashes *= _MULTIPLIER
        return hashes >> (32 - self._slot_bits)

    def _needed(self, items: np.ndarray, q: int) -> np.ndarray:
        """Return the minimum number of shared q-grams required by the lemma, per passage length and item."""
        return self._lengths[:, items] + 1 - q * (self._budgets[:, items] + 1)

    def _table(self, items: np.ndarray, q: int) -> _QGramIndex:
        positions = concat_ranges(
            self._starts[items], self._ends[items] - self._starts[items] - q + 1
        ).astype(np.int32)
        slots = self._slots(self._codes, q)[positions]
        order = np.argsort(slots)
        runs = run_offsets(slots[order])
        list_ids = np.zeros(1 << self._slot_bits, np.min_scalar_type(len(runs)))
        list_ids[slots[order[runs[:-1]]]] = np.arange(1, len(runs))
        return _QGramIndex(
            q,
            list_ids,
            Ragged(positions[order], np.append(0, runs)),
            int(self._needed(items, q).min()),
        )

    @cached_property
    def _tables(self) -> list[_QGramIndex]:
        """Indexes for each q. Short items are indexed separately so their low hit threshold does not weaken others."""
        is_short = self._ends - self._starts < self.rule.passage_chars
        keys = (
            2 * self.rule.gram_size(self._lengths).min(axis=0) + is_short
        ) * self._is_quotable
        return [
            self._table(np.flatnonzero(keys == key), key // 2)
            for key in np.unique(keys).tolist()
            if key
        ]

    @cached_property
    def _unquotable(self) -> dict[bytes, list[int]]:
        items_by_text = {}
        for item in np.flatnonzero(~self._is_quotable & (self._ends > self._starts)):
            item_text = (
                self._codes[self._starts[item] : self._ends[item]]
                .tobytes()
                .decode("utf-32-le")
            )
            items_by_text.setdefault(item_text.encode(), []).append(item)
        return items_by_text

    def _whole_texts(self, texts: pa.Array) -> np.ndarray:
        """Match entire texts against items shorter than ``quotable_chars``. Rows are text, item, start, end, edits."""
        matches = [
            (row, item, 0, len(text), 0)
            for row, text in enumerate(
                pc.utf8_lower(texts).to_pylist() if self._unquotable else ()
            )
            for item in self._unquotable.get(
                _collapse_whitespace(text, self.rule.quotable_chars), ()
            )
        ]
        return np.array(matches, np.int64).reshape(-1, 5).T

    def _hits(self, codes: np.ndarray, table: _QGramIndex) -> Iterator[np.ndarray]:
        """Yield sorted ``band << 32 | item position`` keys of shared q-grams, in chunks overlapping by one match."""
        list_ids = table.lists.take(self._slots(codes, table.q))
        postings = table.postings
        text_positions = np.flatnonzero(list_ids)
        list_starts = postings.offsets[list_ids[text_positions]]
        counts = postings.offsets[1:][list_ids[text_positions]] - list_starts
        for chunk in chunk_slices(lengths_to_offsets(counts), _HITS_AT_ONCE):
            chunk = slice(chunk.start, chunk.stop + self._longest + self._most_edits)
            item_positions = postings.values[
                concat_ranges(list_starts[chunk], counts[chunk])
            ]
            diagonals = (
                np.repeat(text_positions[chunk] + len(self._codes), counts[chunk])
                - item_positions
            )
            keys = diagonals >> self._band_bits << 32 | item_positions
            in_overlap = diagonals & ((1 << self._band_bits) - 1) < self._most_edits
            yield np.sort(np.concatenate([keys, keys.compress(in_overlap) - (1 << 32)]))

    def _crowded_tiles(self, hits: np.ndarray, table: _QGramIndex) -> np.ndarray:
        """Return tiles covering every passage that meets the hit threshold. Rows are band, item and tile start."""
        window_ends = hits[table.fewest - 1 :]
        first_hits = np.flatnonzero(
            window_ends - hits[: len(window_ends)] < self._longest
        )
        items = self._ends.searchsorted(hits[first_hits] & 0xFFFFFFFF)
        last_hits = first_hits + self._needed(items, table.q) - 1
        # How far a passage can start before its first hit and still contain the last required hit.
        slack = (
            self._lengths[:, items]
            - table.q
            - (hits.take(last_hits, mode="clip") - hits[first_hits])
        )
        slack = slack.max(axis=0, where=last_hits < len(hits), initial=-1)
        keys, items, slack = (
            array[slack >= 0] for array in (hits[first_hits], items, slack)
        )
        bands, positions = keys >> 32, keys & 0xFFFFFFFF
        starts = np.maximum(positions - slack, self._starts[items])
        first_idx, ends = merge_spans(
            offsets_to_segment_ids(run_offsets(bands, items)), starts, positions + 1
        )
        tile_counts = -((starts[first_idx] - ends) // _TILE)
        first_idx = np.repeat(first_idx, tile_counts)
        return np.stack(
            [
                bands[first_idx],
                items[first_idx],
                starts[first_idx] + _TILE * concat_ranges(0, tile_counts),
            ]
        )

    def _origins(self, bands: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Map item positions to text positions along the lowest diagonal of each band."""
        return (bands << self._band_bits) - len(self._codes) + starts

    def _candidates(self, codes: np.ndarray, tiles: np.ndarray) -> np.ndarray:
        """Return the passages in the tiles that also satisfy the lemma for 4-grams. Rows are band, item and start.

        A few common words can meet the threshold for long q-grams but not for 4-grams, so this avoids aligning those
        false positives. Only the low byte of each character is compared, which can only increase the counts.
        """
        bands, items, starts = tiles
        offsets = np.arange(_TILE + self._longest + self._width)[:, None]
        text_bytes = codes.take(
            self._origins(bands, starts) + offsets, mode="clip"
        ).astype(np.uint8)
        item_bytes = self._codes.take(
            starts + offsets[: -self._width], mode="clip"
        ).astype(np.uint8)
        is_shared = np.zeros((len(item_bytes) - 2, len(items)), bool)
        for diagonal in range(self._width):
            char_matches = (
                text_bytes[diagonal : diagonal + len(item_bytes)] == item_bytes
            )
            bigram_matches = char_matches[:-1] & char_matches[1:]
            is_shared[1:] |= bigram_matches[:-2] & bigram_matches[2:]
        has_min_hits = is_shared.sum(axis=0) >= self._needed(items, 4).min(axis=0)
        (bands, items, starts), cum_hits = tiles[:, has_min_hits], is_shared[
            :, has_min_hits
        ].cumsum(axis=0)
        ends = offsets[:_TILE, None] + self._lengths[:, items]
        counts = (
            cum_hits[np.maximum(ends - 3, offsets[:_TILE, None]), np.arange(len(items))]
            - cum_hits[:_TILE, None]
        )
        shifts, tile = (
            ((counts >= self._needed(items, 4)) & (starts + ends <= self._ends[items]))
            .any(axis=1)
            .nonzero()
        )
        return np.stack([bands[tile], items[tile], starts[tile] + shifts])

    def _align(self, codes: np.ndarray, candidates: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each passage's best banded alignment if within the edit budget. Rows are item, start, end and edits."""
        (bands, items, starts), width = candidates, self._width
        origins = self._origins(bands, starts)
        lengths = self._lengths[:, items]
        lengths = lengths * (starts + lengths <= self._ends[items])
        text = codes.take(
            origins + np.arange(self._longest + width)[:, None], mode="clip"
        )
        # Each dynamic programming cell encodes edits * width + the starting diagonal of its alignment.
        edit_cost = np.min_scalar_type((self._longest + width) * width).type(width)
        cells = np.repeat(
            np.arange(width, dtype=edit_cost.dtype)[:, None], len(items), axis=1
        )
        for length in range(1, lengths.max() + 1):
            mismatches = text[length - 1 : length - 1 + width] != self._codes.take(
                starts + length - 1, mode="clip"
            )
            next_cells = cells + mismatches * edit_cost
            np.minimum(next_cells[:-1], cells[1:] + edit_cost, out=next_cells[:-1])
            cells = next_cells
            for insertions in (1 << bit for bit in range(self._band_bits)):
                np.minimum(
                    cells[insertions:],
                    cells[:-insertions] + insertions * edit_cost,
                    out=cells[insertions:],
                )
            if len(completed := np.flatnonzero((lengths == length).any(axis=0))):
                edits, start_diagonals = np.divmod(
                    cells[:, completed].min(axis=0), width
                )
                ends = origins[completed] + length + cells[:, completed].argmin(axis=0)
                alignments = np.stack(
                    [
                        items[completed],
                        origins[completed] + start_diagonals,
                        ends,
                        edits,
                    ]
                )
                yield alignments[:, edits <= self.rule.budget(length)]

    def search(self, texts: pa.Array) -> dict:
        """Return the merged spans matching each item in each text, with the minimum passage edit count per span."""
        # The gap is wide enough that no alignment within the edit budget can reach its midpoint.
        gap = 2 * self._most_edits + 1
        codes, raw_offsets, text_starts = _normalise_texts(
            texts, gap, 1 << self._band_bits
        )
        items, starts, ends, edits = _merge_overlapping_spans(
            _merge_overlapping_spans(self._align(codes, candidates))
            for table in self._tables
            for hits in self._hits(codes, table)
            for tiles in _iter_alignment_batches(self._crowded_tiles(hits, table))
            for candidates in _iter_alignment_batches(self._candidates(codes, tiles))
        )
        rows = text_starts.searchsorted(raw_offsets[(starts + ends) // 2], "right") - 1
        starts = np.maximum(raw_offsets[starts] - text_starts[rows], 0)
        ends = np.minimum(
            raw_offsets[ends - 1] + 1 - text_starts[rows],
            np.diff(text_starts)[rows] - gap,
        )
        spans = np.hstack(
            [[rows, items, starts, ends, edits], self._whole_texts(texts)]
        )
        rows, items, starts, ends, edits = spans[:, np.argsort(spans[0], kind="stable")]
        fields = [self._item_ids.take(items), starts, ends, edits]
        matches = pa.StructArray.from_arrays(
            fields, ["item_id", "start", "end", "edits"]
        )
        return {
            "matches": pa.ListArray.from_arrays(
                rows.searchsorted(np.arange(len(texts) + 1)), matches
            )
        }
