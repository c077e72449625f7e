"""Fuzzy matching of (name, club) pairs to provider rows within a bounded tile, using a letter-count index.

The longest common subsequence (LCS) of two names is at most the number of letters they share. With each name's letter
counts packed into one machine word, that number takes two instructions to compute. The index has three levels. Each
gives an upper bound on the score, and a pair is pruned if the bound is below the player's *floor*, the best score
found so far:

1. A *node* groups a few similar-length names from one club. It holds the club's bound and each letter's maximum count.
2. Each name in the node is bounded by its own letter counts.
3. Only then are the two names compared letter by letter.

The few remaining pairs are scored exactly, highest upper bound first.
"""

from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.functions.batched import register_pickle_by_value, rebatch_to_tables
from touchline.functions.similarity import TextComparator

register_pickle_by_value(__name__)

NAME_WEIGHT = 0.7
CLUB_WEIGHT = 0.3
SCORE_DECIMALS = 6

# Search metrics: the number of pairs evaluated at each index level (nodes, letter counts, names).
EFFORT = ("nodes_bounded", "names_bounded", "names_compared")
WINNER_SCHEMA = f"name STRING, club STRING, row_id BIGINT, last_tie BIGINT, match_score DOUBLE, {' BIGINT, '.join(EFFORT)} BIGINT"

NODE_NAMES = 48
# Tolerance for single-precision bounds and score rounding, so that a potential best match is never pruned.
_SLACK = 1e-3
_NODES_AT_ONCE = 64
_WAITING_PAIRS = 1 << 18
_HEAD_LETTERS = 32
# Pairs are scored in passes, bucketed by the gap to their player's highest upper bound. Each pass raises the floors.
_WAVES = (1, 6, np.inf)


def _to_code_points(names: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated code points of all names, the name index of each code point, and the name lengths."""
    lengths = np.asarray(pc.utf8_length(names))
    code_points = np.frombuffer(
        "".join(names.to_numpy(zero_copy_only=False)).encode("utf-32-le"), np.int32
    )
    return code_points, np.repeat(np.arange(len(names)), lengths), lengths


class LetterCounts(NamedTuple):
    """Per-name bitset of the 64 most frequent (letter, occurrence) tokens; ``other`` counts the remaining letters."""

    bits: np.ndarray
    other: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, names: pa.Array) -> "LetterCounts":
        """Build letter counts from an array of non-null names."""
        code_points, name_ids, lengths = _to_code_points(names)
        keys = np.sort(name_ids << 32 | code_points)
        positions = np.arange(len(code_points))
        occurrences = positions - np.maximum.accumulate(
            np.where(np.diff(keys, prepend=-1), positions, 0)
        )
        tokens = keys << 32 | occurrences
        unique_tokens, counts = np.unique_counts(tokens)
        token_bits = np.zeros(len(unique_tokens), np.uint64)
        most_frequent = np.argsort(-counts)[:64]
        token_bits[most_frequent] = 1 << np.arange(len(most_frequent), dtype=np.uint64)
        bits = np.zeros(len(names), np.uint64)
        np.add.at(bits, name_ids, token_bits[unique_tokens.searchsorted(tokens)])
        return cls(
            bits,
            (lengths - np.bitwise_count(bits)).astype(np.float32),
            lengths.astype(np.float32),
        )

    def take(self, rows: np.ndarray | slice) -> "LetterCounts":
        """Select the letter counts of the given rows."""
        return LetterCounts(self.bits[rows], self.other[rows], self.lengths[rows])

    def envelopes(self, starts: np.ndarray) -> "LetterCounts":
        """Return the maximum letter counts and length of each group of names, given the groups' start offsets."""
        maxima = (
            np.maximum.reduceat(values, starts) for values in (self.other, self.lengths)
        )
        return LetterCounts(np.bitwise_or.reduceat(self.bits, starts), *maxima)

    def in_common(self, others: "LetterCounts") -> np.ndarray:
        """Return an upper bound on the letters shared by each of these names (first axis) and each of ``others``."""
        common = np.minimum(self.other[:, None], others.other)
        common += np.bitwise_count(self.bits[:, None] & others.bits)
        return common


class _EncodedNames:
    """Names encoded for fast bit-parallel LCS comparison of arbitrary pairs.

    Only the low byte of each prefix letter is stored and the rest is assumed to match, so results are upper bounds.
    """

    def __init__(self, players: pa.Array, candidates: pa.Array):
        (prefixes, self._asked_lengths), (self._offered, self._offered_lengths) = map(
            self._heads, (players, candidates)
        )
        self._masks = np.zeros((len(players), 256), np.uint32)
        for pos, letters in enumerate(prefixes):
            self._masks[np.arange(len(players)), letters] |= (
                pos < self._asked_lengths
            ).astype(np.uint32) << pos

    @staticmethod
    def _heads(names: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        code_points, _, lengths = _to_code_points(
            pc.utf8_slice_codeunits(names, 0, _HEAD_LETTERS)
        )
        prefixes = np.zeros((_HEAD_LETTERS, len(names)), np.uint8)
        prefixes.T[np.arange(_HEAD_LETTERS) < lengths[:, None]] = code_points
        return prefixes, np.asarray(pc.utf8_length(names))

    def ceilings(self, players: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return an upper bound on each pair's weighted name score. A pair stops updating at its candidate's end."""
        player_lens = self._asked_lengths[players]
        candidate_lens = self._offered_lengths[candidates]
        order = np.argsort(
            np.minimum(candidate_lens, _HEAD_LETTERS).astype(np.uint8), kind="stable"
        )
        offsets = players[order] << 8
        columns = candidates[order]
        unmatched = np.full(len(order), 2**32 - 1, np.uint32)
        for letters, start in zip(
            self._offered,
            candidate_lens[order].searchsorted(range(_HEAD_LETTERS), "right"),
        ):
            state = unmatched[start:]
            matched = state & self._masks.take(
                offsets[start:] + letters.take(columns[start:])
            )
            np.bitwise_or(state + matched, state - matched, out=state)
        common = np.maximum(
            np.maximum(player_lens, candidate_lens) - _HEAD_LETTERS, 0.0
        )
        common[order] += np.bitwise_count(~unmatched)
        return _weighted_ratio(
            common, (player_lens + candidate_lens).astype(float), NAME_WEIGHT
        )


def _weighted_ratio(common: np.ndarray, total: np.ndarray, weight: float) -> np.ndarray:
    """Compute the weighted ratio in place. The epsilon avoids division by zero, so empty strings score 0."""
    common *= 200 * weight
    total += 1e-9
    return np.divide(common, total, out=common)


class _TileSearch:
    """Branch-and-bound search of one tile. Candidates must be sorted by club and name length."""

    def __init__(
        self, players: pa.RecordBatch, candidates: pa.RecordBatch, known_from: float
    ):
        self._name_ceiling = known_from * NAME_WEIGHT
        self._names = TextComparator(candidates["match"], players["name"])
        self._clubs = TextComparator(candidates["match_club"], players["club"])
        self._spellings = _EncodedNames(players["name"], candidates["match"])
        counts = LetterCounts.of(
            pa.concat_arrays([players["name"], candidates["match"]])
        )
        self._asked = counts.take(slice(len(players)))
        self._offered = counts.take(slice(len(players), None))
        club_ids = (
            candidates["match_club"]
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )
        self._starts = np.flatnonzero(
            (np.arange(len(club_ids)) - club_ids.searchsorted(club_ids)) % NODE_NAMES
            == 0
        )
        self._nodes, self._ends = self._offered.envelopes(self._starts), np.append(
            self._starts[1:], len(club_ids)
        )
        self._floors = players["floor"].to_numpy() - _SLACK
        self.effort = dict.fromkeys(EFFORT, 0)

    def _node_ceilings(self, nodes: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return upper bounds by (node, player) on the club score and on the score of names not already in the floors.

        The club bound holds because a window of a club name has no longer LCS with the other club than the full name
        does, and is at least as long as that LCS.
        """
        starts = self._starts[nodes]
        clubs = self._clubs
        envelopes = self._nodes.take(nodes)
        common = clubs.common_lengths(starts)
        lengths = (
            np.minimum.outer(clubs.left_lengths[starts], clubs.right_lengths) + common
        )
        club_bounds = _weighted_ratio(common, lengths, CLUB_WEIGHT)
        common = np.minimum(
            envelopes.in_common(self._asked), envelopes.lengths[:, None]
        )
        lengths = (
            np.maximum(common, self._offered.lengths[starts, None])
            + self._asked.lengths
        )
        self.effort["nodes_bounded"] += common.size
        return club_bounds, np.minimum(
            _weighted_ratio(common, lengths, NAME_WEIGHT), self._name_ceiling
        )

    def _hopeful_pairs(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (candidates, players, club bounds, shared bit counts) per node for pairs that may reach the floor."""
        for offset in range(0, len(self._starts), _NODES_AT_ONCE):
            nodes = slice(offset, offset + _NODES_AT_ONCE)
            club_bounds, name_bounds = self._node_ceilings(nodes)
            for start, end, club_bound, name_bound in zip(
                self._starts[nodes], self._ends[nodes], club_bounds, name_bounds
            ):
                players = np.flatnonzero(club_bound + name_bound >= self._floors)
                node_counts = self._offered.take(slice(start, end))
                player_counts = self._asked.take(players)
                per_letter = (
                    self._floors[players].astype(np.float32) - club_bound[players]
                ) / (200 * NAME_WEIGHT)
                min_common = node_counts.lengths[:, None] * per_letter
                min_common += player_counts.lengths * per_letter - np.minimum(
                    player_counts.other, node_counts.other.max()
                )
                common = np.bitwise_count(
                    node_counts.bits[:, None] & player_counts.bits
                )
                rows, columns = np.divmod(
                    np.flatnonzero(common >= min_common), max(len(players), 1)
                )
                self.effort["names_bounded"] += min_common.size
                yield start + rows, players[columns], club_bound[
                    players[columns]
                ], common[rows, columns]

    def _waves(self, players: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
        """Yield pair indices per pass, each player's highest bounds first, pruning against the latest floors."""
        active = np.flatnonzero(bounds >= self._floors[players])
        max_bounds = np.zeros(len(self._floors), bounds.dtype)
        np.maximum.at(max_bounds, players[active], bounds[active])
        buckets = np.searchsorted(_WAVES, max_bounds[players[active]] - bounds[active])
        for pairs in (active[buckets == bucket] for bucket in range(len(_WAVES))):
            if len(pairs := pairs[bounds[pairs] >= self._floors[players[pairs]]]):
                yield pairs

    def _scored(
        self, candidates: np.ndarray, players: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        scores = self._names.ratio(candidates, players) * NAME_WEIGHT
        scores += self._clubs.partial_ratio(candidates, players) * CLUB_WEIGHT
        np.maximum.at(self._floors, players, scores - _SLACK)
        meets_floor = scores >= self._floors[players]
        return players[meets_floor], candidates[meets_floor], scores[meets_floor]

    def _compare(
        self, pending: list[tuple[np.ndarray, ...]]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        candidates, players, club_bounds, common = map(
            np.concatenate, zip(*pending, strict=True)
        )
        common = common + np.minimum(
            self._offered.other[candidates], self._asked.other[players]
        )
        name_bounds = _weighted_ratio(
            common,
            self._offered.lengths[candidates] + self._asked.lengths[players],
            NAME_WEIGHT,
        )
        for pairs in self._waves(players, name_bounds + club_bounds):
            self.effort["names_compared"] += len(pairs)
            lcs_bounds = self._spellings.ceilings(players[pairs], candidates[pairs])
            for selected in self._waves(
                players[pairs], lcs_bounds + club_bounds[pairs]
            ):
                yield self._scored(
                    candidates[pairs[selected]], players[pairs[selected]]
                )

    def contenders(self) -> tuple[np.ndarray, ...]:
        """Return (players, candidates, scores) for a set of pairs that includes each player's best match."""
        results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        pending = []
        pending_count = 0
        for node, pairs in enumerate(self._hopeful_pairs(), 1):
            pending.append(pairs)
            pending_count += len(pairs[0])
            if pending_count >= _WAITING_PAIRS or node == len(self._starts):
                results += self._compare(pending)
                pending, pending_count = [], 0
        return tuple(map(np.concatenate, zip(*results, strict=True)))


def find_best_matches_in_tile(
    players: pa.Table, candidates: pa.Table, *, known_from: float = 100
) -> pa.Table:
    """Return each player's best candidate that reaches the player's ``floor``, breaking ties by lowest ``row_id``.

    ``last_tie`` is the highest id with that score, and ``player`` is the row index in ``players``. Names with a ratio
    of ``known_from`` or more are assumed to be reflected in the floors already and may be skipped. A final row with a
    null name holds the ``EFFORT`` metrics of the search.
    """
    if not players.num_rows or not candidates.num_rows:
        return pa.table({})
    candidates = candidates.append_column("length", pc.utf8_length(candidates["match"]))
    candidates = candidates.sort_by(
        [(column, "ascending") for column in ("match_club", "length", "row_id")]
    )
    search = _TileSearch(
        *(pa.concat_batches(table.to_batches()) for table in (players, candidates)),
        known_from,
    )
    rows, candidate_rows, scores = search.contenders()
    ids = candidates["row_id"].to_numpy()[candidate_rows]
    orders = (
        np.lexsort((tie_break, -scores.round(SCORE_DECIMALS)))
        for tie_break in (ids, ~ids)
    )
    best, last_tie = (
        order[np.unique(rows[order], return_index=True)[1]] for order in orders
    )
    player_columns = {"player": rows[best]} | {
        column: players[column].take(rows[best]) for column in ("name", "club")
    }
    matches = pa.table(
        player_columns
        | {"row_id": ids[best], "last_tie": ids[last_tie], "match_score": scores[best]}
    )
    return pa.concat_tables(
        [matches, pa.Table.from_pylist([search.effort])], promote_options="default"
    )


def swept_winners(
    batches: Iterable[pa.RecordBatch],
    *,
    tile_players: int,
    tile_candidates: int,
    known_from: float,
) -> Iterator[pa.RecordBatch]:
    """Run ``find_best_matches_in_tile`` over a stream of player rows followed by any number of candidate rows.

    Only the players and one tile of candidates are held in memory. Floors carry over from one tile to the next.
    """
    batches, player_batches = iter(batches), []
    for batch in batches:
        player_batches.append(
            batch.select(["name", "club", "floor"])[: batch["match"].null_count]
        )
        if len(player_batches[-1]) < len(batch):
            break
    else:
        return
    players = pa.Table.from_batches(player_batches)
    players, floors = players.drop_columns("floor"), players["floor"].to_numpy().copy()
    candidate_batches = (
        part.select(["match", "match_club", "row_id"])
        for part in chain([batch[len(player_batches[-1]) :]], batches)
    )
    for candidates in rebatch_to_tables(candidate_batches, tile_candidates):
        for start in range(0, len(players), tile_players):
            tile_slice = slice(start, start + tile_players)
            tile = players[tile_slice].append_column(
                "floor", pa.array(floors[tile_slice])
            )
            matches = find_best_matches_in_tile(tile, candidates, known_from=known_from)
            player_rows, scores = (
                matches[column].drop_null().to_numpy()
                for column in ("player", "match_score")
            )
            np.maximum.at(floors[tile_slice], player_rows, scores)
            yield from matches.drop_columns("player").to_batches()
