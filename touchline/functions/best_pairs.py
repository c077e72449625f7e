"""Score candidate pairs within the join task, so that only each player's best matches are shuffled."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from touchline.functions.batched import register_pickle_by_value, rebatch_to_tables
from touchline.functions.letter_index import CLUB_WEIGHT, NAME_WEIGHT, SCORE_DECIMALS
from touchline.functions.similarity import TextComparator

register_pickle_by_value(__name__)

LEADER_SCHEMA = (
    "name STRING, club STRING, match_score DOUBLE, row_id BIGINT, last_tie BIGINT"
)

_PAIRS_AT_ONCE, _HELD_LEADERS = 1 << 17, 1 << 18
# Scores within this tolerance may tie after rounding.
_SLACK = 2 * 10.0**-SCORE_DECIMALS


def _encode_player_keys(rows: pa.Table) -> np.ndarray:
    encoded = (
        rows[column].combine_chunks().dictionary_encode(null_encoding="encode")
        for column in ("name", "club")
    )
    name_codes, club_codes = (
        array.indices.to_numpy().astype(np.int64) for array in encoded
    )
    return (
        pa.array(name_codes << 32 | club_codes).dictionary_encode().indices.to_numpy()
    )


def _scores(pairs: pa.Table, players: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Score each pair that could reach its player's threshold, and return ``-inf`` for the rest.

    ``thresholds`` is raised in place as better scores are found. The partial ratio is expensive, so pairs are first
    pruned by an upper bound: no substring of a club name has more in common with another name than the full string.
    """
    names = TextComparator(
        pairs["name"].combine_chunks(), pairs["match"].combine_chunks()
    )
    clubs = TextComparator(
        pairs["club"].combine_chunks(), pairs["match_club"].combine_chunks()
    )
    rows = np.arange(len(pairs))
    scores = np.full(len(pairs), -np.inf)
    name_scores = names.ratio(rows, rows) * NAME_WEIGHT
    rows = rows[name_scores + 100 * CLUB_WEIGHT >= thresholds[players]]
    left_len = clubs.left_lengths[rows]
    right_len = clubs.right_lengths[rows]
    lcs_len = clubs.ratio(rows, rows) * (left_len + right_len) / 200
    upper_bounds = name_scores[rows] + 200 * CLUB_WEIGHT * lcs_len / np.maximum(
        np.minimum(left_len, right_len) + lcs_len, 1
    )
    max_bounds = np.zeros_like(thresholds)
    np.maximum.at(max_bounds, players[rows], upper_bounds)
    has_max_bound = upper_bounds == max_bounds[players[rows]]
    for mask in (has_max_bound, ~has_max_bound):
        selected = rows[mask & (upper_bounds >= thresholds[players[rows]])]
        scores[selected] = (
            name_scores[selected]
            + clubs.partial_ratio(selected, selected) * CLUB_WEIGHT
        )
        np.maximum.at(thresholds, players[selected], scores[selected] - _SLACK)
    return scores


def _merge_best_pairs(buffer: list[pa.Table], pairs: pa.Table) -> pa.Table:
    """Score ``pairs`` and merge them with the matches in ``buffer``, keeping the best for each player."""
    new_rows = pairs.select(["name", "club", "row_id"]).append_column(
        "last_tie", pairs["row_id"]
    )
    rows = pa.concat_tables(
        [new_rows, *(table.select(new_rows.column_names) for table in buffer)],
        promote_options="default",
    )
    buffered_scores = np.concatenate(
        [[], *(table["match_score"].to_numpy() for table in buffer)]
    )
    players = _encode_player_keys(rows)
    thresholds = np.full(len(rows), -_SLACK)
    np.maximum.at(thresholds, players[len(pairs) :], buffered_scores - _SLACK)
    scores = np.append(
        _scores(pairs, players[: len(pairs)], thresholds), buffered_scores
    )
    best = rows.append_column("match_score", pa.array(scores)).filter(
        scores >= thresholds[players]
    )
    ties = best.group_by(["name", "club", "match_score"], use_threads=False)
    row_id_ranges = ties.aggregate([("row_id", "min"), ("last_tie", "max")])
    return row_id_ranges.rename_columns(
        ["name", "club", "match_score", "row_id", "last_tie"]
    )


def leading_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each player's best unrounded scores, with the lowest (``row_id``) and highest (``last_tie``) ID per score.

    The input may contain duplicate pairs. The buffer is flushed when it exceeds its size limit, so the output may
    also include lower scores for a player.
    """
    buffer = []
    for pairs in rebatch_to_tables(batches, _PAIRS_AT_ONCE):
        buffer = [_merge_best_pairs(buffer, pairs)]
        if len(buffer[0]) > _HELD_LEADERS:
            yield from buffer.pop().to_batches()
    for best_matches in buffer:
        yield from best_matches.to_batches()
