"""Tests for batched string similarity and tiled best-match search against reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import measures, provider
from touchline.functions.letter_index import find_best_matches_in_tile
from touchline.functions.similarity import TextComparator

texts = st.text("abc é😀\0", max_size=20)
nullable_texts = st.none() | texts
hypothesis_settings = settings(deadline=None, derandomize=True, database=None)


def compute_ratios(pairs: list[tuple]) -> tuple[list[float], list[float]]:
    comparator = TextComparator(
        *(pa.array([pair[side] for pair in pairs], pa.string()) for side in (0, 1))
    )
    indices = np.arange(len(pairs))
    return (
        comparator.ratio(indices, indices).tolist(),
        comparator.partial_ratio(indices, indices).tolist(),
    )


def reference_ratios(pairs: list[tuple]) -> tuple[list[float], list[float]]:
    ratios = [0.0 if None in pair else measures.ratio(*pair) for pair in pairs]
    return ratios, [measures.partial(*pair) for pair in pairs]


def test_ratios_match_known_values():
    ratios, partial_ratios = compute_ratios(
        [
            ("kitten", "sitting"),
            ("lyon", "fc lyon 09"),
            ("", ""),
            ("", "a"),
            (None, None),
        ]
    )
    assert ratios == pytest.approx([61.538, 57.143, 100, 0, 0], abs=1e-3)
    assert partial_ratios[1:] == [100, 100, 0, 0]


@hypothesis_settings
@given(st.lists(st.tuples(nullable_texts, nullable_texts), max_size=12))
def test_ratios_match_reference_for_arbitrary_batches(pairs):
    assert compute_ratios(pairs) == reference_ratios(pairs)


@pytest.mark.parametrize("length", [8, 9, 16, 17, 32, 33, 64, 65, 130])
def test_ratios_match_reference_at_word_size_boundaries(length):
    rng = np.random.default_rng(length)
    first, second = ("".join(rng.choice(list("abc"), length)) for _ in range(2))
    pairs = [(first, second), (first, first + "b"), (second, "cab")]
    assert compute_ratios(pairs) == reference_ratios(pairs)


@hypothesis_settings
@given(
    st.sets(st.tuples(texts, nullable_texts), min_size=1, max_size=5),
    st.lists(st.tuples(texts, nullable_texts), min_size=1, max_size=25),
)
def test_tile_search_finds_best_match_per_player(players, candidates):
    snapshot = [
        {"row_id": -index, "player": name, "team": club}
        for index, (name, club) in enumerate(candidates)
    ]
    left = pa.table(
        [*zip(*players, strict=True), [0.0] * len(players)],
        pa.schema({"name": "string", "club": "string", "floor": "double"}),
    )
    right = pa.Table.from_pylist(
        snapshot, pa.schema({"row_id": "int64", "player": "string", "team": "string"})
    )

    *matches, _ = find_best_matches_in_tile(
        left, right.rename_columns(["row_id", "match", "match_club"])
    ).to_pylist()

    assert {(match["name"], match["club"]) for match in matches} == players
    for match in matches:
        expected_row, expected_score = provider.find_best_match(
            {"player_name": match["name"], "team_name": match["club"]}, snapshot
        )
        assert match["match_score"] == pytest.approx(expected_score, abs=1e-6)
        assert expected_row is None or match["row_id"] == expected_row["row_id"]
