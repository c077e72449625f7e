"""Tests for PNG scanline decoding and background flood fill. Images are random noise; one is intentionally corrupt."""

import struct
import zlib

import numpy as np
import pytest

from touchline.functions import pixels


def encode_filtered_png(rgb: np.ndarray, filters: np.ndarray) -> bytes:
    padded = np.pad(rgb.astype(int), ((1, 0), (1, 0), (0, 0)))
    left, above, upper_left = neighbours = np.stack(
        [padded[1:, :-1], padded[:-1, 1:], padded[:-1, :-1]]
    )
    paeth = np.choose(
        np.abs(left + above - upper_left - neighbours).argmin(axis=0), neighbours
    )
    predictions = np.choose(
        filters[:, None, None],
        [0, left, above, (left + above) // 2, paeth],
        mode="clip",
    )
    scanlines = np.column_stack(
        [filters, (rgb - predictions).reshape(len(rgb), -1)]
    ).astype(np.uint8)
    header = struct.pack(">IIBBBBB", rgb.shape[1], len(rgb), 8, 2, 0, 0, 0)
    chunks = [b"IHDR" + header, b"IDAT" + zlib.compress(scanlines.tobytes()), b"IEND"]
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        (len(c) - 4).to_bytes(4) + c + zlib.crc32(c).to_bytes(4) for c in chunks
    )


@pytest.mark.parametrize("kinds", [[1], [2], [0, 1, 2]])
def test_none_sub_and_up_filters_decode_without_diagonal_traversal(monkeypatch, kinds):
    monkeypatch.delattr(pixels, "_by_diagonals")
    rng = np.random.default_rng(1)
    rgb = rng.integers(0, 256, (30, 20, 3))
    assert np.array_equal(
        pixels._decode_png(encode_filtered_png(rgb, rng.choice(kinds, 30))), rgb
    )


@pytest.mark.parametrize("size", [(1, 1), (1, 9), (9, 1), (31, 17), (17, 31)])
def test_decodes_any_mix_of_filter_types(size):
    rng = np.random.default_rng(2)
    for filter_types in ([3], [4], range(5)):
        rgb = rng.choice([0, 1, 2, 3, 128, 255], (*size, 3))
        assert np.array_equal(
            pixels._decode_png(
                encode_filtered_png(rgb, rng.choice(filter_types, size[0]))
            ),
            rgb,
        )


def test_unknown_filter_type_makes_portrait_unreadable():
    assert (
        pixels._extract_subject(
            encode_filtered_png(np.zeros((3, 3, 3), int), np.array([1, 5, 2]))
        )
        is None
    )


@pytest.mark.parametrize("size", [(1, 1), (1, 7), (2, 2), (40, 25)])
@pytest.mark.parametrize("shades", [(0, 24, 25), (255, 231, 230), (3, 0, 255)])
def test_run_based_flood_fill_matches_per_pixel_flood_fill(size, shades):
    shade_indices = np.random.default_rng(3).integers(0, 3, size)
    shade_indices[0, 0] = 0
    filled = np.pad(np.zeros(size, bool), 1, constant_values=True)
    for _ in range(shade_indices.size):
        has_filled_neighbour = (
            filled[:-2, 1:-1] | filled[2:, 1:-1] | filled[1:-1, :-2] | filled[1:-1, 2:]
        )
        filled[1:-1, 1:-1] = has_filled_neighbour & (shade_indices < 2)
    rgb = np.dstack([np.array(shades, np.uint8)[shade_indices]] * 3)
    assert np.array_equal(pixels._flood_fill_background(rgb), filled[1:-1, 1:-1])
