"""Pixel-level steps of photo processing: segmenting the player in a PNG portrait and rendering a crop."""

import struct
import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from touchline.functions.batched import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum per-channel difference from the top-left pixel for a pixel to count as background.
BACKDROP_TOLERANCE = 24

_BOUNDS = dict.fromkeys(
    ("image_width", "image_height", "left", "right", "top", "bottom"), pa.int64()
)
_SUBJECT = pa.struct({"subject_pixels": pa.int64(), **_BOUNDS, "rgba": pa.binary()})
_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# PNG scanline filter types: None, Sub, Up, Average and Paeth.
_NOTHING, _LEFT, _ABOVE, _MEAN, _CLOSEST = range(5)


def _pack_png_chunk(content: bytes) -> bytes:
    return (
        struct.pack(">I", len(content) - 4)
        + content
        + struct.pack(">I", zlib.crc32(content))
    )


def _unfilter_with_cumsum(differences: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Unfilter scanlines that use only the None, Sub and Up filters."""
    pixels = differences.copy()
    is_sub = filters == _LEFT
    is_up = filters == _ABOVE
    pixels[is_sub] = pixels[is_sub].cumsum(axis=1, dtype=np.uint8)
    for row in np.flatnonzero(is_up[1:]):
        pixels[row + 1] += pixels[row]
    return pixels


def _by_diagonals(differences: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Unfilter any scanlines one anti-diagonal at a time, as a pixel may depend on its left and upper neighbours."""
    height, width, _ = differences.shape
    pixels = np.pad(differences.astype(np.int16), ((1, 0), (1, 0), (0, 0)))
    flat = pixels.reshape(-1, 3)
    filter_masks = (filters == np.arange(_LEFT, _CLOSEST + 1)[:, None]).astype(np.int16)
    filter_masks = filter_masks[..., None].repeat(3, axis=2)
    for diagonal in range(height + width - 1):
        first_row = max(diagonal - width + 1, 0)
        end_row = min(diagonal + 1, height)
        # In the flattened, padded array, a diagonal's pixels and each of their neighbours have a stride of ``width``.
        start, stop = diagonal + first_row * width, diagonal + (end_row - 1) * width + 1
        corner, above, left, current = (
            flat[start + shift : stop + shift : width]
            for shift in (0, 1, width + 1, width + 2)
        )
        above_delta = above - corner
        left_delta = left - corner
        dist_left = np.abs(above_delta)
        dist_above = np.abs(left_delta)
        dist_corner = np.abs(above_delta + left_delta)
        upper = np.where(dist_above <= dist_corner, above, corner)
        paeth = np.where(dist_left <= np.minimum(dist_above, dist_corner), left, upper)
        is_sub, is_up, is_average, is_paeth = filter_masks[:, first_row:end_row]
        predictor = (
            is_sub * left
            + is_up * above
            + is_average * ((left + above) >> 1)
            + is_paeth * paeth
        )
        current[:] = (current + predictor) & 255
    return pixels[1:, 1:].astype(np.uint8)


def _decode_png(png: bytes) -> np.ndarray:
    """Decode a complete, non-interlaced 8-bit RGB PNG into a pixel array."""
    chunks, offset = [], len(_SIGNATURE)
    while b"IEND" not in chunks[-1:]:
        chunks.append(
            png[offset + 4 : offset + 8 + struct.unpack_from(">I", png, offset)[0]]
        )
        offset += len(chunks[-1]) + 8
    width, height, *layout = struct.unpack(">4xIIBBBBB", chunks[0])
    if (
        png[:offset] != _SIGNATURE + b"".join(map(_pack_png_chunk, chunks))
        or layout != [8, 2, 0, 0, 0]
        or not width * height
    ):
        raise ValueError("Not a sound 8-bit RGB PNG file.")
    data = zlib.decompress(
        b"".join(chunk[4:] for chunk in chunks if chunk.startswith(b"IDAT"))
    )
    scanlines = np.frombuffer(data, np.uint8).reshape(height, 1 + 3 * width)
    filters = scanlines[:, 0]
    differences = scanlines[:, 1:].reshape(height, width, 3)
    if filters.max() > _CLOSEST:
        raise ValueError("A line has an unknown filter.")
    return (_unfilter_with_cumsum if filters.max() < _MEAN else _by_diagonals)(
        differences, filters
    )


def _encode_png(rgba: np.ndarray) -> bytes:
    header = struct.pack(">IIBBBBB", rgba.shape[1], rgba.shape[0], 8, 6, 0, 0, 0)
    scanlines = np.insert(
        rgba.astype(np.uint8).reshape(len(rgba), -1), 0, 0, axis=1
    ).tobytes()
    return _SIGNATURE + b"".join(
        map(
            _pack_png_chunk,
            [b"IHDR" + header, b"IDAT" + zlib.compress(scanlines), b"IEND"],
        )
    )


def _label_runs(mask: np.ndarray) -> np.ndarray:
    """Label each horizontal run of true pixels, starting from 1. All other pixels are labelled 0."""
    starts = mask.copy()
    starts[:, 1:] &= ~mask[:, :-1]
    return starts.cumsum().reshape(mask.shape) * mask


def _flood_fill_background(rgb: np.ndarray) -> np.ndarray:
    """Return the background mask by flood-filling from the border, a whole horizontal or vertical run at a time."""
    in_range = np.abs(np.arange(256) - rgb[0, 0, :, None]) <= BACKDROP_TOLERANCE
    fillable = (
        in_range[0].take(rgb[..., 0])
        & in_range[1].take(rgb[..., 1])
        & in_range[2].take(rgb[..., 2])
    )
    row_runs = _label_runs(fillable)
    column_runs = np.ascontiguousarray(_label_runs(fillable.T).T)
    filled, count = fillable.copy(), -1
    filled[1:-1, 1:-1] = False
    while count < (count := np.count_nonzero(filled)) < np.count_nonzero(fillable):
        for runs in (row_runs, column_runs):
            is_run_filled = np.zeros(fillable.size + 1, bool)
            is_run_filled[runs[filled]] = True
            filled = is_run_filled.take(runs)
    return filled


def _extent(mask: np.ndarray) -> tuple[int, int]:
    """Return the start and exclusive end of the true values in a 1-D mask, or the full range if there are none."""
    return int(mask.argmax()), len(mask) - int(mask[::-1].argmax())


def _extract_subject(png: bytes) -> dict | None:
    try:
        rgb = _decode_png(png)
    except (ValueError, struct.error, zlib.error):
        return None
    mask = ~_flood_fill_background(rgb)
    bounds = *mask.shape[::-1], *_extent(mask.any(axis=0)), *_extent(mask.any(axis=1))
    rgba = zlib.compress(np.dstack([rgb, np.uint8(255) * mask]).tobytes(), 1)
    return dict(zip(_SUBJECT.names, (mask.sum(), *bounds, rgba), strict=True))


def subject(png: Column | str) -> Column:
    """Return the player's ``subject_pixels`` and bounding box (ends exclusive), the image size and compressed ``rgba``.

    The struct is null if the bytes are not a complete RGB PNG.
    """

    def find_subject(images: pa.Array) -> pa.Array:
        return pa.array(
            [
                _extract_subject(image) if image else None
                for image in images.to_pylist()
            ],
            _SUBJECT,
        )

    return arrow_udf(find_subject, from_arrow_type(_SUBJECT))(png)


def _drawn(
    rgba: bytes,
    image_width: int,
    left: int,
    top: int,
    wide: int,
    high: int,
    width: int,
    height: int,
) -> bytes:
    # Use nearest-neighbour sampling at pixel centres so that the background does not bleed into the player's outline.
    rows = top + np.arange(1, 2 * height, 2) * high // (2 * height)
    columns = left + np.arange(1, 2 * width, 2) * wide // (2 * width)
    pixels = np.frombuffer(zlib.decompress(rgba), np.uint8).reshape(-1, image_width, 4)
    return _encode_png(pixels.take(rows, axis=0).take(columns, axis=1))


def render_png(
    subject_col: Column, crop: Sequence[Column], size: Sequence[Column]
) -> Column:
    """Render a ``subject`` as a PNG, cropped to ``crop`` (left, top, width, height) and resized. Nulls stay null."""

    def render(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns), strict=True)
        return pa.array([_drawn(*row) if row[0] else None for row in rows], pa.binary())

    return arrow_udf(render, "BINARY")(
        subject_col["rgba"], subject_col["image_width"], *crop, *size
    )
