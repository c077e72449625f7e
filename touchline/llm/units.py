"""Word-level and byte-level tokenization of text batches, with n-gram hashing."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    sums,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def is_space(codes: np.ndarray) -> np.ndarray:
    """Check whether each byte or code point is ASCII whitespace (space, or tab through carriage return)."""
    return (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))


def ascii_lowercase(texts: pa.Array) -> Ragged:
    """Return the bytes of each text with A-Z lowercased and all other bytes unchanged."""
    return Ragged.of_texts(pc.ascii_lower(texts))


def byte_mask_excluding(excluded: bytes) -> np.ndarray:
    """Return a 256-entry lookup table that is true for every byte not in ``excluded``."""
    return ~np.isin(np.arange(256), list(excluded))


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """View the eight bytes at each offset as a little-endian uint64, zero-padding the end."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte slice."""
    lanes = _sliding_uint64_view(data)
    hashes = (
        mix64(lanes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_slices = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_slices] - 1) // 8
    lane_offsets = 8 * concat_ranges(1, tail_counts)
    slice_ids = np.repeat(long_slices, tail_counts)
    tail_lanes = (
        lanes[starts[slice_ids] + lane_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[slice_ids] - lane_offsets, 8)]
    )
    hashes[long_slices] += sums(
        mix64(mix64(tail_lanes) + lane_offsets.astype(np.uint64)),
        lengths_to_offsets(tail_counts),
    )
    return hashes


class Words:
    """Texts tokenized into runs of the bytes set in ``word_byte_mask`` (by default, all but ASCII whitespace).

    ``offsets`` delimits the words of each text.
    """

    def __init__(self, texts: Ragged, word_byte_mask: np.ndarray | None = None):
        self.texts = texts
        in_word = (
            ~is_space(texts.values)
            if word_byte_mask is None
            else word_byte_mask.take(texts.values)
        )
        padded_mask = np.concatenate([[False], in_word, [False]])
        continues_word = padded_mask[:-1] & padded_mask[1:]
        continues_word[texts.offsets] = False
        self.starts = np.flatnonzero(padded_mask[1:] & ~continues_word)
        self.ends = np.flatnonzero(padded_mask[:-1] & ~continues_word)
        self.offsets = self.starts.searchsorted(texts.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        return hash_slices(self.texts.values, self.starts, self.ends - self.starts)

    def grams(self, length: int) -> np.ndarray:
        """Hash the n-gram of ``length`` words starting at each word. N-grams may cross text boundaries."""
        padded = np.concatenate([self.hashes, np.zeros(length, np.uint64)])
        ngram_hashes = self.hashes.copy()
        for shift in range(1, length):
            ngram_hashes *= GOLDEN_RATIO_64
            ngram_hashes += padded[shift : shift + len(ngram_hashes)]
        return mix64(ngram_hashes)

    def byte_range(
        self, first: np.ndarray, count: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of the spans of ``count`` words beginning at ``first``."""
        return self.starts[first], self.ends[first + count - 1]

    def numbered(self) -> tuple[np.ndarray, Ragged]:
        """Dictionary-encode the words, returning each word's id and the distinct words."""
        encoded = (
            slice_units(self, np.arange(len(self.starts)), 1)
            .to_binary()
            .dictionary_encode()
        )
        return encoded.indices.to_numpy(), Ragged.of_texts(encoded.dictionary)


class Bytes:
    """Byte-level counterpart of ``Words``, with the same n-gram and range methods."""

    def __init__(self, texts: Ragged):
        self.texts = texts
        self.offsets = texts.offsets

    def grams(self, length: int) -> np.ndarray:
        """Hash the n-gram of ``length`` bytes starting at each byte. N-grams may cross text boundaries."""
        size = len(self.texts.values)
        width = min(length, 8)
        lanes = mix64(
            _sliding_uint64_view(np.pad(self.texts.values, (0, length)))
            & _LOW_BYTE_MASKS[width]
        )
        ngram_hashes = lanes[length - width :][:size].copy()
        for shift in range(0, length - width, 8):
            ngram_hashes *= GOLDEN_RATIO_64
            ngram_hashes += lanes[shift : shift + size]
        return ngram_hashes

    def byte_range(
        self, first: np.ndarray, count: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the spans of ``count`` bytes beginning at ``first``."""
        return first, first + count


def slice_units(
    units: Words | Bytes, first: np.ndarray, count: np.ndarray | int
) -> Ragged:
    """Extract the text of the spans of ``count`` units beginning at ``first``."""
    starts, ends = units.byte_range(first, count)
    return Ragged.of_slices(units.texts.values, starts, ends - starts)


def window_starts(units: Words | Bytes, length: int) -> Ragged:
    """Return, for each text, the start indices of all windows of ``length`` units that fit within it."""
    counts = np.maximum(np.diff(units.offsets) - length + 1, 0)
    return Ragged(concat_ranges(units.offsets[:-1], counts), lengths_to_offsets(counts))
