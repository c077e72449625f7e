"""Per-line feature extraction, based on each line's content and on its neighbouring lines."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    sums,
)
from touchline.llm.units import Words

# Byte classes whose ratios are used as features. The remaining bytes are mostly lowercase letters and spaces.
_BYTE_CLASSES = (
    bytes(range(0x80, 0x100)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"-()",
    b"!?",
    b"|/\\_=~^+",
    b"#*$%&@",
    b"<>[]{}",
)
_CLASS_BY_BYTE = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(_BYTE_CLASSES, 1)
                if byte in members
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_SHORT_WORD_BYTES = 3
# Smoothing terms added to the denominators, because ratios over a few bytes or words are noisy.
_PRIOR_BYTES, _PRIOR_WORDS = 32, 8


def _per_line_features(lines: Ragged) -> np.ndarray:
    words = Words(lines)
    num_classes = len(_BYTE_CLASSES) + 1
    word_counts = np.diff(words.offsets)
    word_lengths = words.ends - words.starts
    line_ids = offsets_to_segment_ids(words.offsets)
    bin_ids = np.repeat(
        np.arange(len(lines)) * num_classes, lines.lengths
    ) + _CLASS_BY_BYTE.take(lines.values)
    class_counts = np.bincount(bin_ids, minlength=len(lines) * num_classes).reshape(
        -1, num_classes
    )[:, 1:]
    word_keys = line_ids.astype(np.uint64) << 32 | words.hashes >> 32
    short_word_counts = sums(word_lengths <= _SHORT_WORD_BYTES, words.offsets)
    smoothed_word_counts = word_counts + _PRIOR_WORDS
    columns = [
        class_counts / (lines.lengths[:, None] + _PRIOR_BYTES),
        np.log(lines.lengths),
        np.log(word_counts),
        short_word_counts / smoothed_word_counts,
        (word_counts - np.diff(run_offsets(word_keys).searchsorted(words.offsets)))
        / smoothed_word_counts,
        (
            word_counts
            - np.diff(run_offsets(np.sort(word_keys)).searchsorted(words.offsets))
        )
        / smoothed_word_counts,
        np.isin(lines.values[lines.offsets[:-1]], list(b"abcdefghijklmnopqrstuvwxyz")),
        np.isin(lines.values[lines.offsets[1:] - 1], list(b".!?")),
    ]
    return np.column_stack(columns)


def extract_line_features(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return a feature vector for each non-blank line, grouped by text, and the character count of each such line.

    The base features are the byte class ratios; the log byte length and log word count; the ratios of short words,
    consecutive repeated words and all repeated words; and whether the line starts with a lowercase letter or ends with
    terminal punctuation. They are followed by the deltas to the previous and next line, which are zero at text
    boundaries.
    """
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(lines_per_text.flatten())
    non_blank = np.flatnonzero(pc.binary_length(lines))
    offsets = non_blank.searchsorted(lengths_to_offsets(lines_per_text.value_lengths()))
    lines = lines.take(non_blank)
    base_features = _per_line_features(Ragged.of_texts(lines))
    text_ids = offsets_to_segment_ids(offsets)
    line_ids = np.arange(len(lines))
    prev_features = base_features[np.maximum(line_ids - 1, offsets[text_ids])]
    next_features = base_features[np.minimum(line_ids + 1, offsets[text_ids + 1] - 1)]
    features = np.hstack(
        [base_features, prev_features - base_features, next_features - base_features],
        dtype=np.float32,
    )
    return Ragged(features, offsets), np.asarray(pc.utf8_length(lines))
