"""Vectorized text statistics: word and repetition counts, dominant script and token entropy."""

import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    sums,
)
from touchline.llm.units import Words, window_starts

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 3
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def _count_repeated_lines(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    offsets = lengths_to_offsets(line_lists.value_lengths())
    is_duplicate = pd.Index(
        offsets_to_segment_ids(offsets) << 32
        | lines.dictionary_encode().indices.to_numpy()
    ).duplicated()
    return sums(
        is_duplicate
        & (np.asarray(pc.binary_length(pc.ascii_trim_whitespace(lines))) > 0),
        offsets,
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    windows = window_starts(words, REPEAT_WORDS)
    keys = (
        words.grams(REPEAT_WORDS)[windows.values]
        + offsets_to_segment_ids(windows.offsets).astype(np.uint64) * GOLDEN_RATIO_64
    )
    in_repeated_ngram = np.zeros(len(words.starts), bool)
    in_repeated_ngram[
        windows.values[pd.Index(keys).duplicated(keep=False), None]
        + np.arange(REPEAT_WORDS)
    ] = True
    return sums(in_repeated_ngram, words.offsets)


def word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Count the words, word characters, symbols, duplicate lines and words in repeated trigrams of each text."""
    text_bytes = Ragged.of_texts(texts)
    words = Words(text_bytes)
    whitespace_counts = text_bytes.lengths - sums(
        words.ends - words.starts, words.offsets
    )
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": np.asarray(pc.utf8_length(texts)) - whitespace_counts,
        "n_symbols": sums(_IS_SYMBOL[text_bytes.values], text_bytes.offsets),
        "n_dup_lines": _count_repeated_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
    }


def detect_dominant_scripts(texts: pa.Array) -> pa.Array:
    """Return each text's most frequent script, based on Unicode names, or an empty string if it has no letters."""
    code_points = np.frombuffer(
        "".join(texts.to_pylist()).encode("utf-32-le"), np.uint32
    )
    seen = np.zeros(int(code_points.max(initial=0)) + 1, bool)
    seen[code_points] = True
    letters = [code for code in np.flatnonzero(seen).tolist() if chr(code).isalpha()]
    script_names = [unicodedata.name(chr(code), "OTHER").split()[0] for code in letters]
    scripts, script_ids = np.unique(["", *script_names], return_inverse=True)
    script_lookup = np.zeros(len(seen), np.uint16)
    script_lookup[letters] = script_ids[1:]
    char_scripts = script_lookup[code_points]
    offsets = lengths_to_offsets(pc.utf8_length(texts))
    counts = [
        np.zeros(len(texts)),
        *(
            sums(char_scripts == script_id, offsets)
            for script_id in range(1, len(scripts))
        ),
    ]
    return pa.array(scripts[np.argmax(counts, axis=0)].tolist(), pa.string())


def block_entropy(token_ids: Ragged, block_size: int) -> np.ndarray:
    """Return each text's normalized Shannon entropy, over evenly sized blocks of up to ``block_size`` tokens.

    Blocks are used because whole-text entropy would grow with length. Texts with fewer than two tokens score 0.
    """
    block_counts = -(-token_ids.lengths // block_size)
    first_block = lengths_to_offsets(block_counts)
    text_ids = np.repeat(np.arange(len(token_ids)), block_counts)
    starts = (
        token_ids.offsets[text_ids]
        + (np.arange(len(text_ids)) - first_block[text_ids])
        * token_ids.lengths[text_ids]
        // block_counts[text_ids]
    )
    block_offsets = np.append(starts, len(token_ids.values))
    token_runs = run_offsets(
        np.sort(offsets_to_segment_ids(block_offsets) << 32 | token_ids.values)
    )

    def sum_n_log_n(group_offsets: np.ndarray) -> np.ndarray:
        return sums(
            np.diff(group_offsets) * np.log2(np.diff(group_offsets)),
            group_offsets.searchsorted(token_ids.offsets),
        )

    return (sum_n_log_n(block_offsets) - sum_n_log_n(token_runs)) / np.maximum(
        sum_n_log_n(block_offsets), 1
    )
