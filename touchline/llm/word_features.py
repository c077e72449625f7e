"""Word-level classifier features: hashes of the whole word and its character n-grams."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    sums,
)
from touchline.llm.batches import text_chunk_slices
from touchline.llm.units import Words, slice_units

# Character n-gram lengths. Each word is padded with a space on both sides to mark its boundaries.
_GRAM_LENGTHS = range(3, 8)
# Map ASCII punctuation to spaces so that it also acts as a word delimiter.
_PUNCTUATION_TO_SPACE = np.array(
    [code if code > 0x7F or chr(code).isalnum() else 0x20 for code in range(256)],
    np.uint8,
)
_COUNT_BATCH_BYTES = 1 << 18


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded lowercase texts: token IDs per text (``numbers``) and the distinct words (``spellings``)."""

    numbers: Ragged
    spellings: Ragged

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Lowercase the texts and tokenize them on whitespace and punctuation."""
        lowered = Ragged.of_texts(pc.utf8_lower(texts))
        words = Words(
            Ragged(_PUNCTUATION_TO_SPACE.take(lowered.values), lowered.offsets)
        )
        token_ids = pd.factorize(words.hashes)[0]
        first_indices = run_offsets(np.maximum.accumulate(token_ids))[:-1]
        return cls(
            Ragged(token_ids.astype(np.int32), words.offsets),
            slice_units(words, first_indices, 1),
        )

    def features(self) -> Ragged:
        """Return each distinct word's character n-gram hashes, followed by its whole-word hash."""
        padded_words = np.insert(
            self.spellings.values, np.repeat(self.spellings.offsets, 2)[1:-1], 0x20
        )
        codes = np.frombuffer(
            padded_words.tobytes().decode().encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        word_offsets = np.append(np.flatnonzero(codes == 0x20)[::2], len(codes))
        remaining_chars = np.repeat(
            word_offsets[1:], np.diff(word_offsets)
        ) - np.arange(len(codes))
        hashes = np.empty((len(_GRAM_LENGTHS), len(codes)), np.uint64)
        ngram_hashes = np.zeros_like(codes)
        padded_codes = np.pad(codes, (0, _GRAM_LENGTHS.stop))
        for length in range(1, _GRAM_LENGTHS.stop):
            ngram_hashes = (
                ngram_hashes + padded_codes[length - 1 :][: len(codes)]
            ) * GOLDEN_RATIO_64
            hashes[max(length - _GRAM_LENGTHS.start, 0)] = ngram_hashes
        valid_mask = remaining_chars >= np.array(_GRAM_LENGTHS)[:, None]
        # No n-gram starts at the trailing space, so reuse that slot for the whole-word hash.
        hashes[0, word_offsets[1:] - 1] = sums(
            mix64(codes + remaining_chars.astype(np.uint64) * GOLDEN_RATIO_64),
            word_offsets,
        )
        valid_mask[0, word_offsets[1:] - 1] = True
        return Ragged(
            hashes.T[valid_mask.T],
            lengths_to_offsets(valid_mask.sum(axis=0))[word_offsets],
        )

    def known_features(self, vocabulary: pd.Index) -> Ragged:
        """Return each distinct word's feature indices in ``vocabulary``, dropping out-of-vocabulary features."""
        features = self.features()
        vocab_indices = vocabulary.get_indexer(features.values)
        known_positions = np.flatnonzero(vocab_indices >= 0)
        return Ragged(
            vocab_indices[known_positions].astype(np.int32),
            known_positions.searchsorted(features.offsets),
        )


def _document_frequencies(texts: pa.Array) -> pd.Series:
    """Count the texts that contain each feature."""
    counts = [pd.Series([], pd.Index([], np.uint64), np.int32)]
    for chunk_slice in text_chunk_slices(texts, _COUNT_BATCH_BYTES):
        tokens = Tokens.of(texts[chunk_slice])
        features = tokens.features()
        feature_ids, unique_hashes = pd.factorize(features.values)
        text_features = (
            Ragged(feature_ids, features.offsets)
            .take(tokens.numbers.values)
            .joined(tokens.numbers.offsets)
        )
        pairs = np.sort(
            offsets_to_segment_ids(text_features.offsets) << 32 | text_features.values
        )
        counts.append(
            pd.Series(
                np.bincount(pairs[run_offsets(pairs)[:-1]] & 0xFFFFFFFF).astype(
                    np.int32
                ),
                unique_hashes,
            )
        )
        if sum(map(len, counts[1:])) > len(counts[0]):
            counts = [pd.concat(counts).groupby(level=0, sort=False).sum()]
    return pd.concat(counts).groupby(level=0, sort=False).sum()


def compute_label_association(texts: pa.Array, labels: np.ndarray) -> pd.DataFrame:
    """Return each feature's document frequency (``documents``), ``log_odds`` of label 1 and likelihood ``ratio``."""
    counts = pd.concat(
        [_document_frequencies(texts.filter(labels == label)) for label in (0, 1)],
        axis=1,
    ).fillna(0)
    counts = counts[counts.sum(axis=1) > 1].sort_index()
    observed = counts.to_numpy(np.float64)
    doc_counts = observed.sum(axis=1)
    label_share = (observed.sum(axis=0) + 1) / (observed.sum() + 2)
    ratio = 2 * (
        observed * np.log(np.maximum(observed, 1) / np.outer(doc_counts, label_share))
    ).sum(axis=1)
    log_rates = np.log(observed / label_share + 1)
    return pd.DataFrame(
        {
            "documents": doc_counts,
            "log_odds": log_rates[:, 1] - log_rates[:, 0],
            "ratio": ratio,
        },
        counts.index,
    )
