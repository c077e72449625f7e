"""Pre-shuffle filtering that splits texts into the spans that could contain a frequent phrase.

Most word windows in a corpus occur once. A phrase is at most as frequent as any bigram or trigram in it, so a window
can be padded from its first rare bigram or trigram onwards and then aggregated with many others. Bigrams and trigrams
are counted in hash buckets (Park, Chen and Yu, "An Effective Hash-Based Algorithm for Mining Association Rules", 1995).
A bucket's count is an upper bound for every n-gram in it, so no frequent phrase is ever split: hash collisions only
make the filter less selective.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    mix64,
    offsets_to_segment_ids,
    run_offsets,
)
from touchline.llm.batches import iter_sorted_groups, map_batches, text_chunk_slices
from touchline.llm.units import (
    Words,
    ascii_lowercase,
    byte_mask_excluding,
    hash_slices,
    slice_units,
)
from touchline.operators.frames import task_count

# Word separators, and delimiters that also end a text fragment. Phrases never cross a fragment boundary.
BLANKS, BREAKS = " \t", ".,;:!?\n\v\f\r"
# Buckets are aggregated in stripes of 2^16. Executors receive only one bit per bucket, at most 32 MiB.
STRIPES = 1 << 12

_STRIPE_BITS = 16
_SIEVED_WORDS = 3
_WINDOWS_PER_STRETCH = 16
_GRAMS_AT_ONCE = 1 << 22
_CUT_BYTES = 2 << 20


class _TokenizedFragments:
    """A batch of (``lang``, ``text``) rows as lower-cased words. ``goes_on`` is false for a fragment's last word."""

    def __init__(self, rows: pa.RecordBatch):
        texts = ascii_lowercase(rows["text"])
        self.words = words = Words(
            texts, byte_mask_excluding((BLANKS + BREAKS).encode())
        )
        breaks = np.flatnonzero(
            ~byte_mask_excluding(BREAKS.encode()).take(texts.values)
        )
        starts_fragment = np.zeros(len(words.starts) + 1, bool)
        starts_fragment[words.starts.searchsorted(breaks)] = starts_fragment[
            words.offsets
        ] = True
        self.goes_on = ~starts_fragment[1:]
        self.languages = rows["lang"].dictionary_encode()
        self.language_of_word = self.languages.indices.to_numpy()[
            offsets_to_segment_ids(words.offsets)
        ]

    def cells(self, n_stripes: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For bigrams, then trigrams, yield the bucket of the n-gram at each word and whether it is in one fragment."""
        lang_codes = Ragged.of_texts(self.languages.dictionary)
        seeds = hash_slices(
            lang_codes.values, lang_codes.offsets[:-1], lang_codes.lengths
        )
        ngram_hashes = (
            seeds[self.language_of_word] * GOLDEN_RATIO_64 + self.words.hashes
        )
        in_fragment = np.True_
        for step in range(1, _SIEVED_WORDS):
            ngram_hashes = mix64(
                ngram_hashes * GOLDEN_RATIO_64 + np.roll(self.words.hashes, -step)
            )
            in_fragment = in_fragment & np.roll(self.goes_on, 1 - step)
            yield ((ngram_hashes >> 32) * (n_stripes << _STRIPE_BITS) >> 32).astype(
                np.uint32
            ), in_fragment


def _tokenize_in_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[_TokenizedFragments]:
    return (
        _TokenizedFragments(batch[chunk])
        for batch in batches
        for chunk in text_chunk_slices(batch["text"], _CUT_BYTES)
    )


def _count_by_stripe(ngram_buckets: list[np.ndarray]) -> dict:
    """Return one row per stripe, with its non-empty buckets and their n-gram counts."""
    buckets, counts = np.unique_counts(np.concatenate(ngram_buckets))
    offsets = run_offsets(buckets >> _STRIPE_BITS)
    return {
        "stripe": buckets[offsets[:-1]] >> _STRIPE_BITS,
        "cells": Ragged(
            buckets.astype(np.uint16).view(np.uint8), 2 * offsets
        ).to_binary(),
        "counts": Ragged(
            counts.astype(np.uint32).view(np.uint8), 4 * offsets
        ).to_binary(),
    }


@dataclass(frozen=True)
class FrequentNgramFilter:
    """Compressed bitmaps of the frequent hash buckets, keyed by stripe. Stripes with none are omitted."""

    stripes: int
    bitmaps: dict[int, bytes]

    def _unpacked(self) -> np.ndarray:
        bitmap = np.zeros((self.stripes, (1 << _STRIPE_BITS) // 8), np.uint8)
        for stripe, compressed in self.bitmaps.items():
            bitmap[stripe] = np.frombuffer(
                pa.decompress(compressed, bitmap.shape[1]), np.uint8
            )
        return bitmap.ravel()

    def _reaches(self, pieces: _TokenizedFragments, bitmap: np.ndarray) -> np.ndarray:
        """For each word, return the end of the longest phrase from it within its fragment that has no rare n-gram."""
        positions = np.arange(len(pieces.goes_on))
        limits = np.full(len(positions), len(positions))
        for prefix_length, (buckets, in_fragment) in enumerate(
            pieces.cells(self.stripes), 1
        ):
            is_candidate = in_fragment & (
                bitmap[buckets >> 3] >> (buckets & 7) & 1 == 1
            )
            np.minimum(
                limits, positions + prefix_length, out=limits, where=~is_candidate
            )
        return np.minimum.accumulate(limits[::-1])[::-1]

    def stretches(self, texts: DataFrame, max_words: int) -> DataFrame:
        """Return candidate spans as (``lang``, ``stretch``, ``windows``, ``occurrences``), pre-aggregated per chunk.

        Every word in the corpus is among the first ``windows`` words of exactly one span. The span extends far enough
        to cover any frequent phrase of up to ``max_words`` words that starts at one of them.
        """

        def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
            bitmap = self._unpacked()
            for pieces in _tokenize_in_chunks(batches):
                phrase_ends = self._reaches(pieces, bitmap)
                offsets = run_offsets(
                    phrase_ends,
                    (phrase_ends - np.arange(len(phrase_ends))) // _WINDOWS_PER_STRETCH,
                )
                starts = offsets[:-1]
                window_counts = np.diff(offsets)
                lengths = np.minimum(
                    phrase_ends[starts] - starts, window_counts + max_words - 1
                )
                columns = {
                    "language": pieces.language_of_word[starts],
                    "stretch": slice_units(pieces.words, starts, lengths).to_binary(),
                    "windows": window_counts,
                }
                span_counts = (
                    pa.table(columns)
                    .group_by(list(columns), use_threads=False)
                    .aggregate([([], "count_all")])
                )
                span_counts = span_counts.append_column(
                    "lang", pieces.languages.dictionary.take(span_counts["language"])
                )
                yield span_counts.rename_columns({"count_all": "occurrences"})

        return map_batches(
            texts,
            extract_spans,
            "lang STRING, stretch STRING, windows INT, occurrences BIGINT",
        )


def fit_ngram_filter(texts: DataFrame, min_count: int) -> FrequentNgramFilter:
    """Build the filter by counting bigrams and trigrams in (``lang``, ``text``) rows, with map-side aggregation."""
    n_stripes = STRIPES

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        ngram_buckets = []
        for pieces in _tokenize_in_chunks(batches):
            ngram_buckets += [
                buckets[in_fragment] for buckets, in_fragment in pieces.cells(n_stripes)
            ]
            if sum(map(len, ngram_buckets)) >= _GRAMS_AT_ONCE:
                yield _count_by_stripe(ngram_buckets)
                ngram_buckets = []
        if ngram_buckets:
            yield _count_by_stripe(ngram_buckets)

    def build_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        bitmaps = {}
        for (stripe,), stripe_batches in iter_sorted_groups(batches, "stripe"):
            totals = np.zeros(1 << _STRIPE_BITS, np.int64)
            for batch in stripe_batches:
                buckets, counts = (
                    Ragged.of_texts(batch[name]).values for name in ("cells", "counts")
                )
                np.add.at(
                    totals,
                    buckets.view(np.uint16),
                    counts.view(np.uint32).astype(np.int64),
                )
            if (is_frequent := totals >= min_count).any():
                bitmaps[int(stripe)] = pa.compress(
                    np.packbits(is_frequent, bitorder="little"), asbytes=True
                )
        yield {"stripe": list(bitmaps), "bitmap": list(bitmaps.values())}

    partial_counts = map_batches(
        texts, count_buckets, "stripe INT, cells BINARY, counts BINARY"
    )
    partitioned = partial_counts.repartition(
        task_count(texts.sparkSession), "stripe"
    ).sortWithinPartitions("stripe")
    return FrequentNgramFilter(
        n_stripes,
        dict(
            map_batches(
                partitioned, build_bitmaps, "stripe INT, bitmap BINARY"
            ).collect()
        ),
    )
