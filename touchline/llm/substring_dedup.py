"""Substring deduplication: remove word sequences that occur in an earlier document, using seed-and-extend.

Documents are grouped by their winnowed anchors (see ``excerpts``). All occurrences of an anchor are then extended
together, one word at a time in each direction, and those that still match stay in the same equivalence class. This
gives the same result as pairwise extension at a cost linear in the number of occurrences. Matches that reach the length
threshold are merged with those of adjacent anchors into maximal repeats.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from touchline.llm import excerpts
from touchline.llm.arrays import Ragged, offsets_to_segment_ids, concat_ranges
from touchline.llm.batches import columns_to_numpy, rebatch
from touchline.llm.excerpts import (
    PartitionedCorpus,
    WinnowingConfig,
    first_row_per_class,
    get_merged_spans,
)
from touchline.llm.units import Words


def _refine_classes(classes: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Split equivalence classes wherever their members differ in ``by``."""
    return pd.factorize(classes << 32 | by)[0]


def _extend_seeds(
    seeds: pa.RecordBatch, window: int, anchor: int
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return spans matching an earlier document for a full window, and the seeds with a window's first occurrence."""
    ids, routing_key, anchor_offset, length = columns_to_numpy(
        seeds, "id", "route", "lead", "length"
    )
    words = Words(Ragged.of_texts(seeds["text"]))
    context = window - anchor
    # Word ids with one column per seed, aligned on the anchor. Positions outside the excerpt are zero-padded.
    aligned = np.zeros((window + context, len(seeds)), np.int32)
    aligned[
        concat_ranges(context - anchor_offset, length),
        offsets_to_segment_ids(words.offsets),
    ] = (
        words.numbered()[0] + 1
    )
    anchor_classes = reduce(
        _refine_classes, aligned[context:window], pd.factorize(routing_key)[0]
    )
    left_classes = accumulate(
        aligned[:context][::-1], _refine_classes, initial=anchor_classes
    )
    right_classes = list(
        accumulate(aligned[window:], _refine_classes, initial=anchor_classes)
    )
    match_rows = []
    match_starts = []
    is_source = np.zeros(len(seeds), bool)
    for n_left, classes in enumerate(left_classes):
        window_start = anchor_offset - n_left
        in_bounds = (window_start >= 0) & (window_start + window <= length)
        first_rows = first_row_per_class(
            _refine_classes(classes, right_classes[context - n_left])
        )
        is_source[first_rows[in_bounds]] = True
        match_rows.append(np.flatnonzero(in_bounds & (ids[first_rows] < ids)))
        match_starts.append(window_start[match_rows[-1]])
    return get_merged_spans(
        seeds, np.concatenate(match_rows), np.concatenate(match_starts), window
    ), seeds.filter(is_source)


def _extend_shard(
    seeds: Iterator[pa.RecordBatch], window: int, anchor: int, at_once: int
) -> Iterator[pa.RecordBatch]:
    source_seeds = []
    for batch in rebatch(seeds, at_once):
        spans, *source_seeds = _extend_seeds(
            pa.concat_batches([*source_seeds, batch]), window, anchor
        )
        yield spans


def remove_repeated_words(
    docs: DataFrame,
    *,
    min_words: int = 13,
    anchor_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Remove every sequence of at least ``min_words`` words that also occurs in a document with a smaller integer id.

    Words are split on ASCII whitespace and compared without normalisation. Duplicates are detected against the
    original input, not the deduplicated text, and repeats within a single document are not removed. ``anchor_words``
    affects performance only, not the result.

    Returns one row per input row: the id, ``n_words``, ``n_removed``, ``spans`` (maximal removed ranges as zero-based,
    end-exclusive word offsets) and ``kept_text``, which preserves the whitespace around the remaining words. Other
    columns are not read. Null text is treated as empty, and texts are never truncated. Rows with the same id are not
    deduplicated against each other, so duplicate rows get the same result. Rows with a null id have no words removed
    and cause no removals from other rows. Empty input produces empty output.
    """
    corpus = PartitionedCorpus(
        docs,
        WinnowingConfig(Words, min_words, anchor_words, within_document=False),
        id_col,
        text_col,
    )
    extend = partial(
        _extend_shard,
        window=min_words,
        anchor=anchor_words,
        at_once=2 * excerpts.SHARD_EXCERPTS,
    )
    return corpus.without(corpus.repeats(extend)).select(
        col("id").alias(id_col),
        col("n_units").alias("n_words"),
        "n_removed",
        "spans",
        col("kept").cast("STRING").alias("kept_text"),
    )
