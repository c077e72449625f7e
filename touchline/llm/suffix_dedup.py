"""Exact substring deduplication using log-structured suffix arrays.

The index is sharded by content: all occurrences of a substring share an anchor (see ``excerpts``) and so land in the
same shard. Each shard processes its text in batches, in corpus order. A suffix array is built for each batch,
merge-scanned against the shard's levels to find long matches, and then added to the index, merging equal levels.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from touchline.llm.arrays import Ragged, offsets_to_segment_ids
from touchline.llm.batches import rebatch
from touchline.llm.excerpts import (
    PartitionedCorpus,
    WinnowingConfig,
    get_merged_spans,
    get_excerpt_spans,
)
from touchline.llm.suffix_arrays import SuffixArrayLevels
from touchline.llm.units import Bytes, window_starts

# Number of excerpts per batch within a shard. Each excerpt contributes a few dozen suffixes.
BATCH_EXCERPTS = 2048


def index_all_suffixes(
    levels: SuffixArrayLevels, excerpts: pa.RecordBatch
) -> pa.RecordBatch:
    """Index a batch of excerpts and return the spans of their previously seen substrings."""
    texts = Ragged.of_texts(excerpts["text"])
    windows = window_starts(Bytes(texts), levels.depth)
    is_duplicate = levels.add(texts.values, windows.values)
    row_indices = offsets_to_segment_ids(windows.offsets)[is_duplicate]
    return get_merged_spans(
        excerpts,
        row_indices,
        windows.values[is_duplicate] - texts.offsets[row_indices],
        levels.depth,
    )


def _index_first_suffixes(
    levels: SuffixArrayLevels, excerpts: pa.RecordBatch
) -> np.ndarray:
    """Index each whole excerpt, followed by a terminator byte, and return a mask of the exact duplicates."""
    texts = Ragged.of_texts(excerpts["text"])
    padded = (np.arange(levels.depth) == texts.lengths[:, None]).astype(np.uint8)
    padded[np.arange(levels.depth) < texts.lengths[:, None]] = texts.values
    return levels.add(padded.ravel(), np.arange(len(texts)) * levels.depth)


def _scan_shard(
    excerpts: Iterator[pa.RecordBatch], winnowing: WinnowingConfig, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans of one shard in two passes.

    The sparse pass indexes one suffix per excerpt, which finds the interior of long matches. The remaining excerpts
    can only partially match another excerpt with the same anchor, so the dense pass indexes every suffix of those.
    """
    sparse = SuffixArrayLevels(2 * winnowing.window - winnowing.anchor + 1)
    dense = SuffixArrayLevels(winnowing.window)
    distinct_batches = []
    for batch in rebatch(excerpts, batch_size):
        is_duplicate = _index_first_suffixes(sparse, batch)
        distinct_batches.append(batch.filter(~is_duplicate))
        yield get_excerpt_spans(batch, is_duplicate)
    remaining = pa.concat_batches(distinct_batches)
    for batch in rebatch(
        [
            remaining.filter(
                pd.Index(np.asarray(remaining["route"])).duplicated(keep=False)
            )
        ],
        batch_size,
    ):
        yield index_all_suffixes(dense, batch)


def remove_byte_spans(
    corpus: PartitionedCorpus, spans: DataFrame, id_col: str
) -> DataFrame:
    """Remove ``spans`` from the corpus and return the result in the output schema of ``remove_repeated_bytes``."""
    return corpus.without(spans).select(
        col("id").alias(id_col),
        col("n_units").alias("n_bytes"),
        "n_removed",
        "spans",
        "kept",
    )


def remove_repeated_bytes(
    docs: DataFrame,
    *,
    min_bytes: int = 100,
    anchor_bytes: int = 24,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that also starts earlier in the corpus.

    The corpus is ordered by integer document id, then by byte offset; overlapping occurrences count. Matches never
    cross document boundaries and are computed on the original input. ``anchor_bytes`` only affects performance.

    Returns one row per input row: the id, ``n_bytes``, ``n_removed``, ``spans`` (maximal removed byte ranges, 0-based,
    end exclusive) and ``kept``, which is binary because a span may split a character. Other columns are not read.
    Null text is treated as empty, and texts are never truncated. Duplicate rows count as one document and get the same
    result; different texts with the same id are ordered by hash. Rows with a null id are left intact and do not affect
    other rows. Empty input produces empty output.
    """
    corpus = PartitionedCorpus(
        docs,
        WinnowingConfig(Bytes, min_bytes, anchor_bytes, within_document=True),
        id_col,
        text_col,
    )
    spans = corpus.repeats(
        partial(_scan_shard, winnowing=corpus.winnowing, batch_size=BATCH_EXCERPTS)
    )
    return remove_byte_spans(corpus, spans, id_col)
