"""Utilities for running Python functions on executors over Arrow batches."""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Approximate amount of text to convert at once, as strings and results use far more memory as Python objects.
CHUNK_BYTES = 1 << 18


def register_pickle_by_value(module_name: str) -> None:
    """Serialise a module's functions with the tasks that use them, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_pickle_by_value(__name__)


def rebatch_to_tables(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``batch_size`` rows. The last table may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        while buffered_rows + len(batch) >= batch_size:
            yield pa.Table.from_batches([*buffer, batch[: batch_size - buffered_rows]])
            batch = batch[batch_size - buffered_rows :]
            buffer = []
            buffered_rows = 0
        buffer.append(batch)
        buffered_rows += len(batch)
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def _chunk_texts(texts: pa.Array) -> Iterator[pa.Array]:
    """Split the array into chunks of whole strings whose start offsets fall in the same ``CHUNK_BYTES`` window."""
    sizes = np.array(
        [size or 0 for size in pc.binary_length(texts).to_pylist()], np.int64
    )
    starts = np.flatnonzero(
        np.diff((sizes.cumsum() - sizes) // CHUNK_BYTES, prepend=-1)
    )
    return (texts[start:end] for start, end in pairwise([*starts, len(texts)]))


def map_texts(
    function: Callable[[str], object], result_type: DataType, text: Column | str
) -> Column:
    """Apply ``function`` once per distinct string in each chunk. Nulls stay null, and invalid UTF-8 is replaced."""
    arrow_type = to_arrow_type(result_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in _chunk_texts(texts):
                encoded = chunk.dictionary_encode()
                results = pa.array(
                    [function(value) for value in encoded.dictionary.to_pylist()],
                    arrow_type,
                )
                yield results.take(encoded.indices)

    apply.__name__ = function.__name__
    return arrow_udf(apply, result_type)(make_valid_utf8(text))
