"""Helpers for running NumPy kernels on Spark text columns in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from touchline.llm.arrays import lengths_to_offsets, chunk_slices, run_offsets

# A kernel's arrays are tens of times larger than its input, so limit each call to this many bytes or a single text.
CHUNK_BYTES = 1 << 19
# Per-row overhead added to the text size, which bounds the row count of a chunk of empty texts.
_ROW_BYTES = 256
# Several copies of each Arrow batch are held off-heap, so Spark's default of 64 MiB would use too much memory.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "5500k"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless the session already configures one. This does not affect results."""
    spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, _BATCH_BYTES))


def sanitize_text(column: str | Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as every operator does for its input."""
    return coalesce(make_valid_utf8(column), lit(""))


def text_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive whole texts totalling about ``chunk_bytes`` bytes."""
    return chunk_slices(
        lengths_to_offsets(np.asarray(pc.binary_length(texts)) + _ROW_BYTES),
        chunk_bytes,
    )


def apply_text_kernel(
    kernel: Callable[[pa.Array], dict],
    schema: str,
    text_col: str | Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute a ``schema`` struct per text in an Arrow UDF. ``kernel`` maps a chunk of texts to a dict of fields."""
    return_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in text_chunk_slices(texts, chunk_bytes):
                yield pa.record_batch(
                    kernel(texts[chunk]), pa.schema(arrow_type)
                ).to_struct_array()

    apply.__name__ = kernel.__name__
    return arrow_udf(apply, return_type)(sanitize_text(text_col))


def temp_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that is longer than any in ``df``, so it cannot collide."""
    return prefix + "_" * max(map(len, df.columns))


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, replacing existing columns of the same name.

    The struct is wrapped in ``explode``, because Spark would otherwise inline its expression into each later filter.
    """
    temp_col = temp_column_name(df, "fields")
    df = df.withColumn(temp_col, explode(array(struct_col)))
    return df.withColumns(
        {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def map_batches(
    df: DataFrame, kernel: Callable[[Iterator[pa.RecordBatch]], Iterable], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a kernel that yields tables or dicts of columns, casting its output to ``schema``."""
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in kernel(batches):
            yield from pa.table(columns).select(arrow_schema.names).cast(
                arrow_schema
            ).to_batches(1 << 16)

    apply.__name__ = kernel.__name__
    return df.mapInArrow(apply, output_schema)


def columns_to_numpy(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [np.asarray(batch[name]) for name in names]


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Yield the key and an iterator of batches for each group. The input must be sorted by ``keys``."""

    def iter_keyed_runs() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = columns_to_numpy(batch, *keys)
            offsets = run_offsets(*columns).tolist()
            for start, end in zip(offsets, offsets[1:]):
                yield tuple(column[start] for column in columns), batch[start:end]

    return (
        (key, map(itemgetter(1), runs))
        for key, runs in groupby(iter_keyed_runs(), itemgetter(0))
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``batch_size``. The last batch may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        while buffered_rows + len(batch) >= batch_size:
            yield pa.concat_batches([*buffer, batch[: batch_size - buffered_rows]])
            batch = batch[batch_size - buffered_rows :]
            buffer = []
            buffered_rows = 0
        buffer.append(batch)
        buffered_rows += len(batch)
    if buffered_rows:
        yield pa.concat_batches(buffer)
