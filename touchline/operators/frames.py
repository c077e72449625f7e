"""DataFrame execution helpers: checkpoints, size-checked broadcasts and bounded collects."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, NumericType, StructType

from touchline.errors import ConfigurationError
from touchline.functions.expressions import sum_columns, sum_or_zero
from touchline.reporting import ObservedMetrics
from touchline.session import get_shared_dir, run_concurrently

# Maximum measured size of a broadcast table.
BROADCAST_BYTES = 64 << 20


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda acc, frame: acc.unionByName(frame), frames)


def prevent_filter_pushdown(frame: DataFrame, column: str) -> DataFrame:
    """Prevent downstream filters, explicit or inferred from a join, from recomputing an expensive column.

    Spark pushes a filter below a projection by inlining the column's expression, but cannot push it below a generator.
    """
    return frame.withColumn(column, explode(array(column)))


def in_new_method(frame: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary, because the JVM does not JIT-compile very large methods.

    Coalescing to more partitions than exist moves no data, and still allows filter pushdown and column pruning.
    """
    return frame.coalesce(1 << 30)


def task_count(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the configured number of shuffle partitions."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_across_cores(frame: DataFrame, by: str) -> DataFrame:
    """Repartition across all cores before an expensive step, as Spark sizes tasks by bytes rather than CPU cost."""
    # Hash the column, or Spark would drop this shuffle after a groupBy on it and coalesce the partitions again.
    return frame.repartition(task_count(frame.sparkSession), xxhash64(by))


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, so it is computed once and survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialise independent DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, *(partial(materialize, frame) for frame in frames)
    )


def materialize_with_metrics(
    frame: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialise a DataFrame and collect aggregate metrics in the same pass."""
    observed = ObservedMetrics(frame, **aggregates)
    return materialize(observed.rows), observed.figures


def _row_bytes(frame: DataFrame) -> Column:
    fixed_bytes = lit(8 * (len(frame.columns) + 2))
    varlen_cols = [
        field.name
        for field in frame.schema
        if not isinstance(field.dataType, NumericType | BooleanType)
    ]
    return sum_columns(
        [
            fixed_bytes,
            *(zeroifnull(octet_length(col(c).cast("STRING"))) for c in varlen_cols),
        ]
    )


class Sized(NamedTuple):
    """A DataFrame, whether it is small enough to broadcast, and any metrics (``figures``) collected while sizing it."""

    rows: DataFrame
    is_small: bool
    figures: dict

    def for_join(self) -> DataFrame:
        """Add a broadcast or merge hint, as Spark's size estimates are unreliable after an explode or aggregation."""
        return self.rows.hint("broadcast" if self.is_small else "merge")

    def select(self, *columns: str) -> "Sized":
        """Select a subset of columns, preserving ``is_small`` since the size cannot grow."""
        return self._replace(rows=self.rows.select(*columns))


def materialize_with_size(frame: DataFrame, /, **aggregates: Column) -> Sized:
    """Run ``materialize_with_metrics`` and also measure the size in bytes."""
    materialized, metrics = materialize_with_metrics(
        frame, size=sum_or_zero(_row_bytes(frame)), **aggregates
    )
    return Sized(materialized, metrics["size"] < BROADCAST_BYTES, metrics)


def with_estimated_size(frame: DataFrame) -> Sized:
    """Mark a DataFrame as small if Spark would auto-broadcast it. Spark overestimates all but stored tables."""
    threshold = frame.sparkSession._jconf.autoBroadcastJoinThreshold()
    return Sized(
        frame,
        int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold,
        {},
    )


def ensure_sized(frame: DataFrame | Sized) -> Sized:
    """Return the input as ``Sized``, measuring it unless it is already sized or estimated to be small."""
    if isinstance(frame, Sized):
        return frame
    estimated = with_estimated_size(frame)
    return estimated if estimated.is_small else materialize_with_size(frame)


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Materialise a DataFrame and hint a broadcast join if its measured size allows, otherwise a sort-merge join."""
    return materialize_with_size(frame).for_join()


def collect_at_most(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result, such as settings or a summary. Raise ``ConfigurationError`` above ``limit`` rows."""
    rows = frame.take(limit + 1)
    if len(rows) > limit:
        raise ConfigurationError(f"More than {limit} {description}.")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which is embedded in the plan and needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
