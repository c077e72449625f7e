"""Deduplication, top-N and ranking operators that avoid shuffling an entire group into a single task."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    floor,
    inline,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    rint,
    spark_partition_id,
    struct,
    when,
)

from touchline.functions.expressions import named, record
from touchline.operators import frames
from touchline.operators.frames import (
    Sized,
    collect_at_most,
    create_local_df,
    materialize,
    materialize_with_metrics,
)
from touchline.reporting import count_by_value

SortOrder = Sequence[Column | str]

# The default of spark.sql.optimizer.windowGroupLimitThreshold.
WINDOW_GROUP_LIMIT_THRESHOLD = 1000
# There is about one run of rows per shuffle partition (see with_row_number).
_MAX_RUNS = 1_000_000
# Estimated size of a rank lookup row: group name, value, rank and percentile.
_RANK_BYTES = 64


def score_desc_order(score_col: str = "score") -> SortOrder:
    """Return a sort order by descending score, breaking ties by ascending ``stat_id``."""
    return [desc(score_col), "stat_id"]


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key, using partial aggregation before the shuffle."""
    return _deduplicate_by_key(df, key_cols, min_by, order_by)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key. Also supports streaming DataFrames."""
    return _deduplicate_by_key(df, key_cols, max_by, order_by)


def _deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], agg_func: Callable, order_by: SortOrder
) -> DataFrame:
    value_struct = struct(*(column for column in df.columns if column not in key_cols))
    return (
        df.groupBy(*key_cols)
        .agg(agg_func(value_struct, struct(*order_by)).alias("_row"))
        .select(*key_cols, "_row.*")
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with the row number in ``output_col``.

    For ``n`` up to ``WINDOW_GROUP_LIMIT_THRESHOLD``, Spark applies the group limit in each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= n)


def leaders(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, n: int, output_col: str
) -> DataFrame:
    """Like ``top_n_per_group``, but for a few large groups and an arbitrarily large user-supplied ``n``."""
    if n <= WINDOW_GROUP_LIMIT_THRESHOLD:
        return top_n_per_group(df, by, order_by, n, output_col)
    return (
        with_row_number(df, order_by, output_col, by)
        .filter(col(output_col) <= n)
        .withColumn(output_col, col(output_col).cast("INT"))
    )


def with_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each ``by`` group. Expects few groups and no ties in ``order_by``.

    A window would sort each group in a single task. Instead, rows are range-partitioned evenly, so groups and equal
    scores can span partitions. A *run* is a group's rows within one partition, and a row's number is its position in
    its run plus the sizes of the group's earlier runs. Range boundaries are sampled, so the sorted rows are
    checkpointed before they are counted. The result stays sorted and can be written without another sort.
    Sampling evaluates ``df`` a second time, so materialise it first if it is expensive to compute.
    """
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    indexed = materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    runs = indexed.groupBy("_range", *by).agg(F.min("_place"), F.max("_place"))

    offsets, group_counts = [], Counter()
    for partition_id, *group, first_id, last_id in sorted(
        collect_at_most(runs, _MAX_RUNS, "runs"), key=lambda run: run[0]
    ):
        offsets.append(
            (partition_id, first_id, last_id, group_counts[tuple(group)] + 1 - first_id)
        )
        group_counts[tuple(group)] += last_id + 1 - first_id
    offsets = create_local_df(
        df.sparkSession,
        offsets,
        "_range INT, _first BIGINT, _last BIGINT, _offset BIGINT",
    )

    with_offsets = indexed.join(broadcast(offsets), "_range").filter(
        "_place BETWEEN _first AND _last"
    )
    return with_offsets.select(
        *df.columns, (col("_place") + col("_offset")).alias(output_col)
    )


def rank_by_scores(
    df: DataFrame, score_cols: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Rank fact rows by each ``{rank column: score column}`` entry in a single sort, highest score first.

    Null scores get a null rank, and rows where every score is null are dropped.
    """
    entries = array(
        *(
            record(_list=lit(rank_col), _score=col(score_col))
            for rank_col, score_col in score_cols.items()
        )
    )
    stacked = df.select("*", inline(entries)).filter("_score IS NOT NULL")
    ranked = with_row_number(
        stacked, score_desc_order("_score"), "_rank", by=["_list", *by]
    )
    ranks = {
        rank_col: F.max(when(col("_list") == rank_col, col("_rank")))
        for rank_col in score_cols
    }
    return ranked.groupBy(*df.columns).agg(*named(ranks))


def compute_average_ranks(
    df: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the ascending ``average_rank`` (shared by ties) and integer ``percentile`` per group and distinct value.

    Only per-value counts are ranked. They are summed within integer buckets and then across buckets, so for values
    rounded to d decimals no window holds more than 10^d rows. Groups and values must not be null.
    """
    group_window = Window.partitionBy(*by)
    bucket_window = Window.partitionBy(*by, "_unit")
    counts = (
        df.groupBy(*by, value_col)
        .agg(count("*").alias("_ties"))
        .withColumn("_unit", floor(value_col))
    )
    buckets = counts.groupBy(*by, "_unit").agg(F.sum("_ties").alias("_rows"))
    buckets = buckets.withColumns(
        {
            "_below": F.sum("_rows").over(group_window.orderBy("_unit")) - col("_rows"),
            "_total": F.sum("_rows").over(group_window),
        }
    )
    rank = (
        col("_below")
        + F.sum("_ties").over(bucket_window.orderBy(value_col))
        - (col("_ties") - 1) / 2
    )
    percentile = rint(col("average_rank") / col("_total") * 100).cast("INT")
    ranked = counts.join(buckets, [*by, "_unit"]).withColumn("average_rank", rank)
    return ranked.select(*by, value_col, "average_rank", percentile.alias("percentile"))


def with_average_ranks(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_rank`` and ``<column>_percentile`` per ``group_col``. Reads ``df`` twice: to rank and to join."""
    unpivoted = df.unpivot(group_col, list(columns), "_column", "_value")
    ranks = compute_average_ranks(unpivoted, [group_col, "_column"], "_value")
    ranks, counts = materialize_with_metrics(
        ranks, **count_by_value("_column", columns)
    )
    for column in columns:
        renames = {
            "_value": column,
            "average_rank": f"{column}_rank",
            "percentile": f"{column}_percentile",
        }
        column_ranks = (
            ranks.filter(col("_column") == column)
            .drop("_column")
            .withColumnsRenamed(renames)
        )
        # Low-cardinality columns have the most skewed join keys, so decide whether to broadcast per column.
        is_small = counts[column] * _RANK_BYTES < frames.BROADCAST_BYTES
        df = df.join(
            Sized(column_ranks, is_small, {}).for_join(), [group_col, column], "left"
        )
    return df
