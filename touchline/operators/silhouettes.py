"""Compute exact silhouette coefficients without pairwise row comparisons.

The mean squared distance from a point to a cluster's members equals its squared distance to the centroid plus the
cluster's variance, so a single aggregation replaces the pairwise distances.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    collect_list,
    count,
    get,
    greatest,
    transform,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from touchline.functions.expressions import sum_columns, record
from touchline.operators.joins import lookup_join


def _collect_cluster_moments(
    df: DataFrame, group_col: str, cluster_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    moments = record(
        cluster=col(cluster_col),
        members=count("*"),
        mean=array(*map(avg, feature_cols)),
        variance=sum_columns(map(var_pop, feature_cols)),
    )
    cluster_moments = df.groupBy(group_col, cluster_col).agg(moments.alias("moments"))
    return cluster_moments.groupBy(group_col).agg(
        collect_list("moments").alias("_clusters")
    )


def with_silhouettes(
    df: DataFrame,
    group_col: str,
    cluster_col: str,
    feature_cols: Sequence[str],
    id_col: str,
) -> DataFrame:
    """Add ``next_cluster``, the nearest other cluster in the row's group, and ``silhouette``, from -1 to 1.

    The silhouette is ``(b - a) / max(a, b)``, where ``a`` and ``b`` are the mean squared distances to the other members
    of the row's cluster and to the members of ``next_cluster``. It is 0 for singleton clusters. Both columns are null
    if the group has only one cluster. Assumes few clusters per group and reads the input twice.
    """

    def mean_squared_distance(moments: Column) -> Column:
        return (
            sum_columns(
                F.pow(col(name) - moments["mean"][axis], 2)
                for axis, name in enumerate(feature_cols)
            )
            + moments["variance"]
        )

    def to_cluster_distance(moments: Column) -> Column:
        return record(
            distance=mean_squared_distance(moments),
            cluster=moments["cluster"],
            members=moments["members"],
        )

    own_cluster = get(
        F.filter("_clusters", lambda entry: entry["cluster"] == col(cluster_col)), 0
    )
    next_cluster = array_min(
        F.filter("_clusters", lambda entry: entry["cluster"] != col(cluster_col))
    )
    intra_dist = try_divide(
        own_cluster["distance"] * own_cluster["members"], own_cluster["members"] - 1
    )
    inter_dist = next_cluster["distance"]
    silhouette = when(
        inter_dist.isNotNull(),
        zeroifnull(
            try_divide(inter_dist - intra_dist, greatest(intra_dist, inter_dist))
        ),
    )
    return (
        lookup_join(
            df,
            _collect_cluster_moments(df, group_col, cluster_col, feature_cols),
            group_col,
            spread_by=id_col,
        )
        .withColumn("_clusters", transform("_clusters", to_cluster_distance))
        .withColumns(
            {"next_cluster": next_cluster["cluster"], "silhouette": silhouette}
        )
        .drop("_clusters")
    )
