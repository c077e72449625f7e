"""Skew-resistant group aggregation and connected components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    when,
)

from touchline.functions.expressions import named
from touchline.operators.frames import materialize_with_metrics, task_count


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    spread_by: str,
    having: str = "TRUE",
    **aggregates: Column
) -> DataFrame:
    """Add each group's ``aggregates`` to its rows, keeping only the groups that satisfy ``having``.

    Unlike a window function, this does not force a whole group into one task. Aggregates are partially computed before
    the shuffle, rows are salted by ``spread_by``, and each group's result is replicated only to the salts it uses.
    """
    salted = rows.withColumn(
        "_salt", pmod(F.hash(spread_by), lit(4 * task_count(rows.sparkSession)))
    )
    aggregated = (
        salted.groupBy(key)
        .agg(*named(aggregates), collect_set("_salt").alias("_salt"))
        .filter(having)
    )
    return salted.join(
        aggregated.withColumn("_salt", explode("_salt")), [key, "_salt"]
    ).drop("_salt")


def _ordered_edge(a: Column | str, b: Column | str) -> list[Column]:
    return [greatest(a, b).alias("id"), least(a, b).alias("parent")]


def components(edges: DataFrame) -> DataFrame:
    """Find the connected components of the undirected edges (``a``, ``b``).

    Returns each ``id`` with the ``lowest`` id in its component, omitting the lowest node itself. Each iteration links
    a node's neighbours to the minimum of the node and its neighbours. This preserves connectivity and halves path
    lengths until every component is a star graph.
    """
    links = edges.filter("a != b").select(*_ordered_edge("a", "b")).distinct()
    links, metrics = materialize_with_metrics(links, moved=count("*"))
    while metrics["moved"]:
        # Emit each edge once per endpoint to find the minimum neighbour of both nodes.
        adjacency = links.select(
            "id", "parent", explode(array("id", "parent")).alias("node")
        )
        adjacency = adjacency.select(
            "node", when(col("node") == col("id"), col("parent")).otherwise(col("id"))
        )
        adjacency = with_group_aggregates(
            adjacency.toDF("node", "other"),
            "node",
            "other",
            lowest=F.min(least("node", "other")),
        )
        relinked = adjacency.filter("other != lowest").select(
            *_ordered_edge("other", "lowest"), expr("node != lowest AS moved")
        )
        relinked = relinked.groupBy("id", "parent").agg(F.max("moved").alias("moved"))
        links, metrics = materialize_with_metrics(relinked, moved=count_if("moved"))
    return links.select("id", col("parent").alias("lowest"))
