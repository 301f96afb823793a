"""Connected components using alternating large-star and small-star contractions.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step uses only
aggregations and joins, so neither a long chain nor a high-degree node ends up in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from tidebook.session import materialize_as_table


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node in its component, given undirected edges between ``node`` and ``other``.

    The result has the columns ``node`` and ``root``. Roots themselves and isolated nodes are excluded.
    """
    edges = input_edges.filter("node <> other").select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    edges = materialize_as_table(edges.distinct())
    while not _has_converged(edges):
        edges = materialize_as_table(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "root")


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("other").alias("least"))
        .withColumnRenamed("node", "other")
    )
    return edges.join(min_neighbours, "other", "left").select(
        "node", coalesce("least", "other").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("least"))
    source = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    return (
        edges.join(min_neighbours, "node")
        .select(source.alias("node"), col("least").alias("other"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("edges"), F.min("other").alias("least"))
    )
    return degrees.filter("edges > 1 AND least < node").isEmpty()
