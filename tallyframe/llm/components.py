"""Connected components by alternating large-star and small-star steps.

See Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected components in MapReduce and beyond" (2014).
Adjacency lists are never collected: each node's minimum neighbor is aggregated and joined back to the edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tallyframe.llm.frames import skew_safe_join, materialize_narrow
from tallyframe.storage import keeps_only_result


@keeps_only_result
def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root `node` of a two-column edge list to its `root`, the smallest id in its component.

    Duplicate edges, self-loops and edges with a null endpoint are ignored. The number of steps is logarithmic in the
    number of nodes. Each step is materialized, so losing an executor only recomputes part of one step.
    """
    src, dst = (links[position] for position in range(2))
    ordered = links.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = materialize_narrow(ordered.distinct())
    while not _is_star_forest(edges):
        edges = materialize_narrow(_small_star(materialize_narrow(_large_star(edges))))
    return edges


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum id in its neighborhood, including itself."""
    joined = skew_safe_join(
        edges, _min_neighbors(edges).withColumnRenamed("node", "root"), ["root"], "left"
    )
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum id among them."""
    joined = skew_safe_join(edges, _min_neighbors(edges), ["node"])
    relinked_node = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    return joined.select(
        relinked_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_upper", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("is_upper").alias("is_upper"), count("*").alias("degree")
    )
    return degrees.filter("is_upper = 1 AND degree > 1").count() == 0
