"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

Neither step increases the edge count, and the number of iterations is logarithmic in the component
size. A root ends up adjacent to its entire component, so edges are salted to avoid skew: a node's
neighbours are never collected in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from skyledger.session import materialize, get_shuffle_partitions


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` must have two node columns. Each iteration is materialized to truncate its lineage.
    """
    oriented = edges.select(greatest(*edges.columns), least(*edges.columns))
    edges = materialize(
        oriented.toDF("node", "neighbour").filter("node > neighbour"), "links"
    )
    while True:
        edges = materialize(_small_star(_large_star(edges)), "links")
        if _is_star_forest(edges):
            return edges.toDF("node", "root")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``smallest``, the minimum of each edge's node and all of that node's neighbours."""
    salt = pmod(xxhash64("neighbour"), lit(get_shuffle_partitions(edges.sparkSession)))
    salted = edges.withColumn("salt", salt).repartition("node", "salt")
    partial_mins = salted.groupBy("node", "salt").agg(
        F.min("neighbour").alias("smallest")
    )
    node_min = least("node", F.min("smallest").over(Window.partitionBy("node")))
    return salted.join(partial_mins.withColumn("smallest", node_min), ["node", "salt"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    bidirectional = _with_min_neighbour(edges.union(edges.select("neighbour", "node")))
    return bidirectional.filter("neighbour > node").selectExpr(
        "neighbour AS node", "smallest AS neighbour"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    node_expr = "if(neighbour = smallest, node, neighbour) AS node"
    return (
        _with_min_neighbour(edges)
        .selectExpr(node_expr, "smallest AS neighbour")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        posexplode(array("neighbour", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("degree")
    )
    return degrees.filter("points = 1 AND degree > 1").count() == 0
