"""Connected components via alternating large-star and small-star (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.llm.frames import skew_safe_join
from panelwright.session import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    The first two columns of ``input_edges`` are the endpoints. Roots and isolated nodes are
    omitted from the result. The number of iterations is logarithmic in the component size, and the
    edge count never grows. Each iteration is materialized, so losing an executor only reruns that
    executor's tasks.
    """
    endpoint_cols = input_edges.columns[:2]
    edges = input_edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges = materialize(edges.filter("node > root").distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _has_converged(edges: DataFrame) -> bool:
    """Check that every node has exactly one root and that no root has a root of its own."""
    endpoints = edges.select("node", F.lit(1).alias("up")).union(
        edges.select("root", F.lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("up").alias("up"), F.count("*").alias("degree")
    )
    return degrees.filter("up = 1 AND degree > 1").count() == 0


def _min_neighbors(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    joined = skew_safe_join(
        edges, _min_neighbors(edges, "root"), ["root"], "node", "left"
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its smallest neighbor."""
    joined = skew_safe_join(edges, _min_neighbors(edges, "node"), ["node"], "root")
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(node.alias("node"), F.col("lowest").alias("root")).distinct()
