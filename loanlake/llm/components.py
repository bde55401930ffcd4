"""Connected components using alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). No step increases the
edge count, and the neighbours of a high-degree node are never collected. Their minimum is computed
by partial aggregation and propagated by a join whose skewed partitions AQE can split.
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

from loanlake.llm.corpus import settled
from loanlake.operators.joins import prepare_for_skew_join


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``pairs`` is a two-column edge list. Direction, duplicate edges, self-loops and edges with a
    null endpoint are ignored.
    """
    endpoints = greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias(
        "root"
    )
    edges = settled(pairs.select(*endpoints).filter("node > root").distinct())
    while not _is_star_forest(edges):
        edges = settled(_small_star(_large_star(edges)))
    return edges


def with_component_root(
    df: DataFrame, roots: DataFrame, node_col: str = "node"
) -> DataFrame:
    """Add the ``root`` of ``node_col``, looked up in the output of :func:`connected_components`."""
    lookup_df = roots.select(col("node").alias(node_col), "root")
    return df.join(lookup_df, node_col, "left").withColumn(
        "root", coalesce("root", node_col)
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy("node").agg(F.min("root").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(min_neighbours, "root", "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        edges.join(_min_neighbours(edges), "node")
        .select(source_node.alias("node"), col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        edges.select(posexplode(array("root", "node")).alias("is_larger", "end"))
        .groupBy("end")
        .agg(count("*").alias("degree"), F.max("is_larger").alias("has_smaller"))
        .filter("has_smaller = 1 AND degree > 1")
        .isEmpty()
    )
