"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from buycast.operators.lookups import join_lookup
from buycast.session import checkpoint_df


def _normalise_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate edges as ``high, low`` pairs, merging their ``moved`` flags."""
    endpoints = greatest("left", "right").alias("high"), least("left", "right").alias(
        "low"
    )
    valid_edges = edges.filter(col("left") != col("right"))
    return checkpoint_df(
        valid_edges.groupBy(*endpoints).agg(F.max("moved").alias("moved"))
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Point each node at its grandparent and redirect all other edges to their endpoints' parents."""
    parents = checkpoint_df(edges.groupBy("high").agg(F.min("low")))
    edges = join_lookup(edges, parents.toDF("high", "above_high"), ["high"], ["low"])
    edges = join_lookup(edges, parents.toDF("low", "above_low"), ["low"], ["high"])
    is_parent_edge = col("low") == col("above_high")
    return edges.select(
        when(is_parent_edge, col("high")).otherwise(col("above_high")).alias("left"),
        coalesce("above_low", "low").alias("right"),
        (~is_parent_edge | col("above_low").isNotNull()).alias("moved"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` is a two-column edge list. A node's parent is its smallest neighbour. Each iteration
    of connect, shortcut and alter (Liu and Tarjan, 2019) halves path lengths without adding edges,
    until only star graphs remain. Self-loops, duplicate edges and edges with a null endpoint are
    ignored.
    """
    edges = _normalise_edges(edges.toDF("left", "right").withColumn("moved", lit(True)))
    while edges.filter("moved").count():
        edges = _normalise_edges(_contract_edges(edges))
    return edges.select(col("high").alias("node"), col("low").alias("root"))
