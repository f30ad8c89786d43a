"""Distributed connected components for graphs of any size and topology.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The number of iterations grows only logarithmically with the longest path.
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

from gaugeline.operators.partitioning import join_lookup
from gaugeline.sources.folders import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-leader ``vertex`` to its ``leader``, the smallest vertex in its component.

    Args:
        edges: An edge list with two non-null columns of the same orderable type.
    """
    src, dst = edges.columns
    oriented_edges = materialize(
        edges.select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
        .filter("high <> low")
        .distinct()
    )
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(_small_star(_large_star(oriented_edges)))
    return oriented_edges.toDF("vertex", "leader")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex's larger neighbours to the smallest of the vertex and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    new_low = coalesce("lowest", "low").alias("low")
    return join_lookup(edges, min_neighbours, ["low"], "left").select("high", new_low)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        join_lookup(edges, min_neighbours, ["high"])
        .select(new_high, "lowest")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex that has a smaller neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("is_high", "vertex")
    )
    degrees = endpoints.groupBy("vertex").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.filter("is_high = 1 AND degree > 1").isEmpty()
