"""Connected components by alternating star contractions (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from zoneload.operators.reuse import materialize
from zoneload.operators.skew import salted_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its ``component``, the minimum node it is connected to.

    The minimum node of each component is omitted from the output. The number of iterations grows logarithmically
    with the length of the longest path, and no iteration increases the number of edges.
    """
    endpoint_columns = edges.columns
    edges = edges.select(
        greatest(*endpoint_columns).alias("high"), least(*endpoint_columns).alias("low")
    )
    edges = materialize(edges.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has exactly one neighbour."""
    return (
        edges.unpivot([], ["high", "low"], "end", "node")
        .groupBy("node")
        .agg(
            count("*").alias("neighbours"),
            bool_or(col("end") == "high").alias("has_lower"),
        )
        .filter(col("has_lower") & (col("neighbours") > 1))
        .isEmpty()
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour, if that is smaller than the node.

    The join is salted because the centre of a large star is a hot key.
    """
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    edges_with_min = salted_join(edges, min_neighbours, ["low"], ["high"], "left")
    return edges_with_min.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    reconnected_node = when(col("low") == col("lowest"), col("high")).otherwise(
        col("low")
    )
    return (
        edges.join(_get_min_neighbours(edges), "high")
        .select(reconnected_node.alias("high"), col("lowest").alias("low"))
        .distinct()
    )
