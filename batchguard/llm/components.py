"""Distributed connected components using alternating large-star and small-star steps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchguard.operators.joins import aggregate_for_join
from batchguard.runtime import materialize_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node``, with the smallest node in its component as ``root``.

    ``edges`` has two integer columns. Even long chains converge in few iterations. Neighbour lists
    are never collected: each step only aggregates the minimum neighbour and joins it back.
    """
    oriented_edges = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    current_edges = materialize_as_table(oriented_edges.where("node > root").distinct())
    while not _is_star_forest(current_edges):
        current_edges = materialize_as_table(_small_star(_large_star(current_edges)))
    return current_edges.union(current_edges.select("root", "root").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = aggregate_for_join(edges, ["node"], F.min("root")).toDF(
        "root", "lowest"
    )
    joined = edges.join(min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = aggregate_for_join(edges, ["node"], F.min("root").alias("lowest"))
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges.join(min_neighbours, "node")
        .select(node, "lowest")
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has exactly one edge."""
    nodes = edges.select(F.posexplode(F.array("root", "node")).alias("is_upper", "end"))
    degrees = nodes.groupBy("end").agg(
        F.count("*").alias("n"), F.max("is_upper").alias("is_upper")
    )
    return degrees.where("is_upper = 1 AND n > 1").count() == 0
