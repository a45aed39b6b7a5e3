"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The algorithm
converges in few iterations even on long chains, and the edge count never exceeds that of the input.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least

from inciscope.operators.joins import lookup_join
from inciscope.operators.rows import explode_records
from inciscope.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two columns of node ids. Direction, duplicate edges and self-loops are ignored.
    """
    endpoints = edges.columns
    oriented = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    forest = materialize(oriented.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(forest):
        forest = materialize(_small_star(_large_star(forest)))
    return forest


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_neighbours, "root", "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_edges = explode_records(
        {"node": col(endpoint), "root": col("lowest")} for endpoint in ("node", "root")
    )
    return (
        lookup_join(edges, _min_neighbours(edges), "node")
        .select(new_edges)
        .filter(col("node") != col("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = explode_records(
        {"id": col(endpoint), "is_upper": endpoint == "node"}
        for endpoint in ("node", "root")
    )
    is_unconverged = bool_or("is_upper") & (count("*") > 1)
    return (
        edges.select(endpoints)
        .groupBy("id")
        .agg(is_unconverged.alias("open"))
        .filter("open")
        .isEmpty()
    )
