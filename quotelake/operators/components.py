"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, lit

from quotelake.sources.scratch import materialize


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map every non-root ``node`` to its ``root``, the smallest node in its component.

    ``raw_edges`` is a two-column edge list. Large-star and small-star steps (Kiveris et al., 2014) reattach
    nodes to smaller ones until only stars remain. The number of iterations grows with the logarithm of the
    longest path. Each iteration is materialized to truncate the lineage.
    """
    edges = materialize(_canonicalize_edges(raw_edges))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _canonicalize_edges(raw_edges: DataFrame) -> DataFrame:
    """Orient each edge from its larger to its smaller node, dropping self-loops and duplicates."""
    endpoint_cols = raw_edges.columns
    edges = raw_edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    return edges.filter(col("node") != col("root")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined = edges.join(
        _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return _canonicalize_edges(
        joined.select("node", coalesce("least", "root").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = _min_neighbours(edges)
    return _canonicalize_edges(
        edges.join(min_neighbours, "node").select("root", "least").union(min_neighbours)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and no parent has a parent of its own."""
    endpoints = edges.select("node", lit(True).alias("hangs")).union(
        edges.select("root", lit(False))
    )
    degrees = endpoints.groupBy("node").agg(
        count_if("hangs").alias("roots"), count("*").alias("links")
    )
    return degrees.filter((col("roots") > 0) & (col("links") > 1)).isEmpty()
