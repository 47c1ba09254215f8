"""Connected components of a graph stored as an edge list."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.operators.joins import find_roots
from metricloom.sources.scratch import materialize


def connected_components(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Node ids may be of any orderable type. Each iteration hooks nodes to their smallest neighbour,
    contracts the resulting trees to their roots, and keeps only the edges between trees. Every two
    iterations at least halve the number of nodes with edges, and no adjacency lists are built.
    """
    edges, root_maps = _orient_edges(df, src, dst), []
    while not edges.isEmpty():
        parents = edges.groupBy("node").agg(F.min("smaller").alias("parent"))
        root_maps.append(find_roots(parents, "node", "parent").select("node", "root"))
        for endpoint in ("node", "smaller"):
            joined = edges.join(root_maps[-1].toDF(endpoint, "root"), endpoint, "left")
            edges = joined.withColumn(endpoint, F.coalesce("root", endpoint)).drop(
                "root"
            )
        edges = _orient_edges(edges, "node", "smaller")
    forest = reduce(DataFrame.union, root_maps, edges.toDF("node", "root"))
    if len(root_maps) <= 1:
        return forest
    return find_roots(forest.toDF("node", "parent"), "node", "parent").select(
        "node", "root"
    )


def _orient_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    non_loop_edges = edges.filter(F.col(src) != F.col(dst))
    oriented = non_loop_edges.select(F.greatest(src, dst), F.least(src, dst)).toDF(
        "node", "smaller"
    )
    return materialize(oriented.distinct())
