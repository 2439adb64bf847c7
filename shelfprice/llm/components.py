"""Connected components: distributed (hooking and pointer jumping) and task-local (union-find)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from shelfprice.operators.joins import skew_aware_join
from shelfprice.session import materialize


def connected_components(edges: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Label each ``node`` with the smallest id reachable through ``edges`` (``a``, ``b``).

    The smallest node of each ``component`` has no row. If ``known`` labels are given, the edges
    connect their components and the result includes those labels, updated. Each iteration hooks
    every node to its smallest neighbour and contracts the resulting trees, which converges in a
    logarithmic number of iterations on any graph.
    """
    labels, edges = known, _deduplicate_edges(edges)
    while not edges.isEmpty():
        roots = _compress_paths(
            edges.groupBy(col("b").alias("node")).agg(F.min("a").alias("component"))
        )
        if labels is None:
            labels = roots
        else:
            labels = materialize(relabel(labels, "component", roots).unionByName(roots))
        edges = _deduplicate_edges(relabel(relabel(edges, "a", roots), "b", roots))
    return edges.toDF("node", "component").limit(0) if labels is None else labels


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their component ids. Unlabelled nodes are unchanged."""
    joined_df = skew_aware_join(
        df, labels.select("node", "component").toDF(column, "label"), column
    )
    return joined_df.withColumn(column, coalesce("label", column)).select(df.columns)


def union_find(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge new edges into the existing ``roots`` and return each node's smallest connected node."""
    roots = roots.copy()
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    ordered_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(ordered_edges.filter(col("a") < col("b")).distinct())


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node of a forest at its root, halving path lengths in each iteration."""
    while True:
        parents = materialize(parents.select("node", "component"))
        with_grandparents = skew_aware_join(
            parents, parents.toDF("component", "above"), "component"
        )
        if not with_grandparents.agg(count("above")).first()[0]:
            return parents
        parents = with_grandparents.withColumn(
            "component", coalesce("above", "component")
        )
