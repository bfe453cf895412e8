"""Iterative graph algorithms built from joins and aggregations. Each iteration is materialized."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_aggregate,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every endpoint of the edges ``a, b``.

    Each component is labelled by its smallest node. Every iteration merges each component with a
    neighbouring one, at least halving their number.
    """
    labels = (
        _symmetrize_edges(edges).selectExpr("a AS node", "a AS component").distinct()
    )
    cross_edges, n_cross_edges = materialize_with_count(
        edges.select("a", "b").filter("a != b")
    )
    while n_cross_edges:
        roots = _find_roots(
            materialize(
                _symmetrize_edges(cross_edges).groupBy("a").agg(F.min("b").alias("b"))
            )
        )
        with_roots = labels.join(
            roots.withColumnRenamed("node", "component"), "component", "left"
        )
        labels = materialize(
            with_roots.selectExpr("node", "coalesce(root, component) AS component")
        )
        cross_edges, n_cross_edges = materialize_with_count(
            _contract_edges(cross_edges, roots).distinct()
        )
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("least"))
    return labels.join(min_nodes, "component").selectExpr("node", "least AS component")


def spanning_forest(edges: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Return the minimum spanning forest of the edges ``a, b``, ranked by ``order_by``.

    Uses Boruvka's algorithm: every component selects its minimum outgoing edge, and the merged
    components are contracted. The ordering must have no ties.
    """
    edge = F.struct(F.struct(*order_by).alias("rank"), F.struct("*").alias("row"))
    ranked = edges.select("a", "b", edge.alias("edge")).filter("a != b")
    cross_edges, n_cross_edges = materialize_with_count(ranked)
    forest = cross_edges.select("edge").limit(0)
    while n_cross_edges:
        min_edges = (
            _symmetrize_edges(cross_edges)
            .groupBy("a")
            .agg(F.expr("min(struct(edge, b)) AS choice"))
        )
        selected_edges = materialize(min_edges.select("a", "choice.*"))
        forest = forest.union(selected_edges.select("edge"))
        contracted = _contract_edges(cross_edges, _find_roots(selected_edges)).groupBy(
            "a", "b"
        )
        cross_edges, n_cross_edges = materialize_with_count(
            contracted.agg(F.min("edge").alias("edge"))
        )
    return forest.select("edge.row.*").distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    other_cols = [name for name in edges.columns if name not in ("a", "b")]
    return edges.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))", *other_cols
    )


def _find_roots(selected_edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for the trees in which every node ``a`` points to its parent ``b``.

    Each tree has one pair of nodes that point to each other; the smaller becomes the root. Pointer
    jumping then doubles the distance covered in every iteration.
    """
    parent_pointers = selected_edges.selectExpr("a AS b", "b AS beyond")
    pointers = selected_edges.join(parent_pointers, "b").selectExpr(
        "a AS node", "IF(beyond = a, least(a, b), b) AS root", "beyond = a AS is_final"
    )
    while True:
        parent_pointers = pointers.selectExpr(
            "node AS root", "root AS beyond", "is_final"
        )
        next_pointers = pointers.drop("is_final").join(parent_pointers, "root")
        next_pointers = next_pointers.selectExpr("node", "beyond AS root", "is_final")
        pointers, n_unresolved = materialize_with_aggregate(
            next_pointers, F.expr("count_if(NOT is_final)")
        )
        if not n_unresolved:
            return pointers.drop("is_final")


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each edge's endpoints with their roots, dropping edges within the same tree."""
    for endpoint in "ab":
        edges = edges.join(roots.toDF(endpoint, f"root_{endpoint}"), endpoint)
    endpoints = {"a": F.least("root_a", "root_b"), "b": F.greatest("root_a", "root_b")}
    return (
        edges.filter("root_a != root_b").withColumns(endpoints).drop("root_a", "root_b")
    )
