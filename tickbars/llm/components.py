"""Connected components for duplicate graphs: typically many small stars and a few huge ones."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.batches import coalesce_batches
from tickbars.llm.hot_keys import HotKeys
from tickbars.sources.scratch import materialize_with_aggregate

_EDGE_BATCH_BYTES = 16 << 20


def find_component_roots(pairs: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node in the edge list ``a, b``.

    ``root`` is the smallest node in the component. Edges are directed from larger to smaller
    nodes. Each iteration contracts edges within tasks, connects the parents of each node and
    applies pointer jumping. Iterations only remove edges or decrease their endpoints, so the
    algorithm has converged once the edge count and the sum of endpoints stop changing.
    """
    stats_expr = F.expr("struct(count(*), sum(CAST(node AS DECIMAL(30)) + parent))")
    edges, stats = materialize_with_aggregate(_contract_locally(pairs), stats_expr)
    previous_stats = (0, None)
    while tuple(stats) != previous_stats:
        previous_stats = tuple(stats)
        edges, stats = materialize_with_aggregate(
            _contract_locally(_shortcut_edges(edges)), stats_expr
        )
    return edges.toDF("node", "root")


def label_local_components(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label nodes 0, 1, ... of an in-memory graph with the smallest node in their component."""
    labels = np.arange(n_nodes)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
        is_unmerged = labels[a] != labels[b]
        a = labels[a[is_unmerged]]
        b = labels[b[is_unmerged]]
    return labels


def _contract_locally(pairs: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, _EDGE_BATCH_BYTES):
            nodes, endpoints = np.unique(
                np.concatenate(batch.columns), return_inverse=True
            )
            parents = nodes[
                label_local_components(len(nodes), *endpoints.reshape(2, -1))
            ]
            yield pa.record_batch({"node": nodes, "parent": parents}).filter(
                nodes != parents
            )

    edges = (
        pairs.select("a", "b").filter("a != b").withColumn("node", F.greatest("a", "b"))
    )
    rebalanced = edges.hint("rebalance", "node").drop("node")
    return rebalanced.mapInArrow(contract_partition, "node long, parent long")


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    grandparents = min_parents.toDF("parent", "beyond")
    joined = HotKeys.of(edges, "parent").join(
        edges.join(min_parents, "node"), grandparents, "left"
    )
    return joined.selectExpr(
        "IF(parent = least, node, least) AS a", "coalesce(beyond, parent) AS b"
    )
