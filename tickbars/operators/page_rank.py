"""Weighted PageRank by power iteration. Each iteration joins, aggregates and materializes."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.sources.scratch import materialize, materialize_with_aggregate


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute ``node, score`` from the edges ``source, target, weight``. Scores sum to 1.

    Teleport probability and the scores of dangling nodes are distributed uniformly. Iteration
    stops when the L1 change in scores is within ``tolerance``. Each iteration shrinks that change
    to at most ``damping`` times its previous value, so convergence is guaranteed.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    links = edges.join(out_weights, "source")
    links = materialize(
        links.selectExpr("source AS node", "target", "weight / total AS share")
    )
    nodes = nodes.join(out_weights.withColumnRenamed("source", "node"), "node", "left")
    nodes, (n_nodes, n_non_dangling) = materialize_with_aggregate(
        nodes.selectExpr("node", "total IS NOT NULL AS points"),
        F.expr("struct(greatest(count(*), 1), count_if(points))"),
    )
    scores = nodes.withColumn("score", F.lit(1 / n_nodes))
    non_dangling_mass = n_non_dangling / n_nodes
    delta = math.inf
    while delta and delta > tolerance:
        base_score = (1 - damping * non_dangling_mass) / n_nodes
        contribs = links.join(scores, "node").selectExpr(
            "target AS node", "share * score AS flow"
        )
        combined = scores.select("node", "points", "score").unionByName(
            contribs, allowMissingColumns=True
        )
        next_scores = combined.groupBy("node").agg(
            F.max("points").alias("points"),
            F.max("score").alias("before"),
            (base_score + damping * F.coalesce(F.sum("flow"), F.lit(0.0))).alias(
                "score"
            ),
        )
        scores, (non_dangling_mass, delta) = materialize_with_aggregate(
            next_scores,
            F.expr("struct(sum(IF(points, score, 0)), sum(abs(score - before)))"),
        )
    return scores.select("node", "score")
