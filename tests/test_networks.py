"""Compare graph algorithms and the queries built on them with reference implementations."""

import random

import numpy as np
import pandas as pd
import pytest

from tests.helpers import (
    assert_same_table,
    create_df,
    collect_sorted_rows,
    run_sql_to_pandas,
)
from tickbars.operators.graphs import connected_components
from tickbars.operators.page_rank import page_rank
from tickbars.queries import correlation_spanning_tree, lead_lag_leader_scores

LEADS_SQL = """
WITH bars AS ${minute_bars}, shifts(shift) AS (VALUES (-1), (1)), matches AS ${shifted_matches},
leads AS (
    SELECT if(shift < 0, sec1, sec2) AS leader, if(shift < 0, sec2, sec1) AS follower,
           abs(corr) AS strength
    FROM ${pair_correlations}
    WHERE n_returns >= 10
)
SELECT a.follower, a.leader, a.strength - b.strength AS weight
FROM leads a JOIN leads b ON a.leader = b.follower AND a.follower = b.leader
WHERE weight > 0.01
"""


def exact_page_rank(nodes: list[str], edges: list[tuple]) -> np.ndarray:
    weights = pd.DataFrame(0.0, nodes, nodes)
    for source, target, weight in edges:
        weights.loc[source, target] += weight
    transition_matrix = (
        weights.div(weights.sum(axis=1), axis=0).fillna(1 / len(nodes)).to_numpy()
    )
    teleport_vector = np.full(len(nodes), 0.15 / len(nodes))
    return np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T, teleport_vector
    )


def test_connected_components_handles_long_chains(spark):
    chain = [f"n{index:03d}" for index in random.Random(4).sample(range(60), 60)]
    star = [("hub", f"spoke{index}") for index in range(30)]
    edges = [*zip(chain, chain[1:]), *star, *star[:5], ("loop", "loop")]
    expected = dict.fromkeys(chain, "n000") | {spoke: "hub" for _, spoke in star}
    components_df = connected_components(create_df(spark, edges, "a string, b string"))
    assert dict(collect_sorted_rows(components_df)) == expected | {
        "hub": "hub",
        "loop": "loop",
    }


def test_spanning_tree_matches_kruskal(spark, odd_dir):
    edges = run_sql_to_pandas(
        odd_dir,
        """SELECT sec1, sec2, corr FROM ${five_minute_correlations}
           WHERE n_returns >= 20 ORDER BY round(corr, 9) DESC, sec1, sec2""",
    )
    components = {symbol: {symbol} for symbol in {*edges.sec1, *edges.sec2}}
    tree_edge_indices = []
    for index, a, b, _ in edges.itertuples():
        if b not in components[a]:
            tree_edge_indices.append(index)
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    assert 3 < len(tree_edge_indices) < len(edges)
    assert_same_table(
        correlation_spanning_tree(spark, odd_dir), edges.loc[tree_edge_indices]
    )


def test_page_rank_converges_with_default_settings(spark):
    rng = random.Random(6)
    nodes = [f"n{index}" for index in range(40)]
    edges = [(a, b, rng.random()) for a in nodes[:30] for b in rng.sample(nodes, 6)]
    scores_df = page_rank(
        create_df(spark, [(node,) for node in nodes], "node string"),
        create_df(spark, edges, "source string, target string, weight double"),
    )
    expected = dict(zip(nodes, exact_page_rank(nodes, edges)))
    assert dict(collect_sorted_rows(scores_df)) == pytest.approx(expected, abs=1e-10)
