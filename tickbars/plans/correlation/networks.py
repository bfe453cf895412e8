"""Graph analysis of the market, with symbols as nodes and correlations as edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.operators.bars import FIVE_MINUTES_MS, close_bars
from tickbars.operators.graphs import connected_components, spanning_forest
from tickbars.operators.page_rank import page_rank
from tickbars.operators.pair_sums import correlate_pairs
from tickbars.operators.ticks import positive_price_ticks
from tickbars.operators.tiles import PAIR_KEYS
from tickbars.sources.scratch import materialize
from tickbars.sources.tables import load


def cluster_symbols(
    bars: DataFrame, min_corr: float = 0.7, min_returns: int = 30
) -> DataFrame:
    """Find connected components of highly correlated symbols, labeled by their smallest symbol."""
    bars = materialize(bars)
    edges = materialize(
        _correlation_edges(bars, min_returns).filter(f"corr >= {min_corr}")
    )
    degrees = (
        edges.selectExpr("explode(array(a, b)) AS symbol").groupBy("symbol").count()
    )
    components = connected_components(edges).toDF("symbol", "cluster")
    cluster_sizes = components.groupBy("cluster").agg(F.expr("count(*) AS size"))
    return (
        bars.select("symbol")
        .distinct()
        .join(
            components.join(cluster_sizes, "cluster").join(degrees, "symbol"),
            "symbol",
            "left",
        )
        .selectExpr(
            "symbol",
            "coalesce(cluster, symbol) AS cluster",
            "coalesce(size, 1) AS cluster_size",
            "coalesce(count, 0) AS n_links",
        )
    )


def maximum_spanning_forest(bars: DataFrame, min_returns: int = 20) -> DataFrame:
    """Build the maximum spanning forest of the correlations, compared at nine decimals."""
    forest = spanning_forest(
        _correlation_edges(bars, min_returns), [-F.round("corr", 9), "a", "b"]
    )
    return forest.toDF(*PAIR_KEYS, "corr")


def leader_scores(
    bars: DataFrame, margin: float = 0.01, min_returns: int = 10
) -> DataFrame:
    """Run PageRank on a graph with edges from each symbol to those that lead it by one bar.

    A symbol leads another if the absolute correlation of its earlier returns with the other's later
    returns exceeds the reverse by more than ``margin``. That difference is the edge weight.
    """
    bars = materialize(bars)
    edges = materialize(
        correlate_pairs(bars, [-1, 1])
        .filter(f"n_returns >= {min_returns} AND corr IS NOT NULL")
        .groupBy(*PAIR_KEYS)
        .agg(
            F.expr("count(*) AS n_ways"),
            F.expr("sum(shift * abs(corr)) AS lead_of_sec2"),
        )
        .filter(f"n_ways = 2 AND abs(lead_of_sec2) > {margin}")
        .selectExpr(
            "IF(lead_of_sec2 > 0, sec1, sec2) AS source",
            "IF(lead_of_sec2 > 0, sec2, sec1) AS target",
            "abs(lead_of_sec2) AS weight",
        )
    )
    scores = page_rank(bars.selectExpr("symbol AS node").distinct(), edges)
    in_degrees = edges.groupBy(F.col("target").alias("node")).count()
    return scores.join(in_degrees, "node", "left").selectExpr(
        "node AS symbol", "coalesce(count, 0) AS n_followers", "score"
    )


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols that are transitively connected by five-minute correlations of 0.7 or more."""
    return cluster_symbols(_load_close_bars(spark, data_dir, FIVE_MINUTES_MS))


def correlation_spanning_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the maximum spanning forest of the five-minute correlation graph."""
    return maximum_spanning_forest(_load_close_bars(spark, data_dir, FIVE_MINUTES_MS))


def lead_lag_leader_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score symbols by PageRank on one-minute leads, favoring those that lead other leaders."""
    return leader_scores(_load_close_bars(spark, data_dir, moments.MINUTE_MS))


def _load_close_bars(spark: SparkSession, data_dir: str, width_ms: int) -> DataFrame:
    return close_bars(positive_price_ticks(load(spark, data_dir, "ticks")), [width_ms])


def _correlation_edges(bars: DataFrame, min_returns: int) -> DataFrame:
    pairs = correlate_pairs(bars).filter(
        f"n_returns >= {min_returns} AND corr IS NOT NULL"
    )
    return pairs.selectExpr("sec1 AS a", "sec2 AS b", "corr")
