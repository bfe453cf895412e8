"""Cluster symbols by their hourly trading activity."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.operators.archive import has_valid_moment
from tickbars.sources.scratch import materialize, create_scratch_folder
from tickbars.sources.tables import load

HOURS = range(10, 18)
SHARES = [f"share_{hour}" for hour in HOURS]

Centroids = Mapping[int, Sequence[float]]


def build_hourly_profiles(archive: DataFrame, min_candles: int = 30) -> DataFrame:
    """Compute each symbol's distinct candle count and the share of those candles in each hour."""
    in_trading_hours = moments.in_time_range(100 * HOURS.start, 100 * HOURS.stop)
    candles = (
        archive.filter(has_valid_moment() & in_trading_hours)
        .select("symbol", "moment")
        .distinct()
    )
    shares = (
        f"avg(int(hhmm div 100 = {hour})) AS {name}"
        for hour, name in zip(HOURS, SHARES)
    )
    return (
        candles.withColumn("hhmm", moments.hhmm_of())
        .groupBy("symbol")
        .agg(F.expr("count(*) AS n_candles"), *map(F.expr, shares))
        .filter(f"n_candles >= {min_candles}")
    )


def cluster_profiles(
    profiles: DataFrame, centroids_path: str, tolerance: float = 1e-4
) -> DataFrame:
    """Group the profiles into up to four clusters with k-means, and save the centroids.

    Lloyd's algorithm is initialized from each symbol's busiest two-hour block, so the result is
    deterministic and never worse than that assignment. It stops once no symbol is closer to
    another centroid than to its own by more than ``tolerance``, in squared distance.
    """
    profiles = materialize(profiles)
    cluster = _initial_cluster()
    centroids = _compute_centroids(profiles, cluster)
    while centroids:
        nearest = _nearest_centroid(centroids)
        improvement = _distance_to_centroid(centroids, cluster) - nearest["distance"]
        updated_clusters = _summarize_clusters(
            profiles, nearest["cluster"], F.max(improvement)
        ).collect()
        if max(row[-1] for row in updated_clusters) <= tolerance:
            break
        cluster = nearest["cluster"]
        centroids = {row[0]: row[1:-1] for row in updated_clusters}

    _summarize_clusters(
        profiles, cluster, F.expr("count(*) AS n_symbols")
    ).write.parquet(centroids_path)
    assignment_columns = (
        cluster.alias("cluster"),
        _distance_to_centroid(centroids, cluster).alias("distance"),
    )
    return profiles.select("symbol", "n_candles", *assignment_columns)


def activity_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the archived symbols into up to four groups by intraday activity profile."""
    profiles = build_hourly_profiles(load(spark, data_dir, "candle_archive"))
    return cluster_profiles(profiles, f"{create_scratch_folder(spark)}/centres")


def _initial_cluster() -> Column:
    blocks = (
        f"struct(-round(({first_share} + {second_share}) * n_candles) AS lack, {label} AS cluster)"
        for label, (first_share, second_share) in enumerate(
            zip(SHARES[::2], SHARES[1::2])
        )
    )
    return F.expr(f"least({', '.join(blocks)}).cluster")


def _summarize_clusters(
    profiles: DataFrame, cluster: Column, *extra_aggs: Column
) -> DataFrame:
    # Decimal sums are exact, so the means do not depend on how the rows are partitioned.
    means = (
        F.expr(f"double(avg(CAST({name} AS DECIMAL(18, 17)))) AS {name}")
        for name in SHARES
    )
    return profiles.groupBy(cluster.alias("cluster")).agg(*means, *extra_aggs)


def _compute_centroids(profiles: DataFrame, cluster: Column) -> Centroids:
    return {row[0]: row[1:] for row in _summarize_clusters(profiles, cluster).collect()}


def _squared_distance(centroid: Sequence[float]) -> str:
    return " + ".join(
        f"pow({name} - {mean!r}D, 2)" for name, mean in zip(SHARES, centroid)
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    candidates = (
        f"struct({_squared_distance(centroid)} AS distance, {label} AS cluster)"
        for label, centroid in centroids.items()
    )
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _distance_to_centroid(centroids: Centroids, cluster: Column) -> Column:
    entries = (
        f"{label}, {_squared_distance(centroid)}"
        for label, centroid in centroids.items()
    )
    return F.expr(f"CAST(map({', '.join(entries)}) AS MAP<INT, DOUBLE>)")[cluster]
