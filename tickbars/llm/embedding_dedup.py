"""Cluster near-duplicate embeddings by cosine similarity.

Counting collisions over the full dataset would touch a fixed fraction of all pairs, so vectors are
first bucketed into LSH cells of roughly constant size and collisions are counted per cell. Tasks
emit match counts and a spanning forest rather than all pairs. Larger datasets need more hash tables
to reach the target recall, so tables are searched in batches to bound executor disk usage.

Exact duplicates are collapsed first. A large cluster of near duplicates is represented as a ball:
all vectors within half the threshold angle of a centre. By the triangle inequality they all match
each other, so they are counted without pairwise comparison.
"""

import math
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm.batches import add_computed_columns, as_lists
from tickbars.llm.collision_counting import (
    CollisionIndex,
    cosine_similarities,
    unit_rows,
)
from tickbars.llm.components import label_local_components, find_component_roots
from tickbars.llm.hot_keys import HotKeys
from tickbars.session import configured, get_shuffle_partitions
from tickbars.sources.scratch import (
    materialize_for_join,
    materialize,
    materialize_with_count,
)

_NO_BALL = -1

# Have Spark delete a step's shuffle files as soon as its result is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def embedding_components(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.98,
    n_lines: int = 32,
    cell_size: int = 1_024,
    sample_size: int = 2_048,
    seed: int = 0,
    tables_at_once: int = 3,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for every ``vec_id, embedding`` row.

    Two vectors match if their double-precision cosine similarity is at least ``threshold``. There
    are no false positives, and each true match is found with probability at least ``recall``.
    ``component_id`` is the smallest id in the connected component; that vector is marked ``kept``.

    A task compares at most about ``2 * cell_size`` vectors per side. Ball centres are estimated
    from a hash-based sample of ``sample_size`` vectors and affect cost, not which pairs can match.
    About ``tables_at_once`` copies of the vectors are shuffled at a time; results are unaffected.

    Vectors that are null, empty or zero, or have a null or non-finite element, never match.
    Neither do rows with a null id, which are kept with a null component. Vectors of different
    dimensions never match. Duplicate rows match each other, and rows that share an id share a
    component. Other input columns are dropped.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("The threshold and the recall must lie between 0 and 1")
    if tables_at_once < 1:
        raise ValueError("At least one table must be searched at a time")
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    distinct = rows.filter(_is_valid_vector()).groupBy("embedding")
    distinct = distinct.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    with configured(vectors.sparkSession, _SHUFFLE_CLEANUP_CONF):
        distinct, n_points = materialize_with_count(distinct)
    index = CollisionIndex.calibrated(
        threshold, recall, n_points / cell_size, n_lines, seed
    )
    ball_threshold = math.cos(math.acos(threshold) / 2) + 1e-9
    centres = _find_ball_centres(
        distinct, ball_threshold, sample_size, cell_size / 2 / max(n_points, 1)
    )
    points = materialize(_assign_cells(distinct, index, centres, ball_threshold))

    def search_tables(first_table: int) -> DataFrame:
        tiles = _assign_tiles(
            points, range(first_table, first_table + tables_at_once), 2 * cell_size
        )
        with configured(vectors.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return materialize(_search_tiles(tiles, index, threshold))

    matches = reduce(
        DataFrame.union, map(search_tables, range(0, index.n_tables, tables_at_once))
    )
    balls = points.filter(F.col("ball") != _NO_BALL).groupBy("dimension", "ball")
    balls = balls.agg(
        F.min("first_id").alias("ball_id"), F.sum("copies").alias("in_ball")
    )
    points = points.withColumn("digest", _vector_digest()).drop("embedding")
    points = points.join(materialize_for_join(balls), ["dimension", "ball"], "left")
    points = points.join(
        matches.groupBy("point").agg(F.sum("n").alias("n_found")), "point", "left"
    )
    digest = F.when(F.col("vec_id").isNotNull(), _vector_digest())
    row_digests = materialize(rows.select("vec_id", digest.alias("digest")))
    joined = HotKeys.of(row_digests, "digest").join(row_digests, points, "left")
    match_counts = joined.selectExpr(
        "vec_id",
        "coalesce(ball_id, first_id) AS known_id",
        "coalesce(in_ball, copies, 1) - 1 + coalesce(n_found, 0) AS n_links",
    )
    match_counts = materialize(match_counts)

    edges = match_counts.select("vec_id", "known_id").union(
        matches.select("first_id", "least_id")
    )
    roots = find_component_roots(edges.toDF("a", "b")).toDF("vec_id", "root")
    return match_counts.join(roots, "vec_id", "left").selectExpr(
        "vec_id",
        "n_links",
        "coalesce(root, vec_id) AS component_id",
        "root IS NULL AS kept",
    )


def _is_valid_vector() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _vector_digest() -> Column:
    """Return a 128-bit vector fingerprint. Includes the size because xxhash64 skips nulls."""
    size = F.size("embedding")
    return F.array(F.xxhash64(size, "embedding"), F.xxhash64("embedding", size))


def _find_ball_centres(
    points: DataFrame, ball_threshold: float, sample_size: int, min_fraction: float
) -> dict[int, np.ndarray]:
    """Return the centres of balls containing at least ``min_fraction`` of a sample, by dimension."""
    sample_df = (
        points.orderBy(F.xxhash64("first_id")).limit(sample_size).select("embedding")
    )
    sample = sample_df.toArrow()["embedding"].to_numpy()
    min_size = max(3, min_fraction * len(sample))
    centres = {}
    for dimension, group in groupby(sorted(sample, key=len), len):
        unit_vectors = unit_rows(list(group))
        is_near = unit_vectors @ unit_vectors.T >= ball_threshold
        centroids = []
        while (sizes := is_near.sum(1)).max() >= min_size:
            members = is_near[sizes.argmax()].copy()
            centroids.append(unit_vectors[members].mean(0))
            is_near[:, members] = False
        if centroids:
            centres[dimension] = unit_rows(centroids)
    return centres


def _assign_cells(
    points: DataFrame,
    index: CollisionIndex,
    centres: dict[int, np.ndarray],
    ball_threshold: float,
) -> DataFrame:
    """Add the columns ``dimension``, ``ball`` and ``cells``, and the surrogate key ``point``."""

    def assign_batch(vectors: pa.Array) -> list:
        dimensions = vectors.value_lengths().to_numpy()
        balls = np.full(len(vectors), _NO_BALL)
        cells = np.empty((len(vectors), index.n_tables), np.int64)
        for dimension in np.unique(dimensions):
            mask = dimensions == dimension
            unit_vectors = unit_rows(
                vectors.filter(mask).to_numpy(zero_copy_only=False)
            )
            cells[mask] = index.cells(unit_vectors)
            if dimension in centres:
                cosines = unit_vectors @ centres[dimension].T
                balls[mask] = np.where(
                    cosines.max(1) >= ball_threshold, cosines.argmax(1), _NO_BALL
                )
        offsets = np.arange(len(vectors) + 1) * index.n_tables
        return [dimensions, balls, as_lists(cells.ravel(), offsets)]

    added_schema = "dimension int, ball int, cells array<long>"
    with_cells = add_computed_columns(
        points, F.col("embedding"), added_schema, assign_batch
    )
    return with_cells.withColumn("point", F.monotonically_increasing_id())


def _assign_tiles(points: DataFrame, tables: range, shard_size: int) -> DataFrame:
    """Replicate each vector to every tile (pair of shards in a cell) that includes its shard.

    Within a cell, each ball and the vectors outside all balls are sharded separately, usually into
    a single shard. Shards of the same ball are never paired.
    """
    cell_key = ["dimension", "table", "cell"]
    cells = F.slice("cells", tables.start + 1, len(tables))
    members = points.select("*", F.posexplode(cells).alias("table", "cell"))
    members = members.withColumn("table", F.col("table") + tables.start)
    shard_counts = members.groupBy(*cell_key, "ball").agg(
        F.ceil(F.count("*") / shard_size).alias("n_shards")
    )
    layout = F.map_from_entries(F.collect_list(F.struct("ball", "n_shards"))).alias(
        "layout"
    )
    members = members.join(
        materialize_for_join(shard_counts.groupBy(*cell_key).agg(layout)), cell_key
    )

    replicated = members.select(
        "*", F.explode("layout").alias("other_ball", "n_shards")
    )
    replicated = replicated.filter(f"ball != other_ball OR ball = {_NO_BALL}")
    replicated = replicated.withColumn(
        "other_shard", F.explode(F.expr("sequence(0, n_shards - 1)"))
    )
    shard_key = F.xxhash64("ball", F.expr("pmod(xxhash64(point), layout[ball])"))
    other_shard_key = F.xxhash64("other_ball", "other_shard")
    return replicated.select(
        *cell_key,
        F.least(shard_key, other_shard_key).alias("left"),
        F.greatest(shard_key, other_shard_key).alias("right"),
        (shard_key <= other_shard_key).alias("is_query"),
        (shard_key >= other_shard_key).alias("is_indexed"),
        F.slice("cells", 1, F.col("table")).alias("earlier_cells"),
        *("point", "first_id", "copies", "embedding"),
    )


def _search_tiles(
    tiles: DataFrame, index: CollisionIndex, threshold: float
) -> DataFrame:
    """Return each matched point's match count and smallest connected id within each tile."""

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("first_id")
        a, b = _find_tile_links(tile, index, threshold)
        ids = tile["first_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        counts = np.bincount(a, copies[b], len(ids)) + np.bincount(
            b, copies[a], len(ids)
        )
        result = tile.select(["point", "first_id"]).append_column(
            "n", [counts.astype(np.int64)]
        )
        result = result.append_column(
            "least_id", [ids[label_local_components(len(ids), a, b)]]
        )
        return result.filter(counts > 0)

    tile_key = ["dimension", "table", "cell", "left", "right"]
    by_tile = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), *tile_key
    ).groupBy(*tile_key)
    return by_tile.applyInArrow(
        search_tile, "point long, first_id long, n long, least_id long"
    )


def _find_tile_links(
    tile: pa.Table, index: CollisionIndex, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return the row indices of matching pairs, except pairs sharing a cell in an earlier table."""
    unit_vectors = unit_rows(tile["embedding"].to_numpy())
    queries = np.flatnonzero(tile["is_query"])
    indexed = np.flatnonzero(tile["is_indexed"])
    is_candidate = index.collides(unit_vectors[queries], unit_vectors[indexed])
    is_self_join = len(queries) == len(indexed) == len(unit_vectors)
    rows, columns = np.nonzero(
        np.triu(is_candidate, 1) if is_self_join else is_candidate
    )
    a, b = queries[rows], indexed[columns]
    for cells in np.stack(tile["earlier_cells"].to_numpy()).T:
        is_new = cells[a] != cells[b]
        a, b = a[is_new], b[is_new]
    is_match = cosine_similarities(unit_vectors, a, b) >= threshold
    return a[is_match], b[is_match]
