"""For each symbol and day, find the most similar earlier intraday price paths of any symbol."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.operators.archive import current_closes
from tickbars.operators.ordering import top_per_group
from tickbars.session import get_shuffle_partitions
from tickbars.sources.scratch import materialize, materialize_with_count
from tickbars.sources.tables import load

HOURS = range(11, 19)

# Caps the broadcast centroids at 4 MB. Beyond this limit, cells grow in size rather than number.
MAX_CELLS = 65_536

_PRODUCTS_PER_BATCH = 1 << 21
_MATCH_SCHEMA = "search bigint, match_symbol string, match_day int, distance double"


def day_shapes(closes: DataFrame, min_candles: int = 8) -> DataFrame:
    """Return ``symbol, day, shape`` rows describing each intraday price path.

    ``shape`` is the L2-normalized vector of log returns from the first close to each hour, and
    ``day`` counts days since the Unix epoch. Days with an all-zero vector are dropped.
    """
    hhmm = moments.hhmm_of()
    hourly_closes = [
        F.max_by("close", F.when(hhmm < hour * 100, F.col("moment"))) for hour in HOURS
    ]
    return (
        closes.groupBy("symbol", F.unix_date(moments.date_of()).alias("day"))
        .agg(
            F.expr("count(*) AS n_candles"),
            F.expr("min_by(close, moment) AS first"),
            F.array(hourly_closes).alias("hourly"),
        )
        .filter(f"n_candles >= {min_candles}")
        .withColumn(
            "path", F.expr("transform(hourly, close -> coalesce(ln(close / first), 0))")
        )
        .withColumn(
            "length", F.expr("sqrt(aggregate(path, 0D, (total, x) -> total + x * x))")
        )
        .filter("length > 0 AND length < double('inf')")
        .selectExpr("symbol", "day", "transform(path, x -> x / length) AS shape")
    )


def find_nearest_earlier_days(
    shapes: DataFrame, n_matches: int = 5, cell_size: int = 500, n_probes: int = 8
) -> DataFrame:
    """Find up to ``n_matches`` approximate nearest neighbours of each shape among earlier days.

    Builds an inverted file (IVF) index: centroids are sampled by hash, one per ``cell_size``
    shapes, and each shape is assigned to the nearest one. A query probes the ``n_probes`` nearest
    cells that contain an earlier day. Only the earliest ``n_matches`` occurrences of a shape are
    indexed, and queries are deduplicated by day and shape.
    """
    spark = shapes.sparkSession
    shapes = materialize(shapes)
    indexed = top_per_group(shapes, ["shape"], ["day", "symbol"], n_matches)
    indexed, n_indexed = materialize_with_count(indexed)
    hash_ordered = indexed.filter("position = 1").orderBy(F.xxhash64("shape"))
    centroids = _to_matrix(
        hash_ordered.limit(min(n_indexed // cell_size + 1, MAX_CELLS)).toArrow()[
            "shape"
        ]
    )
    assigned_cell = _explode_nearest_cells(
        spark, centroids, first_days=np.full(len(centroids), -np.inf), count=1
    )
    indexed = materialize(indexed.select("symbol", "day", "shape", assigned_cell))
    first_days = np.full(len(centroids), np.inf)
    for cell, day in indexed.groupBy("cell").agg(F.min("day")).collect():
        first_days[cell] = day

    queries = shapes.select("day", "shape").distinct()
    queries = materialize(queries.withColumn("search", F.monotonically_increasing_id()))
    probes = queries.select(
        "*",
        _explode_nearest_cells(spark, centroids, first_days, max(n_probes, n_matches)),
    )
    cells = probes.unionByName(indexed, allowMissingColumns=True)
    cells = cells.repartition(get_shuffle_partitions(spark), "cell").groupBy("cell")
    candidates = cells.applyInArrow(
        lambda cell: _search_cell(cell, n_matches), _MATCH_SCHEMA
    )
    top_matches = top_per_group(
        candidates, ["search"], ["distance", "match_day", "match_symbol"], n_matches
    )
    return shapes.join(
        queries.join(top_matches, "search"), ["day", "shape"]
    ).selectExpr(
        *(
            "symbol",
            "date_from_unix_date(day) AS trade_date",
            "position",
            "match_symbol",
        ),
        *("date_from_unix_date(match_day) AS match_date", "distance"),
    )


def similar_day_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar earlier price paths for each archived symbol and day."""
    return find_nearest_earlier_days(
        day_shapes(current_closes(load(spark, data_dir, "candle_archive")))
    )


def _explode_nearest_cells(
    spark: SparkSession, centroids: np.ndarray, first_days: np.ndarray, count: int
) -> Column:
    """Emit a row for each of the ``count`` nearest cells whose first day precedes the shape's."""
    broadcast_cells = spark.sparkContext.broadcast((centroids, first_days))

    @F.arrow_udf("array<bigint>")
    def find_nearest_cells(shape: pa.Array, day: pa.Array) -> pa.Array:
        row_indices, cells = _nearest_neighbours(
            _to_matrix(shape), day.to_numpy(), *broadcast_cells.value, count
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(row_indices, np.arange(len(day) + 1)), cells
        )

    return F.explode(find_nearest_cells("shape", "day")).alias("cell")


def _search_cell(cell: pa.Table, count: int) -> pa.Table:
    queries = cell.filter(cell["search"].is_valid())
    indexed = cell.filter(cell["search"].is_null())
    query_vectors = _to_matrix(queries["shape"])
    indexed_vectors = _to_matrix(indexed["shape"])
    query_days = queries["day"].to_numpy()
    indexed_days = indexed["day"].to_numpy()
    query_indices, match_indices = _nearest_neighbours(
        query_vectors, query_days, indexed_vectors, indexed_days, count
    )
    return pa.table(
        {
            "search": queries["search"].take(query_indices),
            "match_symbol": indexed["symbol"].take(match_indices),
            "match_day": indexed["day"].take(match_indices),
            "distance": np.linalg.norm(
                query_vectors[query_indices] - indexed_vectors[match_indices], axis=1
            ),
        }
    )


def _nearest_neighbours(
    queries: np.ndarray,
    query_days: np.ndarray,
    candidates: np.ndarray,
    candidate_days: np.ndarray,
    count: int,
) -> np.ndarray:
    """Return ascending query indices and the indices of their nearest earlier-day candidates."""
    pairs = [np.empty((2, 0), np.int64)]
    batch_size = _PRODUCTS_PER_BATCH // max(len(candidates), 1) + 1
    for start in range(0, len(queries) if len(candidates) else 0, batch_size):
        is_earlier = candidate_days < query_days[start : start + batch_size, None]
        neg_similarity = np.where(
            is_earlier, -queries[start : start + batch_size] @ candidates.T, np.inf
        )
        nearest = np.argpartition(neg_similarity, min(count, len(candidates)) - 1)[
            :, :count
        ]
        rows, cols = np.nonzero(np.take_along_axis(is_earlier, nearest, 1))
        pairs.append(np.stack([start + rows, nearest[rows, cols]]))
    return np.concatenate(pairs, axis=1)


def _to_matrix(shapes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(shapes)).reshape(-1, len(HOURS))
