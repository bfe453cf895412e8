"""Find strongly correlated series using locality-sensitive hashing (LSH) to avoid a cross join."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.operators.tiles import PAIR_KEYS, Columns, Tile, reduce_tiles
from tickbars.sources.scratch import materialize, materialize_with_count

MIN_BITS = 4
SERIES_PER_BUCKET = 256
SERIES_PER_BLOCK = 1024


def similar_pairs(
    vectors: DataFrame,
    threshold: float,
    recall: float = 0.995,
    seed: int = 0,
    series_per_block: int = SERIES_PER_BLOCK,
) -> DataFrame:
    """Return ``sec1, sec2, cosine`` for symbol pairs with cosine similarity >= ``threshold``.

    Each ``vector`` must have unit length. Random-hyperplane LSH buckets the vectors in several
    bands, so a pair at the threshold shares a bucket with probability ``recall``, and more similar
    pairs with higher probability. Each bucket is verified exactly by a matrix product that emits
    only the matches. Oversized buckets are split into tiles.
    """
    vectors, n_vectors = materialize_with_count(vectors.select("symbol", "vector"))
    n_bits = max(MIN_BITS, math.ceil(math.log2(max(1, n_vectors) / SERIES_PER_BUCKET)))
    collision_prob = (1 - math.acos(threshold) / math.pi) ** n_bits
    n_bands = math.ceil(math.log(1 - recall) / math.log1p(-min(collision_prob, recall)))

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            shape = (matrix.shape[1], n_bands * n_bits)
            sign_bits = matrix @ np.random.default_rng(seed).standard_normal(shape) > 0
            hashes = sign_bits.reshape(len(matrix), n_bands, n_bits) @ (
                1 << np.arange(n_bits)
            )
            buckets = hashes + (np.arange(n_bands) << n_bits)
            yield batch.append_column(
                "buckets", pa.array(list(buckets), pa.list_(pa.int64()))
            )

    schema = "symbol string, vector array<double>, buckets array<bigint>"
    hashed = materialize(vectors.mapInArrow(hash_batches, schema))
    bucketed = hashed.selectExpr(
        "symbol", "arrays_zip(vector) AS rows", "explode(buckets) bucket"
    )
    oversized_buckets = (
        bucketed.groupBy("bucket").count().filter(f"count > {series_per_block}")
    )
    n_blocks = F.coalesce(F.ceil(F.col("count") / series_per_block), F.lit(1))

    def find_matches(tile: Tile) -> Iterator[Columns]:
        matrix = tile.column("vector").reshape(tile.n_symbols, -1)
        cosines = matrix @ matrix.T
        sec1, sec2 = np.nonzero((cosines >= threshold) & tile.owned_pairs())
        yield {"sec1": sec1, "sec2": sec2, "cosine": cosines[sec1, sec2]}

    with_counts = bucketed.join(oversized_buckets, "bucket", "left")
    matches = reduce_tiles(
        with_counts, ["bucket"], n_blocks, find_matches, "cosine double"
    )
    return matches.groupBy(*PAIR_KEYS).agg(F.expr("least(max(cosine), 1) AS cosine"))
