"""Pairwise statistics over bounded blocks of symbols.

A self-join of bars produces a row for every pair and every shared bar, all of which must then be
shuffled. Instead, symbols are hashed into blocks, and each pair of blocks (a *tile*) is one unit
of work that aggregates its pairs locally. Every pair of symbols belongs to exactly one tile, and
only the input is shuffled, packed into arrays.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickbars.session import get_shuffle_partitions
from tickbars.sources.scratch import materialize_with_aggregate

PAIR_KEYS = ("sec1", "sec2")

Columns = dict[str, np.ndarray]

_ROWS_PER_BATCH = 65_536


class Tile:
    """The unpacked rows of one or two blocks, sorted by symbol and then in packed order.

    Symbols are dictionary-encoded in bytewise order: ``names`` is the dictionary, and ``symbol``
    holds each row's index into it.
    """

    def __init__(self, packed: pa.Table):
        sort_cols = [
            "symbol",
            *(name for name in packed.column_names if name != "rows"),
        ]
        self._packed = packed.sort_by(
            [(name, "ascending") for name in sort_cols]
        ).combine_chunks()
        arrays = self._packed["rows"].chunk(0)
        self._rows = arrays.flatten()
        self._lengths = arrays.value_lengths().to_numpy()
        symbols = self._packed["symbol"].chunk(0).dictionary_encode()
        self._numbers = symbols.indices.to_numpy()
        self.names = symbols.dictionary
        self.n_symbols = len(self.names)
        self.symbol = np.repeat(self._numbers, self._lengths)

    def key(self, name: str) -> pa.Scalar:
        """Return the value of a column that is constant across the tile."""
        return self._packed[name][0]

    def column(self, name: str) -> np.ndarray:
        return self._rows.field(name).to_numpy(zero_copy_only=False)

    def rank(self, name: str) -> np.ndarray:
        """Return each row's 0-based dense rank on a grouping column used for packing."""
        _, ranks = np.unique(self._packed[name].to_numpy(), return_inverse=True)
        return np.repeat(ranks, self._lengths)

    def owned_pairs(self) -> np.ndarray:
        """Return a boolean mask of the symbol pairs (``row < column``) assigned to this tile."""
        block = np.empty(self.n_symbols, dtype=np.int64)
        block[self._numbers] = self._packed["_block"].to_numpy()
        return np.triu(
            (block[:, None] != block) | (self.key("_low") == self.key("_high")), k=1
        )


def pack_rows(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Group by ``by`` and symbol, and collect the other columns into the sorted array ``rows``.

    ``by`` must bound the number of rows per symbol, as the trade date does for bars.
    """
    keys = [*by, "symbol"]
    values = F.struct(*df.drop(*keys).columns)
    return df.groupBy(keys).agg(F.sort_array(F.collect_list(values)).alias("rows"))


def materialize_in_blocks(
    df: DataFrame, symbols_per_block: int
) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and return it with the number of blocks its symbols need."""
    materialized, n_symbols = materialize_with_aggregate(
        df, F.approx_count_distinct("symbol")
    )
    return materialized, max(1, math.ceil(n_symbols / symbols_per_block))


def reduce_tiles(
    packed: DataFrame,
    by: Sequence[str],
    n_blocks: int | Column,
    reducer: Callable[[Tile], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``reducer`` to every tile in every ``by`` group of packed rows.

    ``reducer`` yields column batches: the symbol indices ``sec1`` and ``sec2``, and the values
    declared in ``schema``. The result has the ``by`` columns, the symbol names and those values.
    """
    fields = StructType.fromDDL(f"sec1 string, sec2 string, {schema}").fields
    output_schema = StructType(
        [packed.schema[name] for name in by] + fields
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def reduce_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = Tile(pa.Table.from_batches(batches))
        for columns in coalesce_batches(reducer(tile), counting="sec1"):
            keys = {
                name: pa.repeat(tile.key(name), len(columns["sec1"])) for name in by
            }
            symbol_names = {name: tile.names.take(columns[name]) for name in PAIR_KEYS}
            yield pa.record_batch(columns | keys | symbol_names, schema=arrow_schema)

    n_blocks = F.lit(n_blocks).cast("int")
    tiled = (
        packed.withColumn("_block", F.pmod(F.xxhash64("symbol"), n_blocks))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .selectExpr(
            "*", "least(_block, _other) AS _low", "greatest(_block, _other) AS _high"
        )
    )
    # Tiles are small but compute-heavy, so assign them to tasks round-robin rather than by size.
    n_tasks = get_shuffle_partitions(packed.sparkSession)
    tile_index = F.hash(*by) + F.expr("_high * (_high + 1L) div 2 + _low")
    assigned = tiled.withColumn("_task", F.pmod(tile_index, F.lit(n_tasks)).cast("int"))
    tiles = assigned.repartitionById(n_tasks, "_task").groupBy(
        "_task", *by, "_low", "_high"
    )
    return tiles.applyInArrow(reduce_tile, output_schema)


def coalesce_batches(batches: Iterable[Columns], counting: str) -> Iterator[Columns]:
    """Concatenate small batches to amortize NumPy overhead, sizing them by column ``counting``."""

    def concat_batches(parts: list[Columns]) -> Columns:
        if len(parts) == 1:
            return parts[0]
        return {
            name: np.concatenate([part[name] for part in parts]) for name in parts[0]
        }

    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch[counting])
        if n_rows >= _ROWS_PER_BATCH:
            yield concat_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield concat_batches(buffer)
