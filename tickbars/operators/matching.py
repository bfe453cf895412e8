"""Match bars between symbol pairs tile by tile, avoiding a self-join on bars.

``sec1``'s bar, which must be an *anchor*, matches ``sec2``'s bar ``shift`` widths earlier on the
same day. The matches of one pair and shift, in time order, form a *series*.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions.moments import DAY_MS, time_ms
from tickbars.operators.tiles import (
    Columns,
    Tile,
    coalesce_batches,
    materialize_in_blocks,
    pack_rows,
    reduce_tiles,
)

# A tile holds at most about 2 * SYMBOLS_PER_BLOCK * BARS_PER_SPAN closes, regardless of volume.
SYMBOLS_PER_BLOCK = 32
BARS_PER_SPAN = 86_400

_LOOKUPS_PER_BATCH = 1 << 17

# Signed shifts, or a mapping from each value of the first ``by`` column to its shifts.
Shifts = Sequence[int] | Mapping[str, Sequence[int]]


@dataclass(frozen=True)
class MatchBatch:
    """A batch of concatenated series from one tile.

    ``sec1``, ``sec2``, ``shift`` and ``sizes`` have one entry per series. ``row1`` and ``row2``
    have one per match: the row indices of its two bars in the tile.
    """

    tile: Tile
    sec1: np.ndarray
    sec2: np.ndarray
    shift: np.ndarray
    sizes: np.ndarray
    row1: np.ndarray
    row2: np.ndarray

    @property
    def keys(self) -> Columns:
        return {"sec1": self.sec1, "sec2": self.sec2, "shift": self.shift}

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    @property
    def ends(self) -> np.ndarray:
        return np.cumsum(self.sizes) - 1

    def closes(
        self, indices: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return both legs' close prices at the given match indices."""
        close = self.tile.column("close")
        return close.take(self.row1[indices]), close.take(self.row2[indices])

    def returns(self) -> "Returns":
        """Compute returns between consecutive matches in each series, skipping zero base prices."""
        p1, p2 = self.closes()
        is_return_start = (p1 != 0) & (p2 != 0)
        is_return_start[self.ends] = False
        start_idx = np.flatnonzero(is_return_start)
        r1, r2 = (
            np.diff(closes).take(start_idx) / closes.take(start_idx)
            for closes in (p1, p2)
        )
        return Returns(
            r1, r2, start_idx, np.diff(np.searchsorted(start_idx, self.ends), prepend=0)
        )


@dataclass(frozen=True)
class Returns:
    """Both legs' returns, their starting match indices (``since``), and their count per series."""

    r1: np.ndarray
    r2: np.ndarray
    since: np.ndarray
    sizes: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-return values within each series."""
        return self._per_series(np.add.reduceat(values, self._starts))

    def firsts(self, values: np.ndarray) -> np.ndarray:
        """Get the first per-return value of each series, or 0 if it has no returns."""
        return self._per_series(values[self._starts])

    @property
    def _starts(self) -> np.ndarray:
        return (np.cumsum(self.sizes) - self.sizes)[self.sizes > 0]

    def _per_series(self, values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(self.sizes))
        result[self.sizes > 0] = values
        return result


class SpannedBars:
    """Close bars partitioned into *spans* of whole days and materialized for matching by tile.

    ``anchors`` filters the bars of the first leg. ``by`` lists the grouping columns, and
    ``carry`` lists the columns to pass through to the tiles in addition to the close.
    """

    def __init__(
        self,
        bars: DataFrame,
        anchors: Column | None = None,
        by: Sequence[str] = (),
        carry: Sequence[str] = (),
    ):
        days_per_span = (
            f"greatest(1, least(width_ms, {DAY_MS}) * {BARS_PER_SPAN} div {DAY_MS})"
        )
        span = F.expr(f"unix_date(trade_date) div {days_per_span}")
        packed_days = pack_days(bars, anchors, by, carry).withColumn("span", span)
        self._days, self._n_blocks = materialize_in_blocks(
            packed_days, SYMBOLS_PER_BLOCK
        )
        self._keys = [*by, "width_ms", "span"]

    def count_bars(self) -> DataFrame:
        """Count bars across all spans, returning ``symbol, width_ms, n_bars``."""
        return self._days.groupBy("symbol", "width_ms").agg(
            F.expr("sum(size(rows)) AS n_bars")
        )

    def reduce(
        self, shifts: Shifts, reducer: Callable[[MatchBatch], Columns], schema: str
    ) -> DataFrame:
        """Return ``by, width_ms, span, sec1, sec2, shift`` plus ``reducer``'s output per batch."""
        first_key = self._keys[0]

        def reduce_tile(tile: Tile) -> Iterator[Columns]:
            tile_shifts = (
                shifts[tile.key(first_key).as_py()]
                if isinstance(shifts, Mapping)
                else shifts
            )
            return map(reducer, match_tile(tile, tile_shifts))

        schema = f"shift int, {schema}"
        return reduce_tiles(self._days, self._keys, self._n_blocks, reduce_tile, schema)


def pack_days(
    bars: DataFrame,
    anchors: Column | None = None,
    by: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Pack close bars per ``by``, width, day and symbol. ``slot`` is the intraday bar index."""
    keys = list(dict.fromkeys([*by, "width_ms", "trade_date"]))
    is_anchor = F.lit(True) if anchors is None else anchors
    indexed_bars = bars.withColumns(
        {"_ms": time_ms(), "is_anchor": is_anchor}
    ).selectExpr(
        *keys, "symbol", "int(_ms div width_ms) AS slot", "close", "is_anchor", *carry
    )
    return pack_rows(indexed_bars, keys)


def match_tile(tile: Tile, shifts: Sequence[int]) -> Iterator[MatchBatch]:
    """Yield all series in a tile of packed days, in batches."""
    for batch in coalesce_batches(_match_by_lookup(tile, shifts), counting="row1"):
        yield MatchBatch(tile, **batch)


def _match_by_lookup(tile: Tile, shifts: Sequence[int]) -> Iterator[Columns]:
    """For each pair, build a time index on the symbol with more bars and probe with the other."""
    bars_per_day = -(-DAY_MS // tile.key("width_ms").as_py())
    shifts = np.array(
        sorted({s for s in shifts if abs(s) < bars_per_day}), dtype=np.int32
    )
    # Concatenate the days with enough padding that no shift crosses into another day.
    padding = int(np.abs(shifts).max(initial=0))
    time = (
        padding
        + tile.rank("trade_date") * (bars_per_day + padding)
        + tile.column("slot")
    )
    row_by_time = np.full(time.max() + padding + 1, -1)

    n_bars = np.bincount(tile.symbol)
    leg2_rows = np.split(np.arange(len(time)), np.cumsum(n_bars)[:-1])
    is_anchor = tile.column("is_anchor")
    leg1_rows = [rows[is_anchor[rows]] for rows in leg2_rows]
    owned_pairs = tile.owned_pairs()
    leg1_is_larger = n_bars[:, None] > n_bars
    join_directions = (
        ("1", "2", leg1_rows, leg2_rows, shifts, owned_pairs & leg1_is_larger),
        ("2", "1", leg2_rows, leg1_rows, -shifts, (owned_pairs & ~leg1_is_larger).T),
    )

    for build_leg, probe_leg, build_rows, probe_rows, offsets, pairs in join_directions:
        for symbol in np.flatnonzero(pairs.any(axis=1)):
            symbol_rows, probe_symbols = build_rows[symbol], np.flatnonzero(
                pairs[symbol]
            )
            probes = [probe_rows[probe_symbol] for probe_symbol in probe_symbols]
            row_by_time[time[symbol_rows]] = symbol_rows
            for offset_idx, probe_idx, sizes, probe_hits, build_hits in _probe(
                row_by_time, time, probes, offsets
            ):
                yield {
                    f"sec{build_leg}": np.full(len(sizes), symbol),
                    f"sec{probe_leg}": probe_symbols[probe_idx],
                    f"row{build_leg}": build_hits,
                    f"row{probe_leg}": probe_hits,
                    "shift": shifts[offset_idx],
                    "sizes": sizes,
                }
            row_by_time[time[symbol_rows]] = -1


def _probe(
    row_by_time: np.ndarray,
    time: np.ndarray,
    probes: list[np.ndarray],
    offsets: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Probe the time index with each array of rows, at their time plus each offset.

    Yields the offset index, probe index and hit count of every combination with at least one hit,
    followed by the matching probe-side and build-side row indices.
    """
    rows = np.concatenate(probes)
    lengths = [len(probe) for probe in probes]
    times = time.take(rows)
    batch_size = max(1, _LOOKUPS_PER_BATCH // max(1, len(rows)))
    for start in range(0, len(offsets), batch_size):
        build_rows = row_by_time.take(times + offsets[start : start + batch_size, None])
        hits = np.flatnonzero(build_rows >= 0)
        bounds = np.searchsorted(hits, np.cumsum([0, *lengths * len(build_rows)]))
        sizes = bounds[1:] - bounds[:-1]
        offset_idx, probe_idx = np.divmod(np.flatnonzero(sizes), len(probes))
        probe_hits = rows.take(
            hits if len(build_rows) == 1 else hits % max(1, len(rows))
        )
        yield start + offset_idx, probe_idx, sizes[
            sizes > 0
        ], probe_hits, build_rows.take(hits)
