"""Bar-by-bar alignment of symbol pairs, for results with one row per pair and bar.

If only a per-pair statistic is needed, :mod:`tickbars.operators.pair_sums` computes it without
materializing these rows.
"""

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.functions.columns import explode_distinct_values
from tickbars.functions.numbers import simple_return
from tickbars.operators.bars import close_bars
from tickbars.operators.matching import MatchBatch, SpannedBars
from tickbars.operators.ticks import Scope
from tickbars.operators.tiles import Columns
from tickbars.session import configured, get_shuffle_partitions
from tickbars.sources.files import FileSystemClient, require_absent
from tickbars.sources.scratch import materialize

ALIGNMENT_KEYS = ("sec1", "sec2", "width_ms", "shift")

_RETURN_SCHEMA = (
    "moment bigint, p1 double, p2 double, r1 double, r2 double, is_edge boolean"
)

# Concurrent writers for the two output partitions let a task skip sorting by partition column.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def symmetric_shifts(shifts: Iterable[int]) -> list[int]:
    """Return the shifts and their negations, deduplicated and sorted."""
    return sorted({sign * shift for shift in shifts for sign in (1, -1)})


def bars_to_shift(
    ticks: DataFrame, scope: Scope, widths_ms: Sequence[int], shifts: Sequence[int]
) -> DataFrame:
    """Build the close bars that can be shifted into scope. The symbol pattern is a prefix match."""
    predicate = (
        scope.dates() & scope.near_hours(widths_ms, shifts) & scope.symbol_starts()
    )
    return close_bars(ticks.filter(predicate), widths_ms)


def shift_bars(bars: DataFrame, shifts: Iterable[int]) -> DataFrame:
    """Emit each bar once per ``shift``, moved later by that many widths.

    Bars shifted outside their own day are dropped.
    """
    return (
        bars.withColumn("_ms", moments.time_ms())
        .withColumn("shift", explode_distinct_values(shifts, "INT"))
        .selectExpr("*", "_ms + shift * width_ms AS _moved")
        .filter(f"_moved >= 0 AND _moved < {moments.DAY_MS}")
        .withColumn("moment", moments.moment_at_time("_moved"))
        .drop("_ms", "_moved")
    )


def align_pairs(
    bars: DataFrame,
    shifts: Iterable[int] = (0,),
    anchors: Column | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Match ``sec1``'s bar at ``moment`` with ``sec2``'s bar ``shift`` widths earlier.

    Returns their closes as ``p1`` and ``p2`` for ``sec1 < sec2``; gaps are not filled. ``anchors``
    filters the aligned ``moment``, so it only constrains the first leg. ``within`` lists extra
    join keys, such as the sector. The join is keyed by bar, so each symbol contributes one row
    per bar regardless of its trading volume.
    """
    bars = materialize(bars.select("symbol", "width_ms", "moment", "close", *within))
    left = bars.withColumnsRenamed({"symbol": "sec1", "close": "p1"})
    right = shift_bars(bars, shifts).withColumnsRenamed(
        {"symbol": "sec2", "close": "p2"}
    )
    if anchors is not None:
        left = left.filter(anchors)
        right = right.filter(anchors)
    # The join fans out, so repartition by join key even when the input is small.
    join_keys = ["moment", "width_ms", *within]
    left = left.repartition(get_shuffle_partitions(bars.sparkSession), *join_keys)
    matches = left.join(right, join_keys).filter("sec1 < sec2")
    return matches.select(*ALIGNMENT_KEYS, "moment", "p1", "p2")


def store_pair_returns(
    bars: DataFrame,
    path: str,
    shifts: Sequence[int] = (0,),
    anchors: Column | None = None,
) -> DataFrame:
    """Write matched bars of a single width with returns ``r1`` and ``r2``, then read them back.

    Returns are relative to the previous match, even across gaps and overnight. They are undefined
    for a series' first match and after a zero close in either leg; those rows are dropped.

    Each tile is matched once and writes its returns without a shuffle. It also writes a boundary
    row per series, which is used to append the series' opening return in each span.
    """
    spark = bars.sparkSession
    series_keys = ("sec1", "sec2", "shift")
    require_absent(spark, path)
    spans = SpannedBars(bars, anchors, carry=["moment"])
    df = spans.reduce(shifts, _returns_and_edges, _RETURN_SCHEMA).drop(
        "width_ms", "span"
    )
    reader = spark.read.schema(df.drop("is_edge").schema)
    fs = FileSystemClient(spark, path)
    with fs.working_folder(fs.parent(path), "_returns-") as staging_dir:
        returns_path, edges_path = (
            f"{staging_dir}/rows/is_edge={value}" for value in ("false", "true")
        )
        with configured(spark, _UNSORTED_WRITE_CONF):
            df.write.partitionBy("is_edge").parquet(f"{staging_dir}/rows")
        fs.make_folder(edges_path)
        window = Window.partitionBy(*series_keys).orderBy("moment")
        boundary_returns = (
            reader.parquet(edges_path)
            .withColumns({f"r{leg}": F.lag(f"r{leg}").over(window) for leg in "12"})
            .filter("r1 != 0 AND r2 != 0")
            .withColumns(
                {f"r{leg}": simple_return(f"p{leg}", f"r{leg}") for leg in "12"}
            )
        )
        boundary_returns.write.mode("append").parquet(returns_path)
        fs.move(returns_path, path)
    return reader.parquet(path)


def _returns_and_edges(matches: MatchBatch) -> Columns:
    inner = _inner_returns(matches)
    edges = _edge_matches(matches)
    is_edge = np.repeat([False, True], [len(inner["moment"]), len(edges["moment"])])
    combined = {name: np.concatenate([inner[name], edges[name]]) for name in inner}
    return combined | {"is_edge": is_edge}


def _inner_returns(matches: MatchBatch) -> Columns:
    returns = matches.returns()
    keys = {
        name: np.repeat(values, returns.sizes) for name, values in matches.keys.items()
    }
    return (
        keys
        | _match_columns(matches, returns.since + 1)
        | {"r1": returns.r1, "r2": returns.r2}
    )


def _edge_matches(matches: MatchBatch) -> Columns:
    """Return each series' first match, with ``r1`` and ``r2`` holding its last match's closes."""
    last1, last2 = matches.closes(matches.ends)
    return (
        matches.keys
        | _match_columns(matches, matches.starts)
        | {"r1": last1, "r2": last2}
    )


def _match_columns(matches: MatchBatch, indices: np.ndarray) -> Columns:
    p1, p2 = matches.closes(indices)
    return {
        "moment": matches.tile.column("moment").take(matches.row1[indices]),
        "p1": p1,
        "p2": p2,
    }
