"""Pairwise return correlations, computed from mergeable partial aggregates.

Returns are taken between the consecutive bars that a pair *shares*, so a symbol's returns differ
from pair to pair and cannot be computed once per symbol. History is partitioned into spans of
whole days, and each tile of symbols reduces a span to one row of *pair sums* per pair and shift:

``first1, first2, last1, last2``
    The closes of the first and last match, used to compute the return between two spans.
``n_returns, pivot1, pivot2``
    The number of returns, and each leg's first return.
``sum1, sum2, squares1, squares2, products``
    Sums, sums of squares and sum of cross products of the returns minus their pivot.

Subtracting a pivot keeps the variance numerically stable, and makes it exactly zero for a leg
with constant returns. Merged pair sums have the same schema, so they also serve as the persisted
state of the incremental and streaming jobs.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickbars.operators.matching import MatchBatch, Shifts, SpannedBars
from tickbars.operators.pairs import ALIGNMENT_KEYS
from tickbars.operators.tiles import Columns

_SUM_COLUMNS = ("n_returns", "sum1", "sum2", "squares1", "squares2", "products")
_DOUBLE_COLUMNS = (
    "first1",
    "first2",
    "last1",
    "last2",
    "pivot1",
    "pivot2",
    *_SUM_COLUMNS[1:],
)
_SCHEMA = "n_returns bigint, " + ", ".join(f"{name} double" for name in _DOUBLE_COLUMNS)


def correlate_pairs(
    bars: DataFrame,
    shifts: Shifts = (0,),
    anchors: Column | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute pair sums and ``corr`` for every pair, width and signed shift with a match.

    ``corr`` is null unless there are at least two returns and both legs have nonzero variance.
    ``by`` lists the grouping columns. For the other arguments see :func:`span_sums`.
    """
    return with_correlation(
        merge_sums(span_sums(bars, shifts, anchors, by), [*by, *ALIGNMENT_KEYS])
    )


def span_sums(
    bars: DataFrame,
    shifts: Shifts = (0,),
    anchors: Column | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute pair sums of close bars per ``by``, width, ``span``, pair and shift.

    ``sec1``'s bar, which must satisfy ``anchors``, is matched with ``sec2``'s bar ``shift``
    widths earlier on the same day. ``shifts`` lists the signed shifts, or maps each value of the
    first ``by`` column to its own list.
    """
    return SpannedBars(bars, anchors, by).reduce(shifts, _compute_pair_sums, _SCHEMA)


def merge_sums(
    sums: DataFrame, keys: Sequence[str], order_col: str = "span"
) -> DataFrame:
    """Merge the pair sums of consecutive periods into one row per ``keys``."""
    return (
        _make_additive(sums, Window.partitionBy(*keys).orderBy(order_col))
        .groupBy(*keys)
        .agg(
            F.expr(f"max({order_col}) AS {order_col}"),
            *(F.expr(f"min_by(first{leg}, {order_col}) AS first{leg}") for leg in "12"),
            *(F.expr(f"max_by(last{leg}, {order_col}) AS last{leg}") for leg in "12"),
            *(F.expr(f"max(pivot{leg}) AS pivot{leg}") for leg in "12"),
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _SUM_COLUMNS),
        )
    )


def running_sums(sums: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Replace each period's pair sums with the cumulative sums up to and including it."""
    window = Window.partitionBy(*keys).orderBy(order_col)
    running_cols = {
        name: F.coalesce(F.sum(name).over(window), F.lit(0)) for name in _SUM_COLUMNS
    }
    running_cols |= {name: F.first(name).over(window) for name in ("first1", "first2")}
    return _make_additive(sums, window).withColumns(running_cols)


def with_correlation(sums: DataFrame) -> DataFrame:
    """Add the population ``covariance``, ``variance1`` and ``variance2``, plus ``corr``."""

    def covariance_expr(product_sum: str, left_sum: str, right_sum: str) -> str:
        return f"try_divide({product_sum} - try_divide({left_sum} * {right_sum}, n_returns), n_returns)"

    stats = sums.selectExpr(
        "*",
        f"{covariance_expr('products', 'sum1', 'sum2')} AS covariance",
        f"{covariance_expr('squares1', 'sum1', 'sum1')} AS variance1",
        f"{covariance_expr('squares2', 'sum2', 'sum2')} AS variance2",
    )
    raw_corr = "nanvl(try_divide(covariance, sqrt(variance1) * sqrt(variance2)), NULL) AS _ratio"
    clamped_corr = "IF(abs(_ratio) > 1, signum(_ratio), _ratio) AS corr"
    return stats.selectExpr("*", raw_corr).selectExpr("*", clamped_corr).drop("_ratio")


def _make_additive(sums: DataFrame, window: WindowSpec) -> DataFrame:
    """Adjust the per-period sums of a series so that they can be added together.

    Each period gains the return across its boundary with the previous period, and is rebased to
    use the first return of the whole series as its pivot.
    """
    with_boundary_returns = sums.withColumns(
        {f"_before{leg}": F.lag(f"last{leg}").over(window) for leg in "12"}
    )
    with_boundary_returns = with_boundary_returns.selectExpr(
        "*",
        *(
            f"""IF(_before1 != 0 AND _before2 != 0,
                   try_divide(first{leg} - _before{leg}, _before{leg}), NULL) AS _bridge{leg}"""
            for leg in "12"
        ),
    )
    first_return_sql = (
        "first(coalesce(_bridge{0}, IF(n_returns > 0, pivot{0}, NULL)), true)"
    )
    with_base = with_boundary_returns.withColumns(
        {
            f"_base{leg}": F.expr(first_return_sql.format(leg)).over(window)
            for leg in "12"
        }
    )
    with_base = with_base.selectExpr(
        "*",
        *(
            f"IF(n_returns > 0, pivot{leg} - _base{leg}, 0) AS _move{leg}"
            for leg in "12"
        ),
        *(f"coalesce(_bridge{leg} - _base{leg}, 0) AS _step{leg}" for leg in "12"),
    )
    rebased = {
        "n_returns": "n_returns + int(_bridge1 IS NOT NULL)",
        "products": """products + _move1 * sum2 + _move2 * sum1
                       + n_returns * _move1 * _move2 + _step1 * _step2""",
    }
    for leg in "12":
        pivot_delta = f"_move{leg}"
        boundary_delta = f"_step{leg}"
        rebased[f"pivot{leg}"] = f"_base{leg}"
        rebased[f"sum{leg}"] = (
            f"sum{leg} + n_returns * {pivot_delta} + {boundary_delta}"
        )
        rebased[f"squares{leg}"] = (
            f"squares{leg} + {pivot_delta} * (2 * sum{leg} + n_returns * {pivot_delta}) + {boundary_delta} * {boundary_delta}"
        )
    return with_base.selectExpr(
        *(f"{rebased.get(name, name)} AS {name}" for name in sums.columns)
    )


def _compute_pair_sums(matches: MatchBatch) -> Columns:
    returns = matches.returns()
    sums = matches.keys | {"n_returns": returns.sizes}
    sums["first1"], sums["first2"] = matches.closes(matches.starts)
    sums["last1"], sums["last2"] = matches.closes(matches.ends)
    sums["pivot1"], sums["pivot2"] = returns.firsts(returns.r1), returns.firsts(
        returns.r2
    )
    x = returns.r1 - np.repeat(sums["pivot1"], returns.sizes)
    y = returns.r2 - np.repeat(sums["pivot2"], returns.sizes)
    terms = {
        "sum1": x,
        "sum2": y,
        "squares1": x * x,
        "squares2": y * y,
        "products": x * y,
    }
    return sums | {name: returns.totals(values) for name, values in terms.items()}
