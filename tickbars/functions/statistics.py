"""Statistical aggregates that return null, rather than NaN or an error, when undefined."""

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def is_non_constant(column: str, over: WindowSpec | None = None) -> Column:
    """Return true if the column has more than one distinct value.

    Compares min and max because merging partial variances of a constant column can give a
    result slightly above zero.
    """
    return _apply_window(F.min(column), over) < _apply_window(F.max(column), over)


def pearson_corr(x: str, y: str, over: WindowSpec | None = None) -> Column:
    """Compute the Pearson correlation of two non-null columns; null if either is constant."""
    stddev_product = _apply_window(F.stddev_pop(x), over) * _apply_window(
        F.stddev_pop(y), over
    )
    correlation = F.try_divide(_apply_window(F.covar_pop(x, y), over), stddev_product)
    return F.when(is_non_constant(x, over) & is_non_constant(y, over), correlation)


def regression_slope(y: str, x: str, over: WindowSpec | None = None) -> Column:
    """Compute the OLS slope of ``y`` on ``x`` with an intercept; null if ``x`` is constant."""
    slope = F.try_divide(
        _apply_window(F.covar_pop(x, y), over), _apply_window(F.var_pop(x), over)
    )
    return F.when(is_non_constant(x, over), slope)


def two_tailed_p_value(z: str) -> Column:
    """Compute the two-tailed p-value of ``z`` under the standard normal distribution.

    Spark SQL has no error function, so this approximates erfc using the trapezoidal rule with
    the Chiarella-Reichel correction. It is accurate to about twelve digits.
    """
    x = F.least(F.abs(z), F.lit(60.0)) / math.sqrt(2)
    step = 0.5
    nodes = [(k * step) ** 2 for k in range(1, 13)]
    series_sum = sum(
        (math.exp(-node) / (node + x * x) for node in nodes), 0.5 / (x * x)
    )
    pole_correction = F.when(
        x < math.pi / step, -2 / F.expm1(2 * math.pi / step * x)
    ).otherwise(0.0)
    p_value = 2 * step / math.pi * x * F.exp(-x * x) * series_sum + pole_correction
    return F.when(x < 1e-4, 1 - 2 / math.sqrt(math.pi) * x).otherwise(p_value)


def _apply_window(aggregate: Column, window: WindowSpec | None) -> Column:
    return aggregate if window is None else aggregate.over(window)
