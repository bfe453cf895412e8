"""Linear algebra on tall-and-skinny DataFrames."""

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def second_moments(df: DataFrame, exprs: Sequence[str]) -> np.ndarray:
    """Compute the Gram matrix (sums of pairwise products) of the expressions in one aggregation."""
    sums = (f"coalesce(sum(({x}) * ({y})), 0)" for x in exprs for y in exprs)
    return np.array(df.selectExpr(*sums).first(), dtype=float).reshape(len(exprs), -1)


def linear_combination(weights: Iterable[float], exprs: Iterable[str]) -> Column:
    """Return the weighted sum of the SQL expressions."""
    terms = (
        f"{float(weight)!r}D * ({expr})"
        for weight, expr in zip(weights, exprs, strict=True)
    )
    return F.expr(" + ".join(terms))
