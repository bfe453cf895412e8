"""Predict a contract's next return from its own and its sector's lagged returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.functions.numbers import BASIS_POINTS
from tickbars.operators.bars import close_bars, with_previous_close, intraday_window
from tickbars.operators.ticks import positive_price_ticks
from tickbars.sources.scratch import materialize
from tickbars.sources.tables import load

TEST_START_DATE = 20191216


def build_lagged_returns(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute each bar's log return (``move``) in basis points, with two features lagged one bar.

    ``own`` is the symbol's lagged return, and ``peers`` is the mean lagged return of the rest of
    its sector. Both default to 0 when missing.
    """
    bars_with_sector = bars.join(
        instruments.select("symbol", "sector").dropna(), "symbol"
    )
    returns = (
        with_previous_close(bars_with_sector)
        .withColumn("ms", moments.time_ms())
        .withColumn("slot", F.expr("ms div width_ms"))
        .withColumn("move", F.expr(f"{BASIS_POINTS} * ln(close / previous)"))
        .withColumn(
            "before", F.lag(F.struct("slot", "move")).over(intraday_window("symbol"))
        )
        .dropna(subset="move")
        .selectExpr(
            *("symbol", "sector", "trade_date", "slot", "moment", "move"),
            "IF(before.slot = slot - 1, before.move, NULL) AS own",
        )
    )
    returns = materialize(returns)
    lagged_sector_totals = returns.groupBy(
        "sector", "trade_date", F.expr("slot + 1 AS slot")
    ).agg(F.expr("sum(move) AS total"), F.expr("count(*) AS n_moves"))
    peer_mean = "try_divide(total - coalesce(own, 0), n_moves - int(own IS NOT NULL))"
    return returns.join(
        lagged_sector_totals, ["sector", "trade_date", "slot"], "left"
    ).selectExpr(
        "symbol",
        "moment",
        "move",
        "coalesce(own, 0) AS own",
        f"coalesce({peer_mean}, 0) AS peers",
    )


def fit_ridge_models(
    samples: DataFrame,
    test_start_date: int,
    penalty: float = 100.0,
    min_samples: int = 20,
) -> DataFrame:
    """Fit a ridge regression per symbol on days before ``test_start_date``; evaluate on the rest.

    The two coefficients and the test error all follow from sums of products, so a single
    aggregation is enough. ``zero_rmse`` is the baseline error of always predicting a zero return.
    """
    products = {
        "n": "1L",
        "oo": "own * own",
        "op": "own * peers",
        "pp": "peers * peers",
        "om": "own * move",
        "pm": "peers * move",
        "mm": "move * move",
    }

    def build_sums_sql(condition: str) -> str:
        return ", ".join(
            f"sum(IF({condition}, {expr}, 0)) AS {name}"
            for name, expr in products.items()
        )

    sufficient_stats = (
        samples.withColumn("is_test", moments.day_of() >= test_start_date)
        .groupBy("symbol")
        .agg(
            F.expr(f"struct({build_sums_sql('NOT is_test')}) AS train"),
            F.expr(f"struct({build_sums_sql('is_test')}) AS test"),
        )
        .filter(f"train.n >= {min_samples}")
    )
    ridge_oo = f"(train.oo + {penalty})"
    ridge_pp = f"(train.pp + {penalty})"
    determinant = f"{ridge_oo} * {ridge_pp} - train.op * train.op"
    fitted = sufficient_stats.selectExpr(
        "*",
        f"try_divide({ridge_pp} * train.om - train.op * train.pm, {determinant}) AS a",
        f"try_divide({ridge_oo} * train.pm - train.op * train.om, {determinant}) AS b",
    )
    squared_error = """test.mm - 2 * (a * test.om + b * test.pm)
                       + a * a * test.oo + 2 * a * b * test.op + b * b * test.pp"""
    return fitted.selectExpr(
        "symbol",
        "train.n AS n_train",
        "a AS own_weight",
        "b AS sector_weight",
        "test.n AS n_test",
        f"sqrt(try_divide(greatest({squared_error}, 0), test.n)) AS test_rmse",
        "sqrt(try_divide(test.mm, test.n)) AS zero_rmse",
    )


def lead_lag_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model of each contract's next one-minute return and report its out-of-sample error."""
    bars = close_bars(
        positive_price_ticks(load(spark, data_dir, "ticks")), [moments.MINUTE_MS]
    )
    return fit_ridge_models(
        build_lagged_returns(bars, load(spark, data_dir, "instruments")),
        TEST_START_DATE,
    )
