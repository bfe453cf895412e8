"""Range-based volatility estimators and variance ratio tests for archived candles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.operators.archive import latest_valid_candles, current_closes
from tickbars.operators.bars import intraday_window
from tickbars.sources.tables import load

# Published estimators of one candle's variance, named after their authors.
RANGE_VARIANCES = {
    "parkinson": "pow(ln(high / low), 2) / (4 * ln(2))",
    "garman_klass": "pow(ln(high / low), 2) / 2 - (2 * ln(2) - 1) * pow(ln(close / open), 2)",
    "rogers_satchell": "ln(high / close) * ln(high / open) + ln(low / close) * ln(low / open)",
}


def volatility_from_ranges(candles: DataFrame) -> DataFrame:
    """Compute each symbol's daily volatility with every estimator in :data:`RANGE_VARIANCES`.

    Highs and lows capture movement that closes miss. Candles with non-positive or inconsistent
    OHLC prices are dropped.
    """
    estimates = (
        F.expr(f"sqrt(sum({term})) AS {name}") for name, term in RANGE_VARIANCES.items()
    )
    return (
        candles.filter(
            "low > 0 AND low <= least(open, close) AND high >= greatest(open, close)"
        )
        .groupBy("symbol", moments.date_of().alias("trade_date"))
        .agg(F.count("*").alias("n_candles"), *estimates)
    )


def variance_ratios(closes: DataFrame, spans: Sequence[int] = (2, 4, 8)) -> DataFrame:
    """Compute the variance ratio for each symbol and span.

    The ratio is the mean squared log return over ``span`` candles divided by ``span`` times the
    single-candle equivalent. It is 1 for a random walk, lower for mean reversion, higher for
    momentum and null for a constant price. Returns overlap and never cross a day boundary.
    ``z_score`` is the Lo-MacKinlay statistic, standard normal under a homoskedastic random walk.
    """
    spans = sorted(set(spans) - {1})
    log_returns = {
        f"r_{span}": F.ln(
            F.col("close") / F.lag("close", span).over(intraday_window("symbol"))
        )
        for span in (1, *spans)
    }
    ratios_sql = ", ".join(
        f"""struct({span} AS span, count(r_{span}) AS n_returns,
                   try_divide(avg(pow(r_{span}, 2)), {span} * avg(pow(r_1, 2))) AS ratio)"""
        for span in spans
    )
    variance_sql = "2 * (2 * span - 1) * (span - 1) / (3 * span * n_returns)"
    return (
        closes.withColumn("trade_date", moments.date_of())
        .withColumns(log_returns)
        .groupBy("symbol")
        .agg(F.expr(f"array({ratios_sql}) AS ratios"))
        .selectExpr("symbol", "inline(ratios)")
        .filter("n_returns > 0")
        .selectExpr("*", f"(ratio - 1) / sqrt({variance_sql}) AS z_score")
    )


def range_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each archived symbol's daily volatility from candle highs and lows."""
    return volatility_from_ranges(
        latest_valid_candles(load(spark, data_dir, "candle_archive"))
    )


def return_variance_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each archived symbol for momentum or mean reversion over two, four and eight candles."""
    return variance_ratios(current_closes(load(spark, data_dir, "candle_archive")))
