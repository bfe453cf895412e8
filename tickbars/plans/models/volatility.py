"""Forecast next-day volatility and classify days into calm and stressed regimes."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.operators.archive import current_closes
from tickbars.operators.hidden_markov import (
    fit_two_states,
    pack_segments,
    with_state_probabilities,
)
from tickbars.operators.linear import linear_combination, second_moments
from tickbars.operators.series import SeriesSpec
from tickbars.operators.volatility import daily_volatility
from tickbars.sources.scratch import materialize, create_scratch_folder
from tickbars.sources.tables import load

TEST_START_DATE = 20191101

# Lookback windows, in trading days, for each symbol's rolling mean log volatility features.
HORIZONS = {"last_day": 1, "last_week": 5, "last_month": 22}

# Ridge penalty that shrinks towards equal horizon weights. It only matters for small samples.
PENALTY = 10.0

# Weight of the market average in a symbol's daily stress, as an equivalent number of returns.
MARKET_WEIGHT = 10


def build_volatility_features(closes: DataFrame) -> DataFrame:
    """Compute ``actual`` and ``previous`` daily volatility and trailing means of log volatility.

    The means exclude the current day. Zero-volatility days and each symbol's first day are dropped.
    """
    daily = daily_volatility(closes).filter("volatility > 0")
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")
    rolling_means = {
        name: F.avg(F.ln("volatility")).over(symbol_window.rowsBetween(-n_days, -1))
        for name, n_days in HORIZONS.items()
    }
    return (
        daily.withColumns(
            {"previous": F.lag("volatility").over(symbol_window), **rolling_means}
        )
        .dropna(subset="previous")
        .selectExpr(
            "symbol", "trade_date", "volatility AS actual", "previous", *HORIZONS
        )
    )


def train_volatility_model(features: DataFrame, model_path: str) -> None:
    """Fit one heterogeneous autoregression (Corsi's HAR) of log volatility across all symbols."""
    regressors = ["1D", *HORIZONS]
    gram_matrix = second_moments(features, [*regressors, "ln(actual)"])
    prior = np.array([0.0, *[1 / len(HORIZONS)] * len(HORIZONS)])
    weights = np.linalg.solve(
        gram_matrix[:-1, :-1] + PENALTY * np.eye(len(regressors)),
        gram_matrix[:-1, -1] + PENALTY * prior,
    )
    columns = (
        F.lit(w).alias(name)
        for name, w in zip(["intercept", *HORIZONS], weights.tolist())
    )
    features.sparkSession.range(1, numPartitions=1).select(*columns).write.parquet(
        model_path
    )


def forecast_volatility(features: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's ``forecast``, using only data from earlier days."""
    model = features.sparkSession.read.parquet(model_path).first()
    weights = [model[name] for name in HORIZONS]
    log_forecast = model.intercept + linear_combination(weights, HORIZONS)
    return features.withColumn("forecast", F.exp(log_forecast)).drop(*HORIZONS)


def label_regimes(closes: DataFrame) -> DataFrame:
    """Label each symbol and day ``calm`` or ``stressed``, with the probability of stress.

    ``stress`` is log volatility in excess of the symbol's mean, shrunk towards the market's mean
    excess. Shrinkage is stronger on days with fewer returns. A single hidden Markov model is fitted
    across all symbols. Regimes persist, so one noisy day does not flip the label. Labels also
    depend on later days, so they are retrospective and must not be used as forecasts.
    """
    log_volatility = F.when(F.col("volatility") > 0, F.ln("volatility"))
    excess = log_volatility - F.avg(log_volatility).over(Window.partitionBy("symbol"))
    daily = materialize(daily_volatility(closes).withColumn("excess", excess))
    market = daily.groupBy("trade_date").agg(F.expr("avg(excess) AS market"))
    shrunk_residual = (
        f"coalesce(excess - market, 0) * n_returns / (n_returns + {MARKET_WEIGHT})"
    )
    features = daily.join(market, "trade_date").selectExpr(
        "*", f"market + {shrunk_residual} AS stress"
    )

    yearly_spec = SeriesSpec(["symbol"], ["trade_date"], segment=F.year("trade_date"))
    segments = pack_segments(features, yearly_spec, ["stress"])
    return with_state_probabilities(
        segments, fit_two_states(segments, n_features=1)
    ).selectExpr(
        *("symbol", "trade_date", "n_returns", "volatility", "stress"),
        "p_high AS p_stressed",
        "IF(p_high > 0.5, 'stressed', 'calm') AS regime",
    )


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily volatility per symbol, training on earlier days."""
    closes = current_closes(load(spark, data_dir, "candle_archive"))
    features = materialize(build_volatility_features(closes))
    is_test = moments.day_number("trade_date") >= TEST_START_DATE
    model_path = f"{create_scratch_folder(spark)}/model"
    train_volatility_model(features.filter(~is_test), model_path)
    return forecast_volatility(features.filter(is_test), model_path)


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each symbol and day in the candle archive with a fitted calm or stressed regime."""
    return label_regimes(current_closes(load(spark, data_dir, "candle_archive")))
