"""Tests for model accuracy on held-out days and recovery of known patterns in synthetic data."""

import itertools
import json
import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_table,
    create_df,
    read_data_lines,
    run_sql_to_pandas,
)
from tickbars import queries
from tickbars.functions import moments
from tickbars.operators.archive import current_closes
from tickbars.operators.hidden_markov import (
    fit_two_states,
    pack_segments,
    with_state_probabilities,
)
from tickbars.operators.series import SeriesSpec
from tickbars.operators.ticks import valid_ticks
from tickbars.plans.models import trade_side, volatility
from tickbars.plans.models.activity_shapes import (
    cluster_profiles,
    build_hourly_profiles,
)
from tickbars.plans.models.surveillance import build_bar_features, score_bars
from tickbars.sources.tables import load

CLOSES_SCHEMA = "symbol string, moment bigint, close double"

LATER_DEALS_SQL = """
WITH deals AS (
    SELECT symbol, moment, deal_id, price,
           string_agg(DISTINCT direction) FILTER (direction IN ('B', 'S')) AS label
    FROM ${valid_ticks}
    GROUP BY ALL
), steps AS (
    SELECT *, nullif(price - lag(price) OVER w, 0) AS step
    FROM deals WINDOW w AS (PARTITION BY symbol ORDER BY moment, deal_id, price)
)
SELECT *, if(last_value(step IGNORE NULLS) OVER w < 0, 'S', 'B') AS rule
FROM steps WINDOW w AS (PARTITION BY symbol ORDER BY moment, deal_id, price)
QUALIFY moment >= 20191216000000000
"""


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def bar_moment(day: date, bar: int) -> int:
    return int(f"{day:%Y%m%d}{10 + bar // 12:02d}{bar % 12 * 5:02d}00000")


def test_side_classifier_beats_tick_rule_on_held_out_days(spark, sample_dir, tmp_path):
    ticks_df = valid_ticks(load(spark, sample_dir, "ticks"))
    predictions = (
        trade_side.run_side_classifier(ticks_df, 20191216, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    deals = run_sql_to_pandas(sample_dir, LATER_DEALS_SQL)
    labelled = deals.merge(predictions).query("label in ('B', 'S')")
    accuracy = {
        name: (labelled[name] == labelled.label).mean() for name in ("side", "rule")
    }

    assert len(predictions) == len(deals)
    assert accuracy["side"] > accuracy["rule"]
    assert ((labelled.p_buy - (labelled.label == "B")) ** 2).mean() < 0.25
    (report,) = map(json.loads, read_data_lines(tmp_path / "accuracy"))
    assert report["model_accuracy"] == pytest.approx(accuracy["side"])
    assert report["rule_accuracy"] == pytest.approx(accuracy["rule"])


def test_side_classifier_has_no_label_leakage(spark, odd_dir, tmp_path):
    predictions = queries.trade_side_classifier(spark, odd_dir).toArrow()
    key_cols = ["symbol", "moment", "deal_id", "price"]
    assert_same_table(
        predictions.select(key_cols),
        run_sql_to_pandas(odd_dir, LATER_DEALS_SQL)[key_cols],
    )
    for row in predictions.to_pylist():
        assert 0 <= row["p_buy"] <= 1
        assert row["side"] == ("B" if row["p_buy"] >= 0.5 else "S")

    masked_direction = F.when(
        moments.day_of() < trade_side.TEST_START_DATE, F.col("direction")
    ).otherwise("S")
    ticks_df = valid_ticks(load(spark, odd_dir, "ticks")).withColumn(
        "direction", masked_direction
    )
    masked_predictions_df = trade_side.run_side_classifier(
        ticks_df, trade_side.TEST_START_DATE, str(tmp_path)
    )
    assert_same_table(masked_predictions_df, predictions, atol=0)


def test_volatility_forecast_beats_previous_day_baseline(spark, sample_dir):
    forecasts = queries.volatility_forecast(spark, sample_dir).toArrow().to_pandas()
    expected = run_sql_to_pandas(
        sample_dir,
        """WITH returns AS (
               SELECT *, ln(close / lag(close) OVER w) AS r FROM ${current_closes}
               WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY moment)
           ), days AS (
               SELECT symbol, trade_date, sqrt(sum(r * r)) AS actual FROM returns
               GROUP BY ALL HAVING actual > 0
           )
           SELECT *, lag(actual) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous
           FROM days QUALIFY previous IS NOT NULL AND trade_date >= '2019-11-01'""",
    )
    assert_same_table(forecasts.drop(columns="forecast"), expected)
    log_rmse = (
        np.log(forecasts[["forecast", "previous"]].div(forecasts.actual, axis=0)) ** 2
    ).mean() ** 0.5
    assert log_rmse.forecast <= 0.95 * log_rmse.previous


def test_volatility_forecast_has_no_lookahead_bias(spark, odd_dir, tmp_path):
    closes_df = current_closes(load(spark, odd_dir, "candle_archive"))
    model_path = str(tmp_path / "model")
    volatility.train_volatility_model(
        volatility.build_volatility_features(closes_df), model_path
    )
    perturbed_df = closes_df.withColumn(
        "close", F.expr("pow(close, IF(moment >= 20191106e9, 2, 1))")
    )
    before, after = (
        volatility.forecast_volatility(
            volatility.build_volatility_features(df), model_path
        )
        .where("trade_date <= DATE '2019-11-06'")
        .drop("actual")
        .toArrow()
        for df in (closes_df, perturbed_df)
    )
    assert (
        0
        < min(before["forecast"].to_pylist())
        <= max(before["forecast"].to_pylist())
        < math.inf
    )
    assert_same_table(after, before)


def test_regimes_detect_injected_market_wide_and_single_symbol_stress(spark):
    rng, rows = random.Random(9), []
    days = [date(2019, 9, 1) + timedelta(days=offset) for offset in range(50)]
    base_volatility = {
        "A": 0.001,
        "B": 0.004,
        "C": 0.02,
        "D": 0.002,
        "E": 0.003,
        "PEGGED": 0,
    }
    stressed = {(symbol, day) for symbol in base_volatility for day in days[15:25]}
    stressed |= {("B", day) for day in days[35:42]}
    for symbol, sigma in base_volatility.items():
        close = 100.0
        for day in days:
            for bar in range(96):
                close *= math.exp(
                    rng.gauss(0, sigma * (3 if (symbol, day) in stressed else 1))
                )
                rows.append((symbol, bar_moment(day, bar), close))
    rows.append(("ONCE", bar_moment(days[0], 0), 1.0))
    labels = volatility.label_regimes(create_df(spark, rows, CLOSES_SCHEMA)).collect()
    assert len(labels) == len(base_volatility) * len(days) + 1
    assert {
        (row.symbol, row.trade_date) for row in labels if row.regime == "stressed"
    } == stressed


def test_year_boundary_does_not_affect_regime_probabilities(spark):
    def compute_stress_probabilities(start_date: date) -> list[float]:
        rng, rows, close = random.Random(12), [], 100.0
        for day, bar in itertools.product(range(30), range(12)):
            close *= math.exp(rng.gauss(0, 0.002 if 12 <= day < 20 else 0.001))
            rows.append(("A", bar_moment(start_date + timedelta(days=day), bar), close))
        labels_df = volatility.label_regimes(create_df(spark, rows, CLOSES_SCHEMA))
        return [row.p_stressed for row in labels_df.orderBy("trade_date").collect()]

    midyear_probabilities = compute_stress_probabilities(date(2019, 6, 1))
    assert compute_stress_probabilities(date(2019, 12, 17)) == pytest.approx(
        midyear_probabilities, abs=1e-9
    )


def test_hmm_is_invariant_to_segmentation_and_raises_on_non_convergence(spark):
    df = spark.range(60).selectExpr(
        "id % 2 AS key", "id AS time", "nullif(sin(id / 5), 0) AS x"
    )
    single_segment, multi_segment = (
        pack_segments(
            df, SeriesSpec(["key"], ["time"], F.expr(f"time div {length}")), ["x"]
        )
        for length in (100, 7)
    )
    model = fit_two_states(multi_segment, n_features=1, tolerance=0.1)
    assert_same_table(
        with_state_probabilities(multi_segment, model),
        with_state_probabilities(single_segment, model),
    )
    with pytest.raises(RuntimeError, match="did not converge"):
        fit_two_states(multi_segment, n_features=1, max_steps=2)


def test_regimes_persist_and_stressed_days_are_more_volatile(spark, sample_dir):
    regimes = queries.volatility_regimes(spark, sample_dir).toArrow().to_pandas()
    median_volatility = regimes.pivot_table(
        "volatility", "symbol", "regime", aggfunc="median"
    ).dropna()
    assert (median_volatility.stressed >= median_volatility.calm).mean() > 0.9
    ordered_regimes = regimes.sort_values(["symbol", "trade_date"]).regime
    assert (ordered_regimes != ordered_regimes.shift()).mean() < 0.15


def test_every_day_is_assigned_a_regime(spark, odd_dir):
    regimes = queries.volatility_regimes(spark, odd_dir).toArrow().to_pandas()
    days = run_sql_to_pandas(
        odd_dir, "SELECT DISTINCT symbol, trade_date FROM ${current_closes}"
    )
    assert_same_table(regimes[["symbol", "trade_date"]], days)
    assert regimes.p_stressed.between(0, 1).all()


def test_activity_clusters_are_deterministic_and_locally_optimal(
    spark, data_dir, tmp_path
):
    candles = run_sql_to_pandas(
        data_dir, "SELECT symbol, hour(ts) AS hour FROM ${newest_candles}"
    )
    counts = pd.crosstab(candles.symbol, candles.hour).reindex(
        columns=range(10, 18), fill_value=0
    )
    counts = counts[counts.sum(axis=1) >= 30]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    def compute_squared_distances(labels) -> pd.Series:
        return ((profiles - profiles.groupby(labels).transform("mean")) ** 2).sum(
            axis=1
        )

    result = queries.activity_shape_clusters(spark, data_dir).toArrow()
    assignments = result.to_pandas().set_index("symbol").sort_index()
    assert assignments.n_candles.to_dict() == counts.sum(axis=1).to_dict()
    assert assignments.distance.to_dict() == pytest.approx(
        compute_squared_distances(assignments.cluster).to_dict()
    )
    centroids = profiles.groupby(assignments.cluster).mean().to_numpy()
    for centroid in centroids:
        assert (
            ((profiles - centroid) ** 2).sum(axis=1) >= assignments.distance - 0.001
        ).all()
    peak_periods = counts.to_numpy().reshape(-1, 4, 2).sum(axis=2).argmax(axis=1)
    assert (
        assignments.distance.sum()
        <= compute_squared_distances(peak_periods).sum() + 1e-12
    )

    repartitioned_df = build_hourly_profiles(
        load(spark, data_dir, "candle_archive")
    ).repartition(5)
    assert_same_table(
        cluster_profiles(repartitioned_df, str(tmp_path / "centres")), result
    )
    saved_centroids = (
        pd.read_parquet(tmp_path / "centres")
        .sort_values("cluster")
        .filter(like="share")
    )
    assert saved_centroids.to_numpy() == pytest.approx(centroids)


def test_factors_are_the_leading_eigenvectors(spark, odd_dir):
    bars = run_sql_to_pandas(
        odd_dir,
        """WITH used AS (SELECT * FROM ${positive_ticks} SEMI JOIN instruments USING (symbol)),
           widths(width_ms) AS (VALUES (1800000))
           SELECT symbol, moment, close FROM ${bars}""",
    )
    closes = bars.pivot(index="moment", columns="symbol", values="close").ffill()
    returns = (closes.diff() / closes.shift()).fillna(0)
    corr_matrix = returns.loc[:, returns.nunique() > 1].corr()
    eigenvalues = np.linalg.eigvalsh(corr_matrix)[::-1][:3]

    factors_df = queries.return_factors(spark, odd_dir)
    actual = factors_df.toArrow().to_pandas().pivot(index="symbol", columns="factor")
    eigenvectors = actual["loading"].to_numpy()
    assert list(actual.index) == list(corr_matrix.index)
    assert np.allclose(actual["eigenvalue"], eigenvalues)
    assert np.allclose(actual["explained_share"], eigenvalues / len(corr_matrix))
    assert np.allclose(
        corr_matrix.to_numpy() @ eigenvectors, eigenvectors * eigenvalues, atol=1e-6
    )
    assert np.allclose(eigenvectors.T @ eigenvectors, np.eye(3), atol=1e-6)


def test_idiosyncratic_jump_scores_higher_than_sector_wide_jump(spark):
    rng = random.Random(10)
    day = date(2019, 12, 2)
    ticks = []
    prices = dict.fromkeys("ABCDE", 100.0)
    for bar in range(96):
        sector_return = 0.02 if bar == 30 else rng.gauss(0, 0.001)
        for symbol in prices:
            is_injected_jump = (symbol, bar) == ("C", 60)
            prices[symbol] *= math.exp(
                sector_return + (0.02 if is_injected_jump else rng.gauss(0, 0.0005))
            )
            volume = rng.randint(5, 20)
            side = rng.choice("BS")
            ticks.append(
                (symbol, bar_moment(day, bar), bar, prices[symbol], volume, side)
            )
    schema = "symbol string, moment long, deal_id long, price double, volume long, direction string"
    instruments_df = create_df(
        spark, [(name, "metal") for name in prices], "symbol string, sector string"
    )
    scores = score_bars(
        build_bar_features(create_df(spark, ticks, schema), instruments_df)
    ).collect()

    top_row = max(scores, key=lambda row: row.score)
    assert (top_row.symbol, top_row.moment, top_row.cause) == (
        "C",
        bar_moment(day, 60),
        "departure",
    )
    alerts = {row.moment for row in scores if row.is_unusual}
    assert alerts == {bar_moment(day, 30), bar_moment(day, 60)}


def test_every_bar_has_finite_anomaly_score(spark, odd_dir):
    scores = queries.unusual_trading_scores(spark, odd_dir).toArrow().to_pandas()
    bars = run_sql_to_pandas(odd_dir, "SELECT symbol, moment FROM ${five_minute_bars}")
    assert_same_table(scores[["symbol", "moment"]], bars)
    assert np.isfinite(scores.score).all()
