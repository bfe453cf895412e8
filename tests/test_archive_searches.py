"""Tests for the minimum-variance portfolio and similar-day search against dense computations."""

import numpy as np
import pytest

from tests.helpers import run_sql_to_pandas
from tickbars.operators.archive import current_closes
from tickbars.plans.archive.similar_days import day_shapes, find_nearest_earlier_days
from tickbars.queries import minimum_variance_portfolio, similar_day_search
from tickbars.sources.tables import load


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def true_neighbour_fraction(data_dir: str, matches_df) -> float:
    hourly_exprs = (
        f"coalesce(ln(last(close ORDER BY moment) FILTER (hour(ts) < {hour})"
        f" / first(close ORDER BY moment)), 0) AS at_{hour}"
        for hour in range(11, 19)
    )
    returns = run_sql_to_pandas(
        data_dir,
        f"SELECT symbol, trade_date, {', '.join(hourly_exprs)} FROM ${{current_closes}}"
        " GROUP BY symbol, trade_date HAVING count(*) >= 8",
    ).set_index(["symbol", "trade_date"])
    shapes = returns.div(np.linalg.norm(returns, axis=1), axis=0).dropna()
    index_by_key = {key: n for n, key in enumerate(shapes.index)}
    dates = shapes.index.get_level_values(1)
    matches = {key: [] for key in index_by_key}
    for row in sorted(matches_df.collect()):
        matches[row.symbol, row.trade_date].append(row)

    is_true_neighbour = []
    for key, rows in matches.items():
        distances = np.linalg.norm(
            shapes.to_numpy() - shapes.to_numpy()[index_by_key[key]], axis=1
        )
        nearest = np.sort(distances[dates < key[1]])[:5]
        match_indices = [index_by_key[row.match_symbol, row.match_date] for row in rows]
        assert [row.position for row in rows] == list(range(1, len(nearest) + 1))
        assert (
            len(set(match_indices)) == len(rows)
            and (dates[match_indices] < key[1]).all()
        )
        assert np.allclose(
            [row.distance for row in rows], np.sort(distances[match_indices])
        )
        is_true_neighbour += [row.distance <= nearest[-1] + 1e-9 for row in rows]
    return np.mean(is_true_neighbour)


def test_similar_day_search_has_high_recall(spark, data_dir):
    assert true_neighbour_fraction(data_dir, similar_day_search(spark, data_dir)) >= 0.9


def test_recall_stays_high_when_probing_small_fraction_of_cells(spark, sample_dir):
    shapes = day_shapes(current_closes(load(spark, sample_dir, "candle_archive")))
    assert (
        true_neighbour_fraction(
            sample_dir, find_nearest_earlier_days(shapes, cell_size=12)
        )
        >= 0.9
    )


def test_minimum_variance_portfolio_satisfies_optimality_conditions(spark, data_dir):
    returns = run_sql_to_pandas(data_dir, "FROM ${daily_returns}")
    returns = returns.pivot(index="trade_date", columns="symbol", values="day_return")
    eligible_returns = returns.fillna(0).loc[
        :, (returns.count() >= 20) & (returns.fillna(0).nunique() > 1)
    ]
    covariance = eligible_returns.cov(ddof=0).to_numpy()
    covariance = (covariance + np.diag(np.diag(covariance))) / 2

    portfolio = (
        minimum_variance_portfolio(spark, data_dir)
        .toArrow()
        .sort_by("symbol")
        .to_pandas()
    )
    marginal_risks = covariance @ portfolio.weight
    assert list(portfolio.symbol) == list(eligible_returns) and len(portfolio) > 1
    assert list(portfolio.n_returns) == list(returns.count()[portfolio.symbol])
    assert np.allclose(
        portfolio.volatility, eligible_returns.std(ddof=0), rtol=1e-9, atol=0
    )
    assert portfolio.weight.min() >= 0 and portfolio.weight.sum() == pytest.approx(
        1, abs=1e-9
    )
    assert np.allclose(portfolio.marginal_risk, marginal_risks, rtol=1e-7, atol=0)
    assert marginal_risks.min() >= 0.99999 * (portfolio.weight @ marginal_risks)
