"""Check that approximate queries match exact results within their documented error bounds."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import create_df, collect_sorted_rows, run_sql, run_sql_to_pandas
from tickbars import queries
from tickbars.operators.similarity import similar_pairs
from tickbars.session import configured


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def rank_error(values, estimate: float, quantile: float) -> float:
    """Return the distance from the target quantile's rank to the estimate's nearest rank."""
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    assert min_rank <= max_rank, "the estimate is not one of the values"
    return max(0, min_rank - quantile * len(values), quantile * len(values) - max_rank)


def test_delay_quantiles(spark, data_dir):
    delays = run_sql_to_pandas(
        data_dir,
        """SELECT symbol, date_diff('microsecond', ts, received_at) AS us FROM ${timed_ticks}""",
    )
    delays_by_symbol = {
        symbol: group.us // 1000 for symbol, group in delays.groupby("symbol")
    }
    delays_by_symbol[None] = delays.us // 1000
    rows = collect_sorted_rows(queries.feed_delay_quantiles_approx(spark, data_dir))
    assert len({row[:2] for row in rows}) == len(rows) == 4 * len(delays_by_symbol)
    for symbol, permille, n_ticks, delay_ms in rows:
        assert n_ticks == len(delays_by_symbol[symbol])
        assert (
            rank_error(delays_by_symbol[symbol], delay_ms, permille / 1000)
            <= 0.0005 * n_ticks + 1
        )


def test_return_tails(spark, data_dir):
    closes = run_sql_to_pandas(
        data_dir, "SELECT * FROM ${current_closes} ORDER BY symbol, moment"
    )
    returns = {
        s: (g.close.diff() / g.close.shift()).dropna()
        for s, g in closes.groupby("symbol")
    }
    rows = collect_sorted_rows(queries.return_tails_approx(spark, data_dir))
    eligible_symbols = [
        symbol for symbol, values in returns.items() if len(values) >= 100
    ]
    assert [row[:2] for row in rows] == [
        (symbol, p) for symbol in eligible_symbols for p in (1, 5)
    ]
    for symbol, percent, n_returns, value_at_risk, shortfall in rows:
        symbol_returns = returns[symbol]
        assert n_returns == len(symbol_returns)
        assert (
            rank_error(symbol_returns, value_at_risk, percent / 100)
            <= 0.002 * n_returns + 1
        )
        assert shortfall == pytest.approx(
            symbol_returns[symbol_returns <= value_at_risk].mean()
        )
        assert shortfall <= value_at_risk


def test_distinct_deals(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT symbol, trade_date, count(*), count(DISTINCT deal_id) FROM ${timed_ticks}
           WHERE deal_id IS NOT NULL GROUP BY CUBE (symbol, trade_date)""",
    )
    counts = {
        (s, d): rest for s, d, *rest in (row.values() for row in exact.to_pylist())
    }
    estimates = queries.distinct_deals_approx(spark, data_dir).collect()
    for symbol, trade_date, n_rows, n_deals in estimates:
        exact_n_rows, exact_n_deals = counts.pop((symbol, trade_date))
        assert n_rows == exact_n_rows
        assert abs(n_deals - exact_n_deals) <= 0.03 * exact_n_deals + 2
    assert not counts


def test_frequent_words(spark, data_dir):
    texts = run_sql_to_pandas(
        data_dir, "SELECT text FROM documents WHERE text IS NOT NULL"
    ).text
    counts = Counter(word for text in texts for word in re.findall("[^ \r\n]+", text))
    total = counts.total()
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        rows = collect_sorted_rows(queries.frequent_words_approx(spark, data_dir))
    assert {row[0] for row in rows} >= {
        word for word, n in counts.items() if n >= total / 1000
    }
    for word, estimate, total_words in rows:
        assert total_words == total
        assert counts[word] >= total / 2000
        assert abs(estimate - counts[word]) <= total / 2000


def test_correlated_pairs(spark, data_dir):
    returns = run_sql_to_pandas(data_dir, "SELECT * FROM ${daily_returns}")
    pivoted_returns = returns.pivot(
        index="trade_date", columns="symbol", values="day_return"
    )
    corr_matrix = pivoted_returns.loc[:, pivoted_returns.count() >= 20].fillna(0).corr()
    expected_pairs = {
        pair for pair in combinations(corr_matrix, 2) if corr_matrix.loc[pair] >= 0.85
    }
    rows = collect_sorted_rows(queries.correlated_pairs_approx(spark, data_dir))
    assert len(rows) >= int(0.9 * len(expected_pairs)) > 0
    for sec1, sec2, corr in rows:
        assert (sec1, sec2) in expected_pairs
        assert corr == pytest.approx(corr_matrix.loc[sec1, sec2])


def test_similar_pairs_are_found_in_skewed_bucket(spark):
    rng = np.random.default_rng(8)
    centroids = rng.standard_normal((40, 30))
    # A third of the vectors belong to one cluster, and some are exact duplicates.
    cluster_ids = np.concatenate([np.zeros(100, dtype=int), rng.integers(1, 40, 200)])
    vectors = centroids[cluster_ids] + 0.35 * rng.standard_normal((300, 30))
    vectors[:10] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(f"s{index:03d}", vector.tolist()) for index, vector in enumerate(vectors)]
    expected_pairs = {
        (a, b) for (a, x), (b, y) in combinations(rows, 2) if np.dot(x, y) >= 0.85
    }

    vectors_df = create_df(spark, rows, "symbol string, vector array<double>")
    actual_pairs = [
        row[:2]
        for row in collect_sorted_rows(
            similar_pairs(vectors_df, 0.85, series_per_block=32)
        )
    ]
    assert set(actual_pairs) <= expected_pairs
    assert len(actual_pairs) == len(set(actual_pairs)) >= 0.98 * len(expected_pairs)
