"""Tiled pair operators match a self-join of bars, however symbols and days are partitioned."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_same_table, plan_of, run_sql, create_ticks_df
from tickbars.functions import moments
from tickbars.functions.numbers import simple_return
from tickbars.functions.statistics import pearson_corr
from tickbars.operators import matching
from tickbars.operators.bars import FIVE_MINUTES_MS, close_bars
from tickbars.operators.covariance import grid_covariances
from tickbars.operators.overlap import overlap_covariances
from tickbars.operators.pair_sums import correlate_pairs
from tickbars.operators.pairs import ALIGNMENT_KEYS, align_pairs, store_pair_returns
from tickbars.operators.rank_correlation import rank_correlations
from tickbars.operators.ticks import positive_price_ticks
from tickbars.sources.scratch import materialize
from tickbars.sources.tables import load
from tickbars.specs import load_spec

# Deliberately asymmetric, and large enough to reach and cross midnight.
SHIFTS = [-23, -1, 0, 2, 24, 10**9]


@pytest.fixture(scope="module")
def bars(spark):
    """Bars from synthetic hourly prices, 24 hours a day: some sparse, one flat, one often zero."""
    rng = random.Random(3)
    price_fns = {
        "FLAT": lambda: 0.1,
        "ZERO": lambda: rng.choice([0.0, -1.0, rng.random()]),
    }
    price_fns |= {f"S{i}": lambda: rng.uniform(90, 110) for i in range(9)}
    ticks = [
        (symbol, day * 10**9 + hour * 10**7, 1, price_fn())
        for i, (symbol, price_fn) in enumerate(price_fns.items())
        for day in (19691230, 19691231, 19700101, 19700102, 20191202)
        for hour in range(24)
        if rng.random() < 1 - i / 11
    ]
    return materialize(
        close_bars(
            create_ticks_df(spark, ticks), [moments.HOUR_MS, 7 * moments.HOUR_MS]
        )
    )


@pytest.fixture(scope="module")
def anchors(spark):
    return moments.in_time_range(100, 2400)


@pytest.fixture(scope="module")
def joined_returns(bars, anchors):
    window = Window.partitionBy(*ALIGNMENT_KEYS).orderBy("moment")
    return materialize(
        align_pairs(bars, SHIFTS, anchors)
        .withColumns({f"q{leg}": F.lag(f"p{leg}").over(window) for leg in "12"})
        .where("q1 != 0 AND q2 != 0")
        .withColumns({f"r{leg}": simple_return(f"p{leg}", f"q{leg}") for leg in "12"})
        .drop("q1", "q2")
    )


@pytest.fixture(params=["one tile", "many tiles"])
def tiling(request, monkeypatch):
    if request.param == "many tiles":
        monkeypatch.setattr(matching, "SYMBOLS_PER_BLOCK", 3)
        monkeypatch.setattr(matching, "BARS_PER_SPAN", 10)
        monkeypatch.setattr(matching, "_LOOKUPS_PER_BATCH", 40)


@pytest.fixture(scope="module")
def odd_ticks(spark, odd_dir):
    return positive_price_ticks(load(spark, odd_dir, "ticks"))


def test_pair_returns_match_self_join(bars, anchors, joined_returns, tiling, tmp_path):
    for width_ms in (moments.HOUR_MS, 7 * moments.HOUR_MS):
        width_filter = F.col("width_ms") == width_ms
        path = str(tmp_path / str(width_ms))
        actual = store_pair_returns(bars.where(width_filter), path, SHIFTS, anchors)
        assert_same_table(
            actual, joined_returns.where(width_filter).drop("width_ms"), atol=0
        )
    assert len(list(tmp_path.iterdir())) == 2


def test_pair_returns_compute_each_tile_once(bars, tmp_path, written_frames):
    store_pair_returns(
        bars.where(f"width_ms = {moments.HOUR_MS}"), str(tmp_path / "returns")
    )
    assert sum("FlatMapGroupsInArrow" in plan_of(df) for df in written_frames) == 1


def test_pair_sums_match_self_join_aggregates(bars, anchors, joined_returns, tiling):
    expected = joined_returns.groupBy(*ALIGNMENT_KEYS).agg(
        F.count("*").alias("n_returns"),
        F.covar_pop("r1", "r2").alias("covariance"),
        pearson_corr("r1", "r2").alias("corr"),
    )
    actual = correlate_pairs(bars, SHIFTS, anchors).where("n_returns > 0")
    assert_same_table(actual.select(*expected.columns), expected)


@pytest.mark.parametrize("closes_per_block", [1500, 10])
def test_rank_correlation_of_long_histories(odd_dir, odd_ticks, closes_per_block):
    actual = rank_correlations(
        close_bars(odd_ticks, [FIVE_MINUTES_MS]), closes_per_block
    )
    assert_same_table(
        actual.drop("width_ms"), run_sql(odd_dir, load_spec("rank_correlation"))
    )


def test_covariance_matrix_with_small_blocks_is_complete_and_positive_semidefinite(
    odd_dir, odd_ticks
):
    pairs = grid_covariances(close_bars(odd_ticks, [FIVE_MINUTES_MS]), 40).toArrow()
    assert_same_table(pairs, run_sql(odd_dir, load_spec("covariance_matrix_filled")))
    upper_triangle = (
        pairs.to_pandas()
        .pivot(index="sec1", columns="sec2", values="covariance")
        .fillna(0)
    )
    assert np.linalg.eigvalsh(upper_triangle, UPLO="U").min() > -1e-12


def test_overlap_correlation_with_segmented_days(spark, odd_dir, odd_ticks):
    instruments = load(spark, odd_dir, "instruments")
    pairs = overlap_covariances(odd_ticks, instruments, min_segment=1)
    assert_same_table(
        pairs, run_sql(odd_dir, load_spec("overlap_correlation")), atol=1e-14
    )
