"""Lead-lag detection for symbol pairs, with holdout validation and significance testing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.functions.columns import evaluate_once
from tickbars.functions.statistics import two_tailed_p_value
from tickbars.operators.ordering import with_running_min, with_position
from tickbars.operators.pair_sums import correlate_pairs
from tickbars.operators.pairs import bars_to_shift, symmetric_shifts
from tickbars.operators.ticks import MAIN_SESSION, positive_price_ticks
from tickbars.operators.tiles import PAIR_KEYS
from tickbars.sources.scratch import materialize_with_count
from tickbars.sources.tables import load

MAX_SHIFT = 5
TEST_FROM = 20191216


def shift_correlations(
    bars: DataFrame, max_shift: int = MAX_SHIFT, min_returns: int = 10
) -> DataFrame:
    """Return the non-null main-session correlations of every pair at each signed shift."""
    correlations = correlate_pairs(
        bars, symmetric_shifts(range(max_shift + 1)), MAIN_SESSION.hours()
    )
    valid_correlations = correlations.filter(
        f"n_returns >= {min_returns} AND corr IS NOT NULL"
    )
    return valid_correlations.select(*PAIR_KEYS, "shift", "n_returns", "corr")


def best_shifts(correlations: DataFrame) -> DataFrame:
    """Select each pair's shift with the highest absolute correlation, and the implied ``leader``.

    Correlations are compared at nine decimals; ties go to the smaller absolute shift, then the
    negative one.
    """
    best_expr = (
        "min(struct(-round(abs(corr), 9), abs(shift), shift, n_returns, corr)) AS best"
    )
    return (
        correlations.groupBy(*PAIR_KEYS)
        .agg(F.expr(best_expr))
        .select(*PAIR_KEYS, "best.shift", "best.n_returns", "best.corr")
        .selectExpr(
            "*", "CASE WHEN shift > 0 THEN sec2 WHEN shift < 0 THEN sec1 END AS leader"
        )
    )


def holdout_check(
    bars: DataFrame, test_start_date: int, max_shift: int = MAX_SHIFT
) -> DataFrame:
    """Select each pair's shift on the days before ``test_start_date`` and evaluate it on the rest.

    Selects the non-zero shift that maximizes ``|corr| * sqrt(n_returns)``, so that a strong
    correlation in a small sample is not chosen by chance.
    """
    labeled_bars = bars.withColumn("is_test", moments.day_of() >= test_start_date)
    shifts = symmetric_shifts(range(1, max_shift + 1))
    best_expr = (
        "min(struct(-round(evidence, 6), shift, train_corr, n_test, test_corr)) AS best"
    )
    return (
        correlate_pairs(labeled_bars, shifts, MAIN_SESSION.hours(), by=["is_test"])
        .groupBy(*PAIR_KEYS, "shift")
        .agg(
            F.expr("max(corr) FILTER (WHERE NOT is_test) AS train_corr"),
            F.expr(
                "max(abs(corr) * sqrt(n_returns)) FILTER (WHERE NOT is_test) AS evidence"
            ),
            F.expr("sum(IF(is_test, n_returns, 0)) AS n_test"),
            F.expr("max(corr) FILTER (WHERE is_test) AS test_corr"),
        )
        .dropna(subset="train_corr")
        .groupBy(*PAIR_KEYS)
        .agg(F.expr(best_expr))
        .select(
            *PAIR_KEYS, "best.shift", "best.train_corr", "best.n_test", "best.test_corr"
        )
    )


def with_significance(
    correlations: DataFrame, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Add the Fisher z-test ``p_value``, its Benjamini-Hochberg ``q_value`` and ``significant``.

    The adjustment ranks all rows and takes a running minimum; both are done in parallel.
    """
    z = F.expr("IF(abs(corr) < 1, atanh(corr) * sqrt(n_returns - 3), double('inf'))")
    z_scores = correlations.select("*", evaluate_once(z=z))
    p_values, n_tests = materialize_with_count(
        z_scores.withColumn("p_value", two_tailed_p_value("z")).drop("z")
    )
    ranked = with_position(p_values, [F.desc("p_value"), *PAIR_KEYS, "shift"])
    scaled_p_value = F.expr(f"p_value * {n_tests} / ({n_tests} + 1 - position)")
    adjusted = with_running_min(
        ranked.withColumn("scaled", scaled_p_value), "scaled", "q_value"
    )
    significant_expr = f"q_value <= {false_discovery_rate} AS significant"
    return adjusted.selectExpr(*p_values.columns, "q_value", significant_expr)


def lead_lag_best_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each pair's most strongly correlated shift, in minutes, and its leading symbol."""
    return best_shifts(shift_correlations(_load_minute_bars(spark, data_dir)))


def lead_lag_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each pair's best training-period shift on the holdout period."""
    return holdout_check(_load_minute_bars(spark, data_dir), TEST_FROM)


def correlation_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test lagged correlations at a 5% false discovery rate across all pairs and shifts."""
    return with_significance(shift_correlations(_load_minute_bars(spark, data_dir)))


def _load_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    ticks = positive_price_ticks(load(spark, data_dir, "ticks"))
    return bars_to_shift(ticks, MAIN_SESSION, [moments.MINUTE_MS], [MAX_SHIFT])
