"""Equal-weighted price indices per sector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.operators.bars import FIVE_MINUTES_MS, close_bars
from tickbars.operators.series import (
    RunningAggregate,
    bar_series,
    with_previous,
    with_running_aggregates,
)
from tickbars.operators.ticks import positive_price_ticks
from tickbars.sources.scratch import materialize
from tickbars.sources.tables import load


def sector_index(
    bars: DataFrame, instruments: DataFrame, base_level: float = 100.0
) -> DataFrame:
    """Compute ``base_level`` times the geometric mean of each sector's relative prices.

    Prices are relative to each constituent's first close. The log relative price equals the
    cumulative log return, so the index is a running sum over the traded bars and inactive
    constituents need no forward fill.
    """
    constituent_bars = bars.join(
        instruments.select("symbol", "sector").dropna(), "symbol"
    )
    sector_returns = materialize(
        with_previous(constituent_bars, bar_series("symbol"), previous="close")
        .groupBy("sector", "moment")
        .agg(
            F.expr("count(*) AS n_traded"),
            F.expr("count_if(previous IS NULL) AS n_joined"),
            F.expr("coalesce(sum(ln(close / previous)), 0) AS step"),
        )
    )
    constituent_counts = sector_returns.groupBy("sector").agg(
        F.sum("n_joined").alias("n_members")
    )
    level_sql = f"{base_level} * exp(total / n_members) AS index_level"
    return (
        with_running_aggregates(
            sector_returns,
            bar_series("sector"),
            total=RunningAggregate(F.sum, F.col("step")),
        )
        .join(constituent_counts, "sector")
        .selectExpr("sector", "moment", "n_traded", level_sql)
    )


def sector_index_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a five-minute, equal-weighted price index for each sector, starting at 100."""
    bars = close_bars(
        positive_price_ticks(load(spark, data_dir, "ticks")), [FIVE_MINUTES_MS]
    )
    return sector_index(bars, load(spark, data_dir, "instruments"))
