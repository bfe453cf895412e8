"""Incrementally update pair correlations from the live feed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickbars.functions import moments
from tickbars.operators.bars import with_open_close
from tickbars.operators.pair_sums import merge_sums, span_sums, with_correlation
from tickbars.operators.ticks import LONG_SESSION
from tickbars.operators.tiles import PAIR_KEYS
from tickbars.sources.scratch import materialize, materialize_with_count
from tickbars.sources.store import Transaction
from tickbars.streaming.candles import build_final_bars
from tickbars.streaming.replay import replay_ticks
from tickbars.streaming.runner import IncrementalJob

CORRELATIONS = "pair_correlations"

# Sentinel span that sorts stored sums before all new sums, even those from the same span.
_SAVED_SPAN = -(1 << 62)


@dataclass
class PairCorrelations(IncrementalJob):
    """Merges finalized bars into each pair's running sums without rereading earlier ticks.

    Requires input in arrival order. A bar is finalized ``grace_ms`` after it ends; later ticks are
    ignored. Each batch upserts only the pairs that share a bar in that batch.
    """

    width_ms: int = 30_000
    grace_ms: int = moments.MINUTE_MS

    waits_for_clock = True

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        bars = with_open_close(build_final_bars(stream, self.width_ms, self.grace_ms))
        return super().writers(bars.select("symbol", "moment", "close"))

    def fold(self, batch: DataFrame, txn: Transaction) -> None:
        bars, n_bars = materialize_with_count(batch.filter(LONG_SESSION.hours()))
        if not n_bars and txn.has(CORRELATIONS):
            return
        extra_cols = {
            "trade_date": moments.date_of(),
            "width_ms": F.lit(self.width_ms).cast("bigint"),
        }
        sums = span_sums(bars.withColumns(extra_cols)).drop("width_ms", "shift")
        if txn.has(CORRELATIONS):
            sums = materialize(sums)
            existing = txn.read(CORRELATIONS).withColumn("span", F.lit(_SAVED_SPAN))
            sums = sums.unionByName(
                existing.join(sums, [*PAIR_KEYS], "semi").select(*sums.columns)
            )
        txn.supersede(
            CORRELATIONS, with_correlation(merge_sums(sums, PAIR_KEYS)), PAIR_KEYS
        )

    def result(self) -> DataFrame:
        return (
            self.store.read(CORRELATIONS)
            .select(*PAIR_KEYS, "n_returns", "corr")
            .dropna()
        )


def stream_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return each pair's correlation of 30-second returns."""
    return replay_ticks(spark, data_dir, PairCorrelations)
