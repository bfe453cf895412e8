"""Batch job that reads a folder of deal files and writes close bars as time-ordered CSV."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.operators.bars import close_bars, seconds_to_ms
from tickbars.operators.pairs import symmetric_shifts, shift_bars
from tickbars.operators.ticks import LONG_SESSION, Scope
from tickbars.plans.correlation.jobs import RANKING_WIDTHS_S, STANDARD_RANKING_SCOPE
from tickbars.sources.deal_files import read_ticks
from tickbars.sources.exports import export_deal_files
from tickbars.sources.files import require_absent
from tickbars.sources.reports import SortedFiles, to_lines
from tickbars.sources.scratch import create_scratch_folder


def run_close_bars_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    text_path: str | None = None,
    scope: Scope = LONG_SESSION,
    widths_s: Sequence[int] = RANKING_WIDTHS_S,
    shifts: Sequence[int] = (0,),
    strict: bool = False,
) -> DataFrame:
    """Write ``SYMBOL,MOMENT,WIDTH,SHIFT,CLOSE_PRICE`` rows sorted by timestamp and return them.

    Part files in ``output_path`` are written in parallel and are globally sorted in filename
    order. If ``text_path`` is set, the same lines are also written there as a single file.
    Neither path may already exist.

    ``scope`` filters the ticks, and its pattern matches a symbol prefix. Each shift copies every
    bar that many widths forward and backward, without crossing a day boundary.
    """
    require_absent(spark, *filter(None, (output_path, text_path)))
    ticks = read_ticks(spark, input_path, strict)
    ticks = ticks.filter(scope.dates() & scope.hours() & scope.symbol_starts())
    bars = shift_bars(
        close_bars(ticks, seconds_to_ms(widths_s)), symmetric_shifts(shifts)
    )
    bars = bars.select("symbol", "moment", "width_ms", "shift", "close")
    order_by = ["moment", "symbol", "width_ms", "shift"]
    sorted_files = SortedFiles(bars, order_by, f"{create_scratch_folder(spark)}/bars")
    for path, single_file in ((output_path, False), (text_path, True)):
        if path:
            sorted_bars = sorted_files.in_order(single_file).withColumn(
                "moment", F.lpad("moment", 17, "0")
            )
            to_lines(sorted_bars, ",").write.text(path)
    return sorted_files.rows


def close_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export 30-second close bars from the landed deal files as time-ordered CSV."""
    input_path = export_deal_files(spark, data_dir)
    output_path = f"{create_scratch_folder(spark)}/csv"
    return run_close_bars_job(
        spark, input_path, output_path, scope=STANDARD_RANKING_SCOPE
    )
