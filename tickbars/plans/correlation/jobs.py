"""Correlation jobs that read a folder of deal files and write text and Parquet reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.operators.bars import close_bars, seconds_to_ms, width_in_seconds
from tickbars.operators.pair_sums import correlate_pairs
from tickbars.operators.pairs import bars_to_shift, symmetric_shifts, store_pair_returns
from tickbars.operators.ticks import LONG_SESSION, MAIN_SESSION, Scope, valid_ticks
from tickbars.sources.deal_files import read_ticks
from tickbars.sources.exports import export_deal_files
from tickbars.sources.files import require_absent
from tickbars.sources.reports import SortedFiles, to_lines
from tickbars.sources.scratch import create_scratch_folder
from tickbars.sources.tables import load

WIDTHS_S = (1, 5, 10)
SHIFTS = (0, 1, 2, 3, 4, 5)
RANKING_WIDTHS_S = (30,)
STANDARD_RANKING_SCOPE = Scope(
    date_from=19000101, date_to=20200101, time_from=1000, time_to=2000
)


def lagged_correlations(
    ticks: DataFrame,
    scope: Scope = MAIN_SESSION,
    widths_s: Sequence[int] = WIDTHS_S,
    shifts: Sequence[int] = SHIFTS,
) -> DataFrame:
    """Compute ``sec1, sec2, width, shift, n_returns, corr`` for groups with at least one return.

    Each shift is applied in both directions; a positive shift means that ``sec2`` leads. The
    scope's pattern matches symbol prefixes. Its hours apply to the start of ``sec1``'s bar, so the
    shifted ``sec2`` bar may fall outside them. ``corr`` is null where undefined.
    """
    bars = bars_to_shift(ticks, scope, seconds_to_ms(widths_s), shifts)
    correlations = correlate_pairs(
        bars, symmetric_shifts(shifts), scope.hours()
    ).filter("n_returns > 0")
    return correlations.select(
        "sec1", "sec2", width_in_seconds(), "shift", "n_returns", "corr"
    )


def run_correlation_job(
    spark: SparkSession,
    input_path: str,
    text_path: str,
    parquet_path: str,
    scope: Scope = MAIN_SESSION,
    widths_s: Sequence[int] = WIDTHS_S,
    shifts: Sequence[int] = SHIFTS,
    keep_undefined: bool = False,
    single_file: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Write and return the ``sec1 sec2 width shift corr`` report for the deal files.

    Shifts are reported as absolute values, so a non-zero shift can appear twice, with the weaker
    correlation first. ``keep_undefined`` retains groups with zero variance or too few returns,
    with a null correlation. The report is sorted once, in parallel. With ``single_file``, one task
    then copies it into one file per format; otherwise the part files are ordered by name. Neither
    output path may already exist.
    """
    require_absent(spark, text_path, parquet_path)
    correlations = lagged_correlations(
        read_ticks(spark, input_path, strict), scope, widths_s, shifts
    )
    report = correlations.selectExpr(
        "sec1", "sec2", "width", "abs(shift) AS shift", "corr"
    )
    if not keep_undefined:
        report = report.dropna(subset="corr")
    sort_keys = ["sec1", "sec2", F.desc("width"), "shift", F.abs("corr"), "corr"]
    sorted_path = (
        f"{create_scratch_folder(spark)}/report" if single_file else parquet_path
    )
    sorted_files = SortedFiles(report, sort_keys, sorted_path)
    if single_file:
        sorted_files.in_order(single_file).write.parquet(parquet_path)
    to_lines(sorted_files.in_order(single_file), " ").write.text(text_path)
    return spark.read.schema(report.schema).parquet(parquet_path)


def run_ranking_job(
    spark: SparkSession,
    input_path: str,
    text_path: str,
    parquet_path: str,
    scope: Scope = LONG_SESSION,
    widths_s: Sequence[int] = RANKING_WIDTHS_S,
    single_file: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Write ``sec1 sec2 width_ms corr`` in descending order of absolute zero-lag correlation.

    In this job the scope's hours filter ticks, and ``single_file`` applies only to the text output.
    Returns the rows with their ``position``.
    """
    require_absent(spark, text_path, parquet_path)
    ticks = read_ticks(spark, input_path, strict)
    ticks = ticks.filter(scope.dates() & scope.hours() & scope.symbol_starts())
    pairs = correlate_pairs(close_bars(ticks, seconds_to_ms(widths_s))).dropna(
        subset="corr"
    )
    report = pairs.select("sec1", "sec2", "width_ms", "corr")
    # Round to ten decimals so that floating-point noise does not affect the order.
    sort_keys = [F.round(F.abs("corr"), 10).desc(), "sec1", "sec2", "width_ms"]
    sorted_files = SortedFiles(report, sort_keys, parquet_path)
    to_lines(sorted_files.in_order(single_file), " ").write.text(text_path)
    return sorted_files.numbered()


def write_pair_returns(
    ticks: DataFrame,
    path: str,
    scope: Scope = MAIN_SESSION,
    width_ms: int = 10_000,
    shifts: Sequence[int] = (0, 1),
) -> DataFrame:
    """Write every pair's matched closes and returns as a Parquet table, and return that table."""
    bars = bars_to_shift(ticks, scope, [width_ms], shifts)
    return store_pair_returns(bars, path, symmetric_shifts(shifts), scope.hours())


def lagged_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the correlation report from the landed deal files for every pair, width and shift."""
    return run_correlation_job(
        spark, export_deal_files(spark, data_dir), *_output_paths(spark)
    )


def lagged_correlation_keep_undefined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the correlation report, with nulls for pairs with zero variance or too few returns."""
    deal_files = export_deal_files(spark, data_dir)
    return run_correlation_job(
        spark, deal_files, *_output_paths(spark), keep_undefined=True
    )


def correlation_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all pairs in the landed deal files by the absolute correlation of 30-second returns."""
    deal_files = export_deal_files(spark, data_dir)
    return run_ranking_job(
        spark, deal_files, *_output_paths(spark), scope=STANDARD_RANKING_SCOPE
    )


def signed_lagged_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged correlations for the full stored feed, with signed shifts and sample sizes."""
    return lagged_correlations(valid_ticks(load(spark, data_dir, "ticks")))


def pair_returns_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every pair's ten-second closes and returns at shifts -1, 0 and 1."""
    ticks = valid_ticks(load(spark, data_dir, "ticks"))
    return write_pair_returns(ticks, f"{create_scratch_folder(spark)}/pair_returns")


def _output_paths(spark: SparkSession) -> tuple[str, str]:
    folder = create_scratch_folder(spark)
    return f"{folder}/text", f"{folder}/parquet"
