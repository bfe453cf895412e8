"""Command line for the file jobs and the ready-made queries."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from tickbars import queries
from tickbars.operators.bars import FIVE_MINUTES_MS
from tickbars.operators.ticks import LONG_SESSION, MAIN_SESSION, Scope
from tickbars.plans.candles.close_bars import run_close_bars_job
from tickbars.plans.candles.jobs import run_candle_job
from tickbars.plans.correlation import jobs as correlation
from tickbars.plans.feed.ingest import run_audit, run_ingest
from tickbars.plans.feed.preview import preview_parquet
from tickbars.plans.text.words import run_word_count
from tickbars.session import get_session
from tickbars.sources.files import require_absent
from tickbars.streaming.candles import watch_deal_files


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, passing its parsed options to the job function as keyword arguments."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job, show_rows, enable_ui = map(options.pop, ("job", "show", "spark_ui"))
    if job is None:
        for name in queries.__all__:
            print(f"{name}: {getattr(queries, name).__doc__}")
        return
    if "securities" in options:
        options["scope"] = Scope(
            **{field.name: options.pop(field.name) for field in fields(Scope)}
        )

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tickbars").setLevel(logging.INFO)
    try:
        result_df = job(get_session(enable_ui), **options)
    except (FileExistsError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if show_rows:
        result_df.show(options.get("n_rows", 20), truncate=False)


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str
) -> DataFrame:
    """Run a built-in query and write the result as Parquet."""
    require_absent(spark, output_path)
    getattr(queries, name)(spark, data_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickbars", description=__doc__)
    parser.add_argument(
        "--spark-ui", action="store_true", help="serve Spark's monitoring page"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: object, help_text: str, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--show", action="store_true", help="print the first rows of the result"
        )
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    candles = add_command(
        "candles", run_candle_job, "write candle files", "input_path", "output_path"
    )
    _add_tick_options(candles, MAIN_SESSION, "whole symbols")
    candles.add_argument("--width-ms", type=int, default=FIVE_MINUTES_MS)
    candles.add_argument(
        "--pool-days", action="store_true", help="merge each slot over all days"
    )

    path_args = ("input_path", "text_path", "parquet_path")
    correlate = add_command(
        "correlate", correlation.run_correlation_job, "correlate with lags", *path_args
    )
    _add_report_options(correlate, MAIN_SESSION, correlation.WIDTHS_S)
    correlate.add_argument(
        "--shifts", type=_parse_int_list, default=correlation.SHIFTS, help="in bars"
    )
    correlate.add_argument(
        "--keep-undefined", action="store_true", help="keep flat and thin pairs"
    )

    rank = add_command(
        "rank", correlation.run_ranking_job, "rank pairs by correlation", *path_args
    )
    _add_report_options(rank, LONG_SESSION, correlation.RANKING_WIDTHS_S)

    closes = add_command(
        "closes", run_close_bars_job, "export close bars", "input_path", "output_path"
    )
    _add_bar_options(closes, LONG_SESSION, correlation.RANKING_WIDTHS_S)
    closes.add_argument("--shifts", type=_parse_int_list, default=(0,), help="in bars")
    closes.add_argument(
        "--text", dest="text_path", metavar="PATH", help="also write one file"
    )

    path_args = ("input_path", "store_path")
    ingest = add_command(
        "ingest", run_ingest, "load new deal files into a tick table", *path_args
    )
    for command_parser in (candles, correlate, rank, closes, ingest):
        command_parser.add_argument(
            "--strict", action="store_true", help="fail on a malformed line"
        )

    audit = add_command(
        "audit", run_audit, "print what is wrong with deal files", "input_path"
    )
    audit.set_defaults(show=True)

    watch = add_command(
        "watch", watch_deal_files, "keep a candle table up to date", *path_args
    )
    _add_tick_options(watch, MAIN_SESSION, "whole symbols")
    watch.add_argument("--width-ms", type=int, default=FIVE_MINUTES_MS)
    watch.add_argument(
        "--every", dest="every_s", type=int, metavar="SECONDS", help="keep running"
    )

    add_command(
        "words",
        run_word_count,
        "count the words of text files",
        "input_path",
        "output_path",
    )

    preview = add_command(
        "preview", preview_parquet, "print the first rows of a Parquet table", "path"
    )
    preview.set_defaults(show=True)
    preview.add_argument("--rows", dest="n_rows", type=int, default=20)
    preview.add_argument("--order-by", nargs="+", default=(), metavar="COLUMN")

    query = add_command(
        "query", run_query, "write the result of a ready-made query as Parquet"
    )
    query.add_argument("name", choices=queries.__all__, metavar="name")
    query.add_argument("data_dir")
    query.add_argument("output_path")

    add_command("list", None, "describe the ready-made queries")
    return parser


def _add_tick_options(
    parser: argparse.ArgumentParser, default_scope: Scope, match_target: str
) -> None:
    parser.add_argument(
        "--securities", help=f"Java regular expression for {match_target}"
    )
    parser.add_argument("--date-from", type=int, metavar="YYYYMMDD")
    parser.add_argument("--date-to", type=int, metavar="YYYYMMDD", help="excluded")
    parser.add_argument(
        "--time-from", type=int, metavar="HHMM", default=default_scope.time_from
    )
    parser.add_argument(
        "--time-to", type=int, metavar="HHMM", default=default_scope.time_to
    )


def _add_bar_options(
    parser: argparse.ArgumentParser, default_scope: Scope, widths_s: Sequence[int]
) -> None:
    _add_tick_options(parser, default_scope, "the start of symbols")
    parser.add_argument(
        "--widths", dest="widths_s", type=_parse_int_list, default=widths_s
    )


def _add_report_options(
    parser: argparse.ArgumentParser, default_scope: Scope, widths_s: Sequence[int]
) -> None:
    _add_bar_options(parser, default_scope, widths_s)
    parser.add_argument(
        "--many-files",
        dest="single_file",
        action="store_false",
        help="write in parallel",
    )


def _parse_int_list(text: str) -> list[int]:
    return [int(part) for part in text.split(",")]
