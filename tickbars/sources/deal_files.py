"""Deal files: lines of ``SYMBOL,SYSTEM,MOMENT,ID_DEAL,PRICE_DEAL,VOLUME,OPEN_POS,DIRECTION``.

Every comma separates; nothing is quoted or trimmed. Only the symbol, moment, deal number and
price can reject a line.
"""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions.columns import evaluate_once
from tickbars.functions.numbers import is_finite, parse_decimal, parse_integer
from tickbars.operators.series import SeriesSpec, with_row_number
from tickbars.operators.ticks import is_valid_moment_text

FIELDS = (
    "symbol",
    "trade_system",
    "moment",
    "deal_id",
    "price",
    "volume",
    "open_pos",
    "direction",
)

# Validation verdicts that do not fail the job in strict mode.
TOLERATED_VERDICTS = ("ok", "header", "moment_length")


def parse_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``line_text`` into typed :data:`FIELDS` columns and add a validation ``verdict``.

    The verdict is the first match among ``blank``, ``short``, ``header``, ``moment_length``,
    ``bad_moment``, ``no_symbol``, ``bad_id`` and ``bad_price``, or ``ok`` if none apply. In
    ``strict`` mode, any verdict outside :data:`TOLERATED_VERDICTS` fails the job.
    """
    raw_fields = {name: f"get(_fields, {index})" for index, name in enumerate(FIELDS)}
    split_df = lines.select(
        "*", evaluate_once(_fields=F.split("line_text", ",", len(FIELDS) + 1))
    )
    required_columns = evaluate_once(
        moment=F.expr(f"try_cast({raw_fields['moment']} AS BIGINT)"),
        deal_id=parse_integer(raw_fields["deal_id"]),
        price=parse_decimal(raw_fields["price"]),
    )
    verdict = (
        F.when(F.expr("line_text = ''"), "blank")
        .when(F.expr("size(_fields) < 5"), "short")
        .when(F.expr(f"{raw_fields['moment']} = 'MOMENT'"), "header")
        .when(F.expr(f"length({raw_fields['moment']}) != 17"), "moment_length")
        .when(~is_valid_moment_text(raw_fields["moment"], "moment"), "bad_moment")
        .when(F.expr(f"{raw_fields['symbol']} = ''"), "no_symbol")
        .when(F.isnull("deal_id"), "bad_id")
        .when(~is_finite("price"), "bad_price")
        .otherwise("ok")
    )
    remaining_columns = {
        "symbol": F.expr(raw_fields["symbol"]),
        "trade_system": F.expr(f"nullif({raw_fields['trade_system']}, '')"),
        "volume": parse_integer(raw_fields["volume"]),
        "open_pos": parse_integer(raw_fields["open_pos"]),
        "direction": F.expr(f"nullif({raw_fields['direction']}, '')"),
        "verdict": verdict,
    }
    parsed_df = (
        split_df.select("*", required_columns)
        .withColumns(remaining_columns)
        .drop("_fields")
    )
    return _fail_on_invalid_lines(parsed_df) if strict else parsed_df


def parse_ticks(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse lines into ticks, skipping headers and invalid lines."""
    return (
        parse_lines(lines, strict).filter("verdict = 'ok'").drop("line_text", "verdict")
    )


def read_ticks(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read ticks from a deal file or a folder of deal files."""
    return parse_ticks(spark.read.text(path).selectExpr("value AS line_text"), strict)


def list_files(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """Return the name and glob-escaped path of each input file matched by ``path``."""
    paths = map(unquote, spark.read.text(path).inputFiles())
    return [
        (file_path.rpartition("/")[2], re.sub(r"[][{}*?\\]", r"\\\g<0>", file_path))
        for file_path in paths
    ]


def read_lines_with_position(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read ``file_name, place, line_text``, where ``place`` is the sort key within each file."""
    return spark.read.text(path).selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "struct(_metadata.file_block_start AS block, monotonically_increasing_id() AS id) AS place",
        "value AS line_text",
    )


def read_numbered_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text as ``file_name, line_no, line_text``. Large files are still read in parallel."""
    series_spec = SeriesSpec(["file_name"], ["place"], F.col("place.block"))
    numbered_df = with_row_number(
        read_lines_with_position(spark, path), series_spec, "line_no"
    )
    return numbered_df.select("file_name", "line_no", "line_text")


def _fail_on_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    verdict = F.col("verdict")
    error_message = F.format_string("Bad deal line (%s): %s", verdict, "line_text")
    checked_verdict = F.when(verdict.isin(*TOLERATED_VERDICTS), verdict).otherwise(
        F.raise_error(error_message)
    )
    # Evaluate the fields together with the check so that predicate pushdown cannot bypass it.
    fields = evaluate_once(
        verdict=checked_verdict, **{name: F.col(name) for name in FIELDS}
    )
    return parsed_df.select(*parsed_df.drop("verdict", *FIELDS).columns, fields)
