"""Read and write candle files (``SYMBOL,MOMENT,OPEN,HIGH,LOW,CLOSE``) and close bar CSVs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.operators.bars import OHLC
from tickbars.session import get_shuffle_partitions
from tickbars.sources.scratch import materialize

_CLOSE_BARS_SCHEMA = "symbol string, width_ms bigint, moment bigint, close double"
_LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def safe_folder_name(column: str) -> Column:
    """Build a portable folder name, replacing unsafe values with a sanitized prefix and a hash."""
    prefix = f"left(regexp_replace({column}, '[^A-Za-z0-9._-]', '_'), 40)"
    return F.expr(
        rf"""IF({column} RLIKE r'\A[A-Za-z0-9][A-Za-z0-9._-]{{0,99}}\z', {column},
                concat({prefix}, '~', left(sha2({column}, 256), 24)))"""
    )


def price_text(price: str) -> Column:
    """Format a price to one decimal place, rounding half away from zero.

    Rounding uses the shortest decimal representation, so 0.15 becomes 0.2. For prices in the
    normal range, a cast gives the same output as ``format_string`` and is several times faster.
    """
    return F.expr(
        f"""IF({price} BETWEEN 0.1 AND 1e15, string(CAST({price} AS DECIMAL(18, 1))),
               format_string('%.1f', {price}))"""
    )


def write_candles(
    candles: DataFrame,
    path: str,
    order: str = "moment",
    by: Sequence[str] = ("symbol",),
    mode: str = "errorifexists",
) -> DataFrame:
    """Write headerless candle files to ``symbol=<name>`` partitions and return the rounded candles.

    Rows are sorted by the ``order`` expression within each file, and across a folder's files in
    file name order. Large symbols are split across tasks and files; no empty files are written.
    """
    sort_keys = [*by, "_order"]
    candles = materialize(candles.select(*by, "moment", *OHLC))
    keyed_df = candles.withColumn("_order", F.expr(order))
    lines = keyed_df.repartitionByRange(
        get_shuffle_partitions(candles.sparkSession), *sort_keys
    ).select(
        *(safe_folder_name(name).alias(name) for name in by),
        "_order",
        F.concat_ws(
            ",", "symbol", F.lpad("moment", 17, "0"), *map(price_text, OHLC)
        ).alias("line"),
    )
    lines.sortWithinPartitions(*sort_keys).drop("_order").write.mode(mode).partitionBy(
        *by
    ).text(path)
    return candles.withColumns({name: price_text(name).cast("double") for name in OHLC})


def read_candles(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all candle files under ``path``."""
    fields_df = spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "split(value, ',') AS f"
    )
    price_exprs = (
        f"double(element_at(f, {index})) AS {name}"
        for index, name in enumerate(OHLC, start=-4)
    )
    return fields_df.selectExpr(
        "array_join(slice(f, 1, size(f) - 5), ',') AS symbol",
        "bigint(element_at(f, -5)) AS moment",
        *price_exprs,
    )


def write_close_bars(bars: DataFrame, path: str) -> None:
    """Write ``symbol,width_ms,moment,close`` as headerless CSV files sorted by bar start time."""
    output_df = bars.select("symbol", "width_ms", "moment", "close")
    output_df.orderBy("moment", "symbol", "width_ms").write.options(
        **_LOSSLESS_CSV_OPTIONS
    ).csv(path)


def read_close_bars(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_close_bars`, preserving the original values."""
    reader = spark.read.schema(_CLOSE_BARS_SCHEMA).options(
        **_LOSSLESS_CSV_OPTIONS, multiLine=True, lineSep="\n"
    )
    return reader.csv(path).fillna("", ["symbol"])
