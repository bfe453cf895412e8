"""Export stored lines and documents as text files for jobs with file-based input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions.columns import row_index_in_partition
from tickbars.session import estimate_partitions
from tickbars.sources.scratch import create_scratch_folder
from tickbars.sources.tables import load

# Part file numbers are padded to five digits, so names only sort in write order up to this limit.
_MAX_ORDERED_FILES = 100_000

_BYTE_ORDER_MARK = "\ufeff"


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Write non-null values as newline-terminated text that round-trips unchanged.

    Readers strip U+FEFF at the start of a file as a byte order mark (BOM). If a file's first
    value starts with that character, an extra BOM is prepended to preserve it.
    """
    values_df = (
        df.select(column)
        .dropna()
        .withColumn("_opens_file", row_index_in_partition() == 0)
    )
    needs_bom = F.col("_opens_file") & F.col(column).startswith(_BYTE_ORDER_MARK)
    line = F.when(needs_bom, F.concat(F.lit(_BYTE_ORDER_MARK), column)).otherwise(
        F.col(column)
    )
    values_df.select(line).write.option("maxRecordsPerFile", 0).text(path)


def export_text(df: DataFrame, column: str) -> str:
    """Write a column as text files in a new scratch folder and return the folder path."""
    path = f"{create_scratch_folder(df.sparkSession)}/files"
    write_lines(df, column, path)
    return path


def export_deal_files(
    spark: SparkSession, data_dir: str, in_order: bool = False
) -> str:
    """Export the ``tick_lines`` table as deal files and return the folder path.

    With ``in_order``, reading the files in name order yields lines sorted by
    ``(file_name, line_no)``.
    """
    lines = load(spark, data_dir, "tick_lines")
    if in_order:
        n_files = min(estimate_partitions(spark, lines.count()), _MAX_ORDERED_FILES)
        sort_keys = ("file_name", "line_no")
        lines = lines.repartitionByRange(n_files, *sort_keys).sortWithinPartitions(
            *sort_keys
        )
    return export_text(lines, "line_text")
