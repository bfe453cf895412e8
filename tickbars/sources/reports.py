"""Report output in delimited text and Parquet formats."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.sources.files import FileSystemClient
from tickbars.sources.scratch import materialize

NULL_TEXT = "None"


def to_lines(rows: DataFrame, separator: str) -> DataFrame:
    """Format rows as delimited lines, writing nulls as ``NULL_TEXT`` to keep fields aligned."""
    fields = (
        F.expr(f"coalesce(string(`{name}`), '{NULL_TEXT}')") for name in rows.columns
    )
    return rows.select(F.concat_ws(separator, *fields).alias("line"))


class SortedFiles:
    """A dataset sorted once, in parallel, into Parquet files whose names follow the sort order."""

    def __init__(self, rows: DataFrame, order: Sequence[str | Column], path: str):
        # A global sort samples its input, so materialize first to avoid computing it twice.
        materialize(rows).orderBy(*order).write.parquet(path)
        self._path = path
        self._files = FileSystemClient(rows.sparkSession, path)
        self._reader = rows.sparkSession.read.schema(rows.schema)
        self.rows = self._reader.parquet(path)

    def in_order(self, single_file: bool) -> DataFrame:
        """Return a DataFrame that preserves the sort order when written to one or more files.

        Each file is read separately because a single scan would order the files by size.
        """
        first_df, *remaining_dfs = map(self._reader.parquet, self._paths())
        ordered_df = reduce(type(first_df).union, remaining_dfs, first_df)
        return ordered_df.coalesce(1) if single_file else ordered_df

    def numbered(self) -> DataFrame:
        """Prepend a 1-based ``position`` column, computed from file row offsets and row indexes."""
        file_name_col = F.col("_metadata.file_name")
        offset = 0
        offset_entries = []
        for name, count in sorted(self.rows.groupBy(file_name_col).count().collect()):
            offset_entries += [F.lit(name), F.lit(offset)]
            offset += count
        offset_col = F.create_map(*offset_entries).cast("map<string, bigint>")[
            file_name_col
        ]
        return self.rows.select(
            (offset_col + F.col("_metadata.row_index") + 1).alias("position"), "*"
        )

    def _paths(self) -> list[str]:
        names = self._files.names(self._path)
        return [f"{self._path}/{name}" for name in names if name.startswith("part-")]
