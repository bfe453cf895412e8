"""Global row numbering and ranking without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.columns import row_index_in_partition
from tickbars.sources.scratch import materialize


def with_position(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Add a 1-based global row number as ``position``. The ordering must have no ties."""
    partitioned = _range_partition_and_sort(df, order_by)
    partition_sizes = dict(partitioned.groupBy("_range").count().collect())
    counts = [
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    ]
    offset = _lookup_by_partition(list(accumulate(counts, initial=0)), "BIGINT")
    return partitioned.withColumn("position", offset + F.col("_place") + 1).drop(
        "_range", "_place"
    )


def with_running_min(
    df: DataFrame, value_col: str, output_col: str, rows_per_range: int = 100_000
) -> DataFrame:
    """Add the running minimum of a double column by ``position``. ``df`` must be materialized."""
    partitioned = df.withColumn("_range", F.expr(f"int(position div {rows_per_range})"))
    range_mins = dict(partitioned.groupBy("_range").agg(F.min(value_col)).collect())
    minima = [
        range_mins.get(index, float("inf"))
        for index in range(max(range_mins, default=0))
    ]
    prefix_min = _lookup_by_partition(
        list(accumulate(minima, min, initial=float("inf"))), "DOUBLE"
    )
    window = Window.partitionBy("_range").orderBy("position")
    running_min = F.least(prefix_min, F.min(value_col).over(window))
    return partitioned.withColumn(output_col, running_min).drop("_range")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered as ``position``.

    Spark applies the limit in every task before the shuffle, so whole groups need not be shuffled.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {limit}")


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    """Sort in parallel, adding each row's partition ID and index within that partition.

    Range boundaries come from a sample, so the result is materialized to keep them stable.
    There are at most ``spark.sql.shuffle.partitions`` ranges.
    """
    index_cols = {"_range": F.spark_partition_id(), "_place": row_index_in_partition()}
    return materialize(df.orderBy(*order_by).withColumns(index_cols))


def _lookup_by_partition(values: Sequence[float], data_type: str) -> Column:
    literals = ", ".join(f"'{value!r}'" for value in values)
    return F.expr(f"CAST(array({literals}) AS ARRAY<{data_type}>)[_range]")
