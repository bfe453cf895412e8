"""Preview the first rows of a stored table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARRIVAL_ORDER = (
    *("received_at", "deal_id", "symbol", "moment", "price"),
    *("volume", "open_pos", "trade_system", "direction"),
)


def preview_parquet(
    spark: SparkSession,
    path: str,
    n_rows: int = 20,
    order_by: Sequence[str | Column] = (),
) -> DataFrame:
    """Return the first ``n_rows`` rows of a Parquet table, numbered by ``position``.

    With ``order_by``, each task keeps only its own top N rows, which avoids a full sort.
    """
    df = spark.read.parquet(path)
    first_rows = (df.orderBy(*order_by) if order_by else df).limit(n_rows)
    # A limit produces a single partition, so the generated IDs are consecutive.
    return first_rows.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("position"), "*"
    )


def tick_table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the stored feed in arrival order."""
    return preview_parquet(spark, f"{data_dir}/ticks.parquet", order_by=ARRIVAL_ORDER)
