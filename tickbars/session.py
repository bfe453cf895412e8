"""Spark session creation and configuration."""

import math
import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Spark sizes partitions by compressed bytes, but deal data expands about tenfold during a sort.
TASK_BYTES = 16 << 20
ROWS_PER_TASK = 500_000
_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

# Iterative and streaming jobs rerun the same plans, so cache their generated code.
# Artifact isolation would give each stream its own class loader and force recompilation.
CODEGEN_CACHE_CONF = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_session(web_ui: bool = False) -> SparkSession:
    """Return the active session, or create one configured by ``spark-submit``."""
    builder = SparkSession.builder.appName("tickbars").config(map=CODEGEN_CACHE_CONF)
    return builder.config("spark.ui.enabled", web_ui).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def estimate_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return the shuffle partition count, increased if needed to stay within ``ROWS_PER_TASK``."""
    return max(get_shuffle_partitions(spark), math.ceil(n_rows / ROWS_PER_TASK))


def limit_partition_size(
    spark: SparkSession, n_rows: int
) -> AbstractContextManager[None]:
    """Temporarily cap partition size and scale the partition count to sort ``n_rows`` rows.

    Configured partition sizes that are already below the cap are preserved.
    """
    sizes = {key: _parse_byte_size(spark.conf.get(key)) for key in _PARTITION_SIZE_KEYS}
    settings = {key: str(min(size, TASK_BYTES)) for key, size in sizes.items()}
    return configured(
        spark,
        {**settings, SHUFFLE_PARTITIONS_KEY: str(estimate_partitions(spark, n_rows))},
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def _parse_byte_size(size: str) -> int:
    """Convert a size string such as ``700``, ``16m`` or ``64MB`` to bytes."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
