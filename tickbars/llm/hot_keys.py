"""Salted joins for skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.session import get_shuffle_partitions
from tickbars.sources.scratch import materialize_with_count

ROWS_PER_SALT = 100_000


class HotKeys:
    """Detects and salts skewed join keys, given a two-column DataFrame of key and row count.

    A hot key gets one salt per ``ROWS_PER_SALT`` rows. Only the most frequent keys are broadcast,
    at most one per shuffle partition, since no other key can exceed the average partition size.
    """

    def __init__(self, sizes: DataFrame):
        self._key, count_col = sizes.columns
        n_partitions = get_shuffle_partitions(sizes.sparkSession)
        hot_keys = (
            sizes.filter(F.col(count_col) > ROWS_PER_SALT)
            .orderBy(F.desc(count_col))
            .limit(n_partitions)
        )
        n_salts = F.least(F.ceil(F.col(count_col) / ROWS_PER_SALT), F.lit(n_partitions))
        salt_counts = hot_keys.select(
            F.col(self._key).alias("_hot_key"), n_salts.alias("_n_salts")
        )
        self._salts, self._n_hot = materialize_with_count(salt_counts)

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> "HotKeys":
        """Detect hot keys by row count. Materialize ``rows`` first, as the join reads it again."""
        return cls(rows.groupBy(key).count())

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Run a salted ``rows.join(lookup, key, how)``. Supports inner, left, semi and anti joins.

        Rows with a hot key, including null, are salted by their source partition id. Only the
        ``lookup`` rows with a hot key are replicated.
        """
        if not self._n_hot:
            return rows.join(lookup, self._key, how)
        salted_rows = self._salted(rows, "spark_partition_id() % nvl(_n_salts, 1)")
        replicated_lookup = self._salted(
            lookup, "explode(sequence(0, nvl(_n_salts, 1) - 1))"
        )
        return salted_rows.join(replicated_lookup, [self._key, "_salt"], how).drop(
            "_salt"
        )

    def _salted(self, rows: DataFrame, salt_expr: str) -> DataFrame:
        is_hot = F.col(self._key).eqNullSafe(F.col("_hot_key"))
        with_salt_counts = rows.join(F.broadcast(self._salts), is_hot, "left")
        return with_salt_counts.withColumn("_salt", F.expr(salt_expr)).drop(
            "_hot_key", "_n_salts"
        )
