"""Join ticks to a narrow lookup table when the join key may be skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.functions.columns import explode_distinct_values
from tickbars.sources.scratch import BROADCAST_ROWS, materialize_with_count


class Lookup:
    """A narrow lookup table with one row per key, materialized for reuse across joins.

    A table of up to ``broadcast_rows`` rows is broadcast to avoid shuffling the ticks. A larger one
    uses a salted join: it is replicated ``n_salts`` times, and each key's ticks are distributed
    across the replicas.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        broadcast_rows: int = BROADCAST_ROWS,
        n_salts: int = 32,
    ):
        self.rows, n_rows = materialize_with_count(rows)
        self._keys = list(keys)
        self._is_small = n_rows <= broadcast_rows
        self._n_copies = n_salts

    def join(self, ticks: DataFrame, how: str) -> DataFrame:
        """Perform an inner, left, semi or anti join with the ticks on the left side."""
        if self._is_small:
            return ticks.join(F.broadcast(self.rows), self._keys, how)
        salted_lookup = self.rows.withColumn(
            "_copy", explode_distinct_values(range(self._n_copies), "INT")
        )
        salted_ticks = ticks.withColumn(
            "_copy", F.spark_partition_id() % self._n_copies
        )
        return salted_ticks.join(salted_lookup, [*self._keys, "_copy"], how).drop(
            "_copy"
        )
