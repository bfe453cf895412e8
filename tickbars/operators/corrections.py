"""Exchange corrections that cancel or amend trades."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.functions.numbers import is_finite

CORRECTION_KINDS = ("cancel", "amend")
CORRECTION_STRUCT_TYPE = (
    "struct<correction_id: bigint, kind: string, new_price: double, new_volume: bigint>"
)


def latest_corrections(corrections: DataFrame, *by: str) -> DataFrame:
    """Return the highest-id correction of a known kind per ``deal_id`` and ``by`` as ``notice``."""
    correction = F.struct("correction_id", "kind", "new_price", "new_volume")
    valid_corrections = corrections.filter(F.col("kind").isin(*CORRECTION_KINDS))
    return valid_corrections.groupBy("deal_id", *by).agg(
        F.max(correction).alias("notice")
    )


def apply_tick_corrections(ticks: DataFrame) -> DataFrame:
    """Apply the correction in each tick's nullable ``notice`` column.

    A cancellation drops the tick. An amendment replaces the price if the new price is finite, and
    the volume if that column exists and the new volume is not null.
    """
    is_amendment = F.expr("notice.kind = 'amend'")
    new_price = F.when(
        is_amendment & is_finite("notice.new_price"), F.col("notice.new_price")
    )
    amended_cols = {"price": F.coalesce(new_price, "price")}
    if "volume" in ticks.columns:
        amended_cols["volume"] = F.coalesce(
            F.when(is_amendment, F.col("notice.new_volume")), "volume"
        )
    return ticks.filter("NOT notice.kind <=> 'cancel'").withColumns(amended_cols)
