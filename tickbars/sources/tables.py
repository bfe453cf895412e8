"""Schemas and loader for the stored Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

_RUN_SCOPE_SCHEMA = "run_name string, securities string, date_from int, date_to int, time_from int, time_to int"

SCHEMAS = {
    "ticks": (
        "symbol string, trade_system string, moment string, deal_id bigint, price double,"
        " volume bigint, open_pos bigint, direction string, received_at timestamp_ntz"
    ),
    "tick_lines": "file_name string, line_no bigint, line_text string",
    "tick_corrections": (
        "correction_id bigint, deal_id bigint, kind string, new_price double, new_volume bigint,"
        " issued_at timestamp_ntz, reason string"
    ),
    "candle_archive": (
        "symbol string, moment bigint, open_price double, high_price double, low_price double,"
        " close_price double, run_id bigint"
    ),
    "instruments": (
        "symbol string, underlying string, sector string, expiry_date date, price_step double,"
        " lot_size int"
    ),
    "trading_sessions": (
        "session_id bigint, trade_date date, session_name string, time_from int, time_to int"
    ),
    "candle_settings": f"{_RUN_SCOPE_SCHEMA}, width_ms bigint",
    "correlation_settings": f"{_RUN_SCOPE_SCHEMA}, widths array<int>, shifts array<int>",
    "documents": "doc_id bigint, text string",
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a file or a folder."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")
