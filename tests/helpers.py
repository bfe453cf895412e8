"""Test helpers for running the queries' SQL statements and comparing tables."""

import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickbars.specs import expand_references


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(expand_references(sql)))


def run_sql_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, sql).to_pandas()


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it needs no Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def create_ticks_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_df(
        spark, rows, "symbol string, moment bigint, deal_id bigint, price double"
    )


def to_feed_format(ticks: DataFrame) -> DataFrame:
    """Cast ``moment`` to a string to match the feed schema."""
    return ticks.withColumn("moment", ticks.moment.cast("string"))


def plan_of(frame: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        frame.explain("formatted")
    return stdout.getvalue()


def get_executed_plan(frame: DataFrame) -> str:
    """Run the query and return the executed plan, in which a reused shuffle appears only once."""
    frame.collect()
    with redirect_stdout(io.StringIO()) as stdout:
        frame.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]


def collect_sorted_rows(frame: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, frame.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def list_data_files(root: Path) -> list[Path]:
    return sorted(root.rglob("part-*"))


def read_data_lines(root: Path) -> list[str]:
    """Read the lines of all data files under ``root``, ordered by file path."""
    return "".join(path.read_bytes().decode() for path in list_data_files(root)).split(
        "\n"
    )[:-1]


def assert_same_table(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | pd.DataFrame,
    atol: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order and with a tolerance for floats."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(
        expected.cast(_make_nullable(actual.schema))
    )
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            is_close = np.isclose(left, right, rtol=1e-9, atol=atol, equal_nan=True)
            is_match = is_close & (
                left.is_null().to_numpy() == right.is_null().to_numpy()
            )
        elif left.equals(right):
            continue
        else:
            is_match = np.array(
                [a == b for a, b in zip(left.to_pylist(), right.to_pylist())]
            )
        mismatches = np.flatnonzero(~is_match)
        assert not len(mismatches), (
            f"{len(mismatches)} rows differ in {name}, such as\n"
            f"{actual.take(mismatches[:3]).to_pylist()}\n{expected.take(mismatches[:3]).to_pylist()}"
        )


def _to_arrow(table: DataFrame | pa.Table | pd.DataFrame) -> pa.Table:
    if isinstance(table, pd.DataFrame):
        return pa.Table.from_pandas(table, preserve_index=False)
    return table.toArrow() if isinstance(table, DataFrame) else table


def _make_nullable(schema: pa.Schema) -> pa.Schema:
    return pa.schema(field.with_nullable(True) for field in schema)


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
