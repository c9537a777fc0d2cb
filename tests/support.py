"""Shared test helpers for Spark sessions, data directories, DuckDB and result comparison."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pledgecast.session import build_session
from pledgecast.sources.tables import TABLES, table_path

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
}


def create_spark_session() -> SparkSession:
    """Create a local session in a time zone with daylight saving, to expose any session time zone dependence."""
    spark = build_session(
        "pledgecast-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_data_dir(scale: str) -> str:
    """Return the generated data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_arrow_table(
    records: Iterable[Mapping[str, Any]], schema: StructType
) -> pa.Table:
    """Create an Arrow table from `records` using `schema`. Missing fields are null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from `records` using `schema`."""
    return spark.createDataFrame(create_arrow_table(records, schema), schema)


def write_tables(
    data_dir: Path, tables: Mapping[str, Iterable[Mapping[str, Any]]]
) -> str:
    """Write all tables to `data_dir` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def read_records(data_dir: str, table_name: str) -> list[dict[str, Any]]:
    """Read a table from `data_dir` as dictionaries, without Spark."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def collect_records(df: DataFrame) -> list[dict[str, Any]]:
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def sort_rows(rows: Iterable[Sequence[Any]]) -> list[tuple]:
    """Sort rows by their non-float values first, so floating-point error does not reorder them."""

    def sort_key(row: Sequence[Any]) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def assert_same_rows(
    actual: Iterable[Sequence[Any]], expected: Iterable[Sequence[Any]]
) -> None:
    """Assert that rows match in any order, including duplicates, comparing floats to nine significant digits."""

    def values_match(left: Any, right: Any) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row!r:.500} != {expected_row!r:.500}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same columns, types and rows as DuckDB's result for `sql`."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.dtypes == [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert_same_rows(collect_sorted_rows(df), expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by `df.explain()`."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()
