"""Helpers for locating test data and comparing Spark results against DuckDB."""

import math
import os
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabcluster.functions.columns import create_local_dataframe


def data_dir(scale: str) -> str:
    """Return the test data directory for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@cache
def _get_connection(folder: str):
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``folder``."""
    return pa.table(_get_connection(folder).sql(statement))


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, in a deterministic order that tolerates small floating-point errors."""
    table = result if isinstance(result, pa.Table) else result.toArrow()

    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            f"{value + 0.0:.7e}" for value in row if isinstance(value, float)
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats to nine digits."""
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()

    def normalise_schema(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).replace("large_", "").replace("_view", ""))
            for field in table.schema
        ]

    assert normalise_schema(actual) == normalise_schema(expected)
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(to_sorted_rows(actual), to_sorted_rows(expected)):
        assert row == expected_row or all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def make_vector_df(
    spark: SparkSession, vectors: Iterable[Iterable[float]]
) -> DataFrame:
    """Create a DataFrame with a zero-based ``id`` column and a ``vector`` column."""
    rows = [
        (index, [float(value) for value in vector])
        for index, vector in enumerate(vectors)
    ]
    return create_local_dataframe(spark, rows, "id bigint, vector array<double>")
