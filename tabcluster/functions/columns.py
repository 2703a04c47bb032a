"""Column naming and reshaping helpers that safely handle data-derived column names."""

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tabcluster.functions.values import to_string_array


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.col(quote_identifier(name))


def string_array_literal(strings: Iterable[str]) -> str:
    """Build a SQL string array literal. Values are hex-encoded so that parser settings cannot alter them."""
    return "cast(array({}) AS array<string>)".format(
        ", ".join(f"X'{value.encode().hex()}'" for value in strings)
    )


def json_array_literal(value: Sequence, data_type: str) -> str:
    """Build SQL for a large array literal, JSON-encoded so Spark plans one expression instead of one per element.

    Spark evaluates expressions over local relations before constant folding, which would parse the JSON for each row.
    The scalar subquery defers evaluation and is itself optimized away.
    """
    json_hex = json.dumps(value, separators=(",", ":")).encode().hex()
    return f"(SELECT from_json(cast(X'{json_hex}' AS string), '{data_type}'))"


def count_where(condition: str) -> str:
    """Build a SQL aggregate that counts the rows matching a condition.

    Uses ``sum`` because dozens of ``count_if`` calls in one aggregate generate a single method too large for the JVM
    to JIT-compile, which halves scan throughput.
    """
    return f"nvl(sum(int({condition})), 0)"


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns in the given order, ignoring duplicate names."""
    return df.select(*map(quote_identifier, dict.fromkeys(names)))


def move_column_to_end(df: DataFrame, name: str) -> DataFrame:
    """Move the named column to the last position."""
    return select_columns(df, [*(other for other in df.columns if other != name), name])


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of the named columns is missing from the DataFrame."""
    existing = set(df.columns)
    missing = [name for name in names if name not in existing]
    if missing:
        raise ValueError(f"unknown columns: {', '.join(missing)}")


def make_unique_names(names: Iterable[str]) -> list[str]:
    """Append ``_2``, ``_3``, ... to duplicate names, comparing case-insensitively as Spark does."""
    seen: set[str] = set()
    result = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.upper().casefold() in seen:
            suffix += 1
            candidate = f"{name}_{suffix}"
        seen.add(candidate.upper().casefold())
        result.append(candidate)
    return result


def cells(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to one row per cell, with ``id_cols``, ``column_name`` and a string ``value``."""
    require_columns(df, columns)
    ids = [quote_identifier(name) for name in id_cols]
    values = to_string_array([quote_identifier(name) for name in columns])
    exploded_df = df.selectExpr(*ids, f"posexplode({values}) AS (column_no, value)")
    return exploded_df.selectExpr(
        *ids, f"{string_array_literal(columns)}[column_no] AS column_name", "value"
    )


def serialize_row(columns: Sequence[str]) -> Column:
    """Serialize a row as a CSV string, distinguishing null (an empty field) from the empty string (``""``)."""
    values = ", ".join(map(quote_identifier, columns))
    quote_lambda = """value -> concat('"', replace(value, '"', '""'), '"')"""
    return F.expr(
        f"array_join(transform(array({values}), {quote_lambda}), ',', '') AS row_text"
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side data, such as model parameters, without launching any tasks."""
    struct_type = DataType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
