"""Expressions over feature vectors stored as arrays or Spark ML vectors."""

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcluster.functions.columns import column, make_unique_names, quote_identifier


def is_ml_vector(df: DataFrame, name: str) -> bool:
    """Return whether the column contains Spark ML vectors rather than arrays."""
    return isinstance(df.schema[name].dataType, VectorUDT)


def as_array(df: DataFrame, vector_col: str) -> Column:
    """Return the vector column as an array, converting from Spark ML vectors if needed."""
    return (
        vector_to_array(column(vector_col))
        if is_ml_vector(df, vector_col)
        else column(vector_col)
    )


def is_valid_vector(vector_col: str, width: int) -> Column:
    """True for an array of exactly ``width`` finite values; false or null for anything else."""
    name = quote_identifier(vector_col)
    # array_contains returns null rather than false if the array contains a null, so those arrays are rejected too.
    return F.expr(
        f"size({name}) = {width} AND NOT array_contains({name}, float('nan')) "
        f"AND array_min({name}) > float('-inf') AND array_max({name}) < float('inf')"
    )


def vector_element(df: DataFrame, vector_col: str, index: int) -> Column:
    """Return the element at the 0-based ``index``, or null if out of bounds."""
    return F.get(as_array(df, vector_col), index)


def vector_to_columns(
    df: DataFrame, vector_col: str, names: Sequence[str] | int
) -> DataFrame:
    """Replace a vector with one double column per element. An integer ``names`` generates ``_1``, ``_2``, ..."""
    if isinstance(names, int):
        names = [f"_{position}" for position in range(1, names + 1)]
    other_cols = [name for name in df.columns if name != vector_col]
    elements = [
        F.expr(f"double(get({quote_identifier(vector_col)}, {index}))")
        for index in range(len(names))
    ]
    array_df = df.withColumn(vector_col, as_array(df, vector_col))
    return array_df.select(*map(quote_identifier, other_cols), *elements).toDF(
        *make_unique_names([*other_cols, *names])
    )


def vector_to_rows(
    df: DataFrame, vector_col: str, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode a vector into one row per element, with ``passthrough_cols``, a 1-based ``position`` and ``value``."""
    quoted_cols = [quote_identifier(name) for name in passthrough_cols]
    exploded_df = df.select(
        *quoted_cols, F.posexplode(as_array(df, vector_col)).alias("position", "value")
    )
    return exploded_df.selectExpr(
        *quoted_cols, "position + 1 AS position", "double(value) AS value"
    )


def drop_vector_columns(df: DataFrame) -> DataFrame:
    """Drop all Spark ML vector columns, since relational databases cannot store them."""
    return df.drop(*(name for name in df.columns if is_ml_vector(df, name)))
