"""Approximate profiling with fixed-size sketches, in a single scan and without shuffling raw values."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcluster.functions.columns import cells, column
from tabcluster.operators.profiling import (
    fill_missing_summary_rows,
    unpivot_numeric_values,
)

QUANTILE_PERCENTAGES = (1, 25, 50, 75, 99)

# Frequent-items sketches are large, so partially merge them in this many buckets before the final merge.
_MERGE_BUCKETS = 256


def column_cardinality(df: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Compute the exact ``non_null`` count and a HyperLogLog++ ``distinct_estimate`` for each column.

    ``relative_error`` is the standard deviation of the estimate, relative to the true cardinality.
    """
    summary_df = (
        cells(df, df.columns)
        .where("value IS NOT NULL")
        .groupBy("column_name")
        .agg(
            F.count("*").alias("non_null"),
            F.approx_count_distinct("value", relative_error).alias("distinct_estimate"),
        )
    )
    return fill_missing_summary_rows(
        summary_df, df.columns, ["non_null", "distinct_estimate"]
    )


def numeric_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = QUANTILE_PERCENTAGES,
    accuracy: int = 4000,
) -> DataFrame:
    """Compute approximate percentiles, with one row per column and ``pct``.

    Each ``estimate`` is a value from the column, with a relative rank error of at most 1/``accuracy``.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    summary_df = (
        unpivot_numeric_values(df, columns)
        .groupBy("column_name")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("value", probabilities, accuracy).alias("estimate"),
        )
    )
    quantiles = F.inline(
        F.arrays_zip(F.lit(list(percentiles)).alias("pct"), "estimate")
    )
    exploded_df = summary_df.select("column_name", "value_count", quantiles)
    return exploded_df.select("column_name", "pct", "value_count", "estimate")


def frequent_values(
    df: DataFrame, col_name: str, min_support: float = 0.001
) -> DataFrame:
    """Find values with relative frequency of at least ``min_support``, with ``count_estimate`` and exact ``total``.

    The estimation error is under a quarter of ``min_support``, so filtering at three quarters of it returns
    every frequent value and none whose frequency is below half of it.
    """
    # A frequent-items sketch that tracks m values has an error below 2.7 / m of the row count.
    max_items_tracked = ceil(12 / min_support)
    values_df = df.select(
        column(col_name).alias("value"),
        (F.spark_partition_id() % _MERGE_BUCKETS).alias("merger"),
    )
    partial_sketches_df = (
        values_df.where("value IS NOT NULL")
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {max_items_tracked}) AS sketch"),
            F.expr("count(1) AS total"),
        )
    )
    # Group by a constant so that an empty table, which has no sketches to combine, produces no rows.
    merged_df = partial_sketches_df.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.expr("sum(total) AS total"),
    )
    estimates_df = merged_df.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {ceil(2 / min_support)}))", "total"
    )
    frequent_df = estimates_df.where(
        F.col("count") >= 0.75 * min_support * F.col("total")
    )
    return frequent_df.toDF(col_name, "count_estimate", "total")
