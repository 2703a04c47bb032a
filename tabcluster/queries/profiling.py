"""Queries that profile the contents and completeness of the raw product dataset."""

from pyspark.sql import DataFrame, SparkSession

from tabcluster.food import (
    CATEGORY_COLUMNS,
    CORE_NUTRIENTS,
    FOOD_ROLES,
    METADATA_COLUMNS,
    NUMERIC_COLUMNS,
)
from tabcluster.functions import values
from tabcluster.operators import encoding, profiling, sketches
from tabcluster.operators.cleaning import drop_listed_columns
from tabcluster.queries.inputs import products, read_table

PREVIEW_COLUMNS = ("code", "product_name", "pnns_groups_1", "energy_100g")


def _data_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_listed_columns(products(spark, data_dir), METADATA_COLUMNS)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset's row and column counts."""
    return profiling.table_shape(products(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic five-row preview of a few representative columns."""
    return profiling.preview_rows(products(spark, data_dir), PREVIEW_COLUMNS)


def cleaning_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts after each preparation stage."""
    return profiling.cleaning_shapes(products(spark, data_dir), FOOD_ROLES)


def missing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the missing core nutrients of each product."""
    flags = [f"{values.is_missing(name)} AS {name}" for name in CORE_NUTRIENTS]
    return products(spark, data_dir).selectExpr("code", *flags)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls and NaNs in each column."""
    return profiling.missing_profile(products(spark, data_dir))


def missing_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data columns that each missing-value threshold would drop."""
    return profiling.missing_threshold_sweep(_data_columns(spark, data_dir))


def threshold_row_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trade-off between retained columns and complete rows at each missing-value threshold."""
    return profiling.threshold_row_survival(_data_columns(spark, data_dir))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per missing-value pattern to show which data columns are missing together."""
    return profiling.missing_patterns(_data_columns(spark, data_dir))


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of each categorical column with their row counts."""
    return encoding.category_counts(products(spark, data_dir), CATEGORY_COLUMNS)


def rows_by_creator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per creator."""
    return encoding.count_by_key(products(spark, data_dir), ["creator"])


def completeness_by_creator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness per creator to find the source of the incomplete rows that cleaning drops."""
    report_df = profiling.completeness_by_group(
        products(spark, data_dir), FOOD_ROLES, "creator", "code"
    )
    return report_df.withColumnRenamed("items", "products")


def nutrient_summary_by_creator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, mean and median per creator and nutrient, to detect unit errors."""
    return profiling.numeric_summary(
        products(spark, data_dir), CORE_NUTRIENTS, "creator"
    )


def column_kind_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics that distinguish numeric, categorical and uninformative columns."""
    return profiling.column_kind_profile(products(spark, data_dir))


def update_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the stored dataset and the update feed for each numeric column."""
    updates_df = (
        read_table(spark, data_dir, "product_updates")
        .select("update_id", *NUMERIC_COLUMNS)
        .distinct()
    )
    return profiling.measure_drift(
        products(spark, data_dir), updates_df, NUMERIC_COLUMNS
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to determine which are safe to one-hot encode."""
    return sketches.column_cardinality(products(spark, data_dir))


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of all numeric columns to check for skew and outliers before scaling."""
    return sketches.numeric_quantiles(products(spark, data_dir), NUMERIC_COLUMNS)
