"""Queries that transform raw products into scaled features, as individual steps and end to end."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcluster.food import (
    CATEGORY_COLUMNS,
    CORE_NUTRIENTS,
    FOOD_ROLES,
    METADATA_COLUMNS,
    NUMERIC_COLUMNS,
    PANEL_WIDTH,
)
from tabcluster.functions import vectors
from tabcluster.functions.columns import cells, quote_identifier, serialize_row
from tabcluster.operators import cleaning, encoding, sampling, scaling
from tabcluster.operators.imputation import fill_with_group_medians
from tabcluster.operators.preparation import Preparation
from tabcluster.plans import experiment
from tabcluster.plans.ingest import quarantine_rejects
from tabcluster.plans.maps import feature_sample
from tabcluster.queries.inputs import (
    product_warehouse,
    products,
    read_table,
    read_valid_panels,
)
from tabcluster.sources.scratch import new_scratch_path


def drop_listed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the metadata columns from the products."""
    return cleaning.drop_listed_columns(products(spark, data_dir), METADATA_COLUMNS)


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop data columns with more than 50% missing values and return the rest in long format."""
    df = cleaning.drop_listed_columns(products(spark, data_dir), METADATA_COLUMNS[1:])
    return _unpivot_by_code(cleaning.drop_sparse_columns(df, carry=["code"]))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop products with a null in any core nutrient."""
    return cleaning.drop_incomplete_rows(
        products(spark, data_dir).select("code", *CORE_NUTRIENTS), ["code"]
    )


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop metadata, sparse columns and incomplete rows, and return the raw string values in long format."""
    return _unpivot_by_code(
        cleaning.clean_table(products(spark, data_dir), FOOD_ROLES, ["code"])
    )


def _unpivot_by_code(df: DataFrame) -> DataFrame:
    unpivoted_df = cells(df, [name for name in df.columns if name != "code"], ["code"])
    return unpivoted_df.withColumnRenamed("value", "raw_value")


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the products that preparation rejects and return them with the reason and failing column."""
    quarantined_df = quarantine_rejects(product_warehouse(spark, data_dir))
    return quarantined_df.select(
        "code", "creator", "reason", "column_name", "raw_value"
    )


def cast_to_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the numeric columns to 32-bit floats; unparseable values become null."""
    return cleaning.cast_to_float(
        products(spark, data_dir).select("code", *NUMERIC_COLUMNS), NUMERIC_COLUMNS
    )


def fill_missing_nutrients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing core nutrients with the median of the product's food subgroup."""
    nutrients_df = products(spark, data_dir).select(
        "code", "pnns_groups_2", *CORE_NUTRIENTS
    )
    return fill_with_group_medians(nutrients_df, CORE_NUTRIENTS, "pnns_groups_2")


def unknown_category_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 0/1 flag for the placeholder value ``unknown`` per product and categorical column."""
    flags = [
        encoding.category_indicator(name, "unknown").alias(f"{name}_unknown")
        for name in CATEGORY_COLUMNS
    ]
    return products(spark, data_dir).select("code", *flags)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the products, returning one bit string per categorical column."""
    categories_df = products(spark, data_dir).select("code", *CATEGORY_COLUMNS)
    vocabularies = encoding.fit_vocabularies(categories_df, CATEGORY_COLUMNS)
    encoded_df = encoding.one_hot_encode(categories_df, vocabularies)
    flag_columns = iter(encoded_df.columns[1:])
    bit_strings = [
        F.array_join(
            F.array(*(quote_identifier(next(flag_columns)) for _ in values)).cast(
                "array<string>"
            ),
            "",
        ).alias(f"{name}_flags")
        for name, values in vocabularies.items()
    ]
    return encoded_df.select("code", *bit_strings)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the core nutrients into a vector and explode it by position, skipping invalid products."""
    nutrients_df = products(spark, data_dir).select("code", *CORE_NUTRIENTS)
    assembled_df = scaling.assemble_features(
        nutrients_df, CORE_NUTRIENTS, on_invalid="skip"
    )
    return vectors.vector_to_rows(assembled_df, scaling.FEATURES, ["code"])


def drop_vector_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the vector column from the assembled core nutrients so they can be written to a database."""
    nutrients_df = products(spark, data_dir).select("code", *CORE_NUTRIENTS)
    return vectors.drop_vector_columns(
        scaling.assemble_features(nutrients_df, CORE_NUTRIENTS, on_invalid="skip")
    )


def vector_to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each valid panel's vector into one double column per reading."""
    panels_df = read_valid_panels(spark, data_dir).select("panel_id", "readings")
    return vectors.vector_to_columns(panels_df, "readings", PANEL_WIDTH)


def leading_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two readings of each valid panel as plot coordinates."""
    panels_df = read_valid_panels(spark, data_dir)
    x, y = (
        vectors.vector_element(panels_df, "readings", index).cast("double")
        for index in range(2)
    )
    return panels_df.select("panel_id", x.alias("x"), y.alias("y"))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each reading to unit standard deviation, with and without mean centring."""
    panels_df = read_valid_panels(spark, data_dir)
    scaler = scaling.Scaler.fit(panels_df, "readings")
    scaled_df = scaler.transform(
        scaler.transform(panels_df, "readings", "scaled"),
        "readings",
        "centred",
        with_mean=True,
    )
    exploded_df = scaled_df.selectExpr(
        "panel_id", "posexplode(arrays_zip(scaled, centred))"
    )
    return exploded_df.selectExpr("panel_id", "pos + 1 AS reading_no", "col.*")


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's vector position, mean and the standard deviation used to scale it."""
    return Preparation.fit(products(spark, data_dir), FOOD_ROLES).statistics(spark)


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entries of each valid product's scaled feature vector, by position."""
    raw_df = products(spark, data_dir)
    prepared_df = Preparation.fit(raw_df, FOOD_ROLES).transform(raw_df, ["code"])
    return vectors.vector_to_rows(prepared_df, scaling.SCALED_FEATURES, ["code"]).where(
        "value != 0"
    )


def load_prepared_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored dataset by name, prepare it and return each product's features before and after scaling."""
    prepared_df, preparation = experiment.load_prepared_dataset(
        product_warehouse(spark, data_dir), carry=["code"]
    )
    return preparation.feature_rows(prepared_df, ["code"])


def apply_saved_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for each valid update using a saved ``Preparation`` fitted on the stored dataset."""
    path = new_scratch_path(spark, "preparation")
    Preparation.fit(products(spark, data_dir), FOOD_ROLES).save(spark, path)
    preparation = Preparation.load(spark, path)
    updates_df = (
        read_table(spark, data_dir, "product_updates")
        .select("update_id", *preparation.rule.columns)
        .distinct()
    )
    return preparation.feature_rows(
        preparation.transform(updates_df, ["update_id"]), ["update_id"]
    )


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded 10% random sample of the products."""
    sample_df = sampling.sample_rows(products(spark, data_dir))
    return sample_df.select("code", "pnns_groups_1", serialize_row(sample_df.columns))


def spread_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the product codes and names evenly across the default number of partitions."""
    return sampling.repartition_evenly(
        products(spark, data_dir).select("code", "product_name")
    )


def scaled_feature_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all scaled features for a deterministic 10% sample of the valid products."""
    raw_df = products(spark, data_dir)
    preparation = Preparation.fit(raw_df, FOOD_ROLES)
    sample_df = feature_sample(raw_df, preparation, "code")
    named_features = F.arrays_zip(
        F.lit(preparation.feature_names).alias("feature"),
        F.array(*map(quote_identifier, sample_df.columns[1:])).alias("scaled"),
    )
    return sample_df.select("code", F.inline(named_features))
