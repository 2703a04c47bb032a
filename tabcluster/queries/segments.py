"""Profiling queries for the four nutrient panel clusters."""

from pyspark.sql import DataFrame, SparkSession

from tabcluster.operators import segments
from tabcluster.queries.inputs import labelled_panels, products, read_table


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-cluster statistics for each reading, including the standardized difference from the overall mean."""
    profiles = segments.cluster_profiles(labelled_panels(spark, data_dir), "readings")
    return profiles.withColumnRenamed("position", "reading_no")


def cluster_food_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate clusters and declared food groups to label each cluster and measure its purity."""
    crosstab = segments.cluster_groups(labelled_panels(spark, data_dir), "food_group")
    return crosstab.withColumnRenamed("members", "panels")


def cluster_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten panels closest to the centre of each cluster."""
    exemplars = segments.cluster_exemplars(labelled_panels(spark, data_dir), "panel_id")
    return exemplars.select(
        "centre_id", "place", "panel_id", "code", "food_group", "sq_distance"
    )


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return panels whose distance to the centre exceeds their cluster's 95th percentile."""
    return segments.cluster_outliers(
        labelled_panels(spark, data_dir).select("panel_id", "centre_id", "sq_distance")
    )


def cluster_mix_by_creator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster distribution for each creator, joining panels to products on the product code."""
    distribution = segments.cluster_mix(
        labelled_panels(spark, data_dir), products(spark, data_dir), "code", "creator"
    )
    return distribution.withColumnsRenamed({"members": "panels", "items": "products"})


def cluster_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most frequent words in each cluster's packaging texts."""
    texts = read_table(spark, data_dir, "label_texts")
    return segments.cluster_top_words(
        labelled_panels(spark, data_dir), texts, "panel_id", "body"
    )
