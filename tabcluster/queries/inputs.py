"""Table readers and derived views shared by the queries. Each table is ``<table>.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from tabcluster.food import FOOD_ROLES, PANEL_WIDTH, TABLE_SCHEMAS
from tabcluster.functions.vectors import is_valid_vector
from tabcluster.operators.kmeans import Centres, collect_centre_sets
from tabcluster.operators.preparation import Preparation
from tabcluster.plans.ingest import DEFAULT_DATASET
from tabcluster.sources.database import Database
from tabcluster.sources.scratch import new_scratch_path
from tabcluster.sources.store import DATASETS_NAMESPACE
from tabcluster.sources.warehouse import Warehouse

# The number of segments suggested by the parameter study, and the analyst's initial centre set for that k.
SEGMENTS = 4
SEGMENT_SET = "k4"


def table_path(data_dir: str, table: str) -> str:
    """Return the Parquet path of a table."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw product dataset, in which every column is a string."""
    return read_table(spark, data_dir, "food_products")


def product_points(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Preparation]:
    """Return the valid products with their ``scaled_features``, and the fitted ``Preparation``."""
    raw_df = products(spark, data_dir)
    preparation = Preparation.fit(raw_df, FOOD_ROLES)
    return preparation.with_points(raw_df), preparation


def read_valid_panels(
    spark: SparkSession, data_dir: str, table: str = "nutrient_panels"
) -> DataFrame:
    """Read the laboratory panels whose ``readings`` are complete and finite."""
    return read_table(spark, data_dir, table).where(
        is_valid_vector("readings", PANEL_WIDTH)
    )


def centre_sets(spark: SparkSession, data_dir: str) -> dict[str, Centres]:
    """Load the analyst's initial centres, keyed by set name."""
    return collect_centre_sets(read_table(spark, data_dir, "start_centres"))


def labelled_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid panels with their assigned ``centre_id`` and the ``sq_distance`` to that centre."""
    return centre_sets(spark, data_dir)[SEGMENT_SET].assign(
        read_valid_panels(spark, data_dir), "readings"
    )


def scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory for a query's temporary tables."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), temporary=True)


def product_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with the product files attached as the default dataset."""
    warehouse = scratch_warehouse(spark)
    warehouse.attach(
        DATASETS_NAMESPACE, DEFAULT_DATASET, table_path(data_dir, "food_products")
    )
    return warehouse


def default_database(spark: SparkSession) -> Database:
    """Return the database configured on the session, falling back to an embedded database."""
    return Database.from_session(spark) or Database.embedded(
        spark, new_scratch_path(spark, "database")
    )
