"""Jobs that persist datasets, results and models, and return the persisted output."""

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcluster.food import (
    CORE_NUTRIENTS,
    FOOD_ROLES,
    PRODUCT_COLUMNS,
    WIDE_CATEGORY_COLUMNS,
)
from tabcluster.functions.columns import serialize_row, create_local_dataframe
from tabcluster.operators.kmeans import (
    Centres,
    KMeans,
    Setting,
    iter_centre_coordinates,
)
from tabcluster.operators.scaling import SCALED_FEATURES
from tabcluster.plans import refresh
from tabcluster.plans.experiment import DEFAULT_EXPERIMENT, Experiment, run_experiment
from tabcluster.plans.ingest import DEFAULT_DATASET, audit_exports, merge_updates
from tabcluster.plans.requests import run_requests
from tabcluster.plans.scoring import SegmentModel, score_products
from tabcluster.plans.wide import segment_and_project
from tabcluster.queries.inputs import (
    SEGMENTS,
    centre_sets,
    default_database,
    labelled_panels,
    product_warehouse,
    products,
    read_table,
    scratch_warehouse,
    read_valid_panels,
)
from tabcluster.sources.database import Database
from tabcluster.sources.scratch import new_scratch_path
from tabcluster.sources.store import DATASETS_NAMESPACE, EXPERIMENTS_NAMESPACE


def clustering_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main experiment with default settings and return each product's stored core nutrients and cluster."""
    stored = run_experiment(
        product_warehouse(spark, data_dir), Experiment(new_scratch_path(spark, "model"))
    )
    nutrient_exprs = [
        name if name in stored.columns else f"float(NULL) AS {name}"
        for name in CORE_NUTRIENTS
    ]
    return stored.selectExpr("code", *nutrient_exprs, "prediction")


def experiment_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch of experiment requests and return the outcome of each."""
    requests = read_table(spark, data_dir, "experiment_requests")
    return run_requests(
        product_warehouse(spark, data_dir), requests, new_scratch_path(spark, "models")
    )


def experiment_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel cluster assignments as the default experiment and read them back."""
    warehouse = scratch_warehouse(spark)
    results = labelled_panels(spark, data_dir).select(
        "panel_id", "centre_id", "sq_distance"
    )
    warehouse.replace(EXPERIMENTS_NAMESPACE, DEFAULT_EXPERIMENT, results)
    return warehouse.read(EXPERIMENTS_NAMESPACE, DEFAULT_EXPERIMENT)


def stored_cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and cost of each cluster from a stored experiment."""
    stored = experiment_write(spark, data_dir)
    return stored.groupBy("centre_id").agg(
        F.count("*").alias("panels"), F.sum("sq_distance").alias("cost")
    )


def experiment_replace_and_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write two named experiments, overwrite one using different centres, and read both back."""
    warehouse = scratch_warehouse(spark)
    panels = read_valid_panels(spark, data_dir)
    centres_by_set = centre_sets(spark, data_dir)
    runs = [("test", "k2"), ("baseline", "k3"), ("test", "k4")]
    for name, set_name in runs:
        warehouse.replace(
            EXPERIMENTS_NAMESPACE,
            name,
            centres_by_set[set_name]
            .assign(panels, "readings")
            .select("panel_id", "centre_id"),
        )
    stored_dfs = (
        warehouse.read(EXPERIMENTS_NAMESPACE, name).selectExpr(
            f"'{name}' AS experiment_name", "*"
        )
        for name in dict(runs)
    )
    return reduce(DataFrame.unionByName, stored_dfs)


def model_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a k-means model on the panels, then return the centres of the reloaded model."""
    path = new_scratch_path(spark, "model")
    KMeans(SEGMENTS, vector="readings").fit(read_valid_panels(spark, data_dir)).save(
        spark, path
    )
    centres = KMeans.load(spark, path).centres
    return create_local_dataframe(
        spark,
        iter_centre_coordinates(centres.coordinates),
        "prediction int, reading_no int, coordinate double",
    )


def model_save_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each panel's predictions from a fitted model and its reloaded copy."""
    panels = read_valid_panels(spark, data_dir)
    path = new_scratch_path(spark, "model")
    model = KMeans(vector="readings").fit(panels)
    model.save(spark, path)
    predictions = KMeans.load(spark, path).transform(
        model.transform(panels), "reloaded_prediction"
    )
    return predictions.selectExpr(
        "panel_id",
        "prediction",
        "reloaded_prediction",
        "prediction = reloaded_prediction AS agrees",
    )


def publish_portable_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a two-cluster product model, reload it with plain Spark ML, and return its centres, sizes and costs."""
    raw_df = products(spark, data_dir)
    path = new_scratch_path(spark, "model")
    model = SegmentModel.fit(raw_df, FOOD_ROLES, Setting())
    model.publish(spark, path)

    loaded_model = KMeansModel.load(path)
    centres = Centres.from_mllib(loaded_model)
    predictions = loaded_model.transform(model.preparation.vectors(raw_df))
    sizes, costs = centres.totals(predictions, SCALED_FEATURES, "prediction")
    feature_names = model.preparation.feature_names
    coordinates = iter_centre_coordinates(centres.coordinates)
    rows = [
        (
            centre,
            feature_no,
            feature_names[feature_no - 1],
            value,
            sizes[centre],
            costs[centre],
        )
        for centre, feature_no, value in coordinates
    ]
    schema = "prediction int, feature_no int, feature string, coordinate double, members bigint, cost double"
    return create_local_dataframe(spark, rows, schema)


def portable_raw_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, scale and score stored and new raw products with a published pipeline of built-in Spark ML stages."""
    stored = products(spark, data_dir)
    path = new_scratch_path(spark, "model")
    SegmentModel.fit(stored, FOOD_ROLES, Setting(SEGMENTS)).publish_pipeline(
        spark, path
    )
    pipeline = PipelineModel.load(path)
    values = F.unwrap_udt(SCALED_FEATURES)["values"]
    sq_length = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x).alias(
        "sq_length"
    )

    def score(origin: str, raw_df: DataFrame) -> DataFrame:
        predictions = pipeline.transform(raw_df).withColumn("origin", F.lit(origin))
        return predictions.select(
            "origin", "update_id", "code", sq_length, "prediction"
        )

    scored_updates = score(
        "new", read_table(spark, data_dir, "product_updates")
    ).distinct()
    return score(
        "stored", stored.withColumn("update_id", F.lit(None).cast("bigint"))
    ).unionByName(scored_updates)


def wide_category_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four product clusters and five principal components, adding one-hot encoded brands and creators."""
    roles = FOOD_ROLES.with_categories(*WIDE_CATEGORY_COLUMNS)
    passthrough_cols = ("code", *WIDE_CATEGORY_COLUMNS)
    experiment = Experiment(
        new_scratch_path(spark, "model"),
        k=SEGMENTS,
        carry=passthrough_cols,
        roles=roles,
    )
    return segment_and_project(product_warehouse(spark, data_dir), experiment)


def refresh_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the update feed, refit the four clusters, and return each product's old and new assignment."""
    warehouse = product_warehouse(spark, data_dir)
    experiment = Experiment(new_scratch_path(spark, "model"), k=SEGMENTS)
    run_experiment(warehouse, experiment)
    refreshed = refresh.refresh_segments(
        warehouse, read_table(spark, data_dir, "product_updates"), experiment
    )
    return refreshed.select(
        "code",
        "update_id",
        serialize_row(PRODUCT_COLUMNS),
        "old_prediction",
        "prediction",
        "moved",
    )


def score_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each update with a saved model, returning its prediction or the reason it cannot be scored."""
    path = new_scratch_path(spark, "model")
    SegmentModel.fit(products(spark, data_dir), FOOD_ROLES, Setting(SEGMENTS)).save(
        spark, path
    )
    updates = read_table(spark, data_dir, "product_updates").dropDuplicates(
        ["update_id"]
    )
    return score_products(
        scratch_warehouse(spark), updates, path, "scored_updates", ["update_id", "code"]
    )


def merge_product_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update feed into the stored dataset and return each row with its merge outcome."""
    warehouse = product_warehouse(spark, data_dir)
    merge_result = merge_updates(
        warehouse, read_table(spark, data_dir, "product_updates")
    )
    merged = warehouse.read(DATASETS_NAMESPACE, DEFAULT_DATASET)
    return merge_result.traced(merged).select(
        "code", "outcome", "update_id", serialize_row(merged.columns)
    )


def export_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid lines and lines that a permissive load would corrupt, per export file."""
    return audit_exports(
        scratch_warehouse(spark), read_table(spark, data_dir, "export_lines")
    )


def namespaced_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the packaging texts to a namespace created on first use and read them back through the catalog."""
    scratch_warehouse(spark).replace(
        DATASETS_NAMESPACE, "label_texts", read_table(spark, data_dir, "label_texts")
    )
    return spark.table(f"{DATASETS_NAMESPACE}.label_texts")


def database_dataset_round_trip(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Write the update feed to a database table, overwrite it with the products, and read it back."""
    database = database or default_database(spark)
    for table in ("product_updates", "food_products"):
        database.replace(
            DATASETS_NAMESPACE, DEFAULT_DATASET, read_table(spark, data_dir, table)
        )
    stored = database.read(DATASETS_NAMESPACE, DEFAULT_DATASET)
    return stored.select("code", serialize_row(stored.columns))


def jdbc_scan(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Write the panel metadata to a database and read it back over parallel JDBC connections."""
    database = database or default_database(spark)
    panel_metadata = read_table(spark, data_dir, "nutrient_panels").select(
        "panel_id", "code", "food_group"
    )
    database.replace(DATASETS_NAMESPACE, "panels", panel_metadata)
    return database.read(DATASETS_NAMESPACE, "panels")


def jdbc_overwrite(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Overwrite an experiment's database table with a different schema and rows, and read it back."""
    database = database or default_database(spark)
    assignments = labelled_panels(spark, data_dir)
    database.replace(
        EXPERIMENTS_NAMESPACE,
        DEFAULT_EXPERIMENT,
        assignments.groupBy("centre_id").count(),
    )
    database.replace(
        EXPERIMENTS_NAMESPACE,
        DEFAULT_EXPERIMENT,
        assignments.select("panel_id", "centre_id", "sq_distance"),
    )
    return database.read(EXPERIMENTS_NAMESPACE, DEFAULT_EXPERIMENT)
