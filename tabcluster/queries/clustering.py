"""Queries that fit, apply and evaluate clustering models on panels and products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcluster.food import FOOD_ROLES, PANEL_WIDTH
from tabcluster.functions.columns import create_local_dataframe
from tabcluster.functions.lloyd import MAX_ITERATIONS
from tabcluster.functions.vectors import is_valid_vector
from tabcluster.operators import evaluation, subclusters
from tabcluster.operators.kmeans import (
    DEFAULT_SEED,
    KMeans,
    Setting,
    iter_centre_coordinates,
    fit_restarts,
    refine_centres,
)
from tabcluster.operators.mixture import GaussianMixture
from tabcluster.operators.points import Points
from tabcluster.operators.preparation import Preparation
from tabcluster.operators.projection import PrincipalAxes
from tabcluster.operators.scaling import SCALED_FEATURES
from tabcluster.plans.long_fit import fit_resumably
from tabcluster.plans.scoring import SegmentModel
from tabcluster.queries.inputs import (
    SEGMENT_SET,
    SEGMENTS,
    centre_sets,
    product_points,
    products,
    read_table,
    read_valid_panels,
)
from tabcluster.sources.scratch import checkpoint, new_scratch_path

RESTARTS = 5


def _panel_points(spark: SparkSession, data_dir: str) -> Points:
    return Points.of(read_valid_panels(spark, data_dir), "readings")


def product_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid product to one of four segments."""
    raw_df = products(spark, data_dir)
    model = SegmentModel.fit(raw_df, FOOD_ROLES, Setting(SEGMENTS))
    return model.label(raw_df).select(
        "code", "product_name", "pnns_groups_1", "prediction"
    )


def kmeans_fit_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the prepared product vectors into four segments with MLlib's k-means||."""
    raw_df = products(spark, data_dir)
    prepared_df = Preparation.fit(raw_df, FOOD_ROLES).transform(raw_df, ["code"])
    return (
        KMeans(SEGMENTS, method="mllib")
        .fit(prepared_df)
        .transform(prepared_df)
        .select("code", "prediction")
    )


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means (k=4) on the panels and return each cluster's centre, size and cost."""
    summary = (
        KMeans(SEGMENTS, vector="readings")
        .fit(read_valid_panels(spark, data_dir))
        .summary
    )
    rows = [
        (centre, *entry, summary.sizes[centre], summary.costs[centre])
        for centre, *entry in iter_centre_coordinates(summary.centres)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "prediction int, reading_no int, coordinate double, members bigint, cost double",
    )


def kmeans_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each panel to its nearest initial centre; invalid panels get null."""
    readings = F.when(
        is_valid_vector("readings", PANEL_WIDTH), F.col("readings")
    ).alias("readings")
    panels_df = read_table(spark, data_dir, "nutrient_panels").select(
        "panel_id", readings
    )
    return (
        centre_sets(spark, data_dir)[SEGMENT_SET]
        .assign(panels_df, "readings")
        .drop("readings")
    )


def kmeans_refine_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means to convergence from each set of initial centres."""
    initial_centres = centre_sets(spark, data_dir)
    fits = refine_centres(
        _panel_points(spark, data_dir),
        {name: centres.coordinates for name, centres in initial_centres.items()},
    )
    rows = [
        (
            initial_centres[name].ids[centre],
            position,
            name,
            value,
            fit.sizes[centre],
            fit.iterations,
        )
        for name, fit in fits.items()
        for centre, position, value in iter_centre_coordinates(fit.centres)
    ]
    schema = "centre_id bigint, reading_no int, set_name string, coordinate double, members bigint, rounds int"
    return create_local_dataframe(spark, rows, schema)


def kmeans_resume_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the convergence trace of a k=9 fit that is stopped halfway and resumed from its saved state."""
    panels_df = read_valid_panels(spark, data_dir)
    state_path = new_scratch_path(spark, "fit")
    fit_resumably(
        panels_df,
        "readings",
        state_path,
        MAX_ITERATIONS // 2,
        centre_sets(spark, data_dir)["k9"],
    )
    _, trace = fit_resumably(panels_df, "readings", state_path, MAX_ITERATIONS)
    return create_local_dataframe(
        spark, trace, "round_no int, cost double, switched bigint, clusters bigint"
    )


def kmeans_best_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means (k=4) with five seeds, save the lowest-cost model and return the centres of every run."""
    seeds = range(DEFAULT_SEED, DEFAULT_SEED + RESTARTS)
    models = fit_restarts(
        read_valid_panels(spark, data_dir), "readings", SEGMENTS, seeds
    )
    models[0].save(spark, new_scratch_path(spark, "model"))
    rows = [
        (model.setting.seed, *entry, model.summary.costs.sum(), model is models[0])
        for model in models
        for entry in iter_centre_coordinates(model.summary.centres)
    ]
    schema = "seed int, prediction int, reading_no int, coordinate double, total_cost double, is_best boolean"
    return create_local_dataframe(spark, rows, schema)


def kmeans_per_food_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the panels of each declared food group into two subclusters."""
    panels_df = read_valid_panels(spark, data_dir).select(
        "panel_id", "food_group", "readings"
    )
    labelled_df = subclusters.kmeans_per_group(panels_df, "readings", "food_group")
    return labelled_df.selectExpr(
        "panel_id", "food_group", "group_rows AS group_panels", "prediction"
    )


def kmeans_on_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the products into four segments using five principal components instead of all features."""
    prepared_df, _ = product_points(spark, data_dir)
    prepared_df = checkpoint(
        prepared_df.select("code", "product_name", SCALED_FEATURES)
    )
    projected_df = PrincipalAxes.fit(Points.of(prepared_df, SCALED_FEATURES)).transform(
        prepared_df, SCALED_FEATURES
    )
    model = KMeans(SEGMENTS, vector="pca").fit(projected_df)
    return model.transform(projected_df).select("code", "product_name", "prediction")


def divisive_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the panels hierarchically into two, four and eight clusters."""
    panels_df = read_valid_panels(spark, data_dir).select("panel_id", "readings")
    return subclusters.divisive_clusters(panels_df, "readings").drop("readings")


def mixture_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each panel's membership probabilities in a four-component Gaussian mixture.

    A high ``uncertainty`` means the panel lies between clusters.
    """
    panels_df = read_valid_panels(spark, data_dir).select("panel_id", "readings")
    mixture = GaussianMixture.fit(Points.of(panels_df, "readings"), Setting(SEGMENTS))
    return mixture.transform(panels_df, "readings").drop("readings")


def blend_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mixed dish's membership probabilities in a four-component Gaussian mixture.

    Dishes lie between the food clusters, so many have partial membership in several components.
    """
    dishes_df = read_table(spark, data_dir, "blend_panels").where(
        is_valid_vector("readings", PANEL_WIDTH)
    )
    mixture = GaussianMixture.fit(Points.of(dishes_df, "readings"), Setting(SEGMENTS))
    return mixture.transform(dishes_df, "readings").drop("readings")


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score of the declared top-level food groups on the prepared features."""
    prepared_df, preparation = product_points(spark, data_dir)
    score = evaluation.score_groups(
        Points.of(prepared_df, SCALED_FEATURES, group="pnns_groups_1")
    )
    row = (preparation.rows, score.clusters, score.silhouette)
    return create_local_dataframe(
        spark, [row], "row_count bigint, clusters bigint, silhouette double"
    )


def silhouette_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product cluster centres and silhouette score for each k from 2 to 9."""
    prepared_df, preparation = product_points(spark, data_dir)
    feature_names = preparation.feature_names
    rows = [
        (
            k,
            centre,
            feature_names[position - 1],
            value,
            fit.sizes[centre],
            score.silhouette,
        )
        for k, (fit, score) in evaluation.sweep_k(
            Points.of(prepared_df, SCALED_FEATURES)
        ).items()
        for centre, position, value in iter_centre_coordinates(fit.centres)
    ]
    schema = "k int, prediction int, feature string, coordinate double, members bigint, silhouette double"
    return create_local_dataframe(spark, rows, schema)


def silhouette_by_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each panel's silhouette score and next-best cluster, to identify poorly clustered panels."""
    panels_df = read_valid_panels(spark, data_dir).select("panel_id", "readings")
    return evaluation.with_silhouettes(
        panels_df, "readings", centre_sets(spark, data_dir)[SEGMENT_SET]
    ).drop("readings")


def compare_centre_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost and silhouette score of each set of initial centres on the same panels."""
    initial_centres = {
        name: centres.coordinates
        for name, centres in centre_sets(spark, data_dir).items()
    }
    scores = evaluation.score_centre_sets(
        _panel_points(spark, data_dir), initial_centres
    )
    rows = [
        (name, len(initial_centres[name]), *score) for name, score in scores.items()
    ]
    return create_local_dataframe(
        spark,
        rows,
        "set_name string, k int, clusters bigint, cost double, silhouette double",
    )


def clustering_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adjusted Rand index of the panel assignments for each pair of initial centre sets."""
    return evaluation.clustering_agreement(
        read_valid_panels(spark, data_dir), "readings", centre_sets(spark, data_dir)
    )
