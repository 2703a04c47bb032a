"""Principal component analysis (PCA) queries for products and panels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcluster.functions.columns import create_local_dataframe
from tabcluster.operators import density
from tabcluster.operators.points import Points
from tabcluster.operators.projection import (
    COMPONENTS,
    Covariance,
    PrincipalAxes,
    count_outliers,
    drop_outliers,
)
from tabcluster.operators.ranks import top_rows
from tabcluster.operators.scaling import SCALED_FEATURES
from tabcluster.queries.inputs import product_points, read_valid_panels

# Grid cell widths, in scaled feature units for products and unscaled reading units for panels.
PRODUCT_CELL_WIDTH = 0.25
PANEL_CELL_WIDTH = 0.05

RESIDUAL_OUTLIER_COUNT = 100


def _projected_products(
    spark: SparkSession, data_dir: str, num_components: int
) -> DataFrame:
    prepared_df = product_points(spark, data_dir)[0].select("code", SCALED_FEATURES)
    model = PrincipalAxes.fit(Points.of(prepared_df, SCALED_FEATURES), num_components)
    return model.project(prepared_df, SCALED_FEATURES).drop(SCALED_FEATURES)


def _fit_panel_axes(panels_df: DataFrame, num_components: int) -> PrincipalAxes:
    return PrincipalAxes.fit(
        Points.of(panels_df, "readings"), num_components, min_rows=0
    )


def _projected_panels(
    spark: SparkSession, data_dir: str, num_components: int
) -> DataFrame:
    panels_df = read_valid_panels(spark, data_dir).select("panel_id", "readings")
    return (
        _fit_panel_axes(panels_df, num_components)
        .project(panels_df, "readings")
        .drop("readings")
    )


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the prepared features; redundant features are double-counted in distances."""
    prepared_df, preparation = product_points(spark, data_dir)
    return Covariance.of(Points.of(prepared_df, SCALED_FEATURES)).correlations(
        spark, preparation.feature_names
    )


def pca_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a five-component PCA on the prepared products and return the loadings and explained variance ratios."""
    prepared_df, preparation = product_points(spark, data_dir)
    model = PrincipalAxes.fit(Points.of(prepared_df, SCALED_FEATURES))
    rows = [
        (component, name, loading, variance_ratio)
        for component, (axis, variance_ratio) in enumerate(
            zip(model.axes, model.explained_shares), start=1
        )
        for name, loading, stddev in zip(
            preparation.feature_names, axis, preparation.scaler.deviations
        )
        if stddev
    ]
    return create_local_dataframe(
        spark,
        rows,
        "component int, feature string, loading double, explained_share double",
    )


def pca_scatter_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five components per product for the cluster scatter plot, excluding first-component outliers."""
    return drop_outliers(_projected_products(spark, data_dir, COMPONENTS))


def count_component_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products excluded from the plot by the first-component outlier threshold."""
    return count_outliers(_projected_products(spark, data_dir, 1))


def projection_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the projected products into a 2D histogram, which can be plotted at any data size."""
    inliers_df = drop_outliers(_projected_products(spark, data_dir, 2))
    return density.grid_counts(inliers_df, "pc1", "pc2", PRODUCT_CELL_WIDTH)


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each valid panel onto five principal components."""
    return _projected_panels(spark, data_dir, COMPONENTS)


def filter_component_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two components of the panels below the first-component outlier threshold."""
    return drop_outliers(_projected_panels(spark, data_dir, 2))


def pca_residual_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 panels with the largest reconstruction error under a five-component PCA."""
    panels_df = read_valid_panels(spark, data_dir)
    scored_df = _fit_panel_axes(panels_df, COMPONENTS).with_residuals(
        panels_df, "readings"
    )
    outliers_df = top_rows(
        scored_df, [F.desc("residual"), "panel_id"], RESIDUAL_OUTLIER_COUNT
    )
    return outliers_df.select("place", "panel_id", "code", "residual")


def density_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected dense regions in the panels' two-component projection; their count suggests a value for k."""
    grid_df = density.grid_counts(
        _projected_panels(spark, data_dir, 2), "pc1", "pc2", PANEL_CELL_WIDTH
    )
    return density.density_islands(grid_df)
