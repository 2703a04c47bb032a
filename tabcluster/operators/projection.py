"""Principal component analysis (PCA) and feature correlations.

For low-dimensional data, the covariance matrix is computed in a single pass. For high-dimensional data it is never
materialised: the axes come from block power iteration, where each pass multiplies the matrix by a small block of
vectors. Each task then holds only that block, and sparse vectors stay sparse.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcluster.functions.batches import to_list_array
from tabcluster.functions.columns import string_array_literal
from tabcluster.functions.geometry import (
    Moments,
    project_onto_axis,
    column_moments,
    merge_moments,
    compute_moments,
    multiply_by_scatter,
    squared_gaps,
    squared_norms,
)
from tabcluster.functions.sparse import SparseRows, Vectors
from tabcluster.functions.spectrum import compute_top_eigenpairs
from tabcluster.operators.points import Points, with_computed_columns

COMPONENTS = 5
OUTLIER_THRESHOLD = 1.5

# The sign of an axis is set by its first loading above this magnitude.
MIN_SIGN_LOADING = 1e-9

# Limits the feature count, because every task holds a dense features-by-features matrix.
MAX_COVARIANCE_WIDTH = 5000

# Above DIRECT_WIDTH features, axes are computed iteratively, with OVERSAMPLING_AXES more than requested.
DIRECT_WIDTH = 512
OVERSAMPLING_AXES = 11

# Iteration converges once no eigenvector's residual exceeds this fraction of its eigenvalue.
AXIS_TOLERANCE = 1e-11

# Sufficient for plotting: component variances are accurate to about five digits.
PLOT_TOLERANCE = 1e-3


@dataclass(frozen=True, eq=False)
class Covariance:
    """The number of vectors, their mean and their sample covariance matrix."""

    rows: int
    mean: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, points: Points) -> "Covariance":
        """Compute the mean and covariance in one pass. A constant feature has a variance of exactly 0."""
        moments = points.fold(_full_moments, merge_moments)
        row_count, mean, scatter = moments.get(
            "all", (0, np.empty(0), np.empty((0, 0)))
        )
        return cls(row_count, mean, scatter / max(row_count - 1, 1))

    def correlations(self, spark: SparkSession, names: Sequence[str]) -> DataFrame:
        """Return the Pearson correlation of each feature pair, ordered by name; null if either is constant."""
        order = sorted(range(len(names)), key=names.__getitem__)
        stddevs = np.sqrt(self.matrix.diagonal())[order]
        scale = np.outer(stddevs, stddevs).ravel()
        values = np.clip(
            self.matrix[np.ix_(order, order)].ravel() / np.where(scale > 0, scale, 1),
            -1,
            1,
        )
        rows = to_list_array(
            np.full(len(names), len(names)), pa.array(values, mask=scale == 0)
        )
        matrix_df = spark.createDataFrame(
            pa.table(
                {"place": range(len(names)), "feature_a": sorted(names), "row": rows}
            )
        )
        pairs_df = matrix_df.select("place", "feature_a", F.posexplode("row")).where(
            "pos > place"
        )
        return pairs_df.selectExpr(
            "feature_a",
            f"{string_array_literal(sorted(names))}[pos] AS feature_b",
            "col AS correlation",
        )


@dataclass(frozen=True, eq=False)
class PrincipalAxes:
    """Unit ``axes``, one per row by descending variance, with their ``variances`` and explained variance ratios."""

    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained_shares: np.ndarray

    @classmethod
    def fit(
        cls,
        points: Points,
        num_components: int = COMPONENTS,
        min_rows: int = 2,
        tolerance: float = AXIS_TOLERANCE,
        direct_width: int = DIRECT_WIDTH,
        allow_fewer: bool = False,
    ) -> "PrincipalAxes":
        """Fit the leading principal axes, with deterministic signs so that one-sided thresholds are reproducible.

        Axes are undefined for fewer than two rows. A lower ``min_rows`` accepts arbitrary axes instead of raising,
        and ``allow_fewer`` caps the number of components at the number of features.

        Vectors wider than ``direct_width`` take several passes. By default their axes match the single-pass result to
        about nine digits; a larger ``tolerance`` saves passes, and the variance error is only about its square.
        """
        moments = points.sparse().fold(
            partial(_full_or_column_moments, direct_width), merge_moments
        )
        row_count, mean, scatter = moments.get("all", (0, np.empty(0), None))
        if row_count < min_rows:
            raise ValueError(
                f"principal components need at least {min_rows} rows; there are {row_count}"
            )
        if not row_count:
            return cls(
                mean,
                np.empty((num_components, 0)),
                np.zeros(num_components),
                np.zeros(num_components),
            )
        if len(mean) < num_components and not allow_fewer:
            raise ValueError(
                f"{num_components} components need as many features; there are {len(mean)}"
            )
        if scatter.ndim == 2:
            total_scatter, (eigenvalues, axes) = scatter.trace(), _direct_axes(
                scatter, num_components
            )
        else:
            total_scatter, (eigenvalues, axes) = scatter.sum(), _iterative_axes(
                points, mean, scatter > 0, num_components, tolerance
            )
        signs = np.sign(
            axes[np.arange(len(axes)), (np.abs(axes) > MIN_SIGN_LOADING).argmax(axis=1)]
        )
        eigenvalues = np.maximum(eigenvalues, 0)
        return cls(
            mean,
            axes * signs[:, None],
            eigenvalues / max(row_count - 1, 1),
            eigenvalues / (total_scatter or 1),
        )

    def project(self, frame: DataFrame, vector_col: str) -> DataFrame:
        """Append ``pc1``, ``pc2``, ...: the dot products of each uncentred vector with the axes."""
        axes = self.axes

        def project_batch(vectors: Vectors) -> list[np.ndarray]:
            return [project_onto_axis(vectors, axis) for axis in axes]

        schema = ", ".join(f"pc{index} double" for index in range(1, len(axes) + 1))
        return with_computed_columns(
            frame, vector_col, project_batch, schema, sparse=True
        )

    def transform(
        self, frame: DataFrame, vector_col: str, output_col: str = "pca"
    ) -> DataFrame:
        """Append the principal components as a single vector column, for operators that take vectors."""
        projected_df = self.project(frame, vector_col)
        component_cols = projected_df.columns[-len(self.axes) :]
        return projected_df.withColumn(
            output_col, array_to_vector(F.array(*component_cols))
        ).drop(*component_cols)

    def with_residuals(self, frame: DataFrame, vector_col: str) -> DataFrame:
        """Append ``residual``: the squared error of reconstructing each vector from the mean and the axes."""
        mean, axes = self.mean, self.axes

        def compute_residuals(vectors: Vectors) -> list[np.ndarray]:
            if isinstance(vectors, SparseRows):
                squared_distances = squared_gaps(
                    vectors, mean[None], np.zeros(len(vectors), np.int64)
                )
                return [
                    np.maximum(
                        squared_distances
                        - sum(
                            (project_onto_axis(vectors, axis) - mean @ axis) ** 2
                            for axis in axes
                        ),
                        0,
                    )
                ]
            residuals = vectors - mean
            for axis in axes:
                residuals -= np.outer(project_onto_axis(residuals, axis), axis)
            return [squared_norms(residuals)]

        return with_computed_columns(
            frame, vector_col, compute_residuals, "residual double", sparse=True
        )

    def to_record(self) -> dict[str, list]:
        """Convert the model to a JSON-serializable dict."""
        return {name: values.tolist() for name, values in vars(self).items()}

    @classmethod
    def from_record(cls, record: dict[str, list]) -> "PrincipalAxes":
        """Rebuild the model from the output of ``to_record``."""
        return cls(**{name: np.array(values) for name, values in record.items()})


def _full_moments(vectors: np.ndarray, _group: None) -> dict[str, Moments]:
    if vectors.shape[1] > MAX_COVARIANCE_WIDTH:
        raise ValueError(
            f"over {MAX_COVARIANCE_WIDTH} features, too many for a covariance matrix"
        )
    return {"all": compute_moments(vectors, full=True)}


def _full_or_column_moments(
    direct_width: int, vectors: Vectors, _group: None
) -> dict[str, Moments]:
    return {
        "all": (
            compute_moments(vectors, full=True)
            if vectors.shape[1] <= direct_width
            else column_moments(vectors)
        )
    }


def _direct_axes(
    scatter: np.ndarray, num_components: int
) -> tuple[np.ndarray, np.ndarray]:
    diagonal = scatter.diagonal()
    # A negative sentinel variance sorts constant features last, even among zero-variance axes.
    eigenvalues, eigenvectors = np.linalg.eigh(
        scatter - np.diag(diagonal == 0) * diagonal.max()
    )
    return eigenvalues[::-1][:num_components], eigenvectors.T[::-1][:num_components]


def _iterative_axes(
    points: Points,
    mean: np.ndarray,
    has_variance: np.ndarray,
    num_components: int,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    # Constant features get loadings only if there are fewer non-constant features than components.
    feature_mask = has_variance | (
        np.cumsum(~has_variance) <= num_components - np.count_nonzero(has_variance)
    )
    initial_axes = (
        np.random.default_rng(0).normal(
            size=(num_components + OVERSAMPLING_AXES, len(mean))
        )
        * feature_mask
    )
    with points.sparse().cached() as cached:

        def multiply(axes: np.ndarray) -> np.ndarray:
            return (
                cached.fold(
                    lambda vectors, _: {"all": multiply_by_scatter(vectors, mean, axes)}
                )["all"]
                * has_variance
            )

        return compute_top_eigenpairs(multiply, initial_axes, num_components, tolerance)


def drop_outliers(
    projected_df: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Keep the rows whose first principal component is strictly below ``threshold``."""
    return projected_df.where(F.col("pc1") < threshold)


def count_outliers(
    projected_df: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Return a single row with ``row_count``, ``outliers`` (pc1 > threshold) and ``inliers`` (pc1 < threshold)."""
    return projected_df.agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("pc1") > threshold).alias("outliers"),
        F.count_if(F.col("pc1") < threshold).alias("inliers"),
    )
