"""Test the PCA queries against a singular value decomposition of the full matrix."""

from collections import Counter
from itertools import product

import numpy as np
from numpy.testing import assert_allclose, assert_array_equal

from tabcluster.queries import projection
from tests import brute_force


def project_onto_principal_axes(vectors: np.ndarray) -> np.ndarray:
    return vectors @ brute_force.principal_axes(vectors)[0].T


def count_grid_cells(points: np.ndarray, cell_width: float) -> Counter:
    return Counter(
        map(tuple, np.floor(points[:, :2] / cell_width).astype(int).tolist())
    )


def test_pca_loadings_and_explained_variance_match_svd(spark, folder):
    prepared = brute_force.load_prepared_products(folder)
    expected = {
        (component, name): (loading, variance_ratio)
        for component, (axis, variance_ratio) in enumerate(
            zip(*brute_force.principal_axes(prepared.scaled)), start=1
        )
        for name, loading, stddev in zip(prepared.names, axis, prepared.deviations)
        if np.isfinite(stddev)
    }
    result = {row[:2]: row[2:] for row in projection.pca_fit(spark, folder).collect()}
    assert result.keys() == expected.keys()
    assert_allclose(
        [result[key] for key in expected], list(expected.values()), atol=1e-10
    )


def test_scatter_view_outlier_counts_and_density_match_reference(spark, folder):
    prepared = brute_force.load_prepared_products(folder)
    points = project_onto_principal_axes(prepared.scaled)
    inliers = points[:, 0] < 1.5
    view = projection.pca_scatter_view(spark, folder).toPandas()
    assert Counter(view.pop("code")) == Counter(
        row["code"] for row, is_inlier in zip(prepared.rows, inliers) if is_inlier
    )
    assert_allclose(np.sort(view, axis=0), np.sort(points[inliers], axis=0), atol=1e-9)
    assert projection.count_component_outliers(spark, folder).collect() == [
        (len(points), (~inliers).sum(), inliers.sum())
    ]
    cell_counts = {
        row[:2]: row.points
        for row in projection.projection_density(spark, folder).collect()
    }
    assert cell_counts == count_grid_cells(points[inliers], 0.25)


def test_panel_projection_and_outlier_filter_match_reference(spark, folder):
    ids, vectors = brute_force.load_panels(folder)
    points = project_onto_principal_axes(vectors)
    result = projection.pca_project(spark, folder).toPandas().sort_values("panel_id")
    assert_array_equal(result.pop("panel_id"), ids)
    assert_allclose(result, points, atol=1e-10)
    inliers_pdf = projection.filter_component_outliers(spark, folder).toPandas()
    assert sorted(inliers_pdf.panel_id) == list(ids[points[:, 0] < 1.5])


def test_empty_input_returns_no_rows(spark, empty_dir):
    for query in (
        projection.pca_project,
        projection.pca_residual_outliers,
        projection.density_islands,
    ):
        assert query(spark, empty_dir).collect() == []


def test_residual_outliers_are_ranked_by_reconstruction_error(spark, folder):
    ids, vectors = brute_force.load_panels(folder)
    axes = brute_force.principal_axes(vectors)[0]
    mean = vectors.mean(axis=0)
    residuals = np.array(
        [
            ((vector - mean - axes.T @ (axes @ (vector - mean))) ** 2).sum()
            for vector in vectors
        ]
    )
    outlier_indices = np.lexsort((ids, -residuals))[:100]
    result = (
        projection.pca_residual_outliers(spark, folder).toPandas().sort_values("place")
    )
    assert list(result.place) == list(range(1, len(outlier_indices) + 1))
    assert_array_equal(result.panel_id, ids[outlier_indices])
    assert_allclose(result.residual, residuals[outlier_indices])


def test_density_islands_are_connected_components_of_dense_cells(spark, folder):
    _, vectors = brute_force.load_panels(folder)
    dense_cells = {
        cell: count
        for cell, count in count_grid_cells(
            project_onto_principal_axes(vectors), 0.05
        ).items()
        if 2000 * count >= len(vectors)
    }
    offsets = list(product((-1, 0, 1), repeat=2))
    edges = [
        ((x, y), (x + dx, y + dy))
        for x, y in dense_cells
        for dx, dy in offsets
        if (x + dx, y + dy) in dense_cells
    ]
    roots = brute_force.lowest_reachable(list(dense_cells), edges)
    sorted_roots = sorted(set(roots.values()))
    totals = Counter()
    for cell, count in dense_cells.items():
        totals[roots[cell]] += count
    expected = [
        (*cell, count, sorted_roots.index(roots[cell]) + 1, totals[roots[cell]])
        for cell, count in dense_cells.items()
    ]
    assert sorted(projection.density_islands(spark, folder).collect()) == sorted(
        expected
    )
