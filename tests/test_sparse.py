"""Test sparse rows against their dense equivalents, from single batches to fitted models."""

import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector

from tabcluster.functions import geometry, lloyd, seeding, spectrum
from tabcluster.functions.columns import create_local_dataframe
from tabcluster.functions.sparse import SparseRows
from tabcluster.operators import encoding
from tabcluster.operators.kmeans import KMeans
from tabcluster.operators.points import Points
from tabcluster.operators.preparation import Preparation
from tabcluster.operators.projection import PrincipalAxes
from tabcluster.roles import ColumnRoles
from tabcluster.sources.scratch import checkpoint
from tests import brute_force
from tests.support import get_physical_plan, make_vector_df

deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def matrices(max_rows: int = 30):
    """Generate mostly zero matrices of small integers, so all-zero rows, duplicates and ties are common."""
    return arrays(
        float,
        st.tuples(st.integers(2, max_rows), st.just(12)),
        elements=st.integers(-3, 3),
        fill=st.just(0),
    )


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    rows, columns = np.nonzero(matrix)
    return SparseRows(
        np.count_nonzero(matrix, axis=1),
        columns,
        matrix[rows, columns],
        matrix.shape[1],
    )


def make_one_hot_rows(num_rows: int, num_categories: int) -> SparseRows:
    """Build sparse rows with three numeric features forming four clusters, plus a one-hot encoded category."""
    rng = np.random.default_rng(0)
    numeric_features = (
        rng.normal(size=(num_rows, 3)) + 9 * np.eye(4, 3)[np.arange(num_rows) % 4]
    )
    columns = np.column_stack(
        [
            np.tile(range(3), (num_rows, 1)),
            3 + rng.integers(num_categories, size=num_rows),
        ]
    )
    values = np.column_stack([numeric_features, np.ones(num_rows)])
    return SparseRows(
        np.full(num_rows, 4), columns.ravel(), values.ravel(), 3 + num_categories
    )


@deterministic_settings
@given(matrices(), matrices(8), st.sampled_from([0, 1e9]))
def test_sparse_distances_and_cluster_stats_match_dense_even_with_large_offset(
    vectors, centres, offset
):
    vectors, centres = (
        matrix + offset * (np.arange(12) == 0) for matrix in (vectors, centres)
    )
    distances = brute_force.sq_distances(vectors, centres)
    sparse_rows = to_sparse_rows(vectors)
    labels = geometry.find_nearest_centres(sparse_rows, centres)
    assert_array_equal(labels, distances.argmin(axis=1))
    assert_array_equal(
        geometry.squared_gaps(sparse_rows, centres, labels), distances.min(axis=1)
    )
    assert_array_equal(
        lloyd.compute_cluster_stats(sparse_rows, centres),
        lloyd.compute_cluster_stats(vectors, centres),
    )


@deterministic_settings
@given(matrices())
def test_sparse_products_moments_and_hashes_match_dense(vectors):
    vectors = np.column_stack([vectors, np.full(len(vectors), 0.1)])
    sparse_rows = to_sparse_rows(vectors)
    axes = np.random.default_rng(0).normal(size=(3, 13))
    assert_array_equal(sparse_rows[::-1].expanded(), vectors[::-1])
    assert_array_equal(
        geometry.hash_vectors(sparse_rows), geometry.hash_vectors(vectors)
    )
    pairs = np.divmod(np.arange(len(vectors) ** 2), len(vectors))
    assert_array_equal(
        sparse_rows.pair_gaps(*pairs),
        brute_force.sq_distances(vectors, vectors).ravel(),
    )
    _, mean, scatter = geometry.column_moments(sparse_rows)
    assert_allclose(
        [mean, scatter / len(vectors)],
        [vectors.mean(axis=0), vectors.var(axis=0)],
        atol=1e-12,
    )
    assert scatter[-1] == 0
    expected = axes @ np.cov(vectors.T) * (len(vectors) - 1)
    assert_allclose(
        geometry.multiply_by_scatter(sparse_rows, mean, axes), expected, atol=1e-9
    )


def test_peak_memory_is_similar_for_wide_and_narrow_rows():
    peak_bytes = []
    for num_categories in (40, 10_000):
        sparse_rows = make_one_hot_rows(20_000, num_categories)
        centres = sparse_rows[:4].expanded() + 0.01
        tracemalloc.start()
        lloyd.compute_cluster_stats(sparse_rows, centres)
        geometry.compute_moments(sparse_rows)
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peak_bytes[1] < 1.5 * peak_bytes[0]


def test_duplicate_wide_rows_yield_one_centre_per_distinct_row():
    fit = seeding.fit_batch(make_one_hot_rows(3, 1000)[np.arange(90) % 3], 5, 0)
    assert list(fit.sizes) == [30] * 3 and fit.costs.max() < 1e-20


@pytest.fixture(scope="module")
def both_ways(spark):
    """Return prepared rows with about 600 one-hot features, as both sparse vectors and dense arrays."""
    numeric_exprs = (
        f"string(randn({seed}) + id % {seed}) AS number_{seed}" for seed in (2, 3, 4)
    )
    raw_df = spark.range(0, 1500, 1, 3).selectExpr(
        "id", *numeric_exprs, "string(id % 4) AS shelf", "string(id % 600) AS brand"
    )
    preparation = Preparation.fit(raw_df, ColumnRoles(("id",), ("shelf", "brand")))
    vectors_df = preparation.vectors(raw_df, ["id"]).withColumnRenamed(
        "scaled_features", "sparse"
    )
    return checkpoint(
        vectors_df.select("id", "sparse", vector_to_array("sparse").alias("dense"))
    )


def test_iterative_pca_matches_direct_eigendecomposition(spark, sample_dir):
    scaled = brute_force.load_prepared_products(sample_dir).scaled
    points = Points.of(make_vector_df(spark, scaled).coalesce(2), "vector")
    direct_model = PrincipalAxes.fit(points)
    iterative_model = PrincipalAxes.fit(points, direct_width=0)
    assert_allclose(iterative_model.axes, direct_model.axes, rtol=0, atol=1e-9)
    assert_allclose(iterative_model.explained_shares, direct_model.explained_shares)


def test_sparse_pca_variance_projections_and_residuals_match_dense(both_ways):
    model = PrincipalAxes.fit(Points.of(both_ways, "sparse"), 3)
    result = (
        model.with_residuals(model.project(both_ways, "sparse"), "sparse")
        .drop("sparse")
        .toPandas()
    )
    vectors = np.stack(result.dense)
    axes, variance_ratios = brute_force.principal_axes(vectors, 3)
    assert_allclose(model.explained_shares, variance_ratios)
    assert_allclose(result[["pc1", "pc2", "pc3"]], vectors @ axes.T, atol=1e-7)
    centred = vectors - vectors.mean(axis=0)
    assert_allclose(
        result.residual, ((centred - centred @ axes.T @ axes) ** 2).sum(axis=1)
    )


@pytest.mark.parametrize(
    "vectors", [[[1, 2, 3, 4, 5, 6]] * 2, [[1, 0, 0, 0, 0, 7], [0, 1, 0, 0, 0, 7]]]
)
def test_iterative_pca_axes_are_orthonormal_for_rank_deficient_input(spark, vectors):
    model = PrincipalAxes.fit(
        Points.of(make_vector_df(spark, vectors), "vector"), direct_width=0
    )
    assert_allclose(model.axes @ model.axes.T, np.eye(5), atol=1e-12)
    assert_allclose(
        model.variances,
        np.linalg.eigvalsh(np.cov(np.transpose(vectors)))[::-1][:5],
        atol=1e-12,
    )


def test_eigensolver_converges_quickly_on_close_eigenvalues_or_raises(monkeypatch):
    rng, block_sizes = np.random.default_rng(0), []
    diagonal = np.concatenate(
        [[3, 2.999, 2.999, 2.9, 2.89], rng.uniform(0, 2.8, 10_000)]
    )

    def multiply(block: np.ndarray) -> np.ndarray:
        block_sizes.append(len(block))
        return block * diagonal

    initial_block = rng.normal(size=(16, len(diagonal)))
    assert_allclose(
        spectrum.compute_top_eigenpairs(multiply, initial_block, 5, 1e-6)[0],
        diagonal[:5],
    )
    power_method_iterations = np.log(1e-6) / np.log(2.8 / 2.89)
    assert len(block_sizes) < power_method_iterations / 4 and max(block_sizes) == 16
    monkeypatch.setattr(spectrum, "MAX_ROUNDS", 3)
    with pytest.raises(ArithmeticError, match="not settled"):
        spectrum.compute_top_eigenpairs(multiply, initial_block, 5, 1e-6)


def test_category_lookup_handles_arbitrary_strings_with_small_hash_buckets(spark):
    values = [
        "",
        " ",
        "A",
        "a",
        "\xe9",
        "e\u0301",
        "\U0001f600",
        "'\"\\`${x}\x00\n",
        "x" * 60_000,
    ]
    values += map(str, range(50_000))
    assert max(map(len, encoding.hash_buckets(values))) < 4 * encoding.BUCKET_VALUES
    rows = [*enumerate(values, start=1), (0, None), (0, "unseen")]
    df = create_local_dataframe(spark, rows, "number int, `a.b` string")
    assert df.where(
        f"number = {encoding.category_index_sql('a.b', values)}"
    ).count() == len(rows)


def test_wide_vectors_are_sparse_and_built_without_python_udfs_or_shuffles(spark):
    raw_df = spark.range(0, 20_000, 1, 2).selectExpr(
        "id", "string(id % 7) AS amount", "string(id % 10000) AS kind"
    )
    preparation = Preparation.fit(raw_df, ColumnRoles(("id",), ("kind",)))
    new_df = create_local_dataframe(
        spark,
        [("3", "9999"), ("5", "unseen"), ("x", "1")],
        "amount string, kind string",
    )
    seen_row, unseen_row = preparation.vectors(new_df).collect()
    assert seen_row.features == SparseVector(10_001, {0: 3, 10_000: 1})
    assert_allclose(seen_row.scaled_features.values, [1.5, 100], rtol=1e-3)
    assert list(unseen_row.scaled_features.indices) == [0]
    plan = get_physical_plan(preparation.vectors(raw_df))
    assert "Python" not in plan and "Exchange" not in plan
