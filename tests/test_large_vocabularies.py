"""Tests for high-cardinality categorical columns with hundreds of thousands of distinct values."""

import tracemalloc

import numpy as np
import pytest
from numpy.testing import assert_allclose

from tabcluster.functions import seeding
from tabcluster.operators.preparation import Preparation
from tabcluster.roles import ColumnRoles
from tests.support import get_physical_plan
from tests.test_sparse import make_one_hot_rows


def test_large_vocabulary_is_fully_encoded_and_saved(spark, tmp_path):
    num_rows = 110_000
    raw_df = spark.range(num_rows + 1).selectExpr(
        "string(id % 7) AS energy", "format_string('é%06d', id) AS brand"
    )
    preparation = Preparation.fit(
        raw_df.where(f"brand != 'é{num_rows}'"), ColumnRoles(categorical=("brand",))
    )
    points_df = preparation.with_points(raw_df)
    one_hot_df = points_df.selectExpr(
        "brand",
        "scaled_features.indices[1] AS place",
        "scaled_features.values[1] AS value",
    )
    actual = one_hot_df.toArrow().sort_by("brand")
    assert actual["place"].to_pylist() == [*range(1, num_rows + 1), 1]
    assert_allclose(actual["value"], [num_rows**0.5] * num_rows + [0])
    assert (
        points_df.columns == [*raw_df.columns, "scaled_features"]
        and len(get_physical_plan(points_df)) < 20_000
    )

    preparation.save(spark, str(tmp_path / "model"))
    assert (
        Preparation.load(spark, str(tmp_path / "model")).vocabularies
        == preparation.vocabularies
    )


def test_seeding_does_not_densify_high_dimensional_candidates():
    vectors = make_one_hot_rows(2000, 200_000)
    tracemalloc.start()
    fit = seeding.fit_batch(vectors, 4, 42)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert fit.sizes.tolist() == [500] * 4 and peak_bytes < 80 * 2**20
    assert_allclose(fit.sizes @ fit.centres, vectors.column_sums(vectors.values))


@pytest.mark.parametrize("is_dense", [False, True])
def test_pruning_unused_columns_preserves_clusters(monkeypatch, is_dense):
    vectors = make_one_hot_rows(600, 900)
    expected = seeding.fit_batch(vectors, 4, 42)
    monkeypatch.setattr(seeding, "FULL_WIDTH", 10)
    actual = seeding.fit_batch(vectors.expanded() if is_dense else vectors, 4, 42)
    assert_allclose(
        np.unique(actual.centres, axis=0), np.unique(expected.centres, axis=0)
    )
    assert seeding.fit_batch(np.zeros((5, 20)), 4, 42).sizes.tolist() == [5]
