"""Tests for k-means, Gaussian mixtures, silhouette scores and PCA on data with known structure."""

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from pyspark.ml import clustering as mllib
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors

from tabcluster.functions.batches import to_arrow
from tabcluster.functions.columns import create_local_dataframe
from tabcluster.operators import points, projection, subclusters
from tabcluster.operators.kmeans import Centres, KMeans, Setting
from tabcluster.operators.mixture import GaussianMixture
from tabcluster.operators.points import Points
from tabcluster.plans.long_fit import fit_resumably
from tabcluster.sources.files import CommitLog
from tests import brute_force
from tests.support import make_vector_df

CORNERS = [[0, 0], [0, 2], [10, 0], [10, 2]]


def make_blobs(num_rows: int, stddev: float = 1.0) -> np.ndarray:
    """Generate Gaussian blobs, with row ``i`` centred on corner ``i % 4`` of a square of side 20."""
    corners = np.array([[0, 0], [0, 20], [20, 0], [20, 20]])
    return corners[np.arange(num_rows) % 4] + np.random.default_rng(0).normal(
        0, stddev, (num_rows, 2)
    )


def test_fit_is_independent_of_partitioning_and_merge_fan_in(spark, monkeypatch):
    df = make_vector_df(spark, make_blobs(6000, 5))
    expected = KMeans(4, vector="vector").fit(df.coalesce(1)).summary
    monkeypatch.setattr(points, "FAN_IN", 2)
    assert_allclose(
        KMeans(4, vector="vector").fit(df.repartition(7)).summary.centres,
        expected.centres,
    )


@pytest.mark.parametrize("draw", [0, 1])
def test_small_distant_clusters_get_their_own_centres(spark, draw):
    rng = np.random.default_rng(draw)
    centres = np.array([[0, 0], [10, 0], [0, 10], [300, 0], [0, -300], [-200, 200]])
    vectors = np.repeat(centres, [70_000] * 3 + [10] * 3, axis=0) + rng.normal(
        0, 0.1, (210_030, 2)
    )
    df = spark.createDataFrame(pa.table({"vector": to_arrow(rng.permutation(vectors))}))
    fit = KMeans(6, draw, vector="vector").fit(df).summary
    assert sorted(fit.sizes) == [10] * 3 + [
        70_000
    ] * 3 and fit.costs.sum() <= brute_force.cost(vectors, centres)


def test_bytes_collected_to_driver_are_independent_of_partition_count(
    spark, monkeypatch
):
    df = make_vector_df(spark, make_blobs(200))
    collected_bytes = []
    original_collect = type(df).collect

    def collect_and_count_bytes(states_df):
        rows = original_collect(states_df)
        collected_bytes[-1] += sum(len(row.state or b"") for row in rows)
        return rows

    monkeypatch.setattr(type(df), "collect", collect_and_count_bytes)
    incompressible = np.random.default_rng(0).integers(2**55, size=100_000)
    for num_partitions in (2, 9):
        collected_bytes.append(0)
        with Points.of(df.repartition(num_partitions), "vector").cached() as cached:
            sums = cached.fold(
                lambda vectors, _: {key: incompressible * len(vectors) for key in "abc"}
            )
        assert sorted(sums) == list("abc") and all(
            (values == 200 * incompressible).all() for values in sums.values()
        )
    assert collected_bytes[0] == collected_bytes[1] < 2_500_000


def test_cached_points_survive_eviction_and_unpersist_on_exit(spark):
    def get_persistent_rdds():
        return dict(spark.sparkContext._jsc.getPersistentRDDs())

    existing_rdd_ids = get_persistent_rdds().keys()
    with Points.of(make_vector_df(spark, CORNERS), "vector").cached() as cached:
        for _ in range(2):
            assert list(
                cached.fold(lambda vectors, group: {group: vectors.sum(axis=0)})[None]
            ) == [20, 4]
            for rdd_id in get_persistent_rdds().keys() - existing_rdd_ids:
                get_persistent_rdds()[rdd_id].unpersist(True)
    assert get_persistent_rdds().keys() <= existing_rdd_ids


def test_supports_mixed_sparse_and_dense_vectors(spark):
    vectors = [Vectors.sparse(2, {1: 4.0}), Vectors.dense(3, 2), Vectors.sparse(2, {})]
    df = spark.createDataFrame([(vector,) for vector in vectors], ["v"])
    assert_allclose(
        projection.Covariance.of(Points.of(df.coalesce(1), "v")).mean, [1, 2]
    )


@pytest.mark.parametrize(
    ("vectors", "message"),
    [([[1], [1, 2]], "equally long"), ([[1], [np.nan]], "finite")],
)
def test_rejects_malformed_vectors(spark, vectors, message):
    with pytest.raises(Exception, match=message):
        KMeans(vector="vector").fit(make_vector_df(spark, vectors).coalesce(1))


@pytest.mark.parametrize("method", ["lloyd", "mllib"])
def test_centre_count_is_capped_at_distinct_point_count(spark, method):
    df = make_vector_df(spark, [[1]] * 50 + [[2]])
    model = KMeans(4, vector="vector", method=method)
    assert sorted(model.fit(df).summary.sizes) == [1, 50]
    assert list(model.fit(df.where("id < 50"), force=True).summary.sizes) == [50]


def test_kmeans_validation_and_persistence(spark, tmp_path):
    df = make_vector_df(spark, CORNERS)
    path = str(tmp_path / "model")
    model = KMeans(vector="vector")
    assert model.setting == (2, 42)
    for k in (1, "3", 2.5):
        with pytest.raises(ValueError, match="at least 2"):
            KMeans(k)
    for call_before_fit in (
        lambda: model.transform(df),
        lambda: model.save(spark, path),
    ):
        with pytest.raises(RuntimeError, match="not fitted"):
            call_before_fit()
    with pytest.raises(ValueError, match="no usable rows"):
        model.fit(df.where("id < 0"))
    with pytest.raises(FileNotFoundError):
        KMeans.load(spark, path)

    model.fit(df).save(spark, path)
    with pytest.raises(RuntimeError, match="already fitted"):
        model.fit(df)
    model.fit(df.where("id < 2"), force=True)
    with pytest.raises(FileExistsError):
        model.save(spark, path)
    model.save(spark, path, overwrite=True)
    loaded = KMeans.load(spark, path)
    assert (
        loaded.parameters == model.parameters
        and sorted(loaded.summary.centres.tolist()) == CORNERS[:2]
    )
    mllib_model = mllib.KMeansModel.load(path)
    assert_allclose(mllib_model.clusterCenters(), loaded.summary.centres)
    ml_vector_df = df.withColumn("vector", array_to_vector("vector"))
    assert (
        mllib_model.transform(ml_vector_df).collect()
        == loaded.transform(ml_vector_df).collect()
    )


@pytest.mark.parametrize("interleaved", [1, subclusters.MAX_INTERLEAVED_GROUPS])
def test_per_group_kmeans_agrees_between_distributed_and_single_task_fits(
    spark, monkeypatch, interleaved
):
    monkeypatch.setattr(subclusters, "MAX_INTERLEAVED_GROUPS", interleaved)
    monkeypatch.setattr(subclusters, "GROUPS_PER_PASS", 2 * interleaved)
    vectors = make_blobs(903, 3)
    kinds = (
        [None] * 400 + ["large"] * 300 + ["equal"] * 150 + ["small"] * 52 + ["single"]
    )
    vectors[700:850] = 1
    df = create_local_dataframe(
        spark,
        zip(range(903), kinds, vectors.tolist()),
        "id bigint, kind string, vector array<double>",
    )
    result = subclusters.kmeans_per_group(
        df, "vector", "kind", task_rows=100
    ).toPandas()
    assert sorted(result.id) == list(range(903))
    single_task = subclusters.kmeans_per_group(
        df.coalesce(1), "vector", "kind"
    ).toPandas()
    assert dict(zip(result.id, result.prediction)) == dict(
        zip(single_task.id, single_task.prediction)
    )
    for kind, rows in result.groupby("kind", dropna=False):
        assert set(rows.group_rows) == {len(rows)}
        assert set(rows.prediction) == ({0} if kind in ("equal", "single") else {0, 1})
        assert (
            brute_force.nearest_centroid_agreement(
                vectors[rows.id], rows.prediction.to_numpy()
            )
            == 1
        )


def test_mixture_recovers_known_gaussians_and_is_uncertain_at_boundary(spark):
    mixture = GaussianMixture.fit(
        Points.of(make_vector_df(spark, make_blobs(4000, 3) * [1, 2]), "vector"),
        Setting(4),
    )
    assert_allclose(mixture.weights, 0.25, atol=0.01)
    assert_allclose(
        mixture.covariances, np.tile(np.diag([9, 36]), (4, 1, 1)), rtol=0.1, atol=1.5
    )
    held_out_df = make_vector_df(spark, [[0, 0], [0, 40], [20, 0], [20, 40], [10, 0]])
    *corners, midpoint = mixture.transform(held_out_df, "vector").collect()
    assert (
        len({row.segment for row in corners}) == 4
        and max(row.uncertainty for row in corners) < 1e-6
    )
    assert midpoint.uncertainty > 0.2


def test_resumed_fit_skips_completed_iterations(spark, tmp_path):
    df = make_vector_df(spark, make_blobs(40))
    path = str(tmp_path / "fit")
    with pytest.raises(FileNotFoundError):
        fit_resumably(df, "vector", path, 2)
    _, initial_history = fit_resumably(
        df, "vector", path, 2, Centres.numbered(np.array(CORNERS))
    )
    _, full_history = fit_resumably(df, "vector", path, 3)
    assert (
        full_history[:2] == initial_history
        and CommitLog(spark, path).length() == len(full_history) == 3
    )


def test_pca_requires_enough_features_and_rows(spark):
    with pytest.raises(ValueError, match="5 components need as many features"):
        projection.PrincipalAxes.fit(
            Points.of(make_vector_df(spark, CORNERS), "vector")
        )
    with pytest.raises(ValueError, match="at least 2 rows"):
        projection.PrincipalAxes.fit(
            Points.of(make_vector_df(spark, CORNERS[:1]), "vector"), 2
        )


def test_value_at_threshold_is_neither_outlier_nor_inlier(spark):
    projected_df = create_local_dataframe(spark, [(1.0,), (1.5,), (2.0,)], "pc1 double")
    assert projection.count_outliers(projected_df).collect() == [(3, 1, 1)]
    assert projection.drop_outliers(projected_df).collect() == [(1.0,)]
