"""Test the clustering queries against brute-force references and general clustering invariants."""

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from tabcluster.food import PANEL_WIDTH
from tabcluster.queries import clustering, storage
from tabcluster.queries.inputs import products
from tests import brute_force


def extract_centres(pdf) -> np.ndarray:
    return (
        pdf.sort_values(["prediction", "reading_no"])
        .coordinate.to_numpy()
        .reshape(-1, PANEL_WIDTH)
    )


def run_panel_query(query, spark, folder):
    ids, vectors = brute_force.load_panels(folder)
    result = query(spark, folder).toPandas().sort_values("panel_id", ignore_index=True)
    assert_array_equal(result.panel_id, ids)
    return result, vectors


def assert_converged(vectors, centres):
    assert brute_force.cost(
        vectors, brute_force.moved(vectors, centres)
    ) >= 0.98 * brute_force.cost(vectors, centres)


def test_kmeans_fit_reports_cluster_sizes_and_costs(spark, folder):
    _, vectors = brute_force.load_panels(folder)
    result = clustering.kmeans_fit(spark, folder).toPandas()
    distances = brute_force.sq_distances(vectors, extract_centres(result))
    per_centre = result.groupby("prediction").first()
    assert list(per_centre.index) == [0, 1, 2, 3] and per_centre.members.all()
    assert_array_equal(per_centre.members, np.bincount(distances.argmin(axis=1)))
    assert_allclose(
        per_centre.cost,
        np.bincount(distances.argmin(axis=1), distances.min(axis=1)),
        atol=1e-12,
    )
    assert_converged(vectors, extract_centres(result))
    assert_allclose(
        extract_centres(storage.model_save(spark, folder).toPandas()),
        extract_centres(result),
    )


def test_refined_centres_match_reference_lloyd_iterations(spark, folder):
    _, vectors = brute_force.load_panels(folder)
    result = (
        clustering.kmeans_refine_centres(spark, folder)
        .toPandas()
        .sort_values(["centre_id", "reading_no"])
    )
    assert result.set_name.nunique() == 8
    for set_name, group in result.groupby("set_name"):
        ids, centres = brute_force.load_centre_set(folder, set_name)
        for iterations in range(1, 21):
            prev_centres = centres
            centres = brute_force.moved(vectors, centres)
            if np.linalg.norm(centres - prev_centres, axis=1).max() <= 1e-4:
                break
        cluster_sizes = np.bincount(
            brute_force.sq_distances(vectors, centres).argmin(axis=1),
            minlength=len(ids),
        )
        assert_array_equal(group.centre_id, np.repeat(ids, PANEL_WIDTH))
        assert_allclose(group.coordinate, centres.ravel(), atol=1e-12)
        assert_array_equal(group.members, np.repeat(cluster_sizes, PANEL_WIDTH))
        assert set(group["rounds"]) == {iterations}


def test_resumed_fit_matches_uninterrupted_fit(spark, folder):
    (_, vectors), (_, centres) = brute_force.load_panels(
        folder
    ), brute_force.load_centre_set(folder, "k9")
    expected, labels = [], -1
    for iteration in range(1, 21):
        prev_labels = labels
        labels = brute_force.sq_distances(vectors, centres).argmin(axis=1)
        expected.append(
            (
                iteration,
                brute_force.cost(vectors, centres),
                (labels != prev_labels).sum(),
                len(set(labels)),
            )
        )
        centres = brute_force.moved(vectors, centres)
    assert_allclose(
        sorted(clustering.kmeans_resume_trace(spark, folder).collect()),
        expected,
        rtol=1e-9,
    )


def test_best_restart_has_lowest_cost(spark, folder):
    _, vectors = brute_force.load_panels(folder)
    result = clustering.kmeans_best_restart(spark, folder).toPandas()
    for _, group in result.groupby("seed"):
        assert_allclose(
            group.total_cost, brute_force.cost(vectors, extract_centres(group))
        )
        assert_converged(vectors, extract_centres(group))
    per_seed = result.groupby("seed").first()
    assert list(per_seed.index) == [42, 43, 44, 45, 46]
    assert list(per_seed.total_cost[per_seed.is_best]) == [per_seed.total_cost.min()]


def assert_well_split(vectors, labels):
    assert set(labels) == ({0, 1} if np.ptp(vectors, axis=0).any() else {0})
    assert brute_force.nearest_centroid_agreement(vectors, labels.to_numpy()) >= 0.95


def test_food_groups_are_clustered_independently(spark, folder):
    result, vectors = run_panel_query(clustering.kmeans_per_food_group, spark, folder)
    food_group_by_panel = {
        row["panel_id"]: row["food_group"]
        for row in brute_force.table(folder, "nutrient_panels")
    }
    assert list(result.food_group) == [
        food_group_by_panel[panel_id] for panel_id in result.panel_id
    ]
    for _, group in result.groupby("food_group", dropna=False):
        assert set(group.group_panels) == {len(group)}
        assert_well_split(vectors[group.index], group.prediction)


def test_divisive_levels_are_nested_splits(spark, folder):
    result, vectors = run_panel_query(clustering.divisive_clusters, spark, folder)
    result["level_0"] = 0
    for level in range(3):
        for parent, group in result.groupby(f"level_{level}"):
            assert_well_split(
                vectors[group.index], group[f"level_{level + 1}"] - 2 * parent
            )


def test_memberships_sum_to_one_and_explain_most_variance(spark, folder):
    result, vectors = run_panel_query(clustering.mixture_memberships, spark, folder)
    memberships = result.filter(like="membership_").to_numpy()
    assert memberships.shape[1] == 4 and memberships.min() >= 0
    assert_allclose(memberships.sum(axis=1), 1)
    assert_array_equal(result.segment, memberships.argmax(axis=1))
    assert_allclose(result.uncertainty, 1 - memberships.max(axis=1))
    means = memberships.T @ vectors / memberships.sum(axis=0)[:, None]
    weighted_cost = (memberships * brute_force.sq_distances(vectors, means)).sum()
    assert weighted_cost < 0.5 * brute_force.cost(vectors, [vectors.mean(axis=0)])


def test_reloaded_model_gives_same_predictions(spark, folder):
    result, vectors = run_panel_query(storage.model_save_and_reload, spark, folder)
    assert result.agrees.all() and result.prediction.equals(result.reloaded_prediction)
    assert_well_split(vectors, result.prediction)


def test_k_sweep_silhouettes_match_brute_force(spark, folder):
    prepared = brute_force.load_prepared_products(folder)
    result = clustering.silhouette_k_sweep(spark, folder).toPandas()
    assert set(result.k) == set(range(2, 10))
    for k, group in result.groupby("k"):
        centres = group.pivot(
            index="prediction", columns="feature", values="coordinate"
        )[prepared.names].to_numpy()
        labels = brute_force.sq_distances(prepared.scaled, centres).argmin(axis=1)
        assert (
            len(set(labels)) == k
            and brute_force.nearest_centroid_agreement(prepared.scaled, labels) >= 0.95
        )
        assert_array_equal(
            group.groupby("prediction").members.first(), np.bincount(labels)
        )
        assert_allclose(
            group.silhouette, brute_force.silhouettes(prepared.scaled, labels).mean()
        )


@pytest.mark.parametrize(
    "query", [clustering.kmeans_fit_predict, clustering.kmeans_on_components]
)
def test_product_clustering_converges_in_its_feature_space(
    spark, folder, tmp_path, query
):
    raw_rows = [
        row | {"code": f"{index:07d}"}
        for index, row in enumerate(brute_force.table(folder, "food_products"))
    ]
    spark.createDataFrame(raw_rows, products(spark, folder).schema).write.parquet(
        f"{tmp_path}/food_products.parquet"
    )
    prepared = brute_force.PreparedDataset(raw_rows)
    features = prepared.scaled
    if query is clustering.kmeans_on_components:
        features = np.column_stack(
            [
                (features * axis).sum(axis=1)
                for axis in brute_force.principal_axes(features)[0]
            ]
        )
    result = query(spark, str(tmp_path)).toPandas().sort_values("code")
    assert list(result.code) == [row["code"] for row in prepared.rows]
    assert set(result.prediction) == {0, 1, 2, 3}
    assert (
        brute_force.nearest_centroid_agreement(features, result.prediction.to_numpy())
        >= 0.95
    )


def test_blend_memberships_are_soft_assignments(spark, sample_dir):
    result = clustering.blend_memberships(spark, sample_dir).toPandas()
    assert result.panel_id.is_unique and np.allclose(
        result.filter(like="membership_").sum(axis=1), 1
    )
    assert (result.uncertainty > 0.05).any()


def test_experiment_batch_validates_and_runs_requests(spark, awkward_dir):
    prepared = brute_force.load_prepared_products(awkward_dir)
    row_count = len(prepared.rows)
    distinct_count = len(np.unique(prepared.scaled, axis=0))
    result = sorted(storage.experiment_batch(spark, awkward_dir).collect())
    statuses = "replaced done bad_k done bad_name bad_name bad_name bad_k bad_k bad_state bad_state done"
    assert [row.status for row in result] == statuses.split()
    assert result[1][2:] == ("experiments.test", 3, row_count, 3)
    assert result[3][2:] == (
        "experiments.select",
        999_999_999,
        row_count,
        distinct_count,
    )
    assert result[-1][2:] == (f"experiments.{'n' * 300}", 2, row_count, 2)
    assert {row[2:] for row in result if row.status != "done"} == {(None,) * 4}
