"""Property-based tests for the per-batch numerical routines."""

from functools import partial, reduce
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from numpy.testing import assert_allclose, assert_array_equal

from tabcluster.functions import geometry, lloyd, seeding
from tabcluster.functions.matching import solve_linear_assignment
from tests import brute_force

deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def lattices(max_rows: int = 40):
    """Return a strategy for points with small integer coordinates, so that duplicates and ties are common."""
    return arrays(
        float,
        st.tuples(st.integers(2, max_rows), st.just(3)),
        elements=st.integers(-3, 3),
    )


@deterministic_settings
@given(lattices(), lattices(8), st.sampled_from([0, 0.1, 1e9]))
def test_nearest_centre_breaks_ties_by_lowest_index_at_any_offset(
    vectors, centres, offset
):
    vectors = vectors + offset
    centres = centres + offset
    assert_array_equal(
        geometry.find_nearest_centres(vectors, centres),
        brute_force.sq_distances(vectors, centres).argmin(axis=1),
    )


@deterministic_settings
@given(lattices())
def test_merged_moments_match_full_dataset(vectors):
    partial_moments = (
        geometry.compute_moments(half + 1e6, full=True)
        for half in np.array_split(vectors, 2)
    )
    count, mean, scatter = geometry.merge_moments(*partial_moments)
    assert_allclose(mean, vectors.mean(axis=0) + 1e6)
    assert_allclose(scatter / (count - 1), np.cov(vectors.T), atol=1e-8)


@deterministic_settings
@given(lattices())
def test_distinct_sample_is_independent_of_order_and_batching(vectors):
    samples = (
        geometry.distinct_sample(batch, 5) for batch in np.array_split(vectors[::-1], 2)
    )
    _, merged = reduce(partial(geometry.merge_samples, size=5), samples)
    assert_array_equal(merged, geometry.distinct_sample(vectors, 5)[1])
    assert (
        len(np.unique(merged, axis=0))
        == len(merged)
        == min(5, len(np.unique(vectors, axis=0)))
    )


@deterministic_settings
@given(lattices(), st.integers(2, 9), st.integers(-(10**18), 10**18))
def test_every_centre_is_used_given_enough_distinct_points(vectors, k, seed):
    distinct = np.unique(vectors, axis=0)
    centres = seeding.fit_batch(vectors, k, seed).centres
    assert (
        len(set(geometry.find_nearest_centres(vectors, centres)))
        == len(centres)
        == min(k, len(distinct))
    )


@pytest.mark.parametrize(("k", "excess"), [(8, 0), (150, 0.1)])
def test_init_limits_keep_cost_within_tolerance_and_unchanged_for_small_k(k, excess):
    vectors = np.random.default_rng(0).normal(size=(5000, 4))
    limited, unlimited = (
        seeding.fit_all(
            lambda summarise, _: summarise(vectors, None), [(k, 0)], effort=limits
        )[None, (k, 0)]
        for limits in (seeding.InitLimits(), seeding.NO_INIT_LIMITS)
    )
    assert (
        limited.costs.sum() == pytest.approx(unlimited.costs.sum(), rel=excess)
        and len(unlimited.centres) == k
    )


def test_too_many_centres_raises_instead_of_truncating(monkeypatch):
    monkeypatch.setattr(seeding, "MAX_CENTRES", 100)
    vectors = np.arange(150.0)[:, None]
    with pytest.raises(ValueError, match="over 100 centres"):
        seeding.fit_batch(vectors, 101, 0)
    assert len(seeding.fit_batch(vectors, 100, 0).centres) == 100
    assert len(seeding.fit_batch(vectors[:100], 999, 0).centres) == 100


@deterministic_settings
@given(st.integers(1, 5), st.integers(0, 2), st.integers(0, 999))
def test_linear_assignment_is_optimal(num_rows, extra_cols, seed):
    gains = np.random.default_rng(seed).integers(
        9, size=(num_rows, num_rows + extra_cols)
    )
    assignment = solve_linear_assignment(gains)
    max_gain = max(
        gains[range(num_rows), cols].sum()
        for cols in permutations(range(num_rows + extra_cols), num_rows)
    )
    assert (
        len(set(assignment)) == num_rows
        and gains[range(num_rows), assignment].sum() == max_gain
    )


def test_empty_cluster_keeps_its_centre_unless_reseeded():
    vectors = np.array([[0.0], [1.0], [10.0]])
    initial_centres = {"set": np.array([[5.0], [99.0]])}

    def compute_stats(centre_sets):
        return {
            name: lloyd.compute_cluster_stats(vectors, centres)
            for name, centres in centre_sets.items()
        }

    assert_allclose(
        lloyd.run_lloyd(compute_stats, initial_centres)["set"].centres, [[11 / 3], [99]]
    )
    reseeded = lloyd.run_lloyd(compute_stats, initial_centres, spares={"set": vectors})[
        "set"
    ]
    assert sorted(zip(reseeded.centres[:, 0], reseeded.sizes)) == [(0.5, 2), (10, 1)]
