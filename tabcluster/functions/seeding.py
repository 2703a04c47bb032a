"""End-to-end k-means fitting with k-means|| initialisation (Bahmani et al., 2012).

A few passes sample candidates from all vectors, with a probability that grows with the squared distance to the
existing candidates, so a small, distant cluster is almost certain to be sampled. One more pass weights each candidate
by the number of rows nearest to it. The initial centres are chosen from these weighted candidates.

Sampling is based on hashes of the vectors, and all aggregation goes through ``fold``. The same data therefore gives
the same model in any row order, whether it is distributed across a cluster or local to one task.
"""

from collections.abc import Callable, Hashable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np

from tabcluster.functions.geometry import (
    find_nearest_centres,
    splitmix64_mix,
    squared_gaps,
    squared_norms,
    hash_vectors,
)
from tabcluster.functions.lloyd import (
    MAX_ITERATIONS,
    SIZE,
    CentreSets,
    KMeansResult,
    run_lloyd,
    means,
    compute_cluster_stats,
    fill_missing_centres,
)
from tabcluster.functions.sparse import (
    SparseRows,
    Vectors,
    expanded,
    restrict_to_columns,
)

# Capped because the centres are sent to every task.
MAX_CENTRES = 100_000

# Each sampling pass selects 2 * k candidates, with this minimum.
MIN_SAMPLE_SIZE = 64
SAMPLING_PASSES = 3

# Number of k-means++ runs on the candidates; the best one provides the initial centres.
INIT_ATTEMPTS = 8

# Above this number of features, candidates are stored without their all-zero columns.
FULL_WIDTH = 2**16

# (vector width, sorted column indices, values in those columns). All other columns are 0.
Candidates = tuple[int, np.ndarray, np.ndarray]

# (target sample size, ascending sampling keys, the candidates with those keys).
CandidateSample = tuple[int, np.ndarray, Candidates]

# Takes ``summarise(vectors, group)`` and ``merge``, and returns the summaries of all batches merged by key.
AggregateFn = Callable[..., Mapping[Hashable, Any]]


@dataclass(frozen=True)
class InitLimits:
    """Limits on the driver-side selection of initial centres from the candidates. None disables a limit.

    About ``picks`` centres are selected across all attempts. Each attempt takes at most ``steps`` steps, and is then
    refined within a budget of ``distances`` distance computations. The defaults do not affect ``k`` up to 8; for a
    large ``k`` they defer refinement to the distributed passes over the data.
    """

    picks: int | None = 64
    steps: int | None = 64
    distances: int | None = 10**7


NO_INIT_LIMITS = InitLimits(None, None, None)


def aggregate_cluster_stats(fold: AggregateFn, sets: CentreSets) -> CentreSets:
    """Compute cluster statistics in one pass for centre sets keyed by ``(group, name)``, each over its own group."""
    return _aggregate_sets(fold, sets, compute_cluster_stats, np.add)


def fit_all(
    fold: AggregateFn,
    settings: Iterable[tuple[int, int]],
    max_iterations: int = MAX_ITERATIONS,
    warm_start: np.ndarray | None = None,
    effort: InitLimits = InitLimits(),
) -> dict[tuple[Hashable, tuple[int, int]], KMeansResult]:
    """Fit every ``(k, seed)`` for every group in shared passes, with the same results as fitting each separately.

    No cluster is empty, so a group with fewer than ``k`` distinct vectors gets fewer centres. Raises ValueError if a
    fit would exceed ``MAX_CENTRES``. If ``warm_start`` centres are given, every fit is also run from those, truncated
    or padded to ``k``, and the lower-cost result is kept.
    """
    plans = {
        setting: (
            min(max(MIN_SAMPLE_SIZE, 2 * setting[0]), MAX_CENTRES + 1),
            setting[1],
        )
        for setting in settings
    }
    candidates = _sample_candidates(fold, sorted(set(plans.values())))
    candidates_by_fit = {
        (group, setting): sampled
        for (group, plan), sampled in candidates.items()
        for setting in plans
        if plans[setting] == plan
    }
    if any(
        min(k, len(sampled)) > MAX_CENTRES
        for (_, (k, _)), (_, _, sampled) in candidates_by_fit.items()
    ):
        raise ValueError(f"over {MAX_CENTRES} centres, too many to send to every task")
    stats = _aggregate_sets(fold, candidates, _compute_candidate_stats, np.add)
    initial_centres = {}
    fallbacks = {}
    for (group, (k, seed)), (width, columns, sampled) in candidates_by_fit.items():
        centres = _init_centres(effort, sampled, stats[group, plans[k, seed]], k, seed)
        initial_centres[group, (k, seed)] = _expand_columns(centres, columns, width)
        # Any k distinct vectors include an unused one for reinitialising an empty cluster.
        fallbacks[group, (k, seed)] = _expand_columns(
            sampled if width <= FULL_WIDTH else sampled[:k], columns, width
        )
    if warm_start is not None:
        for (group, (k, seed)), sampled in fallbacks.items():
            initial_centres[group, (k, seed), "rival"] = fill_missing_centres(
                warm_start[:k], k, sampled
            )
    fits = run_lloyd(
        partial(aggregate_cluster_stats, fold),
        initial_centres,
        max_iterations,
        spares={key: fallbacks[key[:2]] for key in initial_centres},
    )
    fit_pairs = {
        key: (fits[key], fits.get((*key, "rival"), fits[key])) for key in fallbacks
    }
    return {
        key: min(pair, key=lambda fit: fit.costs.sum())
        for key, pair in fit_pairs.items()
    }


def fit_batch(vectors: Vectors, k: int, seed: int) -> KMeansResult:
    """Fit k-means on one in-memory batch, using the same algorithm as ``fit_all``."""
    return fit_all(lambda summarise, merge: summarise(vectors, None), [(k, seed)])[
        None, (k, seed)
    ]


def _aggregate_sets(
    fold: AggregateFn, sets: Mapping[tuple, Any], summarise: Callable, merge: Callable
) -> dict[tuple, Any]:
    """Summarise each group's vectors against every entry of ``sets`` for that group, in one pass."""
    by_group: dict[Hashable, dict] = {}
    for index, ((group, *_), value) in enumerate(sets.items()):
        by_group.setdefault(group, {})[index] = value

    def summarise_group(vectors: np.ndarray, group: Hashable) -> dict[int, Any]:
        return {
            index: summarise(vectors, value)
            for index, value in by_group.get(group, {}).items()
        }

    summaries = fold(summarise_group, merge) if sets else {}
    return {
        key: summaries[index] for index, key in enumerate(sets) if index in summaries
    }


def _sample_candidates(
    fold: AggregateFn, plans: list[tuple[int, int]]
) -> dict[tuple, Candidates]:
    """Sample distinct vectors for each group and ``(sample_size, seed)`` plan. Later passes skip exhausted groups."""
    samples = fold(
        lambda vectors, group: {
            (group, plan): _sample_batch(vectors, (*plan, None)) for plan in plans
        },
        _merge_candidate_samples,
    )
    candidates = {key: sampled for key, (_, _, sampled) in samples.items()}
    for _ in range(SAMPLING_PASSES - 1):
        active = [
            key
            for key, (sample_size, sampling_keys, _) in samples.items()
            if len(sampling_keys) == sample_size
        ]
        samples = _aggregate_sets(
            fold,
            {key: (*key[1], candidates[key]) for key in active},
            _sample_batch,
            _merge_candidate_samples,
        )
        candidates |= {
            key: _stack_candidates(candidates[key], sampled)
            for key, (_, _, sampled) in samples.items()
        }
    return candidates


def _sample_batch(
    vectors: Vectors, plan: tuple[int, int, Candidates | None]
) -> CandidateSample:
    """Take a weighted sample using exponential keys whose rate is the squared distance to the nearest candidate."""
    sample_size, seed, existing = plan
    salt = np.random.SeedSequence(
        [seed % 2**64, 0 if existing is None else len(existing[2])]
    ).generate_state(1, np.uint64)
    sampling_keys = -np.log1p(
        -(splitmix64_mix(hash_vectors(vectors) ^ salt) >> 11).astype(np.float64) / 2**53
    )
    if existing is not None:
        _, columns, sampled = existing
        projected, residual_sq_norms = restrict_to_columns(vectors, columns)
        sq_distances = (
            squared_gaps(projected, sampled, find_nearest_centres(projected, sampled))
            + residual_sq_norms
        )
        vectors = vectors[sq_distances > 0]
        sampling_keys = sampling_keys[sq_distances > 0] / sq_distances[sq_distances > 0]
    sampling_keys, rows = np.unique(sampling_keys, return_index=True)
    return (
        sample_size,
        sampling_keys[:sample_size],
        _compress_candidates(
            vectors.shape[1], np.arange(vectors.shape[1]), vectors[rows[:sample_size]]
        ),
    )


def _merge_candidate_samples(
    left: CandidateSample, right: CandidateSample
) -> CandidateSample:
    sample_size, (width, columns, sampled) = left[0], _stack_candidates(
        left[2], right[2]
    )
    sampling_keys, rows = np.unique(
        np.concatenate([left[1], right[1]]), return_index=True
    )
    return (
        sample_size,
        sampling_keys[:sample_size],
        _compress_candidates(width, columns, sampled[rows[:sample_size]]),
    )


def _compute_candidate_stats(vectors: Vectors, candidates: Candidates) -> np.ndarray:
    """Compute cluster statistics in the candidates' columns. Other columns add the same distance to every candidate."""
    _, columns, sampled = candidates
    return compute_cluster_stats(restrict_to_columns(vectors, columns)[0], sampled)


def _compress_candidates(
    width: int, columns: np.ndarray, sampled: Vectors
) -> Candidates:
    """Pack vectors as candidates. The first column is always kept, so even all-zero vectors have one column."""
    if width <= FULL_WIDTH:
        return width, columns, expanded(sampled)
    used = (
        sampled.columns[sampled.values != 0]
        if isinstance(sampled, SparseRows)
        else np.flatnonzero(sampled.any(axis=0))
    )
    used = np.union1d(used, [0])
    return width, columns[used], expanded(restrict_to_columns(sampled, used)[0])


def _stack_candidates(upper: Candidates, lower: Candidates) -> Candidates:
    columns = np.union1d(upper[1], lower[1])
    parts = [
        _expand_columns(values, np.searchsorted(columns, part_columns), len(columns))
        for _, part_columns, values in (upper, lower)
    ]
    return upper[0], columns, np.vstack(parts)


def _expand_columns(values: np.ndarray, columns: np.ndarray, width: int) -> np.ndarray:
    if len(columns) == width:
        return values
    matrix = np.zeros((len(values), width))
    matrix[:, columns] = values
    return matrix


def _init_centres(
    effort: InitLimits, candidates: np.ndarray, stats: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Cluster the candidates, each represented by the mean of its assigned rows and weighted by their count."""
    if len(candidates) <= k:
        return candidates
    # Round the means: their low bits depend on summation order and must not affect the selection.
    mantissas, exponents = np.frexp(means(stats, candidates))
    points = np.ldexp(np.round(mantissas * 2**32), exponents - 32)
    weights = stats[:, SIZE]
    if points.shape[1] <= len(points):
        return fill_missing_centres(
            _select_best_centres(effort, points, weights, k, seed), k, candidates
        )
    # n points span at most n dimensions, so cluster high-dimensional points in that subspace.
    basis, coordinates = np.linalg.qr(points.T)
    return fill_missing_centres(
        _select_best_centres(effort, coordinates.T.copy(), weights, k, seed) @ basis.T,
        k,
        candidates,
    )


def _select_best_centres(
    effort: InitLimits, points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Run k-means several times on a small weighted set and return the non-empty centres of the lowest-cost run."""

    def compute_stats(sets: CentreSets) -> CentreSets:
        return {
            key: compute_cluster_stats(points, centres, weights=weights)
            for key, centres in sets.items()
        }

    rng = np.random.default_rng(seed % 2**64)
    attempts = (
        INIT_ATTEMPTS
        if effort.picks is None
        else np.clip(effort.picks // k, 1, INIT_ATTEMPTS)
    )
    initial_centres = {
        attempt: _greedy_kmeans_plus_plus(points, weights, k, effort.steps or k, rng)
        for attempt in range(attempts)
    }
    iteration_budget = (
        MAX_ITERATIONS
        if effort.distances is None
        else effort.distances // (k * len(points))
    )
    fits = run_lloyd(
        compute_stats, initial_centres, min(MAX_ITERATIONS, iteration_budget)
    )
    best = min(fits.values(), key=lambda fit: fit.costs.sum())
    return best.centres[best.sizes > 0]


def _greedy_kmeans_plus_plus(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    steps: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Select up to ``k`` weighted points by greedy k-means++ (Arthur and Vassilvitskii, 2007), a few per step."""
    selected = [rng.choice(len(points), p=weights / weights.sum())]
    costs = weights * squared_norms(points - points[selected[0]])
    per_step = -(-k // steps)
    while len(selected) < k and costs.any():
        probabilities = costs / costs.sum()
        size, num_trials = min(
            per_step, k - len(selected), np.count_nonzero(probabilities)
        ), -(-(2 + int(np.log(k))) // per_step)
        trials = [
            rng.choice(len(points), size, replace=False, p=probabilities)
            for _ in range(num_trials)
        ]
        trial_sq_distances = (
            squared_norms(
                points - points[trial[find_nearest_centres(points, points[trial])]]
            )
            for trial in trials
        )
        trial_costs = [
            np.minimum(costs, weights * sq_distances)
            for sq_distances in trial_sq_distances
        ]
        best = np.argmin([point_costs.sum() for point_costs in trial_costs])
        selected.extend(trials[best])
        costs = trial_costs[best]
    return points[selected]
