"""Lloyd's algorithm for k-means: per-batch cluster statistics and centre updates."""

from collections.abc import Callable, Hashable, Mapping
from typing import NamedTuple

import numpy as np

from tabcluster.functions.geometry import find_nearest_centres, squared_norms
from tabcluster.functions.sparse import SparseRows, Vectors

MAX_ITERATIONS = 20
TOLERANCE = 1e-4

# Columns of the statistics matrix (one row per cluster): vector count, sum of squared distances, and vector sum.
SIZE, COST, SUM = 0, 1, slice(2, None)

CentreSets = Mapping[Hashable, np.ndarray]


class KMeansResult(NamedTuple):
    """Final centres, per-cluster sizes and costs, and the iteration count."""

    centres: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray
    iterations: int


def compute_cluster_stats(
    vectors: Vectors,
    centres: np.ndarray,
    labels: np.ndarray | None = None,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    """Aggregate a batch into weighted statistics by nearest centre. Results are additive across batches."""
    labels = find_nearest_centres(vectors, centres) if labels is None else labels
    weights = np.ones(len(vectors)) if weights is None else weights
    k, n_features = centres.shape
    stats = np.empty((k, n_features + 2))
    stats[:, SIZE] = np.bincount(labels, weights, k)
    if isinstance(vectors, SparseRows):
        stats[:, COST] = np.bincount(
            labels, weights * vectors.squared_gaps(centres, labels), k
        )
        stats[:, SUM] = vectors.sums_by_label(labels, weights, k)
        return stats
    residuals = centres[labels]
    residuals -= vectors
    stats[:, COST] = np.bincount(
        labels, weights * np.einsum("ij,ij->i", residuals, residuals), k
    )
    if k <= 32:
        stats[:, SUM] = ((labels == np.arange(k)[:, None]) * weights) @ vectors
    else:
        stats[:, SUM] = np.transpose(
            [np.bincount(labels, weights * values, k) for values in vectors.T]
        )
    return stats


def means(stats: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the mean vector of each cluster. Empty clusters keep their current centre."""
    sizes = stats[:, [SIZE]]
    return np.where(sizes > 0, stats[:, SUM] / np.maximum(sizes, 1), centres)


def run_lloyd(
    compute_stats: Callable[[CentreSets], CentreSets],
    initial_centres: CentreSets,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
    spares: CentreSets | None = None,
) -> dict[Hashable, KMeansResult]:
    """Run Lloyd's algorithm on several sets of centres at once; ``compute_stats`` handles all sets in one pass.

    Each set converges independently, once no centre moves more than ``tolerance``. If ``spares`` provides distinct
    candidate data points for each set, empty clusters are reinitialized from those points.
    """
    active = dict(initial_centres)
    iterations = dict.fromkeys(initial_centres, 0)
    shifts = dict.fromkeys(initial_centres, np.inf)
    fits = {}
    while active:
        stats_by_key = compute_stats(active)
        for key, centres in list(active.items()):
            stats = stats_by_key.get(
                key, np.zeros((len(centres), centres.shape[1] + 2))
            )
            if spares and not stats[:, SIZE].all():
                active[key] = fill_missing_centres(
                    centres[stats[:, SIZE] > 0], len(centres), spares[key]
                )
                shifts[key] = np.inf
                continue
            new_centres = means(stats, centres)
            if shifts[key] > tolerance and iterations[key] < max_iterations:
                iterations[key] += 1
                shifts[key] = np.sqrt(squared_norms(new_centres - centres).max())
                if shifts[key] > 0:
                    active[key] = new_centres
                    continue
            fits[key] = KMeansResult(
                active.pop(key),
                stats[:, SIZE].astype(np.int64),
                stats[:, COST],
                iterations[key],
            )
    return fits


def fill_missing_centres(centres: np.ndarray, k: int, spares: np.ndarray) -> np.ndarray:
    """Add centres from ``spares`` by farthest-first traversal until there are ``k`` or no candidates remain."""
    for _ in range(k - len(centres)):
        sq_distances = squared_norms(
            spares - centres[find_nearest_centres(spares, centres)]
        )
        if sq_distances.any():
            centres = np.vstack([centres, spares[sq_distances.argmax()]])
    return centres
