"""Distances and mergeable summary statistics for a batch of vectors.

Distance expressions over many centres are too large for Spark codegen and too slow as higher-order
functions, so tasks compute them on NumPy matrices with one vector per row. Functions that take ``Vectors`` also
accept sparse rows, where cost scales with the number of stored entries rather than width. Centres are always dense.
"""

import numpy as np

from tabcluster.functions.sparse import (
    SPARSE_WIDTH_THRESHOLD,
    SparseRows,
    Vectors,
    expanded,
)

# Matrix products only select candidates. Differences below this fraction of the squared norms are resolved by
# direct subtraction, so results for ties and identical vectors never depend on a row's position in its batch.
DOT_PRODUCT_TOLERANCE = 1e-12

# Random projection dimension for wide sparse vectors, used where only approximate position matters.
PROJECTION_DIM = 32

# Row count, mean, and the scatter around the mean: a full matrix, its diagonal or just its trace.
Moments = tuple[float, np.ndarray, np.ndarray]

# Sorted hashes and the corresponding distinct vectors.
Sample = tuple[np.ndarray, np.ndarray]


def squared_norms(vectors: Vectors) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    if isinstance(vectors, SparseRows):
        return vectors.row_sums(vectors.values**2)
    return (vectors * vectors).sum(axis=-1)


def squared_gaps(
    vectors: Vectors, centres: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the squared Euclidean distance from each vector to its assigned centre."""
    if isinstance(vectors, SparseRows):
        return vectors.squared_gaps(centres, labels)
    return squared_norms(vectors - centres[labels])


def project_onto_axis(vectors: Vectors, axis: np.ndarray) -> np.ndarray:
    """Compute dot products with ``axis`` as row-wise sums, since matmul may round identical vectors differently."""
    if isinstance(vectors, SparseRows):
        return vectors.row_sums(vectors.values * axis[vectors.columns])
    return (vectors * axis).sum(axis=1)


def reduce_dimensions(vectors: Vectors) -> np.ndarray:
    """Return the batch as a dense matrix, applying a fixed, locality-preserving random projection if it is wide."""
    if vectors.shape[1] <= SPARSE_WIDTH_THRESHOLD:
        return expanded(vectors)
    directions = np.random.default_rng(0).standard_normal(
        (PROJECTION_DIM, vectors.shape[1]), np.float32
    )
    return np.column_stack(
        [project_onto_axis(vectors, direction) for direction in directions]
    )


def find_nearest_centres(
    vectors: Vectors,
    centres: np.ndarray,
    penalties: np.ndarray | None = None,
    excluded_labels: np.ndarray | None = None,
) -> np.ndarray:
    """Return the index of each vector's nearest centre, breaking ties by lowest index.

    ``penalties`` are added to the squared distances per centre; ``excluded_labels`` excludes one centre per row.
    """
    penalties = np.zeros(len(centres)) if penalties is None else penalties
    offsets = squared_norms(centres) + penalties
    labels = np.empty(len(vectors), dtype=np.int64)
    is_sparse = isinstance(vectors, SparseRows)
    chunk_size = max(16, (2**19 if is_sparse else 2**15) // len(centres))
    for start in range(0, len(vectors), chunk_size):
        chunk = vectors[start : start + chunk_size]
        scores = -2 * chunk.products(centres) if is_sparse else (-2 * centres) @ chunk.T
        scores += offsets[:, None]
        if excluded_labels is not None:
            scores[
                excluded_labels[start : start + chunk_size], np.arange(len(chunk))
            ] = np.inf
        min_scores = scores.min(axis=0)
        sq_norms = (
            squared_norms(chunk) if is_sparse else np.einsum("ij,ij->i", chunk, chunk)
        )
        tolerance = DOT_PRODUCT_TOLERANCE * (sq_norms + np.abs(min_scores))
        centre_idx, row_idx = np.divmod(
            np.flatnonzero(scores <= min_scores + tolerance), len(chunk)
        )
        if len(row_idx) > len(chunk):
            exact_scores = (
                squared_gaps(chunk[row_idx], centres, centre_idx)
                + penalties[centre_idx]
            )
            order = np.lexsort((exact_scores, row_idx))
            best = order[np.unique(row_idx[order], return_index=True)[1]]
            centre_idx = centre_idx[best]
            row_idx = row_idx[best]
        labels[start + row_idx] = centre_idx
    return labels


def compute_moments(vectors: Vectors, full: bool = False) -> Moments:
    """Compute the count, mean and scatter of a batch. Constant features have a scatter of exactly 0."""
    if isinstance(vectors, SparseRows) and not full:
        mean, scatter = vectors.column_moments()
        return len(vectors), mean, scatter.sum()
    mean, centred = _centre_vectors(expanded(vectors))
    return (
        len(vectors),
        mean,
        centred.T @ centred if full else np.vdot(centred, centred),
    )


def column_moments(vectors: Vectors) -> Moments:
    """Compute the count, mean and per-column scatter of a batch."""
    if isinstance(vectors, SparseRows):
        return len(vectors), *vectors.column_moments()
    mean, centred = _centre_vectors(vectors)
    return len(vectors), mean, squared_norms(centred.T)


def _centre_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    shifted = vectors - vectors[0]
    offset = shifted.mean(axis=0)
    shifted -= offset
    return vectors[0] + offset, shifted


def multiply_by_scatter(
    vectors: Vectors, mean: np.ndarray, axes: np.ndarray
) -> np.ndarray:
    """Multiply ``axes`` by the scatter matrix around ``mean`` without materializing it. Batch results are additive."""
    if isinstance(vectors, SparseRows):
        scores = vectors.products(axes) - (axes @ mean)[:, None]
        result = vectors.combinations(scores)
        for result_row, score_sum in zip(result, scores.sum(axis=1)):
            result_row -= score_sum * mean
        return result
    centred = vectors - mean
    return (axes @ centred.T) @ centred


def merge_moments(left: Moments, right: Moments) -> Moments:
    """Merge the moments of two batches, avoiding catastrophic cancellation (Chan, Golub and LeVeque, 1979)."""
    count = left[0] + right[0]
    delta = right[1] - left[1]
    delta_sq = (np.dot, np.multiply, np.outer)[np.ndim(left[2])](delta, delta)
    right_weight = right[0] / count
    return (
        count,
        left[1] + delta * right_weight,
        left[2] + right[2] + delta_sq * (left[0] * right_weight),
    )


def hash_vectors(vectors: Vectors) -> np.ndarray:
    """Compute a 64-bit hash of each row. Zeros do not contribute, so dense and sparse rows hash identically."""
    multipliers = splitmix64_mix(np.arange(1, vectors.shape[1] + 1)) | 1
    if not isinstance(vectors, SparseRows):
        return splitmix64_mix(_xor_fold_bits(vectors) @ multipliers)
    sums = np.zeros(len(vectors), np.uint64)
    np.add.at(
        sums,
        vectors.owners,
        _xor_fold_bits(vectors.values) * multipliers[vectors.columns],
    )
    return splitmix64_mix(sums)


def _xor_fold_bits(values: np.ndarray) -> np.ndarray:
    bits = np.ascontiguousarray(values + 0.0).view(np.uint64)
    return bits ^ (bits >> 32)


def distinct_sample(vectors: Vectors, size: int) -> Sample:
    """Sample the ``size`` distinct vectors with the lowest hashes (bottom-k sampling), independent of row order."""
    hashes, row_indices = np.unique(hash_vectors(vectors), return_index=True)
    return hashes[:size], expanded(vectors[row_indices[:size]])


def merge_samples(left: Sample, right: Sample, size: int) -> Sample:
    """Merge two samples. Equivalent to calling ``distinct_sample`` on the union of their batches."""
    hashes, row_indices = np.unique(
        np.concatenate([left[0], right[0]]), return_index=True
    )
    return hashes[:size], np.concatenate([left[1], right[1]])[row_indices[:size]]


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers (Steele, Lea and Flood, 2014)."""
    mixed = values.view(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)
