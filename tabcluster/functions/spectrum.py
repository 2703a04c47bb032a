"""Matrix-free solver for the leading eigenvectors of a matrix that is too large to materialise."""

from collections.abc import Callable

import numpy as np

# Maximum size, in blocks, of the basis of best directions retained from earlier iterations.
MAX_BASIS_BLOCKS = 4

MAX_ROUNDS = 300

# A new direction with less than this fraction of its squared norm outside the current basis is rounding noise.
_NOISE_THRESHOLD = 1e-12


def compute_top_eigenpairs(
    multiply: Callable[[np.ndarray], np.ndarray],
    start: np.ndarray,
    k: int,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues of a positive semi-definite matrix and their unit eigenvectors as rows.

    Uses block power iteration from the rows of ``start``: in each iteration ``multiply`` applies the matrix to one
    block of rows. Rayleigh-Ritz then extracts the best estimates from that block and the retained basis, which
    converges much faster when eigenvalues are close (Stathopoulos, Saad and Wu, 1998). Stops when none of the top
    ``k`` residuals exceeds ``tolerance`` times its eigenvalue.
    """
    basis = products = start[:0]
    block = _orthonormalise_against(start, basis)
    block_size = len(start)
    for _ in range(MAX_ROUNDS):
        # Update separately so that only one of these large matrices is duplicated in memory at a time.
        basis = np.vstack([basis, block])
        products = np.vstack([products, multiply(block)])
        eigenvalues, eigenvectors = np.linalg.eigh(basis @ products.T)
        eigenvalues = eigenvalues[::-1]
        top_vectors = eigenvectors.T[::-1][: MAX_BASIS_BLOCKS * block_size].copy()
        basis = top_vectors @ basis
        products = top_vectors @ products
        residuals = (
            products[:block_size] - eigenvalues[:block_size, None] * basis[:block_size]
        )
        unconverged = (
            np.linalg.norm(residuals, axis=1)
            > tolerance * eigenvalues[:block_size] + _NOISE_THRESHOLD * eigenvalues[0]
        )
        block = _orthonormalise_against(residuals[unconverged], basis)
        if not unconverged[:k].any() or not len(block):
            return eigenvalues[:k], basis[:k]
    raise ArithmeticError(
        f"the leading axes have not settled after {MAX_ROUNDS} rounds; raise the tolerance"
    )


def _orthonormalise_against(rows: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Return orthonormal rows spanning the component of ``rows`` orthogonal to the orthonormal ``basis``."""
    rows = rows / np.maximum(
        np.linalg.norm(rows, axis=1, keepdims=True), np.finfo(float).tiny
    )
    # The second pass removes rounding errors amplified by the first.
    for _ in range(2):
        rows = rows - (rows @ basis.T) @ basis
        eigenvalues, eigenvectors = np.linalg.eigh(rows @ rows.T)
        rows = (
            eigenvectors[:, eigenvalues > _NOISE_THRESHOLD]
            / np.sqrt(eigenvalues[eigenvalues > _NOISE_THRESHOLD])
        ).T @ rows
    return rows
