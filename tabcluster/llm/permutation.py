"""A keyed permutation of an arbitrary integer range, without a lookup table (Black and Rogaway, 2002)."""

from dataclasses import dataclass

import numpy as np

from tabcluster.functions.geometry import splitmix64_mix
from tabcluster.llm.arrays import hash_bytes

FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudorandom permutation of ``range(size)``. Any task can evaluate any part of it independently.

    A Feistel network permutes a domain with an even bit width, smaller than four times ``size``. Out-of-range results
    are permuted again until they are in range (cycle walking), which keeps the mapping bijective. It is not
    cryptographically secure.
    """

    size: int
    key: int

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Return the permuted position of each index."""
        return self._walk(indices, self._step_keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Return the original index for each permuted position."""
        return self._walk(positions, self._step_keys()[::-1])

    def _step_keys(self) -> np.ndarray:
        return hash_bytes(
            f"{self.key}:{round_index}".encode()
            for round_index in range(FEISTEL_ROUNDS)
        )

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = indices.astype(np.uint64)
        pending = np.arange(len(indices))
        if (values >= self.size).any():
            raise ValueError(f"only the numbers from 0 to {self.size - 1} are permuted")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = 2**half_bits - 1
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (splitmix64_mix(right ^ round_key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
