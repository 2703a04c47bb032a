"""Compressed sparse row storage for a batch of wide vectors, with arithmetic over the stored entries only."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Sparse vectors with more features than this stay sparse. Narrower ones are faster as a dense matrix.
SPARSE_WIDTH_THRESHOLD = 256

# Sparse rows are densified in chunks of this many values.
MAX_DENSE_VALUES = 2**22

# A column populated in more than this fraction of a batch's rows is faster in a dense block.
_DENSE_COLUMN_THRESHOLD = 1 / 8

# A squared distance below this fraction of the centre's squared norm has lost too much precision to cancellation.
_CANCELLATION_THRESHOLD = 1e-6


@dataclass(frozen=True, eq=False)
class SparseRows:
    """A sparse matrix of ``width`` columns. Row ``i`` has ``lengths[i]`` consecutive entries, sorted by column."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def __len__(self) -> int:
        return len(self.lengths)

    def __getitem__(self, rows: slice | np.ndarray) -> "SparseRows":
        lengths = self.lengths[rows]
        entries = np.repeat(self._ends[rows] - np.cumsum(lengths), lengths) + np.arange(
            lengths.sum()
        )
        return SparseRows(
            lengths, self.columns[entries], self.values[entries], self.width
        )

    @property
    def shape(self) -> tuple[int, int]:
        """The number of rows and columns."""
        return len(self), self.width

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each stored entry."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @cached_property
    def _ends(self) -> np.ndarray:
        return np.cumsum(self.lengths)

    @cached_property
    def _split(self) -> tuple[np.ndarray, np.ndarray, "SparseRows"]:
        """The indices of frequently populated columns, their values as a dense block, and the sparse remainder."""
        is_dense = np.bincount(
            self.columns, minlength=self.width
        ) > _DENSE_COLUMN_THRESHOLD * len(self)
        in_block = is_dense[self.columns]
        dense_block = np.zeros((len(self), np.count_nonzero(is_dense)))
        dense_block[
            self.owners[in_block], np.cumsum(is_dense)[self.columns[in_block]] - 1
        ] = self.values[in_block]
        lengths = np.bincount(self.owners[~in_block], minlength=len(self))
        remainder = SparseRows(
            lengths, self.columns[~in_block], self.values[~in_block], self.width
        )
        return np.flatnonzero(is_dense), dense_block, remainder

    def expanded(self) -> np.ndarray:
        """Return the rows as a dense matrix."""
        matrix = np.zeros(self.shape)
        matrix[self.owners, self.columns] = self.values
        return matrix

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by row. Identical rows give identical sums in any batch."""
        return _sum_by_group(self.owners, entry_values, len(self))

    def column_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by column."""
        return _sum_by_group(self.columns, entry_values, self.width)

    def sums_by_label(
        self, labels: np.ndarray, weights: np.ndarray, num_labels: int
    ) -> np.ndarray:
        """Return the weighted sum of rows for each label in ``range(num_labels)``."""
        flat_indices = labels[self.owners] * self.width + self.columns
        return _sum_by_group(
            flat_indices, weights[self.owners] * self.values, num_labels * self.width
        ).reshape(num_labels, self.width)

    def products(self, factors: np.ndarray) -> np.ndarray:
        """Compute ``factors @ rows.T``, the dot product of every dense factor with every row."""
        dense_columns, dense_block, remainder = self._split
        result = factors[:, dense_columns] @ dense_block.T
        for offset_from_end in range(1, remainder.lengths.max(initial=0) + 1):
            rows = np.flatnonzero(remainder.lengths >= offset_from_end)
            entries = remainder._ends[rows] - offset_from_end
            result[:, rows] += (
                factors.take(remainder.columns[entries], axis=1)
                * remainder.values[entries]
            )
        return result

    def combinations(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``weights @ rows``, one linear combination of the rows for every row of ``weights``."""
        dense_columns, dense_block, remainder = self._split
        result = np.empty((len(weights), self.width))
        for sums, weight in zip(result, weights):
            sums[:] = remainder.column_sums(weight[remainder.owners] * remainder.values)
        result[:, dense_columns] = weights @ dense_block
        return result

    def squared_gaps(self, centres: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return each row's squared distance to its assigned dense centre; exactly 0 if they are equal.

        Columns absent from a row contribute the centre's squared norm minus its squared norm over the row's columns.
        The rare rows where this subtraction suffers catastrophic cancellation are densified and recomputed directly.
        """
        centre_values = centres[labels[self.owners], self.columns]
        centre_sq_norms = np.einsum("ij,ij->i", centres, centres)[labels]
        has_extra_columns = (
            self.row_sums(centre_values != 0)
            < np.count_nonzero(centres, axis=1)[labels]
        )
        sq_distances = self.row_sums((self.values - centre_values) ** 2) + np.where(
            has_extra_columns, centre_sq_norms - self.row_sums(centre_values**2), 0
        )
        imprecise_rows = np.flatnonzero(
            has_extra_columns
            & (sq_distances < _CANCELLATION_THRESHOLD * centre_sq_norms)
        )
        chunk_size = MAX_DENSE_VALUES // self.width + 1
        for start in range(0, len(imprecise_rows), chunk_size):
            rows = imprecise_rows[start : start + chunk_size]
            sq_distances[rows] = (
                (self[rows].expanded() - centres[labels[rows]]) ** 2
            ).sum(axis=1)
        return sq_distances

    def pair_gaps(self, rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
        """Return the squared distance for each pair of row indices ``(rows[i], other_rows[i])``."""
        _, dense_block, remainder = self._split
        left = remainder[rows]
        right = remainder[other_rows]
        left_indices, right_indices = (
            side.owners * self.width + side.columns for side in (left, right)
        )
        right_positions = np.searchsorted(right_indices, left_indices)
        matched = np.flatnonzero(
            np.append(right_indices, -1)[right_positions] == left_indices
        )
        sparse_diffs = left.values.copy()
        right_only = right.values.copy()
        sparse_diffs[matched] -= right_only[right_positions[matched]]
        right_only[right_positions[matched]] = 0
        dense_diffs = dense_block[rows] - dense_block[other_rows]
        return (
            np.einsum("ij,ij->i", dense_diffs, dense_diffs)
            + left.row_sums(sparse_diffs**2)
            + right.row_sums(right_only**2)
        )

    def column_moments(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each column's mean and sum of squared deviations. The latter is exactly 0 for a constant column."""
        origin = self[:1].expanded()[0]
        num_implicit_zeros = len(self) - np.bincount(self.columns, minlength=self.width)
        shifted = self.values - origin[self.columns]
        shifted_mean = (self.column_sums(shifted) - num_implicit_zeros * origin) / len(
            self
        )
        mean = origin + shifted_mean
        return (
            mean,
            self.column_sums((shifted - shifted_mean[self.columns]) ** 2)
            + num_implicit_zeros * mean**2,
        )


# A batch of vectors, one per row.
Vectors = np.ndarray | SparseRows


def expanded(vectors: Vectors) -> np.ndarray:
    """Return a sparse or dense batch as a dense matrix."""
    return vectors.expanded() if isinstance(vectors, SparseRows) else vectors


def restrict_to_columns(
    vectors: Vectors, columns: np.ndarray
) -> tuple[Vectors, np.ndarray]:
    """Return the batch projected onto the sorted ``columns``, and each row's squared norm over the dropped columns."""
    if len(columns) == vectors.shape[1]:
        return vectors, np.zeros(len(vectors))
    if not isinstance(vectors, SparseRows):
        return vectors[:, columns], (np.delete(vectors, columns, axis=1) ** 2).sum(
            axis=1
        )
    is_selected = np.isin(vectors.columns, columns)
    lengths = np.bincount(vectors.owners[is_selected], minlength=len(vectors))
    projected = SparseRows(
        lengths,
        np.searchsorted(columns, vectors.columns[is_selected]),
        vectors.values[is_selected],
        len(columns),
    )
    return projected, vectors.row_sums(np.where(is_selected, 0, vectors.values**2))


def _sum_by_group(
    groups: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.bincount(groups, values, num_groups).astype(np.float64, copy=False)
