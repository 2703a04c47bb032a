"""Executor-side conversions between Arrow batches and NumPy arrays."""

from collections.abc import Hashable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabcluster.functions.sparse import (
    SPARSE_WIDTH_THRESHOLD,
    MAX_DENSE_VALUES,
    SparseRows,
    Vectors,
    expanded,
)

_DENSE_VECTOR_TYPE = 1


def to_vectors(vectors: pa.Array) -> Vectors:
    """Convert a non-empty batch of arrays or unwrapped ML vectors to a matrix, or ``SparseRows`` if wide and sparse."""
    if pa.types.is_struct(vectors.type):
        rows = _ml_vectors_to_sparse_rows(vectors)
        is_sparse = 4 * len(rows.values) < len(rows) * rows.width
        return (
            rows
            if is_sparse and rows.width > SPARSE_WIDTH_THRESHOLD
            else rows.expanded()
        )
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    _validate_vectors(vectors.value_lengths().fill_null(-1).to_numpy(), values)
    return values.reshape(len(vectors), -1)


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty batch of vectors to a dense float64 matrix, regardless of width."""
    return expanded(to_vectors(vectors))


def iter_vector_chunks(
    vectors: pa.Array, allow_sparse: bool
) -> Iterator[tuple[slice, Vectors]]:
    """Yield a non-empty batch in chunks small enough to densify, or as a single chunk if ``allow_sparse``."""
    width = (
        vectors.field("size")[0].as_py()
        if pa.types.is_struct(vectors.type) and not allow_sparse
        else None
    )
    chunk_size = max(1, MAX_DENSE_VALUES // width) if width else len(vectors)
    for start in range(0, len(vectors), chunk_size):
        row_slice = slice(start, start + chunk_size)
        yield row_slice, (to_vectors if allow_sparse else to_matrix)(vectors[row_slice])


def _ml_vectors_to_sparse_rows(vectors: pa.StructArray) -> SparseRows:
    vector_types, sizes, indices, values = vectors.flatten()
    lengths = values.value_lengths().fill_null(-1).to_numpy()
    entries = values.flatten().to_numpy(zero_copy_only=False)
    is_dense = (
        vector_types.fill_null(_DENSE_VECTOR_TYPE).to_numpy() == _DENSE_VECTOR_TYPE
    )
    widths = np.where(is_dense, lengths, sizes.fill_null(-1).to_numpy())
    _validate_vectors(widths, entries)
    col_indices = np.empty(len(entries), np.int64)
    is_dense_entry = np.repeat(is_dense, lengths)
    col_indices[is_dense_entry] = np.tile(
        np.arange(widths[0]), np.count_nonzero(is_dense)
    )
    col_indices[~is_dense_entry] = indices.flatten().to_numpy()
    return SparseRows(lengths, col_indices, entries, int(widths[0]))


def _validate_vectors(widths: np.ndarray, values: np.ndarray) -> None:
    if widths[0] < 0 or (widths != widths[0]).any():
        raise ValueError("feature vectors must be non-null and equally long")
    if not np.isfinite(values).all():
        raise ValueError("feature vectors must hold finite values only")


def to_arrow(values: np.ndarray) -> pa.Array:
    """Convert a 1-D NumPy array to an Arrow array, or a matrix to a list array with one list per row."""
    if values.ndim == 1:
        return pa.array(values)
    return to_list_array(
        np.full(len(values), values.shape[1]), pa.array(values.ravel())
    )


def to_list_array(lengths: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def iter_group_indices(group_keys: pa.Array) -> Iterator[tuple[Hashable, np.ndarray]]:
    """Iterate over each distinct key, including null, and its row indices."""
    encoded = pc.dictionary_encode(group_keys, null_encoding="encode")
    codes = encoded.indices.to_numpy()
    row_indices = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
    )
    return zip(encoded.dictionary.to_pylist(), row_indices, strict=True)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until each has at least ``min_rows`` rows; the last may have fewer."""
    pending, pending_rows = [], 0
    for batch in batches:
        pending.append(batch)
        pending_rows += batch.num_rows
        if pending_rows >= min_rows:
            yield pa.concat_batches(pending)
            pending, pending_rows = [], 0
    if pending_rows:
        yield pa.concat_batches(pending)


def release_memory() -> None:
    """Return freed Arrow and NumPy memory to the OS. Reused workers would otherwise stay at peak memory usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


@contextmanager
def use_system_memory_pool() -> Iterator[None]:
    """Use NumPy's allocator for Arrow so each can reuse memory the other frees. Release unused memory on exit."""
    previous_pool = pa.default_memory_pool()
    release_memory()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(previous_pool)
        release_memory()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans multiple batches. Input must be sorted by the integer ``key`` column."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)
