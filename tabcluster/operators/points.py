"""Batch computation on feature vectors: per-row transformations and table-wide aggregations.

In both cases each task receives its partition as Arrow batches and processes one batch at a time. A batch is a
dense matrix, unless the operator opts in with ``sparse``: then wide sparse vectors stay in compressed sparse row form.
"""

import pickle
import zlib
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial
from threading import Event
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tabcluster.functions.batches import (
    iter_group_indices,
    to_arrow,
    iter_vector_chunks,
)
from tabcluster.functions.columns import column
from tabcluster.functions.sparse import Vectors
from tabcluster.functions.vectors import is_ml_vector
from tabcluster.sources.scratch import session_settings

# Tree aggregation merges partial results by key, first into this many per key and then into one.
FAN_IN = 64
KEY_BUCKETS = 64

# Partial results up to this total size are collected directly to the driver, which saves two shuffles.
DIRECT_BYTES = 4 * 2**20

# Bounds memory use: a fold keeps one partial result per key in every task.
MAX_FOLD_KEYS = 200_000

# Each cached row is a whole batch of vectors, so Spark's row limit alone would send a task all its vectors at once.
_CACHED_PASS_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}

Summarise = Callable[[Vectors, Hashable], Mapping[Hashable, Any]]
Merge = Callable[[Any, Any], Any]

_STATE_SCHEMA = "bucket bigint, state binary"


def _unwrap_vector_column(frame: DataFrame, vector: str) -> Column:
    return (
        F.unwrap_udt(column(vector)) if is_ml_vector(frame, vector) else column(vector)
    )


def with_computed_columns(
    frame: DataFrame,
    vector: str,
    compute: Callable[..., Sequence[np.ndarray]],
    schema: str,
    *others: str,
    sparse: bool = False,
) -> DataFrame:
    """Append the columns in ``schema`` by applying ``compute`` to each batch of vectors.

    ``compute`` also receives the ``others`` columns as Arrow arrays. A null vector produces null outputs.
    """
    output_schema = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        valid = columns[0].is_valid().to_numpy(zero_copy_only=False)
        if not valid.any():
            return pa.nulls(len(valid), arrow_type)
        vectors, *other_arrays = (
            columns if valid.all() else (values.filter(valid) for values in columns)
        )
        chunk_results = [
            compute(batch, *(other[row_slice] for other in other_arrays))
            for row_slice, batch in iter_vector_chunks(vectors, sparse)
        ]
        results = (to_arrow(np.concatenate(chunks)) for chunks in zip(*chunk_results))
        typed_arrays = [
            values.cast(output_field.type)
            for values, output_field in zip(results, arrow_type, strict=True)
        ]
        rows = pa.StructArray.from_arrays(typed_arrays, fields=list(arrow_type))
        return (
            rows
            if valid.all()
            else rows.take(pa.array(np.cumsum(valid) - 1, mask=~valid))
        )

    computed = F.arrow_udf(compute_batch, output_schema)(
        _unwrap_vector_column(frame, vector), *map(column, others)
    )
    # Expand through a generator so that downstream filters on the new columns don't re-evaluate the UDF.
    return frame.select("*", F.inline_outer(F.array(computed)))


@dataclass(frozen=True)
class Points:
    """The feature vectors of a DataFrame, optionally grouped, for batch aggregation.

    Ungrouped vectors all have the group key ``None``.
    """

    frame: DataFrame
    cached_partitions: int | None = None
    router: Callable[[np.ndarray], np.ndarray] | None = None
    keeps_sparse: bool = False
    # Set while partial results are too large to collect directly, so that the next pass skips the attempt.
    has_large_results: Event = field(default_factory=Event)

    @classmethod
    def of(cls, frame: DataFrame, vector: str, group: str | None = None) -> "Points":
        """Create points from a column of finite, equal-length vectors, optionally grouped by another column."""
        group_cols = [] if group is None else [column(group).alias("group")]
        return cls(
            frame.select(
                _unwrap_vector_column(frame, vector).alias("vector"), *group_cols
            )
        )

    @contextmanager
    def cached(self) -> Iterator["Points"]:
        """Persist the vectors as serialized Arrow batches for repeated passes within the context.

        The cache spills to disk, and Spark recomputes any partition lost to an executor failure.
        """
        if self.cached_partitions is not None:
            yield self
            return
        blocks_df = self.frame.mapInArrow(_serialize_batches, "block binary").persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        try:
            yield replace(
                self,
                frame=blocks_df,
                cached_partitions=blocks_df.rdd.getNumPartitions(),
            )
        finally:
            blocks_df.unpersist()

    def regrouped(self, router: Callable[[np.ndarray], np.ndarray]) -> "Points":
        """Return a copy grouped by ``router``, which maps each row of a matrix to a group key."""
        return replace(self, router=router)

    def sparse(self) -> "Points":
        """Return a copy that preserves sparse batches, for aggregations and routers that support them."""
        return replace(self, keeps_sparse=True)

    def fold(self, summarise: Summarise, merge: Merge = np.add) -> dict[Hashable, Any]:
        """Compute keyed partial aggregates for each batch of each group and merge them by key, in one pass.

        Keys and aggregates must consist of plain Python and NumPy values.
        """
        is_cached = self.cached_partitions is not None
        split_batch = partial(_split, self.router, self.keeps_sparse)

        def fold_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                chunk
                for batch in (_unpack(batches) if is_cached else batches)
                for chunk in split_batch(batch)
            )
            yield _state_to_record_batch(
                _merge_states(
                    (summarise(vectors, group) for vectors, group in chunks), merge
                )
            )

        def merge_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            states = (
                _deserialize_state(state.as_py())
                for batch in batches
                for state in batch["state"]
            )
            yield _state_to_record_batch(_merge_states(states, merge))

        with session_settings(
            self.frame.sparkSession, _CACHED_PASS_CONF if is_cached else {}
        ):
            states = self._collect_if_small(fold_partition)
            if states is None:
                partials_df = self.frame.mapInArrow(fold_partition, _STATE_SCHEMA)
                keyed_df = partials_df.withColumn(
                    "merger", F.spark_partition_id() % FAN_IN
                )
                merged_df = keyed_df.repartition("merger").mapInArrow(
                    merge_partition, _STATE_SCHEMA
                )
                states = (
                    merged_df.repartition("bucket")
                    .mapInArrow(merge_partition, _STATE_SCHEMA)
                    .collect()
                )
                if (
                    sum(len(row.state) for row in states)
                    * (self.cached_partitions or 0)
                    <= DIRECT_BYTES
                ):
                    self.has_large_results.clear()
        return _merge_states((_deserialize_state(row.state) for row in states), merge)

    def _collect_if_small(self, fold_partition: Callable) -> list[Row] | None:
        """Collect each partition's result, or return ``None`` if any exceeds its share of ``DIRECT_BYTES``."""
        if (
            not 0 < (self.cached_partitions or 0) <= FAN_IN
            or self.has_large_results.is_set()
        ):
            return None
        max_bytes = DIRECT_BYTES // self.cached_partitions
        overflow_marker = pa.record_batch(
            {"bucket": [0], "state": pa.nulls(1, pa.binary())}
        )

        def fold_if_small(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                result if result.nbytes <= max_bytes else overflow_marker
                for result in fold_partition(batches)
            )

        states = self.frame.mapInArrow(fold_if_small, _STATE_SCHEMA).collect()
        if all(row.state is not None for row in states):
            return states
        self.has_large_results.set()
        return None


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch["block"]:
            yield from pa.ipc.open_stream(block.as_buffer())


def _split(
    router: Callable | None, sparse: bool, batch: pa.RecordBatch
) -> Iterator[tuple[Vectors, Hashable]]:
    if not batch.num_rows:
        return
    for row_slice, vectors in iter_vector_chunks(batch["vector"], sparse):
        if router is None and batch.num_columns == 1:
            yield vectors, None
            continue
        for group, indices in iter_group_indices(
            pa.array(router(vectors)) if router else batch["group"][row_slice]
        ):
            yield vectors[indices], group


def _merge_states(
    states: Iterable[Mapping[Hashable, Any]], merge: Merge
) -> dict[Hashable, Any]:
    merged: dict[Hashable, Any] = {}
    for state in states:
        for key, summary in state.items():
            merged[key] = merge(merged[key], summary) if key in merged else summary
        if len(merged) > MAX_FOLD_KEYS:
            raise ValueError(
                f"over {MAX_FOLD_KEYS} groups, too many to summarise together"
            )
    return merged


def _state_to_record_batch(state: Mapping[Hashable, Any]) -> pa.RecordBatch:
    buckets: dict[int, dict] = {}
    for key, summary in state.items():
        buckets.setdefault(zlib.crc32(ascii(key).encode()) % KEY_BUCKETS, {})[
            key
        ] = summary
    states = pa.array(map(_serialize_state, buckets.values()), pa.binary())
    return pa.record_batch(
        {"bucket": pa.array(buckets.keys(), pa.int64()), "state": states}
    )


def _serialize_state(state: Mapping[Hashable, Any]) -> bytes:
    """Pickle and compress the state, prefixed with its uncompressed length. Sparse aggregates are mostly zeros."""
    pickled = pickle.dumps(state, protocol=5)
    return len(pickled).to_bytes(8) + pa.compress(pickled, "zstd", asbytes=True)


def _deserialize_state(data: bytes) -> Mapping[Hashable, Any]:
    return pickle.loads(pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd"))
