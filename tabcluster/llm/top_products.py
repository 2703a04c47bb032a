"""Exact top-k inner-product search, pruned by norms (Teflioudi et al., 2015) and an SVD rotation (Li et al., 2017).

Candidates are shuffled once into a few partitions ("stripes") per core and checkpointed in descending norm order.
Queries are then broadcast in groups of bounded size, and only each stripe's top k matches per query are shuffled.

A task scans its stripe block by block, raising each query's score threshold. By Cauchy-Schwarz a score can't exceed
the product of the two norms, so queries are pruned as candidate norms decrease, and the task stops when none remain.
For active queries, each score is bounded by the partial inner product over the leading singular vectors plus the
product of the residual norms. Exact integer scores are computed only where this bound reaches the k-th best score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcluster.functions.batches import coalesce_batches
from tabcluster.llm.arrays import concat_ranges
from tabcluster.operators.ranks import top_per_group
from tabcluster.sources.scratch import (
    RELEASE_SHUFFLES,
    checkpoint,
    session_settings,
    snapshot,
)

# Number of vector components per candidate block and per query group. A task holds one of each in memory.
BLOCK_VALUES = 2**20

STRIPES_PER_CORE = 2

# Tile dimensions for the query-candidate matrix multiplication. Thresholds are updated after every tile.
TILE_QUERIES = 256
TILE_CANDIDATES = 1024

# A query's threshold is initialized by scoring the candidates with the highest upper bounds: k times this many.
INITIAL_CANDIDATE_FACTOR = 2

# Partial inner products use the leading singular vectors that capture this fraction of the candidates' squared norm.
HEAD_ENERGY = 0.85

# Bounds are relaxed by this fraction of the largest possible score, well above any rounding error.
ROUNDING_TOLERANCE = 1e-9

# Scores that overflow 64 bits are clipped to this magnitude, which preserves their order relative to other scores.
_SCORE_LIMIT = 2**63 - 1

_EMPTY_MATCHES = np.empty((3, 0), np.int64)
_MATCH_SCHEMA = "query bigint, query_id bigint, vec_id bigint, score bigint"


def quantize(vector: Column, scale: int = 64) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if the vector or any component is null or not finite."""
    values = vector.cast("array<double>")
    all_finite = F.forall(values, lambda value: F.abs(value) < float("inf"))
    return F.when(all_finite, F.transform(values, lambda value: F.floor(value * scale)))


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. A query never matches its own
    id, and ties are broken by ascending id. Rows with a null id, vector or component are dropped. Shorter vectors,
    including empty ones, are zero-padded. Neither queries nor candidates are deduplicated. A score that overflows
    64 bits raises an error only if it would appear in the result. ``block_values`` bounds task memory and does not
    affect the result. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be 1 or more")
    spark = queries.sparkSession
    with session_settings(spark, RELEASE_SHUFFLES):
        group_results = list(
            _search_query_groups(
                _valid_vectors_with_norms(queries),
                _valid_vectors_with_norms(candidates),
                k,
                block_values,
            )
        )
    matches_df = (
        reduce(DataFrame.union, group_results)
        if group_results
        else spark.createDataFrame([], f"{_MATCH_SCHEMA}, place int")
    )
    return matches_df.select(
        "query_id", F.col("place").alias("rank"), "vec_id", "score"
    )


def _valid_vectors_with_norms(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, value: acc + value.cast("double") * value
    )
    return typed_df.withColumn("length", F.sqrt(squared_norm)).dropna(
        subset=["vec_id", "length"]
    )


def _search_query_groups(
    queries: DataFrame, candidates: DataFrame, k: int, block_values: int
) -> Iterator[DataFrame]:
    """Yield the top-k matches for each query group, with their rank in ``place``."""
    sc = queries.sparkSession.sparkContext
    max_width = F.max(F.size("vector"))
    query_snapshot = snapshot(
        queries.withColumn("query", F.monotonically_increasing_id()), width=max_width
    )
    candidate_snapshot = snapshot(candidates, width=max_width)
    if not query_snapshot.rows or not candidate_snapshot.rows:
        return
    width = max(query_snapshot.figures["width"], candidate_snapshot.figures["width"], 1)
    block_rows = max(block_values // width, 2 * k)
    basis = _top_singular_vectors(candidate_snapshot.frame, width)
    n_partitions = min(
        ceil(candidate_snapshot.rows / TILE_CANDIDATES),
        STRIPES_PER_CORE * sc.defaultParallelism,
    )
    stripes_df = checkpoint(
        candidate_snapshot.frame.repartition(n_partitions).sortWithinPartitions(
            F.desc("length")
        )
    )

    n_groups = ceil(query_snapshot.rows / block_rows)
    for group in range(n_groups):
        query_table = query_snapshot.frame.where(
            F.pmod(F.xxhash64("query"), F.lit(n_groups)) == group
        ).toArrow()
        query_broadcast = sc.broadcast((basis, query_table))
        matches_df = stripes_df.mapInArrow(
            partial(_scan_stripe, query_broadcast, k, block_rows), _MATCH_SCHEMA
        )
        top_k_df = top_per_group(matches_df, ["query"], [F.desc("score"), "vec_id"], k)
        top_k_snapshot = snapshot(top_k_df, largest=F.max(F.abs("score")))
        query_broadcast.unpersist()
        if top_k_snapshot.figures["largest"] == _SCORE_LIMIT:
            raise ValueError("one of the best inner products does not fit 64 bits")
        yield top_k_snapshot.frame


def _top_singular_vectors(vectors: DataFrame, width: int) -> np.ndarray:
    """Compute the leading right singular vectors from the Gram matrix of all rows and return them as columns."""
    partial_grams_df = vectors.select("vector").mapInArrow(
        partial(_gram_batches, width), "cell bigint, product double"
    )
    gram_table = (
        partial_grams_df.groupBy("cell")
        .agg(F.sum("product").alias("product"))
        .toArrow()
        .sort_by("cell")
    )
    basis, energy, _ = np.linalg.svd(
        gram_table["product"].to_numpy().reshape(width, width), hermitian=True
    )
    return basis[
        :, : np.searchsorted(np.cumsum(energy), HEAD_ENERGY * energy.sum()) + 1
    ]


def _gram_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    gram = np.zeros((width, width))
    for batch in batches:
        matrix = _to_padded_matrix(batch["vector"], width).astype(np.float64)
        gram += matrix.T @ matrix
    yield pa.record_batch({"cell": np.arange(gram.size), "product": gram.ravel()})


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


@dataclass(frozen=True)
class RotatedVectors:
    """Integer vectors with their norms, and ``sketches`` whose inner products are upper bounds on the exact ones."""

    ids: np.ndarray
    exact: np.ndarray
    lengths: np.ndarray
    sketches: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, exact: np.ndarray, basis: np.ndarray
    ) -> "RotatedVectors":
        """Build each vector's sketch: its projection onto ``basis``, followed by the norm of the residual."""
        projection = exact.astype(np.float64) @ basis
        residual_norms = np.linalg.norm(exact - projection @ basis.T, axis=1)
        return cls(
            ids,
            exact,
            np.linalg.norm(exact, axis=1),
            np.column_stack([projection, residual_norms]),
        )

    def __getitem__(self, rows: slice | np.ndarray) -> "RotatedVectors":
        return RotatedVectors(
            self.ids[rows], self.exact[rows], self.lengths[rows], self.sketches[rows]
        )


def scan_block(
    queries: RotatedVectors,
    block: RotatedVectors,
    k: int,
    top_k: np.ndarray = _EMPTY_MATCHES,
) -> tuple[np.ndarray, int]:
    """Update the queries' ``top_k`` matches from a candidate block sorted by descending norm.

    Returns the matches as a three-row array (query index, candidate id, score) and the number of exact scores computed.
    """
    n_scored = 0
    for start in range(0, len(block.ids), TILE_CANDIDATES):
        tile = block[start : start + TILE_CANDIDATES]
        active, min_bounds = _select_active_queries(queries, top_k, k, tile.lengths[0])
        if not len(active):
            break
        upper_bounds = queries.sketches[active] @ tile.sketches.T
        unscored_mask = queries.ids[active, None] != tile.ids
        if np.isinf(min_bounds).any() and (
            n_initial := INITIAL_CANDIDATE_FACTOR * k
        ) < len(tile.ids):
            initial_mask = unscored_mask & (
                upper_bounds
                >= np.partition(upper_bounds, -n_initial, axis=1)[:, [-n_initial]]
            )
            matches = _score_candidate_pairs(queries, active, tile, initial_mask)
            top_k = _merge_top_k(top_k, matches, k)
            n_scored = n_scored + matches.shape[1]
            unscored_mask = unscored_mask & ~initial_mask
            _, min_bounds = _select_active_queries(queries, top_k, k, tile.lengths[0])
        matches = _score_candidate_pairs(
            queries,
            active,
            tile,
            unscored_mask & (upper_bounds >= min_bounds[active, None]),
        )
        top_k = _merge_top_k(top_k, matches[:, matches[2] >= min_bounds[matches[0]]], k)
        n_scored = n_scored + matches.shape[1]
    return top_k, n_scored


def _score_candidate_pairs(
    queries: RotatedVectors,
    active: np.ndarray,
    tile: RotatedVectors,
    pair_mask: np.ndarray,
) -> np.ndarray:
    """Return matches with exact scores for the pairs of active queries and candidates selected by ``pair_mask``."""
    scores = np.concatenate(
        [
            _clipped_inner_products(tile, mask, queries, query)
            for query, mask in zip(active, pair_mask)
        ]
    )
    rows, columns = np.nonzero(pair_mask)
    return np.stack([active[rows], tile.ids[columns], scores])


def _merge_top_k(top_k: np.ndarray, matches: np.ndarray, k: int) -> np.ndarray:
    combined = np.concatenate([top_k, matches], axis=1)
    ordered = combined[:, np.lexsort((combined[1], -combined[2], combined[0]))]
    return ordered[:, concat_ranges(0, np.bincount(ordered[0], minlength=1)) < k]


def _select_active_queries(
    queries: RotatedVectors, top_k: np.ndarray, k: int, max_norm: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of queries that candidates up to ``max_norm`` may improve, and each query's minimum bound."""
    thresholds = np.full(len(queries.ids), -np.inf)
    max_scores = queries.lengths * max_norm
    query_indices, _, kth_scores = top_k[
        :, concat_ranges(0, np.bincount(top_k[0], minlength=1)) == k - 1
    ]
    thresholds[query_indices] = kth_scores
    min_bounds = thresholds - ROUNDING_TOLERANCE * max_scores
    return np.flatnonzero(max_scores >= min_bounds), min_bounds


def _clipped_inner_products(
    tile: RotatedVectors, mask: np.ndarray, queries: RotatedVectors, query: int
) -> np.ndarray:
    if queries.lengths[query] * tile.lengths[0] < _SCORE_LIMIT / 2:
        return tile.exact[mask] @ queries.exact[query]
    unclipped_scores = tile.exact[mask].astype(object) @ queries.exact[query].astype(
        object
    )
    return np.clip(unclipped_scores, -_SCORE_LIMIT, _SCORE_LIMIT).astype(np.int64)


def _scan_stripe(
    sent: Broadcast, k: int, block_rows: int, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    basis, query_table = sent.value

    def rotate_batch(rows: pa.RecordBatch) -> RotatedVectors:
        return RotatedVectors.of(
            rows["vec_id"].to_numpy(),
            _to_padded_matrix(rows["vector"], len(basis)),
            basis,
        )

    query_batches = list(
        filter(len, query_table.combine_chunks().to_batches(TILE_QUERIES))
    )
    query_tiles, top_k_by_tile = list(map(rotate_batch, query_batches)), [
        _EMPTY_MATCHES
    ] * len(query_batches)
    for block in map(rotate_batch, coalesce_batches(batches, block_rows)):
        top_k_by_tile = [
            scan_block(queries, block, k, top_k)[0]
            for queries, top_k in zip(query_tiles, top_k_by_tile)
        ]
        if not any(
            len(_select_active_queries(*state, k, block.lengths[-1])[0])
            for state in zip(query_tiles, top_k_by_tile)
        ):
            break
    for query_batch, (query_indices, ids, scores) in zip(query_batches, top_k_by_tile):
        query, query_id = (
            query_batch.select(["query", "vec_id"]).take(query_indices).columns
        )
        yield pa.record_batch(
            {"query": query, "query_id": query_id, "vec_id": ids, "score": scores}
        )
