"""Tests for pruned top-k inner-product search against a brute-force reference."""

from operator import mul

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabcluster.functions.columns import create_local_dataframe
from tabcluster.llm import queries, queries_sql, top_products
from tabcluster.llm.top_products import (
    RotatedVectors,
    quantize,
    scan_block,
    top_inner_products,
)
from tabcluster.sources.scratch import session_settings
from tests.support import assert_same_table, run_sql

_RANDOM = np.random.default_rng(0)
VECTOR_CASES = {
    "uneven lengths": (
        _RANDOM.normal(size=(500, 8)) * _RANDOM.lognormal(2, 1, (500, 1))
    ).astype(int),
    "ties and copies": np.vstack(
        [
            _RANDOM.integers(-1, 2, (300, 8)),
            np.ones((150, 8), int),
            np.zeros((50, 8), int),
        ]
    ),
    "beyond double precision": 10**9 + _RANDOM.integers(-2, 3, (200, 8)),
}


def make_vector_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "vec_id bigint, vector array<bigint>"
    ).selectExpr("*", "0 AS score", "0 AS length")


def expected_top_products(query_rows, candidate_rows, k):
    expected = []
    for query_id, query in query_rows:
        scores = sorted(
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return sorted(expected)


@pytest.mark.parametrize("shape", VECTOR_CASES)
def test_search_is_exact_across_blocks_and_tiles(spark, monkeypatch, shape):
    monkeypatch.setattr(top_products, "TILE_CANDIDATES", 16)
    monkeypatch.setattr(top_products, "TILE_QUERIES", 20)
    rows = list(
        enumerate(
            np.random.default_rng(1).permutation(VECTOR_CASES[shape]).tolist(), -9
        )
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        matches_df = top_inner_products(
            make_vector_df(spark, rows[::4]),
            make_vector_df(spark, rows),
            7,
            block_values=240,
        )
    assert sorted(matches_df.collect()) == expected_top_products(rows[::4], rows, 7)


def test_edge_case_vectors(spark):
    valid_rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [-3]),
        (3, []),
        (4, [-1, -1, 5]),
        (4, [2, 2]),
    ]
    df = make_vector_df(spark, [*valid_rows, (5, None), (6, [1, None]), (None, [9, 9])])
    assert sorted(top_inner_products(df, df, 20).collect()) == expected_top_products(
        valid_rows, valid_rows, 20
    )
    single_row_df = df.where("vec_id = 2")
    for queries_df, candidates_df in (
        (df.limit(0), df),
        (df, df.limit(0)),
        (single_row_df, single_row_df),
    ):
        assert top_inner_products(queries_df, candidates_df, 3).collect() == []
    with pytest.raises(ValueError, match="64 bits"):
        top_inner_products(df, make_vector_df(spark, [(1, [2**62])]), 3)


def test_large_magnitudes_are_supported_when_top_scores_fit_in_int64(spark):
    rows = [
        (0, [6_400_000_000, 0]),
        (1, [32, 32]),
        (2, [6, 12]),
        (3, [-(2**62), 0]),
        (4, [1, 2**62]),
    ]
    matches_df = top_inner_products(
        make_vector_df(spark, rows[:1]), make_vector_df(spark, rows), 3
    )
    assert sorted(matches_df.collect()) == expected_top_products(rows[:1], rows, 3)


def test_shuffled_rows_scale_linearly_with_vector_count(spark, monkeypatch):
    original_top_per_group = top_products.top_per_group
    shuffled_counts = []

    def spy_top_per_group(matches_df, *args):
        shuffled_counts[-1] += matches_df.count()
        return original_top_per_group(matches_df, *args)

    monkeypatch.setattr(top_products, "top_per_group", spy_top_per_group)
    monkeypatch.setattr(top_products, "TILE_CANDIDATES", 100)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    for n_vectors in (1000, 4000):
        rows = list(
            enumerate(
                np.random.default_rng(3).integers(-64, 64, (n_vectors, 8)).tolist()
            )
        )
        shuffled_counts.append(0)
        top_inner_products(
            make_vector_df(spark, rows[::10]),
            make_vector_df(spark, rows),
            5,
            block_values=1600,
        )
    assert shuffled_counts[1] == 4 * shuffled_counts[0]


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [
        [0.5, -0.001, 0.999],
        [],
        None,
        [0.0, None],
        [float("nan")],
        [0.0, float("-inf")],
    ]
    df = create_local_dataframe(spark, zip(vectors), "embedding array<float>").select(
        quantize(F.col("embedding"))
    )
    assert [vector for (vector,) in df.collect()] == [
        [32, -1, 63],
        [],
        None,
        None,
        None,
        None,
    ]


def test_bounds_prune_most_exact_products():
    rng = np.random.default_rng(2)
    vectors = (
        rng.normal(size=(30_000, 16))
        * 100
        * 0.6 ** np.arange(16)
        @ rng.normal(size=(16, 16))
    ).astype(int)
    vectors = vectors[np.argsort(-np.linalg.norm(vectors, axis=1))]
    block = RotatedVectors.of(
        np.arange(len(vectors)),
        vectors,
        np.linalg.svd(vectors, full_matrices=False).Vh[:4].T,
    )
    top_matches, n_computed = scan_block(block[::600], block, 5)
    assert top_matches.shape == (3, 250) and n_computed < 0.06 * 50 * len(vectors)


def test_pruning_starts_at_first_tile():
    vectors = np.random.default_rng(4).integers(-64, 64, (1000, 16))
    vectors = vectors[np.argsort(-np.linalg.norm(vectors, axis=1))]
    block = RotatedVectors.of(
        np.arange(1000), vectors, np.linalg.svd(vectors, full_matrices=False).Vh[:13].T
    )
    (query_indices, ids, scores), n_computed = scan_block(block[::20], block, 5)
    rows = list(enumerate(vectors.tolist()))
    assert list(
        zip(20 * query_indices, [1, 2, 3, 4, 5] * 50, ids, scores)
    ) == expected_top_products(rows[::20], rows, 5)
    assert n_computed < 0.05 * 50 * len(vectors)


def test_best_matches_query(spark, sample_dir):
    assert_same_table(
        queries.best_matches(spark, sample_dir),
        run_sql(sample_dir, queries_sql.BEST_MATCHES_SQL),
    )
