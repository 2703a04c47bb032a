"""Tests for neighbour search and connected components, forcing small inputs to be partitioned like large ones."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from tabcluster.functions.columns import create_local_dataframe
from tabcluster.operators import graph_cut
from tabcluster.operators.components import connected_components
from tabcluster.operators.graph_cut import affinity_clusters
from tabcluster.operators.kmeans import Setting
from tests import brute_force
from tests.support import make_vector_df

_RANDOM = np.random.default_rng(0)
VECTOR_CASES = {
    "cloud": _RANDOM.normal(size=(900, 6)),
    "lattice full of ties": _RANDOM.permutation(list(product(range(9), repeat=3)))
    * 1.0,
    "copies": _RANDOM.permutation(
        [*np.zeros((300, 2)), *-np.zeros((9, 2)), *_RANDOM.integers(0, 9, (600, 2))]
    ),
    "specks and outliers": np.vstack(
        [
            1e6 + _RANDOM.normal(0, 1e-6, (300, 3)),
            _RANDOM.normal(size=(300, 3)),
            _RANDOM.normal(0, 1e12, (12, 3)),
            _RANDOM.normal(5, 1e-9, (9, 3)),
        ]
    ),
}


def collect_neighbor_lists(df) -> dict:
    rows = df.collect()
    assert len({row.src for row in rows}) == len(rows)
    return {row.src: [tuple(neighbor) for neighbor in row.neighbors] for row in rows}


def test_graph_cut_separates_concentric_rings(spark):
    angles = np.random.default_rng(0).uniform(0, 2 * np.pi, 3000)
    rings = (
        np.column_stack([np.cos(angles), np.sin(angles)])
        * (1 + np.arange(3000) % 2)[:, None]
    )
    result = affinity_clusters(
        make_vector_df(spark, rings), "id", "vector", Setting(2)
    ).collect()
    assert (
        len({(row.id % 2, row.cluster) for row in result})
        == len({row.cluster for row in result})
        == 2
    )


def test_graph_cut_separates_long_interleaved_spirals(spark):
    num_rows, rng = 20_000, np.random.default_rng(0)
    turns = np.sqrt(np.linspace(1, 15**2, num_rows)) + rng.normal(0, 1e-4, num_rows)
    angles = 2 * np.pi * turns + np.pi * (np.arange(num_rows) % 2)
    spirals = turns[:, None] * np.column_stack([np.cos(angles), np.sin(angles)])
    result = affinity_clusters(
        make_vector_df(spark, spirals), "id", "vector", Setting(2), neighbors=8
    ).collect()
    assert (
        len({(row.id % 2, row.cluster) for row in result})
        == len({row.cluster for row in result})
        == 2
    )


def test_graph_cut_handles_more_components_than_fit_in_coarsest_level(
    spark, monkeypatch
):
    monkeypatch.setattr(graph_cut, "NODES_PER_CLUSTER", 5)
    vectors = [
        [component + 1000 * (component % 2)]
        for component in range(60)
        for _ in range(4)
    ]
    result = affinity_clusters(
        make_vector_df(spark, vectors), "id", "vector", Setting(2), neighbors=3
    ).collect()
    assert len(result) == len(vectors) and {row.cohesion for row in result} == {1}
    assert (
        len({(row.id // 4 % 2, row.cluster) for row in result})
        == len({row.cluster for row in result})
        == 2
    )


def test_graph_cut_includes_many_small_components_alongside_largest(spark):
    rng = np.random.default_rng(0)
    large = 1e6 + rng.uniform(0, 1000, 650).repeat(6)
    small = rng.uniform(0, 1000, 4000).repeat(3)
    df = make_vector_df(spark, np.concatenate([large, small])[:, None])
    result = affinity_clusters(df, "id", "vector", Setting(2), neighbors=2).collect()
    assert len(result) == len(large) + len(small) and {
        row.cohesion for row in result
    } == {1}
    assert (
        len({(row.id < len(large), row.cluster) for row in result})
        == len({row.cluster for row in result})
        == 2
    )


def test_connected_components_of_chains_stars_and_isolated_nodes(spark):
    rng = np.random.default_rng(0)
    edges = [(node, node + 1) for node in range(-500, 2000)] + [
        (3000, leaf) for leaf in range(2500, 4000)
    ]
    edges += [tuple(pair) for pair in rng.integers(4000, 6000, (900, 2)).tolist()]
    edges_df = create_local_dataframe(
        spark, rng.permutation(edges).tolist(), "src bigint, dst bigint"
    )
    root_by_node = brute_force.lowest_reachable(list(range(-500, 6000)), edges)
    sizes = Counter(root_by_node.values())
    result = connected_components(
        spark.range(-500, 6000).toDF("node"), edges_df, chunk_edges=400
    ).collect()
    assert sorted(result) == sorted(
        (node, root, sizes[root]) for node, root in root_by_node.items()
    )
