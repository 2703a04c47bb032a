"""Tests that iterative joins do not compound Spark's plan size estimates, which are held in driver memory."""

import re

import numpy as np

from tabcluster.operators.components import find_component_roots
from tabcluster.operators.graph_cut import affinity_clusters
from tabcluster.operators.kmeans import Setting
from tabcluster.sources.scratch import session_settings
from tests.support import make_vector_df


def get_size_estimate_exponent(df, capsys):
    df.explain("cost")
    return max(
        map(int, re.findall(r"sizeInBytes=[\d.]+E\+(\d+)", capsys.readouterr().out)),
        default=0,
    )


def test_graph_cut_levels_do_not_compound_size_estimates(spark, capsys):
    vectors_df = make_vector_df(spark, np.random.default_rng(0).random((6000, 2)))
    clusters_df = affinity_clusters(vectors_df, "id", "vector", Setting(2), neighbors=6)
    assert get_size_estimate_exponent(clusters_df, capsys) < 200
    assert clusters_df.count() == 6000


def test_contractions_do_not_compound_size_estimates(spark, capsys):
    chain_df = spark.range(300, numPartitions=1).selectExpr(
        "id * 7 % 300 AS src", "id * 7 % 300 + 1 AS dst"
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        roots_df = find_component_roots(chain_df, chunk_edges=20).frame
    assert get_size_estimate_exponent(roots_df, capsys) < 100
    assert [row["count"] for row in roots_df.groupBy("leader").count().collect()] == [
        301
    ]
