"""Tests for incremental neighbour graph updates and recall measurement, checked against brute-force search."""

import numpy as np
import pytest

from tabcluster import cli
from tabcluster.plans.graphs import update_graph
from tabcluster.sources.scratch import checkpoint, snapshot
from tests import brute_force
from tests.support import make_vector_df
from tests.test_graphs import collect_neighbor_lists


def test_stored_graph_tracks_inserts_updates_and_deletes(spark, warehouse):
    for vectors in ([], [[1]], [[1], [3], [7]], [[1], [2]], []):
        graph_df = update_graph(
            warehouse, make_vector_df(spark, vectors), "id", "vector"
        )
        expected = brute_force.neighbors(np.arange(len(vectors)), np.array(vectors))
        assert (
            collect_neighbor_lists(graph_df.withColumnRenamed("id", "src")) == expected
        )


def test_cli_link_writes_neighbors_for_nutrient_panels(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "links")
    panels_path = f"{sample_dir}/nutrient_panels.parquet"
    cli.main(
        [
            "link",
            panels_path,
            "--warehouse",
            str(tmp_path / "tables"),
            "--output",
            output_path,
        ],
        spark,
    )
    assert spark.read.parquet(output_path).count() == 30 * len(
        brute_force.load_panels(sample_dir)[0]
    )
