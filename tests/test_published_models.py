"""Tests for jobs that persist artifacts: wide segment models, Spark ML pipelines and saved maps."""

import json
import subprocess
import sys
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.ml import PipelineModel
from tabcluster.food import WIDE_CATEGORY_COLUMNS
from tabcluster.queries import storage
from tabcluster.queries.inputs import products, read_table, table_path
from tests import brute_force

PLAIN_SPARK_JOB = """
import sys
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

sys.modules["tabcluster"] = None
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", False).getOrCreate()
model, rows, labels = sys.argv[1:]
PipelineModel.load(model).transform(spark.read.parquet(rows)).drop("features", "scaled_features").write.parquet(labels)
"""


def test_wide_query_preserves_all_valid_rows(spark, awkward_dir):
    prepared = brute_force.PreparedDataset(
        brute_force.table(awkward_dir, "food_products"), WIDE_CATEGORY_COLUMNS
    )
    result = storage.wide_category_segments(spark, awkward_dir).collect()
    expected = Counter(
        (row["code"], row["creator"], row["brands"]) for row in prepared.rows
    )
    assert Counter(row[:3] for row in result) == expected and {
        row.prediction for row in result
    } == {0, 1, 2, 3}


def test_raw_scoring_matches_dense_reference(spark, folder):
    prepared = brute_force.load_prepared_products(folder)
    updates = {
        row["update_id"]: row for row in brute_force.table(folder, "product_updates")
    }
    new_rows = [row for row in updates.values() if prepared.status(row) == "scored"]
    vectors = np.vstack([prepared.scaled, prepared.scale(new_rows)])
    keys = [("stored", None, row["code"]) for row in prepared.rows]
    keys += [("new", row["update_id"], row["code"]) for row in new_rows]
    sq_norms = (vectors**2).sum(axis=1)
    order = sorted(range(len(keys)), key=lambda i: (repr(keys[i]), sq_norms[i]))
    result = sorted(
        storage.portable_raw_scoring(spark, folder).collect(),
        key=lambda row: (repr(row[:3]), row[3]),
    )
    assert [row[:3] for row in result] == [keys[i] for i in order]
    assert_allclose([row.sq_length for row in result], sq_norms[order])
    labels = np.array([row.prediction for row in result])
    is_stored = np.array(order) < len(prepared.rows)
    centres = np.array(
        [
            vectors[order][is_stored & (labels == label)].mean(axis=0)
            for label in range(4)
        ]
    )
    assert (
        np.mean(
            brute_force.sq_distances(vectors[order], centres).argmin(axis=1) == labels
        )
        >= 0.95
    )
