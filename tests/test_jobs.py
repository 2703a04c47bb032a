"""End-to-end tests for the batch jobs, job reruns and the CLI."""

import json
from collections import Counter
from dataclasses import replace
from itertools import permutations

import numpy as np
import pytest
from pyspark.ml.clustering import KMeansModel

from tabcluster import cli
from tabcluster.food import PRODUCT_COLUMNS
from tabcluster.functions import seeding
from tabcluster.functions.columns import create_local_dataframe
from tabcluster.plans import requests, study, words
from tabcluster.queries import preparation, storage
from tabcluster.queries.inputs import read_table, table_path
from tabcluster.roles import ColumnRoles
from tabcluster.sources.delimited import read_tsv
from tabcluster.sources.warehouse import Warehouse
from tests import awkward, brute_force


@pytest.fixture
def exports(tmp_path) -> str:
    awkward.write_export(
        tmp_path / "exports" / "first.tsv", awkward.make_product_rows(60, seed=1)
    )
    return str(tmp_path / "exports")


@pytest.fixture
def stocked(warehouse, awkward_dir) -> Warehouse:
    warehouse.attach("data", "products", table_path(awkward_dir, "food_products"))
    return warehouse


def test_parameter_study_of_export_files(spark, exports):
    prepared = brute_force.PreparedDataset(
        [row.asDict() for row in read_tsv(spark, exports).collect()]
    )
    result = study.parameter_study(spark, exports).collect()
    metrics = {row.metric: row.amount for row in result if not row.setting}
    assert (metrics["raw_rows"], metrics["raw_columns"]) == (60, len(PRODUCT_COLUMNS))
    assert (metrics["kept_rows"], metrics["kept_columns"]) == (
        len(prepared.rows),
        len(prepared.columns),
    )
    dropped_counts = [
        row.amount for row in sorted(result) if row.metric == "columns_dropped"
    ]
    assert len(dropped_counts) == 9 and dropped_counts == sorted(
        dropped_counts, reverse=True
    )
    assert [
        row.setting
        for row in result
        if row.metric == "silhouette" and -1 <= row.score <= 1
    ] == list(range(2, 10))


def test_plain_spark_loads_published_model(spark, awkward_dir):
    prepared = brute_force.load_prepared_products(awkward_dir)
    result = (
        storage.publish_portable_model(spark, awkward_dir)
        .toPandas()
        .sort_values(["prediction", "feature_no"])
    )
    centres = result.coordinate.to_numpy().reshape(2, -1)
    totals = result.groupby("prediction").first()
    assert list(totals.members) == list(
        np.bincount(brute_force.sq_distances(prepared.scaled, centres).argmin(axis=1))
    )
    assert totals.cost.sum() == pytest.approx(
        brute_force.cost(prepared.scaled, centres)
    )


def test_refresh_keeps_segment_ids_stable(spark, folder):
    rows = storage.refresh_segments(spark, folder).collect()
    merged = Counter(
        storage.merge_product_updates(spark, folder).drop("outcome").collect()
    )
    assert (
        rows
        and Counter(row[:3] for row in rows) <= merged
        and {row.prediction for row in rows} == {0, 1, 2, 3}
    )
    assert all(
        row.moved == (None if row.old_prediction is None else row[3] != row[4])
        for row in rows
    )
    transitions = Counter(row[3:5] for row in rows if row.old_prediction is not None)
    moves = [
        sum(n for (old, new), n in transitions.items() if old != perm[new])
        for perm in permutations(range(4))
    ]
    assert moves[0] == min(moves)


def test_word_count_reads_files_and_requires_path(spark, tmp_path):
    (tmp_path / "words.txt").write_bytes(b"a b  a\r\n\rB a,\tb \n")
    assert dict(words.word_count(spark, str(tmp_path)).collect()) == {
        "": 3,
        "a": 2,
        "b": 1,
        "B": 1,
        "a,\tb": 1,
    }
    with pytest.raises(ValueError, match="path is required"):
        words.word_count(spark, "")
    with pytest.raises(SystemExit):
        cli.main(["wordcount"], spark)


@pytest.mark.parametrize("kind", ["warehouse", "database"])
def test_cli_ingests_clusters_and_scores(spark, exports, awkward_dir, tmp_path, kind):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    jdbc_options = {
        "url": f"jdbc:derby:{tmp_path}/derby;create=true",
        "pushDownPredicate": "false",
    }
    (tmp_path / "database").write_text(json.dumps(jdbc_options))
    model_args = ["--model", str(tmp_path / "model")]

    def run_cli(command, *args):
        cli.main(
            [
                command,
                *args,
                f"--{kind}",
                str(tmp_path / kind),
                "--output",
                str(tmp_path / command),
            ],
            spark,
        )
        return spark.read.parquet(str(tmp_path / command)).collect()

    assert run_cli("ingest", exports) == [(60, 64)]
    sizes = dict(run_cli("cluster", *model_args, "--k", "3"))
    assert sorted(sizes) == [0, 1, 2] and len(run_cli("results")) == sum(sizes.values())
    scored = run_cli(
        "score",
        table_path(awkward_dir, "product_updates"),
        *model_args,
        "--experiment",
        "new",
    )
    assert {row.status for row in scored} == {"scored", "incomplete", "invalid"}


def test_request_with_too_many_centres_fails_after_other_requests_run(
    spark, warehouse, tmp_path, monkeypatch
):
    warehouse.replace(
        "data", "line", spark.range(40).selectExpr("id AS code", "id * id AS x")
    )
    rows = [(1, "huge", "999999999", None), (2, "small", "3", None)]
    requests_df = create_local_dataframe(
        spark,
        rows,
        "request_id bigint, experiment_name string, k string, random_state string",
    )
    args = (
        warehouse,
        requests_df,
        str(tmp_path / "models"),
        "line",
        ColumnRoles(ignored=("code",)),
    )
    with monkeypatch.context() as patch, pytest.raises(
        ValueError, match="over 30 centres"
    ):
        patch.setattr(seeding, "MAX_CENTRES", 30)
        requests.run_requests(*args)
    assert warehouse.exists("experiments", "small") and not warehouse.exists(
        "experiments", "huge"
    )
    assert sorted(row.clusters for row in requests.run_requests(*args).collect()) == [
        3,
        40,
    ]
