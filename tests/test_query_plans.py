"""Test physical plan properties that affect performance on large tables."""

import re

import pytest
from tabcluster.queries import clustering, preparation, profiling, segments, text
from tabcluster.queries.inputs import read_valid_panels
from tests.support import get_physical_plan


def scanned_columns(plan: str) -> set[str]:
    return {
        name
        for scan in re.findall(r"FileScan parquet \[(.*?)\]", plan)
        for name in re.findall(r"(\w+)#", scan)
    }


@pytest.mark.parametrize(
    "query",
    [
        profiling.column_kind_profile,
        preparation.load_prepared_dataset,
        preparation.one_hot_encode,
        text.approx_frequent_words,
    ],
)
def test_text_processing_uses_no_python_udfs(spark, sample_dir, query):
    assert not re.search(
        "Python|Arrow|Pandas", get_physical_plan(query(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        preparation.load_prepared_dataset,
        clustering.kmeans_predict,
        clustering.divisive_clusters,
    ],
)
def test_applying_a_model_needs_no_shuffle(spark, sample_dir, query):
    assert "Exchange" not in get_physical_plan(query(spark, sample_dir))


def test_scans_prune_columns_and_push_down_filters(spark, sample_dir):
    assert scanned_columns(
        get_physical_plan(clustering.kmeans_predict(spark, sample_dir))
    ) == {"panel_id", "readings"}
    plan = get_physical_plan(preparation.load_prepared_dataset(spark, sample_dir))
    assert (
        not scanned_columns(plan) & {"url", "ingredients_text"}
        and "PushedFilters: [IsNotNull(" in plan
    )


def test_top_n_queries_limit_before_shuffle_and_evaluate_udf_once(spark, sample_dir):
    plan = get_physical_plan(segments.cluster_exemplars(spark, sample_dir))
    assert (
        re.search("WindowGroupLimit .*Partial", plan)
        and plan.count("ArrowEvalPython") == 1
    )
    assert "TakeOrderedAndProject" in get_physical_plan(
        profiling.preview_rows(spark, sample_dir)
    )
