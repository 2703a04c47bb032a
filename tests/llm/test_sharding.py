"""Tests for histogram-sort sharding against a full sort."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tabcluster.llm import queries, sharding
from tests.llm.corpora import (
    Doc,
    make_docs_df,
    sort_rows,
    make_edge_case_docs,
    load_docs,
)
from tests.support import get_physical_plan


def collect_shard_assignments(sharded_df):
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    counts = Counter(row.shard for row in rows)
    assert [row.slot for row in rows] == [
        slot for count in counts.values() for slot in range(count)
    ]
    return rows


def boundary_errors(rows, shards):
    sizes = np.bincount([row.shard for row in rows], [row.size for row in rows], shards)
    assert len(sizes) == shards
    return np.abs(np.cumsum(sizes) - np.arange(1, shards + 1) * sizes.sum() / shards)


def test_all_edge_case_documents_are_sharded_in_key_order(spark):
    df = make_docs_df(spark, make_edge_case_docs()).withColumn(
        "hash", F.xxhash64("text")
    )
    rows = collect_shard_assignments(sharding.shard_documents(df, 5, part_bytes=3000))
    assert sort_rows(row[:4] for row in rows) == sort_rows(make_edge_case_docs())
    assert [(row.hash, row.doc_id) for row in rows] == sort_rows(
        (row.hash, row.doc_id) for row in rows
    )
    assert all(
        row.size == len((row.text or "").encode()) + 16
        and row.key == row.part == "mine"
        for row in rows
    )
    assert boundary_errors(rows, 5).max() <= max(row.size for row in rows) / 2


def test_probe_refinement_splits_skewed_duplicates_with_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PROBES", 64)
    docs = [Doc(i, "copied" if i % 3 == 0 else str(i**2)) for i in range(9000)]
    sharded_df = sharding.shard_documents(make_docs_df(spark, docs), 8, tolerance=0.002)
    assert get_physical_plan(sharded_df).count(" Exchange ") == 1
    rows = collect_shard_assignments(sharded_df)
    assert boundary_errors(rows, 8).max() <= 0.002 * sum(row.size for row in rows) / 8
    assert len({row.shard for row in rows if row.text == "copied"}) > 2


def test_written_shards_preserve_custom_sort_order(spark, tmp_path):
    df = make_docs_df(spark, [Doc(i, "x") for i in range(30)])
    sharding.write_shards(
        sharding.shard_documents(df, 3, order=-F.col("doc_id")),
        str(tmp_path / "shards"),
    )
    written_ids = [
        pq.read_table(tmp_path / f"shards/shard={shard}")["doc_id"].to_pylist()
        for shard in range(3)
    ]
    assert written_ids == np.arange(30)[::-1].reshape(3, 10).tolist()


@pytest.mark.parametrize("rows", [0, 1, 3])
def test_fewer_rows_than_shards(spark, rows):
    result = collect_shard_assignments(
        sharding.shard_documents(
            make_docs_df(spark, [Doc(i, None) for i in range(rows)]), 9
        )
    )
    assert len({row.shard for row in result}) == len(result) == rows and all(
        0 <= row.shard < 9 for row in result
    )


def test_byte_balanced_shards_query(spark, sample_dir):
    rows = collect_shard_assignments(queries.byte_balanced_shards(spark, sample_dir))
    texts = [(doc.doc_id, doc.text.encode()) for doc in load_docs(sample_dir)]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes") for doc_id, text in texts
    ]
    assert sort_rows(row[:4] for row in rows) == sort_rows(expected)
    assert (
        boundary_errors(rows, queries.NUM_SHARDS).max()
        <= max(row.size for row in rows) / 2
    )
