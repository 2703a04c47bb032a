"""Tests for SimHash near-duplicate classes against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tabcluster.functions.columns import create_local_dataframe
from tabcluster.llm import queries, simhash
from tests.brute_force import lowest_reachable
from tests.llm.corpora import (
    Doc,
    make_docs_df,
    sort_rows,
    ascii_lower,
    make_edge_case_docs,
    generate_text,
    load_docs,
    split_words,
)


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(fingerprints, distance=4):
    edges = [
        (src, dst)
        for src, dst in combinations(set(fingerprints), 2)
        if (src ^ dst).bit_count() <= distance
    ]
    return lowest_reachable(list(set(fingerprints)), edges)


def expected_classes(docs):
    fingerprints = [fingerprint(doc.text) for doc in docs]
    component_by_fp = components(fingerprints)
    min_doc_ids = {}
    for doc_id, fp in reversed(
        sort_rows(zip((doc.doc_id for doc in docs), fingerprints))
    ):
        if doc_id is not None:
            min_doc_ids[component_by_fp[fp]] = doc_id
    return sort_rows(
        (doc.doc_id, fp, min_doc_ids.get(component_by_fp[fp]))
        for doc, fp in zip(docs, fingerprints)
    )


def make_corpus_with_near_duplicates():
    base_text = generate_text(random.Random(1), 900)
    return [
        *make_edge_case_docs(),
        *(
            Doc(300 + i, f"{base_text} {' '.join(map(str, range(i)))}")
            for i in range(12)
        ),
    ]


def test_edge_case_classes_match_reference(spark):
    docs = make_corpus_with_near_duplicates()
    result = simhash.near_duplicate_classes(make_docs_df(spark, docs)).collect()
    assert sort_rows(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result
    ) == expected_classes(docs)
    assert len({row.fingerprint for row in result if row.component_id == 300}) > 1


def test_deduplication_keeps_one_row_per_class(spark):
    df = make_docs_df(spark, make_corpus_with_near_duplicates())
    deduped_df = simhash.drop_near_duplicates(df)
    classes = expected_classes(make_corpus_with_near_duplicates())
    component_by_fp = components([fp for _, fp, _ in classes])
    assert deduped_df.columns == df.columns
    actual = [
        (component_by_fp[fingerprint(row.text)], row.doc_id)
        for row in deduped_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        {(component_by_fp[fp], component_id) for _, fp, component_id in classes}
    )


@pytest.mark.parametrize(
    ("distance", "bucket_rows"), [(4, simhash.BUCKET_ROWS), (4, 40), (3, 60)]
)
def test_oversized_buckets_preserve_connected_components(
    spark, monkeypatch, distance, bucket_rows
):
    monkeypatch.setattr(simhash, "VERIFY_ROWS", 50)
    rng = random.Random(0)
    fingerprints = {2**63 + rng.getrandbits(24) for _ in range(200)}
    for _ in range(200):
        fp = rng.getrandbits(64)
        fingerprints |= {
            fp,
            fp
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice([3, 4, 4, 5]))),
        }
    signed = np.array(list(fingerprints), np.uint64).view(np.int64)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    edges_df = simhash.spanning_edges(
        create_local_dataframe(session, zip(signed), "fingerprint bigint"),
        distance,
        bucket_rows,
    )
    edges = [(src % 2**64, dst % 2**64) for src, dst in edges_df.collect()]
    assert lowest_reachable(list(fingerprints), edges) == components(
        fingerprints, distance
    )


def test_hamming_distance_four_uses_three_segments_with_one_wildcard_each():
    masks = simhash.variant_masks(4).view(np.uint64)
    assert len(set(masks)) == 64 and set(np.bitwise_count(masks)) == {20, 21}


def test_empty_table(spark):
    assert simhash.drop_near_duplicates(make_docs_df(spark, [])).collect() == []


def test_simhash_classes_query(spark, sample_dir):
    expected = [
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in expected_classes(load_docs(sample_dir))
    ]
    assert sort_rows(queries.simhash_classes(spark, sample_dir).collect()) == expected
