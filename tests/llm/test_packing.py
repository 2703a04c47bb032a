"""Tests for best-fit packing against a brute-force reference, and for per-bin constraints."""

import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabcluster.llm import corpus, queries
from tabcluster.llm.packing import (
    PackingRules,
    pack_best_fit,
    pack_contexts,
    pack_documents,
)
from tabcluster.sources.scratch import materialize
from tests.llm.corpora import (
    Doc,
    make_docs_df,
    sort_rows,
    make_edge_case_docs,
    load_docs,
    split_words,
)

RULES = PackingRules(
    100, max_sources=2, source_conflicts=[("web", None), ("Books", "absent")]
)
PIECES = st.tuples(
    st.integers(0, 100),
    st.sampled_from(["web", "a", "b", None]),
    st.none() | st.integers(0, 3),
)


def is_valid_bin(pieces, rules):
    sizes, sources, clusters = zip(*pieces)
    clusters = [cluster for cluster in clusters if cluster is not None]
    return (
        sum(sizes) <= rules.capacity
        and len(set(clusters)) == len(clusters)
        and len(set(sources)) <= rules.max_sources
        and not any({*pair} <= {*sources} for pair in rules.source_conflicts)
    )


def assert_valid_packing(rows, docs, rules):
    """Assert that every word of every document is in exactly one valid bin, and return the fill ratio."""
    spans = [
        (doc.doc_id, start, min(rules.capacity, size - start))
        for doc in docs
        for size in [len(split_words(doc.text))]
        for start in range(0, max(size, 1), rules.capacity)
    ]
    assert sort_rows((row.doc_id, row.start, row.size) for row in rows) == sort_rows(
        spans
    )
    bins = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.bin_offset, row.size)):
        assert row.bin_offset == sum(size for size, _, _ in bins[row.bin_id])
        bins[row.bin_id].append((row.size, row.source, row.cluster))
    assert all(is_valid_bin(pieces, rules) for pieces in bins.values())
    return sum(row.size for row in rows) / (len(bins) * rules.capacity)


def assert_valid_contexts(contexts, docs, rules):
    """Assert that every document's words can be recovered from the contexts alone, and return the fill ratio."""
    expected = [
        (doc.doc_id, doc.source, start, words[start : start + rules.capacity])
        for doc in docs
        for words in [split_words(doc.text)]
        for start in range(0, max(len(words), 1), rules.capacity)
    ]
    context_pieces = (
        zip(row.doc_ids, row.sources, row.starts, map(split_words, row.texts))
        for row in contexts
    )
    assert sort_rows(
        piece for pieces in context_pieces for piece in pieces
    ) == sort_rows(expected)
    for row in contexts:
        assert row.sizes == [
            len(split_words(text)) for text in row.texts
        ] and row.size == sum(row.sizes)
        assert row.size <= rules.capacity and len(set(row.sources)) <= rules.max_sources
    return sum(row.size for row in contexts) / (len(contexts) * rules.capacity)


@settings(deadline=None)
@given(st.lists(PIECES))
def test_best_fit_selects_fullest_compatible_bin(pieces):
    bins, expected = [], []
    for piece in pieces:
        loads = [
            (
                sum(size for size, _, _ in packed)
                if is_valid_bin([*packed, piece], RULES)
                else -1
            )
            for packed in bins
        ]
        if max(loads, default=-1) < 0:
            bins.append([])
            loads.append(0)
        expected.append((np.argmax(loads), max(loads)))
        bins[np.argmax(loads)].append(piece)
    assert (
        pack_best_fit(
            *([piece[field] for piece in pieces] for field in range(3)), RULES
        )
        == expected
    )


def test_edge_case_packing_is_complete_and_independent_of_partitioning(spark):
    dfs = make_docs_df(spark, make_edge_case_docs()), make_docs_df(
        spark, make_edge_case_docs()[::-1], 1
    )
    rows, repartitioned_rows = (
        pack_documents(df, RULES, pool_pieces=130).collect() for df in dfs
    )
    assert assert_valid_packing(
        rows, make_edge_case_docs(), RULES
    ) > 0.95 and sort_rows(rows) == sort_rows(repartitioned_rows)
    assert sorted(row.copy for row in rows if row.doc_id == 4) == [0, 1, 2, 3]


def test_skewed_cluster_is_distributed_across_pools(spark):
    df = make_docs_df(spark, [Doc(i if i % 3 else 0, "x") for i in range(3000)])
    rows = pack_documents(
        df, RULES, size=F.lit(30), cluster=F.col("doc_id"), pool_pieces=300
    ).collect()
    bin_ids = {row.bin_id for row in rows if row.doc_id == 0}
    assert (
        len(bin_ids) == 1000
        and max(Counter(bin_id >> 32 for bin_id in bin_ids).values()) < 150
    )


def test_contexts_match_bins_and_preserve_text_exactly(spark):
    mixed_whitespace_text = " \n" + "a\xa0b \t\U0001f600\r\n\n" * 250 + "last "
    docs = [
        *make_edge_case_docs(),
        Doc(900, mixed_whitespace_text),
        Doc(901, " " * 5000),
        Doc(0, make_edge_case_docs()[2].text),
    ]
    df = make_docs_df(spark, docs)
    contexts = pack_contexts(df, RULES, pool_pieces=130).collect()
    assert assert_valid_contexts(contexts, docs, RULES) > 0.95
    pieces = sort_rows(
        (*piece, row.bin_id)
        for row in contexts
        for piece in zip(row.doc_ids, row.starts, row.texts)
    )
    packed_df = pack_documents(df, RULES, pool_pieces=130).select(
        "doc_id", "start", "bin_id"
    )
    assert sort_rows(
        (doc_id, start, bin_id) for doc_id, start, _, bin_id in pieces
    ) == sort_rows(packed_df.collect())
    for doc in docs[-3:-1]:
        assert (
            "".join(text for doc_id, _, text, _ in pieces if doc_id == doc.doc_id)
            == doc.text
        )


def test_bins_follow_storage_order(spark):
    rng = random.Random(0)
    docs = [
        Doc(i, f"w{i} " * rng.randint(1, 60)) for i in rng.sample(range(3000), 3000)
    ]
    stored_df = materialize(
        make_docs_df(spark, docs)
        .repartitionByRange(12, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    rows = pack_documents(
        stored_df, RULES, position=corpus.storage_order(), pool_pieces=200
    ).collect()
    assert assert_valid_packing(rows, docs, RULES) > 0.95 and all(
        row.bin_id >> 32 == row.doc_id // 200 for row in rows
    )
    tied_rows = pack_documents(
        stored_df, RULES, position=F.when(F.col("doc_id") > 1000, 1), pool_pieces=200
    ).collect()
    assert set(Counter(row.bin_id >> 32 for row in tied_rows).values()) == {200}


def test_empty_table(spark):
    assert pack_documents(make_docs_df(spark, [])).collect() == []
    assert (
        pack_contexts(make_docs_df(spark, []), position=F.col("doc_id")).collect() == []
    )


def test_packed_contexts_query(spark, sample_dir):
    contexts = queries.packed_contexts(spark, sample_dir).collect()
    assert (
        assert_valid_contexts(contexts, load_docs(sample_dir), queries.PACKING_RULES)
        > 0.9
    )
