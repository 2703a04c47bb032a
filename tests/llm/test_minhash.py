"""Check the chosen-path similarity join against a brute-force comparison of all pairs."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tabcluster.llm import minhash, queries
from tabcluster.llm.minhash import (
    TileConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tabcluster.llm.path_trees import PathForest
from tabcluster.llm.shingle_sets import TOKENS, ShingleSets
from tabcluster.sources.scratch import session_settings
from tests.brute_force import lowest_reachable
from tests.llm.corpora import (
    Doc,
    make_docs_df,
    sort_rows,
    ascii_lower,
    make_edge_case_docs,
    load_docs,
    split_words,
)
from tests.support import data_dir


def shingles(text):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def expected_classes(docs, threshold_pct):
    sets = [shingles(doc.text) for doc in docs]
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(docs)), 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and 100 * overlap >= threshold_pct * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    components = lowest_reachable(list(range(len(docs))), edges)
    min_doc_ids = {}
    for doc_id, i in sorted(
        (doc.doc_id, i) for i, doc in enumerate(docs) if doc.doc_id is not None
    ):
        min_doc_ids.setdefault(components[i], doc_id)
    assignments = (
        (doc.doc_id, len(sets[i]), min_doc_ids.get(components[i]))
        for i, doc in enumerate(docs)
    )
    return sort_rows((*row, row[0] == row[2]) for row in assignments)


def make_word_sequence(prefix, start, end):
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def make_edited_text(rng, prefix, num_edits):
    words = make_word_sequence(prefix, 0, 200).split()
    for index in rng.sample(range(200), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def test_edge_case_docs_and_pairs_at_similarity_threshold(spark):
    at_threshold = [
        Doc(300, make_word_sequence("a", 0, 104)),
        Doc(301, make_word_sequence("A", 0, 84)),
    ]
    below_threshold = [
        Doc(302, make_word_sequence("b", 0, 104)),
        Doc(303, make_word_sequence("b", 0, 83)),
    ]
    docs = [
        *make_edge_case_docs(),
        *at_threshold,
        *below_threshold,
        Doc(304, make_edge_case_docs()[125].text + " more"),
        Doc(305, " one\n"),
    ]
    result = sort_rows(cluster_near_duplicates(make_docs_df(spark, docs)).collect())
    assert result == expected_classes(docs, 80)
    assert [row[2] for row in result if row[0] in range(300, 306)] == [
        300,
        300,
        302,
        303,
        205,
        203,
    ]


def test_drop_near_duplicates_leaves_retained_rows_unchanged(spark):
    long_text = make_word_sequence("a", 0, 30_000)
    other_text = make_word_sequence("b", 0, 100)
    expected = [
        Doc(1, long_text),
        Doc(1, long_text),
        Doc(2, other_text, None, None),
        Doc(3, None),
        Doc(4, ""),
        Doc(None, "alone"),
    ]
    df = make_docs_df(
        spark,
        [
            Doc(2, f"{long_text} more"),
            Doc(5, other_text.upper()),
            Doc(None, other_text),
            *expected,
        ],
    )
    result_df = drop_near_duplicates(df)
    assert result_df.columns == df.columns and sort_rows(
        result_df.collect()
    ) == sort_rows(make_docs_df(spark, expected).collect())


def test_finds_all_matches_in_dense_clusters_chains_and_shared_passages(
    spark, monkeypatch
):
    rng = random.Random(0)
    real_compare = minhash._compare
    group_sizes = []

    def compare_spy(words, percent, visits):
        group_sizes.extend(
            count for _, count in visits.groupBy("meeting").count().collect()
        )
        return real_compare(words, percent, visits)

    monkeypatch.setattr(minhash, "_compare", compare_spy)
    dense_cluster = [
        make_word_sequence("c", 0, 200),
        *(make_edited_text(rng, "c", rng.choice([1, 1, 2, 3, 4])) for _ in range(200)),
    ]
    chain = [make_word_sequence("d", 7 * step, 7 * step + 100) for step in range(100)]
    shared_passage = [
        f"{make_word_sequence('p', 0, 60)} {make_word_sequence(f'own{i // 2}-', 0, 40 + i % 2 * 9)}"
        for i in range(300)
    ]
    docs = [
        Doc(*row)
        for row in enumerate(rng.sample([*dense_cluster, *chain, *shared_passage], 601))
    ]
    result_df = cluster_near_duplicates(
        make_docs_df(spark, docs),
        PathForest(85, leaf_sets=40),
        tiles=TileConfig(sets=20),
    )
    assert (
        sort_rows(result_df.collect()) == expected_classes(docs, 85)
        and max(group_sizes) < 70
    )


def test_comparison_cost_is_linear_in_near_duplicate_cluster_size(spark, monkeypatch):
    real_compare, row_counts = minhash._compare, []

    def compare_spy(words, percent, visits):
        row_counts.append(visits.count())
        return real_compare(words, percent, visits)

    monkeypatch.setattr(minhash, "_compare", compare_spy)
    docs = [
        Doc(doc_id, make_edited_text(random.Random(doc_id), "c", 1))
        for doc_id in range(1500)
    ]
    assert (
        cluster_near_duplicates(make_docs_df(spark, docs), tiles=TileConfig(sets=50))
        .where("kept")
        .count()
        == 1
    )
    assert sum(row_counts) == 2 * len(docs)


def test_low_recall_target_is_met_with_few_trees(spark):
    docs = [
        Doc(2 * pair + side, make_word_sequence(f"w{pair}-", 0, 24 - 3 * side))
        for pair in range(1500)
        for side in (0, 1)
    ]
    recall = (
        cluster_near_duplicates(make_docs_df(spark, docs), PathForest(85, recall=0.6))
        .where("NOT kept")
        .count()
        / 1500
    )
    assert 0.6 < recall < 0.95
    assert (
        PathForest(85, 0.6).trees_for(4)
        == 1
        < PathForest(85).trees_for(1)
        < PathForest(85).trees_for(9)
        < 30
    )


def test_token_matches_are_binomial_and_overlaps_are_exact():
    texts = [
        make_word_sequence(f"w{pair}-", 0, 104 - 15 * side)
        for pair in range(1000)
        for side in (0, 1)
    ]
    tokens = ShingleSets.of(pa.array(texts), 5).tokens()
    match_counts = (tokens[::2] == tokens[1::2]).sum(axis=1)
    assert match_counts.mean() == pytest.approx(0.85 * TOKENS, rel=0.005)
    assert match_counts.var() == pytest.approx(0.85 * 0.15 * TOKENS, rel=0.15)
    texts = [make_edited_text(random.Random(seed), "c", 3) for seed in range(20)]
    expected = [
        [len(shingles(left) & shingles(right)) for right in texts] for left in texts
    ]
    assert (
        np.triu(ShingleSets.of(pa.array(texts), 5).overlaps() - expected, 1) == 0
    ).all()


@pytest.mark.parametrize(
    "docs", [[], [Doc(1, None), Doc(2, None)]], ids=["empty table", "no words"]
)
def test_empty_table_or_null_texts(spark, docs):
    assert sort_rows(
        cluster_near_duplicates(make_docs_df(spark, docs)).collect()
    ) == expected_classes(docs, 80)
    assert drop_near_duplicates(make_docs_df(spark, docs)).count() == len(docs)


def test_query(spark):
    folder = data_dir("sf0.01")
    assert sort_rows(
        queries.minhash_classes(spark, folder).collect()
    ) == expected_classes(load_docs(folder), 85)


def test_small_checkpoints_do_not_write_one_file_per_shuffle_partition(
    spark, monkeypatch
):
    rng, partition_counts = random.Random(0), []
    docs = [
        Doc(doc_id, make_edited_text(rng, "a", 1 + doc_id % 4)) for doc_id in range(60)
    ]
    docs_df = make_docs_df(spark, docs).coalesce(2)
    real_checkpoint = type(docs_df).checkpoint
    shuffle_partitions = spark.sparkContext.defaultParallelism + 16

    def checkpoint_spy(df):
        checkpointed_df = real_checkpoint(df)
        partition_counts.append(checkpointed_df.rdd.getNumPartitions())
        return checkpointed_df

    monkeypatch.setattr(type(docs_df), "checkpoint", checkpoint_spy)
    settings = {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        rows = cluster_near_duplicates(
            docs_df, PathForest(leaf_sets=40), tiles=TileConfig(sets=16)
        ).collect()
    assert sort_rows(rows) == expected_classes(docs, 80)
    # Only the two full-text comparisons are distributed across all shuffle partitions.
    assert sum(count >= shuffle_partitions for count in partition_counts) <= 2
