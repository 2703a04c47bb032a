"""Tests for the prefix trie against a reference dictionary of all prefixes. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tabcluster.functions.columns import create_local_dataframe
from tabcluster.llm.prefix_trie import SHARD_TURNS, PrefixTrie
from tabcluster.llm.ternary_tree import ROOT, TernaryTree
from tests.llm.corpora import sort_rows


def make_turns_df(spark, rows):
    df = create_local_dataframe(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return df.withColumns(
        {
            name: F.lit("mine")
            for name in ("said", "size", "path", "depth", "key", "digest")
        }
    )


def expected_nodes(conversations):
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        turns = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            children[turns[:depth]] |= {turns[: depth + 1]} - {turns[:depth]}
    rows = []
    for prefix, ids in members.items():
        subtree = [node for node in members if node[: len(prefix)] == prefix]
        saved_tokens = sum(
            (len(members[node]) - 1) * len(node[-1][1]) for node in subtree if node
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        stats = (
            len(ids),
            len(children[prefix]),
            sum(not children[node] for node in subtree),
            saved_tokens,
        )
        parent = members[prefix[:-1]][0] if prefix else None
        rows.append(
            (
                ids[0],
                len(prefix),
                parent,
                *stats,
                hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return sort_rows(rows)


@pytest.mark.parametrize("shard_turns", [SHARD_TURNS, 23, 1])
def test_trie_is_independent_of_shard_size(spark, shard_turns):
    rng = random.Random(0)
    messages = [
        ("user", "hi \U0001f600"),
        ("user", ""),
        ("user", None),
        (None, "user"),
        ("", "user"),
        ("bot", "x" * 9000),
    ]
    ids = rng.sample(range(-500, 500), 240) + [-(2**63), 2**63 - 1]
    conversations = {
        conv_id: rng.choices(messages, [9, 1, 1, 1, 1, 1], k=rng.randint(0, 6))
        for conv_id in ids
    }
    conversations |= dict.fromkeys(ids[:80], messages[:2]) | {
        ids[80]: [("bot", "x" * 8999 + "y")]
    }
    rows = [
        (conv_id, 3 * turn or None, *msg)
        for conv_id in ids
        for turn, msg in enumerate(conversations[conv_id])
    ]
    turns_df = make_turns_df(
        spark, [*rng.sample(rows, len(rows)), (None, 0, "user", "nobody's")]
    )
    trie = PrefixTrie.build(
        turns_df,
        create_local_dataframe(spark, zip(ids), "conv_id bigint"),
        shard_turns=shard_turns,
    )
    assert sort_rows(trie.with_end_digests().collect()) == expected_nodes(conversations)
    endings = trie.endings.collect()
    assert sorted(conv_id for row in endings for conv_id in row.members) == sorted(ids)
    assert max(len(row.members) for row in endings) <= shard_turns


def test_breaks_turn_ties_deterministically_and_counts_duplicate_rows(spark):
    rows = [
        (1, 0, "a", "one two"),
        (1, 0, "a", "three"),
        (2, 5, "a", "three"),
        (2, 5, "a", "one two"),
    ]
    turns_df = make_turns_df(spark, rows + [(2, 6, "b", "again")] * 2)
    nodes = (
        PrefixTrie.build(turns_df, size=F.size(F.split("text", " ")))
        .nodes.orderBy("depth")
        .collect()
    )
    assert [row.n_convs for row in nodes] == [2, 2, 2, 1, 1] and nodes[
        0
    ].saved_tokens == 3


def test_very_long_conversations(spark):
    turns_df = spark.range(15_000).selectExpr(
        "id % 3 AS conv_id", "id AS turn", "'user' AS role", "'go on' AS text"
    )
    nodes = PrefixTrie.build(turns_df, shard_turns=100).nodes.orderBy("depth").collect()
    assert [row.saved_tokens for row in nodes] == [50_000, *range(50_000, 0, -10)]
    assert {(row.conv_id, row.n_convs, row.n_leaves) for row in nodes} == {(0, 3, 1)}


def test_empty_table_and_empty_conversations(spark):
    empty_df = make_turns_df(spark, [])
    assert PrefixTrie.build(empty_df).with_end_digests().collect() == []
    root_only_df = PrefixTrie.build(
        empty_df, spark.range(3).toDF("conv_id"), shard_turns=2
    ).with_end_digests()
    assert sort_rows(root_only_df.collect()) == expected_nodes(
        dict.fromkeys(range(3), [])
    )


def test_median_insertion_balances_sibling_search_tree():
    tree = TernaryTree([[turn] for turn in range(1023)])
    level, height = [tree.equal[ROOT]], 0
    while level:
        level = [
            branch[node]
            for node in level
            for branch in (tree.lower, tree.higher)
            if branch[node] != ROOT
        ]
        height += 1
    assert height == 10
