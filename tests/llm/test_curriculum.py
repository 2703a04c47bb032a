"""Check source targets against iterative redistribution, and training order against the schedule integrals."""

from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest

from tabcluster.functions.columns import create_local_dataframe
from tabcluster.llm import queries
from tabcluster.llm.curriculum import mix_sources, select_mixed_documents
from tests.llm.corpora import (
    Doc,
    make_docs_df,
    sort_rows,
    make_edge_case_docs,
    load_docs,
    split_words,
)
from tests.support import get_physical_plan

SCHEDULE_SCHEMA = "source string, weights array<double>"


def redistribute_targets(sizes):
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([3, 1, 2]))
    )
    capped = {}
    while True:
        scale = (1.5 * sizes.total() - sum(capped.values())) / sum(
            weights[name] for name in sizes if name not in capped
        )
        over_cap = {
            name: 2 * size
            for name, size in sizes.items()
            if name not in capped and scale * weights[name] > 2 * size
        }
        if not over_cap:
            return {name: scale * weights[name] for name in sizes} | capped
        capped |= over_cap


def assert_on_target(rows, docs):
    expected = sort_rows((doc.doc_id, len(split_words(doc.text))) for doc in docs)
    assert sort_rows((row.doc_id, row.size) for row in rows) == expected
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = defaultdict(int)
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = redistribute_targets(sizes)
    for row in rows:
        assert (
            row.taken in (0, row.size, 2 * row.size)
            and row.source_size == sizes[row.source]
        )
        assert row.target == pytest.approx(targets[row.source])
        assert (
            abs(sampled_sizes[row.source] - row.target) <= max_doc_sizes[row.source] / 2
        )


def test_edge_case_docs_meet_targets_regardless_of_partitioning(spark):
    docs = [*make_edge_case_docs(), Doc(900, "", source="wordless")]
    results = []
    for df in (make_docs_df(spark, docs), make_docs_df(spark, docs[::-1], 1)):
        results.append(
            mix_sources(
                df, queries.build_source_schedules(df), keep_unused=True
            ).collect()
        )
    assert results[0] == results[1]
    assert_on_target([row for row in results[0] if not row.epoch], docs)
    positions = [row.position for row in results[0] if row.epoch is not None]
    assert positions == sorted(positions) and 0 < positions[0] and positions[-1] < 1
    sampled_size = sum(row.size for row in results[0][: len(positions)])
    assert sampled_size == sum(row.taken for row in results[0] if not row.epoch)
    assert {(row.offset, row["a.b"]) for row in results[0]} == {("mine", "mine")}


def test_training_order_follows_schedules(spark):
    schedules = {"fading": [2.0, 0.0], "flat": [1.0], "late": [0.0, 0.0, 4.0]}
    sources = [*schedules, "unscheduled"]
    df = make_docs_df(
        spark,
        [Doc(doc_id, "a b", source=sources[doc_id % 4]) for doc_id in range(1200)],
    )
    mixed_df = mix_sources(
        df,
        create_local_dataframe(spark, schedules.items(), SCHEDULE_SCHEMA),
        budget=1.0,
    )
    assert (
        "Python" not in get_physical_plan(mixed_df)
        and "Arrow" not in get_physical_plan(mixed_df)
        and "rangepartitioning" in get_physical_plan(mixed_df)
    )
    rows = mixed_df.collect()
    for t in np.linspace(0, 1, 11):
        integrals = {
            "fading": 2 * t - t**2,
            "flat": t,
            "late": 4 * max(t - 0.5, 0) ** 2,
            "unscheduled": 0,
        }
        counts = Counter(row.source for row in rows if row.position <= t)
        assert all(
            abs(counts[source] - 400 * integral) <= 0.51
            for source, integral in integrals.items()
        )


def test_select_mixed_documents_preserves_input_columns(spark):
    df = make_docs_df(spark, [Doc(1, "a b")])
    assert (
        select_mixed_documents(
            df, queries.build_source_schedules(df), budget=9
        ).collect()
        == df.collect() * 2
    )


@pytest.mark.parametrize("weights", [[], [1.0, -1.0], [float("nan")], [None]])
def test_rejects_invalid_schedules(spark, weights):
    with pytest.raises(Exception, match="finite weights"):
        mix_sources(
            make_docs_df(spark, [Doc(1, "a")]),
            create_local_dataframe(spark, [("web", weights)], SCHEDULE_SCHEMA),
        ).collect()


def test_empty_table(spark):
    df = make_docs_df(spark, [])
    assert mix_sources(df, queries.build_source_schedules(df)).collect() == []


def test_query(spark, sample_dir):
    assert_on_target(
        queries.curriculum_mix(spark, sample_dir).collect(), load_docs(sample_dir)
    )
