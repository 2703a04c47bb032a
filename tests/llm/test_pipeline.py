"""End-to-end tests for the five-stage pipeline on synthetic cases and a full dataset."""

import random
from collections import Counter
from functools import partial

import numpy as np

import corpus_pipeline
from tabcluster.llm.packing import pack_contexts
from tabcluster.llm.queries import PACKING_RULES, read_table
from tabcluster.sources.scratch import materialize
from tests.llm.corpora import (
    Doc,
    make_docs_df,
    make_edge_case_docs,
    generate_text,
    load_docs,
)
from tests.llm.test_packing import assert_valid_contexts
from tests.support import data_dir


def test_every_stage_takes_effect_and_retains_clean_documents(spark):
    input_dir = data_dir("sf0.01")
    rng = random.Random(5)
    labelled_df = read_table(spark, input_dir, "documents").join(
        read_table(spark, input_dir, "labels"), "doc_id"
    )
    toxic_docs = [
        Doc(10_000 + row.doc_id, row.text)
        for row in labelled_df.where("toxic = 1").collect()
    ]
    passage = "\n".join(generate_text(rng, 9) for _ in range(30))
    long_line = generate_text(rng, 3000)
    duplicate_docs = [
        Doc(300, passage),
        Doc(301, passage),
        Doc(302, f"{generate_text(rng, 50)}\n{passage}"),
    ]
    duplicate_docs += [Doc(303, long_line), Doc(304, f"{long_line} more")]
    docs_df = make_docs_df(
        spark, [*make_edge_case_docs(), *toxic_docs, *duplicate_docs]
    )
    columns, outputs = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, input_dir))
        outputs.append(docs_df.collect())

    non_toxic, trimmed, deduped = (
        {row.doc_id: row.text for row in rows} for rows in outputs[:3]
    )
    assert len(non_toxic.keys() & {doc.doc_id for doc in toxic_docs}) < 0.2 * len(
        toxic_docs
    )
    assert non_toxic.keys() >= {
        doc.doc_id for doc in [*make_edge_case_docs(), *duplicate_docs]
    }
    assert (
        trimmed[300] == passage
        and 301 not in trimmed
        and len(trimmed[302]) < len(passage)
    )
    assert (
        304 in trimmed
        and 304 not in deduped
        and deduped.keys() >= {*range(120), 300, 302, 303}
    )
    assert {row.doc_id for row in outputs[3]} <= deduped.keys() and set(
        Counter(outputs[3]).values()
    ) == {1, 2}
    assert_valid_contexts(outputs[4], outputs[3], PACKING_RULES)


def test_every_stage_handles_empty_input(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents").where("doc_id IS NULL")
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        assert docs_df.isEmpty()


def test_run_returns_trimmed_texts_in_schedule_order(spark, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "pack_contexts", partial(pack_contexts, pool_pieces=150)
    )
    input_dir = data_dir("sf0.01")
    contexts = sorted(corpus_pipeline.run(spark, input_dir).collect())
    docs_df = read_table(spark, input_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, input_dir))
    mixed_rows = docs_df.collect()
    input_texts = {doc.doc_id: doc.text for doc in load_docs(input_dir)}
    assert assert_valid_contexts(contexts, mixed_rows, PACKING_RULES) > 0.9
    assert any(row.text != input_texts[row.doc_id] for row in mixed_rows) and all(
        row.n_chars == len(row.text) for row in mixed_rows
    )
    doc_counts = Counter(row.doc_id for row in mixed_rows)
    assert (
        doc_counts.keys() < input_texts.keys()
        and len(doc_counts) > len(input_texts) / 2
        and max(doc_counts.values()) == 2
    )

    sources = sorted({row.source for row in mixed_rows})
    decaying, peaking, rising = positions_by_schedule = [], [], []
    for i, row in enumerate(contexts):
        for source, start in zip(row.sources, row.starts):
            positions_by_schedule[sources.index(source) % 3].extend(
                [i / len(contexts)] * (start == 0)
            )
    assert np.mean(decaying) + 0.04 < np.mean(peaking) < np.mean(rising) - 0.04
