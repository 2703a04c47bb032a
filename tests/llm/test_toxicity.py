"""Tests for the subword classifier, based on held-out accuracy. The insults and their misspellings are synthetic."""

import random
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from tabcluster.functions.columns import create_local_dataframe
from tabcluster.llm import queries
from tabcluster.llm.subwords import (
    Bags,
    SubwordClassifier,
    SubwordSettings,
    subword_buckets,
)
from tabcluster.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpora import (
    Doc,
    make_docs_df,
    sort_rows,
    make_edge_case_docs,
    generate_text,
)
from tests.support import data_dir, run_sql

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["blorfgast", "snivelwump", "kr\xf6tzling"]
HARMLESS = ["line", "swivel", "coast"]
MISSPELT = ["blorfgaast", "SNIVELWUMPS!", "kr\xd6tzlinge"]


def count_subwords(word):
    padded = f"<{word}>"
    return Counter(
        [
            (word,),
            *(padded[i : i + n] for n in (3, 4, 5) for i in range(len(padded) - n + 1)),
        ]
    )


def make_labelled_docs():
    rng = random.Random(3)
    texts = [
        f"{generate_text(rng, 20)} {rng.choice(HARMLESS if i % 5 else INSULTS)}"
        for i in range(600)
    ]
    docs = [Doc(1000 + i, text) for i, text in enumerate(texts)]
    labels = [(doc.doc_id, int(doc.doc_id % 5 == 0)) for doc in docs]
    edge_case_labels = [
        *((doc_id, 0) for doc_id in (4, 200, 201)),
        (5, None),
        (None, 1),
        (-7, 1),
    ]
    return [*docs, *make_edge_case_docs()], [*labels, *labels[:9], *edge_case_labels]


@pytest.fixture(scope="module")
def model(spark):
    docs, labels = make_labelled_docs()
    return fit_toxicity(
        make_docs_df(spark, docs),
        create_local_dataframe(spark, labels, LABEL_SCHEMA),
        sample_rows=200,
    )


def test_flags_unseen_misspellings_but_not_clean_text(model):
    rng = random.Random(4)
    assert (
        model.predict(
            pa.array(
                [f"{generate_text(rng, 12)} {word}" for word in INSULTS + MISSPELT]
            )
        ).min()
        > 0.5
    )
    assert (
        model.predict(
            pa.array([*(generate_text(rng, 20) for _ in range(200)), "", None])
        ).max()
        < 0.5
    )


def test_shared_subwords_hash_to_shared_buckets():
    words = [
        *INSULTS,
        *HARMLESS,
        "blorfgaast",
        "kr\xf6te",
        "a",
        "",
        "aaaaaa",
        "\U0001f600\U0001f600",
    ]
    word_indices, buckets = subword_buckets(pa.array(words), SubwordSettings())
    bucket_counts = [Counter(buckets[word_indices == i]) for i in range(len(words))]
    for (left, left_buckets), (right, right_buckets) in product(
        zip(words, bucket_counts), repeat=2
    ):
        assert (left_buckets & right_buckets).total() == (
            count_subwords(left) & count_subwords(right)
        ).total()


def test_first_training_step_follows_negative_cross_entropy_gradient():
    texts = ["blorfgast w1", "w1 w2 w2", "coast", "w2 blorfgast blorfgast", ""]
    labels = np.array([1, 0, 0, 1, 0])
    initial, updated = (
        SubwordClassifier.fit(
            pa.array(texts), labels, np.ones(5), SubwordSettings(steps=steps)
        )
        for steps in (0, 1)
    )

    def loss(embeddings):
        probabilities = replace(initial, embeddings=embeddings).predict(pa.array(texts))
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).sum()

    deltas = 1e-3 * np.eye(initial.embeddings.size).reshape(
        -1, *initial.embeddings.shape
    )
    assert_array_equal(
        np.sign(updated.embeddings.ravel()),
        [np.sign(loss(-delta) - loss(delta)) for delta in deltas],
    )


def test_pruning_low_evidence_subwords_preserves_accuracy():
    table = run_sql(
        data_dir("sf0.1"),
        "SELECT text, toxic FROM documents JOIN labels USING (doc_id) ORDER BY doc_id",
    )
    texts = table["text"].combine_chunks()
    labels = table["toxic"].to_numpy()
    split = table.num_rows // 2

    def count_errors(settings):
        classifier = SubwordClassifier.fit(
            texts[:split], labels[:split], np.ones(split), settings
        )
        return np.count_nonzero(
            (classifier.predict(texts[split:]) >= 0.5) != labels[split:]
        )

    assert count_errors(SubwordSettings()) <= count_errors(SubwordSettings(evidence=0))


@pytest.mark.parametrize("pairs", [0, 3, 45, 2000])
def test_score_is_softmax_of_mean_embedding_for_any_text_length(model, pairs):
    _, buckets = subword_buckets(
        pa.array(["w1"] * 2 * pairs + ["blorfgast"]), model.settings
    )
    embeddings = dict(zip(model.buckets, model.embeddings))
    average = sum(embeddings.get(bucket, 0) for bucket in buckets) / (
        len(buckets) + model.settings.end_subwords
    )
    exp_logits = np.exp(average @ model.output + model.bias)
    assert_allclose(
        model.predict(pa.array(["W1, w1 " * pairs + "blorfgast."])),
        exp_logits[1] / exp_logits.sum(),
    )


def test_backward_pass_is_transpose_of_averaging():
    bags = Bags.of(
        pa.array([doc.text for doc in make_edge_case_docs()]),
        SubwordSettings(bucket_bits=8),
    )
    per_bucket, per_text = np.split(
        np.random.default_rng(0).normal(size=256 + bags.texts), [256]
    )
    assert bags.average(per_bucket) @ per_text == pytest.approx(
        bags.spread(per_text, 256) @ per_bucket
    )


def test_fit_is_independent_of_row_order(spark, model):
    docs, labels = make_labelled_docs()
    refitted = fit_toxicity(
        make_docs_df(spark, docs[::-1], 1),
        create_local_dataframe(spark, labels, LABEL_SCHEMA),
        sample_rows=200,
    )
    assert_array_equal(refitted.embeddings, model.embeddings)


def test_scores_all_edge_case_documents_by_text_only(spark, model):
    docs = [*make_edge_case_docs(), Doc(900, "you snivelwump")]
    df = make_docs_df(spark, docs)
    rows = score_toxicity(df, model).collect()
    assert sort_rows(row[:4] for row in rows) == sort_rows(docs) and {
        row.key for row in rows
    } == {"mine"}
    assert_allclose(
        [row.score for row in rows], model.predict(pa.array([row.text for row in rows]))
    )
    assert [row.doc_id for row in rows if row.predicted] == [900]
    assert drop_toxic(df, model).collect() == df.collect()[:-1]


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(1, 0)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(spark, labels, predicted):
    df = make_docs_df(spark, [Doc(1, None), Doc(2, "a b")], 1)
    model = fit_toxicity(df, create_local_dataframe(spark, labels, LABEL_SCHEMA))
    assert [row.predicted for row in score_toxicity(df, model).collect()] == [
        predicted
    ] * 2
    assert score_toxicity(make_docs_df(spark, []), model).collect() == []


def test_query_is_accurate_on_held_out_documents(spark):
    folder = data_dir("sf0.01")
    scores_df = queries.toxicity_scores(spark, folder).join(
        queries.read_table(spark, folder, "labels"), "doc_id", "left"
    )
    pdf = scores_df.toPandas()
    assert (
        pdf.doc_id.is_unique
        and len(pdf) == queries.read_table(spark, folder, "documents").count()
    )
    positive_rates = pdf[pdf.held_out].groupby("toxic").predicted.mean()
    assert (
        positive_rates[1] > 0.8
        and positive_rates[0] < 0.05
        and pdf.score.between(0, 1).all()
    )


def test_query_scores_document_with_null_id(spark, tmp_path):
    make_docs_df(spark, [Doc(None, "a b")]).select(*Doc._fields).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_local_dataframe(spark, [(None, 1)], LABEL_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert queries.toxicity_scores(spark, str(tmp_path)).drop("score").collect() == [
        (None, False, 0)
    ]
