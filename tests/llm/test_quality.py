"""Tests for Kneser-Ney smoothing against a textbook reference, and for the quality filters built on it."""

import random
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabcluster.functions.columns import create_local_dataframe
from tabcluster.llm import queries
from tabcluster.llm.arrays import index_words
from tabcluster.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    KneserNeyModel,
    estimate_discounts,
)
from tabcluster.llm.ngram_table import Counting, NgramTable, SizingConfig
from tabcluster.llm.quality import (
    evaluate_quality,
    compute_text_metrics,
    compute_perplexity_bands,
)
from tests.llm.corpora import (
    Doc,
    make_docs_df,
    sort_rows,
    make_edge_case_docs,
    generate_text,
    load_docs,
    split_words,
)


def extract_ngrams(text, order):
    tokens = [*[" start"] * (order - 1), *split_words(text), " end"]
    return list(zip(*(tokens[start:] for start in range(order))))


def reference_counts(highest_order_counts, order):
    counts = {order: highest_order_counts}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter()
        for ngram, count in counts[n + 1].items():
            counts[n][ngram[1:]] += count if ngram[1] == " start" else 1
    return counts


def reference_model(docs, order, prune, held_out=None):
    """Return an n-gram probability function. Holding out one occurrence affects counts, not vocabulary or discounts."""
    counts = reference_counts(
        Counter(ngram for doc in docs for ngram in extract_ngrams(doc.text, order)),
        order,
    )
    discounted = defaultdict(float)
    totals = Counter()
    backoff_mass = Counter()
    for n, ngram_counts in reference_counts(
        counts[order] - Counter([held_out]), order
    ).items():
        counts_of_counts = Counter(counts[n].values())
        singleton_discount, *other_discounts = estimate_discounts(
            np.array([counts_of_counts[count] for count in (1, 2, 3, 4)])
        )
        for ngram, count in ngram_counts.items():
            discount = [1 if prune and n > 1 else singleton_discount, *other_discounts][
                min(count, 3) - 1
            ]
            discounted[ngram] = count - discount
            totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += discount

    @cache
    def probability(ngram):
        backoff_prob = (
            probability(ngram[1:]) if len(ngram) > 1 else 1 / (len(counts[1]) + 1)
        )
        return (
            (discounted[ngram] + backoff_mass[ngram[:-1]] * backoff_prob)
            / totals[ngram[:-1]]
            if totals[ngram[:-1]]
            else backoff_prob
        )

    context = next(iter(counts[order]))[:-1]
    assert sum(
        probability(context + word) for word in [*counts[1], (" unknown",)]
    ) == pytest.approx(1)
    return probability


def expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeat_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeat_positions),
    )


def assert_quality_metrics(result, docs):
    assert sort_rows(row[:6] for row in result) == sort_rows(
        (doc.doc_id, *expected_metrics(doc.text)) for doc in docs
    )
    for row in result:
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )
        assert row.kept is (
            not row.base_failed
            and row.min_perplexity <= row.perplexity <= row.max_perplexity
        )


def test_discounts_match_hand_computed_values_or_fall_back():
    assert estimate_discounts(np.array([100, 50, 20, 10])) == pytest.approx(
        [0.5, 1.4, 2.0]
    )
    for degenerate_counts in ([0, 0, 0, 0], [5, 0, 1, 1], [10, 1, 50, 1]):
        assert (
            tuple(estimate_discounts(np.array(degenerate_counts))) == FALLBACK_DISCOUNTS
        )


@pytest.mark.parametrize(
    ("order", "prune", "trained", "sizing"),
    [
        (2, True, 30, SizingConfig(block_bytes=9000, shard_bytes=500)),
        (
            3,
            False,
            None,
            SizingConfig(block_bytes=9000, shard_bytes=4000, wave_bytes=100_000),
        ),
        (4, True, None, SizingConfig()),
        (
            3,
            True,
            None,
            SizingConfig(
                block_bytes=9000, shard_bytes=4000, wave_bytes=100_000, fan_out=7
            ),
        ),
        (2, True, 30, SizingConfig(block_bytes=9000, shard_bytes=500, fan_out=3)),
    ],
    ids=[
        "copied shards",
        "waves",
        "four-grams",
        "pruned waves over relays",
        "copies behind several relays",
    ],
)
def test_perplexities_match_reference_model(spark, order, prune, trained, sizing):
    train_docs = make_edge_case_docs()[:trained]
    docs = [*make_edge_case_docs(), Doc(900, "w1 w8 never seen w8 w57")]
    probability = reference_model(train_docs, order, prune)
    expected = [
        (
            doc.doc_id,
            -np.log10(list(map(probability, extract_ngrams(doc.text, order)))).mean(),
        )
        for doc in docs
    ]
    model = KneserNeyModel.fit(make_docs_df(spark, train_docs), order, prune, sizing)
    scored_df = model.score(make_docs_df(spark, docs).select("doc_id", "text"))
    assert sort_rows(scored_df.collect()) == list(
        map(pytest.approx, sort_rows(expected))
    )


@pytest.mark.parametrize(("order", "prune"), [(3, True), (4, False)])
def test_leave_one_out_scores_match_reference_model(spark, order, prune):
    rng = random.Random(order)
    docs = [Doc(i, " ".join(rng.choices("aaabbcdef", k=i % 9))) for i in range(50)]
    docs += [
        Doc(50, "once"),
        *[Doc(51, "one of two copies")] * 2,
        *[Doc(52, "one of three copies")] * 3,
    ]
    expected = [
        (
            doc.doc_id,
            -np.log10(
                [reference_model(docs, order, prune, ngram)(ngram) for ngram in ngrams]
            ).mean(),
        )
        for doc in docs
        for ngrams in [extract_ngrams(doc.text, order)]
    ]
    df = make_docs_df(spark, docs).select("doc_id", "text")
    scored_df = KneserNeyModel.fit(df, order, prune).score(df, leave_out=True)
    assert sort_rows(scored_df.collect()) == list(
        map(pytest.approx, sort_rows(expected))
    )


def test_requests_scale_subquadratically_and_shard_fan_in_is_bounded(
    spark, monkeypatch
):
    original_relayed = NgramTable._relayed
    hops_by_run = []
    rng = random.Random(2)

    def spy_relayed(table, requests_df, *args):
        hops_by_run[-1].append(requests_df.select("shard", "block").toPandas())
        return original_relayed(table, requests_df, *args)

    monkeypatch.setattr(NgramTable, "_relayed", spy_relayed)
    for n_docs in (80, 160):
        hops_by_run.append([])
        df = make_docs_df(
            spark, [Doc(i, generate_text(rng, 500)) for i in range(n_docs)]
        ).select("doc_id", "text")
        KneserNeyModel.fit(
            df, 2, sizing=SizingConfig(block_bytes=2000, shard_bytes=2000, fan_out=16)
        ).score(df)
    small_run_requests, large_run_requests = (
        sum(map(len, hops)) for hops in hops_by_run
    )
    block_requests, shard_requests = hops_by_run[1]
    assert large_run_requests < 3.1 * small_run_requests
    assert (
        block_requests.block.nunique() == 160
        and shard_requests.groupby("shard").block.nunique().max() <= 16
    )


def test_skewed_trigram_suffix_is_balanced_across_shards(spark, monkeypatch):
    original_sent, shard_loads = Counting.sent, []

    def spy_sent(counting, occurrences):
        messages_df = original_sent(counting, occurrences)
        shard_loads.extend(
            size
            for _, size in messages_df.groupBy("shard")
            .agg(F.sum(F.length("keys")))
            .collect()
        )
        return messages_df

    monkeypatch.setattr(Counting, "sent", spy_sent)
    docs = [
        Doc(text, " ".join(f"word{text}-{i} of the" for i in range(100)))
        for text in range(100)
    ]
    KneserNeyModel.fit(make_docs_df(spark, docs), sizing=SizingConfig(shard_bytes=9000))
    assert len(shard_loads) > 15 and max(shard_loads) < 1.2 * np.mean(shard_loads)


def test_perplexity_bounds_derive_from_median_and_upper_quartile(spark):
    values_by_lang = {
        "wide": np.arange(1, 5, 1 / 8),
        "narrow": np.full(9, 2.5),
        None: np.array([3.0, 4.0]),
    }
    rows = [
        (lang, float(value))
        for lang, values in values_by_lang.items()
        for value in values
    ]
    bands = compute_perplexity_bands(
        create_local_dataframe(spark, rows, "lang string, log_perplexity double")
    ).collect()
    assert len(bands) == 3
    for lang, lower_bound, upper_bound in bands:
        median, q3 = np.quantile(
            values_by_lang[lang], [0.5, 0.75], method="inverted_cdf"
        )
        assert (lower_bound, upper_bound) == pytest.approx(
            (median / 4, median + 4 * max(q3 - median, 0.1))
        )


@settings(deadline=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(["a ", "a b\n", "\n", " ", "\xe9#\r", "\xa0"])).map(
            "".join
        )
    )
)
def test_text_metrics_match_reference(texts):
    column = pa.array(texts, pa.string())
    assert list(
        zip(*compute_text_metrics(column, index_words(column)).values())
    ) == list(map(expected_metrics, texts))


def test_applies_lower_and_upper_perplexity_bounds_per_language(spark):
    rng = random.Random(1)

    def generate_noise(prefix, vocab_size):
        return " ".join(f"{prefix}{rng.randrange(vocab_size)}" for _ in range(150))

    docs = [Doc(1000 + i, generate_text(rng, 150)) for i in range(80)]
    docs += [Doc(2000 + i, generate_noise("x", 10**6), "varied") for i in range(30)]
    # Synthetic outliers: gibberish (high perplexity) and boilerplate repeated verbatim (low perplexity).
    docs += [
        Doc(3000, generate_noise("y", 10**6)),
        *[Doc(3001, generate_noise("notice", 10**6))] * 20,
    ]
    docs += [*make_edge_case_docs(), Doc(4000, "too short", "lonely")]
    result = evaluate_quality(make_docs_df(spark, docs)).collect()
    assert_quality_metrics(result, docs)
    by_id = {row.doc_id: row for row in result}
    assert all(by_id[doc.doc_id].kept for doc in docs[:110])
    assert (
        by_id[3000].max_perplexity < by_id[3000].perplexity < by_id[2000].max_perplexity
    )
    assert (
        by_id[3001].perplexity < by_id[3001].min_perplexity
        and not by_id[3001].base_failed
    )
    assert by_id[4000].max_perplexity is None


def test_empty_table(spark):
    assert evaluate_quality(make_docs_df(spark, [])).collect() == []


def test_quality_query_scores_every_document_and_keeps_most(spark, sample_dir):
    result = queries.quality_verdicts(spark, sample_dir).collect()
    assert_quality_metrics(result, load_docs(sample_dir))
    assert np.mean([row.kept for row in result if not row.base_failed]) > 0.9
