"""Check presence-mask search against exhaustive scoring of every document for every item."""

import random
import re
from collections import Counter
from math import floor, log

import numpy as np
import pyarrow as pa
import pytest

from tabcluster.llm import mask_search, queries, queries_sql
from tests.llm.corpora import (
    Doc,
    make_docs_df,
    sort_rows,
    ascii_lower,
    make_edge_case_docs,
    generate_text,
)
from tests.support import assert_same_table, data_dir, run_sql


def extract_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))


def expected_top_k(docs, items, k):
    bags = [
        (doc.doc_id, Counter(extract_terms(doc.text)))
        for doc in docs
        if extract_terms(doc.text)
    ]
    total_terms = sum(bag.total() for _, bag in bags)
    doc_freqs = Counter(term for _, bag in bags for term in bag)

    def score_term(term, bag):
        idf = floor(1000 * log((2 * len(bags) + 2) / (2 * doc_freqs[term] + 1)))
        norm = length_norms[id(bag)]
        return idf * (10**9 * bag[term] // (1000 * bag[term] + 8 * norm))

    length_norms = {
        id(bag): 25 + 75 * bag.total() * len(bags) // total_terms for _, bag in bags
    }
    rows = []
    for item_id, text in set(items):
        query_terms = extract_terms(text)
        scores = sorted(
            (
                -sum(score_term(term, bag) for term in query_terms),
                doc_id is None,
                doc_id,
            )
            for doc_id, bag in bags
        )
        rows += [
            (item_id, rank, doc_id, -score)
            for rank, (score, _, doc_id) in enumerate(scores[:k], 1)
            if score
        ]
    return sort_rows(rows)


def make_items_df(spark, items):
    return make_docs_df(spark, [Doc(*item) for item in items]).withColumnRenamed(
        "doc_id", "item_id"
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"group_bytes": 3000, "block_bytes": 900}], ids=["whole", "in pieces"]
)
def test_edge_case_docs_and_items_match_brute_force(spark, sizes):
    rng = random.Random(2)
    docs = make_edge_case_docs()
    docs += [Doc(900 - i, "Tied, tied-words") for i in range(30)] + [
        Doc(None, "tied tied words")
    ] * 2
    items = [(item_id, generate_text(rng, rng.randint(1, 30))) for item_id in range(20)]
    items += [
        (20, None),
        (21, ""),
        (22, "?!"),
        (23, "unknown"),
        (24, "TIED tied_words"),
        (25, generate_text(rng, 700)),
    ]
    items += [
        (None, "\xe9cole \xc9COLE no\xa0break b 5"),
        (0, docs[2].text),
        (26, docs[4].text),
        items[1],
    ]
    result_df = mask_search.rank_documents(
        make_docs_df(spark, docs), make_items_df(spark, items), 4, **sizes
    )
    assert sort_rows(result_df.collect()) == expected_top_k(docs, items, 4)


def test_term_in_every_document_of_large_corpus_matches_nothing(spark):
    docs_df = spark.range(600).selectExpr(
        "id AS doc_id", "if(id = 7, 'common rare', 'common') AS text"
    )
    matches = mask_search.rank_documents(
        docs_df, make_items_df(spark, [(1, "common"), (2, "rare common")])
    ).collect()
    assert [row[:3] for row in matches] == [(2, 1, 7)]


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [(1, "a")]), ([Doc(1, "a")], []), ([Doc(1, None)], [(1, "a")])],
)
def test_empty_tables(spark, docs, items):
    assert (
        mask_search.rank_documents(
            make_docs_df(spark, docs), make_items_df(spark, items)
        ).collect()
        == []
    )


def test_top_k_search_prunes_most_masks():
    rng = random.Random(0)
    vocabulary = [f"t{i}" for i in range(12)]
    texts = [
        " ".join(rng.sample(vocabulary, rng.randint(1, 6))) + " x" * rng.randint(9, 12)
        for _ in range(3000)
    ]
    row = mask_search.index_block(
        pa.record_batch({"doc_id": range(3000), "text": texts}), pa.array(vocabulary)
    )
    block = mask_search.Block.of(row, 3000, sum(len(text.split()) for text in texts))
    query = np.arange(12), np.arange(1, 13)
    (top_k, num_scored), (all_matches, _) = block.search(*query, [], 5), block.search(
        *query, [], 3000
    )
    assert top_k == all_matches[:5] and len(all_matches) == 3000 and num_scored < 150


def test_query(spark):
    folder = data_dir("sf0.01")
    assert_same_table(
        queries.ranked_documents(spark, folder),
        run_sql(folder, queries_sql.RANKED_DOCUMENTS_SQL),
    )
