"""Exact top-k BM25 search for a batch of queries, pruned by term presence masks.

Each partition of the corpus is indexed locally, in blocks of a few thousand documents with one bitmap per term. For
each query (item), the bitmaps of its terms are transposed into a per-document mask of matching terms. Documents are
grouped by mask, and a group's score upper bound is the sum of its terms' maximum scores in the block. Groups are
scored in descending order of upper bound, until the bound falls below the current k-th best score. Each task keeps a
running top k per query across its blocks, and only those hits are shuffled. Text and postings are never shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from heapq import nsmallest
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcluster.llm import corpus
from tabcluster.llm.arrays import (
    from_binary,
    segment_offsets,
    split_words,
    rebatch_by_text_bytes,
    to_binary,
)
from tabcluster.operators.ranks import top_per_group
from tabcluster.sources.scratch import checkpoint, snapshot

# Queries are broadcast in groups of about this many bytes, and each group scans the corpus once. At this size, scoring
# takes several times as long as the scan.
GROUP_BYTES = 2**20

# An index block ends at this many documents, or with the document that brings it to this many bytes.
BLOCK_DOCUMENTS = 8192
BLOCK_BYTES = 8 * 2**20

# BM25 parameters as integers: k1 in tenths and b in hundredths.
BM25_SATURATION = 8
BM25_LENGTH_WEIGHT = 75

# Number of (term, document) pairs processed at a time.
_TILE_SIZE = 2**20

# Terms consist of ASCII alphanumerics and non-ASCII characters. Lower-case A-Z and map all separators to spaces.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[None], axis=0).astype(
    np.int64
)

_INDEX_SCHEMA = "doc_ids array<bigint>, lengths array<bigint>, terms array<int>, holders array<int>, postings binary"
_POSTING_DTYPE = np.dtype([("document", "<u2"), ("count", "<u4")])
_HIT_SCHEMA = "item bigint, item_id bigint, doc_id bigint, score bigint"

# (negated score, whether doc_id is null, doc_id), so that hits sort in rank order.
SearchHit = tuple[int, bool, int | None]


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    group_bytes: int = GROUP_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the top ``k`` documents for each item's ``text`` as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Text is split into terms on ASCII punctuation, spaces and control characters, with A-Z lower-cased. BM25 scores use
    integer arithmetic, so they are the same on any cluster. Given N documents with at least one term and L terms in
    total, a term with document frequency df has weight ``floor(1000 * ln((2N + 2) / (2df + 1)))``. For a document of n
    terms with term frequency tf, the weight is multiplied by ``10^9 * tf // (1000 * tf + 8 * (25 + 75 * n * N // L))``
    and added once per occurrence of the term in the item. Only positive scores are returned, and ties go to the lower
    id. ``group_bytes`` and ``block_bytes`` do not affect the result.

    Null and empty texts have no terms and never match; long texts are not truncated. Duplicate rows of ``docs`` count
    as separate documents, and a null ``doc_id`` sorts last in a tie. Identical items are deduplicated, different items
    that share an id are ranked separately, and a null ``item_id`` is preserved. Other columns are ignored. If either
    input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be 1 or more")
    distinct_items = items.select(
        F.col("item_id").cast("bigint"), corpus.valid_text()
    ).distinct()
    queries = snapshot(
        distinct_items.withColumn("item", F.monotonically_increasing_id())
    )
    num_groups = max(1, ceil(queries.bytes / group_bytes))
    texts = docs.select(corpus.doc_id(), corpus.valid_text())
    group_id = F.pmod(F.xxhash64("item"), F.lit(num_groups))
    results = (
        _search(texts, queries.frame.where(group_id == i).toArrow(), k, block_bytes)
        for i in range(num_groups)
    )
    return reduce(DataFrame.unionByName, results).select(
        "item_id", F.col("place").alias("rank"), "doc_id", "score"
    )


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize ``texts`` and return the flattened terms and the number of terms in each text."""
    texts = texts.fill_null("")
    normalized = np.frombuffer(
        from_binary(texts, np.uint8).tobytes().translate(_TERM_TRANSLATION_TABLE),
        np.uint8,
    )
    offsets = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
    return split_words(to_binary(normalized, offsets).view(pa.string()))


@dataclass(frozen=True)
class Block:
    """A decoded, searchable index block. Within a block, terms are identified by their index in ``terms``."""

    doc_ids: Sequence[int | None]
    terms: np.ndarray
    bitmaps: np.ndarray
    # Sorted posting keys (term index * number of documents + document index), and each posting's unweighted score.
    cells: np.ndarray
    impacts: np.ndarray
    best_impacts: np.ndarray

    @classmethod
    def of(cls, row: pa.RecordBatch, documents: int, total_length: int) -> "Block":
        """Decode one index row, given the document count and total length of the corpus."""
        lengths, terms, doc_freqs = (
            row[name].flatten().to_numpy() for name in ("lengths", "terms", "holders")
        )
        postings = from_binary(row["postings"], _POSTING_DTYPE)
        doc_idx, tf = (postings[name].astype(np.int64) for name in _POSTING_DTYPE.names)
        # Use Python ints: in a large corpus the product overflows 64 bits, though the quotient doesn't.
        length_norms = (
            BM25_LENGTH_WEIGHT * documents * lengths.astype(object) // total_length
        ).astype(np.int64)
        impacts = (
            10**9
            * tf
            // (
                1000 * tf
                + BM25_SATURATION * (100 - BM25_LENGTH_WEIGHT + length_norms[doc_idx])
            )
        )
        term_idx = np.repeat(np.arange(len(terms)), doc_freqs)
        bitmaps = np.zeros((len(terms), ceil(len(lengths) / 8)), np.uint8)
        np.add.at(
            bitmaps.ravel(),
            term_idx * bitmaps.shape[1] + (doc_idx >> 3),
            (128 >> (doc_idx & 7)).astype(np.uint8),
        )
        max_impacts = np.maximum.reduceat(impacts, segment_offsets(doc_freqs))
        return cls(
            row["doc_ids"][0].as_py(),
            terms,
            bitmaps,
            term_idx * len(lengths) + doc_idx,
            impacts,
            max_impacts,
        )

    def search(
        self, terms: np.ndarray, weights: np.ndarray, top_hits: list[SearchHit], k: int
    ) -> tuple[list[SearchHit], int]:
        """Merge this block's hits with ``top_hits``, and return the top ``k`` and the number of documents scored."""
        term_idx = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        terms, weights = (
            values[self.terms[term_idx] == terms] for values in (term_idx, weights)
        )
        candidates, upper_bounds = self._by_mask(
            terms,
            weights * self.best_impacts[terms],
            _min_competitive_score(top_hits, k),
        )
        num_scored, batch_size = 0, 4 * k
        while num_scored < len(candidates) and upper_bounds[num_scored] >= (
            min_score := _min_competitive_score(top_hits, k)
        ):
            batch = candidates[
                num_scored : num_scored + min(batch_size, 1 + _TILE_SIZE // len(terms))
            ]
            scores = self._scores(terms, weights, batch)
            competitive = zip(
                scores[scores >= min_score].tolist(),
                map(self.doc_ids.__getitem__, batch[scores >= min_score]),
            )
            top_hits = nsmallest(
                k,
                [
                    *top_hits,
                    *(
                        (-score, doc_id is None, doc_id)
                        for score, doc_id in competitive
                    ),
                ],
            )
            num_scored = num_scored + len(batch)
            batch_size = 2 * batch_size
        return top_hits, num_scored

    def _by_mask(
        self, terms: np.ndarray, term_bounds: np.ndarray, min_score: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate documents and their score upper bounds, grouped by mask in descending order of bound."""
        # Documents that match only non-essential terms can't reach min_score. One bitmap union prunes them all.
        term_order = np.argsort(term_bounds)
        essential = terms[term_order[np.cumsum(term_bounds[term_order]) >= min_score]]
        candidates = np.flatnonzero(
            np.unpackbits(np.bitwise_or.reduce(self.bitmaps[essential]))
        )
        if not len(candidates):
            return candidates, candidates
        bits = (128 >> (candidates & 7)).astype(np.uint8)
        chunk_size = 8 * (1 + _TILE_SIZE // len(candidates))
        chunks = (
            self.bitmaps[terms[start : start + chunk_size]]
            for start in range(0, len(terms), chunk_size)
        )
        masks = np.vstack(
            [
                np.packbits(bitmaps.take(candidates >> 3, axis=1) & bits, axis=0)
                for bitmaps in chunks
            ]
        )
        groups = to_binary(
            masks.T.ravel(), len(masks) * np.arange(len(candidates) + 1)
        ).dictionary_encode()
        byte_bounds = (
            np.append(term_bounds, np.zeros(-len(terms) % 8, np.int64)).reshape(-1, 8)
            @ _BYTE_TO_BITS
        )
        unique_masks = from_binary(groups.dictionary, np.uint8).reshape(-1, len(masks))
        upper_bounds = byte_bounds[np.arange(len(masks)), unique_masks].sum(axis=1)
        group_ids = groups.indices.to_numpy()
        order = np.lexsort((group_ids, -upper_bounds[group_ids]))
        return candidates[order], upper_bounds[group_ids[order]]

    def _scores(
        self, terms: np.ndarray, weights: np.ndarray, documents: np.ndarray
    ) -> np.ndarray:
        posting_keys = terms[:, None] * len(self.doc_ids) + documents
        posting_idx = np.minimum(
            np.searchsorted(self.cells, posting_keys), len(self.cells) - 1
        )
        return weights @ np.where(
            self.cells[posting_idx] == posting_keys, self.impacts[posting_idx], 0
        )


def _min_competitive_score(top_hits: Sequence[SearchHit], k: int) -> int:
    """Return the lowest score that can enter the top ``k``. A tie with the k-th hit can still win on a lower id."""
    return -top_hits[-1][0] if len(top_hits) == k else 1


def _search(texts: DataFrame, items: pa.Table, k: int, block_bytes: int) -> DataFrame:
    """Index the corpus on the terms of one query group, compute their IDF weights, and search every block."""
    sc = texts.sparkSession.sparkContext
    query_terms, lengths = split_terms(items["text"].combine_chunks())
    encoded = query_terms.dictionary_encode()
    blocks = texts.mapInArrow(
        partial(_index_batches, sc.broadcast(encoded.dictionary), block_bytes),
        _INDEX_SCHEMA,
    )
    index = checkpoint(blocks)
    nonzero_lengths = index.select(F.explode("lengths").alias("length")).where(
        "length > 0"
    )
    num_docs, total_length = nonzero_lengths.agg(F.count("*"), F.sum("length")).first()
    doc_freqs = (
        index.select(F.inline(F.arrays_zip("terms", "holders")))
        .groupBy("terms")
        .sum("holders")
    )
    idf = np.zeros(len(encoded.dictionary), np.int64)
    for term, doc_freq in doc_freqs.collect():
        idf[term] = floor(1000 * log((2 * num_docs + 2) / (2 * doc_freq + 1)))

    terms_by_item = np.split(encoded.indices.to_numpy(), np.cumsum(lengths))[:-1]
    term_counts = (
        np.unique(terms[idf[terms] > 0], return_counts=True) for terms in terms_by_item
    )
    queries = items.select(["item", "item_id"]), [
        (terms, counts * idf[terms]) for terms, counts in term_counts
    ]
    search = partial(_search_blocks, sc.broadcast(queries), num_docs, total_length, k)
    hits = index.where(F.size("terms") > 0).mapInArrow(search, _HIT_SCHEMA)
    return checkpoint(
        top_per_group(hits, ["item"], [F.desc("score"), F.asc_nulls_last("doc_id")], k)
    )


def index_block(docs: pa.RecordBatch, vocabulary: pa.Array) -> pa.RecordBatch:
    """Build one index row: document ids and lengths, matched terms, document frequencies (``holders``) and postings."""
    terms, lengths = split_terms(docs["text"])
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy().astype(np.int64)
    posting_keys = term_ids * len(docs) + np.repeat(np.arange(len(docs)), lengths)
    posting_keys, tf = np.unique(posting_keys[term_ids >= 0], return_counts=True)
    matched_terms, doc_freqs = np.unique(posting_keys // len(docs), return_counts=True)
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
            "lengths": [lengths.astype(np.int64)],
            "terms": [matched_terms.astype(np.int32)],
            "holders": [doc_freqs.astype(np.int32)],
            "postings": [
                np.rec.fromarrays(
                    [posting_keys % len(docs), tf], _POSTING_DTYPE
                ).tobytes()
            ],
        }
    )


def _index_batches(
    vocabulary: Broadcast, block_bytes: int, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    for docs in rebatch_by_text_bytes(batches, block_bytes):
        for start in range(0, len(docs), BLOCK_DOCUMENTS):
            yield index_block(docs.slice(start, BLOCK_DOCUMENTS), vocabulary.value)


def _search_blocks(
    queries: Broadcast,
    documents: int,
    total_length: int,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    items, weighted_terms = queries.value
    top_hits: list[list[SearchHit]] = [[] for _ in weighted_terms]
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        block = Block.of(row, documents, total_length)
        top_hits = [
            block.search(*query, hits, k)[0]
            for query, hits in zip(weighted_terms, top_hits)
        ]
    if results := [
        (item, doc_id, -neg_score)
        for item, hits in enumerate(top_hits)
        for neg_score, _, doc_id in hits
    ]:
        item_idx, doc_ids, scores = (
            pa.array(values, pa.int64()) for values in zip(*results)
        )
        yield from items.take(item_idx).append_column("doc_id", doc_ids).append_column(
            "score", scores
        ).to_batches()
