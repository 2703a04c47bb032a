"""Near-duplicate detection by SimHash (Charikar, 2002) with deletion-variant signatures (Zhang et al., 2013).

Fingerprints are split into k // 2 + 1 segments, so any two within Hamming distance k have a segment that differs by
at most one bit. A signature is a segment with one wildcard bit, so such a pair always shares a signature. It is
stored as a ``mask`` of the bits to compare; fingerprints with equal ``bits`` under a mask form a bucket.

Only distinct fingerprints are indexed. They are joined on signature by a shuffle and sort, verified by Hamming
distance, and reduced to a spanning forest within each task, so duplicate groups are never expanded into all pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcluster.functions.batches import coalesce_batches
from tabcluster.llm import corpus
from tabcluster.llm.arrays import (
    hash_bytes,
    join_words,
    segment_offsets,
    segment_sums,
    concat_ranges,
    split_words,
    rebatch_by_text_bytes,
)
from tabcluster.operators.components import find_component_roots, union_find_roots
from tabcluster.operators.joins import join_lookup
from tabcluster.sources.scratch import (
    RELEASE_SHUFFLES,
    checkpoint,
    session_settings,
    snapshot,
)

BITS = 64
BATCH_BYTES = 2**20

# A bucket with more fingerprints than this is split further before its members are compared.
BUCKET_ROWS = 4096

# Signatures verified per chunk, and the number of edges a task buffers before merging them with union-find.
VERIFY_ROWS = 200_000


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``is_first`` for each row of ``docs``.

    Texts are ASCII-lowercased and split into shingles of ``shingle_words`` words; shorter texts form one shingle.
    A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes. Fingerprints within
    Hamming distance ``max_distance`` are connected, and ``component_id`` is the lowest ``doc_id`` in the connected
    component. ``is_first`` flags that document, with ties on id broken by text hash. ``bucket_rows`` limits the
    work per task and does not affect the result.

    Texts with no words, including nulls, have fingerprint 0 and are clustered like any other. Duplicate rows get
    the same result. A null ``doc_id`` represents a component only if it has no other id. Other columns are ignored.
    Long texts are not truncated, tied bits are 0, and empty input produces an empty result.
    """
    if shingle_words < 1 or not 0 <= max_distance < BITS:
        raise ValueError(
            f"shingles need a word at least, and the distance must be from 0 to {BITS - 1} bits"
        )
    texts = docs.select(
        corpus.doc_id(), F.xxhash64(corpus.text()).alias("text_hash"), corpus.text()
    )
    schema = "doc_id bigint, text_hash bigint, fingerprint bigint"
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    with session_settings(docs.sparkSession, RELEASE_SHUFFLES):
        fingerprinted = checkpoint(
            texts.mapInArrow(partial(_fingerprint_batches, shingle_words), schema)
        )
        nodes = checkpoint(
            fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        roots = find_component_roots(
            spanning_edges(nodes.select("fingerprint"), max_distance, bucket_rows)
        )
        components = join_lookup(
            nodes.withColumnRenamed("fingerprint", "node"), roots, ["node"], "left"
        )
        components = checkpoint(
            components.withColumn("leader", F.coalesce("leader", "node"))
        )
        representatives = components.groupBy("leader").agg(
            F.min("first").alias("first")
        )
        clusters = join_lookup(components.drop("first"), representatives, ["leader"])
        clusters = snapshot(
            clusters.select(F.col("node").alias("fingerprint"), "first")
        )
    cluster_columns = F.col("first.doc_id").alias("component_id"), (
        sort_key == F.col("first")
    ).alias("is_first")
    return join_lookup(fingerprinted, clusters, ["fingerprint"]).select(
        *fingerprinted.columns, *cluster_columns
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep only the first row of each cluster from ``near_duplicate_classes``, with all columns unchanged."""
    join_keys = ["doc_id", "text_hash"]
    representatives = near_duplicate_classes(docs, shingle_words, max_distance).where(
        "is_first"
    )
    key_counts = snapshot(
        representatives.groupBy(*join_keys).agg(F.count("*").alias("copies")),
        most=F.max("copies"),
    )
    keyed_docs = corpus.alias_input_columns(
        docs, doc_id=corpus.doc_id(), text_hash=F.xxhash64(corpus.text())
    )
    retained = join_lookup(keyed_docs, key_counts, join_keys)
    if (key_counts.figures["most"] or 0) > 1:
        retained = retained.where("copies = 1").unionByName(
            retained.where("copies > 1").dropDuplicates(join_keys)
        )
    return corpus.restore_input_columns(retained, docs.columns)


def spanning_edges(
    nodes: DataFrame, max_distance: int, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return ``src``, ``dst`` edges that connect all distinct ``fingerprint`` pairs within ``max_distance`` bits.

    Oversized buckets are split without losing matches: the unmasked bits are assigned round-robin to
    ``max_distance + 1`` groups, and any matching pair agrees on at least one whole group. A bucket with f unmasked
    bits has at most 2^f members, so splitting always terminates.
    """
    limit = max(bucket_rows, 2**max_distance)
    masks = F.array(
        *(F.lit(mask).cast("bigint") for mask in variant_masks(max_distance).tolist())
    )
    pending = nodes.withColumn("mask", F.explode(masks))
    finalized = []
    while True:
        bucketed = pending.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        oversized = snapshot(
            bucketed.groupBy("bits", "mask")
            .count()
            .where(F.col("count") > limit)
            .drop("count")
        )
        if not oversized.rows:
            break
        finalized.append(join_lookup(bucketed, oversized, ["bits", "mask"], "anti"))
        members = join_lookup(bucketed, oversized, ["bits", "mask"], "semi")
        rebucketed = members.mapInArrow(
            partial(_split_oversized_buckets, max_distance),
            "fingerprint bigint, mask bigint",
        )
        pending = checkpoint(rebucketed.distinct())
    index = reduce(DataFrame.unionByName, finalized, bucketed).drop("bits")
    signature = F.col("fingerprint").bitwiseAND(F.col("mask")), F.col("mask")
    sorted_index = index.repartition(*signature).sortWithinPartitions(*signature)
    return sorted_index.mapInArrow(
        partial(_verify_batches, max_distance), "src bigint, dst bigint"
    )


def variant_masks(max_distance: int) -> np.ndarray:
    """Return one mask per bit, covering the rest of that bit's segment."""
    segments = np.array_split(np.left_shift(1, np.arange(BITS)), max_distance // 2 + 1)
    return np.concatenate(
        [np.bitwise_or.reduce(segment) ^ segment for segment in segments]
    )


def fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute the unsigned 64-bit SimHash of each text."""
    words, lengths = split_words(pc.ascii_lower(texts))
    joined = join_words(words)
    sizes = pc.binary_length(words).to_numpy().astype(np.int64)
    starts = segment_offsets(sizes + 1)
    shingle_counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
    first_word = concat_ranges(segment_offsets(lengths), shingle_counts)
    last_word = (
        first_word + np.repeat(np.minimum(lengths, shingle_words), shingle_counts) - 1
    )
    hashes = hash_bytes(
        map(
            joined.__getitem__,
            map(slice, starts[first_word].data, (starts + sizes)[last_word].data),
        )
    )

    result = np.zeros(len(texts), np.uint64)
    for byte, values in enumerate(
        np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    ):
        for bit in range(8):
            votes = segment_sums((values >> bit) & 1, shingle_counts, np.int32)
            result |= (votes > shingle_counts // 2).astype(np.uint64) << np.uint64(
                8 * byte + bit
            )
    return result


def _fingerprint_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches, BATCH_BYTES):
        values = fingerprints(batch["text"], shingle_words).view(np.int64)
        yield batch.drop_columns("text").append_column("fingerprint", pa.array(values))


def _split_oversized_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each member of an oversized bucket once per group of unmasked bits, with that group added to its mask."""
    bits = np.left_shift(1, np.arange(BITS))
    for batch in batches:
        masks, mask_ids = np.unique(batch["mask"].to_numpy(), return_inverse=True)
        is_unmasked = (masks[:, None] & bits) == 0
        bit_groups = np.cumsum(is_unmasked, axis=1) % (max_distance + 1)
        for group in range(max_distance + 1):
            extended_masks = masks | np.bitwise_or.reduce(
                bits * (is_unmasked & (bit_groups == group)), axis=1
            )
            yield pa.record_batch(
                {"fingerprint": batch["fingerprint"], "mask": extended_masks[mask_ids]}
            )


def _verify_batches(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify sorted signatures in chunks. A chunk's last bucket may be incomplete, so it is carried into the next."""
    members = masks = np.empty(0, np.int64)
    for chunk in coalesce_batches(batches, VERIFY_ROWS):
        members = np.concatenate([members, chunk["fingerprint"].to_numpy()])
        masks = np.concatenate([masks, chunk["mask"].to_numpy()])
        is_boundary = (masks[1:] != masks[:-1]) | (
            (members[1:] ^ members[:-1]) & masks[1:] != 0
        )
        starts = np.concatenate([[0], np.flatnonzero(is_boundary) + 1])
        yield _bucket_spanning_forest(
            members, np.diff(starts, append=len(members)), max_distance
        )
        members = members[starts[-1] :]
        masks = masks[starts[-1] :]


def _bucket_spanning_forest(
    members: np.ndarray, sizes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare all pairs within each bucket, and return an edge from each non-root member to its component's root."""
    members = members[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    nodes, node_ids = np.unique(members, return_inverse=True)
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    unsigned = members.view(np.uint64)
    roots = np.arange(len(nodes))
    active = np.arange(len(members))
    edge_buffer, num_buffered = [], 0
    for offset in count(1):
        active = active[active + offset < bucket_ends[active]]
        matches = active[
            np.bitwise_count(unsigned[active] ^ unsigned[active + offset])
            <= max_distance
        ]
        root_pairs = roots[node_ids[[matches, matches + offset]]]
        edge_buffer.append(root_pairs[:, root_pairs[0] != root_pairs[1]])
        num_buffered += edge_buffer[-1].shape[1]
        if num_buffered > VERIFY_ROWS or not len(active):
            roots = union_find_roots(len(nodes), *np.concatenate(edge_buffer, axis=1))[
                roots
            ]
            edge_buffer, num_buffered = [], 0
        if not len(active):
            break
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"src": nodes[non_roots], "dst": nodes[roots[non_roots]]})
