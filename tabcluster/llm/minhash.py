"""Near-duplicate detection by the Jaccard similarity of word shingles, as a chosen-path similarity join.

1. Identical shingle sets are deduplicated, so exact duplicates add no further cost.
2. ``path_trees`` assigns potentially similar sets to candidate buckets (``circle``), shuffling only tokens and sketches.
3. Overlapping buckets form a candidate cluster. Only texts in a cluster are shuffled and compared exactly.
4. Each task emits its verified edges as a spanning forest, and connected components give the duplicate groups.

A cluster that is too large for one task is hash-partitioned into tiles twice, with different salts. Comparing within
tiles is enough to connect a large group of near duplicates in linear time. Only the sets left outside the cluster's
largest component are then compared with the other tiles of their buckets, so no edge is lost.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcluster.functions.batches import rebatch_by_key
from tabcluster.llm import corpus
from tabcluster.llm.arrays import rebatch_by_text_bytes, to_binary
from tabcluster.llm.path_trees import SKETCH_COLUMNS, PathForest
from tabcluster.llm.shingle_sets import TOKENS, ShingleSets
from tabcluster.operators.components import find_component_roots, union_find_roots
from tabcluster.operators.joins import join_lookup
from tabcluster.sources.scratch import (
    RELEASE_SHUFFLES,
    Snapshot,
    checkpoint,
    session_settings,
    snapshot,
    materialize,
)

# Sized so that a batch's shingles fit in the CPU cache, since they are scanned once per token.
BATCH_BYTES = 2**19

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_NUMERIC_COLUMNS = [*_DOCUMENT_KEY, "n_shingles", *SKETCH_COLUMNS]
_SIGNATURE_SCHEMA = f"{', '.join(f'{name} bigint' for name in _NUMERIC_COLUMNS)}, digest binary, tokens binary"


@dataclass(frozen=True)
class TileConfig:
    """Target number of ``sets`` and total ``shingles`` per tile. A task holds at most two tiles."""

    sets: int = 512
    shingles: int = 2**20

    def counts(self, members: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the number of ``tiles`` for each group of ``members`` that needs more than one."""
        num_tiles = F.ceil(
            F.greatest(F.count("*") / self.sets, F.sum("n_shingles") / self.shingles)
        )
        return (
            members.groupBy(*keys)
            .agg(F.least(num_tiles, F.count("*")).alias("tiles"))
            .where("tiles > 1")
        )


def cluster_near_duplicates(
    docs: DataFrame,
    forest: PathForest = PathForest(),
    shingle_words: int = 5,
    tiles: TileConfig = TileConfig(),
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Each text is represented by its distinct shingles of ``shingle_words`` words with A-Z lower-cased, or one shingle if
    it is shorter; shingles are compared by 64-bit hash. Two texts share an edge if their Jaccard similarity is at least
    ``forest.percent`` percent. Every edge is verified on the full sets, and a true edge is found with probability at
    least ``forest.recall``. ``component_id`` is the lowest ``doc_id`` in the connected component, and ``kept`` marks
    the rows with that id. ``tiles`` bounds the work per task.

    Texts without words, including nulls, match nothing. Long texts are not truncated. Duplicate rows get the same
    result. A null ``doc_id`` becomes the ``component_id``, and is kept, only if its component has no other id. Other
    columns are ignored, and an empty input gives an empty result.
    """
    return _assign_components(docs, forest, shingle_words, tiles).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame,
    forest: PathForest = PathForest(),
    shingle_words: int = 5,
    tiles: TileConfig = TileConfig(),
) -> DataFrame:
    """Return the rows that ``cluster_near_duplicates`` marks as kept, preserving all columns regardless of name.

    Texts without words are always kept, as are all rows with their component's lowest id, including duplicate rows.
    """
    duplicates = (
        _assign_components(docs, forest, shingle_words, tiles)
        .where("NOT kept")
        .select(*_DOCUMENT_KEY)
        .distinct()
    )
    keyed_docs = corpus.alias_input_columns(
        docs, doc_id=corpus.doc_id(), text_hash=F.xxhash64(corpus.text())
    )
    return corpus.restore_input_columns(
        join_lookup(keyed_docs, duplicates, _DOCUMENT_KEY, "anti"), docs.columns
    )


def _assign_components(
    docs: DataFrame, forest: PathForest, shingle_words: int, tiles: TileConfig
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs a word at least")
    texts = docs.select(
        corpus.doc_id(), F.xxhash64(corpus.text()).alias("text_hash"), corpus.text()
    )
    with session_settings(docs.sparkSession, RELEASE_SHUFFLES):
        signatures = materialize(
            texts.mapInArrow(
                partial(_compute_signature_batches, shingle_words), _SIGNATURE_SCHEMA
            )
        )
        first_doc = F.min(
            F.struct(F.isnull("doc_id").alias("unnamed"), *_NUMERIC_COLUMNS, "tokens")
        ).alias("first")
        deduplicated = (
            signatures.where("n_shingles > 0")
            .groupBy("digest")
            .agg(first_doc)
            .select("digest", "first.*")
        )
        distinct = snapshot(
            deduplicated.withColumn("id", F.xxhash64(F.monotonically_increasing_id())),
            materialize,
        )
        sets = distinct.compacted(distinct.frame)
        compact = distinct.compacted

        buckets = checkpoint(
            compact(forest.circles(sets.select("id", *SKETCH_COLUMNS, "tokens")))
        )
        clusters = _find_components(buckets.toDF("src", "dst"), "cluster")
        candidates = join_lookup(
            sets.select("id", *_DOCUMENT_KEY, "n_shingles"), clusters, ["id"]
        )
        candidate_texts = join_lookup(texts, candidates, _DOCUMENT_KEY).drop(
            *_DOCUMENT_KEY
        )
        members = snapshot(candidate_texts.dropDuplicates(["id"]), materialize)
        edges = _find_verified_edges(
            members, buckets, partial(_compare, shingle_words, forest.percent), tiles
        )

        labeled = checkpoint(
            _with_representatives(sets.select("id", "digest", "doc_id"), compact(edges))
        )
        min_doc_ids = compact(
            labeled.groupBy("leader").agg(F.min("doc_id").alias("lowest"))
        )
        components = snapshot(
            join_lookup(labeled, min_doc_ids, ["leader"]).select("digest", "lowest")
        )
    result = join_lookup(
        signatures.select(*_DOCUMENT_KEY, "n_shingles", "digest"),
        components,
        ["digest"],
        "left",
    )
    result = result.select(
        *_DOCUMENT_KEY,
        "n_shingles",
        F.coalesce("lowest", "doc_id").alias("component_id"),
    )
    return result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _find_components(edges: DataFrame, output_col: str) -> Snapshot:
    roots = find_component_roots(edges)
    return roots.narrowed(roots.frame.toDF("id", output_col))


def _with_representatives(sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each set's component representative as ``leader``. A set without edges represents itself."""
    return join_lookup(
        sets, _find_components(edges, "leader"), ["id"], "left"
    ).withColumn("leader", F.coalesce("leader", "id"))


def _tile_id(keys: Sequence[str], salt: Column) -> Column:
    """Return a hash identifying a member's tile. A collision only causes two tiles to be compared together."""
    return F.xxhash64(
        *keys, salt, F.pmod(F.xxhash64("id", salt), F.coalesce("tiles", F.lit(1)))
    )


def _find_verified_edges(
    candidates: Snapshot, buckets: DataFrame, compare: partial, tiles: TileConfig
) -> DataFrame:
    """Return edges (``src``, ``dst``) that connect all similar pairs in each bucket, directly or transitively."""
    members = candidates.compacted(candidates.frame)
    compact = candidates.compacted
    oversized = snapshot(compact(tiles.counts(members, ["cluster"])))
    salts = F.explode(F.when(F.isnull("tiles"), F.lit([0])).otherwise(F.lit([0, 1])))
    salted = join_lookup(members, oversized, ["cluster"], "left").withColumn(
        "deal", salts
    )
    edges = compare(salted.withColumn("meeting", _tile_id(["cluster"], F.col("deal"))))
    if not oversized.rows:
        return edges

    labeled = _with_representatives(
        join_lookup(members.drop("text"), oversized, ["cluster"], "semi"),
        compact(edges),
    )
    component_sizes = compact(labeled.groupBy("cluster", "leader").count())
    largest = compact(
        component_sizes.groupBy("cluster").agg(
            F.max_by("leader", "count").alias("largest")
        )
    )
    flagged = join_lookup(labeled, largest, ["cluster"]).withColumn(
        "inside", F.expr("leader = largest")
    )
    membership = snapshot(flagged, outsiders=F.count_if(~F.col("inside")))
    tile_keys = ["cluster", "inside"]
    if not membership.figures["outsiders"]:
        return edges
    tile_counts = compact(tiles.counts(membership.frame, tile_keys))
    tiled = join_lookup(membership.frame, tile_counts, tile_keys, "left").withColumn(
        "tile", _tile_id(tile_keys, F.lit(0))
    )
    bucket_tiles = checkpoint(
        join_lookup(buckets, tiled.select("id", "inside", "tile"), ["id"])
    )

    # Sets outside the largest component are compared with every tile of their buckets; sets inside it only with the
    # tiles of outside sets.
    target_side = F.explode(
        F.when(F.col("inside"), F.lit([False])).otherwise(F.lit([False, True]))
    )
    tiles_by_side = bucket_tiles.withColumn("inside", target_side)
    other_tiles = compact(
        tiles_by_side.groupBy("circle", "inside").agg(
            F.collect_set("tile").alias("other")
        )
    )
    tile_pairs = join_lookup(
        bucket_tiles, other_tiles, ["circle", "inside"]
    ).withColumn("other", F.explode("other"))
    pair_id = F.xxhash64(F.least("tile", "other"), F.greatest("tile", "other")).alias(
        "meeting"
    )
    return edges.union(
        compare(
            tile_pairs.select("id", pair_id)
            .distinct()
            .join(members.hint("merge"), "id")
        )
    )


def _compare(shingle_words: int, percent: int, visits: DataFrame) -> DataFrame:
    """Return a spanning forest of the similarity edges within each comparison group (``meeting``)."""
    partitioned = (
        visits.select("meeting", "id", "text")
        .repartition("meeting")
        .sortWithinPartitions("meeting")
    )
    return checkpoint(
        partitioned.mapInArrow(
            partial(_compare_batches, shingle_words, percent), "src bigint, dst bigint"
        )
    )


def _compute_signature_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches, BATCH_BYTES):
        sets = ShingleSets.of(batch["text"], shingle_words)
        tokens = sets.tokens()
        yield pa.record_batch(
            {
                **{name: batch[name] for name in _DOCUMENT_KEY},
                "n_shingles": sets.sizes,
                **dict(
                    zip(
                        SKETCH_COLUMNS,
                        np.packbits(tokens & 1, axis=1).view(np.int64).T.copy(),
                    )
                ),
                "digest": pa.array(sets.digests(), pa.binary()),
                "tokens": to_binary(tokens.ravel(), TOKENS * np.arange(len(batch) + 1)),
            }
        )


def _compare_batches(
    shingle_words: int, percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(rebatch_by_text_bytes(batches, BATCH_BYTES), "meeting"):
        shingles, sizes = ShingleSets.of(batch["text"], shingle_words)
        ids = batch["id"].to_numpy()
        offsets = np.append(0, np.cumsum(sizes))
        roots = np.arange(len(batch))
        for start, count in zip(
            *np.unique(
                batch["meeting"].to_numpy(), return_index=True, return_counts=True
            )[1:]
        ):
            group = ShingleSets(
                shingles[offsets[start] : offsets[start + count]],
                sizes[start : start + count],
            )
            overlaps = group.overlaps()
            is_similar = np.triu(
                100 * overlaps
                >= percent * (group.sizes[:, None] + group.sizes - overlaps),
                1,
            )
            roots[start : start + count] = start + union_find_roots(
                count, *np.nonzero(is_similar)
            )
        is_non_root = roots != np.arange(len(batch))
        yield pa.record_batch({"src": ids[is_non_root], "dst": ids[roots[is_non_root]]})
