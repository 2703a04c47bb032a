"""Best-fit-decreasing bin packing of documents into training contexts, with conflict constraints.

Open bins are sorted by remaining capacity. Each has one bitmap for its sources and one for its duplicate clusters.
For each piece, the search starts at the fullest bin it fits in and continues until the bitmaps show no conflict.
Pieces are first partitioned into pools of a few thousand, by hash or by position in the training order. Pools are
packed independently, so no source or cluster is forced into a single task. Packing uses only sizes; the texts are
joined back afterwards.
"""

from bisect import bisect_left, insort
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabcluster.llm import corpus
from tabcluster.operators.ranks import number_rows
from tabcluster.sources.scratch import checkpoint

# This pool size uses about 0.2% more bins than packing all pieces at once.
POOL_PIECES = 4096

_PLACEMENT_SCHEMA = (
    "bin_id bigint, bin_offset int, doc_id bigint, copy int, piece int, start bigint, size int, source string, "
    "cluster bigint, row_hash bigint"
)


@dataclass(frozen=True)
class PackingRules:
    """Constraints on the contents of a bin. Pieces from the same duplicate cluster never share a bin."""

    capacity: int = 2048
    max_sources: int | None = None
    source_conflicts: Collection[tuple[str | None, str | None]] = ()

    def __post_init__(self) -> None:
        if self.capacity < 1 or (self.max_sources is not None and self.max_sources < 1):
            raise ValueError(
                "a bin must have room for one token and one source at least"
            )


def pack_documents(
    docs: DataFrame,
    rules: PackingRules = PackingRules(),
    size: Column | None = None,
    cluster: Column | None = None,
    position: Column | None = None,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Pack documents into bins and return one row per piece, with its assigned ``bin_id`` and ``bin_offset``.

    ``size`` is the document length, in words by default. Only documents that exceed the bin capacity are split, into
    full-size pieces and a remainder. Each row identifies its span by ``doc_id``, ``piece``, ``start`` and ``size``, and
    includes ``source``, ``cluster`` and a ``row_hash`` of the id and text. ``cluster`` is a bigint shared by
    duplicates, such as a SimHash component, and defaults to the hash of the text. A bin holds at most ``max_sources``
    distinct sources and no pair listed in ``source_conflicts``. Bin ids are unique but not consecutive, and do not
    depend on partitioning.

    Given a ``position`` of any sortable type, such as the one from ``mix_sources``, pools are range-partitioned by it
    and bin ids increase with it. Nulls sort first, and ties are split across pools like any other range.

    A null or empty text produces one piece of size 0, and texts without words get no default cluster. A null source is
    treated as a regular source, a null cluster conflicts with nothing, and a null ``doc_id`` is preserved. Duplicate
    rows are all packed and distinguished by the zero-based ``copy`` index. Other columns are ignored. Ties in size are
    broken by cluster and id, and empty input produces an empty result.
    """
    size = (
        corpus.word_count(corpus.text())
        if size is None
        else F.greatest(size.cast("bigint"), F.lit(0))
    )
    if cluster is None:
        cluster = F.when(corpus.text().rlike(corpus.WORD), F.xxhash64(corpus.text()))
    metadata_df = docs.select(
        corpus.doc_id(),
        F.col("source").cast("string").alias("source"),
        cluster.cast("bigint").alias("cluster"),
        size.alias("length"),
        _row_hash(),
        (F.lit(0) if position is None else position).alias("position"),
    )
    last_piece = F.expr(f"cast(greatest(length - 1, 0) div {rules.capacity} AS int)")
    checkpoint_df = checkpoint(metadata_df)
    num_pieces = checkpoint_df.agg(F.sum(last_piece + 1)).first()[0] or 1
    num_pools = ceil(num_pieces / pool_pieces)

    *doc_columns, _ = metadata_df.columns
    copy = F.row_number().over(Window.partitionBy(*doc_columns).orderBy("position")) - 1
    pieces_df = checkpoint_df.withColumn("copy", copy).withColumn(
        "piece", F.explode(F.sequence(F.lit(0), last_piece))
    )
    piece_hash = F.xxhash64(*doc_columns, "copy", "piece")
    if position is None:
        pieces_df = pieces_df.withColumn("turn", piece_hash)
        pool = F.pmod("turn", F.lit(num_pools))
    else:
        pieces_df = number_rows(pieces_df, ["position", piece_hash], "turn")
        pool = F.expr(f"turn div {ceil(num_pieces / num_pools)}")
    start = F.col("piece").cast("bigint") * rules.capacity
    span = start.alias("start"), F.least(
        F.col("length") - start, F.lit(rules.capacity)
    ).cast("int").alias("size")
    piece_columns = "doc_id", "copy", "piece", *span, "source", "cluster", "row_hash"
    pooled_df = pieces_df.select(pool.alias("pool"), "turn", *piece_columns)
    num_partitions = min(
        num_pools, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        pooled_df.repartition(num_partitions, "pool")
        .groupBy("pool")
        .applyInArrow(lambda table: _pack_pool(rules, table), _PLACEMENT_SCHEMA)
    )


def pack_contexts(
    docs: DataFrame,
    rules: PackingRules = PackingRules(),
    cluster: Column | None = None,
    position: Column | None = None,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Return one row per bin from ``pack_documents``, with its ``bin_id``, ``size`` in words and contents.

    ``texts`` lists the pieces in offset order, so a trainer can mark the boundaries between them. The parallel arrays
    ``doc_ids``, ``sources``, ``starts`` and ``sizes`` identify each piece's document and word span. Long texts are
    split at the start of a word, and concatenating the pieces restores the text. A null text becomes an empty piece.
    See ``pack_documents`` for all other edge cases.
    """
    placements_df = pack_documents(docs, rules, None, cluster, position, pool_pieces)
    pieces = F.posexplode(
        _chunk_by_words(F.coalesce(corpus.text(), F.lit("")), rules.capacity)
    ).alias("piece", "text")
    non_null_id = F.coalesce(corpus.doc_id(), F.lit(0)).alias("known_id")
    join_keys = ["known_id", "row_hash", "piece"]
    texts_df = (
        docs.select(non_null_id, _row_hash(), "text")
        .select(*join_keys[:2], pieces)
        .dropDuplicates(join_keys)
    )
    joined_df = placements_df.select("*", non_null_id).join(
        texts_df.hint("merge"), join_keys
    )
    contents = F.sort_array(
        F.collect_list(
            F.struct("bin_offset", "size", "doc_id", "source", "start", "text")
        )
    )
    contexts_df = joined_df.groupBy("bin_id").agg(
        F.sum("size").alias("size"), contents.alias("held")
    )
    array_columns = (
        F.col("held")[name].alias(f"{name}s")
        for name in ("doc_id", "source", "start", "size", "text")
    )
    return contexts_df.select("bin_id", "size", *array_columns)


def _row_hash() -> Column:
    return F.xxhash64(corpus.doc_id(), corpus.text()).alias("row_hash")


def _chunk_by_words(text: Column, max_words: int) -> Column:
    """Split a text into pieces of up to ``max_words`` words. Texts with too few bytes to exceed that skip the regex."""
    pieces = F.regexp_extract_all(
        text, F.lit(rf"\G(?!\z)\s*+(?:\S++\s*+){{0,{max_words}}}+"), 0
    )
    return F.when(F.octet_length(text) > 2 * max_words, pieces).otherwise(F.array(text))


def pack_best_fit(
    sizes: Sequence[int],
    sources: Sequence[str | None],
    clusters: Sequence[int | None],
    rules: PackingRules,
) -> list[tuple[int, int]]:
    """Pack pieces in input order and return the bin id and offset of each. Ties go to the oldest bin."""
    source_bits = {
        name: 1 << index for index, name in enumerate(dict.fromkeys(sources))
    }
    cluster_bits = {
        name: 1 << index for index, name in enumerate(dict.fromkeys(clusters))
    } | {None: 0}
    conflict_masks = dict.fromkeys(source_bits, 0)
    for left, right in rules.source_conflicts:
        if left in conflict_masks and right in conflict_masks:
            conflict_masks[left] |= source_bits[right]
            conflict_masks[right] |= source_bits[left]
    max_sources = rules.max_sources or len(source_bits)

    # Each bin is (remaining capacity, id, source bitmap, cluster bitmap), so the list sorts in search order.
    bins: list[tuple[int, int, int, int]] = []
    placements = []
    for size, source, cluster in zip(sizes, sources, clusters, strict=True):
        source_bit = source_bits[source]
        cluster_bit = cluster_bits[cluster]
        conflict_mask = conflict_masks[source]
        for candidate in range(bisect_left(bins, (size,)), len(bins)):
            remaining, bin_id, bin_sources, bin_clusters = bins[candidate]
            conflicts = bin_clusters & cluster_bit or bin_sources & conflict_mask
            if not conflicts and (bin_sources | source_bit).bit_count() <= max_sources:
                del bins[candidate]
                break
        else:
            remaining = rules.capacity
            bin_id = len(bins)
            bin_sources = 0
            bin_clusters = 0
        insort(
            bins,
            (
                remaining - size,
                bin_id,
                bin_sources | source_bit,
                bin_clusters | cluster_bit,
            ),
        )
        placements.append((bin_id, rules.capacity - remaining))
    return placements


def _pack_pool(rules: PackingRules, pool: pa.Table) -> pa.Table:
    """Pack a pool's pieces, largest first, and rank its bins by the mean ``turn`` of their pieces."""
    tiebreakers = [(name, "ascending") for name in ("cluster", "doc_id", "turn")]
    pieces = pool.sort_by([("size", "descending"), *tiebreakers])
    placements = pack_best_fit(
        *(pieces[name].to_pylist() for name in ("size", "source", "cluster")), rules
    )
    bins, offsets = np.array(placements).T
    bin_ranks = np.argsort(
        np.bincount(bins, pieces["turn"].to_numpy()) / np.bincount(bins), kind="stable"
    ).argsort()
    packed = pieces.set_column(
        0,
        "bin_id",
        pc.add(pc.shift_left(pieces["pool"], 32), pa.array(bin_ranks[bins])),
    )
    return packed.set_column(1, "bin_offset", pa.array(offsets, pa.int32()))
