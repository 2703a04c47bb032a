"""Build a trie of shared conversation prefixes and measure the savings from computing each prefix only once.

Each turn is replaced by a 128-bit digest on read, so no text is shuffled. Conversations are range-partitioned and
sorted by their digests, then split into shards of bounded size; a frequent prefix or a large group of duplicates simply
spans several shards. For each shard, a task dictionary-encodes the turns, builds a ternary search tree over the ids,
and computes the subtree totals.

Because shards are ranges, only nodes on the paths of a shard's first and last conversations can also occur in another
shard. These boundary nodes are merged by an aggregation. All other nodes are final when their task emits them.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabcluster.llm.ternary_tree import ROOT, TernaryTree
from tabcluster.operators.joins import join_lookup
from tabcluster.sources.scratch import snapshot, materialize

# A shard is flushed after the conversation that brings it to at least this many turns.
SHARD_TURNS = 200_000

DIGEST_BYTES = 16

_METRIC_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]

# ``key`` is set only on boundary nodes and is consistent across shards. ``parent_key`` is set only on their children.
_SHARD_NODE_SCHEMA = (
    f"conv_id bigint, depth bigint, parent_conv_id bigint, {', '.join(f'{name} bigint' for name in _METRIC_COLUMNS)}, "
    "size bigint, shard bigint, key binary, parent_key binary, members array<bigint>"
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of ``depth`` turns. Conversations with that prefix are its members.

    ``nodes`` is keyed by ``conv_id`` (the lowest member id) and ``depth``. Each row has ``parent_conv_id`` (null for
    the root), the member count ``n_convs``, the child count ``n_children`` and the subtree's leaf count ``n_leaves``.
    ``saved_tokens`` is the sum, over the subtree, of the size of each node's last turn times ``n_convs - 1``.

    ``endings`` lists the sorted ids of the conversations that end at each node in ``members``. These conversations are
    exact duplicates. A very long list is split across several rows with non-overlapping, increasing id ranges.
    """

    nodes: DataFrame
    endings: DataFrame

    @classmethod
    def build(
        cls,
        turns_df: DataFrame,
        conversations_df: DataFrame | None = None,
        size: Column | None = None,
        shard_turns: int = SHARD_TURNS,
    ) -> "PrefixTrie":
        """Build the trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``, matching turns on role and text.

        ``conversations_df`` may supply additional ``conv_id`` values; those without turns end at the root. ``size``
        computes a turn's size from its role and text, and defaults to the text length in code points. ``shard_turns``
        limits memory use per task and does not affect the result.

        Conversations are ordered by ``turn``, nulls first, with ties broken deterministically by content. A null role
        or text is treated as empty, long texts are compared in full, and a duplicate row counts as another turn. Rows
        with a null ``conv_id`` are dropped and other columns are ignored. If there are no conversations, the trie has
        no nodes, not even a root.
        """
        conv_id = F.col("conv_id").cast("bigint")
        role, text = (
            F.coalesce(F.col(name).cast("string"), F.lit(""))
            for name in ("role", "text")
        )
        digest = F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256).substr(
            1, 2 * DIGEST_BYTES
        )
        size = F.coalesce(F.length(text) if size is None else size, F.lit(0)).cast(
            "bigint"
        )
        hashed_df = turns_df.select(
            conv_id,
            F.struct("turn", digest.alias("digest"), size.alias("size")).alias("said"),
        )
        if conversations_df is not None:
            hashed_df = hashed_df.unionByName(
                conversations_df.select(conv_id), allowMissingColumns=True
            )
        grouped_df = (
            hashed_df.dropna(subset="conv_id")
            .groupBy("conv_id")
            .agg(F.sort_array(F.collect_list("said")).alias("said"))
        )
        paths_df = grouped_df.select(
            F.unhex(F.array_join("said.digest", "")).alias("path"),
            "conv_id",
            "said.size",
        )
        sorted_df = paths_df.repartitionByRange("path", "conv_id").sortWithinPartitions(
            "path", "conv_id"
        )
        return cls._merged(
            materialize(
                sorted_df.mapInArrow(
                    partial(_shard_batches, shard_turns), _SHARD_NODE_SCHEMA
                )
            )
        )

    @classmethod
    def _merged(cls, nodes_df: DataFrame) -> "PrefixTrie":
        local_df = nodes_df.where("key IS NULL").drop("key")
        boundary_df = nodes_df.where("key IS NOT NULL")
        merged = snapshot(_merge_boundaries(boundary_df.drop("members")))
        id_lookup = merged.narrowed(
            merged.frame.selectExpr("key", "conv_id AS merged_id")
        )
        combined_df = local_df.unionByName(
            merged.frame.drop("key"), allowMissingColumns=True
        )
        linked_df = join_lookup(
            combined_df.withColumnRenamed("parent_key", "key"),
            id_lookup,
            ["key"],
            "left",
        )
        parent_id = F.coalesce("merged_id", "parent_conv_id").alias("parent_conv_id")
        members_df = join_lookup(boundary_df, id_lookup, ["key"]).select(
            "merged_id", "depth", "members"
        )
        endings_df = (
            local_df.select("conv_id", "depth", "members")
            .union(members_df)
            .where("members IS NOT NULL")
        )
        return cls(
            linked_df.select("conv_id", "depth", parent_id, *_METRIC_COLUMNS),
            endings_df,
        )

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the hash of the sorted, comma-separated ids that end at each node.

        The hash cannot be computed in parallel, so each node's ``endings`` rows are streamed through a single task.
        """
        node_key = ["conv_id", "depth"]
        sorted_df = self.endings.repartition(*node_key).sortWithinPartitions(
            *node_key, F.col("members")[0]
        )
        ids_df = sorted_df.select(
            *node_key,
            F.array_join(F.col("members").cast("array<string>"), ",").alias("members"),
        )
        digests_df = ids_df.mapInArrow(
            _digest_batches, "conv_id bigint, depth bigint, ends_sha256 string"
        )
        return self.nodes.join(digests_df.hint("merge"), node_key, "left").fillna(
            hashlib.sha256().hexdigest(), "ends_sha256"
        )


def _merge_boundaries(boundary_df: DataFrame) -> DataFrame:
    """Merge the per-shard boundary nodes into one row per ``key``.

    Each shard computes its metrics independently, so shared nodes are overcounted. A node is owned by the last shard
    that contains it: conversations that end at a node sort before those that continue, so only that shard knows whether
    it is a leaf. In an earlier shard, the nodes shared with later shards form a single path from the root. Each node on
    that path is corrected for the child, the leaf and the first use of each turn that it counted further down the path.
    The metrics can then be summed across shards.
    """
    owners_df = boundary_df.groupBy("key").agg(F.max("shard").alias("owner"))
    flagged_df = join_lookup(boundary_df, owners_df, ["key"]).withColumn(
        "goes_on", (F.col("shard") < F.col("owner")).cast("int")
    )
    path_window = Window.partitionBy("shard", "goes_on").orderBy(F.desc("depth"))
    excess = {
        "n_children": (F.row_number().over(path_window) > 1).cast("int"),
        "n_leaves": (F.first("n_children").over(path_window) == 0).cast("int"),
        "saved_tokens": -F.sum("size").over(path_window),
    }
    adjusted_df = flagged_df.withColumns(
        {name: F.col(name) - F.col("goes_on") * value for name, value in excess.items()}
    )
    sums = (F.sum(name).alias(name) for name in _METRIC_COLUMNS)
    return adjusted_df.groupBy("key", "parent_key", "depth").agg(
        F.min("conv_id").alias("conv_id"), *sums
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _shard_batches(
    shard_turns: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split a sorted partition into shards and yield the trie of each. Shard ids increase across partitions."""
    shard_id = TaskContext.get().partitionId() << 32
    rows = []
    num_turns = 0
    for row in _iter_rows(batches):
        rows.append(row)
        num_turns += max(len(row[2]), 1)
        if num_turns >= shard_turns:
            yield _build_shard_trie(shard_id, rows)
            shard_id, rows, num_turns = shard_id + 1, [], 0
    if rows:
        yield _build_shard_trie(shard_id, rows)


def _build_shard_trie(
    shard_id: int, rows: Sequence[tuple[bytes, int, list[int]]]
) -> pa.RecordBatch:
    """Build a shard's trie from sorted (path, conversation id, turn sizes) rows."""
    paths, members, size_by_digest = [], [], {}
    for path, duplicates in groupby(rows, key=itemgetter(0)):
        _, ids, sizes = zip(*duplicates)
        paths.append(
            [
                path[start : start + DIGEST_BYTES]
                for start in range(0, len(path), DIGEST_BYTES)
            ]
        )
        members.append(ids)
        size_by_digest.update(zip(paths[-1], sizes[0]))
    # Assign ids in digest order so that the encoded paths stay sorted.
    dictionary = sorted(size_by_digest)
    id_by_digest = {digest: turn_id for turn_id, digest in enumerate(dictionary)}
    sizes = [size_by_digest[digest] for digest in dictionary]
    tree = TernaryTree([[id_by_digest[digest] for digest in path] for path in paths])
    totals = tree.subtotals(members, sizes)

    boundary_keys = {ROOT: b""}
    for node in (tree.ends[0], tree.ends[-1]):
        stack = []
        while node not in boundary_keys:
            stack.append(node)
            node = totals.parent[node]
        for node in reversed(stack):
            boundary_keys[node] = hashlib.sha256(
                boundary_keys[totals.parent[node]] + dictionary[tree.turns[node]]
            ).digest()

    nodes = range(len(tree.turns))
    parents = totals.parent[1:]
    int_columns = {
        "conv_id": totals.conv_id,
        "depth": totals.depth,
        "parent_conv_id": [None, *(totals.conv_id[parent] for parent in parents)],
        **{name: getattr(totals, name) for name in _METRIC_COLUMNS},
        "size": [0, *(sizes[turn] for turn in tree.turns[1:])],
        "shard": [shard_id] * len(nodes),
    }
    return pa.record_batch(
        {
            **{
                name: pa.array(values, pa.int64())
                for name, values in int_columns.items()
            },
            "key": pa.array(map(boundary_keys.get, nodes), pa.binary()),
            "parent_key": pa.array(
                [None, *map(boundary_keys.get, parents)], pa.binary()
            ),
            "members": pa.array(
                map(dict(zip(tree.ends, members)).get, nodes), pa.list_(pa.int64())
            ),
        }
    )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[int, int, str]]:
        for node_key, node_rows in groupby(_iter_rows(batches), key=itemgetter(0, 1)):
            hasher = hashlib.sha256()
            for index, (*_, members) in enumerate(node_rows):
                hasher.update(b"," * bool(index) + members.encode())
            yield *node_key, hasher.hexdigest()

    for rows in batched(iter_digests(), 10_000):
        yield pa.record_batch(
            list(map(pa.array, zip(*rows))), ["conv_id", "depth", "ends_sha256"]
        )
