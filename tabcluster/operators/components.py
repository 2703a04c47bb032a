"""Connected components by iterative graph contraction (Lacki, Mirrokni and Wlodarczyk, 2018).

Each task runs union-find on its local edges. Every node is then merged into its local root (``leader``),
which leaves a much smaller graph. Roots are chosen by a new random priority in each iteration, so the
number of iterations grows with the logarithm of the graph's size rather than with its diameter.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcluster.functions.batches import coalesce_batches
from tabcluster.functions.geometry import splitmix64_mix
from tabcluster.operators.joins import join_lookup
from tabcluster.sources.scratch import Snapshot, checkpoint, snapshot, materialize

# Number of edges a task processes in one union-find call.
CHUNK_EDGES = 1_000_000

# Contraction stops at this many edges, which a single task can process in a few milliseconds.
FINAL_EDGES = 20_000


def find_component_roots(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> Snapshot:
    """Map each ``node`` of the undirected edges ``src``, ``dst`` (bigint) to its component's root, ``leader``."""
    parent_levels: list[Snapshot] = []
    remaining = snapshot(edges.select("src", "dst"))
    for attempt in count():
        if remaining.rows <= min(chunk_edges, FINAL_EDGES):
            roots = snapshot(
                _connect(remaining.frame.repartition(1), attempt, chunk_edges).drop(
                    "order"
                )
            )
            break
        # Contraction leaves few edges per partition; coalesce them so each task can merge more nodes.
        compact = remaining.compacted
        remaining_df = remaining.frame
        coalesced = (
            remaining_df.coalesce(ceil(remaining.rows / chunk_edges))
            if attempt
            else compact(remaining_df)
        )
        star_edges = checkpoint(_connect(coalesced, attempt, chunk_edges))
        parents = snapshot(
            compact(
                star_edges.groupBy("node").agg(
                    F.min_by("leader", "order").alias("merged")
                )
            )
        )
        parent_levels.append(parents)
        endpoints = (
            join_lookup(star_edges, parents, ["node"])
            .selectExpr("merged AS src", "leader AS node")
            .distinct()
        )
        cross_edges = join_lookup(compact(endpoints), parents, ["node"]).where(
            "src != merged"
        )
        contracted = cross_edges.selectExpr(
            "least(src, merged) AS src", "greatest(src, merged) AS dst"
        )
        remaining = snapshot(compact(contracted.distinct()), materialize)

    for parents in reversed(parent_levels):
        root_lookup = roots.narrowed(roots.frame.withColumnRenamed("node", "merged"))
        expanded = join_lookup(parents.frame, root_lookup, ["merged"], "left")
        roots = snapshot(
            expanded.selectExpr("node", "coalesce(leader, merged) AS leader")
        )
    return roots


def connected_components(
    nodes: DataFrame, edges: DataFrame, chunk_edges: int = CHUNK_EDGES
) -> DataFrame:
    """Append ``component_id`` (the component's minimum node id) and ``component_size`` to each ``node``."""
    labelled = join_lookup(
        nodes, find_component_roots(edges, chunk_edges), ["node"], "left"
    )
    labelled = labelled.withColumn("leader", F.coalesce("leader", "node"))
    stats = labelled.groupBy("leader").agg(
        F.min("node").alias("component_id"), F.count("*").alias("component_size")
    )
    return join_lookup(labelled, stats, ["leader"]).drop("leader")


def _connect(edges: DataFrame, attempt: int, chunk_edges: int) -> DataFrame:
    return edges.mapInArrow(
        partial(_contract_to_stars, attempt, chunk_edges),
        "node bigint, leader bigint, order bigint",
    )


def _contract_to_stars(
    attempt: int, chunk_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Within each chunk of edges, map every node to its local root: the connected node with the lowest hash."""
    for chunk in coalesce_batches(batches, chunk_edges):
        endpoints = np.concatenate([chunk["src"].to_numpy(), chunk["dst"].to_numpy()])
        hashes = splitmix64_mix(splitmix64_mix(endpoints) + np.uint64(attempt)).view(
            np.int64
        )
        priorities, first_indices, node_indices = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        roots = union_find_roots(len(priorities), *node_indices.reshape(2, -1))
        nodes = endpoints[first_indices]
        yield pa.record_batch(
            {"node": nodes, "leader": nodes[roots], "order": priorities[roots]}
        )


def union_find_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each node's root using vectorised union-find: link roots to lower neighbours, compress paths, repeat."""
    parents = np.arange(size)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        left, right = parents[left], parents[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return parents
