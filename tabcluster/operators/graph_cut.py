"""Partitioning of the nearest-neighbour affinity graph into weakly linked clusters of arbitrary shape.

The algorithm is multilevel (Karypis and Kumar, 1998). Each coarsening level merges every node with its most strongly
connected neighbour, so groups grow along the graph's edges and a larger graph simply needs more levels. The coarsest
level is partitioned by a spectral normalised cut in a single task. The labels are then projected back to the finer
levels and refined at each one by moving every node to the cluster with which it has the highest affinity.

Every edge is stored in both directions, so neighbour volumes and labels can be attached by joining on the source node
and reversing the edge. A level's edges are therefore always joined on ``id`` and only need to be partitioned once.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcluster.functions.batches import to_matrix
from tabcluster.functions.geometry import find_nearest_centres, squared_norms
from tabcluster.functions.seeding import fit_batch
from tabcluster.operators.affinity import affinity_graph
from tabcluster.operators.components import find_component_roots
from tabcluster.operators.joins import KeyedRows, join_lookup
from tabcluster.operators.kmeans import Setting
from tabcluster.operators.neighbors import (
    EXACT,
    NEIGHBORS,
    Search,
    identified_vectors,
    neighbor_lists,
)
from tabcluster.operators.points import with_computed_columns
from tabcluster.sources.scratch import Snapshot, checkpoint, snapshot, materialize

# Coarsening stops once there are at most this many non-isolated nodes per requested cluster.
NODES_PER_CLUSTER = 150

# A neighbour graph may have more connected components than requested clusters, or very small ones. Weak edges
# between nearby nodes, tried at these relative weights, determine which components are grouped together.
BRIDGE_STRENGTHS = (1e-7, 1e-3, 1e-1)

# Prefer cuts whose smallest cluster has at least this fraction of the balanced volume (total volume / k).
MIN_BALANCE = 0.2

_SPECTRAL_RESTARTS = 4


def affinity_clusters(
    frame: DataFrame,
    row_id: str,
    vector: str,
    setting: Setting,
    neighbors: int = NEIGHBORS,
    refinement_passes: int = 1,
    search: Search = EXACT,
) -> DataFrame:
    """Assign each ``row_id`` a 0-based ``cluster`` and a ``cohesion``, the fraction of its affinity in that cluster.

    The graph is built by ``affinity_graph``. Labels are refined ``refinement_passes`` times at each level.
    """
    setting.validated()
    points = snapshot(identified_vectors(frame, row_id, vector))
    if not points.rows:
        return points.frame.selectExpr(
            "id", "0 AS cluster", "1D AS cohesion"
        ).withColumnRenamed("id", row_id)
    edges = affinity_graph(
        neighbor_lists(points.frame, "id", "vector", neighbors, search), neighbors
    )
    symmetric_edges = edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (id, other)", "affinity"
    )
    # Give every node a self-loop, which accumulates its internal affinity during coarsening.
    graph = finest = _materialize_graph_level(
        symmetric_edges.union(points.frame.selectExpr("id", "id AS other", "0D"))
    )

    levels = []
    target_size = NODES_PER_CLUSTER * setting.k
    while (nodes := _compute_node_volumes(graph.rows)).figures["linked"] > target_size:
        parents = _assign_parent_nodes(graph, nodes)
        levels.append((graph, parents))
        parent_edges = _join_node_values(
            _join_source_values(graph, parents), parents, "other"
        )
        graph = _materialize_graph_level(
            parent_edges.groupBy("id_value", "other_value").sum("affinity")
        )

    labels = snapshot(
        _partition_coarsest_graph(graph.rows, nodes, points.frame, target_size, setting)
    )
    for graph, parents in reversed(levels):
        labels = snapshot(
            _join_node_values(parents.frame, labels, "leader").select(
                "node", "leader_value"
            )
        )
        for _ in range(refinement_passes):
            best_label = F.expr("max_by(label, struct(affinity, is_own, -label))")
            labels = snapshot(
                _affinity_by_label(graph, labels)
                .groupBy("id")
                .agg(best_label.alias("label"))
            )
    return (
        _affinity_by_label(finest, labels)
        .groupBy(F.col("id").alias(row_id))
        .agg(
            F.expr("max(label) FILTER (WHERE is_own) AS cluster"),
            F.expr(
                "nvl(try_divide(sum(if(is_own, affinity, 0)), sum(affinity)), 1) AS cohesion"
            ),
        )
    )


def _materialize_graph_level(edges: DataFrame) -> KeyedRows:
    return KeyedRows(materialize(edges.toDF("id", "other", "affinity")), "id")


def _join_source_values(graph: KeyedRows, values: Snapshot) -> DataFrame:
    """Append the source node's value to each edge as ``id_value``, from a (node, value) lookup table."""
    return graph.join(values.narrowed(values.frame.toDF("id", "id_value")))


def _join_neighbor_values(graph: KeyedRows, values: Snapshot) -> DataFrame:
    """Append the neighbour's value to each edge as ``other_value``, by joining on the source and reversing the edge."""
    return _join_source_values(graph, values).toDF(
        "other", "id", "affinity", "other_value"
    )


def _join_node_values(rows: DataFrame, values: Snapshot, node: str) -> DataFrame:
    """Append ``<node>_value`` from a (node, value) lookup table."""
    return join_lookup(
        rows, values.narrowed(values.frame.toDF(node, f"{node}_value")), [node]
    )


def _compute_node_volumes(graph: DataFrame) -> Snapshot:
    """Compute each node's ``volume`` (weighted degree), and count the non-isolated nodes as the ``linked`` metric."""
    aggregates = F.expr("sum(affinity) AS volume"), F.expr(
        "max(id != other AND affinity > 0) AS is_linked"
    )
    nodes = snapshot(
        graph.groupBy("id").agg(*aggregates), linked=F.count_if("is_linked")
    )
    return nodes.narrowed(nodes.frame.drop("is_linked"))


def _assign_parent_nodes(graph: KeyedRows, nodes: Snapshot) -> Snapshot:
    """Merge each node with the neighbour that maximises affinity / neighbour volume, which keeps sizes balanced."""
    scored_edges = _join_neighbor_values(graph, nodes).selectExpr(
        "id",
        "other",
        "CASE WHEN id = other THEN 0 WHEN affinity > 0 THEN affinity / other_value ELSE -1 END AS share",
    )
    best_neighbors = scored_edges.groupBy("id").agg(
        F.expr("max_by(other, struct(float(share), id != other, other))")
    )
    return find_component_roots(best_neighbors.toDF("src", "dst"))


def _affinity_by_label(graph: KeyedRows, labels: Snapshot) -> DataFrame:
    """Sum affinity per ``id`` and neighbour ``label``, excluding self-loops; ``is_own`` marks the node's own label."""
    return (
        _join_neighbor_values(graph, labels)
        .groupBy("id", F.col("other_value").alias("label"))
        .agg(
            F.expr("sum(if(id = other, 0, affinity)) AS affinity"),
            F.expr("max(id = other) AS is_own"),
        )
    )


def _partition_coarsest_graph(
    graph: DataFrame, nodes: Snapshot, points: DataFrame, size: int, setting: Setting
) -> DataFrame:
    """Label the coarsest level. Each node uses the id, and therefore the vector, of one of its member rows.

    The number of isolated nodes is unbounded. Merging them cuts no edges, so if there are too many for the spectral
    cut, each is merged into the nearest sampled representative (``host``). Their volumes still count towards
    cluster size.
    """
    adjacency_list = F.expr(
        "collect_list(struct(other, affinity)) FILTER (WHERE affinity > 0 OR id = other) AS links"
    )
    with_edges = nodes.frame.join(graph.groupBy("id").agg(adjacency_list), "id")
    with_vectors = checkpoint(join_lookup(points, with_edges, ["id"]))

    def run_spectral_cut(coarse_nodes: DataFrame) -> DataFrame:
        return coarse_nodes.repartition(1).mapInArrow(
            partial(_spectral_cut_batches, setting), "id bigint, label int"
        )

    if nodes.rows <= 2 * size:
        return run_spectral_cut(with_vectors)
    sample = checkpoint(
        with_vectors.orderBy(
            (F.size("links") > 1).desc(), _weighted_sampling_key(), "id"
        ).limit(2 * size)
    )
    sample_table = sample.select("id", "vector").toArrow().sort_by("id")
    sample_ids = sample_table["id"].to_numpy()
    sample_vectors = to_matrix(sample_table["vector"].combine_chunks())

    def assign_representatives(vectors: np.ndarray, ids: pa.Array) -> list[np.ndarray]:
        return [
            np.where(
                np.isin(ids, sample_ids),
                ids,
                sample_ids[find_nearest_centres(vectors, sample_vectors)],
            )
        ]

    assignments = checkpoint(
        with_computed_columns(
            with_vectors, "vector", assign_representatives, "host bigint", "id"
        ).select("id", "host", "volume")
    )
    volumes = assignments.groupBy(F.col("host").alias("id")).agg(
        F.sum("volume").alias("volume")
    )
    labels = snapshot(run_spectral_cut(sample.drop("volume").join(volumes, "id")))
    return _join_node_values(assignments, labels, "host").select("id", "host_value")


def _weighted_sampling_key() -> Column:
    """Return a sort key that samples nodes with probability proportional to volume, regardless of their position."""
    return F.try_divide(
        -F.log((F.pmod(F.xxhash64("id"), F.lit(2**53)) + 1) / 2**53), F.col("volume")
    )


def _spectral_cut_batches(
    setting: Setting, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    nodes = pa.concat_batches(list(batches)).sort_by("id")
    ids = nodes["id"].to_numpy()
    edges = nodes["links"].flatten()
    weights = np.zeros((len(ids), len(ids)))
    rows = nodes["links"].value_parent_indices().to_numpy()
    columns = np.searchsorted(ids, edges.field("other"))
    weights[rows, columns] = edges.field("affinity").to_numpy()
    weights += np.diag(np.maximum(nodes["volume"].to_numpy() - weights.sum(axis=1), 0))
    labels = _spectral_cut(weights, to_matrix(nodes["vector"]), setting)
    yield pa.record_batch({"id": ids, "label": labels.astype(np.int32)})


def _spectral_cut(
    weights: np.ndarray, vectors: np.ndarray, setting: Setting
) -> np.ndarray:
    """Return the best of several candidate clusterings, ranked by balance and then by lowest normalised cut."""
    if len(weights) <= setting.k:
        return np.arange(len(weights))
    volumes = np.maximum(weights.sum(axis=1), 1)
    sq_distances = np.array([squared_norms(vectors - vector) for vector in vectors])
    bridge_weights = (
        volumes / (1 + 16 * sq_distances / (np.median(sq_distances) or 1)) ** 2
    )
    bridge_weights *= (volumes / bridge_weights.sum(axis=1))[:, None]

    def compute_cut_cost(labels: np.ndarray) -> tuple[float, float]:
        masks = [labels == label for label in np.unique(labels)]
        balance = setting.k * min(volumes[mask].sum() for mask in masks) / volumes.sum()
        return -min(balance, MIN_BALANCE), sum(
            weights[mask][:, ~mask].sum() / volumes[mask].sum() for mask in masks
        )

    graphs = (
        weights + strength * (bridge_weights + bridge_weights.T) / 2
        for strength in BRIDGE_STRENGTHS
    )
    best = min(
        (
            labels
            for graph in graphs
            for labels in _spectral_clusterings(graph, setting)
        ),
        key=compute_cut_cost,
    )
    # Restarts can find the same cut with permuted labels, so renumber the clusters in order of their first node.
    _, first_nodes, cluster_indices = np.unique(
        best, return_index=True, return_inverse=True
    )
    return first_nodes.argsort().argsort()[cluster_indices]


def _spectral_clusterings(graph: np.ndarray, setting: Setting) -> Iterator[np.ndarray]:
    """Run k-means with several seeds on the graph's leading eigenvectors (Ng, Jordan and Weiss, 2001)."""
    degrees = graph.sum(axis=1)
    embedding = np.linalg.eigh(graph / np.sqrt(np.outer(degrees, degrees)))[1][
        :, -setting.k :
    ]
    embedding = np.ascontiguousarray(
        embedding / np.sqrt(squared_norms(embedding) + 1e-300)[:, None]
    )
    for seed in range(setting.seed, setting.seed + _SPECTRAL_RESTARTS):
        yield find_nearest_centres(
            embedding, fit_batch(embedding, setting.k, seed).centres
        )
