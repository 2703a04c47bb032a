"""Incremental updates to a stored nearest-neighbour graph as its source table changes."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcluster.operators.descent import Descent
from tabcluster.operators.neighbors import (
    APPROXIMATE,
    NEIGHBORS,
    PROBE_EVERY,
    identified_vectors,
    neighbor_lists,
    neighbor_recall,
    refreshed_lists,
)
from tabcluster.sources.scratch import checkpoint
from tabcluster.sources.store import GRAPHS_NAMESPACE
from tabcluster.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

DEFAULT_GRAPH = "panels"
MIN_RECALL = 0.9


def update_graph(
    warehouse: Warehouse,
    df: DataFrame,
    id_col: str,
    vector_col: str,
    name: str = DEFAULT_GRAPH,
    k: int = NEIGHBORS,
    search: Descent = APPROXIMATE,
    min_recall: float = MIN_RECALL,
    probe_every: int = PROBE_EVERY,
) -> DataFrame:
    """Write ``id``, ``vector`` and ``neighbors`` for all rows of ``df`` to ``graphs.<name>`` and return that table.

    The first call builds the graph from scratch. Later calls update it incrementally, searching only around inserted,
    updated or deleted rows. To keep errors from accumulating across updates, rows whose id is divisible by
    ``probe_every`` are checked against an exact search. If their recall is below ``min_recall``, the job raises
    ``ValueError`` and leaves the stored graph unchanged. A ``min_recall`` of 0 skips this check.
    """
    points_df = checkpoint(identified_vectors(df, id_col, vector_col, search))
    if warehouse.exists(GRAPHS_NAMESPACE, name):
        knn_df = refreshed_lists(
            points_df, warehouse.read(GRAPHS_NAMESPACE, name), "id", "vector", k, search
        )
    else:
        knn_df = neighbor_lists(points_df, "id", "vector", k, search)
    if min_recall:
        _validate_recall(
            neighbor_recall(points_df, knn_df, "id", "vector", k, probe_every),
            min_recall,
        )
    warehouse.replace(
        GRAPHS_NAMESPACE,
        name,
        points_df.join(knn_df.withColumnRenamed("src", "id").hint("merge"), "id"),
    )
    return warehouse.read(GRAPHS_NAMESPACE, name)


def _validate_recall(recall_df: DataFrame, min_recall: float) -> None:
    (recall,) = recall_df.agg(F.avg("recall")).first()
    if recall is None:
        logger.warning("no row was probed, so the graph's recall is unknown")
    elif recall < min_recall:
        raise ValueError(
            f"the graph's recall of {recall:.3f} is below {min_recall}; raise the descent's sample"
        )
    else:
        logger.info("the graph's recall is %.3f", recall)
