"""Resumable k-means that checkpoints after every iteration, so an interruption loses at most one iteration."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tabcluster.functions.geometry import find_nearest_centres
from tabcluster.functions.lloyd import COST, SIZE, means, compute_cluster_stats
from tabcluster.operators.kmeans import Centres
from tabcluster.operators.points import Points
from tabcluster.sources.files import CommitLog


class IterationMetrics(NamedTuple):
    """An iteration's cost before the centre update, and its counts of reassigned rows and non-empty clusters."""

    iteration: int
    cost: float
    switched: int
    clusters: int


def fit_resumably(
    df: DataFrame,
    vector_col: str,
    state_path: str,
    num_iterations: int,
    initial_centres: Centres | None = None,
) -> tuple[Centres, list[IterationMetrics]]:
    """Run k-means until ``num_iterations`` have completed in total, and return the centres and full metrics history.

    Resumes from the checkpoint at ``state_path``; ``initial_centres`` is only used, and required, if there is none.
    Row labels are not persisted, since the previous centres are enough to detect reassignments.
    """
    commit_log = CommitLog(df.sparkSession, state_path)
    state = commit_log.latest()
    if state is None:
        if initial_centres is None:
            raise FileNotFoundError(
                f"{state_path} holds no fit to resume, and no start centres are given"
            )
        state = {"centres": initial_centres.to_record(), "previous": None, "trace": []}

    with Points.of(df, vector_col).cached() as points:
        while len(state["trace"]) < num_iterations:
            centres = Centres.from_record(state["centres"])
            stats, num_reassigned = _compute_assignment_stats(
                points, centres.coordinates, state["previous"]
            )
            num_clusters = int(np.count_nonzero(stats[:, SIZE]))
            metrics = IterationMetrics(
                len(state["trace"]) + 1,
                float(stats[:, COST].sum()),
                num_reassigned,
                num_clusters,
            )
            state = {
                "centres": Centres(
                    centres.ids, means(stats, centres.coordinates)
                ).to_record(),
                "previous": centres.coordinates.tolist(),
                "trace": [*state["trace"], metrics],
            }
            commit_log.append(state)
    return Centres.from_record(state["centres"]), [
        IterationMetrics(*metrics) for metrics in state["trace"]
    ]


def _compute_assignment_stats(
    points: Points, centres: np.ndarray, prev_centres: list | None
) -> tuple[np.ndarray, int]:
    def summarise_batch(vectors: np.ndarray, _group: None) -> dict[str, np.ndarray]:
        labels = find_nearest_centres(vectors, centres)
        prev_labels = (
            -1
            if prev_centres is None
            else find_nearest_centres(vectors, np.array(prev_centres))
        )
        return {
            "tally": compute_cluster_stats(vectors, centres, labels),
            "switched": np.count_nonzero(labels != prev_labels),
        }

    totals = points.fold(summarise_batch)
    empty_vectors = np.empty((0, centres.shape[1]))
    return totals.get("tally", compute_cluster_stats(empty_vectors, centres)), int(
        totals.get("switched", 0)
    )
