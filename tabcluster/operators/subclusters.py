"""Per-group k-means and divisive (bisecting) hierarchical clustering."""

from collections.abc import Mapping, Sequence
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcluster.functions.batches import iter_group_indices, to_matrix
from tabcluster.functions.columns import quote_identifier
from tabcluster.functions.geometry import find_nearest_centres
from tabcluster.functions.lloyd import CentreSets
from tabcluster.functions.seeding import fit_batch
from tabcluster.functions.vectors import as_array
from tabcluster.operators.joins import join_lookup
from tabcluster.operators.kmeans import DEFAULT_SEED, Setting, fit_groups
from tabcluster.operators.points import Points, with_computed_columns
from tabcluster.sources.scratch import snapshot

# A group with at most this many rows is fitted in a single task.
TASK_ROWS = 100_000

# Larger groups are fitted in shared passes, this many per batch. Their centres are sent to every task, so the
# size threshold grows with the table to cap the number of large groups at ``MAX_LARGE_GROUPS``.
GROUPS_PER_PASS = 4096
MAX_LARGE_GROUPS = 100_000

# Above this many large groups, rows are first repartitioned and sorted into task-sized chunks per group, so that
# a record batch isn't fragmented into a few rows per group.
MAX_INTERLEAVED_GROUPS = 64


def kmeans_per_group(
    frame: DataFrame,
    vector: str,
    group: str,
    setting: Setting = Setting(),
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Cluster each group independently, appending the group size (``group_rows``) and each row's ``prediction``.

    Small groups, however many, are shuffled by key and each fitted in a single task. Large groups stay distributed
    across executors and are fitted together in shared passes. Both paths run the same algorithm on all of a group's
    rows, so ``task_rows`` does not affect the labels. Vectors are returned as arrays.
    """
    setting.validated()
    frame = frame.withColumn(vector, as_array(frame, vector))
    counts_df = frame.groupBy(quote_identifier(group)).agg(
        F.count("*").alias("group_rows")
    )
    group_sizes = snapshot(
        counts_df, total=F.sum("group_rows"), largest=F.max("group_rows")
    )
    total_rows = group_sizes.figures["total"] or 0
    size_threshold = max(task_rows, total_rows // MAX_LARGE_GROUPS)
    if (group_sizes.figures["largest"] or 0) <= size_threshold:
        return _fit_in_tasks(frame, vector, group, setting)

    large_groups = snapshot(
        group_sizes.frame.where(F.col("group_rows") > size_threshold)
    )
    large_df = join_lookup(frame, large_groups, [group])
    if large_groups.rows > MAX_INTERLEAVED_GROUPS:
        salt = F.spark_partition_id() % F.ceil(F.col("group_rows") / size_threshold)
        large_df = large_df.repartition(
            quote_identifier(group), salt
        ).sortWithinPartitions(quote_identifier(group))
    centres, num_batches = {}, ceil(large_groups.rows / GROUPS_PER_PASS)
    for batch_index in range(num_batches):
        batch_df = large_df.where(
            F.pmod(F.xxhash64(quote_identifier(group)), F.lit(num_batches))
            == batch_index
        )
        fits = fit_groups(Points.of(batch_df, vector, group), [setting])
        centres |= {key: fit.centres for (key, _), fit in fits.items()}
    labelled_df = with_computed_columns(
        large_df,
        vector,
        lambda vectors, groups: [_nearest_centre_in_group(vectors, groups, centres)],
        "prediction int",
        group,
    )
    return labelled_df.unionByName(
        _fit_in_tasks(
            join_lookup(frame, large_groups, [group], "anti"), vector, group, setting
        )
    )


def _fit_in_tasks(
    frame: DataFrame, vector: str, group: str, setting: Setting
) -> DataFrame:
    k, seed = setting

    def label_group(table: pa.Table) -> pa.Table:
        vectors = to_matrix(table[vector].combine_chunks())
        labels = find_nearest_centres(vectors, fit_batch(vectors, k, seed).centres)
        with_group_size = table.append_column(
            "group_rows", pa.array(np.full(len(table), len(table)))
        )
        return with_group_size.append_column("prediction", pa.array(labels, pa.int32()))

    schema = frame.selectExpr(
        "*", "bigint(NULL) AS group_rows", "int(NULL) AS prediction"
    ).schema
    return frame.groupBy(quote_identifier(group)).applyInArrow(label_group, schema)


def _nearest_centre_in_group(
    vectors: np.ndarray, groups: pa.Array, centres: CentreSets
) -> np.ndarray:
    labels = np.zeros(len(vectors), dtype=np.int64)
    for group, row_indices in iter_group_indices(groups):
        labels[row_indices] = find_nearest_centres(vectors[row_indices], centres[group])
    return labels


def divisive_clusters(
    frame: DataFrame, vector: str, num_levels: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run bisecting k-means, appending the cluster ids as ``level_1``, ``level_2``, ...

    Cluster ``c`` splits into ``2c`` and ``2c + 1``, or maps entirely to ``2c`` if its vectors are all equal.
    All clusters at a level are split in the same passes, and vectors are never shuffled.
    """
    splits: list[CentreSets] = []
    with Points.of(frame, vector).cached() as points:
        for _ in range(num_levels):
            fits = fit_groups(
                points.regrouped(partial(_traverse_split_tree, tuple(splits))),
                [Setting(2, seed)],
            )
            splits.append(
                {cluster_id: fit.centres for (cluster_id, _), fit in fits.items()}
            )

    def label_levels(vectors: np.ndarray) -> list[np.ndarray]:
        leaf_ids = _traverse_split_tree(splits, vectors)
        return [leaf_ids >> (num_levels - level) for level in range(1, num_levels + 1)]

    schema = ", ".join(f"level_{level} int" for level in range(1, num_levels + 1))
    return with_computed_columns(frame, vector, label_levels, schema)


def _traverse_split_tree(splits: Sequence[Mapping], vectors: np.ndarray) -> np.ndarray:
    cluster_ids = np.zeros(len(vectors), dtype=np.int64)
    for centres in splits:
        cluster_ids = 2 * cluster_ids + _nearest_centre_in_group(
            vectors, pa.array(cluster_ids), centres
        )
    return cluster_ids
