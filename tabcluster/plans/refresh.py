"""Refit an experiment after data updates while keeping its segment ids stable."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame

from tabcluster.functions.matching import solve_linear_assignment
from tabcluster.operators.kmeans import Centres
from tabcluster.operators.versions import VersionColumns
from tabcluster.plans.experiment import Experiment
from tabcluster.plans.ingest import merge_updates
from tabcluster.plans.scoring import SegmentModel
from tabcluster.sources.store import (
    DATASETS_NAMESPACE,
    EXPERIMENTS_NAMESPACE,
    TableStore,
)


def refresh_segments(
    store: TableStore,
    updates_df: DataFrame,
    experiment: Experiment,
    versioning: VersionColumns = VersionColumns(),
) -> DataFrame:
    """Merge updates into the experiment's dataset, refit it, and overwrite its table and saved model.

    New centre ids are assigned to minimise the number of rows that change segment. Returns the rows retained by the
    new preprocessing, with their source update id, ``old_prediction`` from the previously saved model,
    ``prediction`` and a ``moved`` flag. ``old_prediction`` and ``moved`` are null if the old model cannot label a row.
    """
    spark = store.spark
    old_model = SegmentModel.load(spark, experiment.model_path)
    merge = merge_updates(store, updates_df, experiment.dataset, versioning)
    merged_df = store.read(DATASETS_NAMESPACE, experiment.dataset)
    old_labelled_df = old_model.label(merged_df, "old_prediction", keep_unusable=True)

    model = SegmentModel.fit(merged_df, experiment.roles, experiment.setting)
    model = replace(
        model,
        centres=_align_centre_ids(
            model.centres, old_model.centres, model.label(old_labelled_df), experiment.k
        ),
    )
    store.replace(
        EXPERIMENTS_NAMESPACE,
        experiment.name,
        model.labelled_features(merged_df, experiment.carry),
    )
    model.save(spark, experiment.model_path, overwrite=True)

    labelled_df = SegmentModel.load(spark, experiment.model_path).label(old_labelled_df)
    return merge.traced(labelled_df).selectExpr(
        "*", "old_prediction != prediction AS moved"
    )


def _align_centre_ids(
    new_centres: Centres, old_centres: Centres, labelled_df: DataFrame, k: int
) -> Centres:
    """Assign the new centres the ids below ``k`` that maximise the number of rows keeping their old label."""
    num_ids = min(k, max(len(new_centres.ids), int(old_centres.ids.max()) + 1))
    overlap_df = (
        labelled_df.where(f"old_prediction < {num_ids}")
        .groupBy("prediction", "old_prediction")
        .count()
    )
    contingency_matrix = np.zeros((len(new_centres.ids), num_ids), np.int64)
    for prediction, old_prediction, row_count in overlap_df.collect():
        contingency_matrix[prediction, old_prediction] = row_count
    ids = solve_linear_assignment(contingency_matrix)
    return Centres(np.sort(ids), new_centres.coordinates[np.argsort(ids)])
