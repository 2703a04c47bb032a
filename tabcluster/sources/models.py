"""Model persistence. Overwriting writes a new version alongside the old one, so a failed save loses no data."""

import json
import time
import uuid
from collections.abc import Sequence
from typing import Any

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import SparkSession

from tabcluster.functions.columns import create_local_dataframe
from tabcluster.sources.files import CommitLog, Location
from tabcluster.sources.scratch import temporary_folder


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the path already exists."""
    if Location(spark, path).exists():
        raise FileExistsError(f"{path} already exists and overwriting is off")


def save_record(
    spark: SparkSession,
    path: str,
    model_type: str,
    record: dict[str, Any],
    overwrite: bool,
) -> None:
    """Commit ``record`` as the latest model version at ``path``, tagged with ``model_type``."""
    if not overwrite:
        require_path_absent(spark, path)
    CommitLog(spark, path).append({"kind": model_type, "model": record})


def load_record(spark: SparkSession, path: str, model_type: str) -> dict[str, Any]:
    """Load the latest model record. Raise ``FileNotFoundError`` if it is missing or not of ``model_type``."""
    latest_commit = CommitLog(spark, path).latest()
    if latest_commit is None or latest_commit.get("kind") != model_type:
        raise FileNotFoundError(f"{path} holds no saved {model_type} model")
    return latest_commit["model"]


def save_portable_kmeans(
    spark: SparkSession,
    path: str,
    centres: np.ndarray,
    features_col: str,
    overwrite: bool,
) -> None:
    """Save centres in Spark ML format, so ``KMeansModel.load`` can read them without this library.

    The format uses fixed subfolder names, so those of a previous model are moved to ``_earlier-*``.
    """
    if not overwrite:
        require_path_absent(spark, path)
    folder = Location(spark, path)
    version = uuid.uuid4().hex
    centres_df = create_local_dataframe(
        spark, enumerate(centres.tolist()), "clusterIdx int, centre array<double>"
    ).coalesce(1)
    centres_df = centres_df.select(
        "clusterIdx", array_to_vector("centre").alias("clusterCenter")
    )
    centres_df.write.parquet(str(folder / f"_draft-{version}/data"))
    metadata = {
        "class": "org.apache.spark.ml.clustering.KMeansModel",
        "timestamp": time.time_ns() // 10**6,
        "sparkVersion": spark.version,
        "uid": f"KMeans_{version[:12]}",
        "paramMap": {
            "featuresCol": features_col,
            "predictionCol": "prediction",
            "k": max(len(centres), 2),
        },
        "defaultParamMap": {},
    }
    (folder / f"_draft-{version}/metadata/part-00000").write_text(json.dumps(metadata))
    _promote_version(folder, version, ["data", "metadata"])


def build_kmeans_stage(
    spark: SparkSession, centres: np.ndarray, features_col: str
) -> KMeansModel:
    """Build a ``KMeansModel`` by saving and reloading the centres, since Spark ML can only fit or load one."""
    with temporary_folder(spark, "centres") as folder:
        save_portable_kmeans(
            spark, f"{folder}/model", centres, features_col, overwrite=False
        )
        return KMeansModel.read().session(spark).load(f"{folder}/model")


def save_pipeline(
    spark: SparkSession, path: str, pipeline: PipelineModel, overwrite: bool
) -> None:
    """Save a pipeline for ``PipelineModel.load``, replacing any existing one only after the write completes."""
    if not overwrite:
        require_path_absent(spark, path)
    folder = Location(spark, path)
    version = uuid.uuid4().hex
    pipeline.write().session(spark).save(str(folder / f"_draft-{version}"))
    _promote_version(folder, version, ["stages", "metadata"])


def _promote_version(folder: Location, version: str, subfolders: Sequence[str]) -> None:
    for subfolder in subfolders:
        if (folder / subfolder).exists():
            (folder / subfolder).move_to(folder / f"_earlier-{subfolder}-{version}")
        (folder / f"_draft-{version}/{subfolder}").move_to(folder / subfolder)
