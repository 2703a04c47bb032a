"""Validate and run a table of user-submitted experiment requests."""

from collections.abc import Iterator
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tabcluster.food import FOOD_ROLES
from tabcluster.functions import seeding
from tabcluster.functions.columns import create_local_dataframe
from tabcluster.operators.joins import join_lookup
from tabcluster.operators.kmeans import DEFAULT_K, DEFAULT_SEED, Setting
from tabcluster.plans.experiment import DEFAULT_EXPERIMENT
from tabcluster.plans.ingest import DEFAULT_DATASET
from tabcluster.plans.scoring import SegmentModel
from tabcluster.roles import ColumnRoles
from tabcluster.sources.scratch import temporary_folder, materialize
from tabcluster.sources.store import (
    DATASETS_NAMESPACE,
    EXPERIMENTS_NAMESPACE,
    IDENTIFIER_PATTERN,
    TableStore,
    to_folder_name,
    qualify_table_name,
)

# Every experiment writes a table the size of the dataset.
MAX_EXPERIMENTS = 1000


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Parse rows of ``request_id``, ``experiment_name``, ``k`` and ``random_state``, using defaults for nulls.

    ``status`` is the first validation error (``bad_name``, ``bad_k``, ``bad_state``). A valid request is ``replaced``
    if a later valid request has the same name (case-insensitive), and otherwise ``done``, meaning it should be run.
    """
    with_defaults_df = requests_df.selectExpr(
        "request_id",
        f"nvl(experiment_name, '{DEFAULT_EXPERIMENT}') AS name",
        f"nvl(k, '{DEFAULT_K}') AS k",
        f"nvl(random_state, '{DEFAULT_SEED}') AS seed",
    )
    parsed_df = with_defaults_df.selectExpr(
        "request_id",
        "lower(name) AS name",
        "try_cast(k AS int) AS k",
        "try_cast(seed AS bigint) AS seed",
        rf"""CASE WHEN name NOT RLIKE r'^{IDENTIFIER_PATTERN}\z' THEN 'bad_name'
                  WHEN k NOT RLIKE r'^\d{{1,9}}\z' OR try_cast(k AS int) < 2 THEN 'bad_k'
                  WHEN seed NOT RLIKE r'^-?\d{{1,18}}\z' THEN 'bad_state' END AS fault""",
    )
    latest_df = (
        parsed_df.where("fault IS NULL")
        .groupBy("name")
        .agg(F.max("request_id").alias("latest_id"))
    )
    return join_lookup(parsed_df, latest_df, ["name"], "left").selectExpr(
        "request_id",
        "name",
        "k",
        "seed",
        "nvl(fault, if(request_id < latest_id, 'replaced', 'done')) AS status",
    )


def run_requests(
    store: TableStore,
    requests_df: DataFrame,
    model_root: str,
    dataset: str = DEFAULT_DATASET,
    roles: ColumnRoles = FOOD_ROLES,
    passthrough_cols: tuple[str, ...] = ("code",),
) -> DataFrame:
    """Write ``experiments.<name>`` and ``<model_root>/<name>`` for each request to run, and report on all.

    Every request is validated before anything is written. The experiments share one preparation and their k-means
    passes, and each gives the same result as it would alone. ``clusters`` is below the requested ``k`` only if the
    dataset has fewer distinct rows. A model can't have over ``MAX_CENTRES``, so requests for more run after all
    others, and raise an error if the dataset is large enough to need that many.
    """
    validated_df = validate_requests(requests_df)
    accepted = validated_df.where("status = 'done'").take(MAX_EXPERIMENTS + 1)
    if len(accepted) > MAX_EXPERIMENTS:
        raise ValueError(
            f"over {MAX_EXPERIMENTS} experiments are requested; submit them in smaller batches"
        )

    results = []
    for _, batch in groupby(
        sorted(accepted, key=attrgetter("k")),
        lambda request: request.k > seeding.MAX_CENTRES,
    ):
        results += _run_request_batch(
            store,
            list(batch),
            model_root,
            store.read(DATASETS_NAMESPACE, dataset),
            roles,
            passthrough_cols,
        )

    schema = "request_id bigint, table_name string, k int, labelled_rows bigint, clusters bigint"
    results_df = create_local_dataframe(store.spark, results, schema)
    return validated_df.select("request_id", "status").join(
        F.broadcast(results_df), "request_id", "left"
    )


def _run_request_batch(
    store: TableStore,
    batch: list[Row],
    model_root: str,
    raw_df: DataFrame,
    roles: ColumnRoles,
    passthrough_cols: tuple[str, ...],
) -> Iterator[tuple]:
    """Fit and save a batch of experiments, yielding a result for each. Raw text is parsed once for all their tables."""
    settings = [Setting(request.k, request.seed) for request in batch]
    models = SegmentModel.fit_many(raw_df, roles, settings)
    with temporary_folder(store.spark, "requests") as temp_dir:
        valid_df = materialize(
            models[settings[0]].preparation.usable(raw_df, passthrough_cols),
            f"{temp_dir}/rows",
        )
        for request, setting in zip(batch, settings):
            store.replace(
                EXPERIMENTS_NAMESPACE,
                request.name,
                models[setting].labelled_features(valid_df, passthrough_cols),
            )
            models[setting].save(
                store.spark,
                f"{model_root}/{to_folder_name(request.name)}",
                overwrite=True,
            )
            counts = (
                store.read(EXPERIMENTS_NAMESPACE, request.name)
                .agg(F.count("*"), F.count_distinct("prediction"))
                .first()
            )
            yield request.request_id, qualify_table_name(
                EXPERIMENTS_NAMESPACE, request.name
            ), request.k, *counts
