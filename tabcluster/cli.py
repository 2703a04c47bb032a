"""Command-line interface with one subcommand per job."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tabcluster.food import FOOD_ROLES, PANEL_WIDTH
from tabcluster.functions.vectors import is_valid_vector
from tabcluster.operators import profiling
from tabcluster.operators.audit import number_lines
from tabcluster.operators.encoding import count_by_key
from tabcluster.operators.kmeans import DEFAULT_K, DEFAULT_SEED
from tabcluster.operators.neighbors import APPROXIMATE, EXACT, neighbor_links
from tabcluster.plans import (
    experiment,
    graphs,
    ingest,
    maps,
    refresh,
    requests,
    scoring,
    study,
    wide,
    words,
)
from tabcluster.roles import ColumnRoles
from tabcluster.session import build_session
from tabcluster.sources.database import Database
from tabcluster.sources.delimited import read_lines_with_position
from tabcluster.sources.store import (
    DATASETS_NAMESPACE,
    EXPERIMENTS_NAMESPACE,
    TableStore,
)
from tabcluster.sources.warehouse import Warehouse
from tabcluster.streaming.feeds import read_export_stream
from tabcluster.streaming.products import ingest_exports
from tabcluster.streaming.sinks import run_available_now

Job = Callable[[SparkSession, argparse.Namespace], DataFrame]


def _create_store(spark: SparkSession, args: argparse.Namespace) -> TableStore:
    if args.database is None:
        return Warehouse(spark, args.warehouse)
    options = json.loads(Path(args.database).read_text())
    url = options.pop("url", None)
    partition_column = options.pop("split_on", None)
    return Database(spark, url, options, split_on=partition_column)


def _build_experiment(args: argparse.Namespace) -> experiment.Experiment:
    roles = FOOD_ROLES
    if args.numeric or args.categorical:
        roles = ColumnRoles(
            numeric=tuple(args.numeric), categorical=tuple(args.categorical)
        )
    roles = roles.with_categories(*args.also_categorical)
    return experiment.Experiment(
        args.model,
        args.dataset,
        args.experiment,
        args.k,
        args.seed,
        tuple(args.carry),
        roles,
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load tab-separated files into a dataset, replacing any earlier load."""
    return profiling.table_shape(
        ingest.ingest_dataset(_create_store(spark, args), args.path, args.dataset)
    )


def _ingest_new(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append the export files that have landed in a folder since the last call."""
    warehouse = Warehouse(spark, args.warehouse)
    run_available_now(
        ingest_exports(read_export_stream(spark, args.path), warehouse, args.dataset),
        args.checkpoint,
    )
    return count_by_key(warehouse.read(DATASETS_NAMESPACE, args.dataset), ["file_name"])


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate export files and quarantine lines that would be corrupted on load."""
    return ingest.audit_exports(
        _create_store(spark, args),
        number_lines(read_lines_with_position(spark, args.path)),
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge a Parquet change feed into a dataset."""
    merge_result = ingest.merge_updates(
        _create_store(spark, args), spark.read.parquet(args.path), args.dataset
    )
    return count_by_key(merge_result.applied, ["outcome"])


def _profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the missing values in each column of a dataset."""
    return profiling.missing_profile(
        _create_store(spark, args).read(DATASETS_NAMESPACE, args.dataset)
    )


def _quarantine_rejects(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Quarantine the dataset rows rejected during preprocessing."""
    rejected_df = ingest.quarantine_rejects(
        _create_store(spark, args), args.dataset, strict=args.strict
    )
    return count_by_key(rejected_df, ["reason", "column_name"])


def _study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Analyse export files to choose the missing-value threshold and the number of clusters."""
    return study.parameter_study(spark, args.path)


def _cluster(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Cluster a dataset, store the labelled rows as an experiment and save the model."""
    results_df = experiment.run_experiment(
        _create_store(spark, args), _build_experiment(args), args.overwrite
    )
    return count_by_key(results_df, ["prediction"])


def _cluster_wide(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Cluster and project a dataset with high-cardinality categories, storing components instead of one-hot columns."""
    return count_by_key(
        wide.segment_and_project(_create_store(spark, args), _build_experiment(args)),
        ["prediction"],
    )


def _ingest_and_cluster(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load export files and cluster them, resuming any interrupted run."""
    results_df = experiment.ingest_and_cluster(
        Warehouse(spark, args.warehouse), args.path, _build_experiment(args)
    )
    return count_by_key(results_df, ["prediction"])


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge a Parquet change feed and refit an experiment, preserving its segment ids."""
    df = refresh.refresh_segments(
        _create_store(spark, args),
        spark.read.parquet(args.path),
        _build_experiment(args),
    )
    return count_by_key(df, ["old_prediction", "prediction"])


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export a saved model in Spark ML format and show its expected features."""
    model = scoring.SegmentModel.load(spark, args.model)
    publish = model.publish_pipeline if args.with_preparation else model.publish
    publish(spark, args.target, args.replace)
    return model.preparation.statistics(spark)


def _run_batch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the experiments in a Parquet table of requests."""
    return requests.run_requests(
        _create_store(spark, args),
        spark.read.parquet(args.path),
        args.model,
        args.dataset,
    )


def _read_results(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read a stored experiment."""
    return _create_store(spark, args).read(EXPERIMENTS_NAMESPACE, args.experiment)


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score the raw products in Parquet files with a saved model."""
    raw_df = spark.read.parquet(args.path)
    scored_df = scoring.score_products(
        _create_store(spark, args), raw_df, args.model, args.experiment, args.carry
    )
    return count_by_key(scored_df, ["status", "prediction"])


def _read_valid_panels(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.parquet(args.path).where(is_valid_vector("readings", PANEL_WIDTH))


def _update_neighbour_graph(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Sync the stored neighbour graph with the laboratory panels in Parquet files."""
    warehouse = Warehouse(spark, args.warehouse)
    panels = _read_valid_panels(spark, args)
    graph_df = graphs.update_graph(
        warehouse,
        panels,
        "panel_id",
        "readings",
        args.graph,
        min_recall=args.min_recall,
    )
    return neighbor_links(graph_df.withColumnRenamed("id", "src"))


def _fit_neighbour_map(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit and save a neighbour embedding of the laboratory panels in Parquet files."""
    panels = _read_valid_panels(spark, args)
    search = APPROXIMATE if args.approximate else EXACT
    saved_map = maps.SavedMap.draw(
        panels,
        "panel_id",
        "readings",
        args.model,
        search=search,
        overwrite=args.replace,
    )
    return saved_map.rows.drop("vector")


def _project_panels(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Project the laboratory panels in Parquet files into a saved embedding."""
    return maps.SavedMap.load(spark, args.model).place(
        _read_valid_panels(spark, args), "panel_id", "readings"
    )


def _wordcount(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the words in text files."""
    return words.word_count(spark, args.path)


_ARGUMENTS = {
    "path": {"help": "input file, folder or pattern"},
    "target": {"help": "folder to write"},
    "--dataset": {
        "default": ingest.DEFAULT_DATASET,
        "help": "name of the table data.<name>",
    },
    "--experiment": {
        "default": experiment.DEFAULT_EXPERIMENT,
        "help": "name of the table experiments.<name>",
    },
    "--graph": {
        "default": graphs.DEFAULT_GRAPH,
        "help": "name of the table graphs.<name>",
    },
    "--min-recall": {
        "type": float,
        "default": graphs.MIN_RECALL,
        "help": "keep the stored graph below this recall",
    },
    "--model": {"required": True, "help": "model folder"},
    "--k": {"type": int, "default": DEFAULT_K, "help": "number of clusters"},
    "--seed": {"type": int, "default": DEFAULT_SEED},
    "--carry": {
        "nargs": "*",
        "default": ["code"],
        "help": "columns that identify rows in the results",
    },
    "--numeric": {
        "nargs": "*",
        "default": [],
        "help": "numeric columns; by default the roles of food products apply",
    },
    "--categorical": {"nargs": "*", "default": [], "help": "category columns"},
    "--also-categorical": {
        "nargs": "*",
        "default": [],
        "help": "category columns beyond those of the roles",
    },
    "--with-preparation": {
        "action": "store_true",
        "help": "write a whole pipeline, which takes raw rows",
    },
    "--approximate": {
        "action": "store_true",
        "help": "find neighbours by descent, for very large tables",
    },
    "--replace": {
        "action": "store_true",
        "help": "replace a model that is already there",
    },
    "--overwrite": {"action": argparse.BooleanOptionalAction, "default": True},
    "--strict": {"action": "store_true", "help": "fail on a value that is no number"},
    "--checkpoint": {
        "required": True,
        "help": "folder that records which files have been read",
    },
    "--warehouse": {
        "help": "folder of the tables; by default Spark's warehouse folder"
    },
    "--database": {
        "help": "keep tables in a database instead: a JSON file of JDBC options, with a url"
    },
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of showing its first rows"
    },
}

_STORE_ARGS = ("--warehouse", "--database")
_ROLE_ARGS = ("--numeric", "--categorical", "--also-categorical")
_FIT_ARGS = (
    "--dataset",
    "--experiment",
    "--model",
    "--k",
    "--seed",
    "--carry",
    *_ROLE_ARGS,
)

_COMMANDS: dict[str, tuple[Job, tuple[str, ...]]] = {
    "ingest": (_ingest, ("path", "--dataset", *_STORE_ARGS)),
    "ingest-new": (_ingest_new, ("path", "--dataset", "--checkpoint", "--warehouse")),
    "audit": (_audit, ("path", *_STORE_ARGS)),
    "merge": (_merge, ("path", "--dataset", *_STORE_ARGS)),
    "profile": (_profile, ("--dataset", *_STORE_ARGS)),
    "rejects": (_quarantine_rejects, ("--dataset", "--strict", *_STORE_ARGS)),
    "study": (_study, ("path",)),
    "cluster": (_cluster, (*_FIT_ARGS, "--overwrite", *_STORE_ARGS)),
    "cluster-wide": (_cluster_wide, (*_FIT_ARGS, *_STORE_ARGS)),
    "ingest-and-cluster": (_ingest_and_cluster, ("path", *_FIT_ARGS, "--warehouse")),
    "refresh": (_refresh, ("path", *_FIT_ARGS, *_STORE_ARGS)),
    "publish": (_publish, ("target", "--model", "--with-preparation", "--replace")),
    "batch": (_run_batch, ("path", "--dataset", "--model", *_STORE_ARGS)),
    "results": (_read_results, ("--experiment", *_STORE_ARGS)),
    "score": (_score, ("path", "--model", "--experiment", "--carry", *_STORE_ARGS)),
    "link": (
        _update_neighbour_graph,
        ("path", "--graph", "--min-recall", "--warehouse"),
    ),
    "map": (_fit_neighbour_map, ("path", "--model", "--approximate", "--replace")),
    "place": (_project_panels, ("path", "--model")),
    "wordcount": (_wordcount, ("path",)),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tabcluster", description="Profile, clean and cluster product tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in (*arguments, "--output"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job, and show or write its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tabcluster").setLevel(logging.INFO)
    result_df = args.job(spark or build_session(), args)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(100, truncate=60)
