"""Streaming jobs that ingest, upsert and score products."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tabcluster.operators.versions import VersionColumns, get_latest_updates
from tabcluster.plans.scoring import SegmentModel
from tabcluster.sources.store import (
    DATASETS_NAMESPACE,
    EXPERIMENTS_NAMESPACE,
    QUARANTINE_NAMESPACE,
    normalize_identifier,
)
from tabcluster.sources.warehouse import Warehouse
from tabcluster.streaming.feeds import deduplicate_stream
from tabcluster.streaming.sinks import append_to, get_batch_label


def ingest_exports(
    exports_df: DataFrame, warehouse: Warehouse, name: str
) -> DataStreamWriter:
    """Append rows from ``feeds.read_export_stream`` to ``data.<name>``, ingesting each file exactly once."""
    return append_to(exports_df, warehouse, DATASETS_NAMESPACE, name)


def upsert_products(
    updates_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    version_cols: VersionColumns = VersionColumns(),
) -> DataStreamWriter:
    """Upsert each product's latest version into ``data.<name>``, handling late and duplicate updates.

    The target table resolves version precedence, so the stream is stateless.
    """
    normalize_identifier(name)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        warehouse.upsert(
            DATASETS_NAMESPACE,
            name,
            get_latest_updates(batch_df, version_cols),
            [version_cols.key],
            version_cols.precedence,
        )

    return updates_df.writeStream.foreachBatch(upsert_batch)


def score_products(
    updates_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    model_path: str,
    id_col: str = "update_id",
    passthrough_cols: Sequence[str] = ("code",),
) -> DataStreamWriter:
    """Label each update once with a saved model, appending to ``experiments.<name>``.

    Updates that can't be labelled go whole to ``quarantine.<name>``, with the reason.
    """
    normalize_identifier(name)
    model = SegmentModel.load(warehouse.spark, model_path)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_label = get_batch_label(batch_df, batch_id)
        batch_df.persist()
        try:
            warehouse.append(
                EXPERIMENTS_NAMESPACE,
                name,
                model.labelled_features(batch_df, [id_col, *passthrough_cols]),
                batch_label,
            )
            warehouse.append(
                QUARANTINE_NAMESPACE,
                name,
                model.preparation.rule.rejected(batch_df),
                batch_label,
            )
        finally:
            batch_df.unpersist()

    return deduplicate_stream(updates_df, id_col).writeStream.foreachBatch(score_batch)
