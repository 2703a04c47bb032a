"""Streaming clustering of laboratory panels: daily cluster sizes and incremental centre updates."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tabcluster.functions.columns import create_local_dataframe
from tabcluster.functions.lloyd import SIZE, SUM, means, compute_cluster_stats
from tabcluster.functions.vectors import is_valid_vector
from tabcluster.operators.kmeans import Centres, iter_centre_coordinates
from tabcluster.operators.points import Points
from tabcluster.sources.models import load_record, save_record
from tabcluster.sources.store import REPORTS_NAMESPACE
from tabcluster.sources.warehouse import Warehouse
from tabcluster.streaming.sinks import get_batch_label, upsert_to


def track_daily_clusters(
    panels_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    centres: Centres,
    late_hours: int = 24,
) -> DataStreamWriter:
    """Track the valid panel count, mean squared distance and late panel count per day and cluster.

    Panels, including late ones, are grouped by the date of ``measured_at``. Rows where it is null are excluded.
    """
    keys = ["measured_day", "centre_id"]
    valid_df = _filter_usable_panels(panels_df, centres).where(
        "measured_at IS NOT NULL"
    )
    report_df = (
        centres.assign(valid_df, "readings")
        .withColumn("measured_day", F.to_date("measured_at"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("panels"),
            F.avg("sq_distance").alias("mean_sq_distance"),
            F.expr(
                f"count_if(received_at > measured_at + INTERVAL {late_hours:d} HOURS) AS late_panels"
            ),
        )
    )
    return upsert_to(report_df, warehouse, REPORTS_NAMESPACE, name, keys)


def _filter_usable_panels(panels_df: DataFrame, centres: Centres) -> DataFrame:
    return panels_df.where(is_valid_vector("readings", centres.coordinates.shape[1]))


@dataclass(frozen=True, eq=False)
class RunningCentres:
    """Streaming k-means state as of ``last_batch``: each cluster's running mean and vector count (``absorbed``)."""

    centres: Centres
    absorbed: np.ndarray
    last_batch: str = ""

    def absorb(self, points: Points, batch_label: str) -> "RunningCentres":
        """Assign each vector to its nearest centre and return the updated state. Vectors are never reassigned."""
        coordinates = self.centres.coordinates
        cluster_stats = points.fold(
            lambda vectors, _: {"all": compute_cluster_stats(vectors, coordinates)}
        ).get("all")
        if cluster_stats is None:
            return RunningCentres(self.centres, self.absorbed, batch_label)
        cluster_stats[:, SIZE] += self.absorbed
        cluster_stats[:, SUM] += self.absorbed[:, None] * coordinates
        updated_centres = Centres(self.centres.ids, means(cluster_stats, coordinates))
        return RunningCentres(
            updated_centres, cluster_stats[:, SIZE].astype(np.int64), batch_label
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per centre and reading, with the centre's vector count."""
        rows = [
            (self.centres.ids[centre_idx], position, value, self.absorbed[centre_idx])
            for centre_idx, position, value in iter_centre_coordinates(
                self.centres.coordinates
            )
        ]
        return create_local_dataframe(
            spark,
            rows,
            "centre_id bigint, reading_no int, coordinate double, absorbed bigint",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the centres, counts and batch label as a single record."""
        record = {
            "centres": self.centres.to_record(),
            "absorbed": self.absorbed.tolist(),
            "batch": self.last_batch,
        }
        save_record(spark, path, "running centres", record, overwrite=True)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RunningCentres":
        """Load the state as of the last completed micro-batch."""
        record = load_record(spark, path, "running centres")
        return cls(
            Centres.from_record(record["centres"]),
            np.array(record["absorbed"]),
            record["batch"],
        )


def update_centres(
    panels_df: DataFrame, initial_centres: Centres, model_path: str
) -> DataStreamWriter:
    """Incrementally update ``RunningCentres`` at ``model_path``, starting from ``initial_centres`` if none are saved."""
    spark = panels_df.sparkSession
    try:
        RunningCentres.load(spark, model_path)
    except FileNotFoundError:
        RunningCentres(
            initial_centres, np.zeros(len(initial_centres.ids), dtype=np.int64)
        ).save(spark, model_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state = RunningCentres.load(spark, model_path)
        batch_label = get_batch_label(batch_df, batch_id)
        if state.last_batch != batch_label:
            state.absorb(Points.of(batch_df, "readings"), batch_label).save(
                spark, model_path
            )

    return _filter_usable_panels(panels_df, initial_centres).writeStream.foreachBatch(
        process_batch
    )
