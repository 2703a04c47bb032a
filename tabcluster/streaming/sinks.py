"""Idempotent streaming sinks for warehouse tables: replaying a micro-batch has no effect."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tabcluster.sources.store import qualify_table_name
from tabcluster.sources.warehouse import Warehouse


def get_batch_label(batch_df: DataFrame, batch_id: int) -> str:
    """Return a micro-batch label that is stable across replays and unique across streaming queries."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"stream_{query_id.replace('-', '')}_{batch_id}"


def append_to(
    stream_df: DataFrame, warehouse: Warehouse, namespace: str, name: str
) -> DataStreamWriter:
    """Append each micro-batch to a table exactly once."""
    qualify_table_name(namespace, name)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.append(namespace, name, batch_df, get_batch_label(batch_df, batch_id))

    return stream_df.writeStream.foreachBatch(append_batch)


def upsert_to(
    aggregated_df: DataFrame,
    warehouse: Warehouse,
    namespace: str,
    name: str,
    keys: Sequence[str],
) -> DataStreamWriter:
    """Upsert a streaming aggregation into a table, writing only the groups updated by each micro-batch."""
    qualify_table_name(namespace, name)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        warehouse.upsert(namespace, name, batch_df, keys)

    return aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def run_available_now(writer: DataStreamWriter, checkpoint_location: str) -> None:
    """Process all input that has arrived since the last run with this checkpoint, then stop."""
    writer.option("checkpointLocation", checkpoint_location).trigger(
        availableNow=True
    ).start().awaitTermination()
