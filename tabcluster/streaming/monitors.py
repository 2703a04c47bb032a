"""Streaming data monitors, each maintaining a ``reports.<name>`` table.

State grows with the number of distinct keys: words, days and, where updates are deduplicated without a
watermark, update ids. ``session.build_session`` configures RocksDB to keep this state on disk.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tabcluster.food import CATEGORY_COLUMNS, DATA_COLUMNS, PANEL_WIDTH
from tabcluster.functions.columns import cells, quote_identifier, string_array_literal
from tabcluster.functions.values import to_string_array, is_missing
from tabcluster.functions.vectors import is_valid_vector
from tabcluster.operators.encoding import category_counts
from tabcluster.operators.joins import is_broadcastable
from tabcluster.operators.scaling import vector_statistics
from tabcluster.operators.words import count_words, explode_lines
from tabcluster.roles import MAX_MISSING_RATIO
from tabcluster.sources.scratch import snapshot
from tabcluster.sources.store import REPORTS_NAMESPACE
from tabcluster.sources.warehouse import Warehouse
from tabcluster.streaming.feeds import deduplicate_stream
from tabcluster.streaming.sinks import upsert_to

COMMON_CATEGORIES = 10_000


def track_missing_values(
    updates_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    columns: Sequence[str] = DATA_COLUMNS,
    threshold: float = MAX_MISSING_RATIO,
) -> DataStreamWriter:
    """Count updates and missing values per received day and column, flagging columns sparse enough to be dropped."""
    keys = ["received_day", "column_name"]
    missing_flags_expr = f"transform({to_string_array([quote_identifier(column) for column in columns])}, text -> {is_missing('text')}) AS gaps"
    flagged_df = deduplicate_stream(
        updates_df.selectExpr(
            "update_id", "date(received_at) AS received_day", missing_flags_expr
        ),
        "update_id",
    )
    exploded_df = flagged_df.selectExpr(
        "received_day",
        f"inline(arrays_zip({string_array_literal(columns)}, gaps)) AS (column_name, gap)",
    )
    counts_df = exploded_df.groupBy(*keys).agg(
        F.count("*").alias("updates"), F.count_if("gap").alias("missing_count")
    )
    report_df = counts_df.withColumn(
        "is_sparse", F.col("missing_count") / F.col("updates") > threshold
    )
    return upsert_to(report_df, warehouse, REPORTS_NAMESPACE, name, keys)


def track_unseen_categories(
    updates_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    reference_df: DataFrame,
    columns: Sequence[str] = CATEGORY_COLUMNS,
) -> DataStreamWriter:
    """Track categories that are absent from ``reference_df``, with their update count and first occurrence."""
    keys = ["column_name", "category"]
    categories_df = cells(
        updates_df, columns, ["update_id", "received_at"]
    ).withColumnRenamed("value", "category")
    unseen_df = categories_df.where("category IS NOT NULL")

    # Drop the most frequent known categories with a broadcast anti join, so only the remaining rows may need a shuffle.
    known = snapshot(category_counts(reference_df, columns))
    frequent = (
        known
        if is_broadcastable(known)
        else snapshot(known.frame.orderBy(F.desc("row_count")).limit(COMMON_CATEGORIES))
    )
    if is_broadcastable(frequent):
        unseen_df = unseen_df.join(F.broadcast(frequent.frame), keys, "anti")
    if frequent is not known:
        unseen_df = unseen_df.join(known.frame.hint("merge"), keys, "anti")

    occurrences_df = unseen_df.withColumn(
        "sighting", F.concat_ws(":", "update_id", "column_name")
    )
    report_df = (
        deduplicate_stream(occurrences_df, "sighting")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("updates"),
            F.min("update_id").alias("first_update_id"),
            F.to_date(F.min("received_at")).alias("first_day"),
        )
    )
    return upsert_to(report_df, warehouse, REPORTS_NAMESPACE, name, keys)


def track_reading_statistics(
    panels_df: DataFrame, warehouse: Warehouse, name: str, width: int = PANEL_WIDTH
) -> DataStreamWriter:
    """Track each reading's count, mean, standard deviation and range over valid panels, using only running moments."""
    stats_df = vector_statistics(
        panels_df.where(is_valid_vector("readings", width)), "readings"
    )
    report_df = stats_df.withColumnsRenamed(
        {"position": "reading_no", "vectors": "panels"}
    )
    return upsert_to(report_df, warehouse, REPORTS_NAMESPACE, name, ["reading_no"])


def track_word_counts(
    texts: DataFrame, warehouse: Warehouse, name: str, text: str = "body"
) -> DataStreamWriter:
    """Track the running count of each word."""
    return upsert_to(
        count_words(explode_lines(texts, text)),
        warehouse,
        REPORTS_NAMESPACE,
        name,
        ["word"],
    )
