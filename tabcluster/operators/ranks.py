"""Exact medians, percentiles and top-N rows per group, without shuffling a whole group to one task.

Spark's built-in exact ``percentile`` holds every distinct value of a group in one task. This module uses a
histogram to find the bucket containing the target rank, then refines only that bucket until it holds a single
distinct value. Histograms are partially aggregated before the shuffle and have a bounded number of buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabcluster.functions.columns import quote_identifier
from tabcluster.operators.joins import is_broadcastable, join_lookup
from tabcluster.sources.scratch import checkpoint, snapshot

BUCKETS_PER_DOUBLING = 8
FINE_BUCKETS = 65_536

_SUMMARY_COLUMNS = ("value_count", "minimum", "maximum", "mean")


def order_statistics(
    values_df: DataFrame, keys: Sequence[str], rank_sql: str
) -> DataFrame:
    """Return each group's k-th smallest ``value``. Values must be finite doubles.

    ``rank_sql`` gives the 1-based rank k in terms of ``value_count``. The result has the keys, ``value_count``,
    ``minimum``, ``maximum``, ``mean``, ``at_rank`` and ``after_rank``, the value at rank k + 1.
    """
    group_cols = [quote_identifier(key) for key in keys]
    group_window = Window.partitionBy(*group_cols)
    bucket_aggs = [
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]
    magnitude = F.expr(f"floor(log2(abs(value)) * {BUCKETS_PER_DOUBLING})")
    histogram_df = values_df.groupBy(*group_cols, F.signum("value"), magnitude).agg(
        *bucket_aggs, F.sum("value").alias("total")
    )
    summary_df = histogram_df.withColumns(
        {
            "value_count": F.sum("size").over(group_window),
            "minimum": F.min("low").over(group_window),
            "maximum": F.max("high").over(group_window),
            "mean": F.sum("total").over(group_window)
            / F.sum("size").over(group_window),
            "above": F.lit(None).cast("double"),
        }
    )
    targets_df = _find_rank_bucket(
        summary_df.withColumn("rank", F.expr(rank_sql)), group_cols
    )

    while True:
        targets_snapshot = snapshot(
            targets_df, widest=F.expr("max(if(low < high, size, NULL))")
        )
        targets_df = targets_snapshot.frame
        max_unresolved_size = targets_snapshot.figures["widest"]
        if max_unresolved_size is None:
            break
        unresolved_df = targets_df.where("low < high")
        lookup = (
            targets_snapshot.narrowed(unresolved_df)
            if is_broadcastable(targets_snapshot)
            else unresolved_df
        )
        candidates_df = join_lookup(values_df, lookup, keys).where(
            "value BETWEEN low AND high"
        )
        group_by_value = max_unresolved_size <= FINE_BUCKETS
        bucket_sql = (
            "value"
            if group_by_value
            else f"floor((value - low) / (high - low) * {FINE_BUCKETS})"
        )
        refined_df = candidates_df.groupBy(
            *group_cols, *_SUMMARY_COLUMNS, "rank", "above", F.expr(bucket_sql)
        ).agg(*bucket_aggs)
        targets_df = targets_df.where("low = high").unionByName(
            _find_rank_bucket(refined_df, group_cols)
        )
        if group_by_value:
            break
    return targets_df.selectExpr(
        *group_cols,
        *_SUMMARY_COLUMNS,
        "low AS at_rank",
        "if(rank < size, low, above) AS after_rank",
    )


def _find_rank_bucket(buckets_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Select each group's bucket containing ``rank``, with the rank within it and the smallest value ``above`` it."""
    window = Window.partitionBy(*group_cols).orderBy("low")
    ranked_df = buckets_df.withColumns(
        {
            "rank": F.col("rank") - F.sum("size").over(window) + F.col("size"),
            "above": F.coalesce(F.lead("low").over(window), "above"),
        }
    )
    return ranked_df.where("rank BETWEEN 1 AND size").select(
        *group_cols, *_SUMMARY_COLUMNS, "size", "low", "high", "rank", "above"
    )


def medians(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``value_count``, ``minimum``, ``maximum``, ``mean`` and the exact ``median`` of ``value`` per group."""
    stats_df = order_statistics(values_df, keys, "(value_count + 1) div 2")
    median = F.expr(
        "if(value_count % 2 = 1, at_rank, (at_rank + after_rank) / 2) AS median"
    )
    return stats_df.select(*map(quote_identifier, keys), *_SUMMARY_COLUMNS, median)


def top_per_group(
    frame: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group, with their row number in ``place``.

    Spark limits every partition to ``count`` rows per group before the shuffle, so skewed groups are cheap.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*map(quote_identifier, keys)).orderBy(*order)
    )
    return frame.withColumn("place", row_number).where(F.col("place") <= count)


def number_rows(
    frame: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Append a 0-based row index in the given order, using a range-partitioned sort rather than a single task."""
    position_cols = {
        "sorted_part": F.spark_partition_id(),
        output_col: F.monotonically_increasing_id() % 2**33,
    }
    sorted_df = checkpoint(frame.orderBy(*order).withColumns(position_cols))
    partition_offset = F.sum("count").over(Window.orderBy("sorted_part")) - F.col(
        "count"
    )
    offsets_df = (
        sorted_df.groupBy("sorted_part")
        .count()
        .select("sorted_part", partition_offset.alias("rows_before"))
    )
    indexed_df = join_lookup(sorted_df, offsets_df, ["sorted_part"]).withColumn(
        output_col, F.col("rows_before") + F.col(output_col)
    )
    return indexed_df.drop("sorted_part", "rows_before")


def top_rows(frame: DataFrame, order: Sequence[Column | str], count: int) -> DataFrame:
    """Return the top ``count`` rows, with their row number in ``place``, without a full sort."""
    return (
        frame.orderBy(*order)
        .limit(count)
        .withColumn("place", F.row_number().over(Window.orderBy(*order)))
    )
