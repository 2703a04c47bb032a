"""Data profiling reports that guide the cleaning of a raw table: missing values and column statistics."""

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcluster.functions.columns import (
    cells,
    column,
    count_where,
    quote_identifier,
    select_columns,
    create_local_dataframe,
    string_array_literal,
)
from tabcluster.functions.values import (
    to_string_array,
    is_missing,
    is_nan,
    is_number,
    to_float,
    to_number,
)
from tabcluster.operators.cleaning import MissingCounts, RowRule, is_complete
from tabcluster.operators.ranks import medians, top_rows
from tabcluster.operators.scaling import deviation
from tabcluster.roles import MAX_MISSING_RATIO, ColumnRoles
from tabcluster.sources.scratch import checkpoint

THRESHOLD_PERCENTAGES = tuple(range(10, 100, 10))

# Spark disables whole-stage codegen above 100 aggregate fields. Each aggregation reads only its own columns.
COLUMNS_PER_AGGREGATE = 32


def table_shape(frame: DataFrame) -> DataFrame:
    """Return a single row with ``row_count`` and ``column_count``."""
    return frame.selectExpr(
        "count(1) AS row_count", f"{len(frame.columns)}L AS column_count"
    )


def preview_rows(frame: DataFrame, columns: Sequence[str], limit: int = 5) -> DataFrame:
    """Return the first rows sorted by ``columns``, nulls last, so that the preview is deterministic."""
    top_df = top_rows(
        select_columns(frame, columns),
        [column(name).asc_nulls_last() for name in columns],
        limit,
    )
    return top_df.select(
        F.col("place").alias("row_no"), *map(quote_identifier, columns)
    )


def fill_missing_summary_rows(
    summary_df: DataFrame, columns: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Add a row for each column absent from a summary keyed by ``column_name``, filling ``count_cols`` with 0."""
    names_df = create_local_dataframe(
        summary_df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(summary_df, "column_name", "left").fillna(
        0, subset=list(count_cols)
    )


def missing_profile(
    frame: DataFrame, threshold: float = MAX_MISSING_RATIO
) -> DataFrame:
    """Return each column's null count, NaN count, missing ratio and whether that ratio exceeds ``threshold``."""
    count_dfs = (
        _null_and_nan_counts(frame, columns)
        for columns in batched(frame.columns, COLUMNS_PER_AGGREGATE)
    )
    return reduce(DataFrame.union, count_dfs).selectExpr(
        "column_name",
        "null_count",
        "nan_count",
        "null_count + nan_count AS missing_count",
        "missing_count / rows AS missing_share",
        f"coalesce(missing_share > {threshold}D, false) AS is_sparse",
    )


def _null_and_nan_counts(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls and NaNs, aggregating to a single row before unpivoting to one row per column."""
    quoted_cols = [quote_identifier(name) for name in columns]
    totals_df = frame.selectExpr(
        "nullif(count(1), 0) AS rows",
        f"{string_array_literal(columns)} AS column_name",
        f"array({', '.join(count_where(f'{name} IS NULL') for name in quoted_cols)}) AS null_count",
        f"array({', '.join(count_where(is_nan(name)) for name in quoted_cols)}) AS nan_count",
    )
    return totals_df.selectExpr(
        "rows", "inline(arrays_zip(column_name, null_count, nan_count))"
    )


def missing_threshold_sweep(
    frame: DataFrame, percentages: Sequence[int] = THRESHOLD_PERCENTAGES
) -> DataFrame:
    """Count the columns dropped and kept at each missing-ratio threshold. A plateau indicates a stable choice."""
    counts = MissingCounts.of(frame, frame.columns)
    rows = [
        (pct, len(counts.sparse(pct / 100)), len(counts.dense(pct / 100)))
        for pct in percentages
    ]
    return create_local_dataframe(
        frame.sparkSession,
        rows,
        "threshold_pct int, columns_dropped bigint, columns_kept bigint",
    )


def threshold_row_survival(
    frame: DataFrame, percentages: Sequence[int] = THRESHOLD_PERCENTAGES
) -> DataFrame:
    """For each threshold, count the retained columns, the rows complete in those columns and the resulting cells."""
    counts = MissingCounts.of(frame, frame.columns)
    columns_by_threshold = {
        percentage: counts.dense(percentage / 100) for percentage in percentages
    }
    outcomes_sql = ", ".join(
        f"struct({percentage} AS threshold_pct, {len(columns)}L AS columns_kept, "
        f"{count_where(is_complete(columns))} AS rows_kept)"
        for percentage, columns in columns_by_threshold.items()
    )
    retention_df = frame.agg(F.expr(f"array({outcomes_sql}) AS outcomes")).select(
        F.inline("outcomes")
    )
    return retention_df.selectExpr("*", "columns_kept * rows_kept AS cells_kept")


def missing_patterns(frame: DataFrame) -> DataFrame:
    """Count rows by ``gap_pattern``, a string with one character per column: ``1`` if missing, ``0`` if present."""
    values_sql = to_string_array([quote_identifier(name) for name in frame.columns])
    pattern_sql = f"array_join(transform({values_sql}, text -> if({is_missing('text')}, '1', '0')), '') AS gap_pattern"
    counts_df = frame.selectExpr(pattern_sql).groupBy("gap_pattern").count()
    return counts_df.selectExpr(
        "gap_pattern",
        "length(replace(gap_pattern, '0')) AS missing_columns",
        "count AS row_count",
    )


def completeness_by_group(
    frame: DataFrame, roles: ColumnRoles, group_col: str, item_col: str
) -> DataFrame:
    """Return each group's row count, distinct ``items``, missing ratio and number of rows that cleaning would keep."""
    columns = roles.candidates(frame.columns)
    missing_count_sql = f"size(filter({to_string_array([quote_identifier(name) for name in columns])}, text -> {is_missing('text')}))"
    is_complete_sql = is_complete(RowRule.fit(frame, roles).columns)
    row_stats_df = frame.selectExpr(
        quote_identifier(group_col),
        quote_identifier(item_col),
        f"{missing_count_sql} AS gaps",
        f"{is_complete_sql} AS complete",
    )
    return row_stats_df.groupBy(quote_identifier(group_col)).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(column(item_col)).alias("items"),
        (F.avg("gaps") / len(columns)).alias("missing_share"),
        F.count_if("complete").alias("complete_rows"),
    )


def unpivot_numeric_values(
    frame: DataFrame, columns: Sequence[str], passthrough: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per numeric cell, with ``passthrough``, ``column_name`` and ``value`` as a double."""
    numeric_df = cells(frame, columns, passthrough).where(is_number("value"))
    return numeric_df.withColumn("value", F.expr(f"double({to_float('value')})"))


def numeric_summary(
    frame: DataFrame, columns: Sequence[str], group_col: str
) -> DataFrame:
    """Compute the count, min, max, mean and exact median per group and column, ignoring non-numeric values."""
    return medians(
        checkpoint(unpivot_numeric_values(frame, columns, [group_col])),
        [group_col, "column_name"],
    )


def column_kind_profile(frame: DataFrame) -> DataFrame:
    """Profile non-missing values to help classify columns as numeric, categorical or uninformative."""
    non_missing_df = cells(frame, frame.columns).where(f"NOT {is_missing('value')}")
    summary_df = (
        non_missing_df.groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.expr("sum(count) AS present"),
            F.expr(f"sum(if({is_number('value')}, count, 0)) AS numbers"),
            F.expr("count(1) AS distinct_values"),
            F.expr("min(struct(-count, value)).value AS top_value"),
            F.expr("max(count) AS top_count"),
            F.expr("max(length(value)) AS max_length"),
        )
    )
    return fill_missing_summary_rows(
        summary_df,
        frame.columns,
        ["present", "numbers", "distinct_values", "top_count"],
    )


def measure_drift(
    stored_df: DataFrame,
    new_df: DataFrame,
    columns: Sequence[str],
    threshold: float = MAX_MISSING_RATIO,
) -> DataFrame:
    """Measure drift in numeric columns between stored and new rows, to detect when a model needs refitting.

    ``flips`` marks a column that exceeds the missing-ratio threshold in only one dataset. ``shift`` is the
    change in its mean, in units of the stored standard deviation.
    """
    combined_df = cells(stored_df, columns).withColumn("is_new", F.lit(False))
    combined_df = combined_df.unionByName(
        cells(new_df, columns).withColumn("is_new", F.lit(True))
    )
    parsed_df = combined_df.selectExpr(
        "*", f"int({is_missing('value')}) AS gap", f"{to_number('value')} AS number"
    )
    stats_df = parsed_df.groupBy("column_name", "is_new").agg(
        F.avg("gap").alias("missing"),
        F.avg("number").alias("mean"),
        F.expr(deviation("number")).alias("spread"),
    )

    def pivot_metric(is_new: bool, metric: str) -> Column:
        name = f"{'new' if is_new else 'stored'}_{metric}"
        return F.expr(f"max({metric}) FILTER (WHERE is_new = {is_new}) AS {name}")

    pivoted_df = stats_df.groupBy("column_name").agg(
        *(
            pivot_metric(is_new, metric)
            for is_new in (False, True)
            for metric in ("missing", "mean", "spread")
        )
    )
    return fill_missing_summary_rows(pivoted_df, columns, []).selectExpr(
        "column_name",
        "stored_missing",
        "new_missing",
        f"(nvl(stored_missing, 0) > {threshold}D) != (nvl(new_missing, 0) > {threshold}D) AS flips",
        "stored_mean",
        "new_mean",
        "try_divide(new_mean - stored_mean, stored_spread) AS shift",
    )


def cleaning_shapes(frame: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Count the rows and columns remaining after each ``stage`` of preparation, in two scans."""
    rule = RowRule.fit(frame, roles)
    flagged_df = frame.withColumns(
        {"is_complete": F.expr(is_complete(rule.columns)), "is_usable": rule.accepts()}
    )
    category_cols = [
        F.expr(
            f"if(is_usable, {quote_identifier(name)}, NULL) AS {quote_identifier(name)}"
        )
        for name in rule.categorical
    ]
    counts_df = flagged_df.groupBy("is_complete", "is_usable", *category_cols).agg(
        F.count("*").alias("row_count")
    )
    indicator_count_sql = " + ".join(
        [
            "0",
            *(f"count(DISTINCT {quote_identifier(name)})" for name in rule.categorical),
        ]
    )
    stages = [
        ("raw", "true", len(frame.columns)),
        ("no_metadata", "true", len(roles.candidates(frame.columns))),
        ("dense_columns", "true", len(rule.columns)),
        ("complete_rows", "is_complete", len(rule.columns)),
        ("numeric_rows", "is_usable", len(rule.columns)),
        ("encoded", "is_usable", f"{len(rule.numeric)} + {indicator_count_sql}"),
    ]
    shapes_sql = ", ".join(
        f"struct('{stage}' AS stage, nvl(sum(if({predicate}, row_count, 0)), 0) AS row_count, "
        f"bigint({column_count}) AS column_count)"
        for stage, predicate, column_count in stages
    )
    return counts_df.agg(F.expr(f"array({shapes_sql}) AS shapes")).select(
        F.inline("shapes")
    )
