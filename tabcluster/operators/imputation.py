"""Imputation of missing values in numeric columns, so that incomplete rows can be kept."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcluster.functions.columns import column, quote_identifier
from tabcluster.functions.values import to_number
from tabcluster.operators.joins import join_lookup
from tabcluster.operators.profiling import unpivot_numeric_values
from tabcluster.operators.ranks import medians
from tabcluster.sources.scratch import checkpoint, snapshot


def fill_with_group_medians(
    frame: DataFrame, columns: Sequence[str], group: str
) -> DataFrame:
    """Cast the columns to double, impute missing or non-numeric values, and count those per row in ``gaps``.

    Each is replaced by the exact median of its column within the row's group, falling back to the global median
    if the group has no numeric values in that column. A null group key is treated as its own group.
    """
    values = checkpoint(unpivot_numeric_values(frame, columns, [group])).withColumn(
        "overall", F.explode(F.lit([False, True]))
    )
    values = values.withColumn(group, F.when(~F.col("overall"), column(group)))
    aliases = {name: f"median_{index}" for index, name in enumerate(columns)}
    all_medians = (
        medians(values, ["overall", group, "column_name"])
        .groupBy("overall", quote_identifier(group))
        .agg(
            *(
                F.max(F.when(F.col("column_name") == name, F.col("median"))).alias(
                    alias
                )
                for name, alias in aliases.items()
            )
        )
    )
    stats = snapshot(
        all_medians,
        **{
            alias: F.expr(f"max(if(overall, {alias}, NULL))")
            for alias in aliases.values()
        },
    )
    group_medians = stats.narrowed(stats.frame.where("NOT overall").drop("overall"))

    parsed = frame.withColumns(
        {name: F.expr(to_number(quote_identifier(name))) for name in columns}
    )
    with_null_count = parsed.withColumn(
        "gaps",
        F.expr(
            " + ".join(f"int({quote_identifier(name)} IS NULL)" for name in columns)
        ),
    )
    imputed = {
        name: F.coalesce(column(name), alias, F.lit(stats.figures[alias]))
        for name, alias in aliases.items()
    }
    return (
        join_lookup(with_null_count, group_medians, [group], "left")
        .withColumns(imputed)
        .drop(*aliases.values())
    )
