"""Cluster summaries that help users name and evaluate clusters.

Each function takes rows labelled by ``Centres.assign``. Rows are pre-aggregated before any per-cluster
processing to avoid skew, since one cluster may hold most of the table.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabcluster.functions.columns import column, quote_identifier, select_columns
from tabcluster.functions.vectors import vector_to_rows
from tabcluster.operators.joins import join_lookup
from tabcluster.operators.ranks import medians, order_statistics, top_per_group
from tabcluster.operators.words import explode_lines, explode_words
from tabcluster.sources.scratch import checkpoint


def cluster_profiles(df: DataFrame, vector_col: str) -> DataFrame:
    """Compute ``members``, ``mean``, exact ``median``, ``deviation`` and ``contrast`` per cluster and ``position``.

    ``contrast`` is the z-score of the cluster mean relative to the global mean and standard deviation.
    """
    keys = ["centre_id", "position"]
    values_df = vector_to_rows(
        checkpoint(select_columns(df, ["centre_id", vector_col])),
        vector_col,
        ["centre_id"],
    )
    sum_squares_df = values_df.groupBy(*keys).agg(
        F.expr("var_pop(value) * count(1) AS scatter")
    )
    cluster_stats_df = (
        medians(values_df, keys)
        .join(sum_squares_df, keys)
        .withColumns(
            {
                "members": F.col("value_count"),
                "scatter": F.expr("if(minimum = maximum, 0D, scatter)"),
            }
        )
    )

    # Derive global statistics from the per-cluster ones, so each window partition has only a few rows.
    window = Window.partitionBy("position")
    stats_df = cluster_stats_df.withColumns(
        {
            "all_members": F.sum("members").over(window),
            "all_total": F.expr("sum(mean * members)").over(window),
            "is_constant": F.min("minimum").over(window)
            == F.max("maximum").over(window),
        }
    )
    stats_df = stats_df.withColumn("offset", F.expr("mean - all_total / all_members"))
    stats_df = stats_df.withColumn(
        "all_scatter", F.expr("sum(scatter + members * offset * offset)").over(window)
    )
    return stats_df.selectExpr(
        *keys,
        "members",
        "mean",
        "median",
        "sqrt(try_divide(scatter, members - 1)) AS deviation",
        "if(is_constant, 0D, offset / sqrt(all_scatter / (all_members - 1))) AS contrast",
    )


def cluster_groups(df: DataFrame, group_col: str) -> DataFrame:
    """Cross-tabulate clusters and groups: ``members``, cluster and group shares, and each cluster's dominant group."""
    counts_df = checkpoint(
        df.groupBy("centre_id", quote_identifier(group_col)).agg(
            F.count("*").alias("members")
        )
    )
    sort_key = F.struct(
        -F.col("members"), column(group_col).isNull(), column(group_col).alias("name")
    )
    cluster_stats_df = counts_df.groupBy("centre_id").agg(
        F.sum("members").alias("cluster_members"),
        F.min(sort_key)["name"].alias("dominant"),
    )
    return join_lookup(counts_df, cluster_stats_df, ["centre_id"]).selectExpr(
        "centre_id",
        quote_identifier(group_col),
        "members",
        "members / cluster_members AS cluster_share",
        f"members / sum(members) OVER (PARTITION BY {quote_identifier(group_col)}) AS group_share",
        f"{quote_identifier(group_col)} <=> dominant AS is_dominant",
    )


def cluster_exemplars(df: DataFrame, id_col: str, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` rows nearest each centre, with their rank in ``place``. Ties go to the lower ``id_col``."""
    return top_per_group(
        df, ["centre_id"], ["sq_distance", quote_identifier(id_col)], top_n
    )


def cluster_outliers(df: DataFrame, percentile: int = 95) -> DataFrame:
    """Return rows strictly above their cluster's ``cutoff``, the exact percentile of its squared distances."""
    checkpointed_df = checkpoint(df)
    distances_df = checkpointed_df.selectExpr("centre_id", "sq_distance AS value")
    cutoffs_df = order_statistics(
        distances_df, ["centre_id"], f"({percentile:d} * value_count + 99) div 100"
    )
    joined_df = join_lookup(
        checkpointed_df,
        cutoffs_df.selectExpr("centre_id", "at_rank AS cutoff"),
        ["centre_id"],
    )
    return joined_df.where("sq_distance > cutoff")


def cluster_mix(
    df: DataFrame, catalogue_df: DataFrame, join_key: str, owner_col: str
) -> DataFrame:
    """Compute each owner's cluster distribution: row count (``members``), distinct keys (``items``) and row ``share``.

    A labelled row counts once for every distinct owner that ``catalogue_df`` lists for its key.
    """
    counts_df = (
        df.where(column(join_key).isNotNull())
        .groupBy(quote_identifier(join_key), "centre_id")
        .count()
    )
    per_key_df = counts_df.groupBy(quote_identifier(join_key)).agg(
        F.collect_list(F.struct("centre_id", "count")).alias("mix")
    )
    owners_df = (
        select_columns(catalogue_df, [join_key, owner_col])
        .where(column(join_key).isNotNull())
        .distinct()
    )
    joined_df = join_lookup(owners_df, per_key_df, [join_key]).select(
        quote_identifier(owner_col), F.inline("mix")
    )
    totals_df = joined_df.groupBy(quote_identifier(owner_col), "centre_id").agg(
        F.sum("count").alias("members"), F.count("*").alias("items")
    )
    return totals_df.withColumn(
        "share",
        F.col("members")
        / F.sum("members").over(Window.partitionBy(quote_identifier(owner_col))),
    )


def cluster_top_words(
    df: DataFrame, texts_df: DataFrame, id_col: str, text_col: str, top_n: int = 20
) -> DataFrame:
    """Return each cluster's most frequent non-empty words, joining ``texts_df`` to its rows on ``id_col``.

    ``exclusivity`` is the fraction of the word's occurrences that fall in this cluster.
    """
    documents_df = select_columns(texts_df, [id_col, text_col]).where(
        column(id_col).isNotNull()
    )
    joined_df = join_lookup(
        documents_df, select_columns(df, [id_col, "centre_id"]), [id_col]
    )
    words_df = explode_words(explode_lines(joined_df, text_col, ["centre_id"])).where(
        "word != ''"
    )
    counts_df = words_df.groupBy("centre_id", "word").agg(
        F.count("*").alias("occurrences")
    )
    stats_df = counts_df.selectExpr(
        "*", "occurrences / sum(occurrences) OVER (PARTITION BY word) AS exclusivity"
    )
    top_words_df = top_per_group(
        stats_df, ["centre_id"], [F.desc("occurrences"), "word"], top_n
    )
    return top_words_df.select(
        "centre_id", "place", "word", "occurrences", "exclusivity"
    )
