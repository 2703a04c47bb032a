"""Parameter study: metrics for choosing the missing-value threshold and the number of clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcluster.food import FOOD_ROLES
from tabcluster.functions.columns import select_columns, create_local_dataframe
from tabcluster.operators.cleaning import MissingCounts, RowRule
from tabcluster.operators.evaluation import sweep_k
from tabcluster.operators.points import Points
from tabcluster.operators.preparation import Preparation
from tabcluster.operators.profiling import THRESHOLD_PERCENTAGES
from tabcluster.operators.projection import OUTLIER_THRESHOLD, PrincipalAxes
from tabcluster.operators.sampling import is_sampled
from tabcluster.operators.scaling import SCALED_FEATURES
from tabcluster.roles import ColumnRoles
from tabcluster.sources.delimited import read_tsv
from tabcluster.sources.scratch import checkpoint, temporary_folder, materialize


def parameter_study(
    spark: SparkSession,
    path: str,
    roles: ColumnRoles = FOOD_ROLES,
    key_col: str = "code",
) -> DataFrame:
    """Run the parameter study directly on TSV files, returning one row per ``metric`` and ``setting``.

    ``amount`` holds the counts: rows and columns before and after cleaning, ``columns_dropped`` per threshold,
    ``pca_outliers`` and ``sample_rows`` (sampled by ``key_col``). ``score`` holds the ``silhouette`` per k.
    The files are parsed once and materialised as Parquet in the shared directory.
    """
    raw_df = read_tsv(spark, path)
    candidate_cols = roles.candidates(raw_df.columns)
    with temporary_folder(spark, "study") as temp_dir:
        parsed_df = materialize(
            select_columns(raw_df, [key_col, *candidate_cols]), f"{temp_dir}/rows"
        )
        missing_counts = MissingCounts.of(parsed_df, candidate_cols)
        rule = RowRule.from_counts(missing_counts, roles)
        valid_df = checkpoint(
            select_columns(parsed_df, [key_col, *rule.columns]).where(rule.accepts())
        )
    preparation = Preparation.fit_features(valid_df, rule)
    features_df = preparation.with_points(valid_df)

    with Points.of(features_df, SCALED_FEATURES).cached() as points:
        pca = PrincipalAxes.fit(points)
        results_by_k = sweep_k(points)
    pca_df = pca.project(features_df, SCALED_FEATURES)
    num_outliers, num_sampled = pca_df.agg(
        F.count_if(F.col("pc1") > OUTLIER_THRESHOLD), F.count_if(is_sampled(key_col))
    ).first()

    totals = {
        "raw_rows": missing_counts.rows,
        "raw_columns": len(raw_df.columns),
        "kept_rows": preparation.rows,
        "kept_columns": len(rule.columns),
        "pca_outliers": num_outliers,
        "sample_rows": num_sampled,
    }
    rows = [(metric, 0, count, None) for metric, count in totals.items()]
    rows += [
        ("columns_dropped", pct, len(missing_counts.sparse(pct / 100)), None)
        for pct in THRESHOLD_PERCENTAGES
    ]
    rows += [
        ("silhouette", k, None, score.silhouette)
        for k, (_, score) in results_by_k.items()
    ]
    return create_local_dataframe(
        spark, rows, "metric string, setting int, amount bigint, score double"
    )
