"""Feature vector assembly and scaling to unit standard deviation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import ElementwiseProduct, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcluster.functions.columns import quote_identifier, require_columns
from tabcluster.functions.values import text_to_float
from tabcluster.functions.vectors import as_array, is_ml_vector, vector_to_rows

FEATURES = "features"
SCALED_FEATURES = "scaled_features"


def deviation(value_expr: str) -> str:
    """Return SQL for the sample standard deviation, which is exactly 0 for a single value or constant values."""
    return f"if(min({value_expr}) = max({value_expr}), 0D, stddev_samp({value_expr}))"


def _assemble_vector(
    df: DataFrame, columns: Sequence[str], output_col: str
) -> DataFrame:
    # VectorAssembler cannot resolve column names with dots or backticks, so use positional aliases.
    aliases = {name: f"column_{index}" for index, name in enumerate(df.columns)}
    assembler = VectorAssembler(
        inputCols=[aliases[name] for name in columns], outputCol="vector"
    )
    assembled_df = assembler.transform(df.toDF(*aliases.values())).withMetadata(
        "vector", {}
    )
    return assembled_df.toDF(*df.columns, output_col)


def assemble_features(
    df: DataFrame,
    columns: Sequence[str],
    output_col: str = FEATURES,
    on_invalid: str = "error",
) -> DataFrame:
    """Cast the columns to 32-bit floats and append them, in order, as one Spark ML vector.

    A row with a value that is not a finite float fails the job, or is dropped if ``on_invalid="skip"``.
    """
    if on_invalid not in ("error", "skip"):
        raise ValueError(f"on_invalid must be 'error' or 'skip', not {on_invalid!r}")
    require_columns(df, columns)
    float_df = df.withColumns(
        {name: F.expr(text_to_float(quote_identifier(name))) for name in columns}
    )
    all_finite = " AND ".join(
        f"abs({quote_identifier(name)}) < float('inf')" for name in columns
    )
    on_invalid_expr = (
        "false"
        if on_invalid == "skip"
        else "raise_error('a feature is not a finite number')"
    )
    return _assemble_vector(
        float_df.where(f"if({all_finite}, true, {on_invalid_expr})"),
        columns,
        output_col,
    )


def vector_statistics(df: DataFrame, vector_col: str) -> DataFrame:
    """Compute summary statistics for each vector ``position``. Supports streaming DataFrames.

    Returns the count (``vectors``), ``mean``, ``deviation``, ``minimum`` and ``maximum``.
    """
    return (
        vector_to_rows(df, vector_col)
        .groupBy("position")
        .agg(
            F.count("*").alias("vectors"),
            F.avg("value").alias("mean"),
            F.expr(deviation("value")).alias("deviation"),
            F.min("value").alias("minimum"),
            F.max("value").alias("maximum"),
        )
    )


@dataclass(frozen=True)
class Scaler:
    """A standard scaler that holds the mean and sample standard deviation of each feature."""

    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, vector_col: str) -> "Scaler":
        """Fit the scaler in one pass. Vectors must be finite and of equal length."""
        rows = sorted(vector_statistics(df, vector_col).collect())
        return cls([row.mean for row in rows], [row.deviation for row in rows])

    @property
    def factors(self) -> list[float]:
        """The scale factor of each feature: the reciprocal of its standard deviation, or 0 if it is constant."""
        return [1 / stddev if stddev else 0.0 for stddev in self.deviations]

    def stage(
        self, vector_col: str = FEATURES, output_col: str = SCALED_FEATURES
    ) -> ElementwiseProduct:
        """Return a Spark ML stage that scales without centring, preserving sparsity."""
        return ElementwiseProduct(
            scalingVec=Vectors.dense(self.factors),
            inputCol=vector_col,
            outputCol=output_col,
        )

    def transform(
        self,
        df: DataFrame,
        vector_col: str = FEATURES,
        output_col: str = SCALED_FEATURES,
        with_mean: bool = False,
    ) -> DataFrame:
        """Append the scaled vector in the input's format. Centring is opt-in because it makes sparse vectors dense."""
        if is_ml_vector(df, vector_col) and not with_mean:
            return self.stage(vector_col, output_col).transform(df)
        values = as_array(df, vector_col)
        if with_mean:
            means = F.lit(list(self.means)).cast("array<double>")
            values = F.zip_with(values, means, lambda value, mean: value - mean)
        scaled = F.zip_with(
            values,
            F.lit(self.factors).cast("array<double>"),
            lambda value, factor: value * factor,
        )
        return df.withColumn(
            output_col,
            array_to_vector(scaled) if is_ml_vector(df, vector_col) else scaled,
        )
