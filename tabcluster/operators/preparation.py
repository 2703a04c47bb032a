"""Convert raw string columns to scaled feature vectors, with fitted parameters that can be saved and reapplied."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from math import sqrt
from typing import Any

import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcluster.functions.columns import (
    json_array_literal,
    move_column_to_end,
    quote_identifier,
    require_columns,
    select_columns,
    create_local_dataframe,
    string_array_literal,
)
from tabcluster.functions.values import to_float
from tabcluster.functions.vectors import as_array
from tabcluster.operators.cleaning import RowRule
from tabcluster.operators.encoding import (
    Vocabularies,
    category_index_sql,
    build_one_hot_encoder,
    one_hot_column_names,
    one_hot_encode,
)
from tabcluster.operators.joins import join_lookup
from tabcluster.operators.scaling import FEATURES, SCALED_FEATURES, Scaler, deviation
from tabcluster.roles import ColumnRoles
from tabcluster.sources.models import load_record, save_record

# Vocabularies up to this size are inlined as literals in the query plan. Larger ones are joined as lookup tables.
INLINE_VALUES = 2**14


@dataclass(frozen=True)
class Preparation:
    """A fitted preprocessing model that converts training rows or new rows to features.

    The features are the numeric columns as 32-bit floats, in table order, followed by one indicator per
    category value. Missing ratios use all rows; vocabularies and standard deviations use only valid rows.
    Only ``transform`` and ``feature_columns`` create a column per indicator, and so need a small vocabulary.
    """

    rule: RowRule
    vocabularies: Vocabularies
    scaler: Scaler
    rows: int
    nonzero_rows: Sequence[int]

    @classmethod
    def fit(
        cls, frame: DataFrame, roles: ColumnRoles, strict: bool = False
    ) -> "Preparation":
        """Fit on a raw table in two scans. ``strict`` raises on unparseable numbers instead of skipping them."""
        rule = RowRule.fit(frame, roles)
        if strict:
            rule.require_valid(frame)
        return cls.fit_features(frame, rule)

    @classmethod
    def fit_features(
        cls, frame: DataFrame, rule: RowRule, max_flags: int | None = None
    ) -> "Preparation":
        """Fit vocabularies and standard deviations for the columns selected by ``rule``, in one scan.

        The number of category values is unlimited by default. If ``max_flags`` is set, exceeding it raises an error.
        """
        if not rule.columns:
            raise ValueError(
                "no column is left once the ignored and sparse ones are removed"
            )
        num_numeric = len(rule.numeric)
        stats_df = _compute_feature_statistics(frame, rule)
        summaries = sorted(
            stats_df.collect()
            if max_flags is None
            else stats_df.take(num_numeric + max_flags + 1)
        )
        if max_flags is not None and len(summaries) - num_numeric > max_flags:
            raise ValueError(
                f"the category columns hold over {max_flags} values, too many for one feature each"
            )
        if not summaries:
            raise ValueError(
                "no row is kept: each one has a null or a value that is no number"
            )

        row_count = sum(summary.rows for summary in summaries if summary.position == 0)
        vocabularies = {
            name: [
                summary.category
                for summary in summaries
                if summary.position == position
            ]
            for position, name in enumerate(rule.categorical, start=num_numeric)
        }
        feature_stats = [
            (summary.mean, summary.deviation, summary.nonzero_rows)
            for summary in summaries[:num_numeric]
        ]
        feature_stats += [
            _indicator_statistics(summary.rows, row_count)
            for summary in summaries[num_numeric:]
        ]
        means, stddevs, nonzero_rows = map(list, zip(*feature_stats, strict=True))
        return cls(rule, vocabularies, Scaler(means, stddevs), row_count, nonzero_rows)

    @property
    def feature_names(self) -> list[str]:
        """The feature names, in vector order."""
        return [*self.rule.numeric, *one_hot_column_names(self.vocabularies)]

    def transform(self, frame: DataFrame, passthrough: Sequence[str] = ()) -> DataFrame:
        """Return valid rows with ``passthrough``, a float column per feature, ``features`` and ``scaled_features``."""
        encoded_df = one_hot_encode(
            self._with_features(frame, passthrough),
            self.vocabularies,
            flag_type="float",
            keep=passthrough,
        )
        return self.scaler.transform(move_column_to_end(encoded_df, FEATURES))

    def vectors(self, frame: DataFrame, passthrough: Sequence[str] = ()) -> DataFrame:
        """Return valid rows with ``passthrough``, ``features`` and ``scaled_features``, for vocabularies of any size.

        The Spark ML vectors are sparse whenever that is more compact, and are built in the JVM without densifying.
        """
        return self.scaler.transform(
            select_columns(
                self._with_features(frame, passthrough), [*passthrough, FEATURES]
            )
        )

    def stages(self, spark: SparkSession) -> list[Transformer]:
        """Build standard Spark ML stages that drop invalid raw rows and append the unscaled and scaled vectors."""
        input_exprs, encoders, temp_cols = self._encoding(spark)
        return [
            SQLTransformer(
                statement=f"SELECT *, {', '.join(input_exprs)} FROM __THIS__ WHERE {self.rule.condition}"
            ),
            *encoders,
            self.scaler.stage(),
            SQLTransformer(
                statement=f"SELECT * EXCEPT ({', '.join(temp_cols)}) FROM __THIS__"
            ),
        ]

    def _encoding(
        self, spark: SparkSession
    ) -> tuple[list[str], list[Transformer], list[str]]:
        """Return the numeric and category index SQL, the stages that build ``features``, and the temporary columns."""
        numeric_exprs = {
            f"_number_{index}": to_float(quote_identifier(name))
            for index, name in enumerate(self.rule.numeric)
        }
        index_exprs, vocab_sizes = {}, {}
        for index, (name, values) in enumerate(self.vocabularies.items()):
            index_exprs[f"_place_{index}"] = (
                f"pmod({category_index_sql(name, values)} - 1, {len(values) + 1})"
            )
            vocab_sizes[f"_place_{index}"] = len(values)
        one_hot_cols = [f"{index_col}_flags" for index_col in index_exprs]
        encoders = (
            [build_one_hot_encoder(spark, vocab_sizes, one_hot_cols)]
            if one_hot_cols
            else []
        )
        assembler = VectorAssembler(
            inputCols=[*numeric_exprs, *one_hot_cols], outputCol=FEATURES
        )
        input_exprs = [
            f"{expr} AS {name}" for name, expr in (numeric_exprs | index_exprs).items()
        ]
        return (
            input_exprs,
            [*encoders, assembler],
            [*numeric_exprs, *index_exprs, *one_hot_cols],
        )

    def _with_features(self, frame: DataFrame, passthrough: Sequence[str]) -> DataFrame:
        input_exprs, encoders, temp_cols = self._encoding(frame.sparkSession)
        typed_df = self.usable(frame, passthrough).selectExpr("*", *input_exprs)
        return (
            PipelineModel(encoders)
            .transform(typed_df)
            .drop(*temp_cols)
            .withMetadata(FEATURES, {})
        )

    def feature_columns(
        self, valid_df: DataFrame, passthrough: Sequence[str] = ()
    ) -> DataFrame:
        """Convert already validated rows to ``passthrough`` and one unscaled float column per feature."""
        return one_hot_encode(
            self._typed(valid_df, passthrough),
            self.vocabularies,
            flag_type="float",
            keep=passthrough,
        )

    def usable(self, frame: DataFrame, passthrough: Sequence[str] = ()) -> DataFrame:
        """Return valid rows with the ``passthrough``, float and categorical columns.

        The result yields the same features as the raw rows, without parsing strings again.
        """
        require_columns(frame, self.rule.columns)
        return self._typed(frame.where(self.rule.accepts()), passthrough)

    def _typed(self, valid_df: DataFrame, passthrough: Sequence[str]) -> DataFrame:
        require_columns(valid_df, [*passthrough, *self.rule.columns])
        if conflicts := set(passthrough) & set(self.rule.numeric):
            raise ValueError(
                f"columns cannot be both carried along and features: {', '.join(sorted(conflicts))}"
            )
        float_exprs = [
            f"{to_float(quote_identifier(name))} AS {quote_identifier(name)}"
            for name in self.rule.numeric
        ]
        return valid_df.selectExpr(
            *dict.fromkeys(
                [
                    *map(quote_identifier, passthrough),
                    *float_exprs,
                    *map(quote_identifier, self.rule.categorical),
                ]
            )
        )

    def with_points(self, frame: DataFrame, keep_invalid: bool = False) -> DataFrame:
        """Return valid rows with ``scaled_features`` appended as the compact struct used for clustering.

        The struct has the fields of a sparse Spark ML vector and one entry per column rather than per indicator, so
        its size is independent of the vocabularies. ``keep_invalid`` retains invalid rows with a null vector.
        """
        require_columns(frame, self.rule.columns)
        factors = self.scaler.factors
        indices = [str(index) for index in range(len(self.rule.numeric))]
        values = [
            f"{to_float(quote_identifier(name))} * {factors[index]!r}D"
            for index, name in enumerate(self.rule.numeric)
        ]
        if not keep_invalid:
            frame = frame.where(self.rule.accepts())
        temp_cols, offset = [], len(indices)
        for index, (name, vocabulary) in enumerate(self.vocabularies.items()):
            index_col = f"category_number_{index}"
            indicator_col = f"category_flag_{index}"
            frame = _with_encoded_category(
                frame,
                name,
                vocabulary,
                factors[offset : offset + len(vocabulary)],
                index_col,
                indicator_col,
            )
            indices.append(f"{offset} + greatest({index_col} - 1, 0)")
            values.append(indicator_col)
            temp_cols += [index_col, indicator_col]
            offset += len(vocabulary)
        sparse_vector = F.expr(
            f"named_struct('type', 0Y, 'size', {offset}, "
            f"'indices', array({', '.join(indices)}), 'values', array({', '.join(values)}))"
        )
        if keep_invalid:
            sparse_vector = F.when(self.rule.accepts(), sparse_vector)
        return frame.withColumn(SCALED_FEATURES, sparse_vector).drop(*temp_cols)

    def feature_rows(
        self, prepared_df: DataFrame, passthrough: Sequence[str] = ()
    ) -> DataFrame:
        """Unpivot ``transform`` output to ``feature``, ``value`` and ``scaled``, omitting indicators that are 0."""
        quoted_cols = [quote_identifier(name) for name in passthrough]
        positions = list(map(str, range(len(self.rule.numeric))))
        offset = len(self.rule.numeric)
        for size in map(len, self.vocabularies.values()):
            positions.append(
                f"{offset} + nullif(int(array_position(slice(plain, {offset + 1}, {size}), 1D)), 0) - 1"
            )
            offset += size
        arrays = as_array(prepared_df, FEATURES).alias("plain"), as_array(
            prepared_df, SCALED_FEATURES
        ).alias("scaled")
        exploded_df = prepared_df.select(*quoted_cols, *arrays).selectExpr(
            "*", f"explode(array({', '.join(positions)})) AS position"
        )
        return exploded_df.where("position IS NOT NULL").selectExpr(
            *quoted_cols,
            f"{string_array_literal(self.feature_names)}[position] AS feature",
            "plain[position] AS value",
            "scaled[position] AS scaled",
        )

    def statistics(self, spark: SparkSession) -> DataFrame:
        """Return each feature's 1-based index, name, unscaled mean, standard deviation and non-zero row count."""
        feature_stats = zip(
            self.feature_names,
            self.scaler.means,
            self.scaler.deviations,
            self.nonzero_rows,
        )
        return create_local_dataframe(
            spark,
            [
                (feature_no, *stats)
                for feature_no, stats in enumerate(feature_stats, start=1)
            ],
            "feature_no int, feature string, mean double, deviation double, nonzero_rows bigint",
        )

    def to_record(self) -> dict[str, Any]:
        """Convert the model to a JSON-serializable dict."""
        return asdict(self)

    @classmethod
    def from_record(cls, record: dict[str, Any]) -> "Preparation":
        """Rebuild the model from the output of ``to_record``."""
        return cls(
            **record
            | {"rule": RowRule(**record["rule"]), "scaler": Scaler(**record["scaler"])}
        )

    def save(self, spark: SparkSession, path: str, overwrite: bool = False) -> None:
        """Save the model to a directory, which must be new unless ``overwrite`` is set."""
        save_record(spark, path, "preparation", self.to_record(), overwrite)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preparation":
        """Load the most recently saved model from a directory."""
        return cls.from_record(load_record(spark, path, "preparation"))


def _with_encoded_category(
    frame: DataFrame,
    input_col: str,
    vocabulary: Sequence[str],
    factors: Sequence[float],
    index_col: str,
    indicator_col: str,
) -> DataFrame:
    """Append a column's 1-based category index and its scaled indicator. Both are 0 for an unseen category."""
    if len(vocabulary) <= INLINE_VALUES or frame.isStreaming:
        indexed_df = frame.withColumn(
            index_col, F.expr(category_index_sql(input_col, vocabulary))
        )
        return indexed_df.withColumn(
            indicator_col,
            F.expr(
                f"get({json_array_literal([0.0, *factors], 'array<double>')}, {index_col})"
            ),
        )
    join_key = f"{index_col}_text"
    indices = pa.array(range(1, len(vocabulary) + 1), pa.int32())
    lookup_df = frame.sparkSession.createDataFrame(
        pa.table({join_key: vocabulary, index_col: indices, indicator_col: factors})
    )
    joined_df = join_lookup(
        frame.withColumn(
            join_key, F.expr(f"cast({quote_identifier(input_col)} AS string)")
        ),
        lookup_df,
        [join_key],
        "left",
    )
    return joined_df.withColumns(
        {index_col: F.zeroifnull(index_col), indicator_col: F.zeroifnull(indicator_col)}
    ).drop(join_key)


def _compute_feature_statistics(frame: DataFrame, rule: RowRule) -> DataFrame:
    """Compute statistics over valid rows: one row per numeric column and one per value of each categorical column."""
    struct_exprs = [
        f"struct('' AS category, double({to_float(quote_identifier(name))}) AS value)"
        for name in rule.numeric
    ]
    struct_exprs += [
        f"struct(cast({quote_identifier(name)} AS string) AS category, 1D AS value)"
        for name in rule.categorical
    ]
    exploded_df = frame.where(rule.accepts()).selectExpr(
        f"posexplode(array({', '.join(struct_exprs)})) AS (position, entry)"
    )
    return exploded_df.groupBy("position", "entry.category").agg(
        F.expr("count(1) AS rows"),
        F.expr("avg(entry.value) AS mean"),
        F.expr(f"{deviation('entry.value')} AS deviation"),
        F.expr("count_if(entry.value != 0) AS nonzero_rows"),
    )


def _indicator_statistics(num_ones: int, row_count: int) -> tuple[float, float, int]:
    """Derive the mean, standard deviation and non-zero count of a 0/1 indicator from its frequency."""
    return (
        num_ones / row_count,
        sqrt(num_ones * (row_count - num_ones) / (row_count * max(row_count - 1, 1))),
        num_ones,
    )
