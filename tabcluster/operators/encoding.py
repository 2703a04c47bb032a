"""One-hot encoding into named 0/1 columns or sparse vectors of any size, without dropping a reference category."""

import zlib
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import OneHotEncoder, OneHotEncoderModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcluster.functions.columns import (
    cells,
    column,
    json_array_literal,
    make_unique_names,
    quote_identifier,
    require_columns,
)

# Every category becomes a column, which does not scale beyond a few thousand.
MAX_ONE_HOT_COLUMNS = 4096

# Target hash bucket size: a lookup compares about this many values, regardless of vocabulary size.
BUCKET_VALUES = 8

Vocabularies = Mapping[str, Sequence[str]]


def count_by_key(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row ``count`` per key. Map-side partial aggregation prevents skew from hot keys."""
    return frame.groupBy(*map(quote_identifier, keys)).count()


def category_counts(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows per non-null value of each column, as ``column_name``, ``category`` and ``row_count``."""
    non_null = cells(frame, columns).where("value IS NOT NULL")
    return count_by_key(non_null, ["column_name", "value"]).toDF(
        "column_name", "category", "row_count"
    )


def validate_category_cardinality(cardinality: int, max_flags: int) -> None:
    """Raise ``ValueError`` if there are too many categories to encode as one column each."""
    if cardinality > max_flags:
        raise ValueError(
            f"the category columns hold over {max_flags} values, too many for one column each"
        )


def fit_vocabularies(
    frame: DataFrame, columns: Sequence[str], max_flags: int = MAX_ONE_HOT_COLUMNS
) -> Vocabularies:
    """Return each column's distinct non-null values, sorted by code point."""
    rows = category_counts(frame, columns).drop("row_count").take(max_flags + 1)
    validate_category_cardinality(len(rows), max_flags)
    return {
        name: sorted(row.category for row in rows if row.column_name == name)
        for name in columns
    }


def one_hot_column_names(vocabularies: Vocabularies) -> list[str]:
    """Return the indicator column names, ``<column>_<value>``, in vocabulary order."""
    return [
        f"{name}_{value}" for name, values in vocabularies.items() for value in values
    ]


def category_indicator(name: str, value: str) -> Column:
    """Return an indicator that is 1 where the column equals ``value`` and 0 otherwise, including for nulls."""
    return column(name).eqNullSafe(value).cast("int")


def hash_buckets(values: Sequence[str]) -> list[dict[str, int]]:
    """Build a hash table, bucketed by CRC-32, that maps each vocabulary value to its 1-based index."""
    buckets: list[dict[str, int]] = [
        {} for _ in range(len(values) // BUCKET_VALUES + 1)
    ]
    for index, value in enumerate(values, start=1):
        buckets[zlib.crc32(value.encode()) % len(buckets)].setdefault(value, index)
    return buckets


def category_index_sql(name: str, values: Sequence[str]) -> str:
    """Build SQL for the 1-based index of the column's value in ``values``, or 0 for null and unseen values.

    The hash table is embedded as a literal, so it needs no join and can be saved with a Spark ML pipeline.
    """
    buckets = hash_buckets(values)
    value_sql = f"cast({quote_identifier(name)} AS string)"
    bucket_sql = f"int(crc32(cast({value_sql} AS binary)) % {len(buckets)})"
    categories_sql = json_array_literal(
        [list(bucket) for bucket in buckets], "array<array<string>>"
    )
    indices_sql = json_array_literal(
        [[0, *bucket.values()] for bucket in buckets], "array<array<int>>"
    )
    return f"coalesce({indices_sql}[{bucket_sql}][int(array_position({categories_sql}[{bucket_sql}], {value_sql}))], 0)"


def build_one_hot_encoder(
    spark: SparkSession, sizes: Mapping[str, int], output_columns: Sequence[str]
) -> OneHotEncoderModel:
    """Build a Spark ML stage that encodes 0-based index columns as sparse one-hot vectors of the given sizes.

    An index equal to the size represents an unseen value and is encoded as all zeros. No data is read.
    """
    index_columns = (
        F.col("id").alias(
            name, metadata={"ml_attr": {"type": "nominal", "num_vals": size + 1}}
        )
        for name, size in sizes.items()
    )
    encoder = OneHotEncoder(
        inputCols=list(sizes), outputCols=list(output_columns), dropLast=True
    )
    return encoder.fit(spark.range(0).select(*index_columns))


def one_hot_encode(
    frame: DataFrame,
    vocabularies: Vocabularies,
    flag_type: str = "int",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Append one indicator column per vocabulary value, and drop the categorical columns not listed in ``keep``.

    Null and unseen values are encoded as all zeros. An indicator whose name differs from an earlier column's
    only in case gets a numeric suffix, since Spark resolves column names case-insensitively.
    """
    require_columns(frame, vocabularies)
    validate_category_cardinality(
        sum(map(len, vocabularies.values())), MAX_ONE_HOT_COLUMNS
    )
    passthrough = [
        name for name in frame.columns if name not in vocabularies or name in keep
    ]
    index_exprs = [
        category_index_sql(name, values) for name, values in vocabularies.items()
    ]
    aliases = [
        f"column_{position}" for position in range(len(passthrough) + len(index_exprs))
    ]
    indicators = [
        f"cast({alias} = {index} AS {flag_type})"
        for alias, values in zip(aliases[len(passthrough) :], vocabularies.values())
        for index in range(1, len(values) + 1)
    ]
    encoded = (
        frame.selectExpr(*map(quote_identifier, passthrough), *index_exprs)
        .toDF(*aliases)
        .selectExpr(*aliases[: len(passthrough)], *indicators)
    )
    return encoded.toDF(
        *make_unique_names([*passthrough, *one_hot_column_names(vocabularies)])
    )
