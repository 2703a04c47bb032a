"""Streaming file sources that read folders recursively.

Files must be placed atomically. Spark ignores names that start with an underscore or a dot, so write to such a name
and then rename the file. A file whose original name has either prefix must be delivered under a different name.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType

from tabcluster.food import PRODUCT_SCHEMA
from tabcluster.functions.columns import column
from tabcluster.sources.delimited import parse_tsv, source_file_name


def _build_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read Parquet files as a stream with an explicit schema."""
    return _build_stream_reader(spark, schema, files_per_batch).parquet(folder)


def read_export_stream(
    spark: SparkSession,
    folder: str,
    schema: str = PRODUCT_SCHEMA,
    files_per_batch: int | None = None,
    file_name: Column | None = None,
) -> DataFrame:
    """Read TSV files as a stream, parsing fields as strings like the batch loader and adding a ``file_name`` column.

    For files renamed on delivery, pass a ``file_name`` expression that derives the original name from ``_metadata``.
    """
    lines_df = _build_stream_reader(spark, "value string", files_per_batch).text(folder)
    file_name_col = (
        source_file_name() if file_name is None else file_name.alias("file_name")
    )
    # The UDF is stateful and must see every line, so mark it nondeterministic to prevent filter pushdown.
    run_start_udf = F.arrow_udf(_flag_run_starts, "boolean").asNondeterministic()
    is_split_start = run_start_udf(
        F.xxhash64("_metadata.file_path", "_metadata.file_block_start")
    )
    return parse_tsv(
        lines_df, is_split_start, DataType.fromDDL(schema).names, file_name_col
    )


def _flag_run_starts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Flag each value that differs from the previous one in the same task.

    Needed because Spark does not support ``monotonically_increasing_id`` in streaming queries.
    """
    previous_value = None
    for batch in batches:
        values = batch.to_numpy()
        yield pa.array(
            np.append(values[:1] != previous_value, values[1:] != values[:-1])
        )
        previous_value = values[-1] if len(values) else previous_value


def deduplicate_stream(stream_df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate a stream on the non-null ``id_col``, regardless of how far apart duplicates arrive.

    Spark shuffles all duplicates to one task before dropping any, so each task deduplicates locally first.
    Only the ids are sent from the JVM to Python for this step.
    """

    def is_first_in_batch(ids: pa.Array) -> pa.Array:
        indices = ids.dictionary_encode().indices.to_numpy()
        return pa.array(np.diff(np.maximum.accumulate(indices), prepend=-1) > 0)

    prefiltered_df = stream_df.where(
        F.arrow_udf(is_first_in_batch, "boolean").asNondeterministic()(column(id_col))
    )
    return prefiltered_df.dropDuplicates([id_col])
