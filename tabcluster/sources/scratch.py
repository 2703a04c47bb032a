"""Storage for intermediate results in the cluster's shared checkpoint folder, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from math import ceil
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    BooleanType,
    DataType,
    NumericType,
    StringType,
    StructType,
    UserDefinedType,
)

from tabcluster.functions.columns import column
from tabcluster.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Shuffle files are not read again once a table is written, so delete them without waiting for garbage collection.
RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# Spark's limit on the number of buckets per table.
MAX_BUCKETS = 100_000

# Target partition size. For cheap operations, less data does not justify the overhead of a separate task and file.
TASK_BYTES = 32 * 2**20


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_scratch_root(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tabcluster-"))
        root = spark.sparkContext.getCheckpointDir()
    return Location(spark, root)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return str(get_scratch_root(spark) / f"{label}-{uuid.uuid4().hex}")


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a folder under the scratch root and delete it on exit."""
    folder = new_scratch_path(spark, label)
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings and restore their previous values on exit."""
    previous_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)


def materialize(frame: DataFrame, path: str | None = None, **options: str) -> DataFrame:
    """Write a DataFrame to Parquet, by default under the scratch root, and read it back.

    Unlike a checkpoint, the result is compressed, supports column pruning and has accurate size statistics.
    A checkpoint inherits its plan's size estimate, which for a join is the product of the input sizes. In a loop, the
    estimate's digit count grows exponentially until it exhausts driver memory, so iterative joins must materialize
    their state periodically.
    """
    spark = frame.sparkSession
    path = path or new_scratch_path(spark, "table")
    with session_settings(spark, RELEASE_SHUFFLES):
        frame.write.options(compression="zstd", **options).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_bucketed(frame: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Write a bucketed table under the scratch root, so later joins and aggregations on ``key`` avoid a shuffle.

    Each bucket is one sorted file. The table is registered in the catalog only for the duration of the write.
    """
    spark = frame.sparkSession
    table_name = f"buckets_{uuid.uuid4().hex}"
    num_buckets = min(num_buckets, MAX_BUCKETS)
    writer = (
        frame.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    try:
        writer.saveAsTable(
            table_name, "parquet", path=new_scratch_path(spark, "buckets")
        )
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame under the scratch root to truncate its lineage."""
    sc = frame.sparkSession.sparkContext
    root = str(get_scratch_root(frame.sparkSession))
    if not (sc.getCheckpointDir() or "").startswith(root):
        sc.setCheckpointDir(root)
    return frame.checkpoint()


@dataclass(frozen=True)
class Snapshot:
    """A materialized DataFrame with upper bounds on its row count and byte size, plus any other observed metrics."""

    frame: DataFrame
    rows: int
    bytes: int
    figures: dict[str, Any]

    def narrowed(self, frame: DataFrame) -> "Snapshot":
        """Wrap a filter or projection of this snapshot's DataFrame, reusing the same size bounds."""
        return replace(self, frame=frame)

    def compacted(self, frame: DataFrame) -> DataFrame:
        """Coalesce ``frame`` based on this snapshot's size and the default parallelism.

        ``frame`` should be about the size of this snapshot or smaller.
        """
        return frame.coalesce(
            max(
                frame.sparkSession.sparkContext.defaultParallelism,
                ceil(self.bytes / TASK_BYTES),
            )
        )


def snapshot(
    frame: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] = checkpoint,
    **metrics: Column,
) -> Snapshot:
    """Materialize a DataFrame and collect its metrics in the same pass. Task retries can only inflate the counts."""
    row_bytes = sum(
        _estimate_bytes(column(field.name), field.dataType) for field in frame.schema
    )
    observation = Observation()
    observed_df = frame.observe(
        observation,
        F.expr("count(1) AS rows"),
        F.sum(F.lit(row_bytes)).alias("bytes"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    materialized_df = materialize_fn(observed_df)
    metric_values = dict(observation.get)
    return Snapshot(
        materialized_df,
        metric_values.pop("rows"),
        metric_values.pop("bytes") or 0,
        metric_values,
    )


def _estimate_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, StringType | BinaryType):
        return 24 + _length_or_zero(F.octet_length(value))
    if isinstance(data_type, AtomicType):
        return 16
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType | BooleanType
    ):
        return 32 + 8 * _length_or_zero(F.array_size(value))
    if isinstance(data_type, UserDefinedType):
        return _estimate_bytes(F.unwrap_udt(value), data_type.sqlType())
    if isinstance(data_type, StructType):
        return 16 + sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    return 32 + 2 * _length_or_zero(F.octet_length(F.to_json(value)))


def _length_or_zero(length: Column) -> Column:
    return F.zeroifnull(length).cast("bigint")
