"""Running totals over randomly ordered rows, without moving a whole group into a single task.

Rows have a ``size`` and a ``draw``, a uniform 64-bit hash used as the sort key. The leading bits of ``draw`` split each
group into equal-width buckets. Bucket totals are accumulated first, so rows are only ever sorted within a bucket.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabcluster.operators.joins import join_lookup
from tabcluster.sources.scratch import Snapshot, snapshot, materialize

BUCKETS_PER_PARTITION = 8


@dataclass(frozen=True)
class Offsets:
    """Rows with bucket-relative offsets, plus the start offset of each bucket within its group."""

    rows: DataFrame
    groups: tuple[str, ...]
    starts: Snapshot

    @classmethod
    def of(
        cls,
        df: DataFrame,
        groups: Sequence[str],
        ties: Sequence[str],
        path: str | None = None,
    ) -> "Offsets":
        """Compute offsets per group, ordered by ``draw`` and then ``ties``. Results do not depend on the bucket count.

        The input is evaluated twice unless a ``path`` is given to materialize it.
        """
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        bucket_bits = (BUCKETS_PER_PARTITION * num_partitions - 1).bit_length()
        window = (
            Window.partitionBy(*groups, "bucket")
            .orderBy("draw", *ties)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        df = df.withColumn("bucket", F.shiftright("draw", 64 - bucket_bits))
        df = df.withColumn("offset", F.sum("size").over(window) - F.col("size"))
        if path:
            df = materialize(df, path)
        sizes_df = df.groupBy(*groups, "bucket").agg(F.sum("size").alias("bucket_size"))
        bucket_end = F.sum("bucket_size").over(
            Window.partitionBy(*groups).orderBy("bucket")
        )
        return cls(
            df,
            tuple(groups),
            snapshot(
                sizes_df.withColumn("bucket_start", bucket_end - F.col("bucket_size"))
            ),
        )

    def totals(self) -> DataFrame:
        """Return the ``total`` size of each group."""
        return self.starts.frame.groupBy(*self.groups).agg(
            F.coalesce(F.sum("bucket_size"), F.lit(0)).alias("total")
        )

    def assign(self) -> DataFrame:
        """Return the rows with an ``offset`` column: the total size of the preceding rows in their group."""
        joined_df = join_lookup(self.rows, self.starts, [*self.groups, "bucket"])
        joined_df = joined_df.withColumn(
            "offset", F.col("bucket_start") + F.col("offset")
        )
        return joined_df.drop("bucket", "bucket_size", "bucket_start")
