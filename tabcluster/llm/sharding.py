"""Byte-balanced sharding using histogram sort (Kale and Krishnan, 1993).

Documents are ordered by a sort key. Each pass computes the exact byte and row counts below a set of probe keys, and
adds probes only where a boundary is still too far from its target. These passes read only keys and sizes. The
documents are shuffled once, after all boundaries are known.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabcluster.functions.columns import create_local_dataframe
from tabcluster.llm import corpus
from tabcluster.sources.scratch import temporary_folder, materialize

# Bytes of storage per row, in addition to its text.
ROW_OVERHEAD = 16

# Shards larger than this are split into partitions, each sorted and written by a separate task.
PART_BYTES = 128 * 2**20

# Cap the partition count because the boundaries are broadcast. Beyond this limit, partitions grow instead.
MAX_PARTS = 2**17

# Probe keys per pass. Exceeded if needed to give each unresolved histogram bin at least four.
PROBES = 4096

# A key is two 64-bit integers, hex-encoded so that lexicographic order matches numeric order.
_KEY_DIGITS = 32
_KEY_TYPE = f"S{_KEY_DIGITS}"


@dataclass(frozen=True)
class Splitters:
    """The start key of each range after the first, the exact row count below each key, and the number of passes."""

    keys: np.ndarray
    rows_below: np.ndarray
    passes: int


def shard_documents(
    docs: DataFrame,
    shards: int,
    order: Column | None = None,
    tolerance: float = 0.005,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Assign ``docs`` to byte-balanced shards, adding or replacing the ``size``, ``shard`` and ``slot`` columns.

    A row's size is the UTF-8 length of its text (0 for null) plus 16. Rows are sorted by ``order``, a bigint, and
    then by ``doc_id``, nulls first. ``slot`` is the zero-based position within the shard. The default order is the
    text hash, which shuffles the corpus and co-locates identical texts unless that would unbalance the shards.

    Each boundary is within ``tolerance`` (a fraction of the shard size) of its target, or as close as whole rows
    allow. Rows with the same order and id stay together in consecutive slots. With too few rows, some shards are
    empty. Texts larger than a shard are not split. Empty input produces an empty result.
    """
    if not 1 <= shards <= MAX_PARTS or tolerance < 0:
        raise ValueError(
            f"there can be 1 to {MAX_PARTS} shards, and the tolerance must not be negative"
        )
    spark = docs.sparkSession
    key = F.concat(
        _to_sortable_hex(F.xxhash64(corpus.text()) if order is None else order),
        _to_sortable_hex(corpus.doc_id()),
    )
    keyed_docs = corpus.alias_input_columns(
        docs, key=key, size=corpus.byte_count(corpus.text()) + ROW_OVERHEAD
    )
    with temporary_folder(spark, "sharding") as temp_dir:
        sizes = materialize(keyed_docs.select("key", "size"), f"{temp_dir}/sizes")
        splitters = find_splitters(sizes, shards, tolerance, part_bytes)

    offsets = [0, *splitters.rows_below.tolist()]
    parts_per_shard = len(offsets) // shards
    layout = [
        (part, part // parts_per_shard, offset - offsets[part - part % parts_per_shard])
        for part, offset in enumerate(offsets)
    ]
    layout = create_local_dataframe(
        spark, layout, "part int, shard int, first_slot bigint"
    )
    assigned = keyed_docs.withColumn(
        "part", _range_partition_id(spark, splitters.keys)
    ).join(F.broadcast(layout), "part", "left")
    slot = (
        F.col("first_slot")
        + F.row_number().over(Window.partitionBy("part").orderBy("key"))
        - 1
    )
    sharded = assigned.repartitionById(len(offsets), "part").withColumn("slot", slot)
    return corpus.restore_input_columns(sharded, docs.columns, "size", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``shard_documents`` to a new directory as Parquet, partitioned by shard in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_splitters(
    sizes: DataFrame, shards: int, tolerance: float, part_bytes: int = PART_BYTES
) -> Splitters:
    """Find byte-balanced range boundaries for ``key`` and ``size`` rows, with an equal number of ranges per shard.

    Each histogram bin tracks its minimum and maximum key, so probes skip empty regions of the key space.
    """
    bins = _compute_histogram(sizes, F.lit(0))
    total_bytes = int(bins["bytes"].sum())
    if not total_bytes:
        return Splitters(
            np.zeros(shards - 1, _KEY_TYPE), np.zeros(shards - 1, np.int64), 1
        )
    num_ranges = shards * min(
        ceil(total_bytes / shards / part_bytes), MAX_PARTS // shards
    )
    targets = np.arange(1, num_ranges) * (total_bytes / num_ranges)
    passes = 1
    while True:
        edges = np.concatenate([[0], np.cumsum(bins["bytes"])])
        target_bins = np.searchsorted(edges, targets, side="right") - 1
        nearest = target_bins + (
            edges[target_bins + 1] - targets < targets - edges[target_bins]
        )
        start_keys = np.append(bins["low"], b"~")
        exceeds_tolerance = (
            np.abs(edges[nearest] - targets) > tolerance * total_bytes / num_ranges
        )
        unresolved_bins = np.unique(
            target_bins[exceeds_tolerance & (bins["low"] < bins["high"])[target_bins]]
        )
        if not len(unresolved_bins):
            return Splitters(
                start_keys[nearest],
                np.concatenate([[0], np.cumsum(bins["rows"])])[nearest],
                passes,
            )
        probes_per_bin = max(4, PROBES // len(unresolved_bins))
        probes = [
            _evenly_spaced_keys(bins["low"][i], bins["high"][i], probes_per_bin)
            for i in unresolved_bins
        ]
        probes = np.unique(
            np.concatenate(
                [start_keys[target_bins], start_keys[target_bins + 1], *probes]
            )
        )
        bins = _compute_histogram(
            sizes, _range_partition_id(sizes.sparkSession, probes)
        )
        passes += 1


def _compute_histogram(sizes: DataFrame, cell: Column) -> np.ndarray:
    """Collect the non-empty histogram bins in key order. There is at most one bin per probe."""
    bin_stats = sizes.groupBy(cell.alias("cell")).agg(
        F.min("key"), F.max("key"), F.sum("size"), F.count("*")
    )
    fields = [
        ("low", _KEY_TYPE),
        ("high", _KEY_TYPE),
        ("bytes", np.int64),
        ("rows", np.int64),
    ]
    return np.array([tuple(row[1:]) for row in sorted(bin_stats.collect())], fields)


def _evenly_spaced_keys(low: bytes, high: bytes, steps: int) -> np.ndarray:
    """Return ``steps`` evenly spaced keys between ``low`` and ``high``, ending at ``high``."""
    start = int(low, 16)
    width = int(high, 16) - int(low, 16)
    return np.array(
        [
            f"{start + width * step // steps:0{_KEY_DIGITS}X}"
            for step in range(1, steps + 1)
        ],
        _KEY_TYPE,
    )


def _range_partition_id(spark: SparkSession, boundaries: np.ndarray) -> Column:
    """Return each row's range partition id: the number of sorted boundaries less than or equal to its ``key``."""
    broadcast_boundaries = spark.sparkContext.broadcast(boundaries)

    @F.arrow_udf("int")
    def find_partition_ids(keys: pa.Array) -> pa.Array:
        hex_keys = keys.to_numpy(zero_copy_only=False).astype(_KEY_TYPE)
        return pa.array(
            np.searchsorted(broadcast_boundaries.value, hex_keys, side="right"),
            pa.int32(),
        )

    return find_partition_ids("key")


def _to_sortable_hex(number: Column) -> Column:
    min_bigint = F.lit(-(2**63))
    return F.lpad(
        F.hex(F.coalesce(number.cast("bigint"), min_bigint).bitwiseXOR(min_bigint)),
        _KEY_DIGITS // 2,
        "0",
    )
