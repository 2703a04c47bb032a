"""Skew-aware lookup joins for large tables in which a single join key may account for many of the rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcluster.functions.columns import quote_identifier
from tabcluster.sources.scratch import (
    Snapshot,
    materialize_bucketed,
    checkpoint,
    snapshot,
)

BROADCAST_BYTES = 32 * 2**20

# A key with about this many rows would cause a straggler task in a shuffle join.
HOT_KEY_ROWS = 500_000
HOT_KEY_SAMPLE_FRACTION = 0.01

# Only the most frequent keys are joined separately. Any other key has less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
HOT_ENTRY_BYTES = 128 * 2**20

_SALT_COLUMN = "lookup_salt"


def is_broadcastable(table: Snapshot) -> bool:
    """Return whether the table is small enough to broadcast."""
    return table.bytes <= BROADCAST_BYTES


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | Snapshot,
    keys: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has one row per key, using null-safe equality.

    The lookup is broadcast if its measured size is small enough. Otherwise only its entries for hot keys
    are broadcast, which avoids shuffling their rows, and the remaining keys use a sort-merge join.
    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. Hot keys are detected by sampling the rows,
    unless ``key_counts`` provides a precomputed ``count`` per key.
    """
    if not isinstance(lookup, Snapshot):
        lookup = snapshot(lookup)
    if is_broadcastable(lookup):
        return _null_safe_join(rows, F.broadcast(lookup.frame), keys, how)

    merge_lookup = lookup.frame.hint("merge")
    is_hot = _hot_key_predicate(rows, keys, key_counts)
    if is_hot is None:
        return _null_safe_join(rows, merge_lookup, keys, how)
    hot_joined = _join_hot_keys(
        rows.where(is_hot), snapshot(lookup.frame.where(is_hot)), keys, how
    )
    return hot_joined.unionByName(
        _null_safe_join(rows.where(~is_hot), merge_lookup, keys, how)
    )


@dataclass(frozen=True)
class KeyedRows:
    """Materialised ``rows`` that are joined to multiple lookups on the same non-null ``key``.

    The rows are bucketed by key the first time a lookup is too large to broadcast, after which only lookups
    are shuffled. Rows with hot keys are excluded from the buckets and joined separately, as in ``join_lookup``.
    """

    rows: DataFrame
    key: str

    def join(self, lookup: Snapshot) -> DataFrame:
        """Inner join the rows to a ``lookup`` that has one row per key."""
        if is_broadcastable(lookup):
            return join_lookup(self.rows, lookup, [self.key])
        joined = self._buckets.join(lookup.frame.hint("merge"), self.key)
        joined = joined.select(
            *map(
                quote_identifier,
                [*self.rows.columns, *lookup.frame.drop(self.key).columns],
            )
        )
        if self._is_hot is None:
            return joined
        hot_lookup = snapshot(lookup.frame.where(self._is_hot))
        return joined.unionByName(
            _join_hot_keys(self._hot_rows, hot_lookup, [self.key], "inner")
        )

    @cached_property
    def _is_hot(self) -> Column | None:
        return _hot_key_predicate(self.rows, [self.key])

    @cached_property
    def _hot_rows(self) -> DataFrame:
        return checkpoint(self.rows.where(self._is_hot))

    @cached_property
    def _buckets(self) -> DataFrame:
        non_hot_rows = (
            self.rows if self._is_hot is None else self.rows.where(~self._is_hot)
        )
        return materialize_bucketed(
            non_hot_rows,
            self.key,
            int(self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )


def _join_hot_keys(
    rows: DataFrame, hot_lookup: Snapshot, keys: Sequence[str], how: str
) -> DataFrame:
    """Join hot keys by broadcast or, if the lookup is too large, by salting with one salt per shuffle partition."""
    if hot_lookup.bytes <= HOT_ENTRY_BYTES:
        return _null_safe_join(rows, F.broadcast(hot_lookup.frame), keys, how)
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_lookup = hot_lookup.frame.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    salted_rows = rows.withColumn(_SALT_COLUMN, F.spark_partition_id() % num_salts)
    return _null_safe_join(
        salted_rows, salted_lookup.hint("merge"), [*keys, _SALT_COLUMN], how
    ).drop(_SALT_COLUMN)


def _hot_key_predicate(
    rows: DataFrame, keys: Sequence[str], key_counts: DataFrame | None = None
) -> Column | None:
    """Return a predicate that matches the hot keys, or ``None`` if there are none."""
    key_hash = f"xxhash64({', '.join(map(quote_identifier, keys))})"
    if key_counts is None:
        counts = (
            rows.selectExpr(f"{key_hash} AS key")
            .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
            .groupBy("key")
            .count()
        )
        hot_keys = counts.where(
            F.col("count") >= HOT_KEY_ROWS * HOT_KEY_SAMPLE_FRACTION
        )
    else:
        hot_keys = key_counts.where(F.col("count") >= HOT_KEY_ROWS).selectExpr(
            f"{key_hash} AS key", "count"
        )
    hash_literals = [
        f"{row.key}L" for row in hot_keys.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    ]
    return (
        F.expr(f"{key_hash} IN ({', '.join(hash_literals)})") if hash_literals else None
    )


def _null_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"lookup_key_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quote_identifier(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return rows.join(lookup.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )
