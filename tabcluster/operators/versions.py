"""Version resolution and upserts for product updates."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcluster.functions.columns import column, quote_identifier, select_columns
from tabcluster.operators.joins import join_lookup
from tabcluster.operators.ranks import top_per_group
from tabcluster.sources.scratch import checkpoint


@dataclass(frozen=True)
class VersionColumns:
    """Column names for the record key, last-modified timestamp and update id."""

    key: str = "code"
    modified: str = "last_modified_t"
    update_id: str = "update_id"

    @property
    def version(self) -> str:
        """SQL for a row's version: its last-modified timestamp if that consists of 1 to 18 digits, otherwise -1."""
        modified_col = quote_identifier(self.modified)
        return rf"if({modified_col} RLIKE r'^\d{{1,18}}\z', try_cast({modified_col} AS bigint), -1)"

    @property
    def precedence(self) -> list[str]:
        """SQL sort keys in priority order. The latest update has the highest values."""
        return [self.version, quote_identifier(self.update_id)]


def get_latest_updates(updates_df: DataFrame, versioning: VersionColumns) -> DataFrame:
    """Return the latest update for each non-null key."""
    keyed_df = updates_df.where(column(versioning.key).isNotNull())
    order_by = [F.expr(sort_key).desc() for sort_key in versioning.precedence]
    return top_per_group(keyed_df, [versioning.key], order_by, 1).drop("place")


@dataclass(frozen=True)
class Merge:
    """An upsert of a change feed into a target table.

    The target's key counts are computed once and reused by later joins to detect hot keys.
    """

    stored: DataFrame
    versioning: VersionColumns
    key_counts: DataFrame
    effective: DataFrame

    @classmethod
    def of(
        cls, target_df: DataFrame, updates_df: DataFrame, versioning: VersionColumns
    ) -> "Merge":
        """Select each key's latest update unless the target is newer, setting ``outcome`` to inserted or replaced."""
        agg_exprs = F.expr(f"max({versioning.version}) AS stored_version"), F.count(
            "*"
        ).alias("count")
        key_counts_df = checkpoint(
            target_df.groupBy(column(versioning.key)).agg(*agg_exprs)
        )
        versions_df = key_counts_df.select(
            column(versioning.key).alias("stored_key"), "stored_version"
        )
        latest_df = get_latest_updates(updates_df, versioning)
        joined_df = latest_df.join(
            versions_df, column(versioning.key) == F.col("stored_key"), "left"
        )
        upserts_df = joined_df.where(
            f"coalesce(stored_version, -1) <= {versioning.version}"
        )
        upserts_df = upserts_df.withColumn(
            "outcome", F.expr("if(stored_key IS NULL, 'inserted', 'replaced')")
        )
        return cls(
            target_df,
            versioning,
            key_counts_df,
            checkpoint(upserts_df.drop("stored_key", "stored_version")),
        )

    @property
    def applied(self) -> DataFrame:
        """The key, ``outcome`` and update id of each applied update."""
        return select_columns(
            self.effective, [self.versioning.key, "outcome", self.versioning.update_id]
        )

    def merged(self) -> DataFrame:
        """Return the target table after the upsert. Each applied update replaces all rows with its key."""
        keys = [self.versioning.key]
        unchanged_df = join_lookup(
            self.stored,
            select_columns(self.effective, keys),
            keys,
            "anti",
            self.key_counts,
        )
        common_cols = [
            name for name in self.stored.columns if name in self.effective.columns
        ]
        return unchanged_df.unionByName(
            select_columns(self.effective, common_cols), allowMissingColumns=True
        )

    def traced(self, merged_df: DataFrame) -> DataFrame:
        """Add each merged row's source update id and ``outcome``, which is ``kept`` if no update was applied."""
        base_df = merged_df.drop("outcome", self.versioning.update_id)
        joined_df = join_lookup(
            base_df, self.applied, [self.versioning.key], "left", self.key_counts
        )
        return joined_df.fillna({"outcome": "kept"})
