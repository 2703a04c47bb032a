"""Versioned Parquet tables in a shared folder, registered in Spark's catalog.

Overwriting in place would lose data if a job failed mid-write, and would prevent a job from reading the
table it replaces. Each replacement is therefore written to a new folder and committed only once the write
completes. Previous versions are kept for active readers; cleanup is left to the deployment's retention policy.

Catalog entries created here have a marker comment. All other entries are user-owned: readable, but never replaced.
"""

import os
import threading
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabcluster.functions.columns import quote_identifier
from tabcluster.sources.files import CommitLog, Location
from tabcluster.sources.scratch import is_local_mode
from tabcluster.sources.store import (
    to_folder_name,
    normalize_identifier,
    qualify_table_name,
)

# Compact an upserted table once it exceeds this growth factor or this number of unmerged batches.
MAX_GROWTH = 2
MAX_UNMERGED_BATCHES = 200

_CHANGE_NO = "change_no"

# Table comments that identify catalog entries created by persistent and temporary warehouses.
_MANAGED_TABLE_MARKER = "Maintained by tabcluster"
_TEMPORARY_TABLE_MARKER = "Temporary result of tabcluster"

# Streams and jobs in one application share the catalog, and redefining a table is not atomic.
_CATALOG_LOCK = threading.Lock()


@dataclass(frozen=True)
class _TableVersion:
    """Metadata for one table version. For upserted tables, ``newest`` is the SQL that ranks each key's changes."""

    location: str
    schema: dict
    properties: dict[str, str] = field(default_factory=dict)
    attached: bool = False
    newest: str | None = None
    merged_bytes: int = 0
    unmerged: int = 0
    unmerged_bytes: int = 0

    @property
    def definition(self) -> tuple:
        """The table's catalog definition, excluding its location."""
        return (
            StructType.fromJson(self.schema).simpleString(),
            self.attached,
            self.newest,
        )


class Warehouse:
    """A store of ``namespace.name`` tables under ``root``, which defaults to the session's warehouse folder.

    Each table supports one writer at a time, and the file system must support atomic renames. A ``temporary``
    warehouse registers a table in the catalog only if no persistent table has the same name.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, temporary: bool = False
    ):
        self.spark, self.temporary = spark, temporary
        self._listed_at: dict[str, str] = {}
        self.root = Location(spark, root or spark.conf.get("spark.sql.warehouse.dir"))
        if (
            not root
            and not is_local_mode(spark)
            and str(self.root) == f"file:{os.path.abspath('spark-warehouse')}"
        ):
            raise RuntimeError(
                "give a warehouse folder, or set spark.sql.warehouse.dir, that every executor can reach"
            )

    def exists(self, namespace: str, name: str) -> bool:
        """Whether the table has been completely written, or is someone's own table in the catalog."""
        return self._current(namespace, name) is not None or self._is_foreign(
            namespace, name
        )

    def properties(self, namespace: str, name: str) -> dict[str, str]:
        """Return the properties of the table's current version, or an empty dict if there is none."""
        version = self._current(namespace, name)
        return version.properties if version else {}

    def read(self, namespace: str, name: str) -> DataFrame:
        """Read the table's current version. Later writes don't affect the returned DataFrame.

        If the table is not in this warehouse, fall back to user-owned tables and views in the catalog.
        """
        version = self._current(namespace, name)
        if version is None and self._is_foreign(namespace, name):
            return self.spark.table(_quote_table_name(namespace, name))
        if version is None:
            raise LookupError(
                f"{qualify_table_name(namespace, name)} does not exist or was never fully written"
            )
        df = self._files(version)
        return (
            _get_latest_records(df, version.newest).drop(_CHANGE_NO)
            if version.newest
            else df
        )

    def replace(
        self,
        namespace: str,
        name: str,
        frame: DataFrame,
        properties: Mapping[str, str] | None = None,
    ) -> None:
        """Atomically replace the table's schema, data and properties."""
        folder = self._write_version(namespace, name, frame)
        self._commit(
            namespace,
            name,
            _TableVersion(
                str(folder), frame.schema.jsonValue(), dict(properties or {})
            ),
        )

    def attach(self, namespace: str, name: str, path: str) -> None:
        """Point the table at existing Parquet files without copying or modifying them, or updating the catalog."""
        location = str(Location(self.spark, path))
        schema = self.spark.read.parquet(location).schema
        self._journal(namespace, name).append(
            asdict(_TableVersion(location, schema.jsonValue(), attached=True))
        )

    def append(
        self, namespace: str, name: str, frame: DataFrame, batch_label: str
    ) -> None:
        """Append rows and add any new columns to the schema. Idempotent for a given ``batch_label``."""
        version = self._current(namespace, name)
        if version and (version.attached or version.newest):
            raise ValueError(
                f"{qualify_table_name(namespace, name)} is attached or keyed, and takes no appends"
            )
        folder = (
            Location(self.spark, version.location)
            if version
            else self._home(namespace, name) / "rows"
        )
        self._add_files(folder, frame, f"batch-{normalize_identifier(batch_label)}")
        current_schema = (
            StructType.fromJson(version.schema) if version else StructType()
        )
        merged_schema = StructType(
            [
                *current_schema,
                *(col for col in frame.schema if col.name not in current_schema.names),
            ]
        )
        self._commit(
            namespace, name, _TableVersion(str(folder), merged_schema.jsonValue())
        )

    def upsert(
        self,
        namespace: str,
        name: str,
        frame: DataFrame,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
    ) -> None:
        """Upsert rows by key, keeping the highest ``precedence`` (SQL expressions) and breaking ties by latest write.

        Rewriting a large table for every small batch would be too slow, so this uses merge-on-read: changes are
        written alongside the base files and compacted once enough have accumulated.
        """
        order_by = ", ".join(f"{expr} DESC" for expr in (*precedence, _CHANGE_NO))
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(map(quote_identifier, keys))} ORDER BY {order_by})"
        changes_df = frame.withColumn(
            _CHANGE_NO, F.lit(self._journal(namespace, name).length())
        )
        version = self._current(namespace, name)
        if version:
            if version.newest != rank_expr:
                raise ValueError(
                    f"{qualify_table_name(namespace, name)} exists, but not with these keys and precedence"
                )
            folder = Location(self.spark, version.location)
            batch_label = f"changes-{uuid.uuid4().hex}"
            self._add_files(folder, changes_df, batch_label)
            unmerged_bytes = version.unmerged_bytes + (folder / batch_label).size()
            if (
                version.unmerged < MAX_UNMERGED_BATCHES
                and unmerged_bytes <= (MAX_GROWTH - 1) * version.merged_bytes
            ):
                self._commit(
                    namespace,
                    name,
                    replace(
                        version,
                        unmerged=version.unmerged + 1,
                        unmerged_bytes=unmerged_bytes,
                    ),
                )
                return
            changes_df = _get_latest_records(self._files(version), rank_expr)
        folder = self._write_version(namespace, name, changes_df)
        merged_version = _TableVersion(
            str(folder),
            changes_df.schema.jsonValue(),
            newest=rank_expr,
            merged_bytes=folder.size(),
        )
        self._commit(namespace, name, merged_version)

    def _home(self, namespace: str, name: str) -> Location:
        return self.root / f"{to_folder_name(namespace)}/{to_folder_name(name)}"

    def _is_foreign(self, namespace: str, name: str) -> bool:
        catalog = self.spark.catalog
        table = _quote_table_name(namespace, name)
        return catalog.tableExists(table) and catalog.getTable(
            table
        ).description not in (_MANAGED_TABLE_MARKER, _TEMPORARY_TABLE_MARKER)

    def _journal(self, namespace: str, name: str) -> CommitLog:
        return CommitLog(self.spark, f"{self._home(namespace, name)}/versions")

    def _current(self, namespace: str, name: str) -> _TableVersion | None:
        record = self._journal(namespace, name).latest()
        return _TableVersion(**record) if record else None

    def _files(self, version: _TableVersion) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(version.schema))
        return reader.parquet(
            version.location, recursiveFileLookup=not version.attached
        )

    def _write_version(self, namespace: str, name: str, frame: DataFrame) -> Location:
        folder = self._home(namespace, name) / f"rows-{uuid.uuid4().hex}"
        frame.write.parquet(str(folder))
        return folder

    @staticmethod
    def _add_files(folder: Location, frame: DataFrame, batch_label: str) -> None:
        if (folder / batch_label).exists():
            # A replayed micro-batch must still be fully consumed for Spark to commit its state.
            frame.write.format("noop").mode("append").save()
            return
        # Readers skip folders that start with an underscore, so a partially written batch is never visible.
        staging_folder = folder / f"_draft-{uuid.uuid4().hex}"
        frame.write.parquet(str(staging_folder))
        staging_folder.move_to(folder / batch_label)

    def _commit(self, namespace: str, name: str, version: _TableVersion) -> None:
        with _CATALOG_LOCK:
            self._switch_to(
                normalize_identifier(namespace), normalize_identifier(name), version
            )

    def _switch_to(self, namespace: str, name: str, version: _TableVersion) -> None:
        """Commit the version, then publish it to the catalog, in a single call if only its files changed."""
        catalog = self.spark.catalog
        public_table = _quote_table_name(namespace, name)
        backing_table = (
            _quote_table_name(namespace, f"{name}__changes")
            if version.newest
            else public_table
        )
        entries = {
            table: catalog.getTable(table)
            for table in {public_table, backing_table}
            if catalog.tableExists(table)
        }
        markers = {entry.description for entry in entries.values()}
        has_name_conflict = bool(markers - {self._mark, _TEMPORARY_TABLE_MARKER})
        if has_name_conflict and not self.temporary:
            raise FileExistsError(
                f"{public_table} is someone's own view, external or managed table; choose another name"
            )

        previous_version = self._current(namespace, name)
        self._journal(namespace, name).append(asdict(version))
        if has_name_conflict:
            return
        is_registered = entries.keys() == {public_table, backing_table} and markers == {
            self._mark
        }
        if not (
            is_registered
            and previous_version
            and previous_version.definition == version.definition
        ):
            location = _to_sql_literal(self.root / to_folder_name(namespace))
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS `{namespace}` LOCATION {location}"
            )
            for table, entry in entries.items():
                self.spark.sql(
                    f"DROP {'VIEW' if entry.tableType == 'VIEW' else 'TABLE'} {table}"
                )
            self._define(public_table, backing_table, version)
        elif self._listed_at.get(backing_table) == version.location:
            catalog.refreshTable(backing_table)
        else:
            self.spark.sql(
                f"ALTER TABLE {backing_table} SET LOCATION {_to_sql_literal(version.location)}"
            )
        self._listed_at[backing_table] = version.location

    @property
    def _mark(self) -> str:
        return _TEMPORARY_TABLE_MARKER if self.temporary else _MANAGED_TABLE_MARKER

    def _define(
        self, public_table: str, backing_table: str, version: _TableVersion
    ) -> None:
        """Register the files as a table. For upserted tables, also create a view of the latest record per key."""
        self.spark.catalog.createTable(
            backing_table,
            path=version.location,
            source="parquet",
            schema=StructType.fromJson(version.schema),
            description=self._mark,
            recursiveFileLookup="true",
        )
        if version.newest:
            self.spark.sql(
                f"CREATE VIEW {public_table} COMMENT '{self._mark}' AS SELECT * EXCEPT ({_CHANGE_NO}, change_rank) "
                f"FROM (SELECT *, {version.newest} AS change_rank FROM {backing_table}) WHERE change_rank = 1"
            )


def _quote_table_name(namespace: str, name: str) -> str:
    return f"`{normalize_identifier(namespace)}`.`{normalize_identifier(name)}`"


def _to_sql_literal(path: str | Location) -> str:
    return "'" + str(path).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _get_latest_records(changes_df: DataFrame, rank_expr: str) -> DataFrame:
    return (
        changes_df.withColumn("change_rank", F.expr(rank_expr))
        .where("change_rank = 1")
        .drop("change_rank")
    )
