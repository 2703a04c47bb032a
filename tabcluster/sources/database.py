"""Read and write relational database tables over JDBC using the caller's connection settings."""

import logging
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from itertools import accumulate
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tabcluster.functions.columns import column, require_columns
from tabcluster.sources.files import Location
from tabcluster.sources.key_ranges import range_conditions, ranking_query
from tabcluster.sources.scratch import is_local_mode, temporary_folder, materialize
from tabcluster.sources.store import normalize_identifier, qualify_table_name

logger = logging.getLogger(__name__)

# Datasets have no primary key, so each row gets a surrogate key. Its unique index rejects duplicate commits of the
# same rows, and it serves as the partition column for reads.
_ROW_KEY = "row_key"

# Maximum number of rows committed per part file, and maximum number of attempts to load each part.
PART_ROWS = 1_000_000
_MAX_LOAD_ATTEMPTS = 3

# Reads of externally written tables are partitioned on the highest-cardinality columns in a sample of the first rows.
_MAX_PARTITION_KEYS = 3
_SAMPLE_ROWS = 1000

# Non-string types that every database can sort.
_NUMERIC_AND_TEMPORAL_TYPES = (NumericType, DateType, TimestampType, TimestampNTZType)

# JDBC type codes for CHAR, VARCHAR, NCHAR and NVARCHAR. Other text types are LOBs, which cannot be compared.
_COMPARABLE_JDBC_TEXT_TYPES = (1, 12, -15, -9)

# ``Database.from_session`` reads its JDBC options from session config keys with this prefix.
SETTING_PREFIX = "spark.tabcluster.jdbc."


class _DialectSyntax(NamedTuple):
    """Database-specific SQL syntax not covered by Spark's JDBC dialects."""

    rename: str = "ALTER TABLE {old} RENAME TO {new}"
    text: str = "'{}'"
    start_of_text: str = "CAST({} AS VARCHAR(64))"
    orders_windows: bool = True


# Keyed by JDBC subprotocol.
_DIALECT_SYNTAX = {
    "db2": _DialectSyntax("RENAME TABLE {old} TO {new}"),
    "derby": _DialectSyntax("RENAME TABLE {old} TO {new}", orders_windows=False),
    "mysql": _DialectSyntax(start_of_text="LEFT({}, 64)"),
    "sqlserver": _DialectSyntax(
        "EXEC sp_rename '{old}', {new}", "N'{}'", "CAST({} AS NVARCHAR(64))"
    ),
}


class _StagedFile(NamedTuple):
    """A staged part file whose rows are assigned consecutive surrogate keys."""

    path: str
    first_key: int
    rows: int


class Database:
    """JDBC client for the ``schema.name`` tables at ``url``, using up to ``connections`` concurrent connections.

    ``options`` (user, password, batch size, etc.) are passed through to Spark's JDBC source. ``split_on``
    maps externally written tables, by ``schema.name``, to the columns used to partition their reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        connections: int = 8,
        split_on: Mapping[str, str | Sequence[str]] | None = None,
        part_rows: int = PART_ROWS,
    ):
        if not url or not url.startswith("jdbc:"):
            raise ValueError("a JDBC url is required")
        self.spark = spark
        self._split_on = {table.lower(): key for table, key in (split_on or {}).items()}
        self._options = {
            "url": url,
            "numPartitions": str(connections),
            **(options or {}),
        }
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
        self._syntax = _DIALECT_SYNTAX.get(url.split(":")[1], _DialectSyntax())
        self._connections = int(self._options["numPartitions"])
        self._part_rows = part_rows
        with closing(self._connect()) as connection:
            self._upper_case = connection.getMetaData().storesUpperCaseIdentifiers()

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database | None":
        """The database that ``spark.tabcluster.jdbc.url`` and its sibling settings name, if any."""
        conf_keys = [key for key in spark.conf.getAll if key.startswith(SETTING_PREFIX)]
        options = {
            key.removeprefix(SETTING_PREFIX): spark.conf.get(key) for key in conf_keys
        }
        return cls(spark, options.pop("url", None), options) if options else None

    @classmethod
    def embedded(cls, spark: SparkSession, folder: str) -> "Database":
        """Open or create an Apache Derby database embedded in the Spark process, for running jobs in local mode."""
        if not is_local_mode(spark):
            raise RuntimeError(
                "executors cannot reach an embedded database; give a JDBC url instead"
            )
        derby_home = Location(spark, folder)
        derby_home.make_folder()
        path = str(derby_home).removeprefix("file:")
        spark._jvm.System.setProperty("derby.stream.error.file", f"{path}/derby.log")
        # Disable predicate pushdown because Derby stores strings as CLOBs, which it cannot compare.
        return cls(
            spark,
            f"jdbc:derby:{path}/database;create=true",
            {"pushDownPredicate": "false"},
        )

    @property
    def options(self) -> dict[str, str]:
        """The Spark JDBC source options for connecting to this database."""
        return dict(self._options)

    def exists(self, namespace: str, name: str) -> bool:
        """Return whether the table exists. Tables written by ``replace`` appear only once fully loaded."""
        schema = self._folded(namespace)
        table = self._folded(name)
        with closing(self._connect()) as connection:
            result_set = connection.getMetaData().getTables(None, schema, table, None)
            return _has_matching_row(
                result_set, {"TABLE_SCHEM": schema, "TABLE_NAME": table}
            )

    def read(
        self, namespace: str, name: str, split_on: str | Sequence[str] | None = None
    ) -> DataFrame:
        """Read the table in parallel, returning each row exactly once.

        Reads are partitioned on ``split_on``: string, numeric, date or timestamp columns, which may contain nulls and
        duplicates. The database sorts them once to produce equal-sized partitions. A single integer column is assumed
        to be a dense key and split into equal-width ranges without sorting. The default is the surrogate key added by
        ``replace``, falling back to the highest-cardinality columns, which are always sorted. A table with no eligible
        column is read over a single connection.
        """
        if not self.exists(namespace, name):
            raise LookupError(
                f"{qualify_table_name(namespace, name)} does not exist in the database"
            )
        table = self._address(namespace, name)
        table_df = self._scan(dbtable=table)
        integer_cols = _get_columns_by_type(table_df, IntegralType)
        string_cols = _get_columns_by_type(table_df, StringType)
        sortable_cols = (
            _get_columns_by_type(table_df, _NUMERIC_AND_TEMPORAL_TYPES) + string_cols
        )
        keys = (
            split_on
            or self._split_on.get(qualify_table_name(namespace, name))
            or {_ROW_KEY} & set(integer_cols)
        )
        keys = [keys] if isinstance(keys, str) else list(keys)
        require_columns(table_df, keys)
        if len(keys) == 1 and keys[0] in integer_cols:
            return self._integer_ranges(table, keys[0]).drop(_ROW_KEY)
        if not set(keys) <= set(sortable_cols):
            raise ValueError(
                "reads can be split only on text, numbers, dates and timestamps"
            )
        keys = keys or _get_high_cardinality_columns(table_df, sortable_cols)
        return (self._even_ranges(table, keys, string_cols) if keys else table_df).drop(
            *{_ROW_KEY} & set(integer_cols)
        )

    def _integer_ranges(self, table: str, partition_col: str) -> DataFrame:
        key = self._dialect.quoteIdentifier(partition_col)
        low, high = self._scan(
            query=f"SELECT MIN({key}) AS low, MAX({key}) AS high FROM {table}"
        ).first()
        return self._scan(
            dbtable=table,
            partitionColumn=partition_col,
            lowerBound=low or 0,
            upperBound=high or 0,
        )

    def _even_ranges(
        self, table: str, partition_cols: Sequence[str], string_cols: Sequence[str]
    ) -> DataFrame:
        keys = [self._dialect.quoteIdentifier(name) for name in partition_cols]
        with closing(self._connect()) as connection:
            result_set = connection.createStatement().executeQuery(
                f"SELECT {', '.join(keys)} FROM {table} WHERE 1 = 0"
            )
            for i, key in enumerate(keys):
                if (
                    partition_cols[i] in string_cols
                    and result_set.getMetaData().getColumnType(i + 1)
                    not in _COMPARABLE_JDBC_TEXT_TYPES
                ):
                    keys[i] = self._syntax.start_of_text.format(key)
        row_count, boundaries = self._count(table), []
        if boundary_ranks := sorted(
            {
                1 + row_count * partition // self._connections
                for partition in range(1, self._connections)
            }
        ):
            ranked = self._scan(
                query=ranking_query(
                    table, keys, boundary_ranks, self._syntax.orders_windows
                )
            )
            boundaries = [row[1:] for row in sorted(ranked.collect())]
        predicates = range_conditions(keys, boundaries, self._syntax.text)
        return self.spark.read.jdbc(
            self._options["url"], table, predicates=predicates, properties=self._options
        )

    def replace(self, namespace: str, name: str, frame: DataFrame) -> None:
        """Overwrite the table's schema and data. The existing table is kept until the staging table is fully loaded.

        Rows are staged in the shared scratch directory and each part file is committed separately. Commits are
        idempotent, so task retries are safe and a failed part is retried independently of the others.
        """
        target_table = self._address(namespace, name)
        staging_name = f"draft_{uuid.uuid4().hex[:16]}"
        staging_table = self._address(namespace, staging_name)
        with closing(self._connect()) as connection:
            has_schema = _has_matching_row(
                connection.getMetaData().getSchemas(),
                {"TABLE_SCHEM": self._folded(namespace)},
            )
        if not has_schema:
            self._execute(f"CREATE SCHEMA {self._address(namespace)}")
        try:
            empty_df = frame.limit(0).select(
                "*", F.lit(0).cast("bigint").alias(_ROW_KEY)
            )
            empty_df.write.jdbc(
                self._options["url"], staging_table, properties=self._options
            )
            index = self._address(f"{staging_name}_key")
            key = self._dialect.quoteIdentifier(_ROW_KEY)
            self._execute(f"CREATE UNIQUE INDEX {index} ON {staging_table} ({key})")
            with temporary_folder(self.spark, "load") as folder:
                self._load(staging_table, self._stage(frame, f"{folder}/parts"), frame)
            drop_statements = (
                [f"DROP TABLE {target_table}"] if self.exists(namespace, name) else []
            )
            self._execute(
                *drop_statements,
                self._syntax.rename.format(old=staging_table, new=self._address(name)),
            )
        finally:
            if self.exists(namespace, staging_name):
                self._execute(f"DROP TABLE {staging_table}")

    def _stage(self, frame: DataFrame, folder: str) -> list[_StagedFile]:
        """Materialize the rows as part files so that every retry writes the same rows with the same keys."""
        staged = materialize(
            frame.repartition(self._connections),
            folder,
            maxRecordsPerFile=str(self._part_rows),
        )
        file_row_counts = sorted(
            staged.groupBy(staged.metadataColumn("_metadata")["file_name"])
            .count()
            .collect()
        )
        first_keys = accumulate(
            (row_count for _, row_count in file_row_counts), initial=0
        )
        return [
            _StagedFile(f"{folder}/{name}", first_key, row_count)
            for (name, row_count), first_key in zip(file_row_counts, first_keys)
        ]

    def _load(
        self, staging_table: str, parts: Sequence[_StagedFile], frame: DataFrame
    ) -> None:
        """Commit each part in a separate Spark job so that one failure does not cancel the others."""

        def commit_part(part: _StagedFile) -> None:
            part_df = self.spark.read.schema(frame.schema).parquet(part.path)
            keyed_df = part_df.withColumn(
                _ROW_KEY,
                part_df.metadataColumn("_metadata")["row_index"] + part.first_key,
            )
            keyed_df.coalesce(1).write.format("jdbc").options(
                **self._options, dbtable=staging_table
            ).mode("append").save()

        for attempts_left in reversed(range(_MAX_LOAD_ATTEMPTS)):
            with ThreadPoolExecutor(self._connections) as pool:
                futures = {
                    part: pool.submit(
                        inheritable_thread_target(self.spark)(commit_part), part
                    )
                    for part in parts
                }
            parts = [
                part
                for part, future in futures.items()
                if future.exception() and not self._keep_if_whole(staging_table, part)
            ]
            if not parts:
                return
            if not attempts_left:
                raise futures[parts[0]].exception()
            logger.warning(
                "writing %d of the parts of %s again", len(parts), staging_table
            )

    def _keep_if_whole(self, staging_table: str, part: _StagedFile) -> bool:
        """Return whether a part was fully committed despite its job failing, deleting any partial write."""
        key = self._dialect.quoteIdentifier(_ROW_KEY)
        from_clause = f"{staging_table} WHERE {key} BETWEEN {part.first_key} AND {part.first_key + part.rows - 1}"
        if self._count(from_clause) == part.rows:
            return True
        self._execute(f"DELETE FROM {from_clause}")
        return False

    def _count(self, from_clause: str) -> int:
        return int(
            self._scan(query=f"SELECT COUNT(*) AS total FROM {from_clause}").first()[0]
        )

    def _scan(self, **options: object) -> DataFrame:
        return self.spark.read.format("jdbc").options(**self._options | options).load()

    def _connect(self) -> JavaObject:
        jvm = self.spark._jvm
        scala_options = jvm.PythonUtils.toScalaMap(self._options | {"dbtable": "none"})
        jdbc_options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            scala_options
        )
        return self._dialect.createConnectionFactory(jdbc_options).apply(-1)

    def _execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _folded(self, name: str) -> str:
        return (
            normalize_identifier(name).upper()
            if self._upper_case
            else normalize_identifier(name)
        )

    def _address(self, *names: str) -> str:
        return ".".join(
            self._dialect.quoteIdentifier(self._folded(name)) for name in names
        )


def _get_columns_by_type(
    frame: DataFrame, data_type: type | tuple[type, ...]
) -> list[str]:
    return [
        field.name for field in frame.schema if isinstance(field.dataType, data_type)
    ]


def _get_high_cardinality_columns(
    table_df: DataFrame, names: Sequence[str]
) -> list[str]:
    """Return the highest-cardinality columns in the table's first rows. Only hashes are collected to the driver."""
    hashes = table_df.select(*(F.hash(column(name)) for name in names)).take(
        _SAMPLE_ROWS
    )
    cardinality = {name: len(set(values)) for name, values in zip(names, zip(*hashes))}
    return sorted(cardinality, key=cardinality.get, reverse=True)[:_MAX_PARTITION_KEYS]


def _has_matching_row(result_set: JavaObject, expected: Mapping[str, str]) -> bool:
    """Return whether a JDBC result set contains a row with the expected column values."""
    while result_set.next():
        if all(result_set.getString(name) == value for name, value in expected.items()):
            return True
    return False
