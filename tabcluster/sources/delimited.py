"""Readers for TSV exports and plain text files.

Exports are read as lines and split into fields with column expressions. Spark's CSV reader would fail the entire load
on a line with too many fields, and would silently skip a line containing only a control character.

Spark's text source has no line numbers, but rows can be numbered within a task. Exports are therefore scanned with one
file split per task, and a header is the first row of a task whose split starts at offset 0. Parsing stays in the JVM.
"""

import uuid
from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcluster.functions.columns import make_unique_names

# Backslashes are literal; a quote inside a quoted field is escaped by doubling it.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'((?:"{_QUOTED_TEXT_PATTERN})?+[^\t]*+)(?:\t|\z)'
_QUOTED_FIELD_PATTERN = rf'\A"({_QUOTED_TEXT_PATTERN})"?\z'

# The lower 33 bits of ``monotonically_increasing_id`` hold the row number within a task.
_MAX_ROWS_PER_TASK = 2**33


def _require_path(path: str) -> str:
    if not path:
        raise ValueError("a file path is required")
    return str(path)


def read_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read TSV files using ``parse_tsv``. Column names come from the header, and all values are strings."""
    lines = _clone_session(spark).read.text(_require_path(path))
    header = lines.select(_fields(F.col("value"))).first()
    if header is None:
        raise ValueError(f"{path} has no header line")
    names = list(header[0])
    while names and not names[-1]:
        names.pop()
    names = make_unique_names(name or f"_c{i}" for i, name in enumerate(names))
    num_partitions = _configure_one_split_per_task(lines)
    return _rebind_to_session(
        spark,
        parse_tsv(
            lines, F.monotonically_increasing_id() % _MAX_ROWS_PER_TASK == 0, names
        ),
    ).coalesce(num_partitions)


def parse_tsv(
    lines: DataFrame,
    is_split_start: Column,
    names: Sequence[str],
    *leading_cols: Column,
) -> DataFrame:
    """Parse lines from a batch or streaming text source into ``leading_cols`` plus one string column per name.

    ``is_split_start`` flags the first line of each file split. Each file's header and lines containing only ASCII
    whitespace are skipped. Fields map to columns by position: empty and missing fields become null, and extra fields
    are dropped. A field that starts with a double quote extends to the closing quote, or to the end of the line if
    unterminated, and its enclosing quotes are stripped.
    """
    is_header = is_split_start & (F.col("_metadata.file_block_start") == 0)
    flagged_lines = lines.select(*leading_cols, "value", is_header.alias("is_header"))
    leading_names = flagged_lines.columns[: len(leading_cols)]
    data_lines = flagged_lines.where(~F.col("is_header") & F.col("value").rlike(r"\S"))
    # Use a generator (explode) so each line is split only once, however many downstream expressions read its fields.
    parsed = data_lines.select(
        *leading_names,
        F.explode(F.array(_fields(F.col("value"), len(names) + 1))).alias("fields"),
    )
    field_exprs = (
        f"if(get(fields, {i}) != '', get(fields, {i}), NULL)" for i in range(len(names))
    )
    return parsed.selectExpr(*leading_names, *field_exprs).toDF(*leading_names, *names)


def _clone_session(spark: SparkSession) -> SparkSession:
    """Clone the session. A scan keeps its original session's config, so the clone can be tuned in isolation."""
    clone = spark.newSession()
    for key, value in spark.conf.getAll.items() - clone.conf.getAll.items():
        if clone.conf.isModifiable(key) or not key.startswith("spark."):
            clone.conf.set(key, value)
    return clone


def _configure_one_split_per_task(lines: DataFrame) -> int:
    """Keep Spark's split size but limit each task to one split. Return the estimated task count with bin packing."""
    session = lines.sparkSession
    sql_conf = session._jsparkSession.sessionState().conf()
    parallelism = session.sparkContext.defaultParallelism
    input_bytes = int(
        str(lines._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    total_bytes = (
        input_bytes + len(lines._jdf.inputFiles()) * sql_conf.filesOpenCostInBytes()
    )
    split_bytes = min(
        sql_conf.filesMaxPartitionBytes(),
        max(sql_conf.filesOpenCostInBytes(), ceil(total_bytes / parallelism)),
    )
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", split_bytes)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return ceil(total_bytes / split_bytes)


def _rebind_to_session(spark: SparkSession, frame: DataFrame) -> DataFrame:
    """Rebind a DataFrame from another session to ``spark`` through a global temp view."""
    view = f"lines_{uuid.uuid4().hex}"
    frame.createGlobalTempView(view)
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def _fields(line: Column, limit: int = -1) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
        )
        return F.when(
            field.startswith('"') & field.rlike(_QUOTED_FIELD_PATTERN), unescaped
        ).otherwise(field)

    parsed_fields = F.transform(
        F.regexp_extract_all(line, F.lit(_FIELD_PATTERN)), unquote
    )
    return F.when(line.contains('"'), parsed_fields).otherwise(
        F.split(line, "\t", limit)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one ``line`` per row. A byte order mark (BOM) at the start of a file is stripped."""
    return spark.read.text(_require_path(path)).select(F.col("value").alias("line"))


def source_file_name() -> Column:
    """Return a column with the base name of each row's source file."""
    return F.expr("url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name")


def read_lines_with_position(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_text`` with the source file, split offset and a ``serial`` consecutive per split."""
    return spark.read.text(_require_path(path)).select(
        source_file_name(),
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line_text"),
    )
