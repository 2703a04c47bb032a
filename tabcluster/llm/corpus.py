"""Shared conventions for corpus operators: document columns, the definition of a word, and column passthrough."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    """Return the document ID column as a bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    """Return the document text column as a string."""
    return F.col("text").cast("string").alias("text")


def valid_text() -> Column:
    """Return the text with invalid UTF-8 converted to replacement characters, for operators that decode it."""
    return F.make_valid_utf8(text()).alias("text")


def word_count(texts: Column) -> Column:
    """Count the words in each text; 0 for null."""
    return F.coalesce(F.regexp_count(texts, F.lit(WORD)), F.lit(0)).cast("bigint")


def byte_count(texts: Column) -> Column:
    """Count the UTF-8 bytes in each text; 0 for null."""
    return F.coalesce(F.octet_length(texts), F.lit(0)).cast("bigint")


def storage_order() -> Column:
    """Return a sort key for the stored row order across numbered files, regardless of Spark's read order."""
    file_name = F.substring_index(F.input_file_name(), "/", -1)
    return F.struct(
        F.length(file_name),
        file_name,
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    )


def alias_input_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Add an operator's working columns, and alias the input columns to avoid name collisions."""
    aliases = [f"given_{index}" for index in range(len(df.columns))]
    return df.select("*", *working_cols.values()).toDF(*aliases, *working_cols)


def restore_input_columns(
    df: DataFrame, input_cols: Sequence[str], *result_cols: str
) -> DataFrame:
    """Undo ``alias_input_columns`` and append ``result_cols``, replacing any input columns of the same name."""
    columns = {
        name.lower(): F.col(f"given_{index}").alias(name)
        for index, name in enumerate(input_cols)
    }
    return df.select(*(columns | {name: F.col(name) for name in result_cols}).values())
