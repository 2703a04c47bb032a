"""Word counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcluster.functions.columns import column, quote_identifier
from tabcluster.functions.text import split_lines, split_words
from tabcluster.operators.encoding import count_by_key


def explode_lines(
    df: DataFrame, text_col: str, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode each text into one row per ``line``. Null and empty texts produce no rows."""
    return df.select(
        *map(quote_identifier, passthrough_cols),
        F.explode(split_lines(column(text_col))).alias("line")
    )


def explode_words(lines_df: DataFrame) -> DataFrame:
    """Explode each ``line`` into one row per ``word``. An empty line produces one empty word."""
    return lines_df.withColumn("word", F.explode(split_words(F.col("line")))).drop(
        "line"
    )


def count_words(lines_df: DataFrame) -> DataFrame:
    """Return the ``count`` of each distinct ``word`` in a batch or streaming DataFrame of lines."""
    return count_by_key(explode_words(lines_df), ["word"])
