"""The word count job."""

from pyspark.sql import DataFrame, SparkSession

from tabcluster.operators.words import count_words
from tabcluster.sources.delimited import read_lines


def word_count(spark: SparkSession, path: str) -> DataFrame:
    """Count the occurrences of each space-separated word in the text files at ``path``."""
    return count_words(read_lines(spark, path))
