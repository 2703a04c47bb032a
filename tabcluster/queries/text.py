"""Tokenization and word frequency queries for packaging texts and documents."""

from pyspark.sql import DataFrame, SparkSession

from tabcluster.operators.sketches import frequent_values
from tabcluster.operators.words import explode_lines, explode_words
from tabcluster.queries.inputs import read_table


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the packaging texts into one row per word, keeping empty tokens."""
    return explode_words(
        explode_lines(read_table(spark, data_dir, "label_texts"), "body", ["text_id"])
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that make up at least 0.1% of all document tokens, without counting the full vocabulary."""
    words = explode_words(
        explode_lines(read_table(spark, data_dir, "documents"), "text")
    )
    return frequent_values(words, "word").withColumnRenamed("total", "total_words")
