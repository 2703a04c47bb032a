"""Detect malformed lines in tab-separated files that permissive parsing would silently corrupt."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabcluster.operators.joins import join_lookup
from tabcluster.sources.scratch import checkpoint

# Maps each verdict for lines after the header to its count column in the summary.
VERDICT_COUNTS = {
    "blank": "blank_lines",
    "header_copy": "header_copies",
    "unclosed": "unclosed_lines",
    "short": "short_lines",
    "long": "long_lines",
    "good": "good_lines",
}

_QUOTED_START_OF_FIELD = '"(?<![^\t]")[^"]*+"'


def number_lines(positioned_df: DataFrame) -> DataFrame:
    """Convert the output of ``read_lines_with_position`` to ``file_name``, 1-based ``line_no`` and ``line_text``.

    Avoids processing a whole file in one task: a checkpoint fixes the serial numbers within each input split,
    which are then offset by the line counts of the preceding splits.
    """
    split_keys = ["file_path", "split_start"]
    lines_df = checkpoint(positioned_df)
    splits_df = lines_df.groupBy(*split_keys).agg(
        F.count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets_df = splits_df.select(
        *split_keys, (last_line_no - F.col("last_serial")).alias("line_offset")
    )
    return join_lookup(lines_df, offsets_df, split_keys).selectExpr(
        "file_name", "serial + line_offset AS line_no", "line_text"
    )


def classify_lines(lines_df: DataFrame, header: Sequence[str]) -> DataFrame:
    """Add a ``verdict`` to rows of ``file_name``, ``line_no`` and ``line_text``, given the expected header."""
    text = F.col("line_text")
    masked_text = F.col("bare")
    n_fields = (
        F.octet_length(masked_text)
        - F.octet_length(F.replace(masked_text, F.lit("\t")))
        + 1
    )
    verdict = (
        F.when(F.col("line_no") == 1, "header")
        .when(text.rlike(r"^\s*+\z"), "blank")
        .when(text == "\t".join(header), "header_copy")
        .when(masked_text.startswith('"') | masked_text.contains('\t"'), "unclosed")
        .when(n_fields < len(header), "short")
        .when(n_fields > len(header), "long")
        .otherwise("good")
    )
    # Once quoted sections are masked, every tab is a delimiter and any quote that starts a field is unclosed.
    mask_expr = F.when(
        text.contains('"'), F.regexp_replace(text, _QUOTED_START_OF_FIELD, "q")
    ).otherwise(text)
    return (
        lines_df.withColumn("bare", mask_expr)
        .withColumn("verdict", verdict)
        .drop("bare")
    )


def filter_malformed_lines(classified_df: DataFrame) -> DataFrame:
    """Return the malformed lines that need manual review, each with its ``reason``."""
    malformed_df = classified_df.where(
        ~F.col("verdict").isin("header", "blank", "good")
    )
    return malformed_df.select(
        "file_name", "line_no", F.col("verdict").alias("reason"), "line_text"
    )


def count_verdicts_by_file(classified_df: DataFrame) -> DataFrame:
    """Return one row per file with the line count for each verdict."""
    counts = [
        F.expr(f"count_if(verdict = '{verdict}') AS {name}")
        for verdict, name in VERDICT_COUNTS.items()
    ]
    return classified_df.groupBy("file_name").agg(*counts)
