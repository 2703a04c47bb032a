"""Splitting text into lines and words."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_lines(text: Column) -> Column:
    """Split text into lines on LF, CRLF or CR. A trailing line terminator does not add an empty line."""
    # Splitting on a literal character is several times faster than on a regex, and most texts need no regex.
    normalised = F.when(
        text.contains("\r"), F.regexp_replace(text, r"\r\n?", "\n")
    ).otherwise(text)
    trimmed = F.when(
        text.endswith("\n") | text.endswith("\r"),
        F.regexp_replace(normalised, r"\n\z", ""),
    ).otherwise(normalised)
    return F.when(text != "", F.split(trimmed, "\n"))


def split_words(line: Column) -> Column:
    """Split a line on single spaces, preserving empty tokens, case and punctuation."""
    return F.split(line, " ")
