"""The table storage interface used by jobs, and helpers for validating table names."""

import hashlib
import re
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

DATASETS_NAMESPACE = "data"
EXPERIMENTS_NAMESPACE = "experiments"
GRAPHS_NAMESPACE = "graphs"
QUARANTINE_NAMESPACE = "quarantine"
REPORTS_NAMESPACE = "reports"

IDENTIFIER_PATTERN = "[A-Za-z_][A-Za-z0-9_]*"

# File systems limit file names to about 255 bytes.
MAX_FOLDER_NAME_LENGTH = 200


def normalize_identifier(name: str) -> str:
    """The lower-cased name. Anything but a plain identifier is refused, as names end up in SQL and paths."""
    if not isinstance(name, str) or not re.fullmatch(IDENTIFIER_PATTERN, name):
        raise ValueError(
            f"{name!r} is not a plain identifier: use ASCII letters, digits and underscores"
        )
    return name.lower()


def to_folder_name(name: str) -> str:
    """Normalize an identifier for use as a folder name. Long names are truncated and end in a hash of the full name."""
    name = normalize_identifier(name)
    return (
        name
        if len(name) <= MAX_FOLDER_NAME_LENGTH
        else f"{name[:100]}-{hashlib.sha256(name.encode()).hexdigest()}"
    )


def qualify_table_name(namespace: str, name: str) -> str:
    """Validate both identifiers and return the qualified name ``namespace.name``."""
    return f"{normalize_identifier(namespace)}.{normalize_identifier(name)}"


class TableStore(Protocol):
    """Storage for namespaced tables, implemented by the Parquet ``Warehouse`` and the relational ``Database``."""

    spark: SparkSession

    def exists(self, namespace: str, name: str) -> bool:
        """Return whether the table exists and has been fully written."""

    def read(self, namespace: str, name: str) -> DataFrame:
        """Read the table. Raise ``LookupError`` if it does not exist."""

    def replace(self, namespace: str, name: str, frame: DataFrame) -> None:
        """Replace the table's schema and data, creating the namespace if needed."""
