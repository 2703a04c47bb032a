"""Drop the columns and rows that clustering cannot use, and report why each row was rejected."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcluster.functions.columns import (
    count_where,
    quote_identifier,
    require_columns,
    string_array_literal,
)
from tabcluster.functions.values import (
    are_numbers,
    to_string_array,
    is_missing,
    is_number,
    text_to_float,
)
from tabcluster.roles import MAX_MISSING_RATIO, ColumnRoles


@dataclass(frozen=True)
class MissingCounts:
    """A table's row count and the number of missing values in each column."""

    rows: int
    missing: dict[str, int]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "MissingCounts":
        """Count the missing values in all ``columns`` in a single pass."""
        count_exprs = [
            count_where(is_missing(quote_identifier(name))) for name in columns
        ]
        n_rows, *missing_counts = df.selectExpr("count(1)", *count_exprs).collect()[0]
        return cls(n_rows, dict(zip(columns, missing_counts, strict=True)))

    def dense(self, threshold: float) -> list[str]:
        """Return the columns whose missing ratio is at most ``threshold``, or all columns if the table is empty."""
        return [
            name
            for name, count in self.missing.items()
            if count / max(self.rows, 1) <= threshold
        ]

    def sparse(self, threshold: float) -> list[str]:
        """Return the columns whose missing ratio is strictly above ``threshold``."""
        dense_columns = set(self.dense(threshold))
        return [name for name in self.missing if name not in dense_columns]


def drop_listed_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns, ignoring any that do not exist."""
    return df.drop(*names)


def drop_sparse_columns(
    df: DataFrame, threshold: float = MAX_MISSING_RATIO, carry: Sequence[str] = ()
) -> DataFrame:
    """Drop columns whose missing ratio is strictly above ``threshold``, except the passthrough columns in ``carry``."""
    counts = MissingCounts.of(df, [name for name in df.columns if name not in carry])
    return df.drop(*counts.sparse(threshold))


def drop_incomplete_rows(df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Drop rows with a null or floating-point NaN in any column not in ``carry``. The string ``NaN`` is kept."""
    return df.dropna(
        subset=[quote_identifier(name) for name in df.columns if name not in carry]
    )


def clean_table(
    df: DataFrame, roles: ColumnRoles, carry: Sequence[str] = ()
) -> DataFrame:
    """Drop ignored columns, then sparse columns, then incomplete rows. Values are not modified."""
    pruned_df = drop_listed_columns(
        df, [name for name in roles.ignored if name not in carry]
    )
    return drop_incomplete_rows(
        drop_sparse_columns(pruned_df, roles.max_missing_share, carry), carry
    )


def cast_to_float(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the named columns to 32-bit floats, replacing the originals. Unparseable strings become null."""
    require_columns(df, columns)
    return df.withColumns(
        {name: F.expr(text_to_float(quote_identifier(name))) for name in columns}
    )


def is_complete(columns: Sequence[str]) -> str:
    """Return a SQL predicate that is true when none of the columns is null."""
    return " AND ".join(
        ["true", *(f"{quote_identifier(name)} IS NOT NULL" for name in columns)]
    )


@dataclass(frozen=True)
class RowRule:
    """A row validation rule: all ``columns`` must be non-null, and all but the ``categorical`` ones must be numeric."""

    columns: Sequence[str]
    categorical: Sequence[str]

    @classmethod
    def fit(cls, df: DataFrame, roles: ColumnRoles) -> "RowRule":
        """Build a rule over the columns that are neither ignored nor sparse."""
        return cls.from_counts(
            MissingCounts.of(df, roles.candidates(df.columns)), roles
        )

    @classmethod
    def from_counts(cls, counts: MissingCounts, roles: ColumnRoles) -> "RowRule":
        """Build the same rule as ``fit`` from precomputed missing-value counts."""
        dense_columns = counts.dense(roles.max_missing_share)
        return cls(
            dense_columns, [name for name in roles.categorical if name in dense_columns]
        )

    @property
    def numeric(self) -> list[str]:
        """The columns that must be numeric, in table order."""
        return [name for name in self.columns if name not in self.categorical]

    @property
    def condition(self) -> str:
        """A SQL predicate that is true for valid rows and false for all others."""
        return f"{is_complete(self.columns)} AND {are_numbers([quote_identifier(name) for name in self.numeric])}"

    def accepts(self) -> Column:
        """Return ``condition`` as a Column expression."""
        return F.expr(self.condition)

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the rejected rows in full, with the ``reason`` and the first failing ``column_name`` and ``raw_value``.

        The reason is ``incomplete`` if a value is null, otherwise ``invalid`` for a non-numeric value.
        """
        values = to_string_array([quote_identifier(name) for name in self.columns])
        numeric_flags = (
            f"array({', '.join(str(name in self.numeric) for name in self.columns)})"
        )
        null_flags = f"transform({values}, text -> text IS NULL)"
        invalid_flags = f"zip_with({values}, {numeric_flags}, (text, is_numeric) -> is_numeric AND NOT {is_number('text')})"
        first_error_index = f"int(array_position(if({is_complete(self.columns)}, {invalid_flags}, {null_flags}), true)) - 1"
        rejected_df = df.where(~self.accepts()).withColumn(
            "fault", F.expr(first_error_index)
        )
        return rejected_df.selectExpr(
            "* EXCEPT (fault)",
            f"if({values}[fault] IS NULL, 'incomplete', 'invalid') AS reason",
            f"{string_array_literal(self.columns)}[fault] AS column_name",
            f"{values}[fault] AS raw_value",
        )

    def require_valid(self, df: DataFrame) -> None:
        """Raise ``ValueError`` if a complete row has anything other than a finite number in a numeric column."""
        complete_df = df.where(is_complete(self.columns))
        invalid_row = (
            self.rejected(complete_df).select("column_name", "raw_value").first()
        )
        if invalid_row is not None:
            raise ValueError(
                f"column {invalid_row.column_name} holds {invalid_row.raw_value!r}, which is no finite number"
            )
