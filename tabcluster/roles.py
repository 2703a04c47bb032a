"""Column roles for selecting features from a raw table."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

MAX_MISSING_RATIO = 0.5


@dataclass(frozen=True)
class ColumnRoles:
    """Configuration of ignored and categorical columns; all other columns are treated as numeric.

    If ``numeric`` is set, columns that are neither numeric nor categorical are ignored instead.
    A column is excluded if its fraction of missing values is strictly greater than ``max_missing_share``.
    """

    ignored: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    max_missing_share: float = MAX_MISSING_RATIO
    numeric: tuple[str, ...] | None = None

    def with_categories(self, *names: str) -> "ColumnRoles":
        """Return a copy with ``names`` added to the categorical columns and removed from the ignored columns."""
        ignored = tuple(name for name in self.ignored if name not in names)
        return replace(
            self,
            ignored=ignored,
            categorical=tuple(dict.fromkeys([*self.categorical, *names])),
        )

    def candidates(self, columns: Iterable[str]) -> list[str]:
        """Return the candidate feature columns in their original order."""
        if self.numeric is not None:
            columns, declared = list(columns), {*self.numeric, *self.categorical}
            if unknown := declared.difference(columns):
                raise ValueError(f"unknown columns: {', '.join(sorted(unknown))}")
            columns = [name for name in columns if name in declared]
        ignored = {name.lower() for name in self.ignored}
        return [name for name in columns if name.lower() not in ignored]
