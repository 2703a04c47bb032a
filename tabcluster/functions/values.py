"""Missing-value detection and numeric parsing for dirty text.

These functions take and return SQL strings, so that a rule can be applied to hundreds of columns in one
call to Spark. None of the expressions can fail on a value, regardless of the session's ANSI setting.
"""

from collections.abc import Sequence

_NAN_TEXT = r"r'(?i)^\s*nan\s*\z'"
_DECIMAL_TEXT = r"r'^\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z'"
_CONTROL_CHARACTER = r"r'[\x00-\x08\x0E-\x1F\x7F]'"

# Without an exponent, 38 digits before the decimal point cannot overflow a 32-bit float.
_PLAIN_NUMBER = r"-?+\d{1,38}+(?:\.\d*+)?+"


def to_string_array(values: Sequence[str]) -> str:
    """Combine the values into an array of strings."""
    return f"cast(array({', '.join(f'cast({value} AS string)' for value in values)}) AS array<string>)"


def is_nan(value: str) -> str:
    """True for NaN and the string ``NaN``, ignoring case and surrounding ASCII whitespace."""
    text = f"cast({value} AS string)"
    # Most values start with a digit or a sign, and short-circuit before the regex.
    return f"(({text} < '!' OR {text} >= 'N') AND {text} RLIKE {_NAN_TEXT})"


def is_missing(value: str) -> str:
    """True for null and NaN. Empty and unparsable strings do not count as missing."""
    return f"({value} IS NULL OR {is_nan(value)})"


def to_float(value: str) -> str:
    """Cast to the nearest 32-bit float, which may be infinite or NaN; null for unparsable text."""
    return f"try_cast({value} AS float)"


def text_to_float(value: str) -> str:
    """Like ``to_float`` for unvalidated text. Rejects non-whitespace control characters, which a cast would trim."""
    return f"if(cast({value} AS string) RLIKE {_CONTROL_CHARACTER}, NULL, {to_float(value)})"


def is_number(value: str) -> str:
    """True for decimal or scientific notation that rounds to a finite 32-bit float; null for null input."""
    return f"(cast({value} AS string) RLIKE {_DECIMAL_TEXT} AND abs({to_float(value)}) < float('inf'))"


def are_numbers(values: Sequence[str]) -> str:
    """True if all of these non-null values are numbers.

    Fast path: most rows contain only plain decimals, which one regex over the joined values validates without parsing.
    """
    texts = to_string_array(values)
    all_plain = rf"concat_ws('|', {texts}, '') RLIKE r'^(?:{_PLAIN_NUMBER}\|){{{len(values)}}}+\z'"
    return f"({all_plain} OR forall({texts}, text -> {is_number('text')}))"


def to_number(value: str) -> str:
    """Parse a number as a 32-bit float and widen it to a double; null for anything else."""
    return f"if({is_number(value)}, double({to_float(value)}), NULL)"
