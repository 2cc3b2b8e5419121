"""Predicates and normalization helpers for manually entered text and null values."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    translate,
    upper,
    when,
)

ColumnOrName = Column | str

# `$` would also match before a trailing newline, hence \A and \z.
_ALL_DIGITS = r"\A[0-9]+\z"
_EDGE_WHITE_SPACE = r"(?U)\A\s++|(?<!\s)\s++\z"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def all_present(*columns: str) -> Column:
    """True where all the columns are non-null. Unlike `dropna`, this supports predicate pushdown."""
    return reduce(and_, map(isnotnull, columns))


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced expression tree that scales to thousands of conditions."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    return any_of(conditions[: len(conditions) // 2]) | any_of(
        conditions[len(conditions) // 2 :]
    )


def is_digits(text: ColumnOrName) -> Column:
    """True for a non-empty string containing only ASCII digits."""
    return as_column(text).rlike(_ALL_DIGITS)


def digits_or_null(text: ColumnOrName) -> Column:
    """Return the string unchanged if it is all digits, otherwise null."""
    return when(is_digits(text), as_column(text))


def digits_as_number(text: ColumnOrName) -> Column:
    """Cast an all-digit string to bigint ('007' becomes 7); null for any other string or on overflow."""
    return digits_or_null(text).try_cast("bigint")


def normalize_digits(text: ColumnOrName) -> Column:
    """Strip leading zeros from an all-digit string so equal numbers of any length match; null for any other string."""
    return regexp_replace(digits_or_null(text), r"\A0+(?=.)", "")


def as_text(value: ColumnOrName) -> Column:
    """Cast an id, date or decimal to a string."""
    return as_column(value).cast("string")


def equals_ignoring_case(text: ColumnOrName, value: str) -> Column:
    """Check equality ignoring case, but not accents or spaces; null for null input."""
    return lower(text) == value.lower()


def contains_ignoring_case(text: ColumnOrName, substring: str) -> Column:
    """Check for a substring ignoring case; null for null input."""
    return lower(text).contains(substring.lower())


def upper_stripped(text: ColumnOrName) -> Column:
    """Uppercase and strip leading and trailing whitespace. Unlike `trim`, this also strips tabs and newlines."""
    return upper(regexp_replace(text, _EDGE_WHITE_SPACE, ""))


def remove_chars(text: ColumnOrName, characters: str) -> Column:
    """Remove all occurrences of the given characters."""
    return translate(text, characters, "")
