"""Column functions for cleaning scraped or manually entered text and strictly parsing numbers."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, lit, lower, struct, when

# The characters with the Unicode property White_Space.
UNICODE_WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_INTEGER_PATTERN = r"\A\s*+[+-]?[0-9]++\s*+\z"
_DECIMAL_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)


def as_column(col: Column | str) -> Column:
    """Convert a column name to a Column, as Spark's built-in functions do."""
    return F.col(col) if isinstance(col, str) else col


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with AND. Returns true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with OR. Returns false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def strip_space(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace. Spark's `trim` only removes ASCII spaces."""
    return btrim(as_column(text), lit(UNICODE_WHITESPACE))


def whole_number(text: Column | str, data_type: str = "int") -> Column:
    """Parse an integer string as `data_type`, returning null if it is invalid or overflows.

    Accepts ASCII digits with an optional sign and surrounding whitespace:
    ' 7 ', '+7' and '007' parse to 7; '7.0' and '1,204' return null.
    """
    text = as_column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def sum_integer_strings(*cols: Column | str) -> Column:
    """Sum integer strings as a bigint, returning null if any of them is not a valid int."""
    return reduce(operator.add, (whole_number(col).cast("bigint") for col in cols))


def is_decimal_number(text: Column | str) -> Column:
    """Check whether `text` is a number of any magnitude, with an optional fraction and exponent."""
    return as_column(text).rlike(_DECIMAL_PATTERN)


def decimal_number(text: Column | str) -> Column:
    """Parse a decimal string as a double, or null if invalid. A plain cast would also accept 'NaN' and '1d'."""
    return when(is_decimal_number(text), as_column(text).try_cast("double"))


def decimal_sort_key(text: Column | str) -> Column:
    """Build a numeric sort key for a decimal string, or null if it is invalid.

    The key also distinguishes integers of up to 38 digits that round to the same double.
    """
    value = decimal_number(text)
    exact_value = when(F.abs(value) >= 2**53, as_column(text).try_cast("decimal(38)"))
    return when(
        value.isNotNull(), struct(value.alias("value"), exact_value.alias("digits"))
    )


def is_nonzero_number(text: Column | str) -> Column:
    """Check whether a decimal string is nonzero, even if it would underflow a double."""
    return as_column(text).rlike(r"\A[^eE1-9]*+[1-9]")


def is_boolean_string(text: Column | str) -> Column:
    """Check whether `text` is 'true' or 'false', ignoring case."""
    return lower(text).isin("true", "false")


def is_header_line(columns: Iterable[str]) -> Column:
    """Check whether every value in a row equals its column name, ignoring case. Never returns null.

    These rows appear when every append to a CSV file writes the header again.
    """
    return all_of(lower(name).eqNullSafe(name.lower()) for name in columns)
