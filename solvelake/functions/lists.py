"""Expressions for array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, get, sort_array, transform


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it repeatedly."""
    return transform(array(value), func)[0]


def distinct_structs(entries: Column) -> Column:
    """Sort and deduplicate an array of structs, dropping nulls. Spark's `array_distinct` is quadratic on structs."""

    def drop_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, index: ~entry.eqNullSafe(get(sorted_entries, index - 1)),
        )

    return evaluate_once(sort_array(entries), drop_adjacent_duplicates)


def first_where(entries: Column, field: str, value: Column | str) -> Column:
    """Return the first struct in the array whose `field` equals `value`, or null if none matches."""
    return get(entries, (array_position(entries[field], value) - 1).cast("int"))
