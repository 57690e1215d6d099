"""Predefined queries: functions of (spark, data_dir) that run one job or analysis on the input tables.

Queries that write output use a new directory under `spark.checkpoint.dir`. Most modules have a
companion `_sql` module with equivalent DuckDB SQL, which the tests use as the reference implementation.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from solvelake.plans import (
    activity,
    audience,
    contests,
    discussions,
    ingest,
    merges,
    models,
    problems,
    reports,
    streams,
    views,
)

_MODULES = (
    ingest,
    reports,
    merges,
    views,
    problems,
    discussions,
    activity,
    contests,
    audience,
    streams,
    models,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all predefined queries, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
