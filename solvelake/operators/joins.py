"""Join helpers for large tables and skewed left-side join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from solvelake.functions.text import all_of


def with_merge_join_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for the next join of `df`. Use for tables that scale with the user count.

    Spark estimates table size from compressed files, so it could otherwise collect a table to the
    driver whose in-memory size is twenty times the broadcast threshold.
    """
    return df.hint("merge")


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    where: Column | bool = True,
) -> DataFrame:
    """Join `df` to `lookup_df` on `keys` and the `where` condition, allowing skewed keys to be split.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle. A `lookup_df` just aggregated by `keys` would reuse that partitioning and prevent the
    split. Null-safe equality hashes differently, which forces a new shuffle on both sides. Spark
    still broadcasts `lookup_df` if its measured size is small enough.
    """
    if not match_nulls:
        lookup_df = lookup_df.filter(all_of(col(key).isNotNull() for key in keys))
    aliases = {key: f"_lookup_{key}" for key in keys}
    keys_match = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), keys_match & where, how).drop(
        *aliases.values()
    )
