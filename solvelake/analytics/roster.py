"""Select the roster users for an enrichment run and find those not yet fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from solvelake.functions.text import is_header_line, strip_space
from solvelake.operators.ranking import with_row_number
from solvelake.sources.tables import SOLVED_COLUMNS


def clean_usernames(df: DataFrame) -> DataFrame:
    """Trim `username` and drop rows where it is null or blank. Duplicates are preserved."""
    return df.withColumn("username", strip_space("username")).filter(
        col("username") != ""
    )


def slice_roster(
    roster: DataFrame, start: int = 0, count: int | None = None
) -> DataFrame:
    """Return up to `count` roster rows from offset `start` (0-based, in `line_no` order), with cleaned usernames.

    Slicing happens before cleaning, so blank usernames still occupy positions and consecutive slices
    never overlap. If `count` is omitted or exceeds the remaining rows, the slice runs to the end.
    """
    if start < 0 or (count is not None and count < 0):
        raise ValueError("A roster slice needs a start and a count of 0 or more.")
    numbered = with_row_number(roster.select("line_no", "username"), ["line_no"])
    numbered = numbered.select(
        (col("position") - 1).alias("position"), "line_no", "username"
    )
    numbered = numbered.filter(col("position") >= start)
    return clean_usernames(
        numbered if count is None else numbered.filter(col("position") < start + count)
    )


def pending_users(roster: DataFrame, solved_stats: DataFrame) -> DataFrame:
    """Return roster usernames that have no row in `solved_stats` yet, each with its first line number."""
    roster_users = (
        clean_usernames(roster)
        .groupBy("username")
        .agg(F.min("line_no").alias("first_line_no"))
    )
    processed_users = (
        solved_stats.filter(~is_header_line(SOLVED_COLUMNS))
        .select("username")
        .distinct()
    )
    return roster_users.join(processed_users, "username", "left_anti")
