"""Extract per-user solved counts and language counts from stored responses.

Throughout this module, missing keys fall back to a default while explicit nulls are preserved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, struct, transform, when

from solvelake.analytics.roster import clean_usernames
from solvelake.functions import documents
from solvelake.functions.lists import first_where
from solvelake.operators.joins import lookup, with_merge_join_hint
from solvelake.sources.responses import (
    DOCUMENT_COLUMN,
    OK,
    RECENCY_COLUMNS,
    parse_ok_responses,
    payload,
)
from solvelake.sources.tables import (
    ACCEPTED_COUNT_COLUMNS,
    DIFFICULTIES,
    SOLVED_COUNT_COLUMNS,
    TRIED_COUNT_COLUMNS,
)

UNKNOWN_LANGUAGE = "Unknown"
LANGUAGE_LIST_PATH = "matchedUser.languageProblemCount"


def with_solved_counts(
    decoded_responses: DataFrame, default: int | None = 0
) -> DataFrame:
    """Add the six count columns to decoded 'profile' responses, using the first entry for each difficulty."""
    columns_by_field = {
        "totalSubmissionNum": TRIED_COUNT_COLUMNS,
        "acSubmissionNum": ACCEPTED_COUNT_COLUMNS,
    }
    fields_ddl = ", ".join(
        f"{field}: array<struct<difficulty:string, count:variant>>"
        for field in columns_by_field
    )
    stats = when(
        col("status") == OK,
        payload("profile", "matchedUser.submitStats", f"struct<{fields_ddl}>"),
    )
    entries = {
        name: first_where(col("_stats")[field], "difficulty", level)
        for field, names in columns_by_field.items()
        for name, level in zip(names, DIFFICULTIES)
    }
    counts = {
        name: documents.value_or_default(entry["count"], "int", default)
        for name, entry in entries.items()
    }
    return (
        decoded_responses.withColumn("_stats", stats).withColumns(counts).drop("_stats")
    )


def language_entries() -> Column:
    """Return the array of (languageName, problemsSolved) structs from a decoded 'languages' response."""
    return transform(
        payload(
            "languages",
            LANGUAGE_LIST_PATH,
            "array<struct<languageName:variant, problemsSolved:variant>>",
        ),
        lambda entry: struct(
            documents.value_or_default(
                entry["languageName"], "string", UNKNOWN_LANGUAGE
            ).alias("languageName"),
            documents.value_or_default(entry["problemsSolved"], "int", 0).alias(
                "problemsSolved"
            ),
        ),
    )


def explode_languages(df: DataFrame, key_column: str) -> DataFrame:
    """Explode `languages` into one row per entry, with `key_column`, a 1-based `entry_no` and `username`."""
    entries = df.select(key_column, "username", posexplode("languages"))
    return entries.select(
        key_column, (col("pos") + 1).alias("entry_no"), "username", "col.*"
    )


def get_latest_user_stats(responses: DataFrame) -> DataFrame:
    """Return the stats from each user's latest successful 'profile' and 'languages' responses.

    `counts` is null if there is no successful profile response. `skipped` flags accounts whose
    language response has an explicit null for the user or the language list. These accounts are
    unknown to the service and produce no solved or language rows.
    """
    is_profile = col("kind") == "profile"
    counts = struct(*SOLVED_COUNT_COLUMNS)
    is_skipped = documents.is_explicit_null(
        DOCUMENT_COLUMN, "data.matchedUser"
    ) | documents.is_explicit_null(DOCUMENT_COLUMN, f"data.{LANGUAGE_LIST_PATH}")
    extracted = with_solved_counts(
        parse_ok_responses(responses, "profile", "languages")
    ).select(
        col("request_key").alias("username"),
        when(is_profile, struct(*RECENCY_COLUMNS, counts.alias("counts"))).alias(
            "profile"
        ),
        when(
            ~is_profile,
            struct(
                *RECENCY_COLUMNS,
                language_entries().alias("languages"),
                is_skipped.alias("skipped"),
            ),
        ).alias("usage"),
    )
    latest = extracted.groupBy("username").agg(
        F.max("profile").alias("profile"), F.max("usage").alias("usage")
    )
    return latest.select(
        "username", "profile.counts", "usage.languages", "usage.skipped"
    )


def enrich_roster(roster: DataFrame, user_stats: DataFrame) -> DataFrame:
    """Left-join roster rows that have a non-blank username to the output of `get_latest_user_stats`."""
    return lookup(
        clean_usernames(roster), with_merge_join_hint(user_stats), ["username"]
    ).fillna(False, ["skipped"])


def solved_rows(enriched: DataFrame) -> DataFrame:
    """Return solved counts for each enriched roster row that is not skipped.

    Failed fetches are zero-filled; `fetched` distinguishes them from users with no activity.
    """
    is_fetched = col("counts").isNotNull()
    counts = (
        when(is_fetched, col("counts")[name]).otherwise(0).alias(name)
        for name in SOLVED_COUNT_COLUMNS
    )
    return enriched.filter(~col("skipped")).select(
        "line_no", "username", *counts, is_fetched.alias("fetched")
    )


def language_rows(enriched: DataFrame) -> DataFrame:
    """Explode each enriched roster row into one row per language entry."""
    return explode_languages(enriched, "line_no")
