"""Merge jobs that maintain one current row per key in the users, solved and language tables.

Each table is seeded once from its append-only history. A merge writes only changed rows and
returns a change log. Merges are idempotent and safe to retry after an interruption.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, lit, struct, when

from solvelake.analytics.enrichment import LANGUAGE_LIST_PATH, with_solved_counts
from solvelake.analytics.leaderboard import CRAWL_ORDER_COLUMNS, parse_ranked_entries
from solvelake.analytics.roster import clean_usernames
from solvelake.functions.text import all_of, whole_number
from solvelake.operators.joins import lookup
from solvelake.operators.ranking import max_row_per_key, min_row_per_key
from solvelake.runtime import stage
from solvelake.sources.batches import MergeOnReadTable
from solvelake.sources.leaderboard_html import NOT_AVAILABLE
from solvelake.sources.responses import (
    RECENCY_COLUMNS,
    get_latest_ok_responses,
    parse_ok_responses,
    payload,
)
from solvelake.sources.tables import SOLVED_COUNT_COLUMNS, USER_COLUMNS

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
UNCHANGED = "unchanged"
KEPT = "kept"


def _join_old_and_new(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Full outer join on username, with the non-key columns in `old` and `new` structs (null if unmatched)."""
    values = struct(*(name for name in existing.columns if name != "username"))
    old = existing.select("username", values.alias("old"))
    new = incoming.select("username", values.alias("new"))
    return old.join(new, "username", "full")


def _change_type(old: Column, new: Column) -> Column:
    """Classify the change from `old` to `new`, where null means the row does not exist."""
    return (
        when(old.isNull(), INSERTED)
        .when(new.isNull(), DELETED)
        .when(new != old, UPDATED)
        .otherwise(UNCHANGED)
    )


class CurrentUsers:
    """Each user's entry from the latest crawl that contains them. Users are never deleted."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = """username string, global_rank string, display_name string, score string, country string,
                    contests_attended string, page int, crawl_no int"""
        self.table = MergeOnReadTable(spark, folder, schema, ["username"])

    def seed(self, ranked_users: DataFrame) -> None:
        """Initialize an empty table with the last roster row for each username."""
        if self.table.next_batch() == 0:
            latest_rows = max_row_per_key(
                self._named(ranked_users), ["username"], ["line_no"]
            )
            self.table.upsert(latest_rows.withColumn("crawl_no", lit(None).cast("int")))

    def merge(self, pages: DataFrame) -> DataFrame:
        """Merge crawls, in any order, and return every user with an `action`: inserted, updated or kept."""
        newest_first = [-col("crawl_no").cast("bigint"), *CRAWL_ORDER_COLUMNS]
        incoming = min_row_per_key(
            self._named(parse_ranked_entries(pages)), ["username"], newest_first
        )
        joined = _join_old_and_new(
            self.table.read(), incoming.select(*USER_COLUMNS, "crawl_no")
        )
        keep_existing = col("new").isNull() | (
            col("new.crawl_no") < col("old.crawl_no")
        )
        action = (
            when(keep_existing, KEPT)
            .when(col("old").isNull(), INSERTED)
            .otherwise(UPDATED)
        )
        merged = joined.withColumns(
            {
                "row": when(keep_existing, col("old")).otherwise(col("new")),
                "action": action,
            }
        )
        change_log = stage(merged.select("username", "row.*", "action"), "user-changes")
        self.table.upsert(change_log.filter(col("action") != KEPT))
        return change_log

    @staticmethod
    def _named(df: DataFrame) -> DataFrame:
        return clean_usernames(df).filter(col("username") != NOT_AVAILABLE)


class CurrentSolvedStats:
    """Each user's six solved counts. A failed or partial fetch never overwrites valid counts."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = ", ".join(
            ["username string", *(f"{name} int" for name in SOLVED_COUNT_COLUMNS)]
        )
        self.table = MergeOnReadTable(spark, folder, schema, ["username"])
        self.quarantine_path = f"{folder}/quarantine"

    def seed(self, solved_stats: DataFrame) -> None:
        """Initialize an empty table with each user's maximum counts, which override zeros from failed fetches.

        Rows with a null username or without six valid integer counts are written to `quarantine_path`.
        """
        if self.table.next_batch() > 0:
            return
        is_valid = col("username").isNotNull() & all_of(
            whole_number(name).isNotNull() for name in SOLVED_COUNT_COLUMNS
        )
        solved_stats.filter(~is_valid).write.mode("overwrite").parquet(
            self.quarantine_path
        )
        max_counts = (
            F.max(whole_number(name)).alias(name) for name in SOLVED_COUNT_COLUMNS
        )
        self.table.upsert(
            solved_stats.filter(is_valid).groupBy("username").agg(*max_counts)
        )

    def merge(self, responses: DataFrame) -> DataFrame:
        """Merge each user's latest profile if complete. Return all users with an `action`: inserted, updated or unchanged."""
        profiles = with_solved_counts(
            parse_ok_responses(responses, "profile"), default=None
        )
        profiles = profiles.select(
            col("request_key").alias("username"),
            *RECENCY_COLUMNS,
            *SOLVED_COUNT_COLUMNS,
        )
        joined = _join_old_and_new(
            self.table.read(),
            max_row_per_key(profiles, ["username"], RECENCY_COLUMNS).dropna(),
        )
        merged_row = coalesce("new", "old")
        merged = joined.withColumns(
            {"row": merged_row, "action": _change_type(col("old"), merged_row)}
        )
        change_log = stage(
            merged.select("username", "row.*", "action"), "solved-changes"
        )
        self.table.upsert(change_log.filter(col("action") != UNCHANGED))
        return change_log


class CurrentLanguageStats:
    """Problems solved per user and language. Refetching a user replaces their entire set of languages."""

    _KEYS = ["username", "languagename"]

    def __init__(self, spark: SparkSession, folder: str):
        self.table = MergeOnReadTable(
            spark,
            folder,
            "username string, languagename string, problemssolved int",
            self._KEYS,
        )

    def seed(self, language_stats: DataFrame) -> None:
        """Initialize an empty table with the maximum valid integer count per user and language."""
        if self.table.next_batch() == 0:
            max_solved = F.max(whole_number("problemssolved")).alias("problemssolved")
            self.table.upsert(
                language_stats.groupBy(self._KEYS).agg(max_solved).dropna()
            )

    def merge(self, responses: DataFrame) -> DataFrame:
        """Merge the latest language lists and return `old_solved`, `new_solved` and `action` per user and language.

        An empty list deletes all of a user's languages; a response without a list changes nothing.
        """
        language_lists = get_latest_ok_responses(
            responses,
            "languages",
            {"entries": payload("languages", LANGUAGE_LIST_PATH)},
        )
        language_lists = stage(
            language_lists.dropna().toDF("username", "entries"), "language-lists"
        )
        incoming = (
            language_lists.select("username", inline("entries"))
            .toDF(*self._KEYS, "solved")
            .dropna()
        )
        incoming = incoming.groupBy(self._KEYS).agg(
            F.max("solved").alias("fresh_solved")
        )
        existing = self.table.read().withColumnRenamed("problemssolved", "old_solved")
        existing = lookup(
            existing,
            language_lists.select("username", lit(True).alias("refreshed")),
            ["username"],
        )

        old = col("old_solved")
        new = col("new_solved")
        joined = existing.join(incoming, self._KEYS, "full").select(
            *self._KEYS,
            old,
            coalesce("fresh_solved", when(col("refreshed").isNull(), old)).alias(
                "new_solved"
            ),
        )
        change_log = stage(
            joined.withColumn("action", _change_type(old, new)), "language-changes"
        )
        changed_rows = change_log.filter(col("action") != UNCHANGED).withColumn(
            "problemssolved", new
        )
        self.table.upsert(changed_rows, delete_if=col("action") == DELETED)
        return change_log
