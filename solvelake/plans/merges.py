"""Queries that merge new pages and responses into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solvelake.jobs import history, merge
from solvelake.jobs.catalogue import SavedCatalogue
from solvelake.runtime import new_staging_path
from solvelake.sources.tables import split_by_arrival, read_for_parsing, read_table


def users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the crawls into the users table, keeping one current row per user."""
    users_table = merge.CurrentUsers(spark, new_staging_path(spark, "current-users"))
    users_table.seed(read_table(spark, data_dir, "ranked_users"))
    return users_table.merge(read_for_parsing(spark, data_dir, "leaderboard_pages"))


def solved_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the solved stats to one row per user and upsert the latest counts."""
    solved_table = merge.CurrentSolvedStats(
        spark, new_staging_path(spark, "current-solved")
    )
    solved_table.seed(read_table(spark, data_dir, "solved_stats"))
    return solved_table.merge(read_for_parsing(spark, data_dir, "api_responses"))


def language_stats_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored language stats of each refetched user and return the change log."""
    languages_table = merge.CurrentLanguageStats(
        spark, new_staging_path(spark, "current-languages")
    )
    languages_table.seed(read_table(spark, data_dir, "language_stats"))
    return languages_table.merge(read_table(spark, data_dir, "api_responses"))


def submission_history_merge(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Merge the overlapping submission lists from repeated fetches into a persistent history."""
    return _merge_in_batches(
        spark,
        data_dir,
        history.SubmissionHistory(spark, new_staging_path(spark, "history")),
        batches,
    )


def profile_change_history(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Build an SCD Type 2 history of each user's country, company and school from repeated profile fetches."""
    return _merge_in_batches(
        spark,
        data_dir,
        history.ProfileHistory(spark, new_staging_path(spark, "history")),
        batches,
    )


def catalogue_from_responses(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Build the problem catalogue from the saved list pages, problem details and daily challenges."""
    return _merge_in_batches(
        spark,
        data_dir,
        SavedCatalogue(spark, new_staging_path(spark, "catalogue")),
        batches,
    )


def _merge_in_batches(
    spark: SparkSession,
    data_dir: str,
    table: history.SubmissionHistory | history.ProfileHistory | SavedCatalogue,
    batches: int,
) -> DataFrame:
    for batch_df in split_by_arrival(
        read_table(spark, data_dir, "api_responses"), "api_responses", batches
    ):
        table.merge(batch_df)
    return table.read()
