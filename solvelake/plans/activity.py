"""Per-user practice activity queries, computed from the submission log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solvelake.analytics import activity
from solvelake.runtime import new_staging_path
from solvelake.sources.tables import read_table, read_tables
from solvelake.sources.warehouse import Warehouse

_PRACTICE_TABLES = ("user_profiles", "submissions", "problems")


def profile_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's nested profile document from the base tables."""
    return activity.build_profile_documents(
        *read_tables(spark, data_dir, *_PRACTICE_TABLES)
    )


def submit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct problems and submissions, total and accepted, per user and difficulty."""
    return activity.compute_submit_stats(
        *read_tables(spark, data_dir, *_PRACTICE_TABLES)
    )


def question_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, failed and untouched problems per user and difficulty."""
    return activity.question_progress(*read_tables(spark, data_dir, *_PRACTICE_TABLES))


def beats_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of all users who solved fewer problems, per user and difficulty."""
    return activity.beats_percentage(*read_tables(spark, data_dir, *_PRACTICE_TABLES))


def language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count solved problems per user and language."""
    return activity.count_solved_by_language(read_table(spark, data_dir, "submissions"))


def skill_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count solved problems per user, tier and topic tag."""
    return activity.compute_skill_stats(
        *read_tables(spark, data_dir, "submissions", "problems")
    )


def submission_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write submission counts per user and UTC day as a long-format table and as calendar text; return the table."""
    warehouse = Warehouse(spark, new_staging_path(spark, "calendars"))
    daily_counts_df = warehouse.replace(
        "calendar_days",
        activity.build_submission_calendar(read_table(spark, data_dir, "submissions")),
    )
    warehouse.replace("calendar_texts", activity.calendar_texts(daily_counts_df))
    return daily_counts_df


def year_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active days, longest streak, daily-challenge badges and active years per user and year."""
    return activity.year_calendar(
        *read_tables(spark, data_dir, "submissions", "user_profiles")
    )


def recent_submissions(
    spark: SparkSession, data_dir: str, limit: int = activity.RECENT_LIMIT
) -> DataFrame:
    """Return each user's latest submissions."""
    return activity.recent_submissions(
        *read_tables(spark, data_dir, "submissions", "problems"), limit
    )


def recent_accepted(
    spark: SparkSession, data_dir: str, limit: int = activity.RECENT_LIMIT
) -> DataFrame:
    """Return each user's latest accepted submissions, deduplicating consecutive ones for the same problem."""
    return activity.get_recent_accepted(
        *read_tables(spark, data_dir, "submissions", "problems"), limit
    )
