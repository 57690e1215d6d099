"""Queries that backfill a streaming job from an archived table, resuming the job for each incoming batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solvelake.runtime import new_staging_path
from solvelake.sources.tables import count_input_splits, read_for_parsing, read_table
from solvelake.streaming.leaderboard import LiveLeaderboard
from solvelake.streaming.responses import FetchHealth, StreamEnrichment
from solvelake.streaming.submissions import PracticeSessions, SolvedProgress


def stream_enrich(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Append solved-count and language statistics rows as responses arrive."""
    job = StreamEnrichment(spark, new_staging_path(spark, "stream-enrich"))
    return job.backfill(
        read_table(spark, data_dir, job.source), f"{job.folder}/landing", batches
    )


def stream_fetch_health(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Count responses by status per hour and kind to detect throttling."""
    job = FetchHealth(spark, new_staging_path(spark, "fetch-health"))
    return job.backfill(
        read_table(spark, data_dir, job.source), f"{job.folder}/landing", batches
    )


def stream_leaderboard_users(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Return each user's latest leaderboard entry and number of appearances."""
    pages_df = read_for_parsing(spark, data_dir, LiveLeaderboard.source)
    job = LiveLeaderboard(
        spark,
        new_staging_path(spark, "live-leaderboard"),
        max(1, count_input_splits(pages_df)),
    )
    return job.backfill(pages_df, f"{job.folder}/landing", batches)


def stream_solved_progress(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Count attempted and solved problems per user and difficulty, handling late and duplicate submissions."""
    job = SolvedProgress(
        spark,
        new_staging_path(spark, "solved-progress"),
        read_table(spark, data_dir, "problems"),
    )
    return job.backfill(
        read_table(spark, data_dir, job.source), f"{job.folder}/landing", batches
    )


def stream_practice_sessions(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Sessionize each user's submissions with a 30-minute inactivity gap."""
    job = PracticeSessions(spark, new_staging_path(spark, "practice-sessions"))
    return job.backfill(
        read_table(spark, data_dir, job.source), f"{job.folder}/landing", batches
    )
