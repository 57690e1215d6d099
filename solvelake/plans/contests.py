"""Contest and rating queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solvelake.analytics import contests
from solvelake.sources.tables import read_table, read_tables


def contest_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's attended contest count, current rating, global rank, top percentage and contest badge."""
    return contests.compute_contest_standing(
        *read_tables(spark, data_dir, "user_profiles", "contest_results")
    )


def contest_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's rating history and trend across all contests, including those not attended."""
    return contests.build_contest_timeline(
        *read_tables(spark, data_dir, "user_profiles", "contest_results")
    )


def contest_placings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each contest's entrants by problems solved and finish time."""
    return contests.rank_contest_entrants(
        read_table(spark, data_dir, "contest_results")
    )


def acceptance_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the acceptance rate by difficulty and the user's rating band as of submission time."""
    return contests.compute_acceptance_by_rating(
        *read_tables(spark, data_dir, "submissions", "contest_results", "problems")
    )
