"""Aggregate audience queries across all users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solvelake.analytics import audience
from solvelake.runtime import new_staging_path
from solvelake.sources.tables import read_table, read_tables
from solvelake.sources.warehouse import Warehouse


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for user cohorts defined by the month of first submission."""
    return audience.compute_cohort_retention(read_table(spark, data_dir, "submissions"))


def language_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user overlap and lift for each pair of languages."""
    return audience.compute_language_overlap(
        read_table(spark, data_dir, "language_stats")
    )


def approx_language_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a distinct-user sketch per country and language, and estimate all subtotals from the sketches."""
    sketches_df = audience.reach_sketches(
        *read_tables(spark, data_dir, "language_stats", "ranked_users")
    )
    return audience.estimate_language_reach(
        Warehouse(spark, new_staging_path(spark, "reach")).append(
            "reach_sketches", sketches_df
        )
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users for each day."""
    return audience.active_users(read_table(spark, data_dir, "submissions"))


def approx_solved_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of accepted problem counts per country."""
    return audience.estimate_solved_quantiles(
        *read_tables(spark, data_dir, "solved_stats", "ranked_users")
    )
