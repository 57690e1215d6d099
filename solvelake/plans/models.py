"""Queries that fit a model and return its estimates or predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solvelake.models import acceptance, ratings, recommendations, score, segments
from solvelake.runtime import new_staging_path
from solvelake.sources.tables import read_table, read_tables
from solvelake.sources.warehouse import Warehouse


def skill_difficulty_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate user skill and problem difficulty on a shared rating scale from first attempts."""
    return ratings.fit_ratings(read_table(spark, data_dir, "submissions"))


def predict_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the leaderboard scores of held-out users from their attempted and accepted counts."""
    tables = read_tables(spark, data_dir, "ranked_users", "solved_stats")
    return score.predict_score(*tables, new_staging_path(spark, "score-model")).rows


def predict_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the acceptance probability of held-out submissions with a model trained on earlier ones."""
    tables = read_tables(spark, data_dir, "submissions", "problems")
    return acceptance.predict_acceptance(
        *tables, new_staging_path(spark, "acceptance-model")
    ).rows


def recommend_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unsolved problems per user using collaborative filtering."""
    tables = read_tables(spark, data_dir, "submissions", "problems")
    return recommendations.recommend_problems(
        *tables, new_staging_path(spark, "recommendations")
    ).rows


def language_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight segments by language usage."""
    warehouse = Warehouse(spark, new_staging_path(spark, "segments"))
    return segments.language_segments(
        read_table(spark, data_dir, "language_stats"), warehouse
    )
