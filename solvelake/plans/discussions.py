"""Discussion forum queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solvelake.analytics import discussions
from solvelake.sources.tables import read_table, read_tables


def official_solution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each problem's official solution with its rating, discussion topic and author."""
    tables = read_tables(
        spark,
        data_dir,
        "problems",
        "discuss_topics",
        "discuss_comments",
        "user_profiles",
    )
    return discussions.get_official_solutions(*tables)


def topic_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic with its post, author, rewards and top-level comment count."""
    tables = read_tables(
        spark, data_dir, "discuss_topics", "discuss_comments", "user_profiles"
    )
    return discussions.get_topic_details(*tables)


def trending_topics(
    spark: SparkSession, data_dir: str, first: int = discussions.DEFAULT_TRENDING_LIMIT
) -> DataFrame:
    """Return the most viewed topics with a content preview and author, excluding hidden topics."""
    return discussions.get_trending_topics(
        *read_tables(spark, data_dir, "discuss_topics", "user_profiles"), first
    )


def comment_page(
    spark: SparkSession,
    data_dir: str,
    topic_id: int | None = None,
    order: str = "newest_to_oldest",
    page_no: int | None = None,
    page_size: int = 10,
) -> DataFrame:
    """Return paginated top-level comments with reply counts. Defaults to all pages of all topics."""
    comments_df = read_table(spark, data_dir, "discuss_comments")
    return discussions.paginate_comments(
        comments_df, topic_id, order, page_no, page_size
    )


def comment_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each comment's root comment, depth and thread size."""
    return discussions.resolve_comment_threads(
        read_table(spark, data_dir, "discuss_comments")
    )
