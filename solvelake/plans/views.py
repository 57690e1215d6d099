"""Queries that build views, typed tables and route documents from stored API responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from solvelake.analytics import routes, views
from solvelake.analytics.answers import BASE_TABLES, RouteVariants
from solvelake.jobs import serve
from solvelake.runtime import new_staging_path
from solvelake.sources.tables import read_for_parsing, read_table
from solvelake.sources.warehouse import Warehouse


def responses_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a typed table per response kind, quarantine failures, and return each response's status."""
    responses_df = read_table(spark, data_dir, "api_responses")
    return serve.publish_tables(
        responses_df, Warehouse(spark, new_staging_path(spark, "response-tables"))
    ).statuses


def route_documents_export(
    spark: SparkSession, data_dir: str, origin: str = views.DEFAULT_ORIGIN
) -> DataFrame:
    """Export the JSON documents of the 22 data routes for every stored request, including errors."""
    responses_df = read_for_parsing(spark, data_dir, "api_responses")
    return serve.export_documents(
        routes.build_route_documents(responses_df, origin),
        new_staging_path(spark, "routes"),
    )


def route_documents_from_tables(
    spark: SparkSession,
    data_dir: str,
    origin: str = views.DEFAULT_ORIGIN,
    limits: Sequence[int] = RouteVariants.limits,
    comment_orders: Sequence[str] = RouteVariants.comment_orders,
    comments_per_page: Sequence[int] = RouteVariants.comments_per_page,
) -> DataFrame:
    """Export the documents of the 22 data routes, computed from the base tables instead of API responses."""
    tables = {name: read_table(spark, data_dir, name) for name in BASE_TABLES}
    documents = routes.compute_route_documents(
        tables, origin, RouteVariants(limits, comment_orders, comments_per_page)
    )
    return serve.export_documents(documents, new_staging_path(spark, "routes"), "gzip")


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's flattened profile."""
    return views.user_profile(read_for_parsing(spark, data_dir, "api_responses"))


def user_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's earned, upcoming and active badges."""
    return views.user_badges(read_for_parsing(spark, data_dir, "api_responses"))


def solved_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's solved counts, extracted by array index, with the total and accepted submission arrays."""
    return views.solved_summary(read_for_parsing(spark, data_dir, "api_responses"))


def calendar_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's submission calendar as a raw JSON string."""
    return views.calendar_text(read_for_parsing(spark, data_dir, "api_responses"))


def full_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's solved counts, ranking, parsed calendar and recent submissions."""
    return views.full_profile(read_for_parsing(spark, data_dir, "api_responses"))


def contest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's contest ranking and attended contests."""
    return views.contest_summary(read_table(spark, data_dir, "api_responses"))


def contest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's full contest history, including unattended contests."""
    return views.contest_history(read_table(spark, data_dir, "api_responses"))


def submission_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's recent submissions."""
    return views.submission_list(read_table(spark, data_dir, "api_responses"))


def accepted_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's recent accepted submissions."""
    return views.accepted_list(read_table(spark, data_dir, "api_responses"))


def daily_problem(
    spark: SparkSession, data_dir: str, origin: str = views.DEFAULT_ORIGIN
) -> DataFrame:
    """Return one flattened row per stored daily challenge."""
    return views.daily_problem(origin)(read_table(spark, data_dir, "api_responses"))


def problem_detail(
    spark: SparkSession, data_dir: str, origin: str = views.DEFAULT_ORIGIN
) -> DataFrame:
    """Return one flattened row per stored problem."""
    return views.problem_detail(origin)(read_table(spark, data_dir, "api_responses"))


def problem_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored page of the problem list, with its size and the total count before pagination."""
    return views.problem_list(read_table(spark, data_dir, "api_responses"))


def skills_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return skill statistics by user, tier and tag."""
    return views.skills(read_table(spark, data_dir, "api_responses"))


def progress_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return question progress per user and difficulty, pivoting the four source arrays into columns."""
    return views.progress(read_table(spark, data_dir, "api_responses"))


def year_calendar_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored yearly calendars as a typed table."""
    return views.year_calendar(read_table(spark, data_dir, "api_responses"))


def discussion_posts_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract posts from stored topics, comment pages, trending lists and official solutions."""
    return views.extract_discussion_posts(read_table(spark, data_dir, "api_responses"))
