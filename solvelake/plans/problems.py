"""Queries for the problem catalogue and per-problem submission statistics."""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from solvelake.analytics import catalogue, problem_stats, search
from solvelake.analytics.catalogue import ProblemSearch
from solvelake.sources.tables import read_table, read_tables

# Label for a caller-supplied request.
OWN = "own"

SAVED_SEARCHES = {
    "all_tags": ProblemSearch("sequences counting", "MEDIUM"),
    "any_tag": ProblemSearch("memo-tables range-trees", match="any"),
    "difficulty_only": ProblemSearch(difficulty="HARD"),
    "unfiltered": ProblemSearch(""),
}

SAVED_PAGES = {
    "default": {},
    "skip_only": {"skip": 100},
    "filtered": {"search": SAVED_SEARCHES["all_tags"], "skip": 20, "limit": 50},
}


def problem_filter(
    spark: SparkSession,
    data_dir: str,
    tags: str | None = None,
    difficulty: str | None = None,
    match: str = "all",
) -> DataFrame:
    """Filter problems by tags and difficulty. Defaults to running all `SAVED_SEARCHES`."""
    searches = (
        SAVED_SEARCHES
        if tags is None and difficulty is None
        else {OWN: ProblemSearch(tags, difficulty, match)}
    )
    return catalogue.filter_problems(read_table(spark, data_dir, "problems"), searches)


def problem_page(
    spark: SparkSession,
    data_dir: str,
    tags: str | None = None,
    difficulty: str | None = None,
    skip: int | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return a page of problems with the total count before pagination. Defaults to all `SAVED_PAGES`."""
    problems_df, requests = read_table(spark, data_dir, "problems"), SAVED_PAGES
    if any(option is not None for option in (tags, difficulty, skip, limit)):
        requests = {
            OWN: {
                "search": ProblemSearch(tags, difficulty),
                "skip": skip,
                "limit": limit,
            }
        }
    page_dfs = (
        catalogue.get_problem_page(problems_df, **options).select(
            lit(name).alias("request"), "*"
        )
        for name, options in requests.items()
    )
    return reduce(DataFrame.union, page_dfs)


def problem_search(
    spark: SparkSession, data_dir: str, searches: DataFrame | str | None = None
) -> DataFrame:
    """Return all result pages for the common tag and difficulty searches, with acceptance rates.

    Pass `searches`, a DataFrame or Parquet path, to run those requests instead; see `search.get_requested_pages`.
    """
    problems_df, submissions_df = read_tables(
        spark, data_dir, "problems", "submissions"
    )
    listings_df = search.listed_problems(problems_df, submissions_df)
    if searches is None:
        return search.paginate_searches(
            search.build_common_searches(problems_df), listings_df
        )
    return search.get_requested_pages(
        spark.read.parquet(searches) if isinstance(searches, str) else searches,
        listings_df,
    )


def problem_lookup(
    spark: SparkSession, data_dir: str, slug: str | None = None
) -> DataFrame:
    """Look up a problem by `slug`. Defaults to every slug requested from the API."""
    problems_df, responses_df = read_tables(
        spark, data_dir, "problems", "api_responses"
    )
    requested_slugs_df = responses_df.filter(col("kind") == "problem").select(
        col("request_key").alias("title_slug")
    )
    return catalogue.lookup_problems(
        problems_df, requested_slugs_df if slug is None else slug
    )


def daily_lookup(
    spark: SparkSession, data_dir: str, day: str | None = None
) -> DataFrame:
    """Look up the daily challenge for the ISO date `day`. Defaults to all dates."""
    challenge_date = datetime.date.fromisoformat(day) if day else None
    return catalogue.get_daily_challenges(
        read_table(spark, data_dir, "problems"), challenge_date
    )


def question_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count problems by difficulty, including an 'All' rollup row."""
    return catalogue.count_questions(read_table(spark, data_dir, "problems"))


def acceptance_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each problem's accepted and total submission counts and its acceptance rate."""
    return problem_stats.compute_acceptance_rate(
        *read_tables(spark, data_dir, "problems", "submissions")
    )


def attempts_to_accept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each problem's solver count, first-attempt solves, and attempts and seconds to acceptance."""
    return problem_stats.compute_attempts_to_accept(
        read_table(spark, data_dir, "submissions")
    )


def daily_challenge_turnout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who attempted and solved each daily challenge, and the problem's prior-week submissions."""
    return problem_stats.compute_daily_challenge_participation(
        *read_tables(spark, data_dir, "problems", "submissions")
    )


def co_solved_problems(
    spark: SparkSession, data_dir: str, limit: int = 5, min_shared: int = 3
) -> DataFrame:
    """Find each problem's most similar problems by the Jaccard similarity of their solver sets."""
    return problem_stats.find_co_solved_problems(
        read_table(spark, data_dir, "submissions"), limit, min_shared
    )


def similar_problem_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group problems into connected components of the similar-question graph and count each group's solvers."""
    return problem_stats.group_similar_problems(
        *read_tables(spark, data_dir, "problems", "submissions")
    )
