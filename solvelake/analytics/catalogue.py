"""Search, pagination and counts for the problem catalogue."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    asc,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    upper,
    when,
)

from solvelake.functions.text import all_of, any_of, whole_number
from solvelake.operators.ranking import min_row_per_key, top_n
from solvelake.sources.tables import ALL_DIFFICULTIES, DIFFICULTIES

DEFAULT_PAGE_SIZE = 20
_MATCH_MODES = {"all": all_of, "any": any_of}


@dataclass(frozen=True)
class ProblemSearch:
    """Criteria for filtering problems by tags and difficulty.

    `tags` holds space-separated slugs, and `match` sets whether 'all' or 'any' of them are required.
    Missing or empty criteria are ignored.
    """

    tags: str | None = None
    difficulty: str | None = None
    match: str = "all"

    def __post_init__(self) -> None:
        if self.match not in _MATCH_MODES:
            raise ValueError(f"match must be 'all' or 'any', not {self.match!r}.")

    def condition(self) -> Column:
        """Return the filter predicate for this search."""
        conditions = []
        if slugs := (self.tags or "").split():
            conditions.append(
                _MATCH_MODES[self.match](
                    array_contains("topic_tags.slug", slug) for slug in slugs
                )
            )
        if self.difficulty:
            conditions.append(upper("difficulty") == self.difficulty.upper())
        return all_of(conditions)


def filter_problems(
    problems: DataFrame, searches: dict[str, ProblemSearch]
) -> DataFrame:
    """Evaluate all searches in a single scan, returning one row per search name (`request`) and matching problem."""
    matched_searches = array_compact(
        array(*(when(search.condition(), name) for name, search in searches.items()))
    )
    return problems.select(
        explode(matched_searches).alias("request"),
        "question_id",
        "title_slug",
        "difficulty",
    )


def problem_sort_order() -> list[Column]:
    """Return sort expressions that order problems by numeric `frontend_id`, with non-numeric IDs last."""
    return [whole_number("frontend_id").asc_nulls_last(), asc("question_id")]


def get_problem_page(
    problems: DataFrame,
    search: ProblemSearch = ProblemSearch(),
    skip: int | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return a page of matching problems ordered by `frontend_id`, with the `total` count before pagination.

    The page size defaults to 20. Passing `skip` without `limit` returns only the problem at
    that offset.
    """
    if min(skip or 0, limit or 0) < 0:
        raise ValueError("skip and limit cannot be negative.")
    if not limit:
        limit = 1 if limit is None and skip is not None else DEFAULT_PAGE_SIZE
    matches = problems.filter(search.condition()).select(
        "question_id", "frontend_id", "title", "difficulty"
    )
    page = top_n(matches, problem_sort_order(), (skip or 0) + limit).filter(
        col("position") > (skip or 0)
    )
    total = matches.agg(count("*")).scalar()
    return page.select(
        col("position").cast("bigint"), total.alias("total"), *matches.columns
    )


def deduplicate_by_slug(problems: DataFrame) -> DataFrame:
    """Deduplicate problems by `title_slug`, keeping the row with the lowest `question_id`."""
    return min_row_per_key(problems, ["title_slug"], ["question_id"])


def lookup_problems(problems: DataFrame, slugs: DataFrame | str | None) -> DataFrame:
    """Look up a single slug or each distinct `title_slug` in a DataFrame. `found` is false for unknown slugs."""
    detail_columns = [
        "question_id",
        "frontend_id",
        "title",
        "difficulty",
        "is_paid_only",
        "likes",
        "dislikes",
        "content",
    ]
    if isinstance(slugs, DataFrame):
        unique_problems = deduplicate_by_slug(
            problems.select("title_slug", *detail_columns)
        )
        result = (
            slugs.select("title_slug")
            .distinct()
            .join(unique_problems, "title_slug", "left")
        )
    elif slugs:
        # A global aggregation returns one row even when nothing matches.
        match = problems.filter(col("title_slug") == slugs).agg(
            F.min(struct(*detail_columns)).alias("problem")
        )
        result = match.select(lit(slugs).alias("title_slug"), "problem.*")
    else:
        raise ValueError("A problem lookup needs a slug or a table of slugs.")
    return result.select(
        "title_slug", col("question_id").isNotNull().alias("found"), *detail_columns
    )


def get_daily_challenges(
    problems: DataFrame, day: datetime.date | None = None
) -> DataFrame:
    """Return one row per daily challenge date and problem, optionally filtered to a single `day`."""
    challenges = problems.select(
        explode(array_distinct(array_compact("daily_dates"))).alias("challenge_date"),
        "question_id",
        concat(lit("/problems/"), "title_slug", lit("/")).alias("link"),
        "frontend_id",
        "title",
        "difficulty",
        "is_paid_only",
    )
    return (
        challenges
        if day is None
        else challenges.filter(col("challenge_date") == lit(day))
    )


def matches_level(level: str) -> Column:
    """Return whether `difficulty` matches `level`; 'All' matches any of the three levels."""
    return (
        col("difficulty").isin(*DIFFICULTIES)
        if level == ALL_DIFFICULTIES
        else col("difficulty") == level
    )


def collect_level_counts(
    problems: DataFrame, levels: Sequence[str] = (ALL_DIFFICULTIES, *DIFFICULTIES)
) -> DataFrame:
    """Return a single row whose `sizes` array holds (difficulty, count) for each level, including zero counts."""
    counts = (
        struct(
            lit(name).alias("difficulty"), count_if(matches_level(name)).alias("count")
        )
        for name in levels
    )
    return problems.agg(array(*counts).alias("sizes"))


def count_questions(problems: DataFrame) -> DataFrame:
    """Count problems per difficulty level and across all three levels."""
    return collect_level_counts(problems).select(inline("sizes"))
