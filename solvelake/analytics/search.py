"""Batch problem search with paginated results.

Searches are deduplicated and equi-joined to problems on their first tag. Only a search with no
tags is joined to the whole catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    substring_index,
    upper,
    when,
)

from solvelake.analytics.catalogue import DEFAULT_PAGE_SIZE, problem_sort_order
from solvelake.analytics.problem_stats import compute_acceptance_rate
from solvelake.functions.text import UNICODE_WHITESPACE
from solvelake.operators.joins import lookup
from solvelake.operators.ranking import with_row_number
from solvelake.runtime import stage
from solvelake.sources.tables import DIFFICULTIES

_SEARCH_COLUMNS = ["tags", "difficulty"]
_OPTION_TYPES = {
    "tags": "string",
    "difficulty": "string",
    "skip": "int",
    "limit": "int",
}


def listed_problems(
    problems: DataFrame, submissions: DataFrame, **extra_fields: Column
) -> DataFrame:
    """Return the catalogue with a list page `entry` struct per problem. `extra_fields` are appended to the struct."""
    fields = {
        "questionFrontendId": col("frontend_id"),
        "title": col("title"),
        "titleSlug": col("title_slug"),
        "difficulty": col("difficulty"),
        "isPaidOnly": col("is_paid_only"),
        "acRate": col("ac_rate"),
        "hasSolution": col("solution").isNotNull(),
        "hasVideoSolution": col("solution.has_video").eqNullSafe(True),
        **extra_fields,
    }
    with_ac_rate = problems.join(
        compute_acceptance_rate(problems, submissions).select("question_id", "ac_rate"),
        "question_id",
    )
    entry = struct(*(value.alias(name) for name, value in fields.items())).alias(
        "entry"
    )
    return stage(
        with_ac_rate.select(
            "question_id", "frontend_id", "difficulty", "topic_tags", entry
        ),
        "listed-problems",
    )


def build_common_searches(problems: DataFrame) -> DataFrame:
    """Build searches for no tag, each single tag and each problem's full tag set, at each difficulty and with none."""
    tags = problems.select(
        explode(
            array_append(
                _searchable_tag_slugs(), array_join(_searchable_tag_slugs(), " ")
            )
        ).alias("tags")
    )
    tags = tags.union(problems.sparkSession.range(1).select(lit(""))).distinct()
    return tags.withColumn(
        "difficulty",
        explode(lit([difficulty.upper() for difficulty in ("", *DIFFICULTIES)])),
    )


def paginate_searches(
    searches: DataFrame, catalogue: DataFrame, size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return all pages of each distinct (`tags`, `difficulty`) search. A search with no matches gets one empty page."""
    searches = _normalise_searches(searches).select(_SEARCH_COLUMNS).distinct()
    matches = _match_problems(searches, catalogue).withColumn(
        "skip", expr(f"int((position - 1) div {size} * {size})")
    )
    pages = _collect_page_entries(
        matches, catalogue, [*_SEARCH_COLUMNS, "skip", "total"]
    )
    return _format_pages(
        searches.join(pages, _SEARCH_COLUMNS, "left").fillna(0, ["skip"]), "skip"
    )


def get_requested_pages(requests: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the result page and normalised options of each distinct request.

    The columns `tags` (space-separated slugs, all of which must match), `difficulty`, `skip` and
    `limit` may be null or missing. The page size is 20 unless `limit` is positive; `skip` without
    `limit` returns the single problem at that offset. A negative `skip` is treated as 0.
    """
    skip, limit = col("skip"), col("limit")
    page_size = (
        when(limit > 0, limit)
        .when(limit.isNull() & skip.isNotNull(), 1)
        .otherwise(DEFAULT_PAGE_SIZE)
    )
    requests = (
        _normalise_searches(requests)
        .withColumns({"skip": greatest(skip, lit(0)), "limit": page_size})
        .distinct()
    )
    matches = _match_problems(requests.select(_SEARCH_COLUMNS).distinct(), catalogue)
    with_totals = lookup(
        requests,
        matches.filter("position = 1").select(*_SEARCH_COLUMNS, "total"),
        _SEARCH_COLUMNS,
    )

    last_position = least(skip.cast("bigint") + limit, col("total"))
    positions = with_totals.filter(skip < col("total")).withColumn(
        "position", explode(sequence(skip + 1, last_position))
    )
    pages = _collect_page_entries(
        lookup(
            positions, matches.drop("total"), [*_SEARCH_COLUMNS, "position"], "inner"
        ),
        catalogue,
        list(_OPTION_TYPES),
    )
    return _format_pages(
        with_totals.join(pages, list(_OPTION_TYPES), "left"), "skip", "limit"
    )


def _searchable_tag_slugs() -> Column:
    """Return a problem's sorted, distinct tag slugs, excluding any that are empty or contain whitespace."""
    valid_slugs = F.filter(
        "topic_tags.slug", lambda slug: slug.rlike(rf"\A[^{UNICODE_WHITESPACE}]++\z")
    )
    return sort_array(array_distinct(coalesce(valid_slugs, array())))


def _normalise_searches(searches: DataFrame) -> DataFrame:
    """Select all four options, deduplicate and sort tags, upper-case the difficulty and fill null strings with ''."""
    missing_columns = {
        name: lit(None) for name in _OPTION_TYPES if name not in searches.columns
    }
    options = searches.withColumns(missing_columns).select(
        *(col(name).cast(data_type) for name, data_type in _OPTION_TYPES.items())
    )
    tags = array_join(sort_array(array_except(split("tags", " "), lit([""]))), " ")
    return options.withColumns(
        {"tags": tags, "difficulty": upper("difficulty")}
    ).fillna("")


def _match_problems(searches: DataFrame, problems: DataFrame) -> DataFrame:
    """Return each search's matching problems with their `position` in the results and the `total` match count."""
    level = upper("difficulty").alias("level")
    slugs = array_append(_searchable_tag_slugs(), "").alias("slugs")
    problems_by_tag = problems.select(
        "question_id", "frontend_id", level, slugs
    ).withColumn("first_tag", explode("slugs"))
    candidates = searches.withColumn("first_tag", substring_index("tags", " ", 1)).join(
        problems_by_tag, "first_tag"
    )
    has_all_tags = F.size(array_except(split("tags", " "), "slugs")) == 0
    matches = candidates.filter(has_all_tags & col("difficulty").isin("", col("level")))
    return with_row_number(
        matches.select(*_SEARCH_COLUMNS, "question_id", "frontend_id"),
        problem_sort_order(),
        _SEARCH_COLUMNS,
        size="total",
    )


def _collect_page_entries(
    matches: DataFrame, catalogue: DataFrame, page_keys: list[str]
) -> DataFrame:
    grouped = lookup(
        matches, catalogue.select("question_id", "entry"), ["question_id"], "inner"
    ).groupBy(page_keys)
    return grouped.agg(
        sort_array(collect_list(struct("position", "entry")))["entry"].alias("entries")
    )


def _format_pages(pages: DataFrame, *pagination_columns: str) -> DataFrame:
    entries = coalesce("entries", array())
    total = coalesce("total", lit(0)).cast("int").alias("totalQuestions")
    count = F.size(entries).alias("count")
    return pages.select(
        *_SEARCH_COLUMNS,
        *pagination_columns,
        total,
        count,
        entries.alias("problemsetQuestionList"),
    )
