"""Tests for the non-default options of the catalogue, discussion and activity queries."""

from datetime import date

import pytest

from solvelake.analytics.activity import (
    calendar_texts,
    get_recent_accepted,
    build_submission_calendar,
)
from solvelake.analytics.catalogue import (
    ProblemSearch,
    get_daily_challenges,
    lookup_problems,
    get_problem_page,
)
from solvelake.analytics.discussions import paginate_comments, get_trending_topics
from solvelake.plans import problems as plans
from tests.support import assert_same_rows, at, create_df


@pytest.fixture(scope="module")
def problems(spark):
    rows = (
        {
            "question_id": n,
            "frontend_id": str(n),
            "title_slug": f"p-{n}",
            "daily_dates": [date(2024, 1, n)],
        }
        for n in range(1, 31)
    )
    return create_df(spark, "problems", rows)


@pytest.mark.parametrize(
    ("skip", "limit", "numbers"),
    [
        (None, None, range(1, 21)),
        (0, None, [1]),
        (8, 3, [9, 10, 11]),
        (25, 0, range(26, 31)),
        (30, 5, []),
    ],
)
def test_problem_page_defaults(problems, skip, limit, numbers):
    page_df = get_problem_page(problems, skip=skip, limit=limit).select(
        "position", "total", "question_id"
    )
    assert_same_rows(page_df, [(n, 30, n) for n in numbers])


def test_batch_search_matches_individual_requests(spark, awkward):
    schema = "tags string, difficulty string, skip int, limit int"
    requests = [
        ("",),
        (None, "", 100),
        ("sequences  counting", "medium", 1, 3),
        ("no", None, 0, 0),
    ]
    pages = plans.problem_search(spark, awkward, create_df(spark, schema, requests * 2))
    pages = (
        pages.orderBy("tags", "skip")
        .select("*", "problemsetQuestionList.title")
        .collect()
    )
    normalized_requests = [
        ("", "", 0, 20),
        ("", "", 100, 1),
        ("counting sequences", "MEDIUM", 1, 3),
        ("no", "", 0, 20),
    ]
    assert [page[:4] for page in pages] == normalized_requests
    for request, page in zip(requests, pages):
        expected = (
            plans.problem_page(spark, awkward, *request).orderBy("position").collect()
        )
        assert page.title == [row.title for row in expected] and page["count"] == len(
            expected
        )
        assert page.totalQuestions == (expected[0].total if expected else 0)


def test_problem_lookup_by_slug_and_by_date(problems):
    assert lookup_problems(problems, "p-3").first()[:3] == ("p-3", True, 3)
    assert lookup_problems(problems, "P-3").first()[:3] == ("P-3", False, None)
    assert_same_rows(
        get_daily_challenges(problems, date(2024, 1, 5)).select("link"),
        [("/problems/p-5/",)],
    )


def test_invalid_requests_are_rejected(spark, problems):
    table_names = ("discuss_topics", "discuss_comments", "user_profiles")
    topics, comments, profiles = (create_df(spark, name, []) for name in table_names)
    for request in (
        lambda: lookup_problems(problems, None),
        lambda: lookup_problems(problems, ""),
        lambda: ProblemSearch(match="most"),
        lambda: get_problem_page(problems, skip=-1),
        lambda: get_trending_topics(topics, profiles, None),
        lambda: paginate_comments(comments, order="hot"),
        lambda: paginate_comments(comments, page_no=0),
    ):
        with pytest.raises(ValueError):
            request()


def test_trending_topics_limit_of_zero_defaults_to_twenty(spark):
    topics = create_df(
        spark, "discuss_topics", [{"topic_id": n, "view_count": n} for n in range(25)]
    )
    profiles = create_df(spark, "user_profiles", [])
    assert get_trending_topics(topics, profiles, 0).count() == 20
    assert_same_rows(
        get_trending_topics(topics, profiles, 2).select("position", "topic_id"),
        [(1, 24), (2, 23)],
    )


@pytest.mark.parametrize(
    ("order", "ids"),
    [
        ("newest_to_oldest", [4, 3]),
        ("oldest_to_newest", [2, 3]),
        ("most_votes", [4, 1]),
    ],
)
def test_paginate_comments_filters_by_topic_and_page(spark, order, ids):
    rows = [
        {"comment_id": n, "topic_id": n // 7, "created_at": at(n), "vote_count": n % 3}
        for n in range(9)
    ]
    page_df = paginate_comments(
        create_df(spark, "discuss_comments", rows),
        topic_id=0,
        order=order,
        page_no=2,
        page_size=2,
    )
    assert_same_rows(
        page_df.select("comment_id", "page_no", "slot"),
        [(ids[0], 2, 1), (ids[1], 2, 2)],
    )


def test_recent_accepted_collapses_consecutive_duplicates_by_default(spark, problems):
    rows = [
        (n, "ada", question_id, at(-n), "Accepted")
        for n, question_id in enumerate([1, 1, 2, 1])
    ]
    submissions = create_df(spark, "submissions", rows)
    assert_same_rows(
        get_recent_accepted(submissions, problems).select("submission_id"),
        [(0,), (2,), (3,)],
    )
    uncollapsed_df = get_recent_accepted(submissions, problems, 2, collapse_runs=False)
    assert_same_rows(uncollapsed_df.select("submission_id"), [(0,), (1,)])


def test_calendar_json_maps_utc_midnights_to_counts(spark):
    rows = [
        (1, "ada", None, at(days=1)),
        (2, "ada", None, at()),
        (3, "ada", None, at()),
        (3, "ada", None, at()),
    ]
    calendar_json_df = calendar_texts(
        build_submission_calendar(create_df(spark, "submissions", rows))
    )
    assert_same_rows(calendar_json_df, [("ada", '{"1710028800":2,"1710115200":1}')])
