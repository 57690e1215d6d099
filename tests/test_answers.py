"""Tests that route documents computed from the base tables match the reference SQL results."""

import json
from collections import defaultdict
from datetime import date
from urllib.parse import parse_qs

import pytest
from pyspark.sql.types import ArrayType, StructType

from solvelake.analytics import activity, answers
from solvelake.analytics.answers import BASE_TABLES
from solvelake.analytics.routes import DATA, ENVELOPE, compute_route_documents, routes
from solvelake.plans import (
    activity_sql,
    contests_sql,
    discussions_sql,
    problems_sql,
    views,
)
from solvelake.sources.payloads import PAYLOAD_SCHEMAS
from tests.support import assert_same_rows, at, create_df, measured_work, run_duckdb

PYTHON_TYPES = {
    "string": str,
    "int": int,
    "bigint": int,
    "double": float,
    "boolean": bool,
}


@pytest.fixture(scope="module")
def documents(spark, awkward) -> dict[str, dict]:
    """Return the parsed documents, keyed by route and then by request key."""
    by_route = defaultdict(dict)
    for row in views.route_documents_from_tables(spark, awkward).collect():
        assert row.http_status == 200 and row.request_key not in by_route[row.route]
        by_route[row.route][row.request_key] = json.loads(row.document)
    return by_route


@pytest.fixture
def check(awkward):
    def assert_matches_sql(
        actual,
        columns: str,
        sql: str,
        sql_suffix: str = "SEMI JOIN user_profiles USING (username)",
    ) -> None:
        expected = run_duckdb(awkward, f"SELECT {columns} FROM ({sql}) {sql_suffix}")[1]
        assert expected
        assert_same_rows(list(actual), expected)

    return assert_matches_sql


def fits(value, data_type) -> bool:
    if value is None:
        return True
    if isinstance(data_type, StructType):
        return all(
            name in data_type.names and fits(child, data_type[name].dataType)
            for name, child in value.items()
        )
    if isinstance(data_type, ArrayType):
        return all(fits(element, data_type.elementType) for element in value)
    return type(value) is PYTHON_TYPES[data_type.simpleString()]


def extract_path(documents: dict, path: str) -> list[tuple]:
    """Return (key, value) pairs at a dotted path of each document, exploding lists and skipping nulls."""
    pairs = list(documents.items())
    for name in path.split("."):
        pairs = [(key, value[name]) for key, value in pairs if value[name] is not None]
    return [
        (key, element)
        for key, value in pairs
        for element in (value if isinstance(value, list) else [value])
    ]


def select_fields(pairs: list[tuple], field_names: str) -> list[tuple]:
    return [
        (key, *(value[name] for name in field_names.split())) for key, value in pairs
    ]


def test_all_routes_return_documents_matching_payload_schemas(documents):
    for route in routes():
        assert documents[route.name]
        if route.on_ok in (DATA, ENVELOPE):
            payloads = (
                body["data"] if route.on_ok == ENVELOPE else body
                for body in documents[route.name].values()
            )
            assert all(
                fits(data, PAYLOAD_SCHEMAS[route.kind]) for data in payloads
            ), route.name


def test_account_routes(documents, check):
    accounts = select_fields(documents["profile"].items(), "avatar reputation")
    check(accounts, "username, avatar, reputation", "FROM user_profiles")
    solved = select_fields(
        extract_path(documents["solved"], "acSubmissionNum"),
        "difficulty count submissions",
    )
    check(
        solved,
        "username, difficulty, solved, ac_submissions",
        activity_sql.SUBMIT_STATS,
    )
    calendars = extract_path(documents["full_profile"], "submissionCalendar")
    days = [
        (name, int(day), count)
        for name, calendar in calendars
        for day, count in calendar.items()
    ]
    check(days, "username, day_epoch, submissions", activity_sql.SUBMISSION_CALENDAR)
    languages = extract_path(documents["languages"], "matchedUser.languageProblemCount")
    check(
        select_fields(languages, "languageName problemsSolved"),
        "*",
        activity_sql.LANGUAGE_COUNTS,
    )
    tiers = extract_path(documents["skills"], "data.matchedUser.tagProblemCounts")
    tags = [
        (name, tier, tag)
        for name, tags_by_tier in tiers
        for tier in tags_by_tier
        for tag in tags_by_tier[tier]
    ]
    skills = [
        (name, tier, tag["tagSlug"], tag["problemsSolved"]) for name, tier, tag in tags
    ]
    check(skills, "*", activity_sql.SKILL_STATS)
    failed = extract_path(
        documents["progress"],
        "data.userProfileUserQuestionProgressV2.numFailedQuestions",
    )
    check(
        select_fields(failed, "difficulty count"),
        "username, upper(difficulty), failed",
        activity_sql.QUESTION_PROGRESS,
    )
    calendars = extract_path(
        documents["year_calendar"], "data.matchedUser.userCalendar"
    )
    years = [
        (
            key,
            c["streak"],
            len(json.loads(c["submissionCalendar"])),
            len(c["dccBadges"]),
        )
        for key, c in calendars
    ]
    check(
        years,
        "username || '/' || year, streak, total_active_days, daily_badges",
        activity_sql.YEAR_CALENDAR,
    )


@pytest.mark.parametrize("route", ["submissions", "accepted"])
def test_recent_submission_lists_preserve_order(documents, check, route):
    actual = [
        (name, position, entry["title"], entry["timestamp"])
        for name, document in documents[route].items()
        if "?" not in name
        for position, entry in enumerate(document["submission"], start=1)
    ]
    sql = (
        activity_sql.RECENT_ACCEPTED
        if route == "accepted"
        else activity_sql.RECENT_SUBMISSIONS
    )
    check(
        actual,
        "username, position, title, floor(epoch(submitted_at))::BIGINT::VARCHAR",
        sql,
    )
    assert documents[route]["ada?limit=5"] == {
        "count": 5,
        "submission": documents[route]["ada"]["submission"][:5],
    }


def test_contest_routes(documents, check):
    standings = select_fields(
        documents["contest"].items(), "contestRating contestGlobalRanking"
    )
    check(standings, "username, rating, global_ranking", contests_sql.CONTEST_STANDING)
    history = select_fields(
        extract_path(documents["contest_history"], "contestHistory"),
        "attended rating trendDirection",
    )
    check(
        history,
        "username, attended, rating, trend_direction",
        contests_sql.CONTEST_TIMELINE,
    )
    attended = select_fields(
        extract_path(documents["contest"], "contestParticipation"),
        "ranking problemsSolved",
    )
    check(attended, "username, ranking, problems_solved", contests_sql.CONTEST_PLACINGS)


def test_problem_routes(documents, check):
    statements = select_fields(documents["problem"].items(), "questionTitle question")
    check(statements, "title_slug, title, content", "FROM problems", "")
    daily = select_fields(
        [(day, document) for day, document in documents["daily"].items() if day],
        "questionId",
    )
    check(
        daily,
        "challenge_date::VARCHAR, min(question_id)::VARCHAR",
        problems_sql.DAILY_LOOKUP,
        "GROUP BY 1",
    )
    unfiltered = {
        key: page
        for key, page in documents["problems"].items()
        if key.startswith("skip=")
    }
    acceptance_rates = select_fields(
        extract_path(unfiltered, "problemsetQuestionList"), "titleSlug acRate"
    )
    searches = [
        (parse_qs(key), page["count"])
        for key, page in documents["problems"].items()
        if key
    ]
    pages = [
        (*(params.get(name, [""])[0] for name in ("tags", "difficulty", "skip")), size)
        for params, size in searches
    ]
    check(
        pages, "tags, difficulty, skip::VARCHAR, count", problems_sql.PROBLEM_SEARCH, ""
    )
    check(
        [row[1:] for row in acceptance_rates],
        "title_slug, ac_rate",
        problems_sql.ACCEPTANCE_RATE,
        "",
    )
    first_page = (
        entry["title"]
        for entry in documents["problems"]["skip=0&limit=20"]["problemsetQuestionList"]
    )
    check(
        enumerate(first_page, start=1),
        "position, title",
        problems_sql.PROBLEM_PAGE,
        "WHERE request = 'default'",
    )
    ratings = select_fields(
        extract_path(documents["solution"], "data.question.solution.rating"), "count"
    )
    check(ratings, "title_slug, rating_count", discussions_sql.OFFICIAL_SOLUTION, "")


def test_forum_routes(documents, check):
    topics = select_fields(
        extract_path(documents["topic"], "data.topic"), "viewCount topLevelCommentCount"
    )
    check(
        topics,
        "topic_id::VARCHAR, view_count, top_level_comment_count",
        discussions_sql.TOPIC_DETAIL,
        "",
    )
    comments = select_fields(
        extract_path(documents["comments"], "data.topicComments.data"), "id numChildren"
    )
    newest_first = [comment for comment in comments if "orderBy" not in comment[0]]
    page_key = "topic_id || if(page_no > 1, '?pageNo=' || page_no, '')"
    check(
        newest_first,
        f"{page_key}, comment_id, num_children",
        discussions_sql.COMMENT_PAGE,
        "",
    )
    trending = (
        entry["id"]
        for entry in documents["trending"]["20"]["cachedTrendingCategoryTopics"]
    )
    check(
        enumerate(trending, start=1),
        "position, topic_id",
        discussions_sql.TRENDING_TOPICS,
        "",
    )


def test_skew_handling_for_accounts_and_topics_does_not_change_documents(
    spark, awkward, documents, monkeypatch
):
    count_sql = "SELECT count(*) FROM submissions SEMI JOIN user_profiles USING (username) GROUP BY username ORDER BY 1"
    submission_counts = [count for (count,) in run_duckdb(awkward, count_sql)[1]]
    monkeypatch.setattr(
        activity, "BUSY_SUBMISSIONS", submission_counts[len(submission_counts) // 2]
    )
    monkeypatch.setattr(answers, "PAGES_PER_BLOCK", 1)
    assert submission_counts[-1] > activity.BUSY_SUBMISSIONS and any(
        "pageNo=2" in key for key in documents["comments"]
    )
    rows = views.route_documents_from_tables(spark, awkward).collect()
    expected = {
        (route, key): document
        for route, by_key in documents.items()
        for key, document in by_key.items()
    }
    assert len(rows) == len(expected)
    assert {
        (row.route, row.request_key): json.loads(row.document) for row in rows
    } == expected


def test_submissions_are_shuffled_once_and_contest_histories_are_not_shuffled(spark):
    num_accounts = 500
    num_contests = 100
    num_submissions = 50_000
    timestamp_expr = "TIMESTAMP_NTZ '2023-01-01' + id * INTERVAL '10' MINUTE"
    tables = {name: create_df(spark, name, []) for name in BASE_TABLES}
    tables["user_profiles"] = create_df(
        spark, "user_profiles", [{"username": str(n)} for n in range(num_accounts)]
    )
    tables["problems"] = create_df(
        spark,
        "problems",
        [(n, str(n), "Pair Up", f"pair-up-{n}", "Easy") for n in range(97)],
    )
    tables["submissions"] = spark.range(num_submissions).selectExpr(
        "id AS submission_id",
        f"string(id % {num_accounts}) AS username",
        "id % 97 AS question_id",
        f"{timestamp_expr} AS submitted_at",
        "'Accepted' AS status",
        "'zeb' AS lang",
    )
    results = [
        (str(n), n, "Weekly", at(days=n), 4, 1, 60, 1600.0) for n in range(num_contests)
    ]
    tables["contest_results"] = create_df(spark, "contest_results", results)
    catalog_before = spark.catalog.listTables()
    with measured_work(spark) as metrics:
        compute_route_documents(tables).write.save(None, "noop", "append")
    assert (
        num_submissions
        <= sum(map(sum, metrics.shuffled_per_task))
        < num_submissions + num_accounts * num_contests / 2
    )
    assert spark.catalog.listTables() == catalog_before


@pytest.fixture(scope="module")
def small_site(spark) -> tuple[dict, int]:
    """Return documents by URL for a synthetic site with one multi-page topic, and its only submission's read count."""
    problem = {
        "question_id": 1,
        "frontend_id": "1",
        "title_slug": "pair-up",
        "difficulty": "Easy",
    }
    rows = {
        "user_profiles": [{"username": "ada", "reputation": 8}],
        "submissions": [(1, "ada", 1, at(), "Accepted", "zeb")],
        "problems": [problem | {"daily_dates": [date(2024, 2, 1), date(2024, 1, 1)]}],
        "discuss_topics": [{"topic_id": 7, "username": "ada"}],
        "discuss_comments": [(n, 7, None, "ada", "", at(n), n % 5) for n in range(25)],
    }
    tables = {name: create_df(spark, name, rows.get(name, [])) for name in BASE_TABLES}
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    tables["submissions"] = tables["submissions"].mapInArrow(
        count_rows, tables["submissions"].schema
    )
    return {
        row.url: json.loads(row.document)
        for row in compute_route_documents(tables).collect()
    }, rows_read.value


def test_submissions_are_scanned_once_for_all_routes(small_site):
    assert small_site[1] == 1


def test_pagination_returns_each_comment_once_per_sort_order(small_site):
    def get_comments(*query_strings: str) -> list[dict]:
        pages = (
            small_site[0][f"/discussComments/7{query}"]["data"]["topicComments"]["data"]
            for query in query_strings
        )
        return [comment for page in pages for comment in page]

    newest_first = get_comments("", "?pageNo=2", "?pageNo=3")
    oldest_first = get_comments(
        *(f"?orderBy=oldest_to_newest{page}" for page in ("", "&pageNo=2", "&pageNo=3"))
    )
    assert [comment["id"] for comment in oldest_first] == list(
        range(25)
    ) and newest_first == oldest_first[::-1]
    assert get_comments("?orderBy=most_votes")[1]["id"] == 19
    assert newest_first[0]["post"]["author"]["profile"]["reputation"] == 8


@pytest.mark.parametrize(
    ("url", "key_count", "some_values"),
    [
        ("/ada", 15, {"username": "ada", "reputation": 8, "gitHub": None}),
        ("/ada/badges", 4, {"activeBadge": None}),
        ("/ada/solved", 6, {"solvedProblem": 1, "easySolved": 1, "hardSolved": 0}),
        ("/ada/contest", 7, {"contestParticipation": []}),
        ("/ada/contest/history", 2, {"count": 0, "contestHistory": []}),
        ("/ada/submission", 2, {"count": 1}),
        ("/ada/acSubmission", 2, {"count": 1}),
        ("/ada/acSubmission?limit=10", 2, {"count": 1}),
        ("/ada/calendar", 1, {"submissionCalendar": '{"1710028800":1}'}),
        ("/daily", 17, {"date": "2024-02-01", "titleSlug": "pair-up", "hints": None}),
        ("/dailyQuestion", 1, {}),
        ("/problems", 3, {"totalQuestions": 1, "count": 1}),
        (
            "/problems?difficulty=HARD&skip=0&limit=20",
            3,
            {"totalQuestions": 0, "problemsetQuestionList": []},
        ),
        ("/select?titleSlug=pair-up", 16, {"questionId": "1", "companyTagStats": None}),
    ],
)
def test_client_urls_have_expected_documents(small_site, url, key_count, some_values):
    document = small_site[0][url]
    assert len(document) == key_count and some_values.items() <= document.items()
