"""Tests that check query results against hand-computed values and Spark types. All rows are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.types import StructType

from solvelake.plans import activity, audience, contests, ingest, problems, views
from tests.support import assert_same_rows, at, responses, write_tables

FIRST, SECOND = at(), at(days=7)
USERNAMES = ("ada", "bob", "cy", "idle")


def at_noon(year: int, month: int, day: int, second: int = 0) -> datetime:
    return datetime(year, month, day, 12, 0, second)


def badge(name: str, category: str, year: int) -> dict:
    return {"name": name, "category": category, "earned_on": date(year, 6, 1)}


BADGES = [
    badge("Old", "contest", 2023),
    badge("Knight", "contest", 2024),
    badge("June", "daily", 2024),
]
SUBMISSIONS = [
    ("ada", 1, at_noon(2023, 12, 30), "Wrong Answer"),
    ("ada", 1, at_noon(2023, 12, 30, 10), "Accepted"),
    ("ada", 1, at_noon(2023, 12, 31), "Accepted"),
    ("ada", 2, datetime(2024, 1, 1, 0, 30), "Accepted"),
    ("ada", 3, at_noon(2024, 1, 2), None),
    ("ada", None, at_noon(2024, 1, 3), None),
    ("ada", None, at_noon(2024, 3, 9), None),
    ("bob", 1, at_noon(2023, 12, 1), "Accepted"),
    ("cy", 1, at_noon(2024, 1, 5), "Wrong Answer"),
    ("cy", 1, at_noon(2024, 1, 5, 1), None),
    ("cy", 1, at_noon(2024, 1, 5, 25), "Accepted"),
    ("guest", 1, at_noon(2024, 1, 5), "Wrong Answer"),
    ("guest", 1, at_noon(2024, 1, 5, 59), "Accepted"),
]
CONTEST_RESULTS = [
    ("ada", 1, "One", FIRST, 4, 3, 100, 1700.0),
    ("ada", 2, "Two", SECOND, 4, 1, 900, 1600.0),
    ("bob", 1, "One", FIRST, 4, 2, 300, 1600.0),
    ("bob", 2, "Two", SECOND, 4, None, None, None),
    ("cy", 2, "Two", SECOND, 4, 0, 0, 1400.0),
    ("guest", 2, "Two", SECOND, 4, 4, 50, 2900.0),
]
PARTIAL_DIFFICULTY_COUNTS = [
    {"difficulty": "Hard", "count": 7, "submissions": 9},
    {"difficulty": "All", "count": 2},
]
MATCHED_USER = {
    "username": "ada",
    "profile": {"realName": "Ada L", "ranking": 12, "reputation": 3},
    "badges": [],
    "submissionCalendar": '{"86400": 2, "0": 1}',
    "submitStats": {"acSubmissionNum": PARTIAL_DIFFICULTY_COUNTS},
}
CONTEST_HISTORY = [
    {"attended": attended, "ranking": ranking}
    for ranking, attended in enumerate([False, True, None])
]
API_RESPONSES = responses(
    (
        "profile",
        "ada",
        {"data": {"matchedUser": MATCHED_USER, "allQuestionsCount": [{"count": 30}]}},
    ),
    ("profile", "ada", None),
    ("profile", "gone", {"data": {"matchedUser": None}}),
    ("profile", "bob", "Too many requests"),
    ("profile", "bob", {"errors": [{"message": "No such user."}]}),
    ("languages", "ada", {"data": {}}),
    (
        "contest",
        "ada",
        {
            "data": {
                "userContestRanking": {"rating": 1600.5},
                "userContestRankingHistory": CONTEST_HISTORY,
            }
        },
    ),
    ("contest", "idle", {"data": {"userContestRanking": None}}),
    (
        "submissions",
        "ada",
        {"data": {"recentSubmissionList": [{"title": "B"}, {"title": "A"}]}},
    ),
    ("accepted", "ada", {"data": {"recentAcSubmissionList": []}}),
)

CASES = {
    contests.contest_standing: (
        """username string, attended bigint, rating double, global_ranking bigint, total_participants bigint,
           top_percentage double, badge string""",
        [
            ("ada", 2, 1600.0, 1, 3, 100 / 3, "Knight"),
            ("bob", 2, 1600.0, 1, 3, 100 / 3, None),
            ("cy", 1, 1400.0, 3, 3, 100.0, None),
            ("idle", 0, None, None, None, None, None),
        ],
    ),
    contests.contest_timeline: (
        """username string, contest_id bigint, attended boolean, rating double, trend_direction string,
           finish_seconds int""",
        [
            *[
                ("ada", 1, True, 1700.0, "UP", 100),
                ("ada", 2, True, 1600.0, "DOWN", 900),
            ],
            *[
                ("bob", 1, True, 1600.0, "UP", 300),
                ("bob", 2, True, 1600.0, "NONE", None),
            ],
            *[("cy", 1, False, 1500.0, "NONE", 0), ("cy", 2, True, 1400.0, "DOWN", 0)],
            *[
                ("idle", 1, False, 1500.0, "NONE", 0),
                ("idle", 2, False, 1500.0, "NONE", 0),
            ],
        ],
    ),
    activity.beats_percentage: (
        "username string, difficulty string, solved bigint, percentage double",
        [
            *[
                ("ada", "Easy", 2, 75.0),
                ("bob", "Easy", 1, 25.0),
                ("cy", "Easy", 1, 25.0),
                ("idle", "Easy", 0, 0.0),
            ],
            *(
                (name, difficulty, 0, 0.0)
                for name in USERNAMES
                for difficulty in ("Medium", "Hard")
            ),
        ],
    ),
    activity.year_calendar: (
        """username string, year int, submissions bigint, total_active_days int, streak int, active_years array<int>,
           daily_badges int""",
        [
            ("ada", 2023, 3, 2, 2, [2023, 2024], 0),
            ("ada", 2024, 4, 4, 3, [2023, 2024], 1),
            ("bob", 2023, 1, 1, 1, [2023], 0),
            ("cy", 2024, 3, 1, 1, [2024], 0),
            ("guest", 2024, 2, 1, 1, [2024], 0),
        ],
    ),
    activity.submit_stats: (
        "username string, difficulty string, tried bigint, submissions bigint, solved bigint, ac_submissions bigint",
        [
            *[
                ("ada", "All", 3, 5, 2, 3),
                ("ada", "Easy", 2, 4, 2, 3),
                ("ada", "Hard", 1, 1, 0, 0),
            ],
            *(("bob", difficulty, 1, 1, 1, 1) for difficulty in ("All", "Easy")),
            *(("cy", difficulty, 1, 3, 1, 1) for difficulty in ("All", "Easy")),
            *(("idle", difficulty, 0, 0, 0, 0) for difficulty in ("All", "Easy")),
            *((name, "Medium", 0, 0, 0, 0) for name in USERNAMES),
            *((name, "Hard", 0, 0, 0, 0) for name in USERNAMES[1:]),
        ],
    ),
    problems.attempts_to_accept: (
        """question_id bigint, users_tried bigint, users_solved bigint, first_try bigint, avg_attempts double,
           median_seconds double""",
        [(1, 4, 4, 1, 2.0, 17.5), (2, 1, 1, 1, 1.0, 0.0), (3, 1, 0, 0, None, None)],
    ),
    audience.cohort_retention: (
        "cohort_month date, months_since int, active_users bigint, cohort_size bigint, retention double",
        [
            *[
                (date(2023, 12, 1), 0, 2, 2, 1.0),
                (date(2023, 12, 1), 1, 1, 2, 0.5),
                (date(2023, 12, 1), 3, 1, 2, 0.5),
            ],
            (date(2024, 1, 1), 0, 2, 2, 1.0),
        ],
    ),
    ingest.refetch_queue: (
        "username string, kind string, attempts bigint, last_attempt timestamp_ntz, last_error string",
        [
            ("bob", "profile", 2, at(4), "No such user."),
            ("bob", "languages", 0, None, None),
        ],
    ),
    views.user_profile: (
        "request_key string, username string, name string, ranking int, website array<string>",
        [("ada", "ada", "Ada L", 12, None), ("gone", None, None, None, None)],
    ),
    views.user_badges: (
        "request_key string, badgesCount int",
        [("ada", 0), ("gone", None)],
    ),
    views.solved_summary: (
        """solvedProblem int, easySolved int, mediumSolved int,
           acSubmissionNum array<struct<difficulty:string, count:int, submissions:int>>""",
        [(7, 2, None, [("Hard", 7, 9), ("All", 2, None)]), (None, None, None, None)],
    ),
    views.calendar_text: (
        "submissionCalendar string",
        [('{"86400": 2, "0": 1}',), (None,)],
    ),
    views.full_profile: (
        "totalSolved int, totalQuestions int, totalEasy int, submissionCalendar array<struct<day:bigint, count:int>>",
        [(7, 30, None, [(0, 1), (86400, 2)]), (None, None, None, None)],
    ),
    views.contest_summary: (
        "request_key string, contestAttend int, contestRating double, `contestParticipation.ranking` array<int>",
        [("ada", None, 1600.5, [1]), ("idle", None, None, None)],
    ),
    views.contest_history: (
        "count int, `contestHistory.ranking` array<int>",
        [(3, [0, 1, 2]), (None, None)],
    ),
    views.submission_list: (
        "count int, `submission.title` array<string>",
        [(2, ["B", "A"])],
    ),
    views.accepted_list: ("count int, `submission.timestamp` array<string>", [(0, [])]),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    submissions = [
        (submission_id, *submission)
        for submission_id, submission in enumerate(SUBMISSIONS)
    ]
    rows_by_table = {
        "user_profiles": [
            {"username": name, "badges": BADGES if name in ("ada", "idle") else None}
            for name in USERNAMES
        ],
        "problems": [
            {"question_id": n, "difficulty": difficulty}
            for n, difficulty in enumerate(["Easy", "Easy", "Hard"], 1)
        ],
        "submissions": submissions + submissions[:2],
        "contest_results": CONTEST_RESULTS + CONTEST_RESULTS[:1],
        "ranked_users": [
            {"line_no": 1, "username": "ada"},
            {"line_no": 2, "username": " bob"},
        ],
        "api_responses": API_RESPONSES,
    }
    return write_tables(tmp_path_factory.mktemp("worked"), rows_by_table)


@pytest.mark.parametrize("query", CASES, ids=lambda query: query.__name__)
def test_query_returns_expected_rows_and_schema(spark, tables, query):
    schema_ddl, expected = CASES[query]
    schema = StructType.fromDDL(schema_ddl)
    result_df = query(spark, tables).select(schema.names).toDF(*schema.names)
    assert result_df.schema.simpleString() == schema.simpleString()
    assert_same_rows(result_df, expected)
