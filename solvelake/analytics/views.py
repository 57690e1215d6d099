"""Views that project the latest OK response of each request into a client-facing schema.

Values pass through unchanged. A field is null if it or any of its parents is missing or null.
Filter a view on `request_key` to look up one request; the predicate is pushed down to the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    from_json,
    get,
    lit,
    map_entries,
    posexplode,
    regexp_extract,
    sort_array,
    when,
)

from solvelake.functions.lists import evaluate_once, first_where
from solvelake.functions.times import from_epoch_seconds
from solvelake.operators.ranking import max_row_per_key
from solvelake.sources.responses import (
    RECENCY_COLUMNS,
    get_latest_ok_responses,
    parse_ok_responses,
    payload,
)
from solvelake.sources.tables import TAG_TIERS

DEFAULT_ORIGIN = "https://judge.example"

FieldReader = Callable[[str], Column]


@dataclass(frozen=True)
class View:
    """A projection of one response kind. `shape` builds the named columns from a reader of payload paths."""

    kind: str
    shape: Callable[[FieldReader], dict[str, Column]]

    def columns(self) -> dict[str, Column]:
        """Return the view's column expressions for a decoded response."""
        return self.shape(partial(payload, self.kind))

    def __call__(self, responses: DataFrame) -> DataFrame:
        """Return one row per `request_key` that has an OK response."""
        return get_latest_ok_responses(responses, self.kind, self.columns())


def _view_decorator(
    kind: str,
) -> Callable[[Callable[[FieldReader], dict[str, Column]]], View]:
    return partial(View, kind)


# Profile view columns, mapped to their paths under `matchedUser`.
_PROFILE_PATHS = {
    "username": "username",
    "name": "profile.realName",
    "birthday": "profile.birthday",
    "avatar": "profile.userAvatar",
    "ranking": "profile.ranking",
    "reputation": "profile.reputation",
    "gitHub": "githubUrl",
    "twitter": "twitterUrl",
    "linkedIN": "linkedinUrl",
    "website": "profile.websites",
    "country": "profile.countryName",
    "company": "profile.company",
    "school": "profile.school",
    "skillTags": "profile.skillTags",
    "about": "profile.aboutMe",
}

# Ranking columns of the contest view, mapped to their paths under `userContestRanking`.
_STANDING_PATHS = {
    "contestAttend": "attendedContestsCount",
    "contestRating": "rating",
    "contestGlobalRanking": "globalRanking",
    "totalParticipants": "totalParticipants",
    "contestTopPercentage": "topPercentage",
    "contestBadges": "badge",
}

# Columns shared by the daily and problem views, mapped to their paths under `question`.
_QUESTION_PATHS = {
    "questionId": "questionId",
    "questionFrontendId": "questionFrontendId",
    "questionTitle": "title",
    "titleSlug": "titleSlug",
    "difficulty": "difficulty",
    "isPaidOnly": "isPaidOnly",
    "question": "content",
    "exampleTestcases": "exampleTestcases",
    "topicTags": "topicTags",
    "hints": "hints",
    "solution": "solution",
    "companyTagStats": "companyTagStats",
    "likes": "likes",
    "dislikes": "dislikes",
    "similarQuestions": "similarQuestions",
}

_TOTAL_SUBMISSIONS_PATH = "matchedUser.submitStats.totalSubmissionNum"
_ACCEPTED_SUBMISSIONS_PATH = "matchedUser.submitStats.acSubmissionNum"


def _nested_fields(
    field: FieldReader, parent: str, paths: Mapping[str, str] | Sequence[str]
) -> dict[str, Column]:
    paths_by_name = paths if isinstance(paths, Mapping) else dict(zip(paths, paths))
    return {name: field(f"{parent}.{path}") for name, path in paths_by_name.items()}


def _list_with_count(name: str, entries: Column) -> dict[str, Column]:
    return {"count": array_size(entries), name: entries}


def _counts_by_position(entries: Column) -> list[Column]:
    """Return the `count` of the first four array elements: all, easy, medium and hard."""
    return [get(entries["count"], index) for index in range(4)]


_CALENDAR_ENTRY_PATTERN = r'\s*+" *+[+-]?[0-9]++ *+"\s*+:\s*+-?[0-9]++\s*+'
_CALENDAR_PATTERN = rf"\A\s*+\{{(?:{_CALENDAR_ENTRY_PATTERN}(?:,{_CALENDAR_ENTRY_PATTERN})*+|\s*+)\}}\s*+\z"


def calendar_map(text: Column) -> Column:
    """Parse a calendar string into a map, or null unless it is a JSON object with integer keys and values."""
    return from_json(regexp_extract(text, _CALENDAR_PATTERN, 0), "map<string, int>")


def parse_calendar(text: Column) -> Column:
    """Parse a calendar string into an ascending array of (day, count), with days in epoch seconds."""

    def sort_if_valid(days: Column) -> Column:
        all_days_valid = array_size(array_compact(days["day"])) == array_size(days)
        return when(all_days_valid, sort_array(days))

    days = map_entries(calendar_map(text)).try_cast(
        "array<struct<day:bigint, count:int>>"
    )
    return evaluate_once(days, sort_if_valid)


@_view_decorator("profile")
def user_profile(field: FieldReader) -> dict[str, Column]:
    """Flatten the account and profile fields."""
    return _nested_fields(field, "matchedUser", _PROFILE_PATHS)


@_view_decorator("profile")
def user_badges(field: FieldReader) -> dict[str, Column]:
    """Select earned, upcoming and active badges. `badgesCount` includes earned badges only."""
    badges = _nested_fields(
        field, "matchedUser", ["badges", "upcomingBadges", "activeBadge"]
    )
    return {"badgesCount": array_size(badges["badges"]), **badges}


@_view_decorator("profile")
def solved_summary(field: FieldReader) -> dict[str, Column]:
    """Select accepted counts by array position, ignoring difficulty labels, and both submission count arrays."""
    names = ["solvedProblem", "easySolved", "mediumSolved", "hardSolved"]
    counts = dict(zip(names, _counts_by_position(field(_ACCEPTED_SUBMISSIONS_PATH))))
    return {
        **counts,
        "totalSubmissionNum": field(_TOTAL_SUBMISSIONS_PATH),
        "acSubmissionNum": field(_ACCEPTED_SUBMISSIONS_PATH),
    }


@_view_decorator("profile")
def calendar_text(field: FieldReader) -> dict[str, Column]:
    """Select the raw submission calendar string without parsing or validating it."""
    return _nested_fields(field, "matchedUser", ["submissionCalendar"])


@_view_decorator("profile")
def full_profile(field: FieldReader) -> dict[str, Column]:
    """Select solved and available counts by array position, ranking, the parsed calendar and recent submissions."""
    solved = _counts_by_position(field(_ACCEPTED_SUBMISSIONS_PATH))
    available = _counts_by_position(field("allQuestionsCount"))
    return {
        "totalSolved": solved[0],
        "totalSubmissions": field(_TOTAL_SUBMISSIONS_PATH),
        "totalQuestions": available[0],
        "easySolved": solved[1],
        "totalEasy": available[1],
        "mediumSolved": solved[2],
        "totalMedium": available[2],
        "hardSolved": solved[3],
        "totalHard": available[3],
        "ranking": field("matchedUser.profile.ranking"),
        "contributionPoint": field("matchedUser.contributions.points"),
        "reputation": field("matchedUser.profile.reputation"),
        "submissionCalendar": parse_calendar(field("matchedUser.submissionCalendar")),
        "recentSubmissions": field("recentSubmissionList"),
        "matchedUserStats": field("matchedUser.submitStats"),
    }


@_view_decorator("contest")
def contest_summary(field: FieldReader) -> dict[str, Column]:
    """Select the contest ranking (null for an unranked user) and the attended contests."""
    attended = F.filter(
        field("userContestRankingHistory"), lambda entry: entry["attended"]
    )
    return {
        **_nested_fields(field, "userContestRanking", _STANDING_PATHS),
        "contestParticipation": attended,
    }


@_view_decorator("contest")
def contest_history(field: FieldReader) -> dict[str, Column]:
    """Select the full contest history, including unattended contests, and its length."""
    return _list_with_count("contestHistory", field("userContestRankingHistory"))


@_view_decorator("submissions")
def submission_list(field: FieldReader) -> dict[str, Column]:
    """Select the saved recent submissions and their count."""
    return _list_with_count("submission", field("recentSubmissionList"))


@_view_decorator("accepted")
def accepted_list(field: FieldReader) -> dict[str, Column]:
    """Select the saved recent accepted submissions and their count."""
    return _list_with_count("submission", field("recentAcSubmissionList"))


@_view_decorator("year_calendar")
def year_calendar(field: FieldReader) -> dict[str, Column]:
    """Select a user's saved calendar for one year. The request key is username/year."""
    names = [
        "activeYears",
        "streak",
        "totalActiveDays",
        "dccBadges",
        "submissionCalendar",
    ]
    return _nested_fields(field, "matchedUser.userCalendar", names)


@_view_decorator("problems")
def problem_list(field: FieldReader) -> dict[str, Column]:
    """Select a saved problem list page: the total matches before pagination, the page length and the problems."""
    page = _list_with_count(
        "problemsetQuestionList", field("problemsetQuestionList.questions")
    )
    return {"totalQuestions": field("problemsetQuestionList.total"), **page}


def daily_problem(origin: str = DEFAULT_ORIGIN) -> View:
    """Build the daily challenge view, using `origin` as the base URL for links."""

    def build_columns(field: FieldReader) -> dict[str, Column]:
        challenge_path = "activeDailyCodingChallengeQuestion"
        return {
            "questionLink": concat(lit(origin), field(f"{challenge_path}.link")),
            "date": field(f"{challenge_path}.date"),
            **_nested_fields(field, f"{challenge_path}.question", _QUESTION_PATHS),
        }

    return View("daily", build_columns)


def problem_detail(origin: str = DEFAULT_ORIGIN) -> View:
    """Build the problem detail view, using `origin` as the base URL for links."""

    def build_columns(field: FieldReader) -> dict[str, Column]:
        question = _nested_fields(field, "question", _QUESTION_PATHS)
        return {
            "link": concat(lit(f"{origin}/problems/"), question["titleSlug"]),
            **question,
        }

    return View("problem", build_columns)


def skills(responses: DataFrame) -> DataFrame:
    """Explode the saved skill statistics into one row per user, tier and entry."""
    tag_counts = View(
        "skills",
        lambda field: _nested_fields(field, "matchedUser.tagProblemCounts", TAG_TIERS),
    )(responses)
    tiers = tag_counts.unpivot("request_key", list(TAG_TIERS), "tier", "tags")
    entries = tiers.select("request_key", "tier", posexplode("tags"))
    return entries.select(
        "request_key", "tier", (col("pos") + 1).alias("entry_no"), "col.*"
    )


# Progress view columns, mapped to their source array and struct field.
_PROGRESS_SOURCES = {
    "accepted": ("numAcceptedQuestions", "count"),
    "failed": ("numFailedQuestions", "count"),
    "untouched": ("numUntouchedQuestions", "count"),
    "beats_percentage": ("userSessionBeatsPercentage", "percentage"),
}


def progress(responses: DataFrame) -> DataFrame:
    """Return saved question progress per user and difficulty, aligning the four source arrays by difficulty label."""
    latest = get_latest_ok_responses(
        responses,
        "progress",
        {"lists": payload("progress", "userProfileUserQuestionProgressV2")},
    )
    arrays = col("lists")
    difficulties = flatten(
        array_compact(
            array(
                *(arrays[name]["difficulty"] for name, _ in _PROGRESS_SOURCES.values())
            )
        )
    )
    metrics = (
        first_where(arrays[source], "difficulty", col("difficulty"))[value_field].alias(
            name
        )
        for name, (source, value_field) in _PROGRESS_SOURCES.items()
    )
    by_difficulty = latest.withColumn(
        "difficulty", explode(array_distinct(array_compact(difficulties)))
    )
    return by_difficulty.select("request_key", "difficulty", *metrics)


_POST_ENTRY_SCHEMA = """struct<id:bigint, title:string, post:struct<
    id:bigint, author:struct<username:string>, creationDate:bigint, voteCount:int,
    content:string, contentPreview:string>>"""


def extract_discussion_posts(responses: DataFrame) -> DataFrame:
    """Return one row per post in a saved topic, official solution, comment page or trending list."""
    entries_by_kind = {
        "topic": array(payload("topic", "topic", _POST_ENTRY_SCHEMA)),
        "solution": array(
            payload("solution", "question.solution.topic", _POST_ENTRY_SCHEMA)
        ),
        "comments": payload(
            "comments", "topicComments.data", f"array<{_POST_ENTRY_SCHEMA}>"
        ),
        "trending": payload(
            "trending", "cachedTrendingCategoryTopics", f"array<{_POST_ENTRY_SCHEMA}>"
        ),
    }
    entries = coalesce(
        *(
            when(col("kind") == kind, kind_entries)
            for kind, kind_entries in entries_by_kind.items()
        )
    )
    parsed = parse_ok_responses(responses, *entries_by_kind).select(
        "kind", "request_key", *RECENCY_COLUMNS, entries.alias("entries")
    )
    latest = max_row_per_key(parsed, ["kind", "request_key"], RECENCY_COLUMNS)
    post = col("entry.post")
    return (
        latest.select(
            "kind", "request_key", posexplode("entries").alias("place", "entry")
        )
        .filter(col("entry").isNotNull())
        .select(
            "kind",
            "request_key",
            (col("place") + 1).alias("entry_no"),
            col("entry.id").alias("entry_id"),
            "entry.title",
            post["id"].alias("post_id"),
            post["author"]["username"].alias("author"),
            from_epoch_seconds(post["creationDate"]).alias("created_at"),
            post["voteCount"].alias("vote_count"),
            coalesce(post["content"], post["contentPreview"]).alias("content"),
        )
    )
