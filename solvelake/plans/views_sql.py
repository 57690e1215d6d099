"""DuckDB SQL equivalents of the views over stored API responses."""

from solvelake.plans.sql_terms import RESPONSES, at, entries, latest_ok_responses

_TEXT = "VARCHAR"
_INT = "INTEGER"
_LONG = "BIGINT"
_DOUBLE = "DOUBLE"
_FLAG = "BOOLEAN"
_COUNTS_SCHEMA = [{"difficulty": _TEXT, "count": _INT, "submissions": _INT}]
_BADGE_SCHEMA = dict.fromkeys(["id", "displayName", "icon", "creationDate"], _TEXT)
_NAMED_ICON_SCHEMA = {"name": _TEXT, "icon": _TEXT}
_SUBMISSIONS_SCHEMA = [
    dict.fromkeys(["title", "titleSlug", "timestamp", "statusDisplay", "lang"], _TEXT)
]
_CONTEST_HISTORY_SCHEMA = [
    {
        "attended": _FLAG,
        "rating": _DOUBLE,
        "ranking": _INT,
        "trendDirection": _TEXT,
        **dict.fromkeys(
            ["problemsSolved", "totalProblems", "finishTimeInSeconds"], _INT
        ),
        "contest": {"title": _TEXT, "startTime": _TEXT},
    }
]
_SOLUTION_SCHEMA = {
    "id": _TEXT,
    **dict.fromkeys(
        ["canSeeDetail", "paidOnly", "hasVideoSolution", "paidOnlyVideo"], _FLAG
    ),
}
_PROFILE_PATH = "matchedUser.profile"
_TOTAL_SUBMISSIONS_PATH = "matchedUser.submitStats.totalSubmissionNum"
_ACCEPTED_SUBMISSIONS_PATH = "matchedUser.submitStats.acSubmissionNum"

RESPONSES_TO_TABLES = f"""
    SELECT response_id, kind, request_key, status,
        CASE WHEN status = 'error' THEN json_extract_string(doc, '$.errors[0].message') END AS error_message,
        status = 'ok' AND row_number() OVER (
            PARTITION BY kind, request_key, status ORDER BY fetched_at DESC, response_id DESC) = 1 AS is_current
    FROM {RESPONSES}
"""

USER_PROFILE = f"""
    SELECT request_key, {at("matchedUser.username")} AS username, {at(f"{_PROFILE_PATH}.realName")} AS name,
        {at(f"{_PROFILE_PATH}.birthday")} AS birthday, {at(f"{_PROFILE_PATH}.userAvatar")} AS avatar,
        {at(f"{_PROFILE_PATH}.ranking", _INT)} AS ranking, {at(f"{_PROFILE_PATH}.reputation", _INT)} AS reputation,
        {at("matchedUser.githubUrl")} AS gitHub, {at("matchedUser.twitterUrl")} AS twitter,
        {at("matchedUser.linkedinUrl")} AS linkedIN, {at(f"{_PROFILE_PATH}.websites", [_TEXT])} AS website,
        {at(f"{_PROFILE_PATH}.countryName")} AS country, {at(f"{_PROFILE_PATH}.company")} AS company,
        {at(f"{_PROFILE_PATH}.school")} AS school, {at(f"{_PROFILE_PATH}.skillTags", [_TEXT])} AS skillTags,
        {at(f"{_PROFILE_PATH}.aboutMe")} AS about
    FROM {latest_ok_responses("profile")}
"""

USER_BADGES = f"""
    SELECT request_key, len(badges)::INT AS badgesCount, badges,
        {at("matchedUser.upcomingBadges", [_NAMED_ICON_SCHEMA])} AS upcomingBadges,
        {at("matchedUser.activeBadge", _BADGE_SCHEMA)} AS activeBadge
    FROM (SELECT *, {at("matchedUser.badges", [_BADGE_SCHEMA])} AS badges FROM {latest_ok_responses("profile")})
"""


def _count(path: str, index: int) -> str:
    return at(f"{path}[{index}].count", _INT)


SOLVED_SUMMARY = f"""
    SELECT request_key, {_count(_ACCEPTED_SUBMISSIONS_PATH, 0)} AS solvedProblem, {_count(_ACCEPTED_SUBMISSIONS_PATH, 1)} AS easySolved,
        {_count(_ACCEPTED_SUBMISSIONS_PATH, 2)} AS mediumSolved, {_count(_ACCEPTED_SUBMISSIONS_PATH, 3)} AS hardSolved,
        {at(_TOTAL_SUBMISSIONS_PATH, _COUNTS_SCHEMA)} AS totalSubmissionNum, {at(_ACCEPTED_SUBMISSIONS_PATH, _COUNTS_SCHEMA)} AS acSubmissionNum
    FROM {latest_ok_responses("profile")}
"""

CALENDAR_TEXT = f"""
    SELECT request_key, {at("matchedUser.submissionCalendar")} AS submissionCalendar FROM {latest_ok_responses("profile")}
"""

_CALENDAR_ENTRY_PATTERN = r'\s*"\s*[+-]?\d+\s*"\s*:\s*-?\d+\s*'
_CALENDAR_PATTERN = (
    rf"\s*\{{(\s*|{_CALENDAR_ENTRY_PATTERN}(,{_CALENDAR_ENTRY_PATTERN})*)\}}\s*"
)

FULL_PROFILE = f"""
    WITH texts AS (SELECT *, {at("matchedUser.submissionCalendar")} AS raw FROM {latest_ok_responses("profile")}),
    parsed AS (
        SELECT *, CASE WHEN regexp_full_match(raw, '{_CALENDAR_PATTERN}') THEN TRY(raw::JSON::MAP(BIGINT, INT)) END AS calendar
        FROM texts)
    SELECT request_key, {_count(_ACCEPTED_SUBMISSIONS_PATH, 0)} AS totalSolved, {at(_TOTAL_SUBMISSIONS_PATH, _COUNTS_SCHEMA)} AS totalSubmissions,
        {_count("allQuestionsCount", 0)} AS totalQuestions,
        {_count(_ACCEPTED_SUBMISSIONS_PATH, 1)} AS easySolved, {_count("allQuestionsCount", 1)} AS totalEasy,
        {_count(_ACCEPTED_SUBMISSIONS_PATH, 2)} AS mediumSolved, {_count("allQuestionsCount", 2)} AS totalMedium,
        {_count(_ACCEPTED_SUBMISSIONS_PATH, 3)} AS hardSolved, {_count("allQuestionsCount", 3)} AS totalHard,
        {at(f"{_PROFILE_PATH}.ranking", _INT)} AS ranking,
        {at("matchedUser.contributions.points", _INT)} AS contributionPoint,
        {at(f"{_PROFILE_PATH}.reputation", _INT)} AS reputation,
        list_sort(list_transform(map_entries(calendar), lambda e: {{'day': e.key, 'count': e.value}}))
            AS submissionCalendar,
        {at("recentSubmissionList", _SUBMISSIONS_SCHEMA)} AS recentSubmissions,
        {at("matchedUser.submitStats", {"totalSubmissionNum": _COUNTS_SCHEMA, "acSubmissionNum": _COUNTS_SCHEMA})} AS matchedUserStats
    FROM parsed
"""

CONTEST_SUMMARY = f"""
    SELECT request_key, {at("userContestRanking.attendedContestsCount", _INT)} AS contestAttend,
        {at("userContestRanking.rating", _DOUBLE)} AS contestRating,
        {at("userContestRanking.globalRanking", _INT)} AS contestGlobalRanking,
        {at("userContestRanking.totalParticipants", _INT)} AS totalParticipants,
        {at("userContestRanking.topPercentage", _DOUBLE)} AS contestTopPercentage,
        {at("userContestRanking.badge", {"name": _TEXT})} AS contestBadges,
        list_filter({at("userContestRankingHistory", _CONTEST_HISTORY_SCHEMA)}, lambda e: e.attended) AS contestParticipation
    FROM {latest_ok_responses("contest")}
"""


def _build_list_query(kind: str, path: str, schema: list, alias: str) -> str:
    return f"SELECT request_key, len({at(path, schema)})::INT AS count, {at(path, schema)} AS {alias} FROM {latest_ok_responses(kind)}"


CONTEST_HISTORY = _build_list_query(
    "contest", "userContestRankingHistory", _CONTEST_HISTORY_SCHEMA, "contestHistory"
)
SUBMISSION_LIST = _build_list_query(
    "submissions", "recentSubmissionList", _SUBMISSIONS_SCHEMA, "submission"
)
ACCEPTED_LIST = _build_list_query(
    "accepted", "recentAcSubmissionList", _SUBMISSIONS_SCHEMA, "submission"
)


def _question_columns(path: str) -> str:
    tags_schema = [dict.fromkeys(["name", "slug", "translatedName"], _TEXT)]
    return f"""
        {at(f"{path}.questionId")} AS questionId, {at(f"{path}.questionFrontendId")} AS questionFrontendId,
        {at(f"{path}.title")} AS questionTitle, {at(f"{path}.titleSlug")} AS titleSlug,
        {at(f"{path}.difficulty")} AS difficulty, {at(f"{path}.isPaidOnly", _FLAG)} AS isPaidOnly,
        {at(f"{path}.content")} AS question, {at(f"{path}.exampleTestcases")} AS exampleTestcases,
        {at(f"{path}.topicTags", tags_schema)} AS topicTags, {at(f"{path}.hints", [_TEXT])} AS hints,
        {at(f"{path}.solution", _SOLUTION_SCHEMA)} AS solution, {at(f"{path}.companyTagStats")} AS companyTagStats,
        {at(f"{path}.likes", _INT)} AS likes, {at(f"{path}.dislikes", _INT)} AS dislikes,
        {at(f"{path}.similarQuestions")} AS similarQuestions"""


DAILY_PROBLEM = f"""
    SELECT request_key, 'https://judge.example' || {at("activeDailyCodingChallengeQuestion.link")} AS questionLink,
        {at("activeDailyCodingChallengeQuestion.date")} AS date,
        {_question_columns("activeDailyCodingChallengeQuestion.question")}
    FROM {latest_ok_responses("daily")}
"""

PROBLEM_DETAIL = f"""
    SELECT request_key, 'https://judge.example/problems/' || {at("question.titleSlug")} AS link, {_question_columns("question")}
    FROM {latest_ok_responses("problem")}
"""

_LISTED_QUESTION_SCHEMA = {
    "acRate": _DOUBLE,
    "difficulty": _TEXT,
    "freqBar": _DOUBLE,
    "questionFrontendId": _TEXT,
    **dict.fromkeys(["isFavor", "isPaidOnly"], _FLAG),
    **dict.fromkeys(["status", "title", "titleSlug"], _TEXT),
    "topicTags": [dict.fromkeys(["name", "id", "slug"], _TEXT)],
    **dict.fromkeys(["hasSolution", "hasVideoSolution"], _FLAG),
}

PROBLEM_LIST = f"""
    SELECT request_key, {at("problemsetQuestionList.total", _INT)} AS totalQuestions,
        len(page)::INT AS count, page AS problemsetQuestionList
    FROM (SELECT *, {at("problemsetQuestionList.questions", [_LISTED_QUESTION_SCHEMA])} AS page FROM {latest_ok_responses("problems")})
"""

SKILLS_VIEW = " UNION ALL ".join(f"""
    SELECT request_key, '{tier}' AS tier, entry_no, {at("tagName", source="entry")} AS tagName,
        {at("tagSlug", source="entry")} AS tagSlug, {at("problemsSolved", _INT, "entry")} AS problemsSolved
    FROM (SELECT request_key, {entries(f"matchedUser.tagProblemCounts.{tier}")} FROM {latest_ok_responses("skills")})
    """ for tier in ("fundamental", "intermediate", "advanced"))

_PROGRESS_ENTRIES = " UNION ALL ".join(
    f"SELECT request_key, '{name}' AS source, {entries(f'userProfileUserQuestionProgressV2.{name}')} FROM saved"
    for name in (
        "numAcceptedQuestions",
        "numFailedQuestions",
        "numUntouchedQuestions",
        "userSessionBeatsPercentage",
    )
)

PROGRESS_VIEW = f"""
    WITH saved AS {latest_ok_responses("progress")},
    listed AS (
        SELECT *, {at("difficulty", source="entry")} AS difficulty, {at("count", _INT, "entry")} AS n,
               {at("percentage", _DOUBLE, "entry")} AS percentage
        FROM ({_PROGRESS_ENTRIES}))
    SELECT request_key, difficulty,
        first(n ORDER BY entry_no) FILTER (source = 'numAcceptedQuestions') AS accepted,
        first(n ORDER BY entry_no) FILTER (source = 'numFailedQuestions') AS failed,
        first(n ORDER BY entry_no) FILTER (source = 'numUntouchedQuestions') AS untouched,
        first(percentage ORDER BY entry_no) FILTER (source = 'userSessionBeatsPercentage') AS beats_percentage
    FROM listed WHERE difficulty IS NOT NULL GROUP BY request_key, difficulty
"""

YEAR_CALENDAR_VIEW = f"""
    SELECT request_key, {at("matchedUser.userCalendar.activeYears", [_INT])} AS activeYears,
        {at("matchedUser.userCalendar.streak", _INT)} AS streak,
        {at("matchedUser.userCalendar.totalActiveDays", _INT)} AS totalActiveDays,
        {at("matchedUser.userCalendar.dccBadges", [{"timestamp": _TEXT, "badge": _NAMED_ICON_SCHEMA}])} AS dccBadges,
        {at("matchedUser.userCalendar.submissionCalendar")} AS submissionCalendar
    FROM {latest_ok_responses("year_calendar")}
"""

DISCUSSION_POSTS_VIEW = f"""
    WITH shown AS (
        SELECT kind, request_key, json_extract(data, '$.topic') AS entry, 1 AS entry_no FROM {latest_ok_responses("topic")}
        UNION ALL SELECT kind, request_key, json_extract(data, '$.question.solution.topic'), 1 FROM {latest_ok_responses("solution")}
        UNION ALL SELECT kind, request_key, {entries("topicComments.data")} FROM {latest_ok_responses("comments")}
        UNION ALL SELECT kind, request_key, {entries("cachedTrendingCategoryTopics")} FROM {latest_ok_responses("trending")})
    SELECT kind, request_key, entry_no, {at("id", _LONG, "entry")} AS entry_id, {at("title", source="entry")} AS title,
        {at("post.id", _LONG, "entry")} AS post_id, {at("post.author.username", source="entry")} AS author,
        make_timestamp({at("post.creationDate", _LONG, "entry")} * 1000000) AS created_at,
        {at("post.voteCount", _INT, "entry")} AS vote_count,
        coalesce({at("post.content", source="entry")}, {at("post.contentPreview", source="entry")}) AS content
    FROM shown WHERE json_type(entry) = 'OBJECT'
"""
