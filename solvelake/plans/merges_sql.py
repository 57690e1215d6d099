"""DuckDB SQL equivalents of the merge queries."""

from solvelake.plans.sql_terms import (
    COUNT_COLUMNS,
    LANGUAGE_LIST_PATH,
    at,
    entries,
    latest_ok_responses,
    ok,
    solved_count_columns,
    parse_int,
)

SOLVED_STATS_UPSERT = f"""
    WITH typed AS (SELECT username, {", ".join(f"{parse_int(name)} AS {name}" for name in COUNT_COLUMNS)} FROM solved_stats),
    stored AS (
        SELECT username, {", ".join(f"max({name}) AS {name}" for name in COUNT_COLUMNS)}
        FROM typed WHERE COLUMNS(*) IS NOT NULL GROUP BY username),
    fresh AS (
        SELECT * FROM (SELECT request_key AS username, {solved_count_columns("NULL")} FROM {latest_ok_responses("profile")})
        WHERE COLUMNS(*) IS NOT NULL)
    SELECT username, {", ".join(f"coalesce(f.{name}, s.{name}) AS {name}" for name in COUNT_COLUMNS)},
        CASE WHEN s.easy IS NULL THEN 'inserted'
             WHEN {" OR ".join(f"f.{name} <> s.{name}" for name in COUNT_COLUMNS)} THEN 'updated'
             ELSE 'unchanged' END AS action
    FROM stored s FULL JOIN fresh f USING (username)
"""

LANGUAGE_STATS_REFRESH = f"""
    WITH stored AS (
        SELECT username, languagename, max({parse_int("problemssolved")}) AS old_solved FROM language_stats
        WHERE username IS NOT NULL AND languagename IS NOT NULL GROUP BY ALL HAVING old_solved IS NOT NULL),
    lists AS (SELECT * FROM {latest_ok_responses("languages")} WHERE json_type(data, '$.{LANGUAGE_LIST_PATH}') = 'ARRAY'),
    fresh AS (
        SELECT request_key AS username, {at("languageName", source="entry")} AS languagename,
               max({at("problemsSolved", "INTEGER", "entry")}) AS solved
        FROM (SELECT request_key, {entries(LANGUAGE_LIST_PATH)} FROM lists) GROUP BY ALL),
    pairs AS (
        SELECT username, languagename, old_solved,
               CASE WHEN username IN (SELECT request_key FROM lists) THEN solved ELSE old_solved END AS new_solved
        FROM stored FULL JOIN (SELECT * FROM fresh WHERE COLUMNS(*) IS NOT NULL) USING (username, languagename))
    SELECT *, CASE WHEN old_solved IS NULL THEN 'inserted' WHEN new_solved IS NULL THEN 'deleted'
                   WHEN old_solved <> new_solved THEN 'updated' ELSE 'unchanged' END AS action
    FROM pairs
"""

SUBMISSION_HISTORY_MERGE = f"""
    WITH listed AS (
        SELECT request_key, response_id, fetched_at, {entries("recentSubmissionList")} FROM {ok("profile")}
        UNION ALL
        SELECT request_key, response_id, fetched_at, {entries("recentSubmissionList")} FROM {ok("submissions")}
        UNION ALL
        SELECT request_key, response_id, fetched_at, {entries("recentAcSubmissionList")} FROM {ok("accepted")})
    SELECT request_key AS username, {at("titleSlug", source="entry")} AS title_slug,
        make_timestamp(({parse_int(at("timestamp", source="entry"))})::BIGINT * 1000000) AS submitted_at,
        {at("statusDisplay", source="entry")} AS status, {at("lang", source="entry")} AS lang,
        min(fetched_at) AS first_seen, count(DISTINCT response_id) AS responses
    FROM listed WHERE title_slug IS NOT NULL AND submitted_at IS NOT NULL GROUP BY ALL
"""

PROFILE_CHANGE_HISTORY = f"""
    WITH observed AS (
        SELECT request_key AS username, fetched_at, response_id, {at("matchedUser.profile.countryName")} AS country,
               {at("matchedUser.profile.company")} AS company, {at("matchedUser.profile.school")} AS school
        FROM {ok("profile")} WHERE json_type(data, '$.matchedUser') = 'OBJECT'),
    starts AS (
        SELECT * FROM observed
        QUALIFY [country, company, school] IS DISTINCT FROM
                lag([country, company, school]) OVER (PARTITION BY username ORDER BY fetched_at, response_id))
    SELECT username, (row_number() OVER w)::INT AS version, country, company, school,
           fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
    FROM starts WINDOW w AS (PARTITION BY username ORDER BY fetched_at, response_id)
"""


def _latest_non_null(path: str, schema: object = "VARCHAR", shown: str = "true") -> str:
    value_expr = at(path, schema, "entry")
    order_by = "ORDER BY fetched_at DESC, response_id DESC, entry_no"
    return (
        f"first({value_expr} {order_by}) FILTER ({value_expr} IS NOT NULL AND {shown})"
    )


_DAILY_CHALLENGE_PATH = "activeDailyCodingChallengeQuestion"

CATALOGUE_FROM_RESPONSES = f"""
    WITH sightings AS (
        SELECT fetched_at, response_id, {entries("problemsetQuestionList.questions")}, NULL AS day, true AS listed
        FROM {ok("problems")}
        UNION ALL
        SELECT fetched_at, response_id, json_extract(data, '$.question'), 1, NULL, false FROM {ok("problem")}
        UNION ALL
        SELECT fetched_at, response_id, json_extract(data, '$.{_DAILY_CHALLENGE_PATH}.question'), 1,
            {at(f"{_DAILY_CHALLENGE_PATH}.date")}, false
        FROM {ok("daily")})
    SELECT {at("titleSlug", source="entry")} AS title_slug,
        {_latest_non_null("questionId", shown="NOT listed")} AS question_id,
        {_latest_non_null("questionFrontendId")} AS frontend_id,
        {_latest_non_null("title")} AS title,
        {_latest_non_null("difficulty")} AS difficulty,
        {_latest_non_null("isPaidOnly", "BOOLEAN")} AS is_paid_only,
        {_latest_non_null("likes", "INTEGER", "NOT listed")} AS likes,
        {_latest_non_null("dislikes", "INTEGER", "NOT listed")} AS dislikes,
        {_latest_non_null("content", shown="NOT listed")} AS content,
        {_latest_non_null("acRate", "DOUBLE", "listed")} AS ac_rate,
        list_transform({_latest_non_null("topicTags", [{"slug": "VARCHAR"}])}, lambda tag: tag.slug) AS tag_slugs,
        list_sort(list_distinct(list(day))) AS daily_dates,
        max(fetched_at) AS last_seen
    FROM sightings WHERE title_slug IS NOT NULL GROUP BY 1
"""
