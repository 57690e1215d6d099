"""DuckDB SQL queries that reproduce the final results of the streaming jobs."""

from solvelake.plans.sql_terms import (
    LANGUAGE_ENTRY_COLUMNS,
    LANGUAGE_LIST_PATH,
    RESPONSES,
    DISTINCT_SUBMISSIONS,
    entries,
    ok,
    solved_count_columns,
)

STREAM_ENRICH = f"""
    SELECT response_id, 0 AS entry_no, 'solved_stats' AS target, request_key AS username, status, {solved_count_columns("0")}
    FROM (SELECT *, CASE WHEN status = 'ok' THEN json_extract(doc, '$.data') END AS data FROM {RESPONSES})
    WHERE kind = 'profile'
    UNION ALL BY NAME
    SELECT response_id, entry_no, 'language_stats' AS target, request_key AS username, status, {LANGUAGE_ENTRY_COLUMNS}
    FROM (SELECT response_id, request_key, status, {entries(LANGUAGE_LIST_PATH)} FROM {ok("languages")})
"""

STREAM_FETCH_HEALTH = f"""
    SELECT date_trunc('hour', fetched_at) AS hour_start, kind, count(*) AS responses,
        count(*) FILTER (status = 'ok') AS ok, count(*) FILTER (status = 'error') AS error,
        count(*) FILTER (status = 'malformed') AS malformed, count(*) FILTER (status = 'missing') AS missing,
        count(*) FILTER (status <> 'ok') / count(*) AS failure_rate
    FROM {RESPONSES} GROUP BY ALL
"""

STREAM_SOLVED_PROGRESS = f"""
    SELECT username, difficulty, count(*) AS submissions, count(DISTINCT question_id) AS tried,
        count(DISTINCT question_id) FILTER (status = 'Accepted') AS solved, max(solved_at) AS last_new_solve
    FROM (SELECT *, min(submitted_at) FILTER (status = 'Accepted')
                        OVER (PARTITION BY username, question_id) AS solved_at
          FROM {DISTINCT_SUBMISSIONS})
    JOIN problems USING (question_id) GROUP BY ALL
"""

STREAM_PRACTICE_SESSIONS = f"""
    WITH gaps AS (
        SELECT *, epoch(submitted_at - lag(submitted_at) OVER (PARTITION BY username ORDER BY submitted_at)) AS gap
        FROM {DISTINCT_SUBMISSIONS}),
    numbered AS (
        SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY username ORDER BY submitted_at) AS n FROM gaps)
    SELECT username, min(submitted_at) AS session_start, max(submitted_at) AS session_end, count(*) AS submissions,
        count(*) FILTER (status = 'Accepted') AS accepted, count(DISTINCT question_id) AS problems
    FROM numbered GROUP BY username, n
"""
