"""DuckDB SQL equivalents of the roster and enrichment queries."""

from solvelake.plans.sql_terms import (
    LANGUAGE_ENTRY_COLUMNS,
    LANGUAGE_LIST_PATH,
    RESPONSES,
    SOLVED_ROWS,
    entries,
    latest_ok_responses,
    solved_count_columns,
    strip_whitespace,
)

_ROSTER = f"(SELECT * FROM (SELECT line_no, {strip_whitespace('username')} AS username FROM ranked_users) WHERE username <> '')"

ROSTER_SLICE = f"""
    SELECT position, line_no, username
    FROM (SELECT row_number() OVER (ORDER BY line_no) - 1 AS position, count(*) OVER () // 3 AS start,
                 line_no, {strip_whitespace("username")} AS username FROM ranked_users)
    WHERE position >= start AND position < start + 84540 AND username <> ''
"""

PENDING_USERS = f"""
    SELECT username, min(line_no) AS first_line_no
    FROM {_ROSTER} ANTI JOIN {SOLVED_ROWS} USING (username) GROUP BY username
"""

REFETCH_QUEUE = f"""
    SELECT username, kind, count(response_id) OVER request AS attempts, fetched_at AS last_attempt,
        status AS last_status,
        CASE WHEN status = 'error' THEN json_extract_string(doc, '$.errors[0].message') END AS last_error
    FROM (SELECT DISTINCT username, unnest(['profile', 'languages']) AS kind FROM {_ROSTER})
    LEFT JOIN (SELECT *, request_key AS username FROM {RESPONSES}) USING (username, kind)
    WINDOW request AS (PARTITION BY username, kind)
    QUALIFY count(*) FILTER (status = 'ok') OVER request = 0
        AND row_number() OVER (request ORDER BY fetched_at DESC, response_id DESC) = 1
"""

ENRICH_SOLVED_STATS = f"""
    SELECT line_no, username, {solved_count_columns("0")}, request_key IS NOT NULL AS fetched
    FROM {_ROSTER} LEFT JOIN {latest_ok_responses("profile")} ON request_key = username
    WHERE username NOT IN (
        SELECT request_key FROM {latest_ok_responses("languages")}
        WHERE json_type(data, '$.matchedUser') = 'NULL' OR json_type(data, '$.{LANGUAGE_LIST_PATH}') = 'NULL')
"""

ENRICH_LANGUAGE_STATS = f"""
    SELECT line_no, entry_no, username, {LANGUAGE_ENTRY_COLUMNS}
    FROM {_ROSTER} JOIN (SELECT request_key, {entries(LANGUAGE_LIST_PATH)} FROM {latest_ok_responses("languages")})
    ON request_key = username
"""

ENRICH_RESUME = f"""
    SELECT line_no, username, coalesce(s.n, 0) AS solved_rows, coalesce(l.n, 0) AS language_rows
    FROM {_ROSTER}
    LEFT JOIN (SELECT line_no, count(*) AS n FROM ({ENRICH_SOLVED_STATS}) GROUP BY line_no) s USING (line_no)
    LEFT JOIN (SELECT line_no, count(*) AS n FROM ({ENRICH_LANGUAGE_STATS}) GROUP BY line_no) l USING (line_no)
"""
