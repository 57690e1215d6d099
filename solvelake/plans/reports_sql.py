"""DuckDB SQL equivalents of the reports and data quality checks."""

from solvelake.plans.ingest_sql import ENRICH_LANGUAGE_STATS, ENRICH_SOLVED_STATS
from solvelake.plans.sql_terms import (
    COUNT_COLUMNS,
    IS_LANGUAGE_HEADER,
    LANGUAGE_ROWS,
    IS_SOLVED_HEADER,
    SOLVED_ROWS,
    strip_whitespace,
    parse_int,
    sum_as_bigint,
)

REPORT_POPULAR_LANGUAGES = f"""
    SELECT row_number() OVER (ORDER BY user_count DESC, languagename NULLS LAST) AS position, *
    FROM (SELECT languagename, count(username) AS user_count
          FROM (SELECT DISTINCT username, languagename FROM {LANGUAGE_ROWS}) GROUP BY ALL)
"""

REPORT_LANGUAGES_BY_COUNTRY = f"""
    SELECT row_number() OVER (ORDER BY country NULLS LAST, user_count DESC, languagename NULLS LAST) AS position, *
    FROM (SELECT country, languagename, count(*) AS user_count
          FROM (SELECT DISTINCT username, country, languagename FROM {LANGUAGE_ROWS} JOIN ranked_users USING (username))
          GROUP BY ALL)
"""

REPORT_AVG_SOLVED_BY_COUNTRY = f"""
    SELECT row_number() OVER (ORDER BY avg_solved DESC NULLS FIRST, country NULLS LAST) AS position, *
    FROM (SELECT country, avg({sum_as_bigint(*COUNT_COLUMNS[:3])}) AS avg_solved, avg({sum_as_bigint(*COUNT_COLUMNS[3:])}) AS avg_ac
          FROM {SOLVED_ROWS} JOIN ranked_users USING (username) GROUP BY ALL)
"""

ROSTER_RANGES_TO_REPORTS = f"""
    WITH covered AS (
        SELECT run_no, line_no FROM ranked_users, (VALUES (1), (2), (3)) runs(run_no)
        QUALIFY row_number() OVER (PARTITION BY run_no ORDER BY line_no)
            <= run_no * count(*) OVER (PARTITION BY run_no) // 3),
    languages AS (SELECT * FROM covered JOIN ({ENRICH_LANGUAGE_STATS}) USING (line_no)),
    solved AS (SELECT * FROM covered JOIN ({ENRICH_SOLVED_STATS}) USING (line_no))
    SELECT run_no, 'popular_languages' AS report, NULL AS country, languageName AS languagename,
        count(DISTINCT username) AS user_count, NULL AS avg_solved, NULL AS avg_ac
    FROM languages GROUP BY ALL
    UNION ALL
    SELECT run_no, 'languages_by_country', country, languageName, count(DISTINCT username), NULL, NULL
    FROM languages JOIN ranked_users USING (username) GROUP BY ALL
    UNION ALL
    SELECT run_no, 'avg_solved_by_country', country, NULL, NULL,
        avg(easy::BIGINT + medium + hard), avg(ac_easy::BIGINT + ac_medium + ac_hard)
    FROM solved JOIN ranked_users USING (username) GROUP BY ALL
"""

DATABASE_PUBLISH = """
    SELECT line_no, username, display_name, country, hard, ac_hard FROM ranked_users JOIN solved_stats USING (username)
"""

FETCH_ROWS = "SELECT languagename, problemssolved FROM language_stats WHERE username = 'drill_bot'"


def _build_audit_query(
    table: str,
    header_condition: str,
    key_columns: str,
    numeric_columns: tuple[str, ...],
    reference_table: str,
) -> str:
    bad_number_condition = " OR ".join(
        f"coalesce({parse_int(column)}, -1) < 0" for column in numeric_columns
    )
    return f"""
        SELECT '{table}' AS table_name, count(*) AS checked,
            count(*) FILTER (NOT is_data) AS header_line,
            count(*) FILTER (is_data AND coalesce({strip_whitespace("username")}, '') = '') AS no_username,
            count(*) FILTER (is_named) - count(DISTINCT row({key_columns})) FILTER (is_named) AS repeated_key,
            count(*) FILTER (is_data AND ({bad_number_condition})) AS bad_number,
            count(*) FILTER (is_named AND NOT is_known) AS orphan
        FROM (SELECT *, NOT {header_condition} AS is_data, NOT {header_condition} AND username IS NOT NULL AS is_named,
                     EXISTS (SELECT 1 FROM {reference_table} n WHERE n.username = t.username) AS is_known
              FROM {table} t)"""


STATS_QUALITY_AUDIT = f"""
    SELECT table_name, rule, checked, failed
    FROM ({_build_audit_query("ranked_users", "false", "username", ("global_rank", "score", "contests_attended"), SOLVED_ROWS)}
          UNION ALL
          {_build_audit_query("language_stats", IS_LANGUAGE_HEADER, "username, languagename", ("problemssolved",), "ranked_users")}
          UNION ALL
          {_build_audit_query("solved_stats", IS_SOLVED_HEADER, "username", COUNT_COLUMNS, "ranked_users")})
    UNPIVOT (failed FOR rule IN (header_line, no_username, repeated_key, bad_number, orphan))
"""

COUNTRY_LEADERS = f"""
    WITH scored AS (
        SELECT * FROM (SELECT line_no, country, username, {parse_int("score")} AS score FROM ranked_users)
        WHERE score IS NOT NULL AND username <> 'N/A'
        QUALIFY line_no = max(line_no) OVER (PARTITION BY username))
    SELECT country, (row_number() OVER (PARTITION BY country ORDER BY score DESC, username))::INT AS position,
        username, score,
        (SELECT max({sum_as_bigint(*COUNT_COLUMNS[3:])}) FROM solved_stats s WHERE s.username = u.username) AS accepted_total,
        (SELECT languagename FROM language_stats l
         WHERE l.username = u.username AND languagename IS NOT NULL AND {parse_int("problemssolved")} IS NOT NULL
         ORDER BY {parse_int("problemssolved")} DESC, languagename LIMIT 1) AS main_language
    FROM scored u QUALIFY position <= 10
"""
