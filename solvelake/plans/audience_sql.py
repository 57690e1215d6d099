"""DuckDB reference SQL for the audience queries, including exact baselines for the sketch estimates."""

from solvelake.plans.sql_terms import COUNT_COLUMNS, LANGUAGE_ROWS, sum_as_bigint

COHORT_RETENTION = """
    WITH active AS (
        SELECT *, min(month) OVER (PARTITION BY username) AS cohort_month
        FROM (SELECT DISTINCT username, date_trunc('month', submitted_at)::DATE AS month FROM submissions)),
    sizes AS (SELECT cohort_month, count(DISTINCT username) AS cohort_size FROM active GROUP BY cohort_month)
    SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, count(*) AS active_users,
        cohort_size, count(*) / cohort_size AS retention
    FROM active JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_size
"""

LANGUAGE_PAIRS = f"""
    WITH used AS (
        SELECT *, count(*) OVER (PARTITION BY languagename) AS users
        FROM (SELECT DISTINCT username, languagename FROM {LANGUAGE_ROWS})
        WHERE username IS NOT NULL AND languagename IS NOT NULL)
    SELECT a.languagename AS language_a, b.languagename AS language_b, count(*) AS users_both,
        a.users AS users_a, b.users AS users_b,
        count(*) * (SELECT count(DISTINCT username) FROM used) / (a.users * b.users) AS lift
    FROM used a JOIN used b ON a.username = b.username AND a.languagename < b.languagename
    GROUP BY a.languagename, b.languagename, a.users, b.users
"""

EXACT_LANGUAGE_REACH = f"""
    SELECT ['country_language', 'country', 'language', 'total'][grouping(country, languagename) + 1] AS level,
        country, languagename, count(DISTINCT username) AS users
    FROM {LANGUAGE_ROWS} JOIN ranked_users USING (username)
    GROUP BY CUBE (country, languagename) HAVING count(*) > 0
"""

EXACT_ACTIVE_USERS = """
    WITH active AS (SELECT DISTINCT username, submitted_at::DATE AS day FROM submissions)
    SELECT d.day, count(DISTINCT username) FILTER (a.day = d.day) AS active_1d,
        count(DISTINCT username) FILTER (a.day > d.day - 7) AS active_7d, count(DISTINCT username) AS active_30d
    FROM (SELECT DISTINCT day FROM active) d JOIN active a ON a.day BETWEEN d.day - 29 AND d.day GROUP BY d.day
"""

SORTED_TOTALS_BY_COUNTRY = f"""
    SELECT country, list(total ORDER BY total) AS totals
    FROM (SELECT username, max({sum_as_bigint(*COUNT_COLUMNS[3:])}) AS total FROM solved_stats GROUP BY username)
    JOIN (SELECT DISTINCT username, country FROM ranked_users) USING (username)
    WHERE total IS NOT NULL GROUP BY country
"""
