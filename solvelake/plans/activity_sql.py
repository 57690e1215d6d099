"""DuckDB reference SQL for the practice activity queries."""

from solvelake.plans.problems_sql import QUESTION_COUNTS
from solvelake.plans.sql_terms import DISTINCT_SUBMISSIONS

_DIFFICULTY_ORDER = "list_position(['All', 'Easy', 'Medium', 'Hard'], difficulty)"
_LATEST_FIRST_WINDOW = (
    "PARTITION BY username ORDER BY submitted_at DESC, submission_id DESC"
)

SUBMIT_STATS = f"""
    SELECT u.username, coalesce(u.difficulty, 'All') AS difficulty,
        count(DISTINCT question_id) AS tried, count(submission_id) AS submissions,
        count(DISTINCT question_id) FILTER (status = 'Accepted') AS solved,
        count(*) FILTER (status = 'Accepted') AS ac_submissions
    FROM (SELECT username, unnest(['Easy', 'Medium', 'Hard']) AS difficulty FROM user_profiles) u
    LEFT JOIN (SELECT * FROM {DISTINCT_SUBMISSIONS} JOIN problems USING (question_id)) s
        ON s.username = u.username AND s.difficulty = u.difficulty
    GROUP BY u.username, ROLLUP (u.difficulty)
"""

QUESTION_PROGRESS = f"""
    SELECT username, difficulty, solved AS accepted, tried - solved AS failed, count - tried AS untouched
    FROM ({SUBMIT_STATS}) JOIN ({QUESTION_COUNTS}) USING (difficulty) WHERE difficulty <> 'All'
"""

BEATS_PERCENTAGE = f"""
    SELECT username, difficulty, solved,
        100 * (rank() OVER (PARTITION BY difficulty ORDER BY solved) - 1) / count(*) OVER (PARTITION BY difficulty)
            AS percentage
    FROM ({SUBMIT_STATS}) WHERE difficulty <> 'All'
"""

LANGUAGE_COUNTS = """
    SELECT username, lang, count(DISTINCT question_id) AS problems_solved
    FROM submissions WHERE status = 'Accepted' AND question_id IS NOT NULL GROUP BY ALL
"""

SKILL_STATS = """
    SELECT username, tag.tier AS tier, tag.slug AS tag_slug, count(DISTINCT question_id) AS problems_solved
    FROM submissions JOIN (SELECT question_id, unnest(topic_tags) AS tag FROM problems) USING (question_id)
    WHERE status = 'Accepted' AND tag.slug IS NOT NULL AND tag.tier IN ('fundamental', 'intermediate', 'advanced')
    GROUP BY ALL
"""

SUBMISSION_CALENDAR = f"""
    SELECT username, submitted_at::DATE AS day, epoch(submitted_at::DATE)::BIGINT AS day_epoch, count(*) AS submissions
    FROM {DISTINCT_SUBMISSIONS} GROUP BY ALL
"""

YEAR_CALENDAR = f"""
    WITH marked AS (
        SELECT *, year(day)::INT AS year,
            lag(day) OVER (PARTITION BY username, year(day) ORDER BY day) IS DISTINCT FROM day - 1 AS starts_run
        FROM ({SUBMISSION_CALENDAR})),
    runs AS (
        SELECT *, day - max(day) FILTER (starts_run) OVER (PARTITION BY username ORDER BY day) + 1 AS run FROM marked),
    per_year AS (
        SELECT username, year, sum(submissions)::BIGINT AS submissions, count(*)::INT AS total_active_days,
            max(run)::INT AS streak
        FROM runs GROUP BY ALL)
    SELECT per_year.*, list_sort(list(year) OVER (PARTITION BY username)) AS active_years,
        coalesce(len(list_filter(badges, lambda b: b.category = 'daily' AND year(b.earned_on) = year)), 0)::INT
            AS daily_badges
    FROM per_year LEFT JOIN user_profiles USING (username)
"""

RECENT_SUBMISSIONS = f"""
    SELECT username, (row_number() OVER ({_LATEST_FIRST_WINDOW}))::INT AS position,
        submission_id, title, title_slug, submitted_at, status, lang
    FROM {DISTINCT_SUBMISSIONS} JOIN problems USING (question_id) QUALIFY position <= 20
"""

RECENT_ACCEPTED = f"""
    SELECT username, (row_number() OVER ({_LATEST_FIRST_WINDOW}))::INT AS position,
        submission_id, title, title_slug, submitted_at, lang
    FROM (SELECT * FROM {DISTINCT_SUBMISSIONS} JOIN problems USING (question_id) WHERE status = 'Accepted'
          QUALIFY question_id IS DISTINCT FROM lag(question_id) OVER ({_LATEST_FIRST_WINDOW}))
    QUALIFY position <= 20
"""

PROFILE_ASSEMBLE = f"""
    WITH stats AS (
        SELECT username,
            list({{'difficulty': difficulty, 'count': tried, 'submissions': submissions}} ORDER BY {_DIFFICULTY_ORDER})
                AS total_submission_num,
            list({{'difficulty': difficulty, 'count': solved, 'submissions': ac_submissions}} ORDER BY {_DIFFICULTY_ORDER})
                AS ac_submission_num
        FROM ({SUBMIT_STATS}) GROUP BY username),
    calendars AS (
        SELECT username, list({{'day': day, 'submissions': submissions}} ORDER BY day) AS calendar
        FROM ({SUBMISSION_CALENDAR}) GROUP BY username),
    recent AS (
        SELECT username, list(struct_pack(title_slug, submitted_at, status, lang) ORDER BY position) AS newest
        FROM ({RECENT_SUBMISSIONS}) GROUP BY username)
    SELECT username, real_name, country, ranking, reputation, points, badges,
        (SELECT list({{'difficulty': difficulty, 'count': count}} ORDER BY {_DIFFICULTY_ORDER}) FROM ({QUESTION_COUNTS}))
            AS all_questions_count,
        total_submission_num, ac_submission_num,
        coalesce(calendar, []) AS calendar, coalesce(newest, []) AS recent_submissions
    FROM user_profiles JOIN stats USING (username)
    LEFT JOIN calendars USING (username) LEFT JOIN recent USING (username)
"""
