"""DuckDB reference SQL for the contest queries."""

from solvelake.plans.sql_terms import DISTINCT_CONTEST_RESULTS, DISTINCT_SUBMISSIONS

CONTEST_STANDING = f"""
    WITH records AS (
        SELECT username, count(contest_id) AS attended,
            last(rating ORDER BY contest_start, contest_id) FILTER (isfinite(rating)) AS rating
        FROM user_profiles LEFT JOIN {DISTINCT_CONTEST_RESULTS} USING (username) GROUP BY username),
    newest_badges AS (
        SELECT username, first(b.name ORDER BY b.earned_on DESC, b.name) AS badge
        FROM (SELECT username, unnest(badges) AS b FROM user_profiles)
        WHERE b.category = 'contest' AND b.name IS NOT NULL AND b.earned_on IS NOT NULL GROUP BY username),
    rated AS (
        SELECT username, badge, rank() OVER (ORDER BY rating DESC) AS global_ranking,
            count(*) OVER () AS total_participants
        FROM records LEFT JOIN newest_badges USING (username) WHERE rating IS NOT NULL)
    SELECT username, attended, rating, global_ranking, total_participants,
        100 * global_ranking / total_participants AS top_percentage, badge
    FROM records LEFT JOIN rated USING (username)
"""

CONTEST_TIMELINE = f"""
    WITH contests AS (SELECT contest_id, min(contest_start) AS contest_start FROM contest_results GROUP BY contest_id),
    grid AS (SELECT username, unnest((SELECT list(contests) FROM contests), recursive := true) FROM user_profiles),
    carried AS (
        SELECT username, contest_id, grid.contest_start, r.contest_title IS NOT NULL AS attended,
            problems_solved, finish_seconds,
            coalesce(last_value(CASE WHEN isfinite(rating) THEN rating END IGNORE NULLS)
                OVER (PARTITION BY username ORDER BY grid.contest_start, contest_id), 1500) AS rating
        FROM grid LEFT JOIN {DISTINCT_CONTEST_RESULTS} r USING (username, contest_id))
    SELECT username, contest_id, contest_start, attended, rating,
        CASE sign(rating - lag(rating, 1, 1500) OVER (PARTITION BY username ORDER BY contest_start, contest_id))
            WHEN 1 THEN 'UP' WHEN -1 THEN 'DOWN' ELSE 'NONE' END AS trend_direction,
        CASE WHEN attended THEN problems_solved ELSE 0 END AS problems_solved,
        CASE WHEN attended THEN finish_seconds ELSE 0 END AS finish_seconds
    FROM carried
"""

CONTEST_PLACINGS = f"""
    SELECT contest_id, username, problems_solved, finish_seconds,
        rank() OVER (PARTITION BY contest_id ORDER BY problems_solved DESC NULLS LAST, finish_seconds NULLS LAST)
            AS ranking,
        count(*) OVER (PARTITION BY contest_id) AS entrants
    FROM {DISTINCT_CONTEST_RESULTS}
"""

ACCEPTANCE_BY_RATING = f"""
    WITH ratings AS (
        SELECT username, contest_start, arg_max(rating, contest_id) AS rating
        FROM contest_results WHERE isfinite(rating) GROUP BY ALL),
    judged AS (SELECT * FROM {DISTINCT_SUBMISSIONS} JOIN problems USING (question_id) WHERE status IS NOT NULL)
    SELECT (floor(rating / 100) * 100)::BIGINT AS rating_band, difficulty, count(*) AS submissions,
        count(*) FILTER (status = 'Accepted') AS accepted, count(DISTINCT s.username) AS users,
        100 * count(*) FILTER (status = 'Accepted') / count(*) AS ac_rate
    FROM judged s ASOF LEFT JOIN ratings r ON r.username = s.username AND r.contest_start <= s.submitted_at
    GROUP BY ALL
"""
