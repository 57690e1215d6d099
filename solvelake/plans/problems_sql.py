"""DuckDB SQL equivalents of the catalogue and problem statistics queries."""

from solvelake.plans.sql_terms import DIFFICULTIES, DISTINCT_SUBMISSIONS, parse_int

_TAG_SLUGS = "list_transform(topic_tags, lambda tag: tag.slug)"
_ALL_TAGS_FILTER = f"list_has_all({_TAG_SLUGS}, ['sequences', 'counting']) AND upper(difficulty) = 'MEDIUM'"

PROBLEM_FILTER = " UNION ALL ".join(
    f"SELECT '{request}' AS request, question_id, title_slug, difficulty FROM problems WHERE {condition}"
    for request, condition in {
        "all_tags": _ALL_TAGS_FILTER,
        "any_tag": f"list_has_any({_TAG_SLUGS}, ['memo-tables', 'range-trees'])",
        "difficulty_only": "upper(difficulty) = 'HARD'",
        "unfiltered": "true",
    }.items()
)

PROBLEM_PAGE = " UNION ALL ".join(
    f"""
    SELECT '{request}' AS request,
        row_number() OVER (ORDER BY {parse_int("frontend_id")} NULLS LAST, question_id) AS position,
        count(*) OVER () AS total, question_id, frontend_id, title, difficulty
    FROM problems WHERE {condition} QUALIFY position BETWEEN {first_position} AND {last_position}
    """
    for request, condition, first_position, last_position in [
        ("default", "true", 1, 20),
        ("skip_only", "true", 101, 101),
        ("filtered", _ALL_TAGS_FILTER, 21, 70),
    ]
)

PROBLEM_LOOKUP = """
    SELECT title_slug, question_id IS NOT NULL AS found,
        question_id, frontend_id, title, difficulty, is_paid_only, likes, dislikes, content
    FROM (SELECT DISTINCT request_key AS title_slug FROM api_responses WHERE kind = 'problem')
    LEFT JOIN problems USING (title_slug)
"""

DAILY_LOOKUP = """
    SELECT DISTINCT * FROM (
        SELECT unnest(daily_dates) AS challenge_date, question_id, '/problems/' || title_slug || '/' AS link,
            frontend_id, title, difficulty, is_paid_only
        FROM problems)
    WHERE challenge_date IS NOT NULL
"""

QUESTION_COUNTS = f"""
    SELECT coalesce(l.difficulty, 'All') AS difficulty, count(question_id) AS count
    FROM {DIFFICULTIES} l LEFT JOIN problems p ON p.difficulty = l.difficulty GROUP BY ROLLUP (l.difficulty)
"""

ACCEPTANCE_RATE = f"""
    SELECT question_id, title_slug, count(*) FILTER (status = 'Accepted') AS total_accepted,
        count(submission_id) AS total_submissions, 100 * total_accepted / nullif(total_submissions, 0) AS ac_rate
    FROM problems LEFT JOIN {DISTINCT_SUBMISSIONS} USING (question_id) GROUP BY question_id, title_slug
"""

PROBLEM_SEARCH = rf"""
    WITH tagged AS (
        SELECT *, list_sort(list_distinct(list_filter(
            coalesce({_TAG_SLUGS}, []), lambda slug: regexp_full_match(slug, '[^\t-\r\x85\pZ]+')))) AS slugs
        FROM problems JOIN (SELECT question_id, ac_rate FROM ({ACCEPTANCE_RATE})) USING (question_id)),
    searches AS (
        SELECT wanted, unnest(['EASY', 'MEDIUM', 'HARD', '']) AS level
        FROM (SELECT slugs AS wanted FROM tagged UNION SELECT [unnest(slugs)] FROM tagged UNION SELECT [])),
    matches AS (
        SELECT *, row_number() OVER (search ORDER BY {parse_int("frontend_id")} NULLS LAST, question_id) - 1 AS place,
            count(question_id) OVER search AS total
        FROM searches LEFT JOIN tagged ON list_has_all(slugs, wanted) AND level IN ('', upper(difficulty))
        WINDOW search AS (PARTITION BY wanted, level))
    SELECT coalesce(array_to_string(wanted, ' '), '') AS tags, level AS difficulty, (place // 20 * 20)::INT AS skip,
        total::INT AS totalQuestions, count(question_id)::INT AS count,
        coalesce(list(struct_pack(
            questionFrontendId := frontend_id, title := title, titleSlug := title_slug,
            difficulty := matches.difficulty, isPaidOnly := is_paid_only, acRate := ac_rate,
            hasSolution := solution IS NOT NULL, hasVideoSolution := coalesce(solution.has_video, false)
        ) ORDER BY place) FILTER (question_id IS NOT NULL), []) AS problemsetQuestionList
    FROM matches GROUP BY 1, 2, 3, 4
"""

ATTEMPTS_TO_ACCEPT = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY username, question_id ORDER BY submitted_at, submission_id) AS n
        FROM {DISTINCT_SUBMISSIONS} WHERE question_id IS NOT NULL),
    efforts AS (
        SELECT question_id, min(n) FILTER (status = 'Accepted') AS attempts,
            epoch(min(submitted_at) FILTER (status = 'Accepted') - min(submitted_at)) AS took
        FROM numbered GROUP BY username, question_id)
    SELECT question_id, count(*) AS users_tried, count(attempts) AS users_solved,
        count(*) FILTER (attempts = 1) AS first_try, avg(attempts) AS avg_attempts, median(took) AS median_seconds
    FROM efforts GROUP BY question_id
"""

DAILY_CHALLENGE_TURNOUT = f"""
    WITH attempts AS (
        SELECT *, submitted_at::DATE AS day, min(submitted_at::DATE) FILTER (status = 'Accepted')
            OVER (PARTITION BY username, question_id) AS first_solved
        FROM {DISTINCT_SUBMISSIONS})
    SELECT challenge_date, question_id, count(*) FILTER (day = challenge_date) AS submissions,
        count(DISTINCT username) FILTER (day = challenge_date) AS users_tried,
        count(DISTINCT username) FILTER (day = challenge_date AND status = 'Accepted') AS users_solved,
        count(DISTINCT username) FILTER (first_solved = challenge_date) AS new_solvers,
        count(*) FILTER (challenge_date - day BETWEEN 1 AND 7) AS prior_week_submissions
    FROM ({DAILY_LOOKUP}) LEFT JOIN attempts USING (question_id) GROUP BY challenge_date, question_id
"""

CO_SOLVED_PROBLEMS = """
    WITH solves AS (
        SELECT *, count(*) OVER (PARTITION BY question_id) AS solvers
        FROM (SELECT DISTINCT username, question_id FROM submissions WHERE status = 'Accepted')),
    pairs AS (
        SELECT a.question_id, b.question_id AS other_question_id, count(*) AS shared_solvers,
            count(*) / (min(a.solvers) + min(b.solvers) - count(*)) AS similarity
        FROM solves a JOIN solves b ON a.username = b.username AND a.question_id <> b.question_id
        GROUP BY ALL HAVING shared_solvers >= 3)
    SELECT question_id,
        (row_number() OVER (PARTITION BY question_id ORDER BY similarity DESC, other_question_id))::INT AS position,
        other_question_id, shared_solvers, similarity
    FROM pairs QUALIFY position <= 5
"""

SIMILAR_PROBLEM_GROUPS = """
    WITH RECURSIVE named AS (
        SELECT question_id AS a, unnest(json_extract_string(
            CASE WHEN json_valid(similar_questions) THEN similar_questions END, '$[*].titleSlug')) AS title_slug
        FROM problems),
    links AS (SELECT a, question_id AS b FROM named JOIN problems USING (title_slug)),
    both_ways AS (SELECT a, b FROM links UNION ALL SELECT b, a FROM links),
    reach(question_id, reached) AS (
        SELECT question_id, question_id FROM problems
        UNION SELECT question_id, b FROM reach JOIN both_ways ON a = reached),
    families AS (SELECT question_id, min(reached) AS family_id FROM reach GROUP BY question_id),
    solvers AS (
        SELECT family_id, count(DISTINCT username) AS n FROM families JOIN submissions USING (question_id)
        WHERE status = 'Accepted' GROUP BY family_id)
    SELECT question_id, family_id, count(*) OVER (PARTITION BY family_id) AS family_size,
        coalesce(n, 0) AS family_solvers
    FROM families LEFT JOIN solvers USING (family_id)
"""
