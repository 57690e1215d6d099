"""DuckDB reference SQL for the discussion forum queries."""

from solvelake.plans.sql_terms import DISTINCT_COMMENTS

_COMMENT_COUNTS = f"""(
    SELECT topic_id, count(comment_id) AS comment_count,
        count(comment_id) FILTER (parent_id IS NULL) AS top_level_comment_count
    FROM discuss_topics LEFT JOIN {DISTINCT_COMMENTS} USING (topic_id) GROUP BY topic_id)"""

OFFICIAL_SOLUTION = f"""
    SELECT question_id, title_slug, solution.id AS solution_id, solution.title AS solution_title,
        solution.paid_only AS paid_only, coalesce(list_count(solution.ratings), 0) AS rating_count,
        list_avg(solution.ratings) AS rating_average, topic_id, view_count, username AS author,
        comment_count, top_level_comment_count, reputation AS author_reputation
    FROM problems
    LEFT JOIN (SELECT * FROM discuss_topics QUALIFY topic_id = min(topic_id) OVER (PARTITION BY solution_of))
        ON solution_of = question_id
    LEFT JOIN {_COMMENT_COUNTS} USING (topic_id)
    LEFT JOIN user_profiles USING (username)
    WHERE solution IS NOT NULL
"""

TOPIC_DETAIL = f"""
    SELECT topic_id, title, content, created_at, view_count, vote_count, pinned, tags, coin_rewards,
        username AS author, avatar AS author_avatar, reputation AS author_reputation, is_active AS author_is_active,
        top_level_comment_count
    FROM discuss_topics JOIN {_COMMENT_COUNTS} USING (topic_id) LEFT JOIN user_profiles USING (username)
"""

TRENDING_TOPICS = """
    SELECT (row_number() OVER (ORDER BY view_count DESC NULLS LAST, topic_id))::INT AS position,
        topic_id, title, view_count, created_at, left(content, 200) AS content_preview,
        username AS author, avatar AS author_avatar, is_active AS author_is_active
    FROM discuss_topics LEFT JOIN user_profiles USING (username)
    WHERE hide_from_trending IS NOT TRUE QUALIFY position <= 20
"""

COMMENT_PAGE = f"""
    SELECT comment_id, topic_id, (place // 10 + 1)::INT AS page_no, (place % 10 + 1)::INT AS slot,
        username, content, created_at, vote_count, pinned,
        (SELECT count(DISTINCT r.comment_id) FROM discuss_comments r WHERE r.parent_id = c.comment_id) AS num_children
    FROM (SELECT *, row_number() OVER (PARTITION BY topic_id ORDER BY created_at DESC, comment_id DESC) - 1 AS place
          FROM {DISTINCT_COMMENTS} WHERE parent_id IS NULL) c
"""

COMMENT_THREADS = """
    WITH RECURSIVE links AS (SELECT DISTINCT comment_id, topic_id, parent_id FROM discuss_comments),
    threads(comment_id, root_id, depth) AS (
        SELECT comment_id, comment_id, 0 FROM links WHERE parent_id IS NULL
        UNION ALL
        SELECT l.comment_id, root_id, depth + 1 FROM threads t JOIN links l ON l.parent_id = t.comment_id)
    SELECT comment_id, topic_id, root_id, depth, thread_size
    FROM links
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_id) AS thread_size FROM threads) USING (comment_id)
"""
