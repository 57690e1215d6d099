"""Forum topics, official solutions, comment pagination and reply threads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    lit,
    pmod,
    substring,
    try_divide,
)

from solvelake.operators.graphs import resolve_roots
from solvelake.operators.joins import lookup
from solvelake.operators.ranking import (
    min_row_per_key,
    top_n_per_group,
    top_n,
    with_row_number,
)

DEFAULT_TRENDING_LIMIT = 20
DEFAULT_ORDER = "newest_to_oldest"
DEFAULT_PAGE_SIZE = 10
PREVIEW_LENGTH = 200

# Supported sort orders for comment pagination. Pinning does not affect the order.
COMMENT_ORDERS = {
    "newest_to_oldest": lambda: [desc("created_at"), desc("comment_id")],
    "oldest_to_newest": lambda: [asc("created_at"), asc("comment_id")],
    "most_votes": lambda: [
        desc_nulls_last("vote_count"),
        desc("created_at"),
        desc("comment_id"),
    ],
}


def get_topic_details(
    topics: DataFrame, comments: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return each topic with its post, rewards, author and top-level comment count."""
    post_columns = [
        "topic_id",
        "title",
        "content",
        "created_at",
        "view_count",
        "vote_count",
        "pinned",
        "tags",
        "coin_rewards",
    ]
    posts = with_author(
        topics.select(*post_columns, "username"),
        profiles,
        "avatar",
        "reputation",
        "is_active",
    )
    comment_counts = _count_comments(comments.filter(col("parent_id").isNull()))
    return posts.join(comment_counts, "topic_id", "left").select(
        *posts.columns,
        coalesce("top_level_comment_count", lit(0)).alias("top_level_comment_count"),
    )


def get_official_solutions(
    problems: DataFrame, topics: DataFrame, comments: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return each official solution with its average rating and first discussion topic (lowest `topic_id`)."""
    ratings = coalesce(array_compact("solution.ratings"), array())
    rating_sum = aggregate(
        ratings, lit(0).cast("bigint"), lambda acc, rating: acc + rating
    )
    solutions = problems.filter(col("solution").isNotNull()).select(
        "question_id",
        "title_slug",
        col("solution.id").alias("solution_id"),
        col("solution.title").alias("solution_title"),
        "solution.paid_only",
        array_size(ratings).cast("bigint").alias("rating_count"),
        try_divide(rating_sum, array_size(ratings)).alias("rating_average"),
    )
    candidate_topics = topics.select(
        col("solution_of").alias("question_id"), "topic_id", "view_count", "username"
    )
    count_columns = ["comment_count", "top_level_comment_count"]
    discussions = (
        min_row_per_key(
            candidate_topics.dropna(subset="question_id"), ["question_id"], ["topic_id"]
        )
        .join(_count_comments(comments), "topic_id", "left")
        .fillna(0, count_columns)
    )
    return solutions.join(
        with_author(discussions, profiles, "reputation"), "question_id", "left"
    ).select(
        *solutions.columns,
        "topic_id",
        "view_count",
        "author",
        *count_columns,
        "author_reputation",
    )


def get_trending_topics(
    topics: DataFrame,
    profiles: DataFrame,
    limit: int,
    preview_length: int = PREVIEW_LENGTH,
) -> DataFrame:
    """Return the `limit` most viewed non-hidden topics with a preview and author. A limit of 0 defaults to 20."""
    if limit is None or limit < 0:
        raise ValueError(
            "The number of trending topics is required and cannot be negative."
        )
    visible_topics = topics.filter(~col("hide_from_trending").eqNullSafe(True)).select(
        "topic_id",
        "title",
        "view_count",
        "created_at",
        substring("content", 1, preview_length).alias("content_preview"),
        "username",
    )
    top_topics = top_n(
        visible_topics,
        [desc_nulls_last("view_count"), "topic_id"],
        limit or DEFAULT_TRENDING_LIMIT,
    )
    # Pre-filter with an inner join on the small set of authors to avoid shuffling all profiles.
    authors = profiles.join(top_topics.select("username").distinct(), "username")
    return with_author(
        top_topics.select("position", *visible_topics.columns),
        authors,
        "avatar",
        "is_active",
    )


def paginate_comments(
    comments: DataFrame,
    topic_id: int | None = None,
    order: str = DEFAULT_ORDER,
    page_no: int | None = None,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Paginate top-level comments and add their direct reply counts.

    Returns all pages of all topics unless filtered by `topic_id` or `page_no` (1-based).
    """
    if order not in COMMENT_ORDERS:
        raise ValueError(
            f"order must be one of {', '.join(COMMENT_ORDERS)}, not {order!r}."
        )
    if page_size < 1 or (page_no is not None and page_no < 1):
        raise ValueError("page_no and page_size count from 1.")
    top_level = comments.filter(col("parent_id").isNull())
    if topic_id is not None:
        top_level = top_level.filter(col("topic_id") == topic_id)

    # Compute row numbers on the sort keys alone, so the comment text is shuffled only once, for the join.
    sort_keys = top_level.select(
        "comment_id", "topic_id", "created_at", "vote_count"
    ).distinct()
    if page_no is None:
        numbered = with_row_number(sort_keys, COMMENT_ORDERS[order](), ["topic_id"])
    else:
        numbered = top_n_per_group(
            sort_keys, ["topic_id"], COMMENT_ORDERS[order](), page_no * page_size
        )
        numbered = numbered.filter(col("position") > (page_no - 1) * page_size)
    page_positions = numbered.select(
        "comment_id",
        expr(f"int((position - 1) div {page_size} + 1)").alias("page_no"),
        (pmod(col("position") - 1, lit(page_size)) + 1).cast("int").alias("slot"),
    )
    reply_counts = (
        comments.dropna(subset="parent_id")
        .groupBy("parent_id")
        .agg(count_distinct("comment_id"))
        .toDF("comment_id", "num_children")
    )
    post_columns = ["username", "content", "created_at", "vote_count", "pinned"]
    return (
        top_level.dropDuplicates(["comment_id"])
        .join(page_positions, "comment_id")
        .join(reply_counts, "comment_id", "left")
        .fillna(0, ["num_children"])
        .select(
            "comment_id", "topic_id", "page_no", "slot", *post_columns, "num_children"
        )
    )


def resolve_comment_threads(comments: DataFrame) -> DataFrame:
    """Resolve each comment's root, depth and thread size; all are null if its parent chain is broken or cyclic."""
    edges = comments.select("comment_id", "topic_id", "parent_id").distinct()
    # Replies usually follow their parents in the same topic. Range partitioning co-locates them and still splits skewed topics.
    sorted_edges = edges.repartitionByRange(
        "topic_id", "comment_id"
    ).sortWithinPartitions("topic_id", "comment_id")
    roots = resolve_roots(
        sorted_edges.withColumnsRenamed({"comment_id": "node", "parent_id": "parent"})
    )
    thread_sizes = roots.groupBy("root").agg(count("*").alias("thread_size"))
    threads = lookup(roots, thread_sizes, ["root"]).select(
        col("node").alias("comment_id"),
        col("root").alias("root_id"),
        col("depth").cast("int"),
        "thread_size",
    )
    return edges.drop("parent_id").join(threads, "comment_id", "left")


def _count_comments(comments: DataFrame) -> DataFrame:
    deduplicated = comments.select(
        "comment_id", "topic_id", col("parent_id").isNull().alias("top_level")
    ).distinct()
    return deduplicated.groupBy("topic_id").agg(
        count("*").alias("comment_count"),
        count_if("top_level").alias("top_level_comment_count"),
    )


def with_author(
    posts: DataFrame, profiles: DataFrame, *profile_columns: str
) -> DataFrame:
    """Rename `username` to `author` and add `profile_columns` as `author_<name>`, null if no profile matches."""
    authors = profiles.select(
        "username", *(col(name).alias(f"author_{name}") for name in profile_columns)
    )
    return lookup(posts, authors, ["username"]).withColumnRenamed("username", "author")
