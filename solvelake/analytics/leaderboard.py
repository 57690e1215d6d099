"""Per-crawl users, ingestion counts and rank changes derived from leaderboard entries."""

from __future__ import annotations

from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    min_by,
    struct,
    when,
)

from solvelake.functions.text import decimal_sort_key, whole_number, sum_integer_strings
from solvelake.operators.ranking import (
    max_row_per_key,
    min_row_per_key,
    top_n_per_group,
    with_row_number,
)
from solvelake.sources.leaderboard_html import (
    NOT_AVAILABLE,
    parse_entries,
    read_ranked_entries,
)
from solvelake.sources.tables import ACCEPTED_COUNT_COLUMNS, USER_COLUMNS

# Sort key that orders entries as they were crawled.
CRAWL_ORDER_COLUMNS = ("page", "capture_id", "row_pos")


def parse_ranked_entries(
    pages: DataFrame, skipped_counter: Accumulator | None = None
) -> DataFrame:
    """Parse all ranked entries, without deduplication, with their `crawl_no` and crawl order columns."""
    return read_ranked_entries(
        pages.select("capture_id", "crawl_no", "page", "html"), skipped=skipped_counter
    )


def keep_first_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate entries by crawl and username, keeping the first crawled even if a later one ranks better.

    Ranks shift while a crawl runs, so a user can appear again on the next page.
    """
    return min_row_per_key(entries, ["crawl_no", "username"], CRAWL_ORDER_COLUMNS)


def get_crawl_users(
    pages: DataFrame, skipped_counter: Accumulator | None = None
) -> DataFrame:
    """Return one row per crawl and username, with its `position` by numeric rank. Non-numeric ranks sort last."""
    users = keep_first_entries(parse_ranked_entries(pages, skipped_counter)).select(
        "crawl_no", *USER_COLUMNS
    )
    users = users.withColumn("rank_key", decimal_sort_key("global_rank"))
    ordered = with_row_number(
        users, [asc_nulls_last("rank_key"), "username"], ["crawl_no"]
    )
    return ordered.select("crawl_no", "position", *USER_COLUMNS)


def compute_ingest_counts(pages: DataFrame) -> DataFrame:
    """Count each capture's entries: all `found`, those `parsed` with a rank, and those `kept` after deduplication."""
    entries = parse_entries(pages.select("capture_id", "crawl_no", "page", "html"))
    is_ranked = col("global_rank").isNotNull()
    # Grouping sets count per capture and deduplicate per username in one aggregation, so each page is parsed once.
    grouped = entries.groupingSets(
        [["capture_id"], ["crawl_no", "username"]], "capture_id", "crawl_no", "username"
    ).agg(
        count("*").alias("found"),
        count_if(is_ranked).alias("parsed"),
        F.min(when(is_ranked, struct("page", "capture_id")))["capture_id"].alias(
            "first_capture"
        ),
    )
    is_capture_group = col("capture_id").isNotNull()
    counts = grouped.groupBy(
        coalesce("capture_id", "first_capture").alias("capture_id")
    ).agg(
        F.sum(when(is_capture_group, col("found"))).alias("found"),
        F.sum(when(is_capture_group, col("parsed"))).alias("parsed"),
        count_if(~is_capture_group).alias("kept"),
    )
    captures = pages.select("capture_id", "crawl_no", "page")
    return captures.join(counts, "capture_id", "left").fillna(
        0, ["found", "parsed", "kept"]
    )


def get_latest_crawl_numbers(pages: DataFrame, limit: int) -> list[int]:
    """Collect the latest `limit` crawl numbers, newest first. Filtering on them as literals prunes the pages scan."""
    crawls = pages.select("crawl_no").distinct().orderBy(desc("crawl_no"))
    return [row.crawl_no for row in crawls.take(limit)]


def compute_rank_movement(pages: DataFrame) -> DataFrame:
    """Classify each user's rank change between the two latest crawls. Older crawls are not parsed."""
    crawl_numbers = get_latest_crawl_numbers(pages, 2)
    entries = parse_ranked_entries(
        pages.filter(col("crawl_no").isin(crawl_numbers))
    ).filter(col("username") != NOT_AVAILABLE)
    is_latest_crawl = col("crawl_no").isin(crawl_numbers[:1])
    entry = struct(
        *CRAWL_ORDER_COLUMNS,
        whole_number("global_rank").alias("rank"),
        whole_number("score").alias("score"),
    )
    users = entries.groupBy("username").agg(
        F.min(when(~is_latest_crawl, entry)).alias("old"),
        F.min(when(is_latest_crawl, entry)).alias("new"),
    )
    old_rank = col("old.rank")
    new_rank = col("new.rank")
    movement = (
        when(col("old").isNull(), "entered")
        .when(col("new").isNull(), "left")
        .when(new_rank < old_rank, "up")
        .when(new_rank > old_rank, "down")
        .when(new_rank == old_rank, "same")
        .otherwise("unknown")
    )
    return users.select(
        "username",
        old_rank.alias("old_rank"),
        new_rank.alias("new_rank"),
        col("old.score").alias("old_score"),
        col("new.score").alias("new_score"),
        movement.alias("movement"),
    )


def get_accepted_totals(solved_stats: DataFrame) -> DataFrame:
    """Return each user's maximum `accepted_total` over rows where all three accepted counts are valid integers."""
    totals = solved_stats.groupBy("username").agg(
        F.max(sum_integer_strings(*ACCEPTED_COUNT_COLUMNS)).alias("accepted_total")
    )
    return totals.dropna()


def get_country_leaders(
    ranked_users: DataFrame,
    solved_stats: DataFrame,
    language_stats: DataFrame,
    limit: int = 10,
) -> DataFrame:
    """Return each country's top users by score, with their accepted total and main language.

    Each user's score and country come from their last roster row with a valid score.
    """
    scored_users = ranked_users.select(
        "line_no", "username", "country", whole_number("score").alias("score")
    ).filter(col("score").isNotNull() & (col("username") != NOT_AVAILABLE))
    latest_scores = max_row_per_key(scored_users, ["username"], ["line_no"])
    leaders = top_n_per_group(
        latest_scores, ["country"], [desc("score"), "username"], limit
    )
    main_languages = (
        language_stats.select(
            "username",
            "languagename",
            whole_number("problemssolved").cast("bigint").alias("solved"),
        )
        .dropna()
        .groupBy("username")
        .agg(
            min_by("languagename", struct(-col("solved"), "languagename")).alias(
                "main_language"
            )
        )
    )
    return (
        leaders.join(get_accepted_totals(solved_stats), "username", "left")
        .join(main_languages, "username", "left")
        .select(
            "country",
            "position",
            "username",
            "score",
            "accepted_total",
            "main_language",
        )
    )
