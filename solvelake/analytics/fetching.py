"""Work queues of failed or missing requests for the crawler and fetcher, which run outside Spark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    max_by,
    struct,
)

from solvelake.analytics.leaderboard import parse_ranked_entries
from solvelake.analytics.roster import clean_usernames
from solvelake.operators.ranking import with_row_number
from solvelake.sources.responses import OK, RECENCY_COLUMNS, decode, error_message

ENRICHMENT_KINDS = ("profile", "languages")


def build_refetch_queue(
    roster: DataFrame, responses: DataFrame, kinds: Sequence[str] = ENRICHMENT_KINDS
) -> DataFrame:
    """Return each roster username and kind with no successful response, with its `attempts` and last outcome.

    Enrichment writes zeros for these users, so they count as processed and lower the averages until
    they are refetched.
    """
    expected_requests = (
        clean_usernames(roster)
        .select("username")
        .distinct()
        .withColumn("kind", explode(lit(list(kinds))))
    )
    outcome = struct(
        col("fetched_at").alias("last_attempt"),
        col("status").alias("last_status"),
        error_message().alias("last_error"),
    )
    attempt_stats = (
        decode(responses.filter(col("kind").isin(*kinds)))
        .select(
            col("request_key").alias("username"),
            "kind",
            "status",
            *RECENCY_COLUMNS,
            outcome.alias("outcome"),
        )
        .groupBy("username", "kind")
        .agg(
            count("*").alias("attempts"),
            count_if(col("status") == OK).alias("successes"),
            max_by("outcome", struct(*RECENCY_COLUMNS)).alias("last"),
        )
    )
    queue = (
        expected_requests.join(attempt_stats, ["username", "kind"], "left")
        .fillna(0)
        .filter(col("successes") == 0)
    )
    return queue.select("username", "kind", "attempts", "last.*")


def find_crawl_gaps(pages: DataFrame) -> DataFrame:
    """Find each crawl's page ranges where no capture has a ranked entry, from page 1 to the last page attempted.

    Users on these pages are missing from the crawl. Ranges are inclusive, as in the scrape job.
    """
    page = col("page").cast("bigint")
    # Add a sentinel page at each end of the crawl so that every gap lies between two valid pages.
    sentinels = pages.groupBy("crawl_no").agg(
        array(least(F.min(page) - 1, lit(0)), F.max(page) + 1).alias("ends")
    )
    valid_pages = (
        parse_ranked_entries(pages)
        .select("crawl_no", page)
        .union(sentinels.select("crawl_no", explode("ends")))
    )
    valid_pages = with_row_number(valid_pages.distinct(), ["crawl_no", "page"])
    previous_pages = valid_pages.select(
        "crawl_no", (col("position") + 1).alias("position"), page.alias("previous")
    )
    gaps = valid_pages.join(previous_pages, ["crawl_no", "position"]).filter(
        page - col("previous") > 1
    )
    first_page = (col("previous") + 1).cast("int")
    last_page = (page - 1).cast("int")
    return gaps.select(
        "crawl_no", first_page.alias("first_page"), last_page.alias("last_page")
    )
