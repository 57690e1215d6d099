"""The scrape job: parse saved leaderboard pages into one users CSV per crawl."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from solvelake.analytics.leaderboard import get_crawl_users
from solvelake.sources.csv_files import write_csv
from solvelake.sources.tables import USER_COLUMNS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScrapeResult:
    """The saved users with their crawl and position, plus counts of saved users and unparseable pages."""

    users: DataFrame
    saved: int
    skipped_pages: int


def scrape(
    pages: DataFrame,
    folder: str,
    first_page: int | None = None,
    last_page: int | None = None,
) -> ScrapeResult:
    """Overwrite `folder`/crawl_no=N with each crawl's users, deduplicated and in rank order.

    The page range is inclusive. Error pages and unranked entries are skipped, and no partition is
    written for a crawl without entries.
    """
    if first_page is not None:
        pages = pages.filter(col("page") >= first_page)
    if last_page is not None:
        pages = pages.filter(col("page") <= last_page)
    skipped_pages = pages.sparkSession.sparkContext.accumulator(0)
    users = get_crawl_users(pages, skipped_pages)
    write_csv(
        users.orderBy("crawl_no", "position").select("crawl_no", *USER_COLUMNS),
        folder,
        ["crawl_no"],
    )
    saved_count = users.count()
    log.info(
        "Saved %d users to %s, and skipped %d unreadable pages",
        saved_count,
        folder,
        skipped_pages.value,
    )
    return ScrapeResult(users, saved_count, skipped_pages.value)
