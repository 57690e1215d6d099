"""End-to-end pipelines that build the three reports from saved pages, a roster or CSV files."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from itertools import dropwhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from solvelake.analytics.enrichment import (
    enrich_roster,
    language_rows,
    solved_rows,
    get_latest_user_stats,
)
from solvelake.analytics.leaderboard import get_crawl_users, get_latest_crawl_numbers
from solvelake.analytics.reports import union_reports
from solvelake.analytics.roster import slice_roster
from solvelake.jobs.enrich import LANGUAGE_OUTPUT_COLUMNS, ResumableEnrichment
from solvelake.jobs.load import load_tables
from solvelake.jobs.report import (
    REPORT_TABLES,
    publish_reports,
    read_reports,
    read_report_tables,
)
from solvelake.runtime import run_concurrently, stage
from solvelake.sources import files
from solvelake.sources.csv_files import read_csv_folder, write_csv
from solvelake.sources.tables import SOLVED_COLUMNS, USER_COLUMNS
from solvelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_csv_pipeline(
    csv_dirs: Mapping[str, str], warehouse: Warehouse, report_dir: str
) -> DataFrame:
    """Load the three source tables from `csv_dirs`, publish the reports and return their union."""
    tables = load_tables({name: csv_dirs[name] for name in REPORT_TABLES}, warehouse)
    return union_reports(publish_reports(tables, report_dir))


def run_roster_range_pipeline(
    roster: DataFrame,
    responses: DataFrame,
    folder: str,
    start: int,
    count: int,
    slice_size: int = 10_000_000,
) -> DataFrame:
    """Enrich a range of the roster into `folder`/tables, publish cumulative reports and return their union.

    Rows processed by an earlier call are skipped. If a call was interrupted, the next one
    completes its pending writes first.
    """
    warehouse = Warehouse(roster.sparkSession, f"{folder}/tables")
    ResumableEnrichment(warehouse).run(
        slice_roster(roster, start, count), responses, slice_size
    )
    return union_reports(
        publish_reports(read_report_tables(warehouse, roster), f"{folder}/reports")
    )


def run_full_pipeline(
    pages: DataFrame, responses: DataFrame, folder: str, database: str | None = None
) -> DataFrame:
    """Scrape the latest crawl, enrich its users, load the tables, publish the reports and return their union.

    Outputs go to csv/, tables/ and reports/ under `folder`. Each stage overwrites its outputs and
    then writes a success marker. An interrupted run resumes at the first stage without a marker;
    after a completed run, the next call starts a new run that overwrites the same outputs.
    """
    spark = pages.sparkSession
    csv_dirs = {name: f"{folder}/csv/{name}" for name in REPORT_TABLES}
    warehouse = Warehouse(spark, f"{folder}/tables", database)
    stages = {
        "scrape": lambda: _scrape_latest_crawl(pages, csv_dirs["users"]),
        "enrich": lambda: _enrich_to_csv(responses, csv_dirs),
        "load": lambda: load_tables(csv_dirs, warehouse),
        "report": lambda: publish_reports(
            read_report_tables(warehouse), f"{folder}/reports"
        ),
    }

    run_id = max(map(int, files.list_dir(spark, f"{folder}/runs")), default=1)
    if files.exists(spark, f"{folder}/runs/{run_id}/report"):
        run_id += 1
    for stage_name in dropwhile(
        lambda name: files.exists(spark, f"{folder}/runs/{run_id}/{name}"), stages
    ):
        log.info("Run %d: %s", run_id, stage_name)
        stages[stage_name]()
        files.touch(spark, f"{folder}/runs/{run_id}/{stage_name}")
    return union_reports(read_reports(spark, f"{folder}/reports"))


def _scrape_latest_crawl(pages: DataFrame, folder: str) -> None:
    latest_pages = pages.filter(
        col("crawl_no").isin(get_latest_crawl_numbers(pages, 1))
    )
    write_csv(
        get_crawl_users(latest_pages).orderBy("position").select(*USER_COLUMNS), folder
    )


def _enrich_to_csv(responses: DataFrame, csv_dirs: Mapping[str, str]) -> None:
    spark = responses.sparkSession
    users_csv = read_csv_folder(spark, csv_dirs["users"])
    # The entire roster is processed, so line numbers don't need to be consecutive.
    roster = users_csv.records.select(
        col("offset").alias("line_no"), users_csv.cell("username").alias("username")
    )
    enriched = stage(
        enrich_roster(roster, get_latest_user_stats(responses)), "enriched-roster"
    )
    run_concurrently(
        spark,
        lambda: write_csv(
            solved_rows(enriched).select(*SOLVED_COLUMNS), csv_dirs["solved_stats"]
        ),
        lambda: write_csv(
            language_rows(enriched).select(*LANGUAGE_OUTPUT_COLUMNS),
            csv_dirs["language_stats"],
        ),
    )
