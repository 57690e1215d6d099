"""Ingestion queries: scraping, enrichment and CSV loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solvelake.analytics import fetching, leaderboard, roster
from solvelake.jobs import enrich, load, scrape
from solvelake.runtime import new_staging_path
from solvelake.sources.csv_files import extract_inbox_file_id, unpack_inbox
from solvelake.sources.tables import (
    USER_COLUMNS,
    read_for_parsing,
    read_table,
    table_path,
)
from solvelake.sources.warehouse import Warehouse

ROSTER_BATCH_SIZE = 84_540


def leaderboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all ranked entries from the saved leaderboard pages, without deduplication."""
    entries = leaderboard.parse_ranked_entries(
        read_for_parsing(spark, data_dir, "leaderboard_pages")
    )
    return entries.select(
        "capture_id",
        "row_pos",
        "page",
        *(name for name in USER_COLUMNS if name != "page"),
    )


def leaderboard_to_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated, rank-ordered users CSV for each crawl and return the rows."""
    return scrape.scrape(
        read_for_parsing(spark, data_dir, "leaderboard_pages"),
        new_staging_path(spark, "scrape"),
    ).users


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries found, parsed and retained for each saved page."""
    return leaderboard.compute_ingest_counts(
        read_for_parsing(spark, data_dir, "leaderboard_pages")
    )


def crawl_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the page ranges in each crawl that have no usable capture."""
    return fetching.find_crawl_gaps(
        read_for_parsing(spark, data_dir, "leaderboard_pages")
    )


def roster_slice(
    spark: SparkSession,
    data_dir: str,
    start: int | None = None,
    count: int = ROSTER_BATCH_SIZE,
) -> DataFrame:
    """Return a roster batch with cleaned usernames. `start` defaults to one third of the row count."""
    roster_df = read_table(spark, data_dir, "ranked_users")
    return roster.slice_roster(
        roster_df, roster_df.count() // 3 if start is None else start, count
    )


def pending_users(
    spark: SparkSession, data_dir: str, stats_dir: str | None = None
) -> DataFrame:
    """Return the roster users that a resumed enrichment job still needs to fetch.

    `stats_dir` is the enrichment output directory and defaults to `data_dir`.
    """
    solved_df = read_table(spark, stats_dir or data_dir, "solved_stats")
    return roster.pending_users(read_table(spark, data_dir, "ranked_users"), solved_df)


def refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster users' requests that never succeeded, with the latest failure for each."""
    return fetching.build_refetch_queue(*_read_enrichment_inputs(spark, data_dir))


def enrich_solved_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the roster and return the attempted and accepted counts for each roster line."""
    return enrich.enrich(
        *_read_enrichment_inputs(spark, data_dir),
        Warehouse(spark, new_staging_path(spark, "enrich")),
    ).solved


def enrich_language_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the roster and return the language stats for each roster line."""
    return enrich.enrich(
        *_read_enrichment_inputs(spark, data_dir),
        Warehouse(spark, new_staging_path(spark, "enrich")),
    ).languages


def enrich_resume(
    spark: SparkSession, data_dir: str, slices: int = 3, writes_per_run: int = 3
) -> DataFrame:
    """Enrich the roster in slices over several short runs, then count rows per roster line in both tables.

    An odd `writes_per_run` interrupts a run between a slice's two writes. Each run resumes from the
    persisted state, and the final run is a no-op.
    """
    roster_df, responses_df = _read_enrichment_inputs(spark, data_dir)
    staging_dir = new_staging_path(spark, "enrich")
    slice_size = roster_df.count() // slices + 1
    while True:
        job = enrich.ResumableEnrichment(Warehouse(spark, staging_dir))
        if not job.run(roster_df, responses_df, slice_size, writes_per_run):
            return job.rows_per_line()


def load_users_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scraped users CSVs into the typed `users` table."""
    return _load_dataset(spark, data_dir, "users")


def load_language_stats_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the language CSVs from all enrichment runs into one typed table, dropping embedded header rows."""
    return _load_dataset(spark, data_dir, "language_stats")


def load_solved_stats_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the solved-count CSVs from all enrichment runs into one typed table, quarantining malformed rows."""
    return _load_dataset(spark, data_dir, "solved_stats")


def load_submissions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the submission CSVs into a typed table, coercing each file's accepted flag by truthiness."""
    return _load_dataset(spark, data_dir, "submissions")


def load_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every dataset with schema inference and describe the resulting tables."""
    staging_dir = new_staging_path(spark, "load")
    csv_dirs = unpack_inbox(
        read_for_parsing(spark, data_dir, "csv_files"), f"{staging_dir}/csv"
    )
    return load.describe_tables(
        spark,
        load.load_tables(
            csv_dirs, Warehouse(spark, f"{staging_dir}/tables"), infer=True
        ),
    )


def _read_enrichment_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    roster_df = enrich.read_roster(spark, table_path(data_dir, "ranked_users"))
    return roster_df, read_for_parsing(spark, data_dir, "api_responses")


def _load_dataset(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    staging_dir = new_staging_path(spark, "load")
    csv_dirs = unpack_inbox(
        read_for_parsing(spark, data_dir, "csv_files"), f"{staging_dir}/csv", [dataset]
    )
    warehouse = Warehouse(spark, f"{staging_dir}/tables")
    file_id = extract_inbox_file_id("source_file").alias("file_id")
    return load.load_table(
        csv_dirs[dataset], warehouse, dataset, load.DECLARED_TYPES[dataset], [file_id]
    )
