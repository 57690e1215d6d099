"""Queries that publish or audit the roster and statistics tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from solvelake.analytics import leaderboard, reports
from solvelake.jobs import audit, chain, publish, report
from solvelake.jobs.load import DECLARED_TYPES
from solvelake.runtime import is_single_machine, new_staging_path, stage
from solvelake.sources.csv_files import unpack_inbox
from solvelake.sources.database import Database
from solvelake.sources.tables import read_for_parsing, read_table, read_tables
from solvelake.sources.warehouse import Warehouse

JDBC_URL_SETTING = "spark.solvelake.jdbc.url"
# Runs inside the driver JVM, so it only works for single-machine sessions.
EMBEDDED_DATABASE = "jdbc:derby:memory:solvelake;create=true"

SUMMARY_COLUMNS = {
    "users": ("display_name", "country"),
    "language_stats": ("languagename",),
    "solved_stats": ("hard", "ac_hard"),
}


def report_popular_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish distinct user counts per language as a sorted CSV."""
    return _publish_report(spark, data_dir, reports.POPULAR_LANGUAGES)


def report_languages_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish distinct user counts per country and language as a sorted CSV."""
    return _publish_report(spark, data_dir, reports.LANGUAGES_BY_COUNTRY)


def report_avg_solved_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the average attempted and accepted problem counts per country as a sorted CSV."""
    return _publish_report(spark, data_dir, reports.AVG_SOLVED_BY_COUNTRY)


def pages_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrape the latest crawl, enrich its users, load the tables and publish the three reports."""
    pages_df, responses_df = (
        read_for_parsing(spark, data_dir, name)
        for name in ("leaderboard_pages", "api_responses")
    )
    return chain.run_full_pipeline(
        pages_df, responses_df, new_staging_path(spark, "chain")
    )


def csv_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the users, language stats and solved stats CSVs and publish the three reports."""
    staging_dir = new_staging_path(spark, "chain")
    csv_dirs = unpack_inbox(
        read_for_parsing(spark, data_dir, "csv_files"),
        f"{staging_dir}/csv",
        report.REPORT_TABLES,
    )
    return chain.run_csv_pipeline(
        csv_dirs, Warehouse(spark, f"{staging_dir}/tables"), f"{staging_dir}/reports"
    )


def roster_ranges_to_reports(
    spark: SparkSession, data_dir: str, runs: int = 3
) -> DataFrame:
    """Incrementally enrich roster ranges into persistent tables, publishing the three reports after each run."""
    roster_df = read_table(spark, data_dir, "ranked_users")
    responses_df = read_for_parsing(spark, data_dir, "api_responses")
    staging_dir = new_staging_path(spark, "ranges")
    row_count = roster_df.count()
    boundaries = [run * row_count // runs for run in range(runs + 1)]
    report_dfs = (
        chain.run_roster_range_pipeline(
            roster_df, responses_df, staging_dir, start, stop - start
        ).select(lit(run).alias("run_no"), "*")
        for run, (start, stop) in enumerate(pairwise(boundaries), start=1)
    )
    return reduce(DataFrame.union, report_dfs)


def database_publish(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite the three database tables, then join roster lines to their hard-problem counts in the database.

    Connects to `url`, falling back to the `spark.solvelake.jdbc.url` setting and then to an embedded database.
    """
    database = _resolve_database(spark, url, properties)
    publish.publish(
        {name: read_table(spark, data_dir, name) for name in publish.PUBLISHED_TABLES},
        database,
    )
    return stage(publish.hard_problems_by_roster_line(database), "database-answer")


def csv_to_database(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
    username: str = "drill_bot",
) -> DataFrame:
    """Load the four CSV datasets into a database, then query all rows, one user's rows and that user's summary columns.

    The database is resolved as in `database_publish`. Each row's values are returned as strings in the `cells` array.
    """
    database = _resolve_database(spark, url, properties)
    staging_dir = new_staging_path(spark, "load")
    csv_dirs = unpack_inbox(
        read_for_parsing(spark, data_dir, "csv_files"),
        f"{staging_dir}/csv",
        list(DECLARED_TYPES),
    )
    publish.csv_to_database(
        csv_dirs, Warehouse(spark, f"{staging_dir}/tables"), database
    )

    def run_lookup(lookup_name: str, table: str, *fetch_args) -> DataFrame:
        df = database.fetch_rows(table, *fetch_args)
        cells = array(*(df[name].cast("string") for name in df.columns))
        return df.select(
            lit(lookup_name).alias("lookup"),
            lit(table).alias("table_name"),
            cells.alias("cells"),
        )

    lookup_dfs = [
        *(run_lookup("all", table) for table in DECLARED_TYPES),
        *(run_lookup("user", table, username) for table in DECLARED_TYPES),
        *(
            run_lookup("user_columns", table, username, columns)
            for table, columns in SUMMARY_COLUMNS.items()
        ),
    ]
    return stage(reduce(DataFrame.union, lookup_dfs), "database-answer")


def fetch_rows(
    spark: SparkSession,
    data_dir: str,
    table: str = "language_stats",
    username: str | None = "drill_bot",
    columns: Sequence[str] | None = ("languagename", "problemssolved"),
) -> DataFrame:
    """Return one user's rows from `table`. Defaults to the language stats of the automated practice account."""
    return Warehouse(spark, data_dir).fetch_rows(table, username, columns)


def stats_quality_audit(
    spark: SparkSession, data_dir: str, stats_dir: str | None = None
) -> DataFrame:
    """Count checked and failed rows per table and data quality rule, and write out the failing rows.

    `stats_dir` is the enrichment output directory and defaults to `data_dir`.
    """
    tables = audit.read_audited_tables(spark, data_dir, stats_dir)
    return audit.audit(tables, Warehouse(spark, new_staging_path(spark, "audit")))


def rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users who entered, left or changed rank between the two latest crawls."""
    return leaderboard.compute_rank_movement(
        read_for_parsing(spark, data_dir, "leaderboard_pages")
    )


def country_leaders(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top users by score in each country, with their accepted total and main language."""
    tables = read_tables(
        spark, data_dir, "ranked_users", "solved_stats", "language_stats"
    )
    return leaderboard.get_country_leaders(*tables, limit)


def _resolve_database(
    spark: SparkSession, url: str | None, properties: Mapping[str, str] | None
) -> Database:
    database = Database(
        spark,
        url or spark.conf.get(JDBC_URL_SETTING, EMBEDDED_DATABASE),
        properties or {},
    )
    if database.url == EMBEDDED_DATABASE and not is_single_machine(spark):
        raise ValueError(
            f"Executors cannot see an embedded database. Set {JDBC_URL_SETTING} to one that they can."
        )
    return database


def _publish_report(
    spark: SparkSession, data_dir: str, wanted: reports.Report
) -> DataFrame:
    tables = {
        name: read_table(spark, data_dir, "ranked_users" if name == "users" else name)
        for name in wanted.reads
    }
    return report.publish_report(wanted, tables, new_staging_path(spark, "reports"))
