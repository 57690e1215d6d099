"""The report job: build sorted CSV reports from the source tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from solvelake.analytics.reports import REPORTS, Report
from solvelake.runtime import run_concurrently
from solvelake.sources.csv_files import read_written_csv, write_csv
from solvelake.sources.warehouse import Warehouse

REPORT_TABLES = ("users", "language_stats", "solved_stats")


def read_report_tables(
    warehouse: Warehouse, users: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Read the reports' source tables. If given, `users` overrides the warehouse's users table."""
    return {
        name: users if name == "users" and users is not None else warehouse.table(name)
        for name in REPORT_TABLES
    }


def publish_report(
    report: Report, tables: Mapping[str, DataFrame], folder: str
) -> DataFrame:
    """Overwrite the report's sorted CSV under `folder` and return its rows with their `position`."""
    report_df = report.ordered(tables)
    write_csv(report_df.drop("position"), f"{folder}/{report.name}")
    return report_df


def publish_reports(
    tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Publish all three reports concurrently."""
    spark = tables["users"].sparkSession
    report_dfs = run_concurrently(
        spark, *(partial(publish_report, report, tables, folder) for report in REPORTS)
    )
    return {report.name: df for report, df in zip(REPORTS, report_dfs)}


def read_reports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the reports published under `folder`."""
    return {
        report.name: read_written_csv(spark, f"{folder}/{report.name}", report.schema)
        for report in REPORTS
    }
