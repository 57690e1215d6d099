"""The enrichment job: join a roster with saved responses and append to the solved and language tables."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr

from solvelake.analytics.enrichment import (
    enrich_roster,
    language_rows,
    solved_rows,
    get_latest_user_stats,
)
from solvelake.analytics.roster import slice_roster
from solvelake.operators.joins import with_merge_join_hint
from solvelake.operators.ranking import with_row_number
from solvelake.runtime import run_concurrently, stage
from solvelake.sources import files
from solvelake.sources.batches import BatchLog
from solvelake.sources.csv_files import read_csv_folder
from solvelake.sources.tables import (
    SOLVED_COLUMNS,
    SOLVED_COUNT_COLUMNS,
    USER_COLUMNS,
    table_path,
)
from solvelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LANGUAGE_OUTPUT_COLUMNS = ("username", "languageName", "problemsSolved")


def read_roster(spark: SparkSession, path: str) -> DataFrame:
    """Read `line_no` and `username` from Parquet (a path ending in .parquet) or from CSV files in file order.

    Usernames are read verbatim: 'N/A' and 'null' are not treated as missing values.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(
            f"The roster {path} doesn't exist. Run the scrape job first, or check the path."
        )
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema("line_no bigint, username string").parquet(path)
    roster_csv = read_csv_folder(spark, path, USER_COLUMNS)
    if "username" not in roster_csv.columns:
        raise ValueError(f"The roster {path} has no username column.")
    records = roster_csv.records.select(
        "source_file", "offset", roster_csv.cell("username").alias("username")
    )
    return with_row_number(records, ["source_file", "offset"]).select(
        col("position").alias("line_no"), "username"
    )


@dataclass(frozen=True)
class EnrichmentResult:
    """The output rows, skipped usernames and processed roster row count of one run."""

    solved: DataFrame
    languages: DataFrame
    skipped: DataFrame
    processed: int


def enrich(
    roster: DataFrame, responses: DataFrame, warehouse: Warehouse
) -> EnrichmentResult:
    """Append each roster row's stats to `solved_stats` and `language_stats`, and skipped usernames to `skipped_users`.

    To process part of the roster, pass the result of `slice_roster`.
    """
    enriched = stage(
        enrich_roster(
            roster.select("line_no", "username"), get_latest_user_stats(responses)
        ),
        "enriched-roster",
    )
    solved = solved_rows(enriched)
    languages = language_rows(enriched)
    skipped = enriched.filter("skipped").select("username").distinct()
    *_, (processed_count, skipped_count) = run_concurrently(
        roster.sparkSession,
        lambda: warehouse.append("solved_stats", solved.select(*SOLVED_COLUMNS)),
        lambda: warehouse.append(
            "language_stats", languages.select(*LANGUAGE_OUTPUT_COLUMNS)
        ),
        lambda: warehouse.append("skipped_users", skipped),
        enriched.agg(count_if(~col("skipped")), count_if("skipped")).first,
    )
    log.info(
        "Processed %d users and skipped %d, listed in the table skipped_users",
        processed_count,
        skipped_count,
    )
    return EnrichmentResult(solved, languages, skipped, processed_count)


class ResumableEnrichment:
    """Incremental enrichment of successive rosters or roster ranges that can resume after any interruption.

    Each run first builds a plan: roster rows that are in no earlier plan are joined with their stats
    once and persisted, partitioned by slice. Each slice is then written to a staging directory and
    moved into the warehouse's `solved_stats` and `language_stats`, with `line_no` as an extra column.
    These files are the only progress state, so there is no counter to get out of sync with the data.
    """

    _TABLES = {
        "language_stats": (language_rows, LANGUAGE_OUTPUT_COLUMNS),
        "solved_stats": (solved_rows, SOLVED_COLUMNS),
    }

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._folder = f"{warehouse.folder}/enrichment"
        count_fields = ", ".join(f"{name}: int" for name in SOLVED_COUNT_COLUMNS)
        schema = f"""line_no bigint, username string, counts struct<{count_fields}>, skipped boolean,
                     languages array<struct<languageName: string, problemsSolved: int>>, slice bigint"""
        self._plans = BatchLog(
            warehouse.spark, f"{self._folder}/plans", schema, partition_by=["slice"]
        )

    def run(
        self,
        roster: DataFrame,
        responses: DataFrame,
        slice_size: int,
        max_writes: int | None = None,
    ) -> int:
        """Plan new roster rows, run up to `max_writes` pending writes in order and return the number completed.

        A row is new if no earlier run had the same (`line_no`, `username`). Once planned, a row
        keeps its slice and stats regardless of the inputs to later runs.
        """
        if slice_size < 1:
            raise ValueError("A slice holds one line at least.")
        self._plan(roster, responses, slice_size)
        pending_writes = list(islice(self._outstanding(), max_writes))
        for plan_id, slice_id, table in pending_writes:
            self._write(plan_id, slice_id, table)
            log.info("Added slice %d of run %d to %s", slice_id + 1, plan_id + 1, table)
        return len(pending_writes)

    def rows_per_line(self) -> DataFrame:
        """Count the rows in each output table for every planned roster row."""
        join_keys = ["line_no", "username"]
        row_counts = self._plans.read().select(join_keys)
        for table, count_column in (
            ("solved_stats", "solved_rows"),
            ("language_stats", "language_rows"),
        ):
            row_counts = row_counts.join(
                self.warehouse.table(table)
                .groupBy(join_keys)
                .agg(count("*").alias(count_column)),
                join_keys,
                "left",
            )
        return row_counts.fillna(0)

    def _plan(self, roster: DataFrame, responses: DataFrame, slice_size: int) -> None:
        join_keys = ["line_no", "username"]
        plan_id = self._plans.next_batch()
        new_rows = slice_roster(roster).join(
            with_merge_join_hint(self._plans.read()), join_keys, "left_anti"
        )
        # Write the first plan even if it is empty, so that both output tables are created.
        if plan_id == 0 or not new_rows.isEmpty():
            sliced = new_rows.withColumn("slice", expr(f"position div {slice_size}"))
            self._plans.write(
                enrich_roster(sliced, get_latest_user_stats(responses)).hint(
                    "rebalance", "slice"
                ),
                plan_id,
            )

    def _outstanding(self) -> Iterator[tuple[int, int, str]]:
        for plan_id in self._plans.batches():
            completed_writes = set(
                files.list_dir(self.warehouse.spark, f"{self._folder}/done/{plan_id}")
            )
            for slice_id, table in product(
                sorted(map(int, self._plans.partitions(plan_id))) or [0], self._TABLES
            ):
                if f"{slice_id}-{table}" not in completed_writes:
                    yield plan_id, slice_id, table

    def _write(self, plan_id: int, slice_id: int, table: str) -> None:
        """Append one slice to one table. A retry only moves the files still in the staging directory."""
        spark, (build_rows, columns) = self.warehouse.spark, self._TABLES[table]
        staging_dir = f"{self._folder}/aside/{plan_id}/{slice_id}-{table}"
        if not files.exists(spark, f"{staging_dir}/_SUCCESS"):
            slice_df = build_rows(
                self._plans.read_batches([plan_id]).filter(col("slice") == slice_id)
            )
            self.warehouse.conformed(
                table, slice_df.select(*columns, "line_no")
            ).write.parquet(staging_dir, mode="overwrite")
            files.touch(spark, f"{staging_dir}/_SUCCESS")
        for filename in files.list_dir(spark, staging_dir):
            if filename.endswith(".parquet"):
                files.move(
                    spark,
                    f"{staging_dir}/{filename}",
                    table_path(self.warehouse.folder, table),
                )
        files.touch(spark, f"{self._folder}/done/{plan_id}/{slice_id}-{table}")
