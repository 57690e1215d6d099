"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import csv
import json
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path
from threading import Event

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from solvelake.sources.tables import SCHEMAS

START_TIME = datetime(2024, 3, 10, 1, 0)


def at(seconds: float = 0, days: int = 0) -> datetime:
    """Return a timestamp offset from `START_TIME`, which is just before a DST gap in the test session's time zone."""
    return START_TIME + timedelta(days=days, seconds=seconds)


def create_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Create an Arrow table from tuples or dicts. Missing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame. `schema` is either an input table name or a DDL string."""
    return spark.createDataFrame(
        create_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(folder: Path, tables: Mapping[str, list]) -> str:
    """Write all input tables to `folder` as Parquet. Tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def responses(*records: tuple) -> list[tuple]:
    """Build API response rows from (kind, key, body) tuples, one second apart. Dict bodies are serialized to JSON."""
    return [
        (n, kind, key, at(n), json.dumps(body) if isinstance(body, dict) else body)
        for n, (kind, key, body) in enumerate(records)
    ]


def csv_lines(folder: str | Path) -> list[list[str]]:
    """Return the header and all records of a CSV output directory, reading part files in name order."""
    lines = []
    for part_file in sorted(Path(folder).glob("part-*.csv")):
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            lines += list(csv.reader(csv_file))[1 if lines else 0 :]
    return lines


def run_duckdb(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL on the input tables with DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@dataclass
class JobMetrics:
    """Spark job metrics: input rows read, stage retries, and shuffle records read per task, grouped by stage."""

    rows_read: int = 0
    stages_retried: int = 0
    shuffled_per_task: list[list[int]] = field(default_factory=list)


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[JobMetrics]:
    """Collect metrics from the session's event log for the jobs that run inside the block."""
    sc = spark.sparkContext
    metrics = JobMetrics()
    job_tag = uuid.uuid4().hex
    (event_log,) = Path(spark.conf.get("spark.eventLog.dir")).glob(
        f"{sc.applicationId}*"
    )
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    start_offset = event_log.stat().st_size
    sc.setLocalProperty("measured", job_tag)
    yield metrics
    sc.setLocalProperty("measured", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    stages = {}
    with event_log.open("rb") as log_file:
        log_file.seek(start_offset)
        for event in map(json.loads, log_file):
            if (
                event["Event"] == "SparkListenerJobStart"
                and event["Properties"].get("measured") == job_tag
            ):
                stages = {stage_id: [] for stage_id in event["Stage IDs"]} | stages
            elif (
                event["Event"] == "SparkListenerStageSubmitted"
                and event["Stage Info"]["Stage ID"] in stages
            ):
                metrics.stages_retried += event["Stage Info"]["Stage Attempt ID"] > 0
            elif (
                event["Event"] == "SparkListenerTaskEnd"
                and event["Stage ID"] in stages
                and "Task Metrics" in event
            ):
                metrics.rows_read += event["Task Metrics"]["Input Metrics"][
                    "Records Read"
                ]
                stages[event["Stage ID"]].append(
                    event["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
                )
    metrics.shuffled_per_task = [
        task_reads for task_reads in stages.values() if task_reads
    ]


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Simulate the loss of all executors by unregistering all shuffle output shortly after each job starts."""
    scala_sc = spark.sparkContext._jsc.sc()
    stop_event = Event()
    map_output_tracker = scala_sc.env().mapOutputTracker()
    scheduler = scala_sc.dagScheduler()

    def drop_shuffle_outputs() -> None:
        last_job_count = scheduler.numTotalJobs()
        while not stop_event.wait(0.03):
            if (job_count := scheduler.numTotalJobs()) > last_job_count:
                last_job_count = job_count
                map_output_tracker.removeOutputsOnExecutor(scala_sc.env().executorId())

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs)
        try:
            yield
        finally:
            stop_event.set()
        future.result()


def assert_survives_lost_shuffles(
    spark: SparkSession, query: Callable[[], DataFrame]
) -> None:
    """Assert that shuffle output loss does not change the result. Reruns the query until a stage is retried."""
    expected = query().collect()
    assert expected
    for _ in range(10):
        with measured_work(spark) as metrics, losing_shuffles(spark):
            assert_same_rows(query(), expected)
        if metrics.stages_retried:
            return
    raise AssertionError("No stage ever had to run again.")


def plain(value):
    """Recursively convert rows, structs and lists to tuples."""
    if isinstance(value, Mapping):
        value = list(value.values())
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


def assert_same_rows(actual: DataFrame | Iterable, expected: Iterable) -> None:
    """Assert that both sides have the same rows, including duplicates, in any order. Floats use a tolerance."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(plain, side), key=_sort_key) for side in (rows, expected)
    )
    for a, b in zip(actual_rows, expected_rows):
        assert _is_close(a, b), f"got {a!r}, expected {b!r}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unmatched rows: {(actual_rows[len(expected_rows):] or expected_rows[len(actual_rows):])[:3]!r}"


def _sort_key(value) -> str:
    if isinstance(value, tuple):
        return f"({','.join(map(_sort_key, value))})"
    return f"{value:.6g}" if isinstance(value, float) else repr(value)


def _is_close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    return type(a) is type(b) and a == b
