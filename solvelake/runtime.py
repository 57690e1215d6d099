"""Runtime utilities for staging tables, checkpointing and running Spark actions concurrently.

Intermediate results are always written to the shared directory set by `spark.checkpoint.dir`,
so they survive executor loss.
"""

from __future__ import annotations

import re
import sys
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

_MAX_CONCURRENT_ACTIONS = 8


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not is_single_machine(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="solvelake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_staging_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark).rstrip('/')}/solvelake/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` and truncate its lineage, preserving partitioning and ordering."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def stage(
    df: DataFrame,
    label: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Materialize `df` as a Parquet table in the shared directory.

    Unlike a checkpoint, the table supports column pruning and has accurate size statistics,
    so Spark broadcasts it in a join if and only if it is small.
    """
    return _materialize(
        df, new_staging_path(df.sparkSession, label), partition_by, compression
    )


def stage_bucketed(
    df: DataFrame, label: str, key: str, buckets: int, distinct: bool = False
) -> DataFrame:
    """Stage `df` as a table bucketed by `key` using one shuffle, deduplicating rows if `distinct` is set.

    Later joins on `key`, and aggregations and windows keyed on it, avoid shuffling the table. Each
    bucket is read by a single task, so `key` must not be skewed. No catalog entry is left behind.
    """
    spark = df.sparkSession
    table_name = f"solvelake_{uuid.uuid4().hex}"
    repartitioned_df = df.repartition(buckets, key)
    writer = (
        (repartitioned_df.distinct() if distinct else repartitioned_df)
        .write.bucketBy(buckets, key)
        .sortBy(key)
    )
    writer.saveAsTable(
        table_name, "parquet", path=new_staging_path(spark, label), compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        # Dropping an external table keeps its files, and the returned DataFrame retains the bucket spec.
        spark.sql(f"DROP TABLE {table_name}")


class ScratchSpace:
    """Context manager for temporary tables used by a single job step and deleted on exit.

    The tables are written to a new, dedicated directory, and only that directory is deleted. Results
    needed after the `with` block must be written elsewhere, for example with the module-level `stage`.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = new_staging_path(spark, label)

    def stage(
        self,
        df: DataFrame,
        label: str,
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> DataFrame:
        """Materialize `df` like the module-level `stage`, but only until the `with` block exits."""
        return _materialize(
            df, f"{self._folder}/{label}-{uuid.uuid4().hex}", partition_by, compression
        )

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _materialize(
    df: DataFrame, path: str, partition_by: Sequence[str], compression: str | None
) -> DataFrame:
    df.write.parquet(path, partitionBy=list(partition_by), compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
