"""Base class for streaming jobs that read Parquet files from a landing directory and resume from a checkpoint."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from solvelake.runtime import run_concurrently
from solvelake.sources import files
from solvelake.sources.tables import SCHEMAS, split_by_arrival

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class FileStreamJob(ABC):
    """A job that streams new files of the input table `source` and writes its outputs under `folder`.

    No job uses a watermark, so late data is never dropped. `state_partitions` is the number of
    state stores of a stateful job and defaults to the session's shuffle partitions. Each store
    writes one file per micro-batch, and their number cannot change after the first run.
    """

    source: str

    def __init__(
        self, spark: SparkSession, folder: str, state_partitions: int | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.state_partitions = state_partitions

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the stream writers for the input stream, keyed by sink name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self,
        landing_dir: str,
        trigger_interval: str | None = None,
        max_files: int | None = None,
    ) -> list[StreamingQuery]:
        """Start the job, or resume it from its checkpoint.

        With a `trigger_interval` such as '1 minute' it keeps running; otherwise it stops after
        processing all available files. `max_files` limits the number of files per micro-batch.
        """
        reader = self.spark.readStream.schema(SCHEMAS[self.source]).option(
            "recursiveFileLookup", "true"
        )
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        with _override_shuffle_partitions(self.spark, self.state_partitions):
            return [
                writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
                .trigger(**trigger)
                .start()
                for name, writer in self.writers(reader.parquet(landing_dir)).items()
            ]

    def catch_up(self, landing_dir: str, max_files: int | None = None) -> None:
        """Process all files that have arrived since the last run, then stop."""
        queries = self.start(landing_dir, max_files=max_files)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def backfill(
        self, archive_df: DataFrame, landing_dir: str, num_batches: int = 3
    ) -> DataFrame:
        """Replay an archived table as `num_batches` batches in arrival order and return the job's output."""
        batch_dfs = split_by_arrival(archive_df, self.source, num_batches)
        staging_paths = [f"{self.folder}/waiting/{uuid.uuid4().hex}" for _ in batch_dfs]
        run_concurrently(
            self.spark,
            *(
                partial(df.write.parquet, path)
                for df, path in zip(batch_dfs, staging_paths)
            ),
        )
        for path in staging_paths:
            files.move(self.spark, path, landing_dir)
            self.catch_up(landing_dir)
        return self.read()


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, count: int | None
) -> Iterator[None]:
    """Temporarily override the shuffle partition count. A streaming query copies the session config when it starts."""
    original_count = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, count or original_count)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_count)
