"""Streaming jobs that ingest API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import DataStreamWriter

from solvelake.analytics.enrichment import (
    explode_languages,
    language_entries,
    with_solved_counts,
)
from solvelake.functions.times import utc_hour
from solvelake.sources.batches import MergeOnReadTable
from solvelake.sources.responses import OK, STATUSES, decode, parse_ok_responses
from solvelake.sources.tables import SCHEMAS, SOLVED_COUNT_COLUMNS, empty_table
from solvelake.streaming.landing import FileStreamJob


class StreamEnrichment(FileStreamJob):
    """Appends to `solved_stats` and `language_stats` as responses arrive.

    Responses are processed independently, so the job is stateless. A failed profile response
    produces zero counts and can be identified by its `status`.
    """

    source = "api_responses"

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            name: df.writeStream.format("parquet").option(
                "path", f"{self.folder}/{name}"
            )
            for name, df in self._tables(stream_df).items()
        }

    def read(self) -> DataFrame:
        """Return the union of both output tables, with the table name in `target`."""
        solved_df, languages_df = (
            self.spark.read.schema(df.schema)
            .parquet(f"{self.folder}/{name}")
            .withColumn("target", lit(name))
            for name, df in self._tables(
                empty_table(self.spark, SCHEMAS[self.source])
            ).items()
        )
        combined_df = solved_df.withColumn("entry_no", lit(0)).unionByName(
            languages_df.withColumn("status", lit(OK)), allowMissingColumns=True
        )
        return combined_df.select(
            "response_id",
            "entry_no",
            "target",
            "username",
            "status",
            *SOLVED_COUNT_COLUMNS,
            "languageName",
            "problemsSolved",
        )

    @staticmethod
    def _tables(responses_df: DataFrame) -> dict[str, DataFrame]:
        responses_df = responses_df.withColumnRenamed("request_key", "username")
        profiles_df = with_solved_counts(
            decode(responses_df.filter(col("kind") == "profile"))
        )
        languages_df = parse_ok_responses(responses_df, "languages").withColumn(
            "languages", language_entries()
        )
        return {
            "solved_stats": profiles_df.select(
                "response_id", "username", "status", *SOLVED_COUNT_COLUMNS
            ),
            "language_stats": explode_languages(languages_df, "response_id"),
        }


class FetchHealth(FileStreamJob):
    """Maintains hourly response counts by kind and status. Throttling shows up as a high `failure_rate`."""

    source = "api_responses"

    def __init__(self, spark: SparkSession, folder: str):
        # The state has one row per hour and kind, regardless of response volume.
        super().__init__(spark, folder, state_partitions=4)
        count_fields = ", ".join(f"{status} bigint" for status in STATUSES)
        schema = f"hour_start timestamp_ntz, kind string, responses bigint, {count_fields}, failure_rate double"
        self.table = MergeOnReadTable(
            spark, f"{folder}/hourly", schema, ["hour_start", "kind"]
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        hourly_df = (
            decode(stream_df)
            .groupBy(utc_hour("fetched_at").alias("hour_start"), "kind")
            .agg(
                count("*").alias("responses"),
                *(
                    count_if(col("status") == status).alias(status)
                    for status in STATUSES
                ),
            )
            .withColumn("failure_rate", (col("responses") - col(OK)) / col("responses"))
        )
        return {
            "hourly": hourly_df.writeStream.outputMode("update").foreachBatch(
                self.table.upsert
            )
        }

    def read(self) -> DataFrame:
        return self.table.read()
