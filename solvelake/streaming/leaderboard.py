"""Streaming job that ingests leaderboard pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from solvelake.sources.batches import MergeOnReadTable
from solvelake.sources.leaderboard_html import NOT_AVAILABLE, read_ranked_entries
from solvelake.sources.tables import USER_COLUMNS
from solvelake.streaming.landing import FileStreamJob


class LiveLeaderboard(FileStreamJob):
    """Upserts each user's most recently fetched entry. Late data increments `sightings` but never overwrites a newer entry."""

    source = "leaderboard_pages"

    def __init__(
        self, spark: SparkSession, folder: str, state_partitions: int | None = None
    ):
        super().__init__(spark, folder, state_partitions)
        schema = """username string, global_rank string, display_name string, score string, country string,
                    contests_attended string, page int, fetched_at timestamp_ntz, sightings bigint"""
        self.table = MergeOnReadTable(spark, f"{folder}/users", schema, ["username"])

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        entries_df = read_ranked_entries(stream_df.drop("crawl_no")).filter(
            col("username") != NOT_AVAILABLE
        )
        entry = struct(
            *(name for name in USER_COLUMNS if name != "username"), "fetched_at"
        )
        ordering_key = struct("fetched_at", "capture_id", -col("row_pos"))
        users_df = (
            entries_df.groupBy("username")
            .agg(
                max_by(entry, ordering_key).alias("entry"),
                count("*").alias("sightings"),
            )
            .select("username", "entry.*", "sightings")
        )
        return {
            "users": users_df.writeStream.outputMode("update").foreachBatch(
                self.table.upsert
            )
        }

    def read(self) -> DataFrame:
        return self.table.read()
