"""Streaming jobs that ingest submissions, which may arrive late or duplicated.

Without a watermark, Spark's state store would have to retain every submission indefinitely, so
the jobs deduplicate against a Parquet ledger instead. Duplicates have the same timestamp, so a
micro-batch reads the ledger only for the days it contains, and writes only the rows it changes.
"""

from __future__ import annotations

from abc import abstractmethod
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_size,
    array_union,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    first,
    flatten,
    floor,
    greatest,
    grouping,
    least,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    posexplode,
    sequence,
    size,
    struct,
    unix_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from solvelake.analytics.activity import (
    is_accepted,
    deduplicate_submissions,
    join_problems,
)
from solvelake.functions.times import epoch_seconds, utc_date
from solvelake.operators.joins import lookup
from solvelake.runtime import ScratchSpace
from solvelake.sources.batches import (
    MergeOnReadTable,
    TieredBatchLog,
    build_pushdown_filter,
    listed,
)
from solvelake.streaming.landing import FileStreamJob

SESSION_GAP_SECONDS = 1800


class _BatchScope(NamedTuple):
    """A micro-batch's distinct `users`, their `buckets` and its `days`. `first_day` is None if any timestamp is null."""

    users: DataFrame
    buckets: str
    days: str
    first_day: int | None


class _IncrementalSubmissionJob(FileStreamJob):
    """Base class for jobs that merge each micro-batch's new submissions into `table`."""

    source = "submissions"
    table: MergeOnReadTable

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = """submission_id bigint, username string, question_id bigint, submitted_at timestamp_ntz,
                    accepted boolean, day int"""
        self._ledger = TieredBatchLog(spark, f"{folder}/ledger", schema, "day")

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"ledger": stream_df.writeStream.foreachBatch(self.process)}

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. It reads state from earlier batches only, so retries are idempotent."""
        deduped_df = deduplicate_submissions(
            batch_df, "username", "question_id", "submitted_at", is_accepted()
        )
        with ScratchSpace(self.spark, "batch") as scratch:
            if batch_id == 0:
                existing_df = self.table.read(before=batch_id)
            else:
                scope = self._touched(batch_df, scratch)
                deduped_df = self._without_seen(deduped_df, scope.days, batch_id)
                existing_df = self.table.read(
                    batch_id,
                    scope.users,
                    scope.buckets,
                    self._may_change(scope.first_day),
                )
            self._fold(
                self._ledger.write(
                    deduped_df.withColumn("day", _day("submitted_at")), batch_id
                ),
                existing_df,
                batch_id,
            )

    def _touched(self, batch_df: DataFrame, scratch: ScratchSpace) -> _BatchScope:
        """Collect the keys used to prune reads of the ledger and `table`, in a single pass over the batch."""
        dated_df = batch_df.withColumn("day", _day("submitted_at"))
        observation = Observation()
        grouped = dated_df.groupingSets([["username"], ["day"]], "username", "day")
        keys_df = grouped.agg((grouping("day") == 1).alias("is_user"))
        all_have_timestamps = bool_and(col("is_user") | col("day").isNotNull())
        keys_df = keys_df.observe(
            observation,
            self.table.listed_buckets().alias("buckets"),
            listed("day").alias("days"),
            when(all_have_timestamps, F.min("day")).alias("first_day"),
        )
        # Spark chooses broadcast joins by file size, so compression would make it underestimate the usernames' size.
        staged_df = scratch.stage(keys_df, "keys", compression="none")
        return _BatchScope(
            staged_df.filter("is_user").select("username"), **observation.get
        )

    def _without_seen(self, df: DataFrame, days: str, batch_id: int) -> DataFrame:
        """Drop submissions whose ID an earlier batch already recorded for the given `days`."""
        ledger_df = self._ledger.read(before=batch_id).filter(
            build_pushdown_filter("day", days)
        )
        # The semi join lets a small batch be broadcast; a direct anti join would shuffle the ledger.
        # Null-safe matching avoids an inferred filter on `df`, so both joins share one scan of the batch.
        duplicates_df = lookup(
            ledger_df,
            df.select("submission_id"),
            ["submission_id"],
            "left_semi",
            match_nulls=True,
        )
        return df.join(duplicates_df, "submission_id", "left_anti")

    def _may_change(self, first_day: int | None) -> Column | None:
        """Return a predicate for the `table` rows that submissions from `first_day` onward can affect, or None for all rows."""
        return None

    @abstractmethod
    def _fold(self, new_df: DataFrame, existing_df: DataFrame, batch_id: int) -> None:
        """Merge new submissions with the existing rows they may affect and write the result to `table` as `batch_id`."""


class SolvedProgress(_IncrementalSubmissionJob):
    """Tracks submissions, problems tried and solved, and the latest first-time solve per user and difficulty.

    Each stored row maps attempted problems to their first solve time. The map's size is bounded by the problem catalogue.
    """

    _KEYS = ["username", "difficulty"]

    def __init__(self, spark: SparkSession, folder: str, problems: DataFrame):
        super().__init__(spark, folder)
        self._problems = problems
        schema = """username string, difficulty string, submissions bigint, tried bigint, solved bigint,
                    last_new_solve timestamp_ntz, problems map<bigint, timestamp_ntz>"""
        self.table = MergeOnReadTable(spark, f"{folder}/progress", schema, self._KEYS)

    def read(self) -> DataFrame:
        return self.table.read().drop("problems")

    def _fold(self, new_df: DataFrame, existing_df: DataFrame, batch_id: int) -> None:
        first_solved_at = F.min(when(col("accepted"), col("submitted_at")))
        increments_df = (
            join_problems(new_df, self._problems, "difficulty")
            .groupBy(*self._KEYS, "question_id")
            .agg(
                count("*").alias("submissions"),
                struct("question_id", first_solved_at).alias("problem"),
            )
        )
        # Union existing rows without exploding their maps, to avoid re-aggregating their problems in every batch.
        changed_df = (
            increments_df.unionByName(existing_df, allowMissingColumns=True)
            .groupBy(self._KEYS)
            .agg(
                F.sum("submissions").alias("submissions"),
                map_from_entries(collect_list("problem")).alias("added"),
                first("problems", ignorenulls=True).alias("earlier"),
            )
            .filter(size("added") > 0)
        )
        merged_problems = map_zip_with(
            "added", "earlier", lambda _, new, old: least(new, old)
        )
        solve_times = array_compact(map_values("problems"))
        progress_df = changed_df.withColumn(
            "problems", coalesce(merged_problems, "added")
        ).withColumns(
            {
                "tried": size("problems").cast("bigint"),
                "solved": size(solve_times).cast("bigint"),
                "last_new_solve": array_max(solve_times),
            }
        )
        self.table.upsert(progress_df, batch_id)


class PracticeSessions(_IncrementalSubmissionJob):
    """Sessionizes each user's submissions, starting a new session after a gap of more than `idle_seconds`.

    A late row can extend a session or merge two; superseded sessions are deleted.

    Time is divided into slots of `idle_seconds`. All of a user's rows in one slot belong to the same
    session, so each batch is pre-aggregated into one segment per slot. Segments and existing sessions
    are merged within each day. Only sessions near midnight, at most two per day, are then merged across days.
    """

    def __init__(
        self, spark: SparkSession, folder: str, idle_seconds: int = SESSION_GAP_SECONDS
    ):
        super().__init__(spark, folder)
        self._idle_seconds = idle_seconds
        self._idle = expr(f"INTERVAL {idle_seconds} SECONDS")
        schema = """username string, session_start timestamp_ntz, session_end timestamp_ntz,
                    submissions bigint, accepted bigint, problems array<bigint>"""
        self.table = MergeOnReadTable(
            spark, f"{folder}/sessions", schema, ["username", "session_start"]
        )

    def read(self) -> DataFrame:
        return self.table.read().withColumn(
            "problems", array_size("problems").cast("bigint")
        )

    def _may_change(self, first_day: int | None) -> Column | None:
        if first_day is None:
            return None
        # A key's `session_end` never decreases: sessions only grow, and a tombstone has the end of the merged session.
        return (
            col("session_end")
            >= date_from_unix_date(lit(first_day)).cast("timestamp_ntz") - self._idle
        )

    def _fold(self, new_df: DataFrame, existing_df: DataFrame, batch_id: int) -> None:
        daily_df = self._merge(
            self._new_pieces(new_df).unionByName(_split_sessions_by_day(existing_df)),
            "day",
        )
        is_near_day_start = col("session_start") <= _start_of_day() + self._idle
        is_near_midnight = is_near_day_start | (
            col("session_end") >= _start_of_day(1) - self._idle
        )
        # Sessions away from midnight are already complete, so each gets its own group key.
        group_key = when(~is_near_midnight, col("session_start"))
        candidates_df = daily_df.filter(
            is_near_midnight | col("is_changed")
        ).withColumn("group", group_key)
        changed_df = (
            self._merge(candidates_df, "group")
            .filter("is_changed")
            .withColumnRenamed("session_start", "start")
        )
        # Upsert each changed session under its own start time and delete the keys of the sessions merged into it.
        updates_df = changed_df.withColumn(
            "session_start", explode(array_union(array("start"), "stored_starts"))
        )
        self.table.upsert(
            updates_df, batch_id, delete_if=col("session_start") != col("start")
        )

    def _new_pieces(self, new_df: DataFrame) -> DataFrame:
        slot = floor(
            floor(epoch_seconds("submitted_at")).cast("bigint") / self._idle_seconds
        )
        segments_df = new_df.groupBy("username", "day", slot.alias("slot")).agg(
            F.min("submitted_at").alias("session_start"),
            F.max("submitted_at").alias("session_end"),
            count("*").alias("submissions"),
            count_if("accepted").alias("accepted"),
            collect_set("question_id").alias("problems"),
        )
        return segments_df.drop("slot").withColumns(
            {"stored_starts": array(), "is_changed": lit(True)}
        )

    def _merge(self, segments_df: DataFrame, partition_col: str) -> DataFrame:
        """Merge segments into sessions, partitioned by user and `partition_col`."""
        window = Window.partitionBy("username", partition_col).orderBy("session_start")
        max_prev_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = col("session_start") > max_prev_end + self._idle
        numbered_df = segments_df.withColumn("opens", is_new_session).withColumn(
            "session", count_if("opens").over(window)
        )
        return numbered_df.groupBy("username", partition_col, "session").agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(F.sum(name).alias(name) for name in ("submissions", "accepted")),
            *(
                array_distinct(flatten(collect_list(name))).alias(name)
                for name in ("problems", "stored_starts")
            ),
            bool_or("is_changed").alias("is_changed"),
        )


def _split_sessions_by_day(sessions_df: DataFrame) -> DataFrame:
    """Split each stored session into one segment per `day`. Only the first segment holds the session's metrics."""
    days = sequence(_day("session_start"), _day("session_end"))
    segments_df = sessions_df.select("*", posexplode(days).alias("part", "day"))
    return segments_df.select(
        "username",
        "day",
        greatest("session_start", _start_of_day()).alias("session_start"),
        least("session_end", _start_of_day(1)).alias("session_end"),
        *(
            when(segments_df.part == 0, segments_df[name]).alias(name)
            for name in ("submissions", "accepted", "problems")
        ),
        array(segments_df.session_start).alias("stored_starts"),
        lit(False).alias("is_changed"),
    )


def _day(timestamp_col: str) -> Column:
    return unix_date(utc_date(timestamp_col))


def _start_of_day(offset_days: int = 0) -> Column:
    return date_from_unix_date(col("day") + offset_days).cast("timestamp_ntz")
