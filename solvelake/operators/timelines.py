"""Operators on each key's ordered events, using time buckets to avoid skew.

A window over all of a key's events sends a hot key to a single task. These operators partition
by key and time bucket instead, so the data held for an entire key is bounded by the time range
or by the key's small number of changes, not by the number of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    hour,
    lag,
    lead,
    least,
    lit,
    minute,
    row_number,
    sequence,
    unix_date,
)

from solvelake.functions.times import utc_date
from solvelake.operators.joins import lookup
from solvelake.runtime import stage

NUM_TIME_BUCKETS = 24


def get_latest_runs(
    events: DataFrame,
    key_col: str,
    value_col: str,
    time_col: str,
    tie_break_col: str,
    limit: int,
) -> DataFrame:
    """Return the latest event from each of a key's latest `limit` runs of consecutive equal values.

    Values x, x, y, x (latest first) yield x, y, x, so duplicate events count once. `value_col` must not
    be null. Adds `position`. Runs are truncated to `limit` per minute, then per day, then per key, so
    a hot key is distributed across tasks whether its events span one day or several years.
    """
    latest_first = [desc(time_col), desc(tie_break_col)]

    def collapse_and_limit_runs(df: DataFrame, window: WindowSpec) -> DataFrame:
        return (
            df.withColumn(
                "_repeats", lag(value_col).over(window).eqNullSafe(col(value_col))
            )
            .filter(~col("_repeats"))
            .withColumn("position", row_number().over(window))
            .filter(col("position") <= limit)
        )

    minute_of_day = hour(time_col) * 60 + minute(time_col)
    runs_df = events.withColumns({"_day": utc_date(time_col), "_minute": minute_of_day})
    for bucket_cols in (["_day", "_minute"], ["_day"], []):
        runs_df = collapse_and_limit_runs(
            runs_df, Window.partitionBy(key_col, *bucket_cols).orderBy(latest_first)
        )
    return runs_df.drop("_day", "_minute", "_repeats")


def as_of_join(
    events: DataFrame,
    changes: DataFrame,
    key_col: str,
    time_col: str,
    value_col: str,
    tie_break_col: str,
) -> DataFrame:
    """Add `value_col` to each event from its key's latest change at or before the event time.

    `changes` must contain `key_col`, `time_col`, `tie_break_col` and `value_col`. Events before the
    first change get null. The time range of the changes is split into buckets, and each change is
    exploded into the buckets that its validity interval overlaps. A hot key's events are therefore
    partitioned by bucket and compared only with the few changes in the same bucket.
    """
    min_day, max_day = (
        changes.agg(F.min(_epoch_day(time_col)), F.max(_epoch_day(time_col)))
        .fillna(0)
        .first()
    )

    def to_time_bucket(timestamp_col: str) -> Column:
        """Return the bucket index. No changes follow the last bucket, so later and null (open-ended) times map to it."""
        return floor(
            (least(_epoch_day(timestamp_col), lit(max_day)) - min_day)
            / ((max_day - min_day) // NUM_TIME_BUCKETS + 1)
        )

    valid_to = lead(time_col).over(
        Window.partitionBy(key_col).orderBy(time_col, tie_break_col)
    )
    intervals_df = changes.select(
        key_col, value_col, col(time_col).alias("_from"), valid_to.alias("_until")
    )
    buckets = sequence(to_time_bucket("_from"), to_time_bucket("_until"))
    in_interval = (col("_from") <= col(time_col)) & (
        col("_until").isNull() | (col(time_col) < col("_until"))
    )
    return lookup(
        events.withColumn("_stretch", to_time_bucket(time_col)),
        stage(intervals_df.withColumn("_stretch", explode(buckets)), "periods"),
        [key_col, "_stretch"],
        where=in_interval,
    ).drop("_stretch", "_from", "_until")


def _epoch_day(timestamp_col: str) -> Column:
    return unix_date(utc_date(timestamp_col))
