"""Audience analytics: cohort retention, language co-occurrence, and estimates from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    date_add,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    trunc,
    when,
    xxhash64,
    year,
)

from solvelake.analytics.leaderboard import get_accepted_totals
from solvelake.analytics.reports import typed_language_stats
from solvelake.functions.times import utc_date
from solvelake.operators.overlap import count_cooccurrences
from solvelake.runtime import stage

# 2^14 registers: about 8 KiB per sketch, with a standard error of 0.8%.
HLL_PRECISION_BITS = 14
ACTIVITY_WINDOW_DAYS = (1, 7, 30)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 1000


def compute_cohort_retention(submissions: DataFrame) -> DataFrame:
    """Compute monthly active users and retention for cohorts defined by the month of first submission."""
    # collect_set is safe here because a user has at most one entry per calendar month.
    month = trunc(utc_date("submitted_at"), "month")
    user_months = submissions.groupBy("username").agg(
        collect_set(month).alias("months")
    )
    activity_df = user_months.select(
        array_min("months").alias("cohort_month"), explode("months").alias("month")
    )
    months_since = (
        12 * (year("month") - year("cohort_month"))
        + F.month("month")
        - F.month("cohort_month")
    )
    return (
        activity_df.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_size",
            F.max("active_users").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def compute_language_overlap(language_stats: DataFrame) -> DataFrame:
    """Return every pair of languages with a user in common, and the `lift` of their co-occurrence over chance."""
    usage = (
        typed_language_stats(language_stats)
        .select("username", "languagename")
        .dropna()
        .distinct()
    )
    usage = stage(usage, "language-usage")
    total_users = usage.agg(count_distinct("username")).scalar()
    pairs = count_cooccurrences(usage, "username", "languagename").filter(
        col("item") < col("other")
    )
    lift = (
        col("shared").cast("double")
        * total_users
        / (col("members").cast("double") * col("other_members"))
    )
    return pairs.withColumn("lift", lift).toDF(
        "language_a", "language_b", "users_both", "users_a", "users_b", "lift"
    )


def _user_sketch() -> Column:
    """Aggregate usernames into an HLL sketch. They are hashed first because the sketch ignores empty strings."""
    return hll_sketch_agg(xxhash64("username"), HLL_PRECISION_BITS).alias("sketch")


def reach_sketches(language_stats: DataFrame, users: DataFrame) -> DataFrame:
    """Build an HLL `sketch` of distinct users per country and language. Sketches from later runs can be appended."""
    usage = (
        typed_language_stats(language_stats)
        .select("username", "languagename")
        .distinct()
    )
    user_countries = users.select("username", "country").distinct()
    return (
        usage.join(user_countries, "username")
        .groupBy("country", "languagename")
        .agg(_user_sketch())
    )


def estimate_language_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per country and language, with all subtotals, using only `reach_sketches` output."""
    grouping_level = lit(["country_language", "country", "language", "total"])[
        grouping_id()
    ]
    estimates = sketches.cube("country", "languagename").agg(
        grouping_level.alias("level"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_users"),
    )
    return estimates.select("level", "country", "languagename", "approx_users")


def active_users(submissions: DataFrame) -> DataFrame:
    """Estimate distinct users over trailing 1-, 7- and 30-day windows for each day with a submission.

    The log is read once to build one sketch per day. Only those sketches are replicated across the windows.
    """
    daily_sketches = submissions.groupBy(utc_date("submitted_at").alias("day")).agg(
        _user_sketch()
    )
    exploded_df = daily_sketches.withColumn(
        "age", explode(sequence(lit(0), lit(max(ACTIVITY_WINDOW_DAYS) - 1)))
    )
    estimates = (
        hll_sketch_estimate(
            hll_union_agg(when(col("age") < window_days, col("sketch")), True)
        ).alias(f"active_{window_days}d")
        for window_days in ACTIVITY_WINDOW_DAYS
    )
    rolling_df = exploded_df.groupBy(date_add("day", "age").alias("day")).agg(
        F.min("age").alias("age"), *estimates
    )
    return rolling_df.filter(col("age") == 0).drop("age")


def estimate_solved_quantiles(solved_stats: DataFrame, users: DataFrame) -> DataFrame:
    """Return the user count and the approximate median and upper quantiles of accepted problems per country."""
    totals = get_accepted_totals(solved_stats).join(
        users.select("username", "country").distinct(), "username"
    )
    quantiles = percentile_approx(
        "accepted_total", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return totals.groupBy("country").agg(
        count("*").alias("users"),
        *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
    )
