"""Standings, rating histories and rankings computed from contest results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    first,
    floor,
    lag,
    last,
    lead,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    try_subtract,
    unix_date,
    when,
)

from solvelake.analytics.activity import (
    is_accepted,
    deduplicate_submissions,
    join_problems,
)
from solvelake.operators.joins import lookup
from solvelake.operators.ranking import with_row_number, with_rank
from solvelake.operators.timelines import as_of_join
from solvelake.runtime import stage

INITIAL_RATING = 1500.0


def _finite_rating() -> Column:
    """Return `rating`, or null if it is infinite or NaN. Relies on Spark ordering NaN above infinity."""
    return when(F.abs("rating") < float("inf"), col("rating")).alias("rating")


def compute_contest_standing(profiles: DataFrame, results: DataFrame) -> DataFrame:
    """Compute each profile's attendance, current rating, global rank, top percentage and latest contest badge.

    Tied ratings share a rank. For unrated users, every metric except `attended` is null.
    """
    recency_key = when(col("rating").isNotNull(), struct("contest_start", "contest_id"))
    user_stats = (
        results.select("username", "contest_id", "contest_start", _finite_rating())
        .distinct()
        .groupBy("username")
        .agg(
            count("*").alias("attended"), max_by("rating", recency_key).alias("rating")
        )
    )
    badges = F.filter(
        "badges",
        lambda badge: (badge["category"] == "contest")
        & badge["name"].isNotNull()
        & badge["earned_on"].isNotNull(),
    )
    badge_sort_keys = transform(
        badges,
        lambda badge: struct(
            (-unix_date(badge["earned_on"])).alias("age"), badge["name"].alias("name")
        ),
    )
    users = (
        profiles.select("username", array_min(badge_sort_keys)["name"].alias("badge"))
        .join(user_stats, "username", "left")
        .withColumn("is_rated", col("rating").isNotNull())
    )
    ranked = with_rank(
        users,
        [desc("rating")],
        ["rating"],
        "username",
        ["is_rated"],
        size="participants",
    )
    rated_only_columns = {
        "global_ranking": col("rank"),
        "total_participants": col("participants"),
        "top_percentage": 100 * col("rank") / col("participants"),
        "badge": col("badge"),
    }
    return ranked.select(
        "username",
        coalesce("attended", lit(0)).alias("attended"),
        "rating",
        *(
            when(col("is_rated"), column).alias(name)
            for name, column in rated_only_columns.items()
        ),
    )


def build_contest_timeline(
    profiles: DataFrame, results: DataFrame, *extra_metrics: str
) -> DataFrame:
    """Return each profile's rating and trend for every contest, attended or not.

    Ratings are forward-filled over attended contests only. Each result is then exploded over the
    missed contests that follow it, which avoids sorting the full users-by-contests product.
    `extra_metrics` names additional result columns; like the other metrics, they are 0 for missed contests.
    """
    metric_columns = ["problems_solved", "finish_seconds", *extra_metrics]
    start_times = results.groupBy("contest_id").agg(
        F.min("contest_start").alias("contest_start")
    )
    contests = stage(
        with_row_number(start_times, ["contest_start", "contest_id"]), "contests"
    )

    entries = results.select(
        "username", "contest_id", *metric_columns, _finite_rating()
    ).distinct()
    entries = lookup(entries, contests.drop("contest_start"), ["contest_id"]).drop(
        "contest_id"
    )
    # Seed each user with the initial rating at position 0, before the first contest.
    initial_ratings = profiles.select(
        "username", lit(0).alias("position"), lit(INITIAL_RATING).alias("rating")
    )
    user_window = Window.partitionBy("username").orderBy("position")
    interval_end = coalesce(
        lead("position").over(user_window) - 1, contests.agg(count("*")).scalar()
    )
    rating_intervals = (
        entries.unionByName(initial_ratings, allowMissingColumns=True)
        .withColumn("rating", last("rating", ignorenulls=True).over(user_window))
        .withColumns(
            {
                "has_profile": first("position").over(user_window) == 0,
                "previous": lag("rating").over(user_window),
                "last_covered": interval_end,
            }
        )
        .filter("has_profile")
        .withColumnRenamed("position", "entered")
    )
    timeline = rating_intervals.withColumn(
        "position", explode(sequence("entered", "last_covered"))
    )

    attended = col("position") == col("entered")
    trend = (
        when(attended & (col("rating") > col("previous")), "UP")
        .when(attended & (col("rating") < col("previous")), "DOWN")
        .otherwise("NONE")
    )
    return lookup(timeline, contests, ["position"], "inner").select(
        "username",
        "contest_id",
        "contest_start",
        attended.alias("attended"),
        "rating",
        trend.alias("trend_direction"),
        *(
            when(attended, col(name)).otherwise(0).alias(name)
            for name in metric_columns
        ),
    )


def rank_contest_entrants(results: DataFrame, *extra_columns: str) -> DataFrame:
    """Rank each contest's entrants by problems solved, then finish time. Ties share a rank.

    `extra_columns` names additional result columns to include in the output.
    """
    rank_columns = ["problems_solved", "finish_seconds"]
    entries = results.select(
        "contest_id", "username", *rank_columns, *extra_columns
    ).distinct()
    sort_order = [desc_nulls_last("problems_solved"), asc_nulls_last("finish_seconds")]
    ranked = with_rank(
        entries, sort_order, rank_columns, "username", ["contest_id"], size="entrants"
    )
    return ranked.withColumnRenamed("rank", "ranking")


def compute_acceptance_by_rating(
    submissions: DataFrame,
    results: DataFrame,
    problems: DataFrame,
    band_width: int = 100,
) -> DataFrame:
    """Compute the acceptance rate of judged submissions per difficulty and user rating band.

    The band reflects the rating as of submission time and is null before the user's first rated contest.
    """
    judged_submissions = deduplicate_submissions(
        join_problems(
            submissions.filter(col("status").isNotNull()), problems, "difficulty"
        ),
        "username",
        col("submitted_at").alias("moment"),
        "difficulty",
        is_accepted(),
    ).drop("submission_id")
    floored_rating = floor(_finite_rating())
    rating_bands = (
        results.select(
            "username",
            col("contest_start").alias("moment"),
            "contest_id",
            try_subtract(floored_rating, pmod(floored_rating, lit(band_width))).alias(
                "rating_band"
            ),
        )
        .dropna(subset="rating_band")
        .distinct()
    )
    return (
        as_of_join(
            judged_submissions,
            rating_bands,
            "username",
            "moment",
            "rating_band",
            "contest_id",
        )
        .groupBy("rating_band", "difficulty")
        .agg(
            count("*").alias("submissions"),
            count_if("accepted").alias("accepted"),
            count_distinct("username").alias("users"),
        )
        .withColumn("ac_rate", 100 * col("accepted") / col("submissions"))
    )
