"""Per-problem statistics and problem similarity, derived from the submission log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    explode,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from solvelake.analytics.activity import (
    is_accepted,
    solves,
    deduplicate_submissions,
    join_problems,
)
from solvelake.analytics.catalogue import get_daily_challenges
from solvelake.functions import documents
from solvelake.functions.times import seconds_between, utc_date
from solvelake.operators.graphs import connected_components
from solvelake.operators.joins import lookup
from solvelake.operators.overlap import count_cooccurrences
from solvelake.operators.ranking import top_n_per_group, with_row_number
from solvelake.runtime import stage

DAYS_PER_WEEK = 7


def compute_acceptance_rate(problems: DataFrame, submissions: DataFrame) -> DataFrame:
    """Compute each problem's accepted and total submission counts and acceptance percentage (null if unattempted)."""
    totals = (
        deduplicate_submissions(submissions, "question_id", is_accepted())
        .groupBy("question_id")
        .agg(
            count_if("accepted").alias("total_accepted"),
            count("*").alias("total_submissions"),
        )
    )
    return (
        problems.select("question_id", "title_slug")
        .join(totals, "question_id", "left")
        .fillna(0, ["total_accepted", "total_submissions"])
        .withColumn(
            "ac_rate", try_divide(100 * col("total_accepted"), col("total_submissions"))
        )
    )


def compute_attempts_to_accept(submissions: DataFrame) -> DataFrame:
    """Compute per-problem counts of users, solvers and first-try solvers, mean attempts and exact median solve time.

    Avoids sorting each user's submissions: a solver's attempt count is one plus the failures before
    the first accepted submission, and both that submission and the failure count are aggregates.
    """
    key_columns = ["question_id", "username"]
    attempts = submissions.dropna(subset="question_id")
    sort_key = struct("submitted_at", "submission_id")
    user_problems = attempts.groupBy(key_columns).agg(
        F.min("submitted_at").alias("started_at"),
        F.min(when(is_accepted(), sort_key)).alias("success"),
    )
    user_problems = stage(user_problems, "first-successes")
    solvers = user_problems.dropna(subset="success")

    retry_counts = (
        lookup(
            attempts.filter(~is_accepted().eqNullSafe(True)),
            solvers,
            key_columns,
            "inner",
        )
        .filter(sort_key < col("success"))
        .groupBy(key_columns)
        .agg(count_distinct("submission_id").alias("failures"))
        .groupBy("question_id")
        .agg(count("*").alias("retriers"), F.sum("failures").alias("failures"))
    )
    solve_times = solvers.select(
        *key_columns,
        seconds_between("started_at", "success.submitted_at")
        .cast("double")
        .alias("seconds"),
    )
    medians = (
        with_row_number(
            solve_times, ["seconds", "username"], ["question_id"], size="solvers"
        )
        .filter(F.abs(2 * col("position") - col("solvers") - 1) <= 1)
        .groupBy("question_id")
        .agg(avg("seconds").alias("median_seconds"))
    )
    totals = user_problems.groupBy("question_id").agg(
        count("*").alias("users_tried"), count("success").alias("users_solved")
    )
    joined = (
        totals.join(retry_counts, "question_id", "left")
        .fillna(0)
        .join(medians, "question_id", "left")
    )
    return joined.select(
        *totals.columns,
        (col("users_solved") - col("retriers")).alias("first_try"),
        try_divide(col("users_solved") + col("failures"), "users_solved").alias(
            "avg_attempts"
        ),
        "median_seconds",
    )


def compute_daily_challenge_participation(
    problems: DataFrame, submissions: DataFrame
) -> DataFrame:
    """Compute same-day participation for each daily challenge, plus the problem's prior-week submission count."""
    challenges = get_daily_challenges(problems).select("challenge_date", "question_id")
    challenge_submissions = join_problems(
        submissions, problems.filter(array_size("daily_dates") > 0)
    )
    attempts = deduplicate_submissions(
        challenge_submissions,
        "question_id",
        "username",
        utc_date("submitted_at").alias("day"),
        is_accepted(),
    )
    first_solved_date = F.min(when(col("solved"), col("day"))).over(
        Window.partitionBy("question_id", "username")
    )
    daily_stats = (
        attempts.groupBy("question_id", "username", "day")
        .agg(count("*").alias("submissions"), bool_or("accepted").alias("solved"))
        .withColumn("is_new_solver", col("day") == first_solved_date)
        .groupBy("question_id", "day")
        .agg(
            F.sum("submissions").alias("submissions"),
            count("*").alias("users_tried"),
            count_if("solved").alias("users_solved"),
            count_if("is_new_solver").alias("new_solvers"),
        )
    )
    date_spine = challenges.withColumn(
        "days_before", explode(sequence(lit(0), lit(DAYS_PER_WEEK)))
    )
    date_spine = date_spine.withColumn("day", date_sub("challenge_date", "days_before"))
    is_challenge_day = col("days_before") == 0
    metric_columns = ["submissions", "users_tried", "users_solved", "new_solvers"]
    return (
        date_spine.join(daily_stats, ["question_id", "day"], "left")
        .groupBy("challenge_date", "question_id")
        .agg(
            *(
                F.sum(when(is_challenge_day, col(name))).alias(name)
                for name in metric_columns
            ),
            F.sum(when(~is_challenge_day, col("submissions"))).alias(
                "prior_week_submissions"
            ),
        )
        .fillna(0)
    )


def find_co_solved_problems(
    submissions: DataFrame, limit: int = 5, min_shared: int = 3
) -> DataFrame:
    """Find each problem's most similar problems by Jaccard similarity of their solver sets. No users are excluded."""
    cooccurrences = count_cooccurrences(
        stage(solves(submissions), "solves"), "username", "question_id", min_shared
    )
    union_size = col("members") + col("other_members") - col("shared")
    similarities = cooccurrences.select(
        col("item").alias("question_id"),
        col("other").alias("other_question_id"),
        col("shared").alias("shared_solvers"),
        (col("shared") / union_size).alias("similarity"),
    )
    most_similar = top_n_per_group(
        similarities, ["question_id"], [desc("similarity"), "other_question_id"], limit
    )
    return most_similar.select(
        "question_id", "position", "other_question_id", "shared_solvers", "similarity"
    )


def group_similar_problems(problems: DataFrame, submissions: DataFrame) -> DataFrame:
    """Assign each problem to a family, with the family's size and distinct solver count.

    A family is a connected component of the graph of similar-question links.
    """
    parsed = documents.with_document(
        problems.select("question_id", "similar_questions"), "similar_questions", "list"
    )
    slugs = documents.field("list", "", "array<struct<titleSlug:string>>")["titleSlug"]
    linked_slugs = parsed.filter(documents.is_complete("list")).select(
        col("question_id").alias("linked_from"),
        explode(array_distinct(slugs)).alias("title_slug"),
    )
    edges = lookup(
        linked_slugs,
        problems.select("title_slug", "question_id"),
        ["title_slug"],
        "inner",
    ).drop("title_slug")
    components = connected_components(edges).withColumnRenamed("node", "question_id")
    families = stage(
        problems.join(components, "question_id", "left").select(
            "question_id", coalesce("component", "question_id").alias("family_id")
        ),
        "problem-families",
    )
    family_sizes = families.groupBy("family_id").agg(count("*").alias("family_size"))
    solver_counts = (
        join_problems(submissions.filter(is_accepted()), families, "family_id")
        .groupBy("family_id")
        .agg(count_distinct("username").alias("family_solvers"))
    )
    return lookup(
        families, family_sizes.join(solver_counts, "family_id", "left"), ["family_id"]
    ).fillna(0, ["family_solvers"])
