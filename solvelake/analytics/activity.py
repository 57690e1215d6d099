"""Per-user statistics, calendars and recent activity, computed from the submission log.

The log contains exact duplicates, which are counted once, and is heavily skewed by a few automated
accounts. Every function therefore pre-aggregates a user's rows by problem or day before collecting them.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    unix_date,
    when,
    year,
)

from solvelake.analytics.catalogue import matches_level, collect_level_counts
from solvelake.functions.lists import distinct_structs
from solvelake.functions.times import midnight_epoch, utc_date
from solvelake.operators.joins import lookup, with_merge_join_hint
from solvelake.operators.ranking import top_n_per_group
from solvelake.operators.timelines import get_latest_runs
from solvelake.runtime import ScratchSpace, stage, stage_bucketed
from solvelake.sources.tables import (
    ACCEPTED_STATUS,
    ALL_DIFFICULTIES,
    DIFFICULTIES,
    TAG_TIERS,
)

RECENT_LIMIT = 20
ACCOUNT_FIELDS = (
    "username",
    "real_name",
    "country",
    "ranking",
    "reputation",
    "points",
    "badges",
)
RECENT_FIELDS = ("title_slug", "submitted_at", "status", "lang")
# Target size of a bucket (one task), and the submission count above which an account is left out of the bucketed log.
BUCKET_SUBMISSIONS = 500_000
BUCKET_ACCOUNTS = 10_000
BUSY_SUBMISSIONS = 100_000
_LOG_FIELDS = ("username", "question_id", "submitted_at", "status", "lang")
_FIGURES = ("tried", "submissions", "solved", "ac_submissions")
_WITHOUT_COPIES = {"unique": True}


def is_accepted() -> Column:
    """Return the boolean column `accepted`, which is null for submissions that have not been judged yet."""
    return (col("status") == ACCEPTED_STATUS).alias("accepted")


def deduplicate_submissions(
    submissions: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select `submission_id` and `columns` and drop duplicates. Only those columns are shuffled."""
    selected_df = submissions.select("submission_id", *columns)
    return (
        selected_df
        if submissions.schema["submission_id"].metadata == _WITHOUT_COPIES
        else selected_df.distinct()
    )


def stage_submission_log(submissions: DataFrame) -> DataFrame:
    """Deduplicate and stage the log in a single read, for jobs that run several queries against it.

    Metadata on the id column lets `deduplicate_submissions` skip its shuffle. Don't add rows to the result.
    """
    if submissions.schema["submission_id"].metadata == _WITHOUT_COPIES:
        return submissions
    deduplicated_df = deduplicate_submissions(submissions, *_LOG_FIELDS)
    return stage(deduplicated_df, "submissions").withMetadata(
        "submission_id", _WITHOUT_COPIES
    )


class AccountCohort(NamedTuple):
    """A subset of accounts and all their submissions, in the form returned by `stage_submission_log`."""

    profiles: DataFrame
    submissions: DataFrame


class BucketedAccounts(NamedTuple):
    """All `profiles` bucketed by username, the bucket count and the cohorts. `busy` is None without skewed accounts."""

    profiles: DataFrame
    buckets: int
    ordinary: AccountCohort
    busy: AccountCohort | None


def bucket_accounts(profiles: DataFrame, submissions: DataFrame) -> BucketedAccounts:
    """Read and shuffle the log once, for jobs that run many per-account queries.

    Ordinary accounts are bucketed by username, so those queries don't shuffle their rows again.
    The few high-volume accounts would skew the buckets, so each query shuffles their rows as usual.
    """
    spark = profiles.sparkSession
    with ScratchSpace(spark, "accounts") as scratch:
        log_df = scratch.stage(
            submissions.select("submission_id", *_LOG_FIELDS), "log", compression="zstd"
        )
        log_df = log_df.withMetadata("submission_id", {})
        user_counts = log_df.groupBy("username").count()
        skewed_keys = stage(
            user_counts.filter(col("count") > BUSY_SUBMISSIONS).select("username"),
            "busy-accounts",
        )
        min_buckets = max(
            log_df.count() / BUCKET_SUBMISSIONS, profiles.count() / BUCKET_ACCOUNTS
        )
        num_buckets = max(ceil(min_buckets), spark.sparkContext.defaultParallelism)
        profiles = stage_bucketed(profiles, "profiles", "username", num_buckets)

        def split_by_skew(df: DataFrame) -> list[DataFrame]:
            return [
                lookup(df, skewed_keys, ["username"], how, match_nulls=True)
                for how in ("left_anti", "left_semi")
            ]

        ordinary_profiles, skewed_cohort = profiles, None
        if not skewed_keys.isEmpty():
            (ordinary_profiles, skewed_profiles), (log_df, skewed_log) = split_by_skew(
                profiles
            ), split_by_skew(log_df)
            skewed_cohort = AccountCohort(
                skewed_profiles, stage_submission_log(skewed_log)
            )
        log_df = stage_bucketed(
            log_df, "submissions", "username", num_buckets, distinct=True
        )
    log_df = log_df.withMetadata("submission_id", _WITHOUT_COPIES)
    return BucketedAccounts(
        profiles, num_buckets, AccountCohort(ordinary_profiles, log_df), skewed_cohort
    )


def solves(submissions: DataFrame) -> DataFrame:
    """Return the distinct (username, question_id) pairs that have an accepted submission."""
    accepted_df = submissions.filter(is_accepted() & col("question_id").isNotNull())
    return accepted_df.select("username", "question_id").distinct()


def join_problems(
    df: DataFrame, problems: DataFrame, *columns: Column | str
) -> DataFrame:
    """Inner join `df` to the problem catalogue on `question_id`, adding the given problem columns."""
    non_null_df = df.filter(col("question_id").isNotNull())
    return lookup(
        non_null_df, problems.select("question_id", *columns), ["question_id"], "inner"
    )


def compute_submit_stats(
    profiles: DataFrame, submissions: DataFrame, problems: DataFrame
) -> DataFrame:
    """Count tried and solved problems and total and accepted submissions per profile and difficulty, plus 'All'."""
    totals = _with_level_totals(
        profiles.select("username"),
        _aggregate_problem_counts(submissions),
        problems,
        _FIGURES,
    )
    return totals.select("username", inline("levels"))


def question_progress(
    profiles: DataFrame, submissions: DataFrame, problems: DataFrame
) -> DataFrame:
    """Count accepted, failed (tried but never accepted) and untouched problems per profile and difficulty."""
    user_problems = submissions.groupBy("username", "question_id").agg(
        lit(1).alias("tried"), bool_or(is_accepted()).cast("int").alias("solved")
    )
    totals = _with_level_totals(
        profiles.select("username"),
        user_problems,
        problems,
        ["tried", "solved"],
        DIFFICULTIES,
    )
    problem_count = collect_level_counts(problems, DIFFICULTIES).scalar()[col("pos")][
        "count"
    ]
    return totals.select("username", posexplode("levels")).select(
        "username",
        "col.difficulty",
        col("col.solved").alias("accepted"),
        (col("col.tried") - col("col.solved")).alias("failed"),
        (problem_count - col("col.tried")).alias("untouched"),
    )


def beats_percentage(
    profiles: DataFrame, submissions: DataFrame, problems: DataFrame
) -> DataFrame:
    """Return the solved count per profile and difficulty, with the percentage of all profiles that solved fewer."""
    return with_percentage_beaten(solved_per_level(profiles, submissions, problems))


def solved_per_level(
    profiles: DataFrame, submissions: DataFrame, problems: DataFrame
) -> DataFrame:
    """Count solved problems per profile and difficulty."""
    user_problems = solves(submissions).withColumn("solved", lit(1))
    totals = _with_level_totals(
        profiles.select("username"), user_problems, problems, ["solved"], DIFFICULTIES
    )
    return totals.select("username", inline("levels"))


def with_percentage_beaten(solved: DataFrame) -> DataFrame:
    """Add the `percentage` of profiles that solved fewer to the `solved_per_level` output for all profiles.

    To avoid sorting users, percentages are computed from a histogram, which has at most one row per
    problem in the catalogue.
    """
    staged_df = stage(solved, "solved-levels")
    window = Window.partitionBy("difficulty")
    users_below = F.sum("count").over(window.orderBy("solved")) - col("count")
    histogram = staged_df.groupBy("difficulty", "solved").count()
    percentiles = histogram.select(
        "difficulty",
        "solved",
        (100 * users_below / F.sum("count").over(window)).alias("percentage"),
    )
    return lookup(staged_df, percentiles, ["difficulty", "solved"])


def count_solved_by_language(submissions: DataFrame) -> DataFrame:
    """Count distinct solved problems per user and language, including problems missing from the catalogue."""
    accepted_df = submissions.filter(is_accepted() & col("question_id").isNotNull())
    return accepted_df.groupBy("username", "lang").agg(
        count_distinct("question_id").alias("problems_solved")
    )


def compute_skill_stats(submissions: DataFrame, problems: DataFrame) -> DataFrame:
    """Count distinct solved problems per user, tier and topic tag."""
    valid_tags = F.filter(
        "topic_tags", lambda tag: tag["slug"].isNotNull() & tag["tier"].isin(*TAG_TIERS)
    )
    tags = transform(
        valid_tags,
        lambda tag: struct(tag["tier"].alias("tier"), tag["slug"].alias("tag_slug")),
    )
    # A user has at most one row per problem, so it is safe to group by user before exploding the tags.
    solved_by_user = (
        solves(submissions)
        .groupBy("username")
        .agg(collect_list("question_id").alias("solved"))
    )
    solved_df = solved_by_user.select(
        "username", explode("solved").alias("question_id")
    )
    tagged_df = join_problems(solved_df, problems, distinct_structs(tags).alias("tags"))
    return (
        tagged_df.select("username", inline("tags"))
        .groupBy("username", "tier", "tag_slug")
        .agg(count("*").alias("problems_solved"))
    )


def build_submission_calendar(submissions: DataFrame) -> DataFrame:
    """Count submissions of any status per user and UTC day. Days without submissions are omitted."""
    deduplicated_df = deduplicate_submissions(
        submissions, "username", utc_date("submitted_at").alias("day")
    )
    daily_counts = deduplicated_df.groupBy("username", "day").agg(
        count("*").alias("submissions")
    )
    return daily_counts.select(
        "username", "day", midnight_epoch("day").alias("day_epoch"), "submissions"
    )


def calendar_texts(
    calendar: DataFrame, group_cols: Sequence[str] = ("username",)
) -> DataFrame:
    """Serialize each user's `build_submission_calendar` rows as a JSON map of epoch seconds to count, sorted by day."""
    daily_counts = sort_array(collect_list(struct("day_epoch", "submissions")))
    return calendar.groupBy(*group_cols).agg(
        to_json(map_from_entries(daily_counts)).alias("submissionCalendar")
    )


def year_calendar(submissions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return submissions, active days, longest streak, active years and daily badges per user and active year.

    Streaks are split at year boundaries.
    """
    return compute_yearly_stats(build_submission_calendar(submissions), profiles)


def compute_yearly_stats(calendar: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the `year_calendar` statistics from an existing `build_submission_calendar` result."""
    user_window = Window.partitionBy("username")
    # Gaps and islands: the day number minus the row number is constant across consecutive days.
    streak_id = unix_date("day") - row_number().over(user_window.orderBy("day"))
    yearly_stats = (
        calendar.withColumn("run", streak_id)
        .groupBy("username", year("day").alias("year"), "run")
        .agg(F.sum("submissions").alias("submissions"), count("*").alias("days"))
        .groupBy("username", "year")
        .agg(
            F.sum("submissions").alias("submissions"),
            F.sum("days").cast("int").alias("total_active_days"),
            F.max("days").cast("int").alias("streak"),
        )
        .withColumn("active_years", sort_array(collect_list("year").over(user_window)))
    )
    daily_badges = F.filter("badges", lambda badge: badge["category"] == "daily")
    badge_dates = profiles.select(
        "username", daily_badges["earned_on"].alias("badge_days")
    )
    badge_count = array_size(
        F.filter("badge_days", lambda day: year(day) == col("year"))
    )
    return yearly_stats.join(badge_dates, "username", "left").select(
        *yearly_stats.columns, coalesce(badge_count, lit(0)).alias("daily_badges")
    )


def recent_submissions(
    submissions: DataFrame, problems: DataFrame, limit: int = RECENT_LIMIT
) -> DataFrame:
    """Return each user's latest submissions to problems in the catalogue."""
    matched_df = deduplicate_submissions(
        join_problems(submissions, problems),
        "username",
        "question_id",
        "submitted_at",
        "status",
        "lang",
    )
    latest_df = top_n_per_group(
        matched_df, ["username"], [desc("submitted_at"), desc("submission_id")], limit
    )
    return join_problems(latest_df, problems, "title", "title_slug").select(
        "username",
        "position",
        "submission_id",
        "title",
        "title_slug",
        "submitted_at",
        "status",
        "lang",
    )


def get_recent_accepted(
    submissions: DataFrame,
    problems: DataFrame,
    limit: int = RECENT_LIMIT,
    collapse_runs: bool = True,
) -> DataFrame:
    """Return each user's latest accepted submissions.

    With `collapse_runs`, consecutive accepted submissions to the same problem are reduced to the latest one.
    """
    accepted_df = submissions.filter(is_accepted())
    if not collapse_runs:
        return recent_submissions(accepted_df, problems, limit).drop("status")
    matched_df = join_problems(accepted_df, problems)
    latest_df = get_latest_runs(
        matched_df, "username", "question_id", "submitted_at", "submission_id", limit
    )
    return join_problems(latest_df, problems, "title", "title_slug").select(
        "username",
        "position",
        "submission_id",
        "title",
        "title_slug",
        "submitted_at",
        "lang",
    )


def build_profile_documents(
    profiles: DataFrame,
    submissions: DataFrame,
    problems: DataFrame,
    account_fields: Sequence[str] = ACCOUNT_FIELDS,
    recent_fields: Sequence[str] = RECENT_FIELDS,
) -> DataFrame:
    """Build one nested document per account: profile, counts per difficulty, calendar and recent submissions."""
    accounts = profiles.select(*account_fields)
    submissions = stage_submission_log(submissions)
    calendars = (
        build_submission_calendar(submissions)
        .groupBy("username")
        .agg(sort_array(collect_list(struct("day", "submissions"))).alias("calendar"))
    )
    entry = struct("position", struct(*recent_fields).alias("entry"))
    recent_df = (
        recent_submissions(submissions, problems)
        .groupBy("username")
        .agg(sort_array(collect_list(entry))["entry"].alias("recent_submissions"))
    )

    def build_level_counts(problem_metric: str, submission_metric: str) -> Column:
        return transform(
            "levels",
            lambda level: struct(
                level["difficulty"].alias("difficulty"),
                level[problem_metric].alias("count"),
                level[submission_metric].alias("submissions"),
            ),
        )

    return (
        _with_level_totals(
            accounts, _aggregate_problem_counts(submissions), problems, _FIGURES
        )
        .join(with_merge_join_hint(calendars), "username", "left")
        .join(recent_df, "username", "left")
        .select(
            *accounts.columns,
            collect_level_counts(problems).scalar().alias("all_questions_count"),
            build_level_counts("tried", "submissions").alias("total_submission_num"),
            build_level_counts("solved", "ac_submissions").alias("ac_submission_num"),
            coalesce("calendar", array()).alias("calendar"),
            coalesce("recent_submissions", array()).alias("recent_submissions"),
        )
    )


def _aggregate_problem_counts(submissions: DataFrame) -> DataFrame:
    """Compute the four metrics per (username, question_id) that are later summed by difficulty."""
    attempts = deduplicate_submissions(
        submissions, "username", "question_id", is_accepted()
    )
    return attempts.groupBy("username", "question_id").agg(
        lit(1).alias("tried"),
        count("*").alias("submissions"),
        bool_or("accepted").cast("int").alias("solved"),
        count_if("accepted").alias("ac_submissions"),
    )


def _with_level_totals(
    accounts: DataFrame,
    user_problems: DataFrame,
    problems: DataFrame,
    metrics: Sequence[str],
    labels: Sequence[str] = (ALL_DIFFICULTIES, *DIFFICULTIES),
) -> DataFrame:
    """Add a `levels` array with each account's sums of `metrics` per difficulty label.

    `user_problems` has one row per (username, question_id). Inactive accounts and unattempted difficulties get zeros.
    """
    sums = {
        f"{name}_{label}": F.sum(when(matches_level(label), col(name)))
        for label in labels
        for name in metrics
    }
    per_user = join_problems(user_problems, problems, "difficulty").groupBy("username")
    per_user = per_user.agg(*(total.alias(name) for name, total in sums.items()))

    def build_level_struct(label: str) -> Column:
        totals = (
            coalesce(f"{metric}_{label}", lit(0)).alias(metric) for metric in metrics
        )
        return struct(lit(label).alias("difficulty"), *totals)

    joined_df = accounts.join(per_user, "username", "left")
    return joined_df.select(
        *accounts.columns, array(*map(build_level_struct, labels)).alias("levels")
    )
