"""Compute the service's response payloads from the base tables instead of fetching them.

Each function returns `request_key`, the matching URL `options`, and one struct column per response
kind, following the service's schema. Fields missing from the tables are omitted. Every list is bounded
by a page size, the calendar or a vocabulary such as the tags, never by a user's activity.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    floor,
    format_string,
    inline,
    lit,
    map_from_arrays,
    map_from_entries,
    min_by,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    upper,
    url_encode,
    when,
    year,
)

from solvelake.analytics import activity, catalogue, contests, discussions, search
from solvelake.functions.text import as_column
from solvelake.functions.times import epoch_seconds, midnight_epoch
from solvelake.operators.joins import lookup, with_merge_join_hint
from solvelake.runtime import stage_bucketed
from solvelake.sources.tables import ACCEPTED_STATUS, DIFFICULTIES, TAG_TIERS

BASE_TABLES = (
    "user_profiles",
    "submissions",
    "problems",
    "contest_results",
    "discuss_topics",
    "discuss_comments",
)

Shape = Column | str | dict
Job = Callable[[], DataFrame]

# Number of consecutive comment pages of a topic that are assembled in one task.
PAGES_PER_BLOCK = 100


@dataclass(frozen=True)
class RouteVariants:
    """Route options to precompute in addition to the defaults: submission list limits and comment layouts."""

    limits: Sequence[int] = (5, 10)
    comment_orders: Sequence[str] = tuple(discussions.COMMENT_ORDERS)
    comments_per_page: Sequence[int] = (discussions.DEFAULT_PAGE_SIZE,)


def build_response_jobs(
    tables: Mapping[str, DataFrame], variants: RouteVariants = RouteVariants()
) -> tuple[list[Job], list[Job]]:
    """Build independent jobs that together cover every request of all 15 kinds and share one read of the log.

    Jobs in the first list run per account bucket and produce most of the data. Those in the second require a shuffle.
    """
    profiles, submissions, problems, results, topics, comments = (
        tables[name] for name in BASE_TABLES
    )
    accounts = activity.bucket_accounts(profiles, submissions)
    cohorts = [cohort for cohort in (accounts.ordinary, accounts.busy) if cohort]
    submissions = reduce(DataFrame.union, (cohort.submissions for cohort in cohorts))
    layouts = {
        (order, size)
        for order in variants.comment_orders
        for size in variants.comments_per_page
    }
    layouts.add((discussions.DEFAULT_ORDER, discussions.DEFAULT_PAGE_SIZE))

    def build_account_jobs(cohort: activity.AccountCohort) -> list[Job]:
        return [
            partial(profile_answers, *cohort, problems),
            partial(submission_answers, *cohort, problems, variants.limits),
            partial(accepted_answers, *cohort, problems, variants.limits),
            partial(language_answers, *cohort),
            partial(skill_answers, *cohort, problems),
            partial(year_calendar_answers, *cohort),
        ]

    bucketed_jobs = [
        partial(contest_answers, accounts, results),
        *build_account_jobs(accounts.ordinary),
    ]
    return bucketed_jobs, [
        partial(problem_list_answers, problems, submissions),
        partial(progress_answers, cohorts, problems),
        partial(comment_answers, topics, comments, profiles, sorted(layouts)),
        *(build_account_jobs(accounts.busy) if accounts.busy else []),
        partial(problem_answers, problems),
        partial(daily_answers, problems),
        partial(solution_answers, problems, topics, comments, profiles),
        partial(topic_answers, topics, comments, profiles),
        partial(trending_answers, topics, profiles),
    ]


def profile_answers(
    profiles: DataFrame, submissions: DataFrame, problems: DataFrame
) -> DataFrame:
    """Build the 'profile' response for every account."""
    recent_fields = ["title", *activity.RECENT_FIELDS]
    users = activity.build_profile_documents(
        profiles, submissions, problems, profiles.columns, recent_fields
    )
    recent = {
        "recentSubmissionList": transform("recent_submissions", _submission_struct)
    }
    daily_counts = transform(
        "calendar", lambda day: struct(midnight_epoch(day["day"]), day["submissions"])
    )
    badges = transform(
        "badges",
        lambda b: _shape_to_column(
            {"id": b["id"], "displayName": b["name"], "creationDate": b["earned_on"]}
        ),
    )
    account = {
        "username": "username",
        "contributions": {"points": "points"},
        "profile": {
            "realName": "real_name",
            "userAvatar": "avatar",
            "ranking": "ranking",
            "reputation": "reputation",
            "countryName": "country",
            "company": "company",
            "school": "school",
            "aboutMe": "about",
        },
        "badges": badges,
        "submissionCalendar": to_json(map_from_entries(daily_counts)),
        "submitStats": {
            "totalSubmissionNum": "total_submission_num",
            "acSubmissionNum": "ac_submission_num",
        },
    }
    profile = {
        "allQuestionsCount": "all_questions_count",
        "matchedUser": account,
        **recent,
    }
    return _select_responses(users, "username", profile=profile)


def submission_answers(
    profiles: DataFrame,
    submissions: DataFrame,
    problems: DataFrame,
    limits: Sequence[int] = (),
) -> DataFrame:
    """Build the 'submissions' responses for every account, for the default limit and each of `limits`."""
    recent_df = activity.recent_submissions(
        submissions, problems, max([activity.RECENT_LIMIT, *limits])
    )
    users = _build_limited_lists(profiles, recent_df, limits)
    return _select_responses(
        users, "username", "options", submissions={"recentSubmissionList": "entries"}
    )


def accepted_answers(
    profiles: DataFrame,
    submissions: DataFrame,
    problems: DataFrame,
    limits: Sequence[int] = (),
) -> DataFrame:
    """Build the 'accepted' responses for every account, for the default limit and each of `limits`."""
    recent_df = activity.get_recent_accepted(
        submissions, problems, max([activity.RECENT_LIMIT, *limits])
    )
    users = _build_limited_lists(
        profiles, recent_df.withColumn("status", lit(ACCEPTED_STATUS)), limits
    )
    return _select_responses(
        users, "username", "options", accepted={"recentAcSubmissionList": "entries"}
    )


def language_answers(profiles: DataFrame, submissions: DataFrame) -> DataFrame:
    """Build the 'languages' response for every account, sorted by problems solved in descending order."""
    entries = _collect_sorted_list(
        -col("problems_solved"),
        {"languageName": "lang", "problemsSolved": "problems_solved"},
    )
    users = _aggregate_per_account(
        profiles, activity.count_solved_by_language(submissions), entries=entries
    )
    return _select_responses(
        users,
        "username",
        languages={"matchedUser": {"languageProblemCount": "entries"}},
    )


def skill_answers(
    profiles: DataFrame, submissions: DataFrame, problems: DataFrame
) -> DataFrame:
    """Build the 'skills' response for every account."""
    tag_names = (
        problems.select(inline("topic_tags"))
        .groupBy("slug")
        .agg(F.min("name"))
        .toDF("tag_slug", "tag_name")
    )
    skills = lookup(
        activity.compute_skill_stats(submissions, problems), tag_names, ["tag_slug"]
    )
    entry = {
        "tagName": "tag_name",
        "tagSlug": "tag_slug",
        "problemsSolved": "problems_solved",
    }
    users = _aggregate_per_account(
        profiles,
        skills,
        **{
            tier: _collect_sorted_list("tag_slug", entry, col("tier") == tier)
            for tier in TAG_TIERS
        },
    )
    return _select_responses(
        users,
        "username",
        skills={"matchedUser": {"tagProblemCounts": dict(zip(TAG_TIERS, TAG_TIERS))}},
    )


def progress_answers(
    cohorts: Sequence[activity.AccountCohort], problems: DataFrame
) -> DataFrame:
    """Build the 'progress' response for every account, with percentages computed across all cohorts."""
    progress, solved = (
        reduce(
            DataFrame.union, (compute_stats(*cohort, problems) for cohort in cohorts)
        )
        for compute_stats in (activity.question_progress, activity.solved_per_level)
    )
    stats_df = progress.join(
        with_merge_join_hint(activity.with_percentage_beaten(solved)),
        ["username", "difficulty"],
    )

    def collect_by_difficulty(**metric: str) -> Column:
        sort_key = array_position(lit(list(DIFFICULTIES)), col("difficulty"))
        return _collect_sorted_list(
            sort_key, {"difficulty": upper("difficulty"), **metric}
        )

    lists = {
        "numAcceptedQuestions": collect_by_difficulty(count="accepted"),
        "numFailedQuestions": collect_by_difficulty(count="failed"),
        "numUntouchedQuestions": collect_by_difficulty(count="untouched"),
        "userSessionBeatsPercentage": collect_by_difficulty(percentage="percentage"),
    }
    users = stats_df.groupBy("username").agg(_shape_to_column(lists).alias("lists"))
    return _select_responses(
        users, "username", progress={"userProfileUserQuestionProgressV2": "lists"}
    )


def year_calendar_answers(profiles: DataFrame, submissions: DataFrame) -> DataFrame:
    """Build the 'year_calendar' response for every account and year with at least one submission."""
    key_cols = ["username", "year"]
    daily_counts = activity.build_submission_calendar(submissions)
    calendar_json = activity.calendar_texts(
        daily_counts.withColumn("year", year("day")), key_cols
    ).dropna(subset="year")
    # Aggregate to one row per account: adding the year to the join key would shuffle a bucketed log's calendars.
    json_by_year = map_from_entries(collect_list(struct("year", "submissionCalendar")))
    yearly_stats = (
        activity.compute_yearly_stats(daily_counts, with_merge_join_hint(profiles))
        .join(
            with_merge_join_hint(
                calendar_json.groupBy("username").agg(json_by_year.alias("texts"))
            ),
            "username",
        )
        .join(with_merge_join_hint(profiles), "username")
        .dropna(subset="year")
    )
    daily_badges = F.filter(
        "badges",
        lambda b: (b["category"] == "daily") & (year(b["earned_on"]) == col("year")),
    )
    badges = transform(
        daily_badges,
        lambda b: _shape_to_column(
            {
                "timestamp": midnight_epoch(b["earned_on"]).cast("string"),
                "badge": {"name": b["name"]},
            }
        ),
    )
    calendar = {
        "activeYears": "active_years",
        "streak": "streak",
        "totalActiveDays": "total_active_days",
        "dccBadges": coalesce(badges, array()),
        "submissionCalendar": col("texts")[col("year")],
    }
    return _select_responses(
        yearly_stats,
        concat_ws("/", *key_cols),
        year_calendar={"matchedUser": {"userCalendar": calendar}},
    )


def contest_answers(
    accounts: activity.BucketedAccounts, results: DataFrame
) -> DataFrame:
    """Build the 'contest' response for every account. Unrated accounts have a null standing."""
    contest_details = results.groupBy("contest_id").agg(
        F.min("contest_title").alias("title"),
        F.max("total_problems").alias("total_problems"),
    )
    # Rank the results first, so that the user-by-contest rows are generated and aggregated in the same task.
    profiles = accounts.profiles
    rankings = contests.rank_contest_entrants(results, "contest_start", "rating")
    rankings = stage_bucketed(
        rankings.drop("entrants"), "placings", "username", accounts.buckets
    )
    timeline = contests.build_contest_timeline(profiles, rankings, "ranking")
    entry = {
        "attended": "attended",
        "rating": "rating",
        "ranking": "ranking",
        "trendDirection": "trend_direction",
        "problemsSolved": "problems_solved",
        "totalProblems": "total_problems",
        "finishTimeInSeconds": "finish_seconds",
        "contest": {
            "title": "title",
            "startTime": _to_epoch_seconds("contest_start").cast("string"),
        },
    }
    history = _collect_sorted_list(struct("contest_start", "contest_id"), entry)
    standings = contests.compute_contest_standing(profiles, results)
    histories = _aggregate_per_account(
        profiles, lookup(timeline, contest_details, ["contest_id"]), history=history
    )
    users = with_merge_join_hint(standings).join(histories, "username")
    standing = {
        "attendedContestsCount": "attended",
        "rating": "rating",
        "globalRanking": "global_ranking",
        "totalParticipants": "total_participants",
        "topPercentage": "top_percentage",
        "badge": _struct_if_not_null("badge", {"name": "badge"}),
    }
    contest = {
        "userContestRanking": _struct_if_not_null("rating", standing),
        "userContestRankingHistory": "history",
    }
    return _select_responses(users, "username", contest=contest)


def problem_answers(problems: DataFrame) -> DataFrame:
    """Build the 'problem' response for every slug. If problems share a slug, the lowest id is used."""
    return _select_responses(
        catalogue.deduplicate_by_slug(problems),
        "title_slug",
        problem={"question": _question_fields()},
    )


def daily_answers(problems: DataFrame) -> DataFrame:
    """Build the 'daily' response for every date. If problems share a date, the lowest id is used."""
    challenges = catalogue.get_daily_challenges(problems).groupBy("challenge_date")
    challenges = challenges.agg(
        F.min("question_id").alias("question_id"),
        min_by("link", "question_id").alias("link"),
    )
    daily = {
        "activeDailyCodingChallengeQuestion": {
            "date": "challenge_date",
            "link": "link",
            "question": _question_fields(),
        }
    }
    return _select_responses(
        challenges.join(problems, "question_id"), "challenge_date", daily=daily
    )


def problem_list_answers(problems: DataFrame, submissions: DataFrame) -> DataFrame:
    """Build the 'problems' response for every page of every common search, including the unfiltered list."""
    listing_df = search.listed_problems(problems, submissions, topicTags=_topic_tags())
    pages = search.paginate_searches(search.build_common_searches(problems), listing_df)
    filters = (
        when(pages[name] != "", concat(lit(f"{name}="), url_encode(name)))
        for name in pages.columns[:2]
    )
    request_key = concat_ws(
        "&",
        *filters,
        format_string(f"skip=%d&limit={catalogue.DEFAULT_PAGE_SIZE}", "skip"),
    )
    page = {"total": "totalQuestions", "questions": "problemsetQuestionList"}
    return _select_responses(
        pages, request_key, problems={"problemsetQuestionList": page}
    )


def solution_answers(
    problems: DataFrame, topics: DataFrame, comments: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Build the 'solution' response for every slug. The solution is null for problems that have none."""
    problems = catalogue.deduplicate_by_slug(problems)
    solutions = discussions.get_official_solutions(
        problems, topics, comments, profiles
    ).drop("title_slug")
    topic = {
        "id": "topic_id",
        "commentCount": "comment_count",
        "topLevelCommentCount": "top_level_comment_count",
        "viewCount": "view_count",
        "post": {
            "author": _struct_if_not_null(
                "author",
                {"username": "author", "profile": {"reputation": "author_reputation"}},
            )
        },
    }
    solution = {
        "id": "solution_id",
        "title": "solution_title",
        "content": "solution.content",
        "paidOnly": "paid_only",
        "rating": {
            "count": "rating_count",
            "average": col("rating_average").cast("string"),
        },
        "topic": _struct_if_not_null("topic_id", topic),
    }
    joined_df = problems.join(solutions, "question_id", "left")
    return _select_responses(
        joined_df,
        "title_slug",
        solution={"question": {"solution": _struct_if_not_null("solution", solution)}},
    )


def topic_answers(
    topics: DataFrame, comments: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Build the 'topic' response for every topic."""
    rewards = col("coin_rewards").cast(
        "array<struct<id:string, score:int, description:string, date:string>>"
    )
    topic = {
        "id": "topic_id",
        "title": "title",
        "viewCount": "view_count",
        "topLevelCommentCount": "top_level_comment_count",
        "pinned": "pinned",
        "tags": "tags",
        "hideFromTrending": "hide_from_trending",
        "post": {**_post_fields(), "coinRewards": rewards},
    }
    hidden_flags = topics.select("topic_id", "hide_from_trending")
    details = discussions.get_topic_details(topics, comments, profiles).join(
        hidden_flags, "topic_id"
    )
    return _select_responses(details, "topic_id", topic={"topic": topic})


def comment_answers(
    topics: DataFrame,
    comments: DataFrame,
    profiles: DataFrame,
    layouts: Sequence[tuple[str, int]],
) -> DataFrame:
    """Build the 'comments' response for every topic, layout and page. Topics without comments get one empty page.

    A layout is a (sort order, page size) pair. The options include only non-default values of
    `orderBy`, `pageNo` and `numPerPage`. A comment's text is shuffled once per block of pages that
    contains it. In all but the longest topics, a single block covers every layout.
    """
    paginated_dfs = [
        discussions.paginate_comments(comments, order=order, page_size=size)
        for order, size in layouts
    ]
    positions = reduce(
        DataFrame.union,
        (df.withColumn("layout", lit(i)) for i, df in enumerate(paginated_dfs)),
    )
    position = struct(
        expr(f"(page_no - 1) div {PAGES_PER_BLOCK}").alias("in_block"),
        "layout",
        "page_no",
        "slot",
    )
    positions = positions.groupBy("comment_id").agg(
        collect_list(position).alias("places")
    )
    posts = (
        paginated_dfs[0]
        .drop("page_no", "slot")
        .dropDuplicates(["comment_id"])
        .join(positions, "comment_id")
    )
    page_entries = (
        discussions.with_author(posts, profiles, "avatar", "reputation", "is_active")
        .withColumn("block", explode(array_distinct("places.in_block")))
        .repartition("topic_id", "block")
        .select("*", inline("places"))
        .filter("in_block = block")
    )
    comment = {
        "id": "comment_id",
        "pinned": "pinned",
        "post": _post_fields(),
        "numChildren": "num_children",
    }
    pages = page_entries.groupBy("topic_id", "block", "layout", "page_no").agg(
        _collect_sorted_list("slot", comment).alias("page")
    )

    first_blocks = topics.select(
        col("topic_id").alias("topic"), lit(0).cast("bigint").alias("first_block")
    )
    layout_ids = lit(list(range(len(layouts))))
    pages = (
        pages.join(
            first_blocks,
            expr("topic_id = topic AND block = first_block AND page_no = 1"),
            "full",
        )
        .withColumn(
            "layout",
            explode(when(col("page").isNull(), layout_ids).otherwise(array("layout"))),
        )
        .withColumn("topic_id", coalesce("topic_id", "topic"))
    )
    order, size = (lit(list(values))[col("layout")] for values in zip(*layouts))
    options = concat_ws(
        "&",
        when(order != discussions.DEFAULT_ORDER, format_string("orderBy=%s", order)),
        when(col("page_no") > 1, format_string("pageNo=%d", "page_no")),
        when(
            size != discussions.DEFAULT_PAGE_SIZE, format_string("numPerPage=%d", size)
        ),
    )
    return _select_responses(
        pages,
        "topic_id",
        options,
        comments={"topicComments": {"data": coalesce("page", array())}},
    )


def trending_answers(topics: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build the 'trending' response for every list length up to the default limit."""
    preview = {
        "id": "topic_id",
        "title": "title",
        "post": {"contentPreview": "content_preview", **_authorship_fields()},
    }
    max_length = discussions.DEFAULT_TRENDING_LIMIT
    trending = discussions.get_trending_topics(topics, profiles, max_length).agg(
        _collect_sorted_list("position", preview).alias("entries")
    )
    lists = trending.withColumn("length", explode(sequence(lit(1), lit(max_length))))
    return _select_responses(
        lists,
        "length",
        trending={"cachedTrendingCategoryTopics": F.slice("entries", 1, "length")},
    )


def _select_responses(
    df: DataFrame, key: Column | str, options: Column | str | None = None, **data: dict
) -> DataFrame:
    """Select `request_key`, `options` and one payload column for each response kind in `data`."""
    return df.select(
        as_column(key).cast("string").alias("request_key"),
        (lit("") if options is None else as_column(options)).alias("options"),
        *(_shape_to_column(shape).alias(kind) for kind, shape in data.items()),
    )


def _shape_to_column(shape: Shape) -> Column:
    """Convert a shape to a column recursively: dicts become structs, and strings are column names."""
    if isinstance(shape, dict):
        return struct(
            *(_shape_to_column(value).alias(name) for name, value in shape.items())
        )
    return as_column(shape)


def _struct_if_not_null(column: str, shape: Shape) -> Column:
    return when(col(column).isNotNull(), _shape_to_column(shape))


def _collect_sorted_list(
    order: Column | str, entry: Shape, where: Column | bool = True
) -> Column:
    """Aggregate a group's rows into a list of `entry`, ascending by `order`."""
    return sort_array(
        collect_list(
            when(lit(where), _shape_to_column({"order": order, "entry": entry}))
        )
    )["entry"]


def _aggregate_per_account(
    profiles: DataFrame, df: DataFrame, **lists: Column
) -> DataFrame:
    """Aggregate `df` into the given `lists` per `username`. Accounts without rows get empty lists."""
    aggregated_df = df.groupBy("username").agg(
        *(entries.alias(name) for name, entries in lists.items())
    )
    accounts = profiles.select("username").join(
        with_merge_join_hint(aggregated_df), "username", "left"
    )
    return accounts.withColumns({name: coalesce(name, array()) for name in lists})


def _to_epoch_seconds(timestamp: Column | str) -> Column:
    return floor(epoch_seconds(timestamp)).cast("bigint")


def _submission_struct(row: Column | DataFrame) -> Column:
    return _shape_to_column(
        {
            "title": row["title"],
            "titleSlug": row["title_slug"],
            "timestamp": _to_epoch_seconds(row["submitted_at"]).cast("string"),
            "statusDisplay": row["status"],
            "lang": row["lang"],
        }
    )


def _build_limited_lists(
    profiles: DataFrame, recent_df: DataFrame, limits: Sequence[int]
) -> DataFrame:
    """Collect each account's recent submissions into `entries`, with one `options` row per limit plus the default."""
    users = _aggregate_per_account(
        profiles,
        recent_df,
        entries=_collect_sorted_list("position", _submission_struct(recent_df)),
    )
    lengths = {
        "": activity.RECENT_LIMIT,
        **{f"limit={limit}": limit for limit in limits},
    }
    variants = explode(map_from_arrays(lit(list(lengths)), lit(list(lengths.values()))))
    return users.select("*", variants.alias("options", "length")).withColumn(
        "entries", F.slice("entries", 1, "length")
    )


def _topic_tags() -> Column:
    return transform("topic_tags", lambda tag: tag.dropFields("tier"))


def _question_fields() -> dict:
    solution = {
        "id": "solution.id",
        "paidOnly": "solution.paid_only",
        "hasVideoSolution": "solution.has_video",
    }
    return {
        "questionId": col("question_id").cast("string"),
        "questionFrontendId": "frontend_id",
        "title": "title",
        "titleSlug": "title_slug",
        "difficulty": "difficulty",
        "isPaidOnly": "is_paid_only",
        "topicTags": _topic_tags(),
        "content": "content",
        "likes": "likes",
        "dislikes": "dislikes",
        "similarQuestions": "similar_questions",
        "solution": _struct_if_not_null("solution", solution),
    }


def _authorship_fields(**extra_fields: str) -> dict:
    author = {
        "username": "author",
        "isActive": "author_is_active",
        "profile": {"userAvatar": "author_avatar", **extra_fields},
    }
    return {
        "creationDate": _to_epoch_seconds("created_at"),
        "author": _struct_if_not_null("author", author),
    }


def _post_fields() -> dict:
    return {
        "voteCount": "vote_count",
        "content": "content",
        **_authorship_fields(reputation="author_reputation"),
    }
