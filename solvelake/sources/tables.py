"""Schemas, readers and shared constants for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.types import StructType

DIFFICULTIES = ("Easy", "Medium", "Hard")
ALL_DIFFICULTIES = "All"
TAG_TIERS = ("fundamental", "intermediate", "advanced")
ACCEPTED_STATUS = "Accepted"

USER_COLUMNS = (
    "global_rank",
    "username",
    "display_name",
    "score",
    "country",
    "contests_attended",
    "page",
)
LANGUAGE_COLUMNS = ("username", "languagename", "problemssolved")
# `easy`, `medium` and `hard` count attempted problems; the `ac_` columns count accepted problems.
TRIED_COUNT_COLUMNS = ("easy", "medium", "hard")
ACCEPTED_COUNT_COLUMNS = ("ac_easy", "ac_medium", "ac_hard")
SOLVED_COUNT_COLUMNS = (*TRIED_COUNT_COLUMNS, *ACCEPTED_COUNT_COLUMNS)
SOLVED_COLUMNS = ("username", *SOLVED_COUNT_COLUMNS)

# All timestamps are in UTC.
SCHEMAS = {
    "leaderboard_pages": "capture_id bigint, crawl_no int, page int, fetched_at timestamp_ntz, html string",
    "api_responses": "response_id bigint, kind string, request_key string, fetched_at timestamp_ntz, body string",
    "csv_files": "file_id bigint, dataset string, file_name string, content string",
    "ranked_users": """
        line_no bigint, global_rank string, username string, display_name string, score string,
        country string, contests_attended string, page int""",
    "language_stats": "username string, languagename string, problemssolved string",
    "solved_stats": """
        username string, easy string, medium string, hard string,
        ac_easy string, ac_medium string, ac_hard string""",
    "submissions": """
        submission_id bigint, username string, question_id bigint, submitted_at timestamp_ntz,
        status string, lang string, received_at timestamp_ntz""",
    "problems": """
        question_id bigint, frontend_id string, title string, title_slug string, difficulty string,
        is_paid_only boolean, likes int, dislikes int, content string,
        topic_tags array<struct<name:string, slug:string, tier:string>>,
        similar_questions string, daily_dates array<date>,
        solution struct<id:string, title:string, content:string, paid_only:boolean, has_video:boolean,
                        ratings:array<int>>""",
    "user_profiles": """
        username string, real_name string, avatar string, country string, company string, school string,
        about string, ranking int, reputation int, points int, is_active boolean,
        badges array<struct<id:string, name:string, category:string, earned_on:date>>""",
    "contest_results": """
        username string, contest_id bigint, contest_title string, contest_start timestamp_ntz,
        total_problems int, problems_solved int, finish_seconds int, rating double""",
    "discuss_topics": """
        topic_id bigint, title string, username string, content string, created_at timestamp_ntz,
        view_count bigint, vote_count int, pinned boolean, tags array<string>, hide_from_trending boolean,
        solution_of bigint,
        coin_rewards array<struct<id:string, score:int, description:string, awarded_at:timestamp_ntz>>""",
    "discuss_comments": """
        comment_id bigint, topic_id bigint, parent_id bigint, username string, content string,
        created_at timestamp_ntz, vote_count int, pinned boolean""",
}

_CAST_TO_STRING_COLUMNS = {
    "language_stats": LANGUAGE_COLUMNS,
    "solved_stats": SOLVED_COLUMNS,
}

# The column that defines arrival order for each incrementally loaded table.
ARRIVAL_ORDER_COLUMNS = {
    "leaderboard_pages": "capture_id",
    "api_responses": "response_id",
    "submissions": "received_at",
}


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that Catalyst can prune from any union or join."""
    columns = (
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    )
    return spark.range(1).select(*columns).limit(0)


def table_path(folder: str, name: str) -> str:
    """Return the path of table `name` under `folder`. It may be a single file or a folder of files."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Counts that a job stored as numbers are cast to strings."""
    if name not in _CAST_TO_STRING_COLUMNS:
        return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(
        *(
            col(column).cast("string").alias(column)
            for column in _CAST_TO_STRING_COLUMNS[name]
        )
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def count_input_splits(df: DataFrame) -> int:
    """Return the number of input partitions, and therefore tasks, used to read `df`."""
    return df.rdd.getNumPartitions()


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of raw text, repartitioning if needed so that parsing uses every core.

    HTML and JSON compress so well that a single input split can take minutes to parse. The table is
    repartitioned by its ID column only if the scan has at most half as many splits as there are cores.
    """
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, df.columns[0])
        if 2 * count_input_splits(df) <= num_cores
        else df
    )


def split_by_arrival(df: DataFrame, name: str, num_batches: int) -> list[DataFrame]:
    """Split the rows of table `name` into `num_batches` consecutive batches of similar size, in arrival order."""
    arrival_col = col(ARRIVAL_ORDER_COLUMNS[name])
    data_type = df.schema[ARRIVAL_ORDER_COLUMNS[name]].dataType
    percentiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = (
        df.agg(
            percentile_approx(arrival_col, percentiles, 100).cast("array<string>")
        ).first()[0]
        or []
    )
    batches = []
    for upper_bound in upper_bounds[:-1]:
        in_batch = arrival_col <= lit(upper_bound).cast(data_type)
        batches.append(df.filter(in_batch))
        df = df.filter(~in_batch)
    return [*batches, df]
