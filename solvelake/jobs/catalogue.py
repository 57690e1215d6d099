"""The catalogue job: build one row per problem by merging all saved responses that contain it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_set,
    flatten,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from solvelake.runtime import ScratchSpace
from solvelake.sources.batches import MergeOnReadTable
from solvelake.sources.payloads import LISTED_QUESTIONS_SCHEMA, QUESTION_SCHEMA
from solvelake.sources.responses import RECENCY_COLUMNS, parse_ok_responses, payload

# Maps each catalogue column to its data type and its field path in the question payload.
FIELDS = {
    "question_id": ("string", "questionId"),
    "frontend_id": ("string", "questionFrontendId"),
    "title": ("string", "title"),
    "difficulty": ("string", "difficulty"),
    "is_paid_only": ("boolean", "isPaidOnly"),
    "likes": ("int", "likes"),
    "dislikes": ("int", "dislikes"),
    "content": ("string", "content"),
    "ac_rate": ("double", "acRate"),
    "tag_slugs": ("array<string>", "topicTags.slug"),
}

_DAILY_CHALLENGE_FIELD = "activeDailyCodingChallengeQuestion"


class SavedCatalogue:
    """Stores each field's latest non-null value from list pages, problem details and daily challenges.

    Every value is stored with its fetch timestamp. Merges only take maxima and set unions, so they
    are idempotent and independent of how responses are batched or ordered.
    """

    def __init__(self, spark: SparkSession, folder: str):
        version_fields = (
            "fetched_at: timestamp_ntz, response_id: bigint, earliness: int"
        )
        columns_ddl = ", ".join(
            f"{name} struct<{version_fields}, value: {data_type}>"
            for name, (data_type, _) in FIELDS.items()
        )
        schema = f"title_slug string, {columns_ddl}, daily_dates array<string>, last_seen timestamp_ntz"
        self._table = MergeOnReadTable(
            spark, f"{folder}/catalogue", schema, ["title_slug"]
        )

    def read(self) -> DataFrame:
        """Read the catalogue as of the last committed merge."""
        return self._table.read().withColumns(
            {name: col(name)["value"] for name in FIELDS}
        )

    def merge(self, responses: DataFrame) -> None:
        """Merge the successful responses, upserting only the problems they contain."""
        with ScratchSpace(responses.sparkSession, "catalogue") as scratch:
            incoming = scratch.stage(
                _merge_latest_values(_sightings(responses)), "sightings"
            )
            existing = self._table.read(matching=incoming.select("title_slug"))
            self._table.upsert(_merge_latest_values(incoming.unionByName(existing)))


def _sightings(responses: DataFrame) -> DataFrame:
    """Extract one row per problem occurrence in each response, in the table's storage schema."""
    kind = col("kind")
    daily_question = payload("daily", f"{_DAILY_CHALLENGE_FIELD}.question")
    question_detail = when(kind == "daily", daily_question).otherwise(
        payload("problem", "question")
    )
    listed_questions = transform(
        payload("problems", "problemsetQuestionList.questions"),
        lambda question: _extract_catalogue_fields(
            question, LISTED_QUESTIONS_SCHEMA.elementType.names
        ),
    )
    problems = parse_ok_responses(responses, "problems", "problem", "daily").withColumn(
        "detailed", question_detail
    )
    problems = problems.select(
        *RECENCY_COLUMNS,
        array_compact(
            array(
                when(
                    kind == "daily", payload("daily", f"{_DAILY_CHALLENGE_FIELD}.date")
                )
            )
        ).alias("daily_dates"),
        posexplode(
            when(kind == "problems", listed_questions).otherwise(
                array(_extract_catalogue_fields(col("detailed"), QUESTION_SCHEMA.names))
            )
        ),
    )

    def to_versioned_value(name: str) -> Column:
        value = col("col")[name].alias("value")
        return when(
            value.isNotNull(),
            struct(*RECENCY_COLUMNS, (-col("pos")).alias("earliness"), value),
        ).alias(name)

    last_seen = col("fetched_at").alias("last_seen")
    return problems.select(
        "col.title_slug", *map(to_versioned_value, FIELDS), "daily_dates", last_seen
    ).dropna(subset="title_slug")


def _extract_catalogue_fields(question: Column, available_fields: list[str]) -> Column:
    """Build a struct of a question's slug and catalogue fields, with null for those not in `available_fields`."""
    values = []
    for name, (data_type, path) in FIELDS.items():
        field, _, subfield = path.partition(".")
        value = (
            (question[field][subfield] if subfield else question[field])
            if field in available_fields
            else lit(None)
        )
        values.append(value.cast(data_type).alias(name))
    return struct(question["titleSlug"].alias("title_slug"), *values)


def _merge_latest_values(df: DataFrame) -> DataFrame:
    daily_dates = sort_array(array_distinct(flatten(collect_set("daily_dates")))).alias(
        "daily_dates"
    )
    return df.groupBy("title_slug").agg(
        *(F.max(name).alias(name) for name in (*FIELDS, "last_seen")), daily_dates
    )
