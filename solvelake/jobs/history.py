"""History tables built incrementally from point-in-time response snapshots.

Both jobs keep a ledger of processed responses, so merges are idempotent and independent of how
responses are batched or ordered. The ledger write comes last and commits the batch, so an
interrupted batch is simply reprocessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, struct, transform, when

from solvelake.functions import documents
from solvelake.functions.lists import distinct_structs
from solvelake.functions.text import whole_number
from solvelake.functions.times import from_epoch_seconds
from solvelake.operators.joins import lookup
from solvelake.operators.ranking import with_row_number
from solvelake.runtime import ScratchSpace, stage
from solvelake.sources.batches import MergeOnReadTable, TieredBatchLog
from solvelake.sources.responses import (
    DOCUMENT_COLUMN,
    RECENCY_COLUMNS,
    parse_ok_responses,
    payload,
)


class SubmissionHistory:
    """Deduplicated submissions from all recent-submission lists, with first-seen time and response count."""

    _KEYS = ["username", "title_slug", "submitted_at", "status", "lang"]
    _KINDS = ("profile", "submissions", "accepted")

    def __init__(self, spark: SparkSession, folder: str):
        schema = """username string, title_slug string, submitted_at timestamp_ntz, status string, lang string,
                    first_seen timestamp_ntz, responses bigint"""
        self._table = MergeOnReadTable(spark, f"{folder}/history", schema, self._KEYS)
        self._ledger = TieredBatchLog(
            spark, f"{folder}/merged_responses", "response_id bigint", "response_id"
        )

    def read(self) -> DataFrame:
        """Read the history as of the last committed merge."""
        return self._table.read(before=self._ledger.next_batch())

    def merge(self, responses: DataFrame) -> None:
        """Merge the responses that have not been processed yet."""
        batch_id = self._ledger.next_batch()
        submission_responses = responses.filter(col("kind").isin(*self._KINDS))
        with ScratchSpace(responses.sparkSession, "history") as scratch:
            unprocessed = _filter_unprocessed(
                submission_responses, self._ledger.read(batch_id)
            )
            incoming = scratch.stage(
                self._summed(self._sightings(unprocessed)), "sightings"
            )
            existing = self._table.read(
                before=batch_id, matching=incoming.select(self._KEYS)
            )
            self._table.upsert(self._summed(incoming.unionByName(existing)), batch_id)
            self._ledger.write(unprocessed, batch_id)

    def _summed(self, submissions: DataFrame) -> DataFrame:
        agg_exprs = F.min("first_seen").alias("first_seen"), F.sum("responses").alias(
            "responses"
        )
        return submissions.groupBy(self._KEYS).agg(*agg_exprs)

    def _sightings(self, responses: DataFrame) -> DataFrame:
        """Explode each successful response into one row per distinct submission."""
        submission_list = when(
            col("kind") == "accepted", payload("accepted", "recentAcSubmissionList")
        ).otherwise(payload("submissions", "recentSubmissionList"))
        entries = transform(
            submission_list,
            lambda entry: struct(
                entry["titleSlug"].alias("title_slug"),
                from_epoch_seconds(whole_number(entry["timestamp"])).alias(
                    "submitted_at"
                ),
                entry["statusDisplay"].alias("status"),
                entry["lang"].alias("lang"),
            ),
        )
        submissions = parse_ok_responses(responses, *self._KINDS).select(
            col("request_key").alias("username"),
            inline(distinct_structs(entries)),
            col("fetched_at").alias("first_seen"),
            lit(1).cast("bigint").alias("responses"),
        )
        return submissions.dropna(subset=["title_slug", "submitted_at"])


class ProfileHistory:
    """SCD Type 2 history of each user's country, company and school, with a validity interval per version."""

    def __init__(self, spark: SparkSession, folder: str):
        tracked_columns_ddl = "country string, company string, school string"
        schema = f"username string, version int, {tracked_columns_ddl}, valid_from timestamp_ntz, valid_to timestamp_ntz"
        self._table = MergeOnReadTable(
            spark, f"{folder}/versions", schema, ["username", "version"]
        )
        observation_schema = f"response_id bigint, username string, fetched_at timestamp_ntz, {tracked_columns_ddl}"
        self._ledger = TieredBatchLog(
            spark, f"{folder}/observations", observation_schema, "response_id"
        )

    def read(self) -> DataFrame:
        """Read the history as of the last committed merge."""
        return self._table.read(before=self._ledger.next_batch())

    def merge(self, responses: DataFrame) -> None:
        """Merge the responses that have not been processed yet.

        A late-arriving response can split a version, so each user in the batch has their versions
        rebuilt from all their observations. The version count never decreases, so no deletes are needed.
        """
        batch_id = self._ledger.next_batch()
        prior_observations = self._ledger.read(batch_id)
        observations = (
            parse_ok_responses(
                _filter_unprocessed(responses, prior_observations), "profile"
            )
            .filter(documents.is_object(DOCUMENT_COLUMN, "data.matchedUser"))
            .select(
                "response_id",
                col("request_key").alias("username"),
                "fetched_at",
                payload("profile", "matchedUser.profile.countryName").alias("country"),
                payload("profile", "matchedUser.profile.company").alias("company"),
                payload("profile", "matchedUser.profile.school").alias("school"),
            )
        )
        incoming = stage(observations, "profile-observations")
        affected_history = lookup(
            prior_observations,
            incoming.select("username").distinct(),
            ["username"],
            "left_semi",
        )
        self._table.upsert(
            build_profile_versions(incoming.unionByName(affected_history)), batch_id
        )
        self._ledger.write(incoming, batch_id)


def _filter_unprocessed(responses: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the responses that are not in the ledger, scanning only their `response_id` range of it."""
    min_id, max_id = responses.agg(F.min("response_id"), F.max("response_id")).first()
    return responses.join(
        ledger.filter(col("response_id").between(min_id, max_id)),
        "response_id",
        "left_anti",
    )


def build_profile_versions(observations: DataFrame) -> DataFrame:
    """Build each user's profile versions, starting a new one whenever country, company or school changes.

    Consecutive rows are compared with a self-join on row number instead of a window function,
    so frequently fetched users don't cause data skew.
    """
    state = struct("username", "country", "company", "school").alias("state")
    ordered = with_row_number(
        observations.select("username", *RECENCY_COLUMNS, state),
        ["username", *RECENCY_COLUMNS],
    )
    previous = ordered.select(
        (col("position") + 1).alias("position"), col("state").alias("previous")
    )
    version_starts = ordered.join(previous, "position", "left").filter(
        ~col("state").eqNullSafe(col("previous"))
    )

    versions = with_row_number(
        version_starts.select("state.*", *RECENCY_COLUMNS),
        RECENCY_COLUMNS,
        ["username"],
    )
    versions = versions.withColumns(
        {"version": col("position").cast("int"), "valid_from": col("fetched_at")}
    )
    version_ends = versions.select(
        "username",
        (col("version") - 1).alias("version"),
        col("valid_from").alias("valid_to"),
    )
    return versions.join(version_ends, ["username", "version"], "left").drop(
        "position", *RECENCY_COLUMNS
    )
