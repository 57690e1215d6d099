"""Decode saved API responses, each a JSON envelope with `data` and optional `errors`."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from solvelake.functions import documents
from solvelake.operators.ranking import max_row_per_key
from solvelake.sources.payloads import get_field_type

OK, ERROR, MALFORMED, MISSING = STATUSES = ("ok", "error", "malformed", "missing")
# Sort key for responses to the same request; the highest value is the latest response.
RECENCY_COLUMNS = ("fetched_at", "response_id")
DOCUMENT_COLUMN = "document"


def decode(responses: DataFrame) -> DataFrame:
    """Parse each body once, adding a `status` column and the document column that `payload` reads.

    The status is the first that applies: 'missing' (null body), 'malformed' (not a complete JSON
    object), 'error' (`errors` is not null, even if it is empty or `data` is also present),
    'malformed' (`data` is not an object), 'ok'. Supports streaming DataFrames.
    """
    status = (
        when(col("body").isNull(), MISSING)
        .when(~documents.is_complete(DOCUMENT_COLUMN), MALFORMED)
        .when(documents.field(DOCUMENT_COLUMN, "errors", "string").isNotNull(), ERROR)
        .when(documents.is_object(DOCUMENT_COLUMN, "data"), OK)
        .otherwise(MALFORMED)
    )
    return documents.with_document(responses, "body", DOCUMENT_COLUMN).withColumn(
        "status", status
    )


def payload(kind: str, path: str = "", data_type: str | None = None) -> Column:
    """Extract the field at `path` from a decoded response's `data`, using its declared type by default."""
    data_type = data_type or get_field_type(kind, path).simpleString()
    return documents.field(
        DOCUMENT_COLUMN, f"data.{path}" if path else "data", data_type
    )


def error_message() -> Column:
    """Return the first error message of a decoded response, or null if its status is not 'error'."""
    return when(
        col("status") == ERROR,
        documents.field(DOCUMENT_COLUMN, "errors[0].message", "string"),
    )


def parse_ok_responses(responses: DataFrame, *kinds: str) -> DataFrame:
    """Decode responses of the given kinds and keep those with status 'ok'. Other kinds are never parsed."""
    return decode(responses.filter(col("kind").isin(*kinds))).filter(
        col("status") == OK
    )


def get_latest_ok_responses(
    responses: DataFrame, kind: str, columns: Mapping[str, Column]
) -> DataFrame:
    """Return `request_key` and `columns` from the latest 'ok' response per key, ignoring any later failures.

    Columns are extracted before deduplication to avoid shuffling response bodies.
    """
    extracted = parse_ok_responses(responses, kind).select(
        "request_key",
        *RECENCY_COLUMNS,
        *(column.alias(name) for name, column in columns.items()),
    )
    return max_row_per_key(extracted, ["request_key"], RECENCY_COLUMNS).drop(
        *RECENCY_COLUMNS
    )
