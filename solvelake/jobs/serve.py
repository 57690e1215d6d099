"""The serving jobs: publish saved responses as typed tables and precomputed route documents.

The documents are keyed by URL, so any key-value store or static host can serve them.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, when

from solvelake.operators.ranking import max_row_per_key
from solvelake.runtime import run_concurrently, stage
from solvelake.sources.payloads import PAYLOAD_SCHEMAS
from solvelake.sources.responses import (
    DOCUMENT_COLUMN,
    OK,
    RECENCY_COLUMNS,
    decode,
    error_message,
    payload,
)
from solvelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "quarantine"


@dataclass(frozen=True)
class PublishedResponses:
    """The status of every response, and response counts by kind and status."""

    statuses: DataFrame
    counts: DataFrame


def publish_tables(responses: DataFrame, warehouse: Warehouse) -> PublishedResponses:
    """Overwrite one typed table per kind with its successful responses, and `quarantine` with the failed ones.

    A single scan partitions the responses by target table, so each write reads only its own
    partition. Counts by kind and status are written to `response_counts`.
    """
    is_ok = col("status") == OK
    target = when(~is_ok, QUARANTINE_TABLE).when(
        col("kind").isin(*PAYLOAD_SCHEMAS), col("kind")
    )
    routed = (
        decode(responses)
        .withColumns({"error_message": error_message(), "target": target})
        .drop(DOCUMENT_COLUMN)
    )
    routed = stage(routed, "routed-responses", partition_by=["target"])

    def publish_table(kind: str) -> DataFrame:
        metadata_columns = ["response_id", "request_key", "fetched_at"]
        typed_df = decode(routed.filter(col("target") == kind)).select(
            *metadata_columns, inline(array(payload(kind)))
        )
        return warehouse.replace(kind, typed_df)

    failures = routed.filter(col("target") == QUARANTINE_TABLE).select(
        *responses.columns, "status"
    )
    *_, counts = run_concurrently(
        warehouse.spark,
        *(partial(publish_table, kind) for kind in PAYLOAD_SCHEMAS),
        partial(warehouse.replace, QUARANTINE_TABLE, failures),
        partial(
            warehouse.replace,
            "response_counts",
            routed.groupBy("kind", "status").count(),
        ),
    )
    log.info(
        "Published the responses to %s; the table response_counts has their numbers",
        warehouse.folder,
    )

    key_columns = ["kind", "request_key"]
    latest_responses = max_row_per_key(
        routed.filter(is_ok).select(*key_columns, *RECENCY_COLUMNS),
        key_columns,
        RECENCY_COLUMNS,
    )
    statuses = (
        routed.select("response_id", "kind", "request_key", "status", "error_message")
        .join(
            latest_responses.select("response_id", lit(True).alias("is_current")),
            "response_id",
            "left",
        )
        .fillna(False, ["is_current"])
    )
    return PublishedResponses(statuses, counts)


def export_documents(
    df: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    """Overwrite `folder`/documents with route documents as JSON Lines, partitioned by route, and read them back."""
    path = f"{folder}/documents"
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("route").json(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).json(path).select(df.columns)
