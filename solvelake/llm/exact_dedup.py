"""Exact deduplication by Grace hashing (Kitsuregawa, Tanaka and Moto-oka, 1983).

Records are spilled to files and partitioned into buckets by content hash. A bucket that fits the
memory budget is loaded into an open-addressing hash table that compares full contents, so a hash
collision never merges different texts. Overflowing buckets are spilled again and repartitioned with
a different hash. Rehashing cannot split a group of duplicates, so before each spill, co-located
duplicates are pre-aggregated into one representative (`delegate`), whose result they later inherit.

Spill files are Parquet tables in shared storage, so they survive executor loss.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    sha2,
    xxhash64,
)

from solvelake.llm import corpus
from solvelake.operators.joins import lookup
from solvelake.runtime import ScratchSpace, stage

# Matches any run of ASCII whitespace except a single space, which is already normalised.
_SPACE_RUN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
_RECORD_OVERHEAD = 200
_BUCKETS_PER_TASK = 8

_IDENTITY = f"record long, row_key {corpus.ROW_KEY_TYPE}, text_sha256 string"
_SPILLED = (
    f"{_IDENTITY}, hash long, n_bytes long, copies long, content binary, delegate long"
)
_VERDICT = f"{_IDENTITY}, keep_id long, group_size long, kept boolean"


def duplicate_groups(docs: DataFrame, bucket_bytes: int = 32 << 20) -> DataFrame:
    """Group documents whose texts are equal after collapsing each run of ASCII whitespace to one space.

    Returns one row per document with `doc_id`, `keep_id` (the smallest ID in its group), `group_size`,
    `kept`, `text_sha256` (of the normalised text) and `row_key`. Exactly one row per group is kept,
    even among identical rows. Null IDs sort last, and null texts are treated as empty. Texts of any
    length are compared in full. Other columns are ignored, and empty input produces empty output.

    `bucket_bytes` limits the content a task loads into one hash table; a few oversized texts are always allowed.
    """
    content = regexp_replace(corpus.text(), _SPACE_RUN, " ").cast("binary")
    records = docs.select(corpus.row_key(), content.alias("content")).select(
        monotonically_increasing_id().alias("record"),
        "row_key",
        sha2("content", 256).alias("text_sha256"),
        xxhash64("content").alias("hash"),
        length("content").cast("long").alias("n_bytes"),
        lit(1).cast("long").alias("copies"),
        "content",
    )
    with ScratchSpace(docs.sparkSession, "spill") as scratch:
        results = _resolve(
            records.mapInArrow(_assign_batch_representatives, _SPILLED),
            0,
            bucket_bytes,
            scratch,
        )
        columns = (
            "row_key.doc_id",
            "keep_id",
            "group_size",
            "kept",
            "text_sha256",
            "row_key",
        )
        return stage(results.select(*columns), "duplicate-groups")


def drop_duplicates(docs: DataFrame, bucket_bytes: int = 32 << 20) -> DataFrame:
    """Return the row that `duplicate_groups` keeps from each group, with all its columns."""
    return corpus.select_one_per_key(
        docs, duplicate_groups(docs, bucket_bytes).filter("kept")
    )


def find_first_equal(
    contents: Sequence[bytes], hashes: Sequence[int], order: Sequence[int]
) -> np.ndarray:
    """Return the index of each content's first occurrence in `order`, using a linear-probing hash table."""
    mask = (2 << len(contents).bit_length()) - 1
    slots = [-1] * (mask + 1)
    first_indices = np.empty(len(contents), np.int64)
    for index in order:
        slot = hashes[index] & mask
        while (other := slots[slot]) >= 0 and (
            hashes[other] != hashes[index] or contents[other] != contents[index]
        ):
            slot = (slot + 1) & mask
        if other < 0:
            slots[slot] = index
        first_indices[index] = slots[slot]
    return first_indices


def _resolve(
    records: DataFrame, depth: int, bucket_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Spill `records` and assign each to its duplicate group, recursively repartitioning overflowing buckets."""
    spilled = scratch.stage(records, f"level-{depth}")
    is_representative = col("record") == col("delegate")
    size_bytes = F.sum(least(col("n_bytes") + _RECORD_OVERHEAD, lit(bucket_bytes / 8)))
    total_bytes = spilled.filter(is_representative).agg(size_bytes).first()[0] or 0
    num_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        math.ceil(2 * total_bytes / bucket_bytes), _BUCKETS_PER_TASK * num_partitions
    )
    bucketed = spilled.filter(is_representative).withColumn(
        "bucket", pmod(xxhash64("hash", lit(depth)), lit(num_buckets))
    )

    bucket_sizes = bucketed.groupBy("bucket").agg(
        ceil(2 * size_bytes / bucket_bytes).alias("half_tables")
    )
    overflowing = scratch.stage(
        bucket_sizes.filter(col("half_tables") > 2), "overflowing"
    )
    results = (
        bucketed.join(overflowing, "bucket", "left_anti")
        .groupBy("bucket")
        .applyInArrow(_deduplicate_bucket, _VERDICT)
    )
    if not overflowing.isEmpty():
        salt = pmod(xxhash64("record", lit(depth)), col("half_tables"))
        salted_groups = (
            lookup(bucketed, overflowing, ["bucket"], "inner")
            .withColumn("share", salt)
            .groupBy("bucket", "share")
        )
        overflow_results = _resolve(
            salted_groups.applyInArrow(_assign_representatives, _SPILLED),
            depth + 1,
            bucket_bytes,
            scratch,
        )
        results = results.unionByName(overflow_results)
    results = scratch.stage(results, "verdicts")

    group_lookup = results.select(
        col("record").alias("delegate"),
        "keep_id",
        "group_size",
        lit(False).alias("kept"),
    )
    duplicates = lookup(
        spilled.filter(~is_representative), group_lookup, ["delegate"], "inner"
    )
    return results.unionByName(duplicates.select(results.columns))


def _group_duplicates(records: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """For each record, return the index of the equal record with the smallest ID and the group's total `copies`."""
    id_order = pc.sort_indices(
        pc.struct_field(records["row_key"], "doc_id")
    ).to_pylist()
    first_indices = find_first_equal(
        records["content"].to_pylist(), records["hash"].to_pylist(), id_order
    )
    return (
        first_indices,
        np.bincount(first_indices, records["copies"].to_numpy()).astype(np.int64)[
            first_indices
        ],
    )


def _assign_representatives(records: pa.Table) -> pa.Table:
    """Assign one representative to each group of duplicates and null out the content of the other records."""
    first_indices, copies = _group_duplicates(records)
    passthrough = {
        name: records[name]
        for name in ("record", "row_key", "text_sha256", "hash", "n_bytes")
    }
    content = records["content"].take(
        pa.array(first_indices, mask=first_indices != np.arange(len(first_indices)))
    )
    return pa.table(
        passthrough
        | {
            "copies": copies,
            "content": content,
            "delegate": records["record"].take(first_indices),
        }
    )


def _assign_batch_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _assign_representatives(pa.table(batch)).to_batches()


def _deduplicate_bucket(bucket: pa.Table) -> pa.Table:
    """Compute `keep_id`, `group_size` and `kept` for a bucket, which must hold all representatives of its texts."""
    first_indices, copies = _group_duplicates(bucket)
    passthrough = {name: bucket[name] for name in ("record", "row_key", "text_sha256")}
    keep_id = pc.struct_field(bucket["row_key"], "doc_id").take(first_indices)
    return pa.table(
        passthrough
        | {
            "keep_id": keep_id,
            "group_size": copies,
            "kept": first_indices == np.arange(len(first_indices)),
        }
    )
