"""Parquet tables written in numbered, idempotent batches so that jobs can restart safely.

Each batch has its own directory and is committed once its `_SUCCESS` marker exists. Rewriting a
batch ID overwrites that batch, so interrupted or retried writes neither lose nor duplicate rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    expr,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from solvelake.operators.joins import lookup
from solvelake.operators.ranking import max_row_per_key
from solvelake.sources import files
from solvelake.sources.tables import empty_table

_BATCH_DIR_PREFIX = "batch="
_NUM_BUCKETS = 4096


@dataclass(frozen=True)
class BatchLog:
    """An append-only table. Batches are written in order, so only trailing batches can be uncommitted."""

    spark: SparkSession
    folder: str
    schema: str
    partition_by: Sequence[str] = ()

    def has(self, batch: int) -> bool:
        """Return whether `batch` is committed."""
        return files.exists(self.spark, f"{self._path(batch)}/_SUCCESS")

    def batches(self, start: int = 0, before: int | None = None) -> list[int]:
        """List committed batch IDs from `start` (inclusive) to `before` (exclusive, if given)."""
        entries = files.list_dir(self.spark, self.folder)
        batch_ids = sorted(
            int(entry.removeprefix(_BATCH_DIR_PREFIX))
            for entry in entries
            if entry.startswith(_BATCH_DIR_PREFIX)
        )
        batch_ids = [
            n for n in batch_ids if n >= start and (before is None or n < before)
        ]
        while batch_ids and not self.has(batch_ids[-1]):
            batch_ids.pop()
        return batch_ids

    def partitions(self, batch: int) -> list[str]:
        """List the values of the first partition column in `batch`."""
        return [
            entry.partition("=")[2]
            for entry in files.list_dir(self.spark, self._path(batch))
            if "=" in entry
        ]

    def next_batch(self) -> int:
        """Return the ID following the last committed batch."""
        return max(self.batches(), default=-1) + 1

    def write(self, df: DataFrame, batch: int) -> DataFrame:
        """Select the table's columns from `df`, write them as `batch`, and read the batch back."""
        writer = df.select(StructType.fromDDL(self.schema).names).write.mode(
            "overwrite"
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            self._path(batch), partitionBy=self.partition_by
        )
        # Write the _SUCCESS marker explicitly because some clusters disable Spark's own.
        files.touch(self.spark, f"{self._path(batch)}/_SUCCESS")
        return self.read_batches([batch]).drop("batch")

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with IDs below `before`."""
        return self.read_batches(self.batches(before=before)).drop("batch")

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, with each row's batch ID in the `batch` column."""
        schema = f"{self.schema}, batch bigint"
        if not batch_ids:
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*map(self._path, batch_ids))
        )

    def _path(self, batch: int) -> str:
        return f"{self.folder}/{_BATCH_DIR_PREFIX}{batch}"


class TieredBatchLog:
    """An append-only table with tiered compaction for fast file listing and filtering on the `order` column.

    Every `fan_in` batches are also compacted into one directory, and so on recursively at each level.
    A read therefore opens fewer than `fan_in` directories per level. Files are sorted by `order`, so
    filters on that column benefit from Parquet data skipping.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, order: str, fan_in: int = 8
    ):
        self.order, self.fan_in = order, fan_in
        self._single = BatchLog(spark, folder, schema)
        self._merged = BatchLog(spark, f"{folder}/merged", schema)

    def next_batch(self) -> int:
        """Return the ID following the last committed batch."""
        return self._single.next_batch()

    def read(self, before: int) -> DataFrame:
        """Read the batches with IDs below `before`."""
        return self._between(0, before)

    def write(self, df: DataFrame, batch: int) -> DataFrame:
        """Write `df` as `batch` and read it back. Batch IDs must be consecutive, starting at 0."""
        batch_df = self._single.write(df.sortWithinPartitions(self.order), batch)
        span = self._span(batch)
        if span > 1:
            self._merged.write(
                self._between(batch + 1 - span, batch)
                .union(batch_df)
                .orderBy(self.order),
                batch,
            )
        return batch_df

    def _span(self, batch: int) -> int:
        """Return the number of batches to compact after writing `batch`; 1 means no compaction."""
        span = 1
        while (batch + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        return span

    def _between(self, start: int, before: int) -> DataFrame:
        uncompacted_ids = []
        compacted_ids = []
        batch = before - 1
        while batch >= start:
            is_compacted = self._span(batch) > 1 and self._merged.has(batch)
            (compacted_ids if is_compacted else uncompacted_ids).append(batch)
            batch -= self._span(batch) if is_compacted else 1
        return (
            self._single.read_batches(uncompacted_ids)
            .union(self._merged.read_batches(compacted_ids))
            .drop("batch")
        )


def listed(column: Column | str) -> Column:
    """Aggregate an int column's distinct values into a comma-separated string for `build_pushdown_filter`.

    The result is collected to the driver, so use only low-cardinality columns such as days or hash buckets.
    """
    return array_join(collect_set(column).cast("array<string>"), ",")


def build_pushdown_filter(column_name: str, values: str) -> Column:
    """Build an IN predicate on an int column, using literals so it is pushed down to the Parquet scan.

    `values` is the output of `listed`. Rows written without the column always pass, unless `values` is empty.
    """
    return (
        expr(f"{column_name} IN ({values}) OR {column_name} IS NULL")
        if values
        else lit(False)
    )


class MergeOnReadTable:
    """A merge-on-read table with one row per key, supporting upserts and deletes.

    Each batch writes only changed rows, and reads select the latest row per key. A full snapshot
    is written every `compact_every` batches, so a read never spans more batches than that.
    Directories older than the latest snapshot are no longer read and may be expired.

    Files are sorted by a hash bucket of the first key column, so selective key lookups skip most files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 32,
    ):
        self.keys = list(keys)
        self.compact_every = compact_every
        self._changes = BatchLog(
            spark, f"{folder}/changes", f"{schema}, _deleted boolean, _bucket int"
        )
        self._snapshots = BatchLog(
            spark, f"{folder}/snapshots", f"{schema}, _deleted boolean, _bucket int"
        )

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, or 0 for a new table."""
        return self._changes.next_batch()

    def listed_buckets(self) -> Column:
        """Aggregate the distinct hash buckets of the first key column into a comma-separated string."""
        return listed(self._bucket())

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        buckets: str | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the current table state, or the state just prior to batch `before`.

        `matching` must contain the first key column and may contain others. Only its buckets are read, and
        unmatched keys are dropped before the shuffle. Pass its `listed_buckets` as `buckets` to avoid an extra scan.

        `where` is applied at scan time, before the latest row per key is selected. If it matches a row, it
        must therefore match all later versions of that key, including tombstones.
        """
        snapshot_ids = self._snapshots.batches(before=before)[-1:]
        change_ids = self._changes.batches(
            snapshot_ids[0] + 1 if snapshot_ids else 0, before
        )
        df = self._changes.read_batches(change_ids)
        if snapshot_ids:
            df = df.unionByName(self._snapshots.read_batches(snapshot_ids))
        if where is not None:
            df = df.filter(where)
        if matching is not None and (snapshot_ids or change_ids):
            buckets = (
                matching.agg(self.listed_buckets()).first()[0]
                if buckets is None
                else buckets
            )
            df = df.filter(build_pushdown_filter("_bucket", buckets))
            df = lookup(df, matching, matching.columns, "left_semi", match_nulls=True)
        if len(snapshot_ids) + len(change_ids) > 1:
            df = max_row_per_key(df, self.keys, ["batch"])
        return df.filter(~col("_deleted")).drop("_deleted", "_bucket", "batch")

    def upsert(
        self, df: DataFrame, batch: int | None = None, delete_if: Column | bool = False
    ) -> None:
        """Atomically upsert `df`, which must have one row per key. Rows matching `delete_if` delete their keys.

        `batch` defaults to the next batch ID.
        """
        batch = self.next_batch() if batch is None else batch
        df = df.withColumns({"_deleted": lit(delete_if), "_bucket": self._bucket()})
        self._changes.write(df.sortWithinPartitions("_bucket"), batch)
        if (batch + 1) % self.compact_every == 0:
            self._snapshots.write(
                self._merged(batch).orderBy("_bucket", *self.keys), batch
            )

    def _bucket(self) -> Column:
        return pmod(xxhash64(self.keys[0]), lit(_NUM_BUCKETS)).cast("int")

    def _merged(self, batch: int) -> DataFrame:
        """Return the table state after `batch`, ignoring any snapshot left by an earlier attempt at that batch."""
        metadata_cols = {
            "_deleted": lit(False),
            "_bucket": self._bucket(),
            "batch": lit(-1),
        }
        previous_df = self.read(before=batch).withColumns(metadata_cols)
        latest_df = max_row_per_key(
            previous_df.unionByName(self._changes.read_batches([batch])),
            self.keys,
            ["batch"],
        )
        return latest_df.filter(~col("_deleted"))
