"""Exact item co-occurrence counts, computed without exploding each member's item pairs into rows.

A self-join produces n * n rows for a member with n items, so one very active member would dominate
the job. Instead, the item-by-item co-occurrence matrix is split into square tiles. Each task
accumulates its members' item sets into a tile in place and emits the tile's rows once, so the size
of that shuffle depends on the number of items and tasks, not on the number of members.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, desc, expr, lit, pmod

from solvelake.operators.joins import lookup
from solvelake.operators.ranking import with_row_number
from solvelake.runtime import register_pickle_by_value, stage

register_pickle_by_value(__name__)

# A tile of 32-bit counts uses at most 64 MiB of task memory.
TILE_SIZE = 4096
_ROWS_PER_BATCH = 256


def count_cooccurrences(
    memberships: DataFrame,
    member_col: str,
    item_col: str,
    at_least: int = 1,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return one row per ordered pair of distinct items that share `at_least` members or more.

    `memberships` must contain distinct, non-null (`member_col`, `item_col`) rows and is scanned twice.
    The result has the pair as `item` and `other`, the common member count as `shared`, and each
    item's total member count as `members` and `other_members`.
    """
    member_counts_df = memberships.groupBy(col(item_col).alias("item")).agg(
        count("*").alias("members")
    )
    # Index by popularity so frequent items land in the first tile and most members touch few tiles.
    items_df = stage(
        with_row_number(member_counts_df, [desc("members"), "item"]), "overlap-items"
    )
    item_count = items_df.count()
    side = max(1, min(tile_size, item_count))
    items_df = items_df.select("item", "members", (col("position") - 1).alias("index"))

    indexed_df = lookup(
        memberships.select(
            col(member_col).alias("member"), col(item_col).alias("item")
        ),
        items_df,
        ["item"],
    )
    blocks_df = indexed_df.groupBy(
        "member", expr(f"index div {side}").alias("row_block")
    ).agg(collect_list(pmod("index", lit(side)).cast("int")).alias("rows"))
    if item_count <= side:
        tiles_df = blocks_df.withColumns(
            {"column_block": col("row_block"), "columns": col("rows")}
        )
    else:
        tiles_df = blocks_df.join(
            blocks_df.toDF("member", "column_block", "columns"), "member"
        )
        tiles_df = tiles_df.sortWithinPartitions("row_block", "column_block")

    counts_df = (
        tiles_df.select("row_block", "column_block", "rows", "columns")
        .mapInArrow(
            partial(_compute_partial_tiles, side),
            "index long, column_block long, columns array<int>, counts array<int>",
        )
        .repartition("index", "column_block")
        .sortWithinPartitions("index", "column_block")
        .mapInArrow(
            partial(_merge_tile_rows, side, max(1, at_least)),
            "index long, other_index long, shared long",
        )
    )
    other_items_df = items_df.toDF("other", "other_members", "other_index")
    pairs_df = lookup(
        lookup(counts_df, items_df, ["index"], "inner"),
        other_items_df,
        ["other_index"],
        "inner",
    )
    return pairs_df.select("item", "other", "shared", "members", "other_members")


def _compute_partial_tiles(
    side: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Accumulate a partition's counts one tile at a time and yield each row's non-zero cells."""
    for (row_block, column_block), members in _iter_sorted_groups(batches):
        tile = np.zeros((side, side), np.int32)
        nonzero_row_mask = np.zeros(side, bool)
        for _, _, rows, columns in members:
            np.add.at(
                tile.ravel(), (rows[:, None] * side + columns).ravel(), np.int32(1)
            )
            nonzero_row_mask[rows] = True
        nonzero_rows = np.flatnonzero(nonzero_row_mask)
        for start in range(0, len(nonzero_rows), _ROWS_PER_BATCH):
            rows = nonzero_rows[start : start + _ROWS_PER_BATCH]
            cells = tile[rows]
            row_indices, columns = np.nonzero(cells)
            offsets = np.searchsorted(row_indices, np.arange(len(rows) + 1)).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "index": row_block * side + rows,
                    "column_block": np.full(len(rows), column_block),
                    "columns": pa.ListArray.from_arrays(
                        offsets, columns.astype(np.int32)
                    ),
                    "counts": pa.ListArray.from_arrays(
                        offsets, cells[row_indices, columns]
                    ),
                }
            )


def _merge_tile_rows(
    side: int, at_least: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the partial counts for each tile row and yield the off-diagonal cells with count >= `at_least`."""
    buffer = []
    for (index, column_block), partial_rows in _iter_sorted_groups(batches):
        totals = np.zeros(side, np.int64)
        for _, _, columns, counts in partial_rows:
            totals[columns] += counts
        columns = np.flatnonzero(totals >= at_least)
        columns = columns[column_block * side + columns != index]
        buffer.append(
            (
                np.full(len(columns), index),
                column_block * side + columns,
                totals[columns],
            )
        )
        if len(buffer) == _ROWS_PER_BATCH:
            yield _build_cell_batch(buffer)
            buffer = []
    if buffer:
        yield _build_cell_batch(buffer)


def _build_cell_batch(rows: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    return pa.record_batch(
        [np.concatenate(chunks) for chunks in zip(*rows)],
        names=["index", "other_index", "shared"],
    )


def _iter_sorted_groups(batches: Iterable[pa.RecordBatch]) -> Iterator:
    """Stream pre-sorted rows grouped by their first two columns. List values become NumPy arrays."""
    rows = (
        row
        for batch in batches
        for row in zip(
            *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
        )
    )
    return groupby(rows, itemgetter(0, 1))
