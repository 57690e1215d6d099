"""Row numbers, ranks and top-N selection that avoid sending a whole table or group to one task.

A window function processes each group in a single task. These operators instead sort rows across
range partitions (`_slice`) and number them from the partition sizes, so a large group is
distributed over as many tasks as it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from solvelake.operators.joins import lookup
from solvelake.runtime import checkpoint, stage

SortOrder = Sequence[Column | str]

# `monotonically_increasing_id` stores the row number within a partition in its lower 33 bits.
_PARTITION_ROW_MASK = (1 << 33) - 1


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the row with the maximum `order_by` per key, using partial aggregation before the shuffle."""
    return _select_row_per_key(df, keys, order_by, max_by)


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the row with the minimum `order_by` per key, using partial aggregation before the shuffle."""
    return _select_row_per_key(df, keys, order_by, min_by)


def top_n(df: DataFrame, order_by: SortOrder, limit: int) -> DataFrame:
    """Return the first `limit` rows with a 1-based int `position`. The limit is applied before the window."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn("position", row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group with a 1-based int `position`.

    Up to Spark's window group limit threshold, each task truncates its groups to `limit` rows before
    the shuffle, which prevents skew. Larger limits fall back to range-partitioned row numbering.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit <= threshold:
        numbered_df = df.withColumn(
            "position",
            row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
    else:
        numbered_df = with_row_number(df, order_by, group_cols)
    return numbered_df.filter(col("position") <= limit).withColumn(
        "position", col("position").cast("int")
    )


def with_row_number(
    df: DataFrame,
    order_by: SortOrder,
    group_cols: Sequence[str] = (),
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based `position` within each group, and optionally the group's row count in a column named by `size`.

    `order_by` must have no ties within a group. The sort runs eagerly and is checkpointed. Without
    `group_cols`, the result stays globally sorted across partitions and needs no second sort.
    """
    indexed_df, row_count = _with_global_index(df, [*group_cols, *order_by])
    ranged_df = _with_index_range(indexed_df, indexed_df, group_cols, row_count)
    return _with_group_position(ranged_df, df.columns, col("_index"), "position", size)


def with_rank(
    df: DataFrame,
    order_by: SortOrder,
    order_cols: Sequence[str],
    unique_col: str,
    group_cols: Sequence[str] = (),
    size: str | None = None,
) -> DataFrame:
    """Add `rank`: 1 plus the number of rows in the group that sort strictly earlier by `order_by`.

    `order_cols` names the columns that `order_by` sorts on. `unique_col` distinguishes tied rows, so
    they are distributed across partitions even when most rows are tied.
    """
    indexed_df, row_count = _with_global_index(df, [*group_cols, *order_by, unique_col])
    tie_start_df = (
        _with_index_range(indexed_df, indexed_df, [*group_cols, *order_cols], row_count)
        .withColumnRenamed("_first", "_tie")
        .drop("_last")
    )
    return _with_group_position(
        _with_index_range(tie_start_df, indexed_df, group_cols, row_count),
        df.columns,
        col("_tie"),
        "rank",
        size,
    )


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    selected_df = df.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order_by)).alias("_row")
    )
    return selected_df.select(*keys, "_row.*").select(df.columns)


def _with_global_index(df: DataFrame, order_by: SortOrder) -> tuple[DataFrame, int]:
    """Sort `df` into range partitions and add `_slice` and a contiguous 0-based `_index`. Also return the row count."""
    sorted_df = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_slice": spark_partition_id(),
                "_index": monotonically_increasing_id().bitwiseAND(_PARTITION_ROW_MASK),
            }
        )
    )
    # Safe to collect: one count per shuffle partition, regardless of data size.
    partition_sizes = dict(sorted_df.groupBy("_slice").count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(n, 0)
                for n in range(max(partition_sizes, default=0) + 1)
            ),
            initial=0,
        )
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        col("_slice")
    ]
    return sorted_df.withColumn("_index", partition_offset + col("_index")), offsets[-1]


def _with_index_range(
    df: DataFrame, indexed_df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Add `_first` and `_last`, the minimum and maximum `_index` for the row's `keys` in `indexed_df`."""
    if not keys:
        return df.withColumns(
            {"_first": lit(0).cast("bigint"), "_last": lit(row_count - 1)}
        )
    # The window sees one row per key and partition, and the join key includes `_slice`, so neither step is skewed.
    key_window = Window.partitionBy(*keys)
    ranges_df = (
        indexed_df.groupBy(*keys, "_slice")
        .agg(F.min("_index").alias("_first"), F.max("_index").alias("_last"))
        .withColumns(
            {
                "_first": F.min("_first").over(key_window),
                "_last": F.max("_last").over(key_window),
            }
        )
    )
    # Stage the ranges so that `df` is not shuffled again when key cardinality is low.
    return lookup(
        df, stage(ranges_df, "spans"), [*keys, "_slice"], "inner", match_nulls=True
    )


def _with_group_position(
    ranged_df: DataFrame,
    columns: Sequence[str],
    index: Column,
    output_col: str,
    size: str | None,
) -> DataFrame:
    new_cols = [(index - col("_first") + 1).alias(output_col)]
    if size:
        new_cols.append((col("_last") - col("_first") + 1).alias(size))
    return ranged_df.select(*columns, *new_cols)
