"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them by interleave refinement.

The merge follows Holt and McMillan (2014) and also computes the longest common prefix (LCP) array,
as in Egidi and Manzini (2017). Symbols are positive integers, and 0 terminates each string.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from solvelake.llm.arrays import (
    downcast_unsigned,
    lengths_to_offsets,
    ranges,
    run_start_mask,
    build_suffix_array,
)


def transform(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and suffix array of a shard.

    `symbols` holds the shard's concatenated strings. Terminators sort in the order of their strings.
    """
    is_end = symbols == 0
    suffix_array = build_suffix_array(
        np.where(is_end, np.cumsum(is_end), symbols + is_end.sum()), len(symbols)
    )
    return symbols[suffix_array - 1], suffix_array


def merge(
    transforms: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge several BWTs, sorting their rows by the first `depth` symbols of each suffix.

    Returns the interleave, as row indices into the concatenated BWTs, and the LCP array, capped at
    `depth`. Suffixes are never read or compared directly. Each pass stably sorts the rows into
    buckets by their preceding symbol, which turns an interleave that is correct for h symbols into
    one that is correct for h + 1.
    """
    shard_offsets = lengths_to_offsets([len(shard) for shard in transforms])
    symbols = downcast_unsigned(np.concatenate(transforms))
    terminator_rows = ranges(
        shard_offsets[:-1],
        np.array([np.count_nonzero(shard == 0) for shard in transforms]),
    )
    # LF mapping: the row, in the same shard, of the suffix that starts one symbol earlier.
    lf_mapping = np.empty(len(symbols), np.int64)
    for start, stop in zip(shard_offsets, shard_offsets[1:]):
        lf_mapping[start + np.argsort(symbols[start:stop], kind="stable")] = np.arange(
            start, stop
        )
    is_boundary = run_start_mask(np.sort(symbols))
    is_boundary[: len(terminator_rows)] = True

    interleave = np.arange(len(symbols))
    interval_ids = np.zeros(len(symbols), np.int32)
    lcp = np.zeros(len(symbols), np.int32)
    for _ in range(depth):
        order = np.argsort(symbols.take(interleave), kind="stable")
        interleave = lf_mapping.take(interleave.take(order))
        interleave[: len(terminator_rows)] = terminator_rows
        is_boundary |= run_start_mask(interval_ids.take(order))
        if is_boundary.all():
            break
        lcp += ~is_boundary
        interval_ids = np.cumsum(is_boundary, dtype=np.int32)
    return interleave, lcp
