"""NumPy and Arrow helpers for code that runs inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, a bijection with full avalanche."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that fits; NumPy sorts small dtypes in linear time."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def chunk_slices(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Yield slices of items that span at most `size` in `offsets`. An oversized item gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets of its values."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from bytes and offsets; the inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat `values` and list `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def chunk_texts(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Split `texts` into chunks of at most `size` bytes to bound task memory usage."""
    return (texts[chunk] for chunk in chunk_slices(flatten_bytes(texts)[1], size))


def chunk_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into chunks with at most `size` bytes in the `text` column."""
    for batch in batches:
        for chunk in chunk_slices(flatten_bytes(batch["text"])[1], size):
            yield batch[chunk]
    # Spark reuses Python workers, and Arrow's pool would otherwise retain freed memory after the task.
    pa.default_memory_pool().release_unused()


def merge_spans(spans) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open (start, end) spans and return them sorted."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def remove_spans(text, spans: list[tuple[int, int]]):
    """Remove the sorted, disjoint `spans` from a string or bytes value."""
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return text[:0].join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by at least their first `depth` symbols.

    Uses prefix doubling (Manber and Myers, 1993), except that each pass packs as many ranks
    into one sort key as fit alongside the suffix position.
    """
    count = len(symbols)
    position_bits = count.bit_length()
    rank = np.cumsum(np.bincount(symbols) > 0)[symbols]
    order = np.arange(count)
    prefix_len = 1
    while count:
        rank_bits = int(rank.max()).bit_length()
        ranks_per_key = max(2, (63 - position_bits) // rank_bits)
        keys = rank.copy()
        for step in range(1, ranks_per_key):
            keys <<= rank_bits
            keys[: max(0, count - step * prefix_len)] |= rank[step * prefix_len :]
        if ranks_per_key * rank_bits + position_bits <= 63:
            order = np.sort(keys << position_bits | np.arange(count)) & (
                (1 << position_bits) - 1
            )
        else:
            order = np.argsort(keys)
        rank[order] = np.cumsum(run_start_mask(keys[order]))
        prefix_len *= ranks_per_key
        if prefix_len >= depth or rank[order[-1]] == count:
            break
    return order
