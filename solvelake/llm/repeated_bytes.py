"""Exact substring deduplication: remove long repeated byte strings by merging Burrows-Wheeler transforms (BWTs).

A single BWT of the whole corpus would need a shuffle per refinement step. Instead, the corpus is
partitioned so that equal windows land in the same task, where per-shard BWTs are merged in memory:

1. Each window's anchor depends only on its content (winnowing; Schleimer et al., 2003). Consecutive
   windows with the same anchor form a segment. A segment with a unique anchor contains no repeats.
2. The remaining segments are shuffled by anchor and encoded as 8-byte symbols, aligned at the anchor.
   Each shard is transformed, and the BWTs are merged. Longest common prefix (LCP) intervals group the
   windows whose whole symbols (the core) match; comparing the remaining 8 bytes confirms a repeat.
3. Segments with a hot anchor are salted across tasks to avoid skew. Each task then also emits a 128-bit
   digest per interval. When two tasks emit the same digest, the remaining bytes are compared again.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    inline,
    inline_outer,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from solvelake.llm import bwt, corpus
from solvelake.llm.arrays import (
    GOLDEN_RATIO_64,
    merge_spans,
    downcast_unsigned,
    lengths_to_offsets,
    ranges,
    run_start_mask,
    remove_spans,
)
from solvelake.operators.joins import lookup
from solvelake.runtime import ScratchSpace, stage

_SYMBOL_BYTES = 8
_NUM_SHARDS = 4
_MERGE_BYTES = 1 << 18
_WINDOWS_PER_CHUNK = 1 << 20
_POSITION_BITS = 24

_SEGMENTS_TYPE = "array<struct<anchor:long, salt:int, content:binary, anchor_offset:int, starts:array<int>>>"
_REPEATS_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "core": pa.binary(),
        "windows": pa.list_(pa.struct({"before": pa.int8(), "rest": pa.int64()})),
    }
)
_CLEANED_SCHEMA = "kept_bytes binary, removed_spans array<struct<start:int, end:int>>"


def remove_repeated_bytes(
    docs: DataFrame, window: int = 400, group_size: int = 256
) -> DataFrame:
    """Remove every byte covered by a substring of `window` bytes that occurs more than once in the corpus.

    Adds `kept_bytes` (the remaining UTF-8 bytes, which may split a multi-byte character) and
    `removed_spans` (the maximal removed runs as half-open byte ranges). All occurrences are removed,
    including the first. Occurrences may overlap or be in the same document, but never cross document
    boundaries. Duplicate rows count as repeats, and `doc_id` is ignored. Texts shorter than `window`
    bytes are unchanged.

    `window` must be a multiple of 8. Anchors with more than `group_size` segments are salted, which
    does not affect the result.
    """
    if window % _SYMBOL_BYTES or not 4 * _SYMBOL_BYTES <= window <= _WINDOWS_PER_CHUNK:
        raise ValueError(
            f"The window must be a multiple of {_SYMBOL_BYTES} from {4 * _SYMBOL_BYTES} to {_WINDOWS_PER_CHUNK}."
        )
    with ScratchSpace(docs.sparkSession, "repeated-bytes") as scratch:
        nodes_df = scratch.stage(_distinct_texts(docs, window), "nodes")
        segments_df = _find_shared_segments(docs, nodes_df, window, group_size)
        partitioned_df = segments_df.repartition("anchor", "salt").sortWithinPartitions(
            "anchor", "salt"
        )
        repeats_df = partitioned_df.mapInArrow(
            partial(_find_repeats, window=window), from_arrow_schema(_REPEATS_SCHEMA)
        )
        spans_df = _collect_repeated_spans(
            nodes_df, scratch.stage(repeats_df, "found"), window, scratch
        )
        spans_df = spans_df.groupBy("node").agg(
            collect_list(array("start", "end")).alias("spans")
        )
        removals_df = stage(
            spans_df.join(nodes_df, "node").select("digest", "spans"), "repeated-spans"
        )
    clean_udf = corpus.make_text_udf(_clean_bytes, _CLEANED_SCHEMA)
    return corpus.join_findings(
        docs,
        corpus.text_digest(),
        removals_df,
        lambda findings: clean_udf(corpus.text_bytes(), findings.spans),
    )


def _distinct_texts(docs: DataFrame, window: int) -> DataFrame:
    """Return one row per distinct text of at least `window` bytes, with its `node` id, `copies` and `anchors`."""
    text = corpus.text_bytes()
    anchors = corpus.make_text_udf(
        partial(_extract_anchors, window=window), "array<long>"
    )(text)
    texts_df = docs.filter(F.length(text) >= window)
    texts_df = texts_df.select(
        corpus.text_digest(), F.length(text).alias("n_bytes"), anchors.alias("anchors")
    )
    nodes_df = texts_df.groupBy("digest", "n_bytes").agg(
        count("*").alias("copies"), first("anchors").alias("anchors")
    )
    return nodes_df.withColumn("node", monotonically_increasing_id())


def _find_shared_segments(
    docs: DataFrame, nodes_df: DataFrame, window: int, group_size: int
) -> DataFrame:
    """Return the segments whose anchor occurs more than once. `salt` is null except for hot anchors."""
    anchors_df = nodes_df.select("node", explode("anchors").alias("anchor"))
    shared_df = anchors_df.groupBy("anchor").count().filter(col("count") > 1)
    salt_count_pair = array("anchor", ceil(col("count") / group_size))
    salts_df = (
        lookup(anchors_df, shared_df, ["anchor"], "inner")
        .groupBy("node")
        .agg(collect_set(salt_count_pair).alias("salts"))
    )
    salts_df = salts_df.join(nodes_df.select("node", "digest"), "node")
    texts_df = docs.select(
        corpus.text_digest(), corpus.text_bytes().alias("text")
    ).dropDuplicates(["digest"])
    segments_udf = corpus.make_text_udf(
        partial(_build_salted_segments, window=window), _SEGMENTS_TYPE
    )
    return texts_df.join(salts_df, "digest").select(
        "node", inline_outer(segments_udf("text", "salts"))
    )


def _collect_repeated_spans(
    nodes_df: DataFrame, repeats_df: DataFrame, window: int, scratch: ScratchSpace
) -> DataFrame:
    """Union the repeats within each merge, the repeats across salt buckets, and fully duplicated texts."""
    cores_df = _filter_repeated_keys(
        repeats_df.filter(col("core").isNotNull()), ["core"]
    )
    windows_df = scratch.stage(
        cores_df.select("node", "start", "core", inline("windows")), "windows"
    )
    start = col("start") - col("before")
    cross_salt_df = _filter_repeated_keys(
        windows_df, ["core", "before", "rest"]
    ).select("node", start, start + window)
    duplicates_df = nodes_df.filter(col("copies") > 1).select("node", lit(0), "n_bytes")
    return (
        repeats_df.filter(col("core").isNull())
        .select("node", "start", "end")
        .union(cross_salt_df)
        .union(duplicates_df)
    )


def _filter_repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    return lookup(
        df, df.groupBy(keys).count().filter(col("count") > 1), keys, "left_semi"
    )


def _iter_segments(
    text: bytes, window: int
) -> Iterator[tuple[int, bytes, int, list[int]]]:
    """Yield the anchor hash, content, anchor offset and start positions of each distinct segment of a text.

    A window's anchor is the quarter-window substring that starts at its leftmost minimum-hash 8-gram.
    """
    anchor_bytes = window // 4
    n_candidates = window - anchor_bytes + 1
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    starts_by_segment = defaultdict(list)
    for base in range(0, len(text) - window + 1, _WINDOWS_PER_CHUNK):
        n_windows = min(_WINDOWS_PER_CHUNK, len(text) - window + 1 - base)
        min_hashes = (
            np.ndarray(n_windows + n_candidates - 1, "<u8", text, base, (1,))
            * GOLDEN_RATIO_64
        )
        min_hashes &= ~position_mask
        min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        run_starts = np.flatnonzero(run_start_mask(min_hashes)).tolist()
        for start, stop, anchor_pos in zip(
            run_starts,
            [*run_starts[1:], n_windows],
            (min_hashes[run_starts] & position_mask).tolist(),
        ):
            starts_by_segment[
                text[base + start : base + stop + window - 1], anchor_pos - start
            ].append(base + start)
    for (content, offset), starts in starts_by_segment.items():
        yield xxh3_64_intdigest(
            content[offset : offset + anchor_bytes]
        ) >> 1, content, offset, starts


def _extract_anchors(text: bytes, window: int) -> list[int]:
    """Return the anchor of each distinct segment, listed twice if the segment repeats within the text."""
    return [
        anchor
        for anchor, _, _, starts in _iter_segments(text, window)
        for _ in starts[:2]
    ]


def _build_salted_segments(
    text: bytes, salts: list[list[int]], window: int
) -> list[tuple]:
    salt_counts = dict(salts)
    seed = xxh3_64_intdigest(text)
    return [
        (
            anchor,
            (seed + index) % salt_counts[anchor] if salt_counts[anchor] > 1 else None,
            *rest,
        )
        for index, (anchor, *rest) in enumerate(sorted(_iter_segments(text, window)))
        if anchor in salt_counts
    ]


def _find_repeats(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Find repeats in a partition, buffering whole (anchor, salt) groups until they reach `_MERGE_BYTES`."""
    buffer, buffered_bytes = [], 0
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, group in groupby(rows, itemgetter("anchor", "salt")):
        for segment in group:
            buffer.append(segment)
            buffered_bytes += len(segment["content"])
        if buffered_bytes >= _MERGE_BYTES:
            yield _find_segment_repeats(buffer, window)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _find_segment_repeats(buffer, window)


def _find_segment_repeats(segments: list[dict], window: int) -> pa.RecordBatch:
    """Return the repeated spans in `segments`, plus the distinct windows of salted segments grouped by core."""
    segment_idx, positions, prefix_lens, remainders, is_first = _group_equal_windows(
        segments, window
    )
    group_ids = np.cumsum(is_first) - 1
    is_repeated = (
        np.bincount(
            group_ids,
            np.array([len(segment["starts"]) for segment in segments])[segment_idx],
        )[group_ids]
        > 1
    )
    # Every window in a segment contains the anchor, so the repeated windows form one contiguous span.
    min_pos = np.full(len(segments), window)
    max_pos = np.full(len(segments), -1)
    np.minimum.at(min_pos, segment_idx[is_repeated], positions[is_repeated])
    np.maximum.at(max_pos, segment_idx[is_repeated], positions[is_repeated])
    rows = [
        (segment["node"], *span, None, None)
        for segment, low, high in zip(segments, min_pos.tolist(), max_pos.tolist())
        if high >= 0
        for span in merge_spans(
            (start + low, start + high + window) for start in segment["starts"]
        )
    ]

    emit_mask = (
        is_first & np.array([seg["salt"] is not None for seg in segments])[segment_idx]
    )
    windows_by_core = defaultdict(list)
    for index, core_start, *fields in zip(
        *(
            column[emit_mask].tolist()
            for column in (
                segment_idx,
                positions + prefix_lens,
                prefix_lens,
                remainders,
            )
        )
    ):
        windows_by_core[index, core_start].append(tuple(fields))
    for (index, core_start), windows in windows_by_core.items():
        segment = segments[index]
        digest = xxh3_128_digest(
            segment["content"][core_start : core_start + window - _SYMBOL_BYTES]
        )
        rows.append(
            (segment["node"], segment["starts"][0] + core_start, None, digest, windows)
        )
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_REPEATS_SCHEMA)))


def _group_equal_windows(segments: list[dict], window: int) -> tuple[np.ndarray, ...]:
    """List all windows, sorted so that equal windows are adjacent.

    A window consists of a core of whole symbols and an 8-byte remainder, split into a prefix before
    the core and a suffix after it. Returns each window's segment index, position in the segment,
    prefix length, remainder, and whether it differs from the previous window.
    """
    core_len = window // _SYMBOL_BYTES - 1
    left_pads = np.array(
        [
            _SYMBOL_BYTES + -segment["anchor_offset"] % _SYMBOL_BYTES
            for segment in segments
        ]
    )
    sizes = np.array([len(segment["content"]) for segment in segments])
    lengths = (left_pads + sizes - 1) // _SYMBOL_BYTES + 2
    padded = (
        (bytes(left_pad) + segment["content"]).ljust(length * _SYMBOL_BYTES, b"\0")
        for segment, left_pad, length in zip(
            segments, left_pads.tolist(), lengths.tolist()
        )
    )
    words = np.frombuffer(b"".join(padded), "<u8")
    offsets = lengths_to_offsets(lengths)
    interval_ids = _prefix_group_ids(words, offsets, core_len)

    results = []
    for prefix_len in range(_SYMBOL_BYTES):
        first_cores = (left_pads + prefix_len - 1) // _SYMBOL_BYTES + 1
        counts = (
            (left_pads + prefix_len + sizes - window) // _SYMBOL_BYTES + 1 - first_cores
        )
        segment_idx = np.repeat(np.arange(len(segments)), counts)
        core_starts = ranges(offsets[:-1] + first_cores, counts)
        suffix_mask = np.uint64((1 << 8 * (_SYMBOL_BYTES - prefix_len)) - 1)
        remainders = (
            (words[core_starts - 1] & ~suffix_mask)
            | (words[core_starts + core_len] & suffix_mask)
        ).view(np.int64)
        order = np.lexsort((remainders, downcast_unsigned(interval_ids[core_starts])))
        segment_idx = segment_idx[order]
        core_starts = core_starts[order]
        remainders = remainders[order]
        positions = (
            (core_starts - offsets[segment_idx]) * _SYMBOL_BYTES
            - prefix_len
            - left_pads[segment_idx]
        )
        results.append(
            (
                segment_idx,
                positions,
                np.full(len(core_starts), prefix_len),
                remainders,
                run_start_mask(interval_ids[core_starts], remainders),
            )
        )
    return tuple(np.concatenate(column) for column in zip(*results))


def _prefix_group_ids(words: np.ndarray, offsets: np.ndarray, depth: int) -> np.ndarray:
    """Return an id per position in `words`, equal only for positions that start with the same `depth` words.

    The last word before each of the `offsets` is treated as an end-of-string sentinel.
    """
    symbols = np.unique(words, return_inverse=True)[1] + 1
    symbols[offsets[1:] - 1] = 0
    starts, lengths = offsets[:-1], np.diff(offsets)
    transforms, suffix_positions = [], []
    for shard in range(min(_NUM_SHARDS, len(starts))):
        positions = ranges(starts[shard::_NUM_SHARDS], lengths[shard::_NUM_SHARDS])
        transform, suffix_starts = bwt.transform(symbols[positions])
        transforms.append(transform)
        suffix_positions.append(positions[suffix_starts])
    interleave, lcp = bwt.merge(transforms, depth)
    interval_ids = np.empty(len(words), np.int64)
    interval_ids[np.concatenate(suffix_positions)[interleave]] = np.cumsum(lcp < depth)
    return interval_ids


def _clean_bytes(
    text: bytes, spans: list[list[int]] | None
) -> tuple[bytes, list[tuple[int, int]]]:
    removed_spans = merge_spans(spans or [])
    return remove_spans(text, removed_spans), removed_spans
