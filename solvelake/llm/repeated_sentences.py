"""Remove sentence spans that already occur earlier in the corpus, following Raffel et al. (2020).

A forward and a backward span are hashed for every sentence. Only the hashes are shuffled to find
duplicates: each task pre-aggregates them to the minimum document id, and the spans of all later
documents are joined to the result. The texts are shuffled once, to join them with their repeated spans.
"""

from __future__ import annotations

import re
import struct
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, inline, lit
from xxhash import xxh3_128_digest

from solvelake.llm import corpus
from solvelake.llm.arrays import merge_spans, lengths_to_offsets, remove_spans
from solvelake.operators.joins import lookup
from solvelake.runtime import ScratchSpace, stage

# A sentence ends at a line break, a full-width terminator, or closing punctuation followed by
# whitespace. Trailing whitespace belongs to the sentence.
_SENTENCE_END = re.compile(r"""[.!?…\n。！？](?:(?<=[\n。！？])\s*|["'”’»)\]]*\s+)""")
_MAX_ID = (1 << 63) - 1

_SPANS_TYPE = "array<struct<hash:long, check:int, span:int, repeats_own:boolean>>"
_CLEANED_SCHEMA = (
    "clean_text string, n_removed long, removed_spans array<struct<start:int, end:int>>"
)


@dataclass(frozen=True)
class SpanConfig:
    """Length limits for a sentence's two spans: forward from its start and backward from its end.

    A span extends over `sentences` sentences, capped at `enough_chars` characters. It always includes
    its own sentence and at least `min_chars` characters, because a few very short sentences can repeat
    by chance. A span may end mid-sentence; the partial sentence must match but is not covered. As a
    result, every complete sentence in a repeated passage of at least twice the larger limit is covered,
    wherever the passage starts and ends. Case and whitespace are normalised before matching.
    """

    sentences: int = 3
    min_chars: int = 100
    enough_chars: int = 100

    def spans(self, text: str) -> tuple[list[int], np.ndarray, list[str]]:
        """Return the sentence boundaries, the sentence range each span covers, and each span's normalised text."""
        bounds = [
            0,
            *(
                match.end()
                for match in _SENTENCE_END.finditer(
                    text, len(text) - len(text.lstrip())
                )
            ),
        ]
        if text[bounds[-1] :].strip():
            bounds.append(len(text))
        sentences = [
            " ".join(text[start:end].lower().split())
            for start, end in zip(bounds, bounds[1:])
        ]
        normalised = " ".join(sentences)
        sizes = np.fromiter(map(len, sentences), np.int64)
        offsets = lengths_to_offsets(sizes + 1)
        sentence_starts = offsets[:-1]
        sentence_ends = offsets[1:] - 1
        starts = np.concatenate(
            [sentence_starts, sentence_ends - self._lengths(sizes[::-1])[::-1]]
        )
        ends = np.concatenate([sentence_starts + self._lengths(sizes), sentence_ends])
        in_bounds = (starts >= 0) & (ends <= len(normalised))
        starts, ends = np.divmod(
            np.unique(starts[in_bounds] << 32 | ends[in_bounds]), 1 << 32
        )
        sentence_ranges = np.column_stack(
            [
                sentence_starts.searchsorted(starts),
                sentence_ends.searchsorted(ends, "right"),
            ]
        )
        return (
            bounds,
            sentence_ranges,
            [
                normalised[start:end]
                for start, end in zip(starts.tolist(), ends.tolist())
            ],
        )

    def _lengths(self, sizes: np.ndarray) -> np.ndarray:
        """Return each sentence's span length in characters, given the sentence sizes ordered in the span's direction."""
        offsets = lengths_to_offsets(sizes + 1)
        lengths = np.full(len(sizes), self.enough_chars)
        uncapped_lengths = offsets[self.sentences :] - offsets[: -self.sentences] - 1
        lengths[: len(uncapped_lengths)] = np.minimum(
            uncapped_lengths, self.enough_chars
        )
        return np.maximum(lengths, np.maximum(sizes, self.min_chars))


def remove_repeated_sentences(
    docs: DataFrame, config: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove every sentence covered by a repeated span, keeping the span's first occurrence.

    The first occurrence is the earliest one in the document with the lowest id, with null ids last.
    All rows that share the lowest id keep the span, including duplicate rows. Spans are compared by
    a 96-bit hash and are computed on the input text, not recomputed after removal.

    Adds `clean_text`, `n_removed` (the number of sentences removed) and `removed_spans` (half-open
    character ranges), overwriting existing columns with these names. Texts too short for a span are
    unchanged, null texts become empty, and long texts are not truncated. Empty input gives empty output.
    """
    span_hashes = corpus.make_text_udf(
        lambda text: _hash_spans(text, config), _SPANS_TYPE
    )(corpus.text())
    with ScratchSpace(docs.sparkSession, "sentence-spans") as scratch:
        hashed_df = scratch.stage(
            docs.select(corpus.row_key(), span_hashes.alias("spans")), "spans"
        )
        spans_df = hashed_df.select("row_key.*", inline("spans"))
        distinct_spans_df = spans_df.filter(~col("repeats_own"))
        doc_order = coalesce("doc_id", lit(_MAX_ID))
        id_ranges_df = distinct_spans_df.groupBy("hash", "check").agg(
            F.min(doc_order).alias("first"), F.max(doc_order).alias("last")
        )
        shared_df = id_ranges_df.filter(col("first") < col("last"))
        duplicates_df = lookup(
            distinct_spans_df,
            shared_df,
            ["hash", "check"],
            "left_semi",
            where=doc_order > col("first"),
        )
        repeats_by_row = duplicates_df.union(spans_df.filter("repeats_own")).groupBy(
            F.struct("doc_id", "text_hash").alias("row_key")
        )
        removals_df = stage(
            repeats_by_row.agg(collect_set("span").alias("spans")), "repeated-sentences"
        )
    clean_udf = corpus.make_text_udf(
        lambda text, span_indices: _remove_repeated_spans(
            text, span_indices or [], config
        ),
        _CLEANED_SCHEMA,
    )
    return corpus.join_findings(
        docs,
        corpus.row_key(),
        removals_df,
        lambda findings: clean_udf(corpus.text(), findings.spans),
    )


def _hash_spans(text: str, config: SpanConfig) -> list[tuple]:
    first_seen: dict[tuple, int] = {}
    hashes = struct.iter_unpack(
        "<qi4x",
        b"".join(xxh3_128_digest(span.encode()) for span in config.spans(text)[2]),
    )
    return [
        (*span_hash, index, first_seen.setdefault(span_hash, index) < index)
        for index, span_hash in enumerate(hashes)
    ]


def _remove_repeated_spans(
    text: str, span_indices: list[int], config: SpanConfig
) -> tuple:
    if not span_indices:
        return text, 0, []
    bounds, sentence_ranges, _ = config.spans(text)
    merged_ranges = merge_spans(sentence_ranges[span_indices].tolist())
    removed_spans = [(bounds[start], bounds[stop]) for start, stop in merged_ranges]
    return (
        remove_spans(text, removed_spans),
        sum(stop - start for start, stop in merged_ranges),
        removed_spans,
    )
