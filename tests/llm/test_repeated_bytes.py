"""Tests for BWT merging against sorted suffixes, and repeated byte removal against brute-force window counts."""

import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from solvelake.llm import bwt
from solvelake.llm.repeated_bytes import remove_repeated_bytes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    generate_prose,
    add_conflicting_columns,
)

STRINGS = st.lists(st.lists(st.integers(1, 3), max_size=9), min_size=1, max_size=4)


@settings(deadline=None, max_examples=200)
@given(st.lists(STRINGS, min_size=1, max_size=4), st.integers(1, 10))
def test_bwt_merge_sorts_suffixes_and_computes_lcp_array(shards, depth):
    transforms, suffixes = [], []
    for strings in shards:
        symbols = [symbol for string in strings for symbol in (*string, 0)]
        transform, suffix_array = bwt.transform(np.array(symbols))
        transforms.append(transform)
        suffixes += [
            symbols[start : symbols.index(0, start)][:depth] for start in suffix_array
        ]
    interleave, lcp = bwt.merge(transforms, depth)
    merged = [suffixes[row] for row in interleave]
    assert sorted(interleave) == list(range(len(suffixes)))
    assert merged == sorted(suffixes)
    assert lcp.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in zip(merged, merged[1:])),
    ]


def expected(rows, window: int) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[offset : offset + window]
        for text in texts
        for offset in range(len(text) - window + 1)
    )
    result = Counter()
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for offset in range(len(text) - window + 1):
            removed_mask[offset : offset + window] |= (
                window_counts[text[offset : offset + window]] > 1
            )
        span_bounds = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        result[
            doc_id,
            np.frombuffer(text, np.uint8)[~removed_mask].tobytes(),
            tuple(zip(span_bounds[::2], span_bounds[1::2])),
        ] += 1
    return result


def count_result_rows(cleaned_df) -> Counter:
    rows = cleaned_df.collect()
    return Counter(
        (row.doc_id, bytes(row.kept_bytes), tuple(map(tuple, row.removed_spans)))
        for row in rows
    )


@pytest.mark.parametrize("group_size", [256, 2])
def test_removal_matches_brute_force_reference(spark, group_size):
    passage = generate_prose("passage", 12)
    rng = random.Random(0)
    random_text = "".join(rng.choices("abcdefgh", k=2000))
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_prose(i, 5)[i:] + passage[i % 7 :] + generate_prose(-i, i % 4)
            for i in range(1, 40)
        ),
        *(
            f"{delimiter}{random_text[:400]}{delimiter}{random_text[500:899]}{delimiter}"
            for delimiter in "12"
        ),
        *(
            random_text[1000:1400],
            random_text[1000:1400],
            random_text[1500:1899],
            random_text[1500:1899],
            "x" + random_text[1000:1400],
        ),
        *("a" * 400, "b" * 401, "\x00" * 450, "xy" * 201, "spam " * 700 + "eggs " * 79),
        generate_prose("own", 9) + " between " + generate_prose("own", 9),
    ]
    rows = [
        *enumerate(texts),
        (500, generate_prose("row", 9)),
        (500, generate_prose("row", 9)),
        (500, generate_prose(500, 9)),
        (None, passage),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows), "kept_bytes", "spans")
    assert count_result_rows(
        remove_repeated_bytes(docs_df, group_size=group_size)
    ) == expected(rows, 400)


def test_removes_dense_short_repeats(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, "".join(rng.choices("a\x00é", [12, 1, 1], k=rng.randrange(200))))
        for doc_id in range(150)
    ]
    assert count_result_rows(
        remove_repeated_bytes(documents(spark, rows), window=32, group_size=8)
    ) == expected(rows, 32)


def test_finds_repeats_across_chunk_boundary_and_at_end_of_long_text(spark):
    long_text = random.Random(5).randbytes(1_200_000).hex()
    chunk_boundary, end = 2**20, len(long_text)
    rows = [
        (1, long_text),
        (
            2,
            long_text[chunk_boundary - 300 : chunk_boundary + 500]
            + "|"
            + long_text[-400:],
        ),
    ]
    cleaned_by_id = index_by_doc_id(remove_repeated_bytes(documents(spark, rows)))
    assert list(map(tuple, cleaned_by_id[1].removed_spans)) == [
        (chunk_boundary - 300, chunk_boundary + 500),
        (end - 400, end),
    ]
    assert cleaned_by_id[2].kept_bytes == b"|"


def test_window_must_be_multiple_of_symbol_size(spark):
    with pytest.raises(ValueError, match="multiple of 8"):
        remove_repeated_bytes(documents(spark, []), window=50)
