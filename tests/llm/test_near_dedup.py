"""Tests for near-duplicate grouping against exact all-pairs Jaccard similarity, and for odd sketch accuracy."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from solvelake.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from solvelake.llm.odd_sketch import SimilarityConfig
from tests.llm.support import EDGE_CASE_TEXTS, documents, add_conflicting_columns, words
from tests.support import measured_work


def shingles(text) -> set:
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(1, len(tokens) - 4))}
        if tokens
        else set()
    )


def apply_random_edits(base_words: list[str], num_edits: int, seed) -> str:
    rng = random.Random(str(seed))
    edited_words = list(base_words)
    for word in words(("edit", seed), num_edits):
        edited_words[rng.randrange(len(edited_words))] = word
    return " ".join(edited_words)


def expected(rows, threshold_percent: int) -> Counter:
    shingle_sets = [shingles(text) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            for index in merged:
                groups[index] = merged
    min_ids = [
        min(
            (rows[index][0] for index in group if rows[index][0] is not None),
            default=None,
        )
        for group in groups
    ]
    return Counter(
        (row[0], len(shingle_set), min_id, row[0] == min_id)
        for row, shingle_set, min_id in zip(rows, shingle_sets, min_ids)
    )


def build_edge_case_corpus() -> list:
    sliding_window_words = words("drift", 400)
    long_doc_words = words("long", 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "",
            "One TWO\tthree",
            "one two three",
            "É one",
            "é one",
            "go " * 50,
            "go " * 9,
        ),
        *(apply_random_edits(words("hot", 120), seed % 5, seed) for seed in range(150)),
        *(
            " ".join(sliding_window_words[start : start + 150])
            for start in range(0, 240, 10)
        ),
        # Threshold boundary: the first text has 100 shingles, and the next two contain 85 and 84 of them.
        *(
            " ".join(words("edge", 104)[word_slice])
            for word_slice in (slice(104), slice(89), slice(16, 104))
        ),
        *(
            apply_random_edits(long_doc_words, num_edits, "long")
            for num_edits in (0, 600, 3000)
        ),
        *(" ".join(words(seed, 40)) for seed in range(30)),
    ]
    ids = random.Random(1).sample(range(-50, 1000), len(texts))
    return [
        *zip(ids, texts),
        (2000, "twice"),
        (2000, "twice"),
        (2000, "tie"),
        (None, "twice"),
        (None, "no id"),
    ]


@pytest.mark.parametrize("block_size", [256, 4])
def test_groups_match_all_pairs_reference(spark, block_size):
    rows = build_edge_case_corpus()
    groups_df = near_duplicate_groups(
        add_conflicting_columns(documents(spark, rows), "kept"),
        SimilarityConfig(85),
        block_size,
    )
    assert Counter(map(tuple, groups_df.drop("row_key").collect())) == expected(
        rows, 85
    )


@pytest.mark.parametrize("size", [30, 400, 9000])
def test_sketches_are_accurate_near_threshold_without_false_negatives(size):
    config, errors = SimilarityConfig(85), []
    for seed in range(40):
        base_words = words(seed, size)
        texts = " ".join(base_words), apply_random_edits(
            base_words[: size - seed % 4 * size // 25], seed % 5 * size // 200, seed
        )
        shingles_a, shingles_b = map(shingles, texts)
        jaccard = len(shingles_a & shingles_b) / len(shingles_a | shingles_b)
        sketches = [
            np.frombuffer(config.sketch(text.encode()), np.uint8) for text in texts
        ]
        hamming_distance = int(np.bitwise_count(sketches[0] ^ sketches[1]).sum())
        estimate, is_candidate = config.estimate(
            hamming_distance, len(shingles_a), len(shingles_b)
        )
        assert is_candidate or jaccard < 0.85
        assert not is_candidate or jaccard > 0.72
        errors.append(abs(estimate - jaccard))
    assert np.mean(errors) < 0.015


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    base_words = words("base", 200)
    rows = [
        (7, " ".join(base_words)),
        (4, apply_random_edits(base_words, 1, 0)),
        (4, apply_random_edits(base_words, 1, 0)),
        (9, "other"),
        (1, None),
        (2, None),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 2, 4, 9]


@pytest.mark.parametrize("own_words", [1, 22], ids=["near copies", "one template"])
def test_shuffle_scales_linearly_with_many_similar_texts(spark, own_words):
    shuffle_totals = []
    for size in (200, 800):
        rows = [
            (doc_id, " ".join(words("shared", 100) + words(doc_id, own_words)))
            for doc_id in range(size)
        ]
        with measured_work(spark) as metrics:
            groups_df = near_duplicate_groups(
                documents(spark, rows), SimilarityConfig(85), block_size=4
            )
        assert groups_df.filter("kept").count() == (1 if own_words == 1 else size)
        shuffle_totals.append(sum(map(sum, metrics.shuffled_per_task)))
    assert shuffle_totals[1] < 5 * shuffle_totals[0]
