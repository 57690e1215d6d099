"""Tests for Grace hash deduplication against an in-memory reference that groups by normalised text."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from solvelake.llm import exact_dedup
from solvelake.llm.exact_dedup import (
    drop_duplicates,
    duplicate_groups,
    find_first_equal,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    add_conflicting_columns,
)

LONG_TEXT = generate_prose("long", 20_000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "a b",
    "a \t\r\n b",
    "a\nb",
    " a b",
    "A b",
    "a b",
    LONG_TEXT,
    LONG_TEXT.replace("\n", "  "),
]
ROWS = [
    *enumerate(
        [*TEXTS, *(generate_prose(i % 150, 2) for i in range(200)), *["hot"] * 150]
    ),
    *[(900, "twice")] * 2,
    (900, "same id"),
    (None, "twice"),
    (None, "no id"),
    (None, "no id"),
]


def expected(rows) -> Counter:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    result = Counter()
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        digest = hashlib.sha256(text.encode()).hexdigest()
        result.update(
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )
    return result


def test_duplicate_groups_match_reference(spark):
    groups_df = duplicate_groups(
        add_conflicting_columns(documents(spark, ROWS), "kept", "record")
    )
    assert Counter(map(tuple, groups_df.drop("row_key").collect())) == expected(ROWS)


def test_recursive_partitioning_of_oversized_buckets_matches_reference(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    depths = []
    original_resolve = exact_dedup._resolve
    monkeypatch.setattr(
        exact_dedup,
        "_resolve",
        lambda rows, *args: depths.append(args[0]) or original_resolve(rows, *args),
    )
    groups_df = duplicate_groups(documents(spark, ROWS), bucket_bytes=6000)
    assert Counter(map(tuple, groups_df.drop("row_key").collect())) == expected(ROWS)
    assert max(depths) >= 1


@pytest.mark.parametrize("hashes", [[7] * 5, [-1, 15, -1, 31, 15]])
def test_hash_table_compares_contents_on_collision(hashes):
    assert find_first_equal(
        [b"a", b"b", b"a", b"", b"b"], hashes, [4, 3, 2, 1, 0]
    ).tolist() == [2, 4, 2, 3, 4]


def test_drop_duplicates_keeps_one_full_row_per_group(spark):
    docs_df = add_conflicting_columns(
        documents(
            spark,
            [(3, "a  b"), (2, "a\tb"), (2, "a\tb"), (2, "c"), (None, None), (5, "")],
        )
    )
    deduped_df = drop_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted((row.doc_id, row.text) for row in deduped_df.collect()) == [
        (2, "a\tb"),
        (2, "c"),
        (5, ""),
    ]
