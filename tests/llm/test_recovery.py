"""Tests that corpus operators that join or sort documents return the same rows after shuffle output is lost."""

import pytest

from solvelake.llm import queries
from tests.support import assert_survives_lost_shuffles

QUERIES = (
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.repeated_bytes,
    queries.repeated_sentences,
    queries.contamination,
    queries.token_file_digests,
)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_results_are_unchanged_after_shuffle_output_loss(spark, samples, query):
    assert_survives_lost_shuffles(spark, lambda: query(spark, f"{samples}/sf0.001"))
