"""Check that iterative jobs and jobs that number rows by partition offset are deterministic after shuffle loss."""

import pytest

from solvelake.plans import contests, discussions, ingest
from tests.support import assert_survives_lost_shuffles

QUERIES = (
    ingest.roster_slice,
    ingest.leaderboard_to_users,
    ingest.load_users_csv,
    contests.contest_standing,
    discussions.comment_threads,
)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_results_are_unchanged_after_shuffle_loss(
    spark, samples, many_partitions, query
):
    assert_survives_lost_shuffles(spark, lambda: query(spark, f"{samples}/sf0.01"))
