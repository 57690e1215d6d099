"""Tests that merges are idempotent, including after an interrupted run."""

import pytest

from solvelake.jobs.catalogue import SavedCatalogue
from solvelake.jobs.history import ProfileHistory, SubmissionHistory
from solvelake.jobs.merge import CurrentLanguageStats, CurrentSolvedStats
from solvelake.plans import merges_sql
from solvelake.sources.batches import BatchLog
from solvelake.sources.tables import split_by_arrival, read_table
from tests.brute_force import SOLVED_COUNT_FIELDS, parse_int
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    read_rows,
    responses,
    run_duckdb,
)


def run_merge_twice(job_cls, spark, data_dir: str, folder, seed_table: str):
    for _ in range(2):
        job = job_cls(spark, str(folder))
        job.seed(read_table(spark, data_dir, seed_table))
        changes_df = job.merge(read_table(spark, data_dir, "api_responses"))
    assert {row.action for row in changes_df.collect()} == {"unchanged"}
    return job


def test_solved_stats_upsert_is_idempotent_and_quarantines_invalid_rows(
    spark, awkward, tmp_path
):
    job = run_merge_twice(CurrentSolvedStats, spark, awkward, tmp_path, "solved_stats")
    _, changes = run_duckdb(awkward, merges_sql.SOLVED_STATS_UPSERT)
    assert_same_rows(job.table.read(), [row[:-1] for row in changes])
    rows = read_rows(awkward, "solved_stats")
    invalid_rows = [
        row
        for row in rows
        if None
        in (row["username"], *(parse_int(row[name]) for name in SOLVED_COUNT_FIELDS))
    ]
    assert_same_rows(spark.read.parquet(job.quarantine_path), invalid_rows)


def test_language_stats_merge_applies_inserts_updates_and_deletes(
    spark, awkward, tmp_path
):
    job = run_merge_twice(
        CurrentLanguageStats, spark, awkward, tmp_path, "language_stats"
    )
    _, changes = run_duckdb(awkward, merges_sql.LANGUAGE_STATS_REFRESH)
    assert {action for *_, action in changes} == {
        "inserted",
        "updated",
        "deleted",
        "unchanged",
    }
    assert_same_rows(
        job.table.read(),
        [
            (user, language, new)
            for user, language, _, new, _ in changes
            if new is not None
        ],
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (SubmissionHistory, merges_sql.SUBMISSION_HISTORY_MERGE),
        (ProfileHistory, merges_sql.PROFILE_CHANGE_HISTORY),
    ],
    ids=["submissions", "profiles"],
)
def test_history_merge_handles_out_of_order_overlapping_and_interrupted_batches(
    spark, awkward, tmp_path, monkeypatch, job, sql
):
    responses_df = read_table(spark, awkward, "api_responses")
    first_batch, _, last_batch = split_by_arrival(responses_df, "api_responses", 3)
    history = job(spark, str(tmp_path))
    history.merge(last_batch)
    rows_before_interrupt = history.read().collect()

    original_write = BatchLog.write

    def write_then_interrupt(*args):
        original_write(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(BatchLog, "write", write_then_interrupt)
        history.merge(first_batch)
    assert_same_rows(history.read(), rows_before_interrupt)

    for batch in (responses_df, last_batch):
        job(spark, str(tmp_path)).merge(batch)
    assert_same_rows(history.read(), run_duckdb(awkward, sql)[1])


def test_catalogue_keeps_latest_value_per_field_regardless_of_merge_order(
    spark, tmp_path
):
    daily_question = {
        "titleSlug": "p",
        "questionId": "007",
        "title": "Old",
        "likes": 5,
        "topicTags": [{"slug": "old"}],
    }
    entries = [
        {"title": "", "likes": 9, "topicTags": []},
        {"title": "Second", "acRate": 2},
    ]
    list_questions = [{"titleSlug": "p", **entry} for entry in entries]
    response_rows = responses(
        (
            "daily",
            "d",
            {
                "data": {
                    "activeDailyCodingChallengeQuestion": {
                        "date": "2024-01-02",
                        "question": daily_question,
                    }
                }
            },
        ),
        (
            "problems",
            "l",
            {
                "data": {
                    "problemsetQuestionList": {
                        "questions": [*list_questions, {"title": "No slug"}]
                    }
                }
            },
        ),
        ("problem", "p", {"data": {"question": {"titleSlug": "p", "title": None}}}),
        ("problem", "p", "Too many requests"),
    )
    catalogue = SavedCatalogue(spark, str(tmp_path))
    for batch in (response_rows[1:], response_rows[:1], response_rows[:2]):
        catalogue.merge(create_df(spark, "api_responses", batch))
    result_df = catalogue.read().select(
        "question_id",
        "title",
        "likes",
        "ac_rate",
        "tag_slugs",
        "daily_dates",
        "last_seen",
    )
    assert_same_rows(result_df, [("007", "", 5, 2.0, [], ["2024-01-02"], at(2))])
