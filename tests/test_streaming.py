"""Tests for how streaming jobs handle crashes, restarts and late-arriving data."""

import pytest
from pyspark.errors import StreamingQueryException

from solvelake.plans import streams_sql
from solvelake.sources.batches import MergeOnReadTable
from solvelake.sources.tables import read_table
from solvelake.streaming.responses import FetchHealth, StreamEnrichment
from solvelake.streaming.submissions import PracticeSessions, SolvedProgress
from tests.support import assert_same_rows, at, create_df, run_duckdb


def write_shuffled_batches(spark, data_dir: str, table: str, folder) -> str:
    """Write a table to the landing directory as two files, with duplicate rows spread across both."""
    read_table(spark, data_dir, table).repartition(2).write.parquet(
        str(folder / "landing")
    )
    return str(folder / "landing")


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (FetchHealth, streams_sql.STREAM_FETCH_HEALTH),
        (SolvedProgress, streams_sql.STREAM_SOLVED_PROGRESS),
        (PracticeSessions, streams_sql.STREAM_PRACTICE_SESSIONS),
    ],
    ids=["health", "progress", "sessions"],
)
def test_replay_after_crash_between_write_and_commit_is_idempotent(
    spark, awkward, tmp_path, monkeypatch, job, sql
):
    job_args = [
        spark,
        str(tmp_path),
        *([read_table(spark, awkward, "problems")] if job is SolvedProgress else []),
    ]
    landing_dir = write_shuffled_batches(spark, awkward, job.source, tmp_path)
    original_upsert = MergeOnReadTable.upsert

    def crash_in_second_batch(table, rows, batch, **kwargs):
        original_upsert(table, rows, batch, **kwargs)
        if batch == 1:
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(MergeOnReadTable, "upsert", crash_in_second_batch)
        job(*job_args).catch_up(landing_dir, max_files=1)
    restarted_job = job(*job_args)
    restarted_job.catch_up(landing_dir, max_files=1)
    assert_same_rows(restarted_job.read(), run_duckdb(awkward, sql)[1])


def test_restart_without_new_files_appends_no_rows(spark, awkward, tmp_path):
    landing_dir = write_shuffled_batches(spark, awkward, "api_responses", tmp_path)
    for _ in range(2):
        job = StreamEnrichment(spark, str(tmp_path))
        job.catch_up(landing_dir, max_files=1)
    assert_same_rows(job.read(), run_duckdb(awkward, streams_sql.STREAM_ENRICH)[1])


def test_late_submission_merges_two_sessions(spark, tmp_path):
    job = PracticeSessions(spark, str(tmp_path))
    landing_dir = str(tmp_path / "landing")

    def ingest_rows(*rows: tuple) -> None:
        create_df(spark, "submissions", rows).write.mode("append").parquet(landing_dir)
        job.catch_up(landing_dir)

    first_submission = (1, "ada", 7, at(0), "Accepted")
    ingest_rows(
        first_submission,
        (2, "ada", 7, at(3600), None),
        (3, "ada", None, at(5401), None),
    )
    assert job.read().count() == 3
    ingest_rows(first_submission, (4, "ada", 8, at(1800), "Accepted"))
    assert_same_rows(
        job.read(),
        [("ada", at(0), at(3600), 3, 2, 2), ("ada", at(5401), at(5401), 1, 0, 0)],
    )


def test_late_submissions_within_and_between_multi_day_sessions(spark, tmp_path):
    job = PracticeSessions(spark, str(tmp_path), idle_seconds=6 * 3600)
    hours = [*range(0, 73, 6), 84, 200]
    for batch_id, batch_hours in enumerate([hours, [34], [78, 193]]):
        job.process(
            create_df(
                spark,
                "submissions",
                [(hour, "ada", hour % 4, at(hour * 3600)) for hour in batch_hours],
            ),
            batch_id,
        )
    sessions = [(0, 84, 16, 2), (193, 193, 1, 1), (200, 200, 1, 1)]
    expected = [
        ("ada", at(start * 3600), at(end * 3600), count, 0, tried)
        for start, end, count, tried in sessions
    ]
    assert_same_rows(job.read(), expected)


def test_batch_extends_previous_day_session_across_midnight(spark, tmp_path):
    job = PracticeSessions(spark, str(tmp_path))
    midnight = 23 * 3600
    for batch_id, batch_seconds in enumerate(
        [[0, midnight - 5400, midnight - 1800], [midnight - 3600], [midnight]]
    ):
        job.process(
            create_df(
                spark,
                "submissions",
                [(second, "ada", 7, at(second)) for second in batch_seconds],
            ),
            batch_id,
        )
    assert_same_rows(
        job.read(),
        [
            ("ada", at(0), at(0), 1, 0, 1),
            ("ada", at(midnight - 5400), at(midnight), 4, 0, 1),
        ],
    )


def write_edge_case_batches(spark, job, landing_dir: str) -> None:
    """Write and process synthetic batches: null IDs, usernames, problems and timestamps, duplicate IDs, and an empty batch."""
    initial_rows = [
        (1, "ada", 7, at(-3000), "Accepted"),
        (2, None, 7, at(days=9), "Accepted"),
        (None, "bob", 8, at(days=9), None),
        (3, "", None, at(days=9), "Accepted"),
    ]
    conflicting_duplicate = (2, "cy", 8, at(5, days=9), None)
    later_rows = [
        *initial_rows[1:],
        conflicting_duplicate,
        *[(4, None, 8, at(60, days=9), None)] * 2,
    ]
    for rows in (
        initial_rows,
        [],
        later_rows,
        [(5, "ada", 8, None, "Accepted"), (6, "bob", 8, at(days=20), "Accepted")],
    ):
        create_df(spark, "submissions", rows).write.mode("append").parquet(landing_dir)
        job.catch_up(landing_dir)


def test_practice_sessions_handle_nulls_and_duplicates(spark, tmp_path):
    job = PracticeSessions(spark, str(tmp_path))
    write_edge_case_batches(spark, job, str(tmp_path / "landing"))
    expected = [
        ("ada", at(-3000), at(-3000), 2, 2, 2),
        (None, at(days=9), at(60, days=9), 2, 1, 2),
        ("", at(days=9), at(days=9), 1, 1, 0),
        ("bob", at(days=9), at(days=9), 2, 0, 1),
        ("bob", at(days=20), at(days=20), 1, 1, 1),
    ]
    assert_same_rows(job.read(), expected)


def test_solved_progress_handles_nulls_and_duplicates(spark, tmp_path):
    problems_df = create_df(
        spark,
        "question_id bigint, difficulty string",
        [(7, "Easy"), (7, "Easy"), (8, None), (None, "")],
    )
    job = SolvedProgress(spark, str(tmp_path), problems_df)
    write_edge_case_batches(spark, job, str(tmp_path / "landing"))
    expected = [
        ("ada", "Easy", 2, 1, 1, at(-3000)),
        ("ada", None, 1, 1, 0, None),
        (None, "Easy", 2, 1, 1, at(days=9)),
        (None, None, 1, 1, 0, None),
        ("bob", None, 3, 1, 1, at(days=20)),
    ]
    assert_same_rows(job.read(), expected)


def test_late_accepted_submission_backdates_last_new_solve(spark, tmp_path):
    problems_df = create_df(
        spark,
        "question_id bigint, difficulty string",
        [(7, "Easy"), (8, "Easy"), (9, "Easy")],
    )
    job = SolvedProgress(spark, str(tmp_path), problems_df)
    initial_rows = [
        (1, "ada", 7, at(900), "Accepted"),
        (2, "ada", 8, at(500), "Accepted"),
    ]
    late_rows = [
        (3, "ada", 7, at(100), "Accepted"),
        (4, "ada", 8, at(50), None),
        (5, "ada", 9, at(950), None),
    ]
    for batch_id, rows in enumerate([initial_rows, late_rows]):
        job.process(create_df(spark, "submissions", rows), batch_id)
    assert_same_rows(job.read(), [("ada", "Easy", 5, 3, 2, at(500))])
