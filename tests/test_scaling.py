"""Check read and shuffle volumes using Spark task metrics: data skew, single-pass scans and small batches."""

from statistics import median

import pytest

from solvelake.analytics import activity
from solvelake.jobs.history import SubmissionHistory
from solvelake.sources.batches import MergeOnReadTable, TieredBatchLog
from solvelake.sources.tables import read_table, read_tables
from solvelake.streaming.submissions import PracticeSessions, SolvedProgress
from tests.support import (
    assert_same_rows,
    at,
    get_executed_plan,
    create_df,
    measured_work,
)

ROWS, DAY = 120_000, 86_400


def create_skewed_submissions(spark, seconds: int):
    """Generate two years of accepted submissions, a third of them from one hot user within a span of `seconds`."""
    span_expr = f"if(id % 3 = 0, {seconds}, {730 * DAY})"
    return spark.range(0, ROWS, 1, 4).selectExpr(
        "id AS submission_id",
        "if(id % 3 = 0, 'bot', string(id % 10007)) AS username",
        "id % 50 AS question_id",
        f"TIMESTAMP_NTZ '2023-01-01' + pmod(xxhash64(id), {span_expr}) * INTERVAL '1' SECOND AS submitted_at",
        "'Accepted' AS status",
        "'zeb' AS lang",
    )


def assert_no_shuffle_skew(metrics) -> None:
    """Assert that no task reads more than twice its stage's median row count, for stages with large shuffle reads."""
    stages = [
        task_rows
        for task_rows in metrics.shuffled_per_task
        if sum(task_rows) > ROWS / 10
    ]
    assert stages and all(
        max(task_rows) <= 2 * median(task_rows) for task_rows in stages
    ), stages


@pytest.mark.parametrize("seconds", [DAY, 730 * DAY], ids=["one day", "two years"])
def test_recent_accepted_avoids_skew_from_hot_user(spark, many_partitions, seconds):
    problems = create_df(spark, "problems", [(n,) for n in range(50)])
    with measured_work(spark) as metrics:
        activity.get_recent_accepted(
            create_skewed_submissions(spark, seconds), problems, limit=5
        ).write.save(None, "noop", "append")
    assert_no_shuffle_skew(metrics)


@pytest.mark.parametrize("seconds", [DAY, 730 * DAY], ids=["one day", "two years"])
def test_sessionization_avoids_skew_from_hot_user(
    spark, many_partitions, tmp_path, seconds
):
    with measured_work(spark) as metrics:
        PracticeSessions(spark, str(tmp_path)).process(
            create_skewed_submissions(spark, seconds), 0
        )
    assert_no_shuffle_skew(metrics)


def test_incremental_batch_is_scanned_three_times_and_does_not_shuffle_old_sessions(
    spark, many_partitions, tmp_path
):
    job = PracticeSessions(spark, str(tmp_path))
    landing_path = str(tmp_path / "landing")
    create_skewed_submissions(spark, 730 * DAY).write.parquet(landing_path)
    job.process(create_df(spark, "submissions", [(-1, "bot", 7, at())]), 0)
    with measured_work(spark) as metrics:
        job.process(spark.read.parquet(landing_path), 1)
    assert metrics.rows_read < 3.2 * ROWS
    with measured_work(spark) as metrics:
        job.process(create_df(spark, "submissions", [(-2, "bot", 7, at(days=730))]), 2)
    assert sum(map(sum, metrics.shuffled_per_task)) < 20


def test_progress_aggregates_incrementally_and_writes_only_changed_rows(
    spark, tmp_path
):
    catalogue = [
        {"question_id": n, "difficulty": "Easy" if n % 2 else "Hard"}
        for n in range(500)
    ]
    job = SolvedProgress(spark, str(tmp_path), create_df(spark, "problems", catalogue))
    duplicate_row = (-1, "bob", 1, at())
    job.process(
        create_df(
            spark,
            "submissions",
            [duplicate_row, *((n, "ada", n, at()) for n in range(500))],
        ),
        0,
    )
    with measured_work(spark) as metrics:
        job.process(
            create_df(
                spark,
                "submissions",
                [duplicate_row, (500, "ada", 1, at(60), "Accepted")],
            ),
            1,
        )
    assert sum(map(sum, metrics.shuffled_per_task)) < 50
    written_df = spark.read.parquet(str(tmp_path / "progress/changes/batch=1"))
    assert_same_rows(
        written_df.select(job.read().columns), [("ada", "Easy", 251, 250, 1, at(60))]
    )


def test_profile_documents_scan_raw_submissions_once(spark, awkward, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    profiles, submissions, problems = read_tables(
        spark, awkward, "user_profiles", "submissions", "problems"
    )
    with measured_work(spark) as metrics:
        documents_df = activity.build_profile_documents(
            profiles, activity.stage_submission_log(submissions), problems
        )
    assert metrics.rows_read == submissions.count()
    plan = get_executed_plan(documents_df)
    assert (
        "submissions.parquet" not in plan
        and "hashpartitioning(submission_id" not in plan
    )


def test_noop_merge_does_not_shuffle_history(spark, awkward, tmp_path):
    history = SubmissionHistory(spark, str(tmp_path))
    responses = read_table(spark, awkward, "api_responses")
    history.merge(responses)
    with measured_work(spark) as metrics:
        history.merge(responses)
    assert sum(map(sum, metrics.shuffled_per_task)) <= 2 < history.read().count()


def test_key_lookup_avoids_full_table_scan(spark, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path), "id bigint", ["id"])
    num_rows = 400_000
    table.upsert(spark.range(0, num_rows, 1, 1))
    with measured_work(spark) as metrics:
        assert table.read(matching=spark.range(7, 9)).count() == 2
    assert metrics.rows_read < num_rows / 4


def test_tiered_log_compaction_limits_directories_read(spark, tmp_path):
    batch_log = TieredBatchLog(spark, str(tmp_path), "id bigint", "id", fan_in=3)
    for batch_id in [*range(9), 8, 9]:
        batch_log.write(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
    for before_batch, expected_dir_count in [
        (0, 0),
        (2, 2),
        (3, 1),
        (8, 4),
        (9, 1),
        (10, 2),
    ]:
        df = batch_log.read(before_batch)
        assert sorted(row.id for row in df.collect()) == list(range(before_batch))
        assert (
            len({path.rpartition("/")[0] for path in df.inputFiles()})
            == expected_dir_count
        )
