"""Tests for the physical plan properties that keep queries efficient at scale."""

import re

import pytest

from solvelake.analytics.reports import AVG_SOLVED_BY_COUNTRY, LANGUAGES_BY_COUNTRY
from solvelake.analytics.roster import slice_roster
from solvelake.jobs.enrich import ResumableEnrichment
from solvelake.plans import activity, audience, contests, problems, views
from solvelake.sources.batches import BatchLog
from solvelake.sources.tables import read_table, read_tables
from solvelake.sources.warehouse import Warehouse
from tests.support import get_executed_plan


def get_final_plan(df) -> str:
    return get_executed_plan(df).partition("== Initial Plan ==")[0]


@pytest.fixture(autouse=True)
def whole_scan_details(configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})


@pytest.mark.parametrize(
    "view",
    [
        views.user_profile,
        views.contest_summary,
        views.problem_detail,
        views.skills_view,
    ],
)
def test_view_pushes_down_request_filter_and_parses_json_once(spark, awkward, view):
    plan = get_final_plan(view(spark, awkward).filter("request_key = 'ada'"))
    (pushed_filters,) = re.findall(r"PushedFilters: \[.*?\]", plan)
    assert (
        "EqualTo(kind," in pushed_filters
        and "EqualTo(request_key,ada)" in pushed_filters
    )
    assert plan.count("parseJson") == 1


@pytest.mark.parametrize(
    "query",
    [
        activity.submit_stats,
        activity.year_calendar,
        activity.recent_submissions,
        activity.recent_accepted,
    ],
)
def test_activity_query_pushes_down_username_filter(spark, awkward, query):
    plan = get_final_plan(query(spark, awkward).filter("username = 'ada'"))
    (scan,) = (line for line in plan.splitlines() if "submissions.parquet" in line)
    assert "EqualTo(username,ada)" in scan


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (problems.acceptance_rate, ["submission_id", "question_id", "status"]),
        (audience.approx_active_users, ["username", "submitted_at"]),
        (activity.skill_stats, ["username", "question_id", "status"]),
    ],
)
def test_submissions_are_scanned_once_with_column_pruning(
    spark, awkward, query, columns
):
    (scan,) = (
        line
        for line in get_final_plan(query(spark, awkward)).splitlines()
        if "submissions.parquet" in line
    )
    assert re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2]) == columns


@pytest.mark.parametrize(
    "query",
    [
        contests.contest_timeline,
        contests.acceptance_by_rating,
        activity.question_progress,
    ],
)
def test_plan_has_no_forced_broadcast_cartesian_product_or_python_udf(
    spark, awkward, many_partitions, query
):
    assert not re.search(
        "Broadcast|Cartesian|Python", get_executed_plan(query(spark, awkward))
    )


@pytest.mark.parametrize(
    "report",
    [LANGUAGES_BY_COUNTRY, AVG_SOLVED_BY_COUNTRY],
    ids=lambda report: report.name,
)
def test_reports_do_not_broadcast_user_tables_even_when_small(spark, awkward, report):
    tables = {
        name: read_table(spark, awkward, "ranked_users" if name == "users" else name)
        for name in report.reads
    }
    plan = get_executed_plan(report.compute(tables))
    assert "Join" in plan and "Broadcast" not in plan


def test_enrichment_does_not_broadcast_stats_or_processed_rows(
    spark, awkward, tmp_path, monkeypatch
):
    plans, original_write = [], BatchLog.write

    def capture_plan_and_write(log, df, batch):
        plans.append(get_executed_plan(df))
        return original_write(log, df, batch)

    monkeypatch.setattr(BatchLog, "write", capture_plan_and_write)
    roster, responses = read_tables(spark, awkward, "ranked_users", "api_responses")
    for start in (0, 10):
        ResumableEnrichment(Warehouse(spark, str(tmp_path))).run(
            slice_roster(roster, start, 10), responses, 10, 0
        )
    assert len(plans) == 2 and "LeftAnti" in plans[1]
    assert not any("Broadcast" in plan for plan in plans)
