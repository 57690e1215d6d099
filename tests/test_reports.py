"""Tests for the published CSV reports and the data quality audit."""

import json

from solvelake.jobs.audit import audit
from solvelake.jobs.report import publish_reports
from solvelake.sources.warehouse import Warehouse
from tests.support import csv_lines, create_df


def test_reports_are_sorted_and_write_nulls_as_empty_fields(
    spark, tmp_path, many_partitions
):
    user_countries = [
        ("ada", "Vale"),
        ("ada", "Vale"),
        ("ada", "岚"),
        ("bob", "Vale"),
        ("cy", None),
    ]
    usage = [
        ("ada", "Zeb", "1"),
        ("bob", "Zeb", "1"),
        ("bob", "C, too", None),
        ("cy", None, "1"),
    ]
    solved = [("ada", *"111000"), ("bob", *"222111"), ("cy", "7.0", *"11111")]
    tables = {
        "users": create_df(spark, "username string, country string", user_countries),
        "language_stats": create_df(
            spark,
            "language_stats",
            [*usage, ("username", "languageName", "problemsSolved")],
        ),
        "solved_stats": create_df(spark, "solved_stats", solved),
    }
    publish_reports(tables, str(tmp_path))
    assert csv_lines(tmp_path / "popular_languages") == [
        ["languagename", "user_count"],
        ["Zeb", "2"],
        ["C, too", "1"],
        ["", "1"],
    ]
    assert csv_lines(tmp_path / "languages_by_country") == [
        ["country", "languagename", "user_count"],
        ["Vale", "Zeb", "2"],
        ["Vale", "C, too", "1"],
        ["岚", "Zeb", "1"],
        ["", "", "1"],
    ]
    assert csv_lines(tmp_path / "avg_solved_by_country") == [
        ["country", "avg_solved", "avg_ac"],
        ["", "", "3.0"],
        ["Vale", "4.0", "1.0"],
        ["岚", "3.0", "0.0"],
    ]


def test_audit_writes_each_failing_row_with_its_rule(spark, tmp_path):
    tables = {
        "ranked_users": create_df(
            spark, "ranked_users", [(1, "1", "ada", "Ada", "9", None, "2", 1)]
        ),
        "language_stats": create_df(
            spark, "language_stats", [("ada", None, "1")] * 3 + [("bob", "Zeb", "-1")]
        ),
        "solved_stats": create_df(spark, "solved_stats", [("ada", *"000000")]),
    }
    warehouse = Warehouse(spark, str(tmp_path))
    assert audit(tables, warehouse).count() == 15
    failures = warehouse.table("audit_failures").collect()
    assert {
        (row.table_name, row.rule, json.loads(row.record)["username"], row.rows)
        for row in failures
    } == {
        ("language_stats", "repeated_key", "ada", 2),
        ("language_stats", "bad_number", "bob", 1),
        ("language_stats", "orphan", "bob", 1),
    }
