"""Tests for typed response tables and route documents. All responses are synthetic."""

import json
from collections import Counter

from pyspark.sql.functions import concat, length, lit, repeat
from pyspark.sql.types import ArrayType, StructType

from solvelake.analytics.routes import build_route_documents, routes
from solvelake.jobs.serve import publish_tables
from solvelake.plans import views, views_sql
from solvelake.sources.payloads import PAYLOAD_SCHEMAS
from solvelake.sources.responses import decode, payload
from solvelake.sources.tables import read_table
from solvelake.sources.warehouse import Warehouse
from tests.brute_force import status
from tests.support import assert_same_rows, create_df, read_rows, responses, run_duckdb

VIEW_BY_ROUTE = {
    "profile": views_sql.USER_PROFILE,
    "badges": views_sql.USER_BADGES,
    "solved": views_sql.SOLVED_SUMMARY,
    "calendar": views_sql.CALENDAR_TEXT,
    "contest": views_sql.CONTEST_SUMMARY,
    "contest_history": views_sql.CONTEST_HISTORY,
    "submissions": views_sql.SUBMISSION_LIST,
    "accepted": views_sql.ACCEPTED_LIST,
    "full_profile": views_sql.FULL_PROFILE,
    "daily": views_sql.DAILY_PROBLEM,
    "problem": views_sql.PROBLEM_DETAIL,
    "problems": views_sql.PROBLEM_LIST,
}


def conform_to_schema(value, data_type):
    """Recursively project a JSON value onto a schema, filling missing fields with None."""
    if value is not None and isinstance(data_type, StructType):
        return {
            field.name: conform_to_schema(value.get(field.name), field.dataType)
            for field in data_type
        }
    if value is not None and isinstance(data_type, ArrayType):
        return [conform_to_schema(element, data_type.elementType) for element in value]
    return value


def test_publish_writes_each_response_to_typed_table_or_quarantine(
    spark, awkward, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace("profile", spark.range(3))
    published = publish_tables(read_table(spark, awkward, "api_responses"), warehouse)
    source_rows = [
        row | {"status": status(row["body"])}
        for row in read_rows(awkward, "api_responses")
    ]

    for kind, schema in PAYLOAD_SCHEMAS.items():
        actual = {
            row["response_id"]: {name: row[name] for name in schema.names}
            for row in read_rows(tmp_path, kind)
        }
        ok_rows = [
            row for row in source_rows if (row["kind"], row["status"]) == (kind, "ok")
        ]
        assert actual == {
            row["response_id"]: conform_to_schema(
                json.loads(row["body"])["data"], schema
            )
            for row in ok_rows
        }
    quarantined = {row["response_id"]: row for row in read_rows(tmp_path, "quarantine")}
    assert quarantined == {
        row["response_id"]: row for row in source_rows if row["status"] != "ok"
    }
    counts = {
        (kind, response_status): count
        for kind, response_status, count in published.counts.collect()
    }
    assert counts == Counter((row["kind"], row["status"]) for row in source_rows)


def test_exports_expected_document_for_each_route_and_request(spark, data_dir):
    responses_by_id = {
        row["response_id"]: row for row in read_rows(data_dir, "api_responses")
    }
    exported = views.route_documents_export(spark, data_dir).collect()
    requests = {(row["kind"], row["request_key"]) for row in responses_by_id.values()}
    expected_keys = {
        (route.name, key)
        for route in routes()
        for kind, key in requests
        if kind == route.kind
    }
    assert len({route.name for route in routes()}) == 22
    documents_by_request = {
        (row.route, row.request_key): row.document for row in exported
    }
    defaults = {
        row.url: row.document
        for row in exported
        if row.url in ("/daily", "/dailyQuestion", "/problems")
    }
    exported = [row for row in exported if row.url not in defaults]
    assert sorted((row.route, row.request_key) for row in exported) == sorted(
        expected_keys
    )
    assert defaults.get("/problems") == documents_by_request.get(
        ("problems", "skip=0&limit=20")
    )

    expected_documents = {}
    for route, sql in VIEW_BY_ROUTE.items():
        (_, *columns), rows = run_duckdb(data_dir, sql)
        for key, *values in rows:
            expected_documents[route, key] = dict(zip(columns, values))
    for row in exported:
        document = json.loads(row.document)
        if (
            row.route == "full_profile"
            and (days := document.get("submissionCalendar")) is not None
        ):
            document["submissionCalendar"] = [
                {"day": int(day), "count": days[day]} for day in sorted(days, key=int)
            ]
        assert row.status == status(responses_by_id[row.response_id]["body"])
        if row.route in VIEW_BY_ROUTE:
            assert (document if row.status == "ok" else None) == expected_documents.get(
                (row.route, row.request_key)
            )
        elif row.status == "ok":
            envelope = json.loads(responses_by_id[row.response_id]["body"])
            assert document == (
                envelope["data"] if row.route in ("languages", "trending") else envelope
            )


def test_builds_urls_and_error_documents_for_failed_responses(spark):
    error_body = {"errors": [{"message": "No such record."}, {"message": "Later."}]}
    source_rows = responses(
        ("submissions", "a b/é", error_body),
        ("year_calendar", "ada/2024", error_body),
        ("problems", "skip=0&limit=20", error_body),
        ("skills", "ada", None),
        ("topic", "7", "Too many requests"),
    )
    rows = build_route_documents(
        create_df(spark, "api_responses", source_rows)
    ).collect()
    assert {row.url: (row.http_status, json.loads(row.document)) for row in rows} == {
        "/a%20b%2F%C3%A9/submission": (200, error_body),
        "/userProfileCalendar?username=ada&year=2024": (
            500,
            {"error": "No such record."},
        ),
        "/problems?skip=0&limit=20": (400, error_body["errors"]),
        "/problems": (400, error_body["errors"]),
        "/skillStats/ada": (500, {"error": "The service didn't answer."}),
        "/discussTopic/7": (500, {"error": "The service's answer couldn't be read."}),
    }


def test_daily_urls_default_to_latest_date(spark):
    challenge_field = "activeDailyCodingChallengeQuestion"
    days = ["2024-05-02", "2024-05-01", "today"]
    source_rows = responses(
        *(("daily", day, {"data": {challenge_field: {"date": day}}}) for day in days)
    )
    documents = {
        row.url: row.document
        for row in build_route_documents(
            create_df(spark, "api_responses", source_rows)
        ).collect()
    }
    assert json.loads(documents["/daily"])["date"] == "2024-05-02"
    assert documents["/dailyQuestion"] == documents["/dailyQuestion?date=2024-05-02"]


def test_decode_marks_json_with_trailing_content_as_malformed(spark):
    bodies = [
        '{"data":{}},"end of text"',
        '{"data":{}},"end of text"]',
        '{"data":{}}]',
        '{"data":{}} {}',
    ]
    responses_df = create_df(
        spark, "api_responses", responses(*(("topic", "7", body) for body in bodies))
    )
    assert {row.status for row in decode(responses_df).select("status").collect()} == {
        "malformed"
    }


def test_decode_handles_very_large_strings(spark):
    size = 20_000_001
    status_by_suffix = {'"}}}': "ok", '"}}': "malformed", "\"}}, 'a': 1}": "malformed"}
    body = concat(
        lit('{"data": {"question": {"content": "'), repeat("letter", size), "ending"
    ).alias("body")
    input_df = create_df(
        spark,
        "ending string, letter string",
        [(suffix, "x") for suffix in status_by_suffix],
    ).repartition(1)
    content_length = length(payload("problem", "question.content"))
    decoded_df = decode(input_df.select("ending", body)).select(
        "ending", "status", content_length
    )
    assert_same_rows(
        decoded_df,
        [
            (suffix, expected, size if expected == "ok" else None)
            for suffix, expected in status_by_suffix.items()
        ],
    )
