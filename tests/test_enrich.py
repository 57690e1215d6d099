"""Tests for the roster, the enrichment job and the full pipeline. All API responses are synthetic."""

import pytest

from solvelake.analytics.roster import slice_roster
from solvelake.jobs import chain
from solvelake.jobs.enrich import ResumableEnrichment, enrich, read_roster
from solvelake.plans import reports
from solvelake.sources import files
from solvelake.sources.tables import read_tables
from solvelake.sources.warehouse import Warehouse
from tests.brute_force import (
    SOLVED_COUNT_FIELDS,
    get_first_entry_per_user,
    get_latest_payloads,
    loaded,
    compute_expected_reports,
)
from tests.support import assert_same_rows, csv_lines, create_df, read_rows, responses

ROSTER_SCHEMA = "line_no bigint, username string"


def profile(total_counts: list, accepted_counts: list) -> dict:
    return {
        "data": {
            "matchedUser": {
                "submitStats": {
                    "totalSubmissionNum": total_counts,
                    "acSubmissionNum": accepted_counts,
                }
            }
        }
    }


def languages(entries: list | None) -> dict:
    return {"data": {"matchedUser": {"languageProblemCount": entries}}}


@pytest.fixture
def inputs(spark):
    roster_rows = [
        (1, " ada "),
        (2, "failed"),
        (3, "gone"),
        (4, " "),
        (5, None),
        (8, "ada"),
    ]
    unordered_counts = [
        {"difficulty": level, "count": count}
        for level, count in [("Hard", 3), ("Easy", 9), ("Easy", 1)]
    ]
    response_rows = responses(
        ("profile", "ada", profile([], [])),
        (
            "profile",
            "ada",
            profile(
                unordered_counts,
                [{"difficulty": "Easy", "count": None}, {"difficulty": "Hard"}],
            ),
        ),
        ("profile", "ada", None),
        (
            "languages",
            "ada",
            languages([{}, {"languageName": None, "problemsSolved": 2}]),
        ),
        (
            "profile",
            "failed",
            {**profile(unordered_counts, unordered_counts), "errors": []},
        ),
        ("profile", "gone", profile(unordered_counts, unordered_counts)),
        ("languages", "gone", {"data": {"matchedUser": None}}),
    )
    return create_df(spark, ROSTER_SCHEMA, roster_rows), create_df(
        spark, "api_responses", response_rows
    )


EXPECTED_SOLVED_ROWS = [("ada", 9, 0, 3, None, 0, 0)] * 2 + [
    ("failed", 0, 0, 0, 0, 0, 0)
]
EXPECTED_LANGUAGE_ROWS = [("ada", "Unknown", 0), ("ada", None, 2)] * 2


def test_enrichment_appends_and_handles_each_failure_mode(spark, tmp_path, inputs):
    warehouse = Warehouse(spark, str(tmp_path))
    enrich(*inputs, warehouse)
    result = enrich(*inputs, warehouse)
    assert result.processed == 3
    assert_same_rows(result.skipped, [("gone",)])
    assert_same_rows(
        result.solved.select("line_no", "fetched"), [(1, True), (2, False), (8, True)]
    )
    assert_same_rows(warehouse.table("solved_stats"), EXPECTED_SOLVED_ROWS * 2)
    assert_same_rows(warehouse.table("language_stats"), EXPECTED_LANGUAGE_ROWS * 2)


def test_resumed_enrichment_does_not_reprocess_or_duplicate_rows(
    spark, tmp_path, inputs
):
    warehouse = Warehouse(spark, str(tmp_path))

    def run_enrichment(slice_size: int, max_writes: int | None = None) -> int:
        return ResumableEnrichment(warehouse).run(*inputs, slice_size, max_writes)

    assert run_enrichment(2, max_writes=3) == 3
    first_run_files = set(tmp_path.rglob("part-*"))
    assert run_enrichment(5) == 3
    assert run_enrichment(2) == 0
    assert first_run_files < set(tmp_path.rglob("part-*"))
    assert_roster_processed_once(warehouse)


def assert_roster_processed_once(warehouse: Warehouse) -> None:
    assert_same_rows(
        warehouse.table("solved_stats").drop("line_no"), EXPECTED_SOLVED_ROWS
    )
    assert_same_rows(
        warehouse.table("language_stats").drop("line_no"), EXPECTED_LANGUAGE_ROWS
    )


def test_overlapping_ranges_and_interrupted_file_moves_write_rows_exactly_once(
    spark, tmp_path, inputs, monkeypatch
):
    (roster_df, responses_df), warehouse, original_move = (
        inputs,
        Warehouse(spark, str(tmp_path)),
        files.move,
    )

    def move_then_interrupt(*args):
        original_move(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "move", move_then_interrupt)
        ResumableEnrichment(warehouse).run(
            slice_roster(roster_df, 0, 2), responses_df, 9
        )
    ranges = [(1, 5), (0, 2)]
    assert [
        ResumableEnrichment(warehouse).run(
            slice_roster(roster_df, *bounds), responses_df, 9
        )
        for bounds in ranges
    ] == [4, 0]
    assert_roster_processed_once(warehouse)


def test_blank_usernames_count_toward_roster_positions(spark):
    roster_df = create_df(
        spark, ROSTER_SCHEMA, [(90, "c"), (-4, "a"), (7, "\N{EM SPACE}"), (8, " b")]
    )
    assert_same_rows(slice_roster(roster_df, 1, 2), [(2, 8, "b")])
    assert_same_rows(slice_roster(roster_df, 3, 99), [(3, 90, "c")])
    assert slice_roster(roster_df, 4, 2).isEmpty()


def test_csv_roster_preserves_file_order_and_null_like_usernames(spark, tmp_path):
    (tmp_path / "users.csv").write_text("page,Username\n1,zed\n1,N/A\n1,\n2,null\n")
    assert_same_rows(
        read_roster(spark, str(tmp_path / "users.csv")),
        [(1, "zed"), (2, "N/A"), (3, None), (4, "null")],
    )


def test_missing_roster_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="roster"):
        read_roster(spark, str(tmp_path / "users.csv"))


def load_expected_reports(data_dir: str) -> list[tuple]:
    crawls = get_first_entry_per_user(read_rows(data_dir, "leaderboard_pages"))
    users = list(crawls[max(crawls)].values()) if crawls else []
    response_rows = read_rows(data_dir, "api_responses")
    profiles = get_latest_payloads(response_rows, "profile")
    language_payloads = get_latest_payloads(response_rows, "languages")
    language_rows, solved_rows = [], []
    for name in filter(None, (user["username"].strip() for user in users)):
        account = language_payloads.get(name, {}).get("matchedUser", {})
        if (
            account is None
            or (language_counts := account.get("languageProblemCount", ())) is None
        ):
            continue
        language_rows += [
            {"username": name, "languagename": entry.get("languageName", "Unknown")}
            for entry in language_counts
        ]
        stats = (profiles.get(name, {}).get("matchedUser") or {}).get(
            "submitStats"
        ) or {}
        row = dict.fromkeys(SOLVED_COUNT_FIELDS, 0)
        for prefix, source_field in (
            ("", "totalSubmissionNum"),
            ("ac_", "acSubmissionNum"),
        ):
            for entry in reversed(stats.get(source_field) or []):
                if entry.get("difficulty") in ("Easy", "Medium", "Hard"):
                    row[prefix + entry["difficulty"].lower()] = entry.get("count", 0)
        solved_rows.append({"username": name, **row})
    tables = (users, language_rows, solved_rows)
    return compute_expected_reports(
        *(
            [{key: loaded(value) for key, value in row.items()} for row in rows]
            for rows in tables
        )
    )


def test_pages_to_reports(spark, data_dir):
    assert_same_rows(
        reports.pages_to_reports(spark, data_dir), load_expected_reports(data_dir)
    )


def test_pipeline_resumes_from_first_incomplete_stage(
    spark, awkward, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise KeyboardInterrupt

    def run_pipeline():
        return chain.run_full_pipeline(
            *read_tables(spark, awkward, "leaderboard_pages", "api_responses"),
            str(tmp_path),
        )

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(chain, "load_tables", interrupt)
        run_pipeline()
    first_run_files = set((tmp_path / "csv").rglob("part-*"))
    assert_same_rows(run_pipeline(), load_expected_reports(awkward))
    assert set((tmp_path / "csv").rglob("part-*")) == first_run_files

    report_lines = csv_lines(tmp_path / "reports" / "languages_by_country")
    run_pipeline()
    assert set((tmp_path / "csv").rglob("part-*")).isdisjoint(first_run_files)
    assert csv_lines(tmp_path / "reports" / "languages_by_country") == report_lines
