"""End-to-end CLI tests, from loading CSV files to reports and lookups."""

import pytest

from solvelake.cli import main
from solvelake.plans import all_queries, ingest_sql
from tests.support import assert_same_rows, csv_lines, run_duckdb


def run(*args) -> None:
    main([str(arg) for arg in args])


def test_list_prints_every_query(capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )


def test_load_report_fetch_and_sql(spark, tmp_path, capsys):
    csv_dir = tmp_path / "csv"
    tables_dir = tmp_path / "tables"
    csv_dir.mkdir()
    (csv_dir / "users.csv").write_text("Username,Country\nada,Vale\nbob,NA\n")
    (csv_dir / "language_stats.csv").write_text(
        "username,languageName,problemsSolved\nada,Zeb,4\nbob,Zeb,5\n"
    )
    (csv_dir / "solved_stats.csv").write_text(
        "username,easy,medium,hard,ac_easy,ac_medium,ac_hard\nada,3,2,1,1,1,1\n"
    )
    run("load", csv_dir, tables_dir)
    run("report", tables_dir, tmp_path / "reports")
    assert csv_lines(tmp_path / "reports" / "languages_by_country")[1:] == [
        ["Vale", "Zeb", "1"],
        ["", "Zeb", "1"],
    ]
    run(
        "fetch",
        tables_dir,
        "solved_stats",
        "--user",
        "ada",
        "--columns",
        "hard",
        "easy",
        "--save",
        tmp_path / "rows",
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "rows")), [(1, 3)])
    run("sql", tables_dir, "SELECT 100 * sum(problemssolved) FROM language_stats;")
    assert "900" in capsys.readouterr().out
    run("publish", tables_dir, jdbc_url := "jdbc:derby:memory:commands;create=true")
    run("fetch", jdbc_url, "users", "--user", "ada", "--columns", "country")
    assert "Vale" in capsys.readouterr().out


@pytest.mark.parametrize(
    "resumable", [[], ["--slice-size", 1000]], ids=["appending", "resumable"]
)
def test_downstream_jobs_read_enrichment_output(spark, awkward, tmp_path, resumable):
    stats_dir = tmp_path / "stats"
    solved_rows = run_duckdb(awkward, ingest_sql.ENRICH_SOLVED_STATS)[1]
    run("enrich", awkward, stats_dir, "--count", 10, *resumable)
    run("enrich", awkward, stats_dir, "--start", 10, *resumable)

    run(
        "report",
        stats_dir,
        tmp_path / "reports",
        "--roster",
        f"{awkward}/ranked_users.parquet",
    )
    languages = run_duckdb(
        awkward,
        f"SELECT DISTINCT languageName FROM ({ingest_sql.ENRICH_LANGUAGE_STATS})",
    )[1]
    assert len(csv_lines(tmp_path / "reports" / "popular_languages")) == 1 + len(
        languages
    )
    run(
        "audit",
        awkward,
        tmp_path / "audit",
        "--stats",
        stats_dir,
        "--save",
        tmp_path / "checks",
    )
    checks_df = spark.read.parquet(str(tmp_path / "checks"))
    assert checks_df.filter("table_name = 'solved_stats'").first().checked == len(
        solved_rows
    )
    run(
        "query",
        "pending_users",
        awkward,
        "--set",
        f"stats_dir={stats_dir}",
        "--save",
        tmp_path / "pending",
    )
    skipped_users = {
        row[1] for row in run_duckdb(awkward, ingest_sql.ENRICH_RESUME)[1]
    } - {row[1] for row in solved_rows}
    assert {
        row.username for row in spark.read.parquet(str(tmp_path / "pending")).collect()
    } == skipped_users


def test_query_applies_options_and_user_filter(spark, awkward, tmp_path):
    run(
        "query",
        "recent_submissions",
        awkward,
        "--set",
        "limit=2",
        "--user",
        "ada",
        "--save",
        tmp_path / "rows",
    )
    saved_df = spark.read.parquet(str(tmp_path / "rows"))
    assert_same_rows(saved_df.select("username", "position"), [("ada", 1), ("ada", 2)])


@pytest.mark.usefixtures("spark")
def test_invalid_arguments_exit_with_error_message(awkward, tmp_path, capsys):
    for args, message in [
        (
            ["query", "recent_submissions", awkward, "--set", "limits=2"],
            "has no option 'limits'",
        ),
        (
            ["enrich", awkward, tmp_path, "--roster", tmp_path / "users.csv"],
            "doesn't exist",
        ),
    ]:
        with pytest.raises(SystemExit):
            run(*args)
        assert message in capsys.readouterr().err
