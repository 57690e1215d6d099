"""The command line: one subcommand per job, and `query` for any ready-made query."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from solvelake.analytics.roster import slice_roster
from solvelake.analytics.routes import build_route_documents
from solvelake.analytics.views import DEFAULT_ORIGIN
from solvelake.jobs import (
    audit,
    chain,
    enrich,
    history,
    load,
    merge,
    publish,
    report,
    scrape,
    serve,
)
from solvelake.jobs.catalogue import SavedCatalogue
from solvelake.plans import all_queries
from solvelake.session import build_session
from solvelake.sources import files
from solvelake.sources.database import Database
from solvelake.sources.tables import read_for_parsing, read_table, table_path
from solvelake.sources.warehouse import Warehouse
from solvelake.streaming.leaderboard import LiveLeaderboard
from solvelake.streaming.responses import FetchHealth, StreamEnrichment
from solvelake.streaming.submissions import PracticeSessions, SolvedProgress

PASSWORD_ENV_VAR = "SOLVELAKE_JDBC_PASSWORD"

_STREAMS = {
    "enrich": StreamEnrichment,
    "fetch-health": FetchHealth,
    "leaderboard": LiveLeaderboard,
    "progress": SolvedProgress,
    "sessions": PracticeSessions,
}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. A result is written to --save, or else its first rows are shown."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("solvelake").setLevel(logging.INFO)
    try:
        result = args.run(build_session(args.master), args)
    except (ValueError, FileNotFoundError) as problem:
        parser.exit(2, f"solvelake: {problem}\n")
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(args.show, truncate=60)


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made query over a folder of input tables."""
    query = all_queries()[args.name]
    result = query(
        spark, args.data, **dict(_parse_option(query, text) for text in args.set)
    )
    if args.user is None:
        return result
    column = next(
        (
            name
            for name in ("request_key", "username", "author")
            if name in result.columns
        ),
        None,
    )
    if column is None:
        raise ValueError(f"The rows of {args.name} don't belong to a user.")
    return result.filter(col(column) == args.user)


def _parse_option(query: Callable, text: str) -> tuple[str, object]:
    """A NAME=VALUE option, converted by the annotation of the query's parameter."""
    name, _, value = text.partition("=")
    parameters = dict(list(inspect.signature(query).parameters.items())[2:])
    if name not in parameters:
        raise ValueError(
            f"{query.__name__} has no option {name!r}; it has {', '.join(parameters) or 'none'}."
        )
    annotation = parameters[name].annotation
    if annotation.startswith("Sequence"):
        return name, [
            int(part) if "[int]" in annotation else part
            for part in value.split(",")
            if part
        ]
    return name, int(value) if annotation.startswith("int") else value


def _scrape(spark: SparkSession, args: Arguments) -> None:
    """Turn saved leaderboard pages into one users CSV per crawl."""
    scrape.scrape(
        read_for_parsing(spark, args.data, "leaderboard_pages"),
        args.out,
        args.first_page,
        args.last_page,
    )


def _enrich(spark: SparkSession, args: Arguments) -> None:
    """Append the solved and language rows of a roster, or of a slice of it."""
    roster = enrich.read_roster(
        spark, args.roster or table_path(args.data, "ranked_users")
    )
    if args.start or args.count is not None:
        roster = slice_roster(roster, args.start, args.count)
    responses = read_for_parsing(spark, args.data, "api_responses")
    if args.slice_size:
        enrich.ResumableEnrichment(Warehouse(spark, args.out)).run(
            roster, responses, args.slice_size
        )
    else:
        enrich.enrich(roster, responses, Warehouse(spark, args.out, args.database))


def _load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replace one table for each NAME.csv file or NAME subfolder of a folder."""
    entries = [
        entry
        for entry in files.list_dir(spark, args.csv)
        if not entry.startswith(("_", "."))
    ]
    if not entries:
        raise FileNotFoundError(f"There is nothing to load in {args.csv}.")
    folders = {entry.removesuffix(".csv"): f"{args.csv}/{entry}" for entry in entries}
    return load.describe_tables(
        spark,
        load.load_tables(
            folders, Warehouse(spark, args.out, args.database), args.infer
        ),
    )


def _report(spark: SparkSession, args: Arguments) -> None:
    """Publish the three CSV reports from loaded or enriched tables."""
    users = spark.read.parquet(args.roster) if args.roster else None
    report.publish_reports(
        report.read_report_tables(Warehouse(spark, args.tables), users), args.out
    )


def _chain(spark: SparkSession, args: Arguments) -> DataFrame:
    """Scrape, enrich, load and report in one go, resuming an unfinished run."""
    pages, responses = (
        read_for_parsing(spark, args.data, name)
        for name in ("leaderboard_pages", "api_responses")
    )
    return chain.run_full_pipeline(pages, responses, args.out, args.database)


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge the saved pages and responses into the current tables, the histories and the catalogue."""
    pages, responses = (
        read_for_parsing(spark, args.data, name)
        for name in ("leaderboard_pages", "api_responses")
    )
    stored = audit.read_audited_tables(spark, args.data, args.stats)
    for job, name, appended, incoming in (
        (merge.CurrentUsers, "users", "ranked_users", pages),
        (merge.CurrentSolvedStats, "solved_stats", "solved_stats", responses),
        (merge.CurrentLanguageStats, "language_stats", "language_stats", responses),
    ):
        current = job(spark, f"{args.out}/{name}")
        current.seed(stored[appended])
        current.merge(incoming)
    history.SubmissionHistory(spark, f"{args.out}/submission_history").merge(responses)
    history.ProfileHistory(spark, f"{args.out}/profile_history").merge(responses)
    SavedCatalogue(spark, f"{args.out}/problems").merge(responses)


def _audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Check the roster and statistics tables, and write the failing rows."""
    return audit.audit(
        audit.read_audited_tables(spark, args.data, args.stats),
        Warehouse(spark, args.out, args.database),
    )


def _serve(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the saved responses as typed tables and as route documents."""
    responses = read_for_parsing(spark, args.data, "api_responses")
    serve.export_documents(build_route_documents(responses, args.origin), args.out)
    return serve.publish_tables(
        responses, Warehouse(spark, f"{args.out}/tables", args.database)
    ).counts


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Replace tables in a relational database."""
    warehouse = Warehouse(spark, args.tables)
    known = (*publish.PUBLISHED_TABLES, *load.DECLARED_TYPES)
    names = args.names or [name for name in warehouse.names() if name in known]
    if not names:
        raise FileNotFoundError(f"There is nothing to publish in {args.tables}.")
    publish.publish(
        {name: warehouse.table(name) for name in names},
        _open_database(spark, args.url, args.login),
    )


def _open_database(spark: SparkSession, url: str, user: str | None) -> Database:
    login = {"user": user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    return Database(spark, url, {name: value for name, value in login.items() if value})


def _stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a streaming job over a landing folder, until it has caught up or, with --every, for good."""
    if args.job == "progress" and not args.data:
        raise ValueError(
            "The progress job needs --data, the folder that holds the problems table."
        )
    catalogue = (
        [read_table(spark, args.data, "problems")] if args.job == "progress" else []
    )
    job = _STREAMS[args.job](spark, args.out, *catalogue)
    if args.every:
        job.start(args.landing, args.every, args.max_files)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(args.landing, args.max_files)
    return job.read()


def _fetch(spark: SparkSession, args: Arguments) -> DataFrame:
    """Look up one user's rows in a table of a folder or of a database."""
    is_database = args.store.startswith("jdbc:")
    store = (
        _open_database(spark, args.store, args.login)
        if is_database
        else Warehouse(spark, args.store)
    )
    return store.fetch_rows(args.table, args.user, args.columns)


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Answer a SQL query over a folder's tables by name."""
    return Warehouse(spark, args.tables).sql(args.text)


_POSITIONAL_HELP = {
    "data": "folder of input tables",
    "out": "folder to write to",
    "tables": "folder of named tables",
    "csv": "folder of CSV files",
    "landing": "folder in which Parquet files land",
    "url": f"JDBC URL; the password is read from {PASSWORD_ENV_VAR}",
    "store": "folder of named tables, or a JDBC URL",
    "table": "name of a table",
    "text": "the SQL query",
}


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument("--master", help="Spark master, unless spark-submit gives one")
    shared.add_argument(
        "--database", help="catalog database in which to register the tables written"
    )
    shared.add_argument(
        "--save", metavar="PATH", help="write the whole result there as Parquet"
    )
    shared.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print otherwise"
    )

    parser = argparse.ArgumentParser(prog="solvelake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def command(run: Callable, *positionals: str) -> Callable:
        summary = run.__doc__
        added = commands.add_parser(
            run.__name__.lstrip("_"),
            help=summary,
            description=summary,
            parents=[shared],
        )
        added.set_defaults(run=run)
        for name in positionals:
            choices = {"name": all_queries(), "job": _STREAMS}.get(name)
            added.add_argument(
                name, help=_POSITIONAL_HELP.get(name), choices=choices, metavar=name
            )
        return added.add_argument

    option = command(_query, "name", "data")
    option(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the query",
    )
    option("--user", help="keep only this user's rows")

    option = command(_scrape, "data", "out")
    option("--first-page", type=int)
    option("--last-page", type=int)

    option = command(_enrich, "data", "out")
    option(
        "--roster",
        help="a Parquet table or CSV files; by default the table ranked_users",
    )
    option("--start", type=int, default=0, help="first roster position, from 0")
    option("--count", type=int, help="number of roster positions")
    option("--slice-size", type=int, help="work in resumable slices of this many lines")

    command(_load, "csv", "out")(
        "--infer", action="store_true", help="infer the types of known datasets too"
    )
    command(_report, "tables", "out")(
        "--roster", help="a Parquet table of users, if the folder has none"
    )
    command(_chain, "data", "out")
    for job in (_merge, _audit):
        command(job, "data", "out")(
            "--stats", help="folder of the solved and language tables, if it isn't data"
        )
    command(_serve, "data", "out")(
        "--origin", default=DEFAULT_ORIGIN, help="the site that links point to"
    )

    option = command(_publish, "tables", "url")
    option(
        "--names",
        nargs="+",
        help="the tables to publish; by default those of users and their work",
    )
    option("--login", help="database user")

    option = command(_stream, "job", "landing", "out")
    option("--data", help=_POSITIONAL_HELP["data"])
    option("--every", help="trigger interval, such as '1 minute'")
    option("--max-files", type=int, help="most files in one batch")

    option = command(_fetch, "store", "table")
    option("--login", help="database user")
    option("--user")
    option("--columns", nargs="+")

    command(_sql, "tables", "text")
    return parser
