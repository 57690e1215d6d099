"""The three published reports, defined in SQL over the `users`, `language_stats` and `solved_stats` tables.

Input tables may be typed or all strings. Usernames are not unique in any of them, so each side is
pre-aggregated per username to avoid join fan-out. Both sides still scale with the number of users,
however small their files are, so the queries use sort-merge joins and never broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, desc_nulls_first, lit

from solvelake.functions.text import is_header_line, whole_number
from solvelake.operators.ranking import with_row_number
from solvelake.sources.tables import (
    LANGUAGE_COLUMNS,
    SOLVED_COLUMNS,
    SOLVED_COUNT_COLUMNS,
)
from solvelake.sources.warehouse import run_sql


def typed_language_stats(language_stats: DataFrame) -> DataFrame:
    """Drop embedded header rows from the language table and cast string counts to integers (null if invalid)."""
    return _cast_count_columns(language_stats, LANGUAGE_COLUMNS, ["problemssolved"])


def typed_solved_stats(solved_stats: DataFrame) -> DataFrame:
    """Drop embedded header rows from the solved table and cast string counts to integers (null if invalid)."""
    return _cast_count_columns(solved_stats, SOLVED_COLUMNS, SOLVED_COUNT_COLUMNS)


def _cast_count_columns(
    df: DataFrame, columns: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    columns_to_cast = [
        name
        for name, data_type in df.dtypes
        if name.lower() in counts and data_type == "string"
    ]
    if not columns_to_cast:
        return df
    return df.filter(~is_header_line(columns)).withColumns(
        {name: whole_number(name) for name in columns_to_cast}
    )


_TABLE_PREPROCESSORS = {
    "users": lambda df: df,
    "language_stats": typed_language_stats,
    "solved_stats": typed_solved_stats,
}


@dataclass(frozen=True)
class Report:
    """A report definition: name, output schema, input tables, SQL query and sort order."""

    name: str
    schema: str
    reads: tuple[str, ...]
    sql: str
    order: Callable[[], list[Column]]

    def compute(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Run the report query and return the unordered result."""
        prepared_tables = {
            name: _TABLE_PREPROCESSORS[name](tables[name]) for name in self.reads
        }
        return run_sql(tables[self.reads[0]].sparkSession, self.sql, prepared_tables)

    def ordered(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Run the report query and prepend a 1-based `position` column in the report's sort order."""
        df = self.compute(tables)
        return with_row_number(df, self.order()).select("position", *df.columns)


# Distinct users per language, whether or not they are on the roster.
POPULAR_LANGUAGES = Report(
    "popular_languages",
    "languagename string, user_count bigint",
    ("language_stats",),
    """
    WITH usage AS (SELECT DISTINCT username, languagename FROM language_stats)
    SELECT languagename, count(username) AS user_count FROM usage GROUP BY ALL
    """,
    lambda: [desc("user_count"), asc_nulls_last("languagename")],
)

# Distinct users per country and language. A user listed under two countries counts in both.
LANGUAGES_BY_COUNTRY = Report(
    "languages_by_country",
    "country string, languagename string, user_count bigint",
    ("language_stats", "users"),
    """
    WITH usage AS (SELECT DISTINCT username, languagename FROM language_stats),
         homes AS (SELECT DISTINCT username, country FROM users)
    SELECT /*+ MERGE(homes) */ country, languagename, count(*) AS user_count
    FROM usage JOIN homes USING (username) GROUP BY ALL
    """,
    lambda: [
        asc_nulls_last("country"),
        desc("user_count"),
        asc_nulls_last("languagename"),
    ],
)

# Mean problems attempted (`avg_solved`, despite its name) and accepted (`avg_ac`) per country. Each
# (solved row, roster row) pair has equal weight; row counts are used to avoid materializing the pairs.
AVG_SOLVED_BY_COUNTRY = Report(
    "avg_solved_by_country",
    "country string, avg_solved double, avg_ac double",
    ("solved_stats", "users"),
    """
    WITH totals AS (
        SELECT username, bigint(easy) + medium + hard AS tried, bigint(ac_easy) + ac_medium + ac_hard AS accepted
        FROM solved_stats
    ), per_user AS (
        SELECT username, sum(tried) AS tried, count(tried) AS tried_rows,
               sum(accepted) AS accepted, count(accepted) AS accepted_rows
        FROM totals GROUP BY username
    ), homes AS (
        SELECT username, country, CAST(count(*) AS DECIMAL(18)) AS weight FROM users GROUP BY ALL
    )
    SELECT /*+ MERGE(homes) */ country,
           try_divide(double(sum(weight * tried)), double(sum(weight * tried_rows))) AS avg_solved,
           try_divide(double(sum(weight * accepted)), double(sum(weight * accepted_rows))) AS avg_ac
    FROM per_user JOIN homes USING (username) GROUP BY country
    """,
    lambda: [desc_nulls_first("avg_solved"), asc_nulls_last("country")],
)

REPORTS = (POPULAR_LANGUAGES, LANGUAGES_BY_COUNTRY, AVG_SOLVED_BY_COUNTRY)


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the three reports, labelling rows with a `report` column and filling missing columns with null."""
    labelled_dfs = [df.withColumn("report", lit(name)) for name, df in reports.items()]
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled_dfs
    )
    return combined.select(
        "report", "country", "languagename", "user_count", "avg_solved", "avg_ac"
    )
