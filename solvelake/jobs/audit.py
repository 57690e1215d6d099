"""Data quality checks for the three append-only tables, to run before reporting.

Rules: `header_line` (a CSV header loaded as data; the other rules ignore these rows), `no_username`,
`repeated_key`, `bad_number` (null, negative or not an integer) and `orphan` (a username that is
missing from the roster or, for the roster itself, from `solved_stats`).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from solvelake.functions.text import all_of, is_header_line, strip_space, whole_number
from solvelake.operators.joins import lookup
from solvelake.runtime import stage
from solvelake.sources.tables import SOLVED_COUNT_COLUMNS, read_table
from solvelake.sources.warehouse import Warehouse

RULES = ("header_line", "no_username", "repeated_key", "bad_number", "orphan")


@dataclass(frozen=True)
class _Expectations:
    figures: tuple[str, ...]
    names_from: str
    second_key: str | None = None


AUDITED_TABLES = {
    "ranked_users": _Expectations(
        ("global_rank", "score", "contests_attended"), "solved_stats"
    ),
    "language_stats": _Expectations(
        ("problemssolved",), "ranked_users", "languagename"
    ),
    "solved_stats": _Expectations(SOLVED_COUNT_COLUMNS, "ranked_users"),
}


def read_audited_tables(
    spark: SparkSession, data_dir: str, stats_dir: str | None = None
) -> dict[str, DataFrame]:
    """Read the roster from `data_dir` and the two stats tables from `stats_dir`, which defaults to `data_dir`."""
    table_dirs = dict.fromkeys(AUDITED_TABLES, stats_dir or data_dir) | {
        "ranked_users": data_dir
    }
    return {
        name: read_table(spark, table_dir, name)
        for name, table_dir in table_dirs.items()
    }


def audit(tables: Mapping[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Overwrite `audit_failures` and return the `checked` and `failed` row counts per table and rule.

    Each failure stores the source row as JSON in `record` and its number of failing occurrences in `rows`.
    """
    records = stage(
        reduce(
            DataFrame.union,
            (_to_audit_records(name, tables[name]) for name in AUDITED_TABLES),
        ),
        "audited-rows",
    )
    failures = warehouse.replace("audit_failures", _find_rule_violations(records))

    row_count_exprs = (
        struct(
            lit(name).alias("table_name"),
            F.sum(when(col("table_name") == name, col("copies"))).alias("checked"),
        )
        for name in AUDITED_TABLES
    )
    checked_counts = records.agg(array(*row_count_exprs).alias("sizes")).select(
        inline("sizes")
    )
    checked_counts = checked_counts.select(
        "table_name", explode(lit(list(RULES))).alias("rule"), "checked"
    )
    failed_counts = failures.groupBy("table_name", "rule").agg(
        F.sum("rows").alias("failed")
    )
    return checked_counts.join(failed_counts, ["table_name", "rule"], "left").fillna(0)


def _to_audit_records(table_name: str, df: DataFrame) -> DataFrame:
    """Map a table's distinct rows to the common audit schema, with their occurrence count in `copies`."""
    expectations = AUDITED_TABLES[table_name]
    has_valid_numbers = all_of(
        whole_number(column) >= 0 for column in expectations.figures
    )
    return (
        df.groupBy(df.columns)
        .agg(count("*").alias("copies"))
        .select(
            lit(table_name).alias("table_name"),
            lit(expectations.names_from).alias("names_from"),
            "username",
            (
                col(expectations.second_key) if expectations.second_key else lit("")
            ).alias("second_key"),
            is_header_line(df.columns).alias("is_header"),
            (~has_valid_numbers.eqNullSafe(True)).alias("has_bad_number"),
            to_json(struct(*df.columns), {"ignoreNullFields": "false"}).alias("record"),
            "copies",
        )
    )


def _find_rule_violations(records: DataFrame) -> DataFrame:
    key_columns = ["table_name", "username", "second_key"]
    user_records = records.filter(~col("is_header") & col("username").isNotNull())
    canonical_records = user_records.groupBy(key_columns).agg(
        F.min("record").alias("original")
    )
    tables_per_user = user_records.groupBy("username").agg(
        collect_set("table_name").alias("found_in")
    )
    joined = lookup(
        lookup(records, canonical_records, key_columns, match_nulls=True),
        tables_per_user,
        ["username"],
    )

    row_count = col("copies")
    is_data = ~col("is_header")
    violation_counts = {
        "header_line": when(~is_data, row_count),
        "no_username": when(
            is_data & (coalesce(strip_space("username"), lit("")) == ""), row_count
        ),
        "repeated_key": when(
            is_data, row_count - (col("record") == col("original")).cast("int")
        ),
        "bad_number": when(is_data & col("has_bad_number"), row_count),
        "orphan": when(
            is_data & ~array_contains("found_in", col("names_from")), row_count
        ),
    }
    by_rule = joined.withColumns(violation_counts).unpivot(
        ["table_name", "record"], list(RULES), "rule", "rows"
    )
    return by_rule.filter(col("rows") > 0).select(
        "table_name", "rule", "record", "rows"
    )
