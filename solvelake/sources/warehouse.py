"""Named Parquet tables with support for overwrites, appends, user lookups and SQL queries."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from solvelake.sources import files
from solvelake.sources.tables import table_path


def quoted(name: str) -> str:
    """Quote `name` as a single Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def table_name(text: str) -> str:
    """Convert any string to a unique table name by percent-encoding unsafe characters."""
    unsafe_char_pattern = r"\A[^A-Za-z0-9]|[^A-Za-z0-9_.-]"
    return (
        re.sub(
            unsafe_char_pattern,
            lambda match: "%" + match[0].encode().hex("%").upper(),
            text,
        )
        or "%"
    )


def run_sql(
    spark: SparkSession, text: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a SQL query that references `tables` by name, without leaving temp views in the session."""
    query = text.strip().rstrip(";")
    if not tables:
        return spark.sql(query)
    ctes = ", ".join(
        f"{quoted(name)} AS (SELECT * FROM {{t{i}}})" for i, name in enumerate(tables)
    )
    escaped_query = query.replace("{", "{{").replace("}", "}}")
    return spark.sql(
        f"WITH {ctes} ({escaped_query}\n)",
        **{f"t{i}": df for i, df in enumerate(tables.values())},
    )


def select_user_rows(
    df: DataFrame, name: str, username: str | None, columns: Sequence[str] | None
) -> DataFrame:
    """Filter table `name` by `username` and select `columns`, if given. Raise ValueError for an unknown column."""
    available_columns = {column.lower() for column in df.columns}
    required_columns = [*(columns or []), *(["username"] if username else [])]
    missing_columns = [
        column for column in required_columns if column.lower() not in available_columns
    ]
    if missing_columns:
        raise ValueError(
            f"Table {name!r} has no column {', '.join(map(repr, missing_columns))}."
        )
    if username:
        df = df.filter(col("username").cast("string") == lit(username))
    return df.select(*map(quoted, columns)) if columns else df


@dataclass(frozen=True)
class Warehouse:
    """A folder of named Parquet tables, with the same layout as the input folder.

    If `database` is set, every table written is also registered in that catalog database.
    """

    spark: SparkSession
    folder: str
    database: str | None = None

    @property
    def quarantine(self) -> Warehouse:
        """The warehouse for records rejected during a load, stored under the name of their target table."""
        return Warehouse(
            self.spark,
            f"{self.folder}/quarantine",
            self.database and f"{self.database}_quarantine",
        )

    def names(self) -> list[str]:
        """List the names of all tables."""
        entries = files.list_dir(self.spark, self.folder)
        return [
            entry.removesuffix(".parquet")
            for entry in entries
            if entry.endswith(".parquet")
        ]

    def table(self, name: str) -> DataFrame:
        """Read a table. Raise ValueError if it doesn't exist."""
        if not files.exists(self.spark, self._path(name)):
            raise ValueError(f"There is no table {name!r} in {self.folder}.")
        return self.spark.read.parquet(self._path(name))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table's data and schema, and return the updated table."""
        return self._write(name, df, "overwrite")

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the updated table."""
        return self._write(name, self.conformed(name, df), "append")

    def conformed(self, name: str, df: DataFrame) -> DataFrame:
        """Cast `df` to the table's column types, if the table exists, so that its files keep compatible schemas."""
        if name not in self.names():
            return df
        target_types = {
            field.name.lower(): field.dataType for field in self.table(name).schema
        }
        common_columns = (
            column for column in df.columns if column.lower() in target_types
        )
        return df.withColumns(
            {
                column: col(quoted(column)).cast(target_types[column.lower()])
                for column in common_columns
            }
        )

    def sql(self, text: str) -> DataFrame:
        """Run a SQL query that references warehouse tables by name."""
        referenced_tables = [
            name for name in self.names() if name.lower() in text.lower()
        ]
        return run_sql(
            self.spark, text, {name: self.table(name) for name in referenced_tables}
        )

    def fetch_rows(
        self,
        name: str,
        username: str | None = None,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read a table, filtering by `username` and selecting `columns`. Either is ignored if None or empty.

        Both the filter and the projection are pushed down to the Parquet scan. The username is passed
        as a literal and column names are validated against the schema, which prevents SQL injection.
        """
        return select_user_rows(self.table(name), name, username, columns)

    def _path(self, name: str) -> str:
        if not re.fullmatch(r"[\w%][\w.%-]*", name):
            raise ValueError(f"{name!r} is not a table name.")
        return table_path(self.folder, name)

    def _write(self, name: str, df: DataFrame, mode: str) -> DataFrame:
        writer = df.write.format("parquet").mode(mode).option("path", self._path(name))
        if self.database:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)}")
            writer.saveAsTable(f"{quoted(self.database)}.{quoted(name)}")
        else:
            writer.save()
        return self.spark.read.schema(df.schema).parquet(self._path(name))
