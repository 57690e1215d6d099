"""Read and write folders of CSV files with header rows.

Dialect: comma-delimited; fields containing commas or line breaks are double-quoted, with embedded
quotes doubled; backslash is a literal character; LF or CRLF line endings; optional byte-order mark.
Empty lines are skipped. Each file's first record is its header, and files in the same folder may
have different columns and column order.

Within a single read, Spark's CSV reader supports either splittable input or multiline records, but
not both. Files are therefore read as text lines, which is always splittable, and the few lines that
belong to multiline records are merged afterwards.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    get,
    lag,
    last,
    lead,
    left,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)

from solvelake.operators.joins import lookup
from solvelake.runtime import ScratchSpace, stage
from solvelake.sources.files import escape_glob, qualify_path, touch, write_from_task
from solvelake.sources.tables import count_input_splits
from solvelake.sources.warehouse import table_name

_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Exceeding this many distinct column names means data rows were mistaken for headers.
MAX_COLUMNS = 20_480
_SMALL_SPLITS_PER_TASK = 16

# A quote is only special at the start of a field. Doubled quotes match as adjacent quoted segments.
_QUOTED_PARTS = r'(?:"[^"]*+")*+'
_CELL = rf"({_QUOTED_PARTS}[^,]*+),"
_ENDS_IN_QUOTES = rf'\A(?:{_QUOTED_PARTS}(?!")[^,]*+,)*+{_QUOTED_PARTS}"[^"]*+\z'


@dataclass(frozen=True)
class CsvFolder:
    """A folder's CSV records as strings. Both DataFrames exclude header rows, including repeated ones."""

    columns: list[str]
    """Lowercased column names from the file headers."""
    records: DataFrame
    """Valid records, with their `source_file` and a sortable `offset` within it. Access fields with `cell`."""
    overlong: DataFrame
    """`source_file` and raw `record` of rows with more fields than their header, e.g. from interrupted writes."""

    def cell(self, name: str) -> Column:
        """Return the named column; null where the field is empty or missing from the record or its file."""
        if name not in self.columns:
            return lit(None).cast("string")
        return col(f"_cell{self.columns.index(name)}")


def read_csv_folder(
    spark: SparkSession, folder: str, wanted: Collection[str] = ()
) -> CsvFolder:
    """Read the `wanted` columns (all by default) from a CSV file or from every file under a folder.

    Files are read and parsed only once, into a staged table that backs both returned DataFrames.
    """
    with ScratchSpace(spark, "csv-lines") as scratch:
        records = _read_records(spark, folder, scratch)
        parsed = stage(
            records.withColumn("cells", _parse_fields(col("record"))), "csv-records"
        )
        headers = stage(_extract_headers(parsed, scratch), "csv-headers")
    fields, header = col("cells"), col("header")
    columns = _resolve_column_names(headers, wanted)

    df = _with_header(parsed, headers, columns)
    has_extra_fields = size(fields) > size(header)
    is_header = when(
        lower(fields[0]) == header[0], _lowercase_fields(fields) == header
    ).otherwise(False)
    field_cols = (
        nullif(get(fields, col("places")[i]), lit("")).alias(f"_cell{i}")
        for i in range(len(columns))
    )
    return CsvFolder(
        columns,
        df.filter(~has_extra_fields & ~is_header).select(
            "source_file", "offset", *field_cols
        ),
        df.filter(has_extra_fields).select("source_file", "record"),
    )


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite `path` with UTF-8 CSV and a header row. Nulls are written as empty fields, empty strings as `""`.

    Sort order is preserved across part files when they are read in name order. With `partition_by`,
    only the partitions present in `df` are overwritten (dynamic partition overwrite).
    """
    writer = df.write.mode("overwrite").options(
        header="true", encoding="UTF-8", **_DIALECT
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
    writer.csv(path)


def read_written_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files written by `write_csv`."""
    # With Spark's default nullValue, quoted empty strings would also be read as null.
    options = {
        "header": "true",
        "multiLine": "true",
        "lineSep": "\n",
        "nullValue": "\0",
    }
    return spark.read.schema(schema).options(**options, **_DIALECT).csv(path)


def unpack_inbox(
    csv_files: DataFrame, folder: str, datasets: Sequence[str] = ()
) -> dict[str, str]:
    """Write each inbox row's `content` to a file on the executors and return the folder for each dataset.

    If `datasets` is given, only those are unpacked, and each gets a folder even if it has no files.
    Files are named by `file_id`, which `extract_inbox_file_id` recovers from the path.
    """
    spark = csv_files.sparkSession
    datasets = datasets or [
        row.dataset for row in csv_files.select("dataset").dropna().distinct().collect()
    ]
    folders = {
        dataset: f"{qualify_path(spark, folder)}/{table_name(dataset)}"
        for dataset in sorted(datasets)
    }
    for path in folders.values():
        touch(spark, f"{path}/_FOLDER")

    def write_partition(rows: Iterator[Row]) -> None:
        for dataset, file_id, content in rows:
            write_from_task(f"{folders[dataset]}/{file_id}.csv", content)

    contents = csv_files.filter(col("dataset").isin(*folders) & (col("content") != ""))
    contents.select(
        "dataset", "file_id", col("content").cast("binary")
    ).foreachPartition(write_partition)
    return folders


def extract_inbox_file_id(source_file: Column | str) -> Column:
    """Extract the `file_id` from the path of a file written by `unpack_inbox`."""
    return substring_index(substring_index(source_file, "/", -1), ".", 1).cast("bigint")


def _read_records(spark: SparkSession, folder: str, scratch: ScratchSpace) -> DataFrame:
    """Read every non-empty `record`, without its line terminator, along with its `source_file` and `offset`."""
    line = col("value")
    has_quote = line.contains('"')
    quote_metrics = Observation()
    lines = _read_lines(spark, folder).select(
        col("file_path").alias("source_file"),
        col("file_block_start").alias("split"),
        monotonically_increasing_id().alias("line_id"),
        line.alias("record"),
        (has_quote & line.rlike(_ENDS_IN_QUOTES)).alias("opens"),
        (has_quote & ~concat(lit('"'), line).rlike(_ENDS_IN_QUOTES)).alias("closes"),
    )
    lines = scratch.stage(
        lines.observe(quote_metrics, count_if("opens").alias("openings")), "lines"
    )
    records = lines.withColumn("offset", struct("split", "line_id"))
    if quote_metrics.get["openings"]:
        line_groups = scratch.stage(_group_multiline_records(lines), "tied-lines")
        sorted_lines = sort_array(collect_list(struct("offset", "record")))
        merged = records.join(line_groups, "line_id").groupBy(
            "source_file", "first_line"
        )
        merged = merged.agg(
            F.min("offset").alias("offset"),
            array_join(sorted_lines["record"], "\n").alias("record"),
        )
        records = records.join(line_groups, "line_id", "left_anti").unionByName(
            merged, allowMissingColumns=True
        )
    text = col("record")
    text = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    return records.select("source_file", "offset", text.alias("record")).filter(
        col("record") != ""
    )


def _read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `file_path`, `file_block_start` and `value` of every line, coalescing small files.

    Spark adds a fixed open cost to each file's size, so splits of small files are nearly empty, yet
    each needs a task and writes a staged file. Files are coalesced only if they are small enough
    that a merged partition holds at most one full split of data. Larger files keep their splits.
    """
    text_df = spark.read.text(
        escape_glob(folder), lineSep="\n", recursiveFileLookup=True
    )
    open_cost = spark._jsparkSession.sessionState().conf().filesOpenCostInBytes()
    is_small = col("_metadata.file_size") < open_cost // _SMALL_SPLITS_PER_TASK
    columns = ["_metadata.file_path", "_metadata.file_block_start", "value"]
    small_df = text_df.filter(is_small).select(columns)
    large_df = text_df.filter(~is_small).select(columns)
    num_partitions = max(
        ceil(count_input_splits(small_df) / _SMALL_SPLITS_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    return large_df.union(small_df.coalesce(num_partitions))


def _group_multiline_records(lines: DataFrame) -> DataFrame:
    """Map each `line_id` in a multiline record to that record's `first_line`.

    `opens` is true if a line that starts outside quotes would end inside them; `closes` is true if
    a line that starts inside quotes would end outside them. The window functions process only these
    lines, plus a sentinel row before each split, in file order.
    """
    splits = lines.groupBy("source_file", "split")
    sentinels = splits.agg(
        (F.min("line_id") - 1).alias("line_id"), F.max("line_id").alias("last_line")
    )
    transitions = (
        lines.filter("opens OR closes")
        .drop("record")
        .unionByName(sentinels, allowMissingColumns=True)
    )
    file_window = Window.partitionBy("source_file").orderBy("split", "line_id")
    split_window = Window.partitionBy("source_file", "split").orderBy("line_id")

    # A line with both flags toggles the quote state. A line with only one flag sets it directly.
    transitions = transitions.withColumn(
        "flips", count_if(col("opens") & col("closes")).over(file_window)
    )
    base_state = when(
        col("opens") != col("closes"), col("opens").cast("int") + col("flips")
    )
    quote_state = coalesce(
        last(base_state, ignorenulls=True).over(file_window), lit(0)
    ) + col("flips")
    transitions = transitions.withColumn("in_quotes", quote_state % 2 == 1)
    transitions = transitions.withColumn(
        "goes_on", lag("in_quotes", default=False).over(file_window)
    )
    line_ranges = transitions.select(
        "in_quotes",
        last(when(~col("goes_on"), col("line_id")), ignorenulls=True)
        .over(file_window)
        .alias("first_line"),
        (col("line_id") + col("goes_on").cast("int")).alias("start"),
        coalesce(
            lead("line_id").over(split_window), F.max("last_line").over(split_window)
        ).alias("stop"),
    )
    line_ranges = line_ranges.filter("in_quotes AND start <= stop")
    return line_ranges.select(
        "first_line", explode(sequence("start", "stop")).alias("line_id")
    )


def _parse_fields(record: Column) -> Column:
    """Split a record into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        inner = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"') & field.endswith('"'), inner).otherwise(field)

    unquoted_fields = transform(
        regexp_extract_all(concat(record, lit(",")), lit(_CELL)), unquote
    )
    return when(record.contains('"'), unquoted_fields).otherwise(split(record, ","))


def _lowercase_fields(fields: Column) -> Column:
    return transform(fields, lambda field: lower(field))


def _extract_headers(records: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the `header` of each `source_file`: the lowercased fields of its first record.

    Spark uses a sort-based aggregate to select a string per group, but not to select a number. To
    keep the sort small, records are first filtered to those whose hash matches a split's first record.
    """
    hashed = records.withColumn("hash", xxhash64("record"))
    first_hashes = hashed.groupBy("source_file", "offset.split").agg(
        min_by("hash", "offset.line_id").alias("hash")
    )
    candidates = hashed.join(
        scratch.stage(first_hashes.select("hash").distinct(), "first-records"),
        "hash",
        "left_semi",
    )
    return candidates.groupBy("source_file").agg(
        _lowercase_fields(min_by("cells", "offset")).alias("header")
    )


def _with_header(
    records: DataFrame, headers: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add each record's `header`, and the positions of `columns` in that header as `places`.

    Only files whose header differs from the most common one are joined. A lookup table of all files
    would be too large to broadcast, forcing a shuffle on every pass over the records.
    """

    def get_positions(header: Column) -> Column:
        return array(
            *((array_position(header, name) - 1).cast("int") for name in columns)
        )

    header = col("header")
    header_counts = headers.filter(size(header) <= MAX_COLUMNS).groupBy(header).count()
    most_common = header_counts.orderBy(desc("count"), header).first()
    default_header = lit(most_common.header if most_common else []).cast(
        "array<string>"
    )
    header_overrides = stage(
        headers.filter(header != default_header), "csv-unusual-headers"
    )
    df = lookup(
        records,
        header_overrides.withColumn("places", get_positions(header)),
        ["source_file"],
    )
    return df.withColumns(
        {
            "header": coalesce(header, default_header),
            "places": coalesce("places", get_positions(default_header)),
        }
    )


def _resolve_column_names(headers: DataFrame, wanted: Collection[str]) -> list[str]:
    """Return the distinct header names, limited to `wanted` if given, ordered by their earliest position."""
    names_df = headers.select(posexplode("header").alias("place", "name"))
    if wanted:
        names_df = names_df.filter(col("name").isin(*wanted))
    name_rows = (
        names_df.groupBy("name")
        .agg(F.min("place").alias("place"))
        .orderBy("place", "name")
        .take(MAX_COLUMNS + 1)
    )
    if len(name_rows) > MAX_COLUMNS:
        raise ValueError(
            f"The files name more than {MAX_COLUMNS} columns between them. Do they all have a header?"
        )
    return [row.name for row in name_rows]
