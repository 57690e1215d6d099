"""Tests for CSV reading and the load job. The truncated and malformed files are synthetic."""

import csv
import io
from collections import defaultdict
from itertools import permutations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from solvelake.plans import ingest, reports
from solvelake.sources import csv_files
from solvelake.sources.csv_files import read_csv_folder, read_written_csv, write_csv
from tests.brute_force import (
    parse_csv_file,
    parse_decimal,
    compute_expected_reports,
    parse_int,
)
from tests.support import assert_same_rows, create_df, measured_work, read_rows


def read_dataset_files(data_dir: str, dataset: str) -> dict[int, list[dict]]:
    files = read_rows(data_dir, "csv_files")
    return {
        file["file_id"]: parse_csv_file(file["content"])[1]
        for file in files
        if file["dataset"] == dataset
    }


def infer_narrowest_type(cells: list[str]) -> str:
    type_checks = {
        "boolean": lambda cell: cell.lower() in ("true", "false"),
        "bigint": lambda cell: parse_int(cell, 64) is not None,
        "double": lambda cell: parse_decimal(cell) is not None,
    }
    return next(
        (
            name
            for name, is_valid in type_checks.items()
            if cells and all(map(is_valid, cells))
        ),
        "string",
    )


def is_truthy(cell: str | None, file_type: str) -> bool:
    if cell is None or file_type == "string":
        return True
    return (
        cell.lower() == "true" if file_type == "boolean" else parse_decimal(cell) != 0
    )


def test_load_with_schema_inference(spark, data_dir):
    columns = defaultdict(set)
    records = defaultdict(list)
    for file in read_rows(data_dir, "csv_files"):
        header, valid_rows, _ = parse_csv_file(file["content"])
        columns[file["dataset"]].update(header)
        records[file["dataset"]] += valid_rows
    expected = []
    for dataset, rows in records.items():
        for name in columns[dataset]:
            cells = [row[name] for row in rows if row.get(name) is not None]
            dtype, null_count = (
                ("boolean", 0)
                if name == "is_accepted"
                else (infer_narrowest_type(cells), len(rows) - len(cells))
            )
            expected.append((dataset, name, dtype, len(rows), null_count))
    assert_same_rows(ingest.load_csv_inferred(spark, data_dir), expected)


def test_csv_to_reports(spark, data_dir):
    tables = [
        sum(read_dataset_files(data_dir, name).values(), [])
        for name in ("users", "language_stats", "solved_stats")
    ]
    assert_same_rows(
        reports.csv_to_reports(spark, data_dir), compute_expected_reports(*tables)
    )


def test_small_files_are_coalesced_and_large_file_is_split(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "20000"})
    num_files = 16 * spark.sparkContext.defaultParallelism
    for i in range(num_files):
        (tmp_path / f"{i}.csv").write_text(f'\nb,a\n"two\nlines",{i}\n,\n,')
    (tmp_path / "big.csv").write_text("a,b\n" + f"0,{'x' * 97}\n" * 3000)
    (tmp_path / "empty.csv").touch()
    folder = read_csv_folder(spark, str(tmp_path))
    partition_sizes = [
        count
        for _, count in folder.records.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) <= num_files / 16 + 16 and max(partition_sizes) < 300
    expected = [
        *((str(n), "two\nlines") for n in range(num_files)),
        *[(None, None)] * 2 * num_files,
        *[("0", "x" * 97)] * 3000,
    ]
    assert_same_rows(
        folder.records.select(folder.cell("a"), folder.cell("b")), expected
    )


def test_large_file_without_multiline_records_is_split(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    lines = [
        "\N{BYTE ORDER MARK}\r\n",
        "A,b\r\n",
        *(f'{n},"x,{n}"\r\n\r\n' for n in range(1000)),
        "1,2,3\n",
        "tail",
    ]
    (tmp_path / "big.csv").write_text("".join(lines), encoding="utf-8", newline="")
    folder = read_csv_folder(spark, str(tmp_path))
    assert folder.records.rdd.getNumPartitions() > 4
    expected = [*((str(n), f"x,{n}") for n in range(1000)), ("tail", None)]
    assert_same_rows(
        folder.records.select(folder.cell("a"), folder.cell("b")), expected
    )
    assert_same_rows(folder.overlong.select("record"), [("1,2,3",)])


def test_large_file_is_split_when_another_file_is_multiline(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "20000"})
    (tmp_path / "big.csv").write_text(
        "a,b\n" + "".join(f"{n},plain\n" for n in range(10_000))
    )
    (tmp_path / "small.csv").write_text('a,b\n1,"two\nlines"\n')
    with measured_work(spark) as metrics:
        records_df = read_csv_folder(spark, str(tmp_path)).records
    assert sum(map(sum, metrics.shuffled_per_task)) < 100
    assert (
        max(
            count
            for _, count in records_df.groupBy(spark_partition_id()).count().collect()
        )
        < 3000
    )
    assert records_df.count() == 10_001


def test_parses_multiline_header_and_quoted_carriage_return(spark, tmp_path):
    (tmp_path / "odd.csv").write_text(
        'id,"First\nname",n\r\n1,5" disk,"x\r"\n2,"a""b","y\r"\r\n', newline=""
    )
    folder = read_csv_folder(spark, str(tmp_path))
    assert folder.columns == ["id", "first\nname", "n"]
    df = folder.records.select(*map(folder.cell, folder.columns))
    assert_same_rows(df, [("1", '5" disk', "x\r"), ("2", 'a"b', "y\r")])


def test_multiline_records_can_span_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "400"})
    rng = Random(4)
    cells = [
        "x",
        " ",
        '5" disk',
        '"\n"',
        '"a\r\n\n,""\n"""',
        '""',
        '"' + "long\n" * 200 + '"',
    ]
    content = "a,b\n" + "".join(
        ",".join(rng.choices(cells, [9] * 6 + [1], k=2)) + "\n" for _ in range(150)
    )
    (tmp_path / "tall.csv").write_text(content, newline="")
    folder = read_csv_folder(spark, str(tmp_path))
    rows = (
        folder.records.orderBy("offset")
        .select(folder.cell("a"), folder.cell("b"))
        .fillna("")
        .collect()
    )
    assert (
        list(map(list, rows)) == list(csv.reader(io.StringIO(content, newline="")))[1:]
    )


def test_column_limit_counts_distinct_names(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "MAX_COLUMNS", 3)
    for header in map(",".join, permutations("abc")):
        (tmp_path / f"{header}.csv").write_text(f"{header}\n1,1,1\n")
    assert read_csv_folder(spark, str(tmp_path)).columns == ["a", "b", "c"]
    (tmp_path / "more.csv").write_text("d\n")
    with pytest.raises(ValueError, match="more than 3 columns"):
        read_csv_folder(spark, str(tmp_path))


@settings(max_examples=2, deadline=None, database=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, rng):
    def random_cell() -> str | None:
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices('a é,"\\\n\r\t#', k=rng.randrange(5)))
        )

    rows = [(random_cell(), random_cell(), str(n)) for n in range(2000)]
    path = str(tmp_path_factory.mktemp("csv"))
    write_csv(create_df(spark, "x string, y string, n string", rows), path)
    assert_same_rows(
        read_written_csv(spark, path, "x string, y string, n string"), rows
    )
    folder = read_csv_folder(spark, path)
    assert_same_rows(
        folder.records.select(*map(folder.cell, "xyn")),
        [(x or None, y or None, n) for x, y, n in rows],
    )
