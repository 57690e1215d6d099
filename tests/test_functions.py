"""Tests for the text, time and JSON column expressions."""

import sys
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql.functions import array_append, dense_rank, expr, size, struct, when

from solvelake.functions import documents, lists, text, times
from tests.support import create_df


def assert_expression_results(spark, data_type: str, cases: dict, expression) -> None:
    result_df = create_df(
        spark, f"x {data_type}", [(value,) for value in cases]
    ).select("x", expression("x"))
    assert dict(result_df.collect()) == cases


def test_whole_number(spark):
    valid = {
        " 7 ": 7,
        "+7": 7,
        "007": 7,
        "\t-0\r\n": 0,
        "\v7\f": 7,
        "0" * 30 + "1": 1,
        "-2147483648": -(2**31),
    }
    invalid = [
        "7.0",
        "1,204",
        "",
        "+",
        "- 1",
        "1e1",
        "٧",
        "\N{NO-BREAK SPACE}7",
        "7\x01",
        "2147483648",
        None,
    ]
    assert_expression_results(
        spark, "string", valid | dict.fromkeys(invalid), text.whole_number
    )
    assert_expression_results(
        spark,
        "string",
        {"2147483648": 2**31, str(2**63): None},
        lambda x: text.whole_number(x, "bigint"),
    )


def test_decimal_number(spark):
    valid = {" 1.5 ": 1.5, "-2E2": -200.0, ".5": 0.5, "1" + "0" * 30: 1e30}
    assert_expression_results(
        spark,
        "string",
        valid | dict.fromkeys(["NaN", "Infinity", "1d", "0x10", ".", "1e"]),
        text.decimal_number,
    )
    assert_expression_results(
        spark,
        "string",
        {"0.0e5": False, "-0": False, "1e-999": True, "0.01": True},
        text.is_nonzero_number,
    )


def test_decimal_sort_key_ties_equal_values_and_distinguishes_large_values(spark):
    ranks = {
        "-1": 1,
        "1e-999999999": 2,
        "7": 3,
        "7.0": 3,
        " +7": 3,
        "1e1": 4,
        "1e20": 5,
        str(10**20 + 1): 6,
        "x": 7,
    }
    window = Window.orderBy(text.decimal_sort_key("x").asc_nulls_last())
    assert_expression_results(
        spark, "string", ranks, lambda _: dense_rank().over(window)
    )


def test_strip_space_trims_unicode_whitespace(spark):
    spaces = "".join(
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and not "\x1c" <= c <= "\x1f"
    )
    zero_width = "\N{ZERO WIDTH SPACE}"
    assert_expression_results(
        spark,
        "string",
        {f"{spaces}a b{spaces}": "a b", zero_width: zero_width, spaces: ""},
        text.strip_space,
    )


def test_time_functions_ignore_session_time_zone(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 500_000)
    assert_expression_results(
        spark, "timestamp_ntz", {dst_gap_time: datetime(2024, 3, 10, 2)}, times.utc_hour
    )
    assert_expression_results(
        spark,
        "timestamp_ntz",
        {dst_gap_time: Decimal("1710037800.5")},
        times.epoch_seconds,
    )
    assert_expression_results(
        spark, "date", {date(2024, 1, 13): 1705104000}, times.midnight_epoch
    )
    epoch_cases = {
        1710037800: dst_gap_time.replace(microsecond=0),
        -1: datetime(1969, 12, 31, 23, 59, 59),
        2**62: None,
    }
    assert_expression_results(spark, "bigint", epoch_cases, times.from_epoch_seconds)


def test_distinct_structs_deduplicates_large_array(spark):
    entries = expr(
        "transform(sequence(1, 200000), n -> struct(nullif(n % 100000, 0) AS a, 'x' AS b))"
    )
    assert (
        spark.range(1)
        .select(size(lists.distinct_structs(array_append(entries, None))))
        .first()[0]
        == 100_000
    )


def test_json_parsing_distinguishes_missing_from_null_and_rejects_trailing_text(spark):
    def extract_value_and_null_flag(column):
        document = documents.parse(column)
        value = documents.value_or_default(
            documents.field(document, "", "struct<n:variant>")["n"], "int", 0
        )
        return when(
            documents.is_complete(document),
            struct(value, documents.is_explicit_null(document, "n")),
        )

    cases = {
        '{"n": 4}': (4, False),
        '{"n": null}': (None, True),
        '{"N": 4}': (0, False),
    }
    assert_expression_results(
        spark,
        "string",
        cases | dict.fromkeys(['{"n": 4} x', '{"n": 4}]', '{"n": 4}, 1', "", None]),
        extract_value_and_null_flag,
    )
