"""Tests that compare sketch-based estimates with exact results."""

import math

from solvelake.analytics.audience import estimate_language_reach, reach_sketches
from solvelake.plans import audience, audience_sql
from tests.support import assert_same_rows, create_df, run_duckdb


def assert_estimates_within_tolerance(estimates: dict, exact: dict) -> None:
    assert estimates.keys() == exact.keys()
    errors = [(abs(estimates[key] - count), count) for key, count in exact.items()]
    assert all(error <= max(0.2 * count, 3) for error, count in errors)
    assert sum(error <= max(0.05 * count, 2) for error, count in errors) >= 0.95 * len(
        errors
    )


def test_approx_language_reach_is_within_tolerance(spark, data_dir):
    _, exact = run_duckdb(data_dir, audience_sql.EXACT_LANGUAGE_REACH)
    estimates = audience.approx_language_reach(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    assert_estimates_within_tolerance(
        *({row[:3]: row[3] for row in rows} for rows in (estimates, exact))
    )


def test_approx_active_users_is_within_tolerance(spark, data_dir):
    _, exact = run_duckdb(data_dir, audience_sql.EXACT_ACTIVE_USERS)
    estimates = audience.approx_active_users(spark, data_dir).collect()
    for column_index in (1, 2, 3):
        assert_estimates_within_tolerance(
            *(
                {row[0]: row[column_index] for row in rows}
                for rows in (estimates, exact)
            )
        )


def test_approx_solved_quantiles_are_within_rank_tolerance(spark, data_dir):
    totals_by_country = dict(
        run_duckdb(data_dir, audience_sql.SORTED_TOTALS_BY_COUNTRY)[1]
    )
    rows = audience.approx_solved_quantiles(spark, data_dir).collect()
    assert {row.country: row.users for row in rows} == {
        country: len(totals) for country, totals in totals_by_country.items()
    }
    for country, n, *quantiles in rows:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.01) * n), 1)
            max_rank = math.ceil((probability + 0.01) * n) + 1
            assert value in totals_by_country[country][min_rank - 1 : max_rank]


def test_overlapping_sketches_merge_without_double_counting(spark):
    users_df = spark.range(60_000).selectExpr(
        "string(id) AS username", "'Vale' AS country"
    )
    usage_df = users_df.selectExpr(
        "username", "'Zeb' AS languagename", "1 AS problemssolved"
    )
    sketches = [
        reach_sketches(usage_df.filter(predicate), users_df)
        for predicate in ("int(username) < 40000", "int(username) >= 20000")
    ]
    estimates = estimate_language_reach(sketches[0].union(sketches[1])).collect()
    assert len(estimates) == 4
    assert all(abs(row.approx_users - 60_000) < 1800 for row in estimates)


def test_language_reach_counts_empty_username(spark):
    users_df = create_df(spark, "username string, country string", [("", None)])
    usage_df = create_df(spark, "language_stats", [("",)])
    assert_same_rows(
        estimate_language_reach(reach_sketches(usage_df, users_df)).select(
            "approx_users"
        ),
        [(1,)] * 4,
    )
