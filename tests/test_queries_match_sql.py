"""Check that each query with reference DuckDB SQL returns the same columns and rows as that SQL."""

import importlib
import importlib.util

import pytest

from solvelake.plans import all_queries
from tests.support import assert_same_rows, run_duckdb


def _get_reference_sql(query) -> str | None:
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if _get_reference_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    expected_columns, expected_rows = run_duckdb(
        data_dir, _get_reference_sql(QUERIES_WITH_SQL[name])
    )
    result_df = QUERIES_WITH_SQL[name](spark, data_dir)
    assert result_df.columns == expected_columns
    assert_same_rows(result_df, expected_rows)
