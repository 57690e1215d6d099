"""DuckDB SQL fragments shared by the `_sql` modules."""

from __future__ import annotations

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"

DISTINCT_SUBMISSIONS = "(SELECT DISTINCT * FROM submissions)"
DISTINCT_COMMENTS = "(SELECT DISTINCT * FROM discuss_comments)"
DISTINCT_CONTEST_RESULTS = "(SELECT DISTINCT * FROM contest_results)"
DIFFICULTIES = "(SELECT unnest(['Easy', 'Medium', 'Hard']) AS difficulty)"
COUNT_COLUMNS = ("easy", "medium", "hard", "ac_easy", "ac_medium", "ac_hard")

RESPONSES = """(
    SELECT *, CASE
        WHEN body IS NULL THEN 'missing'
        WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' THEN 'malformed'
        WHEN json_type(doc, '$.errors') <> 'NULL' THEN 'error'
        WHEN json_type(doc, '$.data') = 'OBJECT' THEN 'ok'
        ELSE 'malformed' END AS status
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM api_responses))"""


def parse_int(expr: str) -> str:
    """Build an expression that parses a string as a 32-bit integer, or returns NULL if it is invalid."""
    return rf"CASE WHEN regexp_full_match({expr}, '[\t-\r ]*[+-]?[0-9]+[\t-\r ]*') THEN TRY_CAST({expr} AS INT) END"


def sum_as_bigint(*exprs: str) -> str:
    """Build an expression that parses strings as integers and sums them as BIGINT."""
    return " + ".join(f"({parse_int(expr)})::BIGINT" for expr in exprs)


def strip_whitespace(expr: str) -> str:
    """Build an expression that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def is_header(*columns: str) -> str:
    """Build a predicate that matches header rows, where every lowercased value equals its column name."""
    return (
        "coalesce("
        + " AND ".join(f"lower({name}) = '{name}'" for name in columns)
        + ", false)"
    )


IS_LANGUAGE_HEADER = is_header("username", "languagename", "problemssolved")
IS_SOLVED_HEADER = is_header("username", *COUNT_COLUMNS)
LANGUAGE_ROWS = f"(SELECT * FROM language_stats WHERE NOT {IS_LANGUAGE_HEADER})"
SOLVED_ROWS = f"(SELECT * FROM solved_stats WHERE NOT {IS_SOLVED_HEADER})"


def ok(kind: str) -> str:
    """Build a subquery for the successful responses of `kind`, with their `data` payload as JSON."""
    return f"(SELECT *, json_extract(doc, '$.data') AS data FROM {RESPONSES} WHERE kind = '{kind}' AND status = 'ok')"


def latest_ok_responses(kind: str) -> str:
    """Build a subquery for the latest successful response of `kind` per request key."""
    return f"""(SELECT * FROM {ok(kind)}
        QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC, response_id DESC) = 1)"""


def at(path: str, schema: object = "VARCHAR", source: str = "data") -> str:
    """Build an expression that casts the JSON value at `path` to `schema`: a type name, or a list or dict of schemas."""
    schema_json = repr(schema).replace("'", '"')
    return f"json_transform(json_extract({source}, '$.{path}'), '{schema_json}')"


def entries(path: str) -> str:
    """Build select expressions that explode a JSON array into one row per `entry`, with its 1-based `entry_no`."""
    array_expr = f"json_extract(data, '$.{path}[*]')"
    return f"unnest({array_expr}) AS entry, generate_subscripts({array_expr}, 1)::INT AS entry_no"


def get_or_default(source: str, key: str, data_type: str, default: str) -> str:
    """Build an expression that reads `key` from a JSON object, or returns `default` if the key is absent."""
    return f"CASE WHEN json_type({source}, '$.{key}') IS NULL THEN {default} ELSE {at(key, data_type, source)} END"


def solved_count_columns(default: str) -> str:
    """Build select expressions that extract the six `COUNT_COLUMNS` from a profile's `data` payload."""
    select_exprs = []
    for name in COUNT_COLUMNS:
        source = "acSubmissionNum" if name.startswith("ac_") else "totalSubmissionNum"
        array_expr = f"json_extract(data, '$.matchedUser.submitStats.{source}[*]')"
        difficulty = name.removeprefix("ac_").title()
        first_match = f"list_filter({array_expr}, lambda e: json_extract_string(e, '$.difficulty') = '{difficulty}')[1]"
        select_exprs.append(
            f"{get_or_default(first_match, 'count', 'INTEGER', default)} AS {name}"
        )
    return ", ".join(select_exprs)


LANGUAGE_LIST_PATH = "matchedUser.languageProblemCount"
LANGUAGE_ENTRY_COLUMNS = f"""{get_or_default("entry", "languageName", "VARCHAR", "'Unknown'")} AS languageName,
    {get_or_default("entry", "problemsSolved", "INTEGER", "0")} AS problemsSolved"""
