"""Build the JSON response documents of the API data routes in batch."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    explode,
    get_json_object,
    inline,
    lit,
    nullif,
    regexp_replace,
    replace,
    struct,
    substring_index,
    to_json,
    url_encode,
    when,
)

from solvelake.analytics import views
from solvelake.analytics.answers import RouteVariants, build_response_jobs
from solvelake.analytics.catalogue import DEFAULT_PAGE_SIZE
from solvelake.functions import documents
from solvelake.functions.text import any_of
from solvelake.operators.ranking import max_row_per_key
from solvelake.runtime import run_concurrently, stage
from solvelake.sources.payloads import PAYLOAD_SCHEMAS, declared_field
from solvelake.sources.responses import (
    DOCUMENT_COLUMN,
    ERROR,
    MISSING,
    OK,
    RECENCY_COLUMNS,
    decode,
    payload,
)

# Response handling modes. An OK response is reshaped by a view, unwrapped to its data or passed through unchanged.
# An error response is passed through (HTTP 200), or reduced to its first message (500) or its error list (400).
DATA = "data"
ENVELOPE = "envelope"
FIRST_ERROR = "first error"
ERROR_LIST = "error list"
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


@dataclass(frozen=True)
class Route:
    """An API route: its URL pattern, source response kind, and handling of OK and error responses."""

    name: str
    pattern: str
    kind: str
    on_ok: views.View | str
    on_error: str


def routes(origin: str = views.DEFAULT_ORIGIN) -> list[Route]:
    """Return the 22 data routes with their client-facing URL patterns."""

    def view_route(
        name: str, pattern: str, view: views.View, on_error: str = ENVELOPE
    ) -> Route:
        return Route(name, pattern, view.kind, view, on_error)

    passthrough_route = partial(Route, on_ok=ENVELOPE, on_error=FIRST_ERROR)
    return [
        view_route("profile", "/%s", views.user_profile),
        view_route("badges", "/%s/badges", views.user_badges),
        view_route("solved", "/%s/solved", views.solved_summary),
        view_route("calendar", "/%s/calendar", views.calendar_text),
        view_route("contest", "/%s/contest", views.contest_summary),
        view_route("contest_history", "/%s/contest/history", views.contest_history),
        view_route("submissions", "/%s/submission", views.submission_list),
        view_route("accepted", "/%s/acSubmission", views.accepted_list),
        view_route(
            "full_profile",
            "/userProfile/%s",
            views.View("profile", _full_profile_document),
            FIRST_ERROR,
        ),
        view_route("daily", "/daily?date=%s", views.daily_problem(origin)),
        view_route("problem", "/select?titleSlug=%s", views.problem_detail(origin)),
        view_route("problems", "/problems?%s", views.problem_list, ERROR_LIST),
        Route("languages", "/languageStats?username=%s", "languages", DATA, ENVELOPE),
        Route("trending", "/trendingDiscuss?first=%s", "trending", DATA, ENVELOPE),
        passthrough_route("skills", "/skillStats/%s", "skills"),
        passthrough_route(
            "progress", "/userProfileUserQuestionProgressV2/%s", "progress"
        ),
        passthrough_route(
            "year_calendar", "/userProfileCalendar?username=%s", "year_calendar"
        ),
        passthrough_route("contest_ranking", "/userContestRankingInfo/%s", "contest"),
        passthrough_route("daily_question", "/dailyQuestion?date=%s", "daily"),
        passthrough_route("solution", "/officialSolution?titleSlug=%s", "solution"),
        passthrough_route("topic", "/discussTopic/%s", "topic"),
        passthrough_route("comments", "/discussComments/%s", "comments"),
    ]


def build_route_documents(
    responses: DataFrame, origin: str = views.DEFAULT_ORIGIN
) -> DataFrame:
    """Return one row per route and saved request, with its `url`, `http_status` and JSON `document`.

    Each request uses its latest OK response, falling back to its latest failure. The row includes
    that response's `response_id` and `status`. All routes share one scan and one shuffle.
    """
    candidates = decode(responses.filter(col("kind").isin(*PAYLOAD_SCHEMAS))).select(
        *responses.columns, "status"
    )
    latest_responses = max_row_per_key(
        candidates, ["kind", "request_key"], [col("status") == OK, *RECENCY_COLUMNS]
    )
    return _with_default_urls(
        _documents(latest_responses, origin), responses.filter(col("kind") == "daily")
    )


def compute_route_documents(
    tables: Mapping[str, DataFrame],
    origin: str = views.DEFAULT_ORIGIN,
    variants: RouteVariants = RouteVariants(),
) -> DataFrame:
    """Compute the documents of all routes from the base tables, without using saved responses.

    `request_key` ends with the URL's query options, if any. Response kinds that need a shuffle are
    staged concurrently, because a single plan would be re-optimised after every shuffle. Documents
    for ordinary accounts, most of the output, are recomputed from staged buckets on each read.
    """

    def render(build_responses: Callable[[], DataFrame]) -> DataFrame:
        return _render_computed_documents(build_responses(), origin)

    def render_and_stage(build_responses: Callable[[], DataFrame]) -> DataFrame:
        return stage(render(build_responses), "documents", compression="zstd")

    bucketed_jobs, shuffle_jobs = build_response_jobs(tables, variants)
    jobs = [
        *(partial(render, job) for job in bucketed_jobs),
        *(partial(render_and_stage, job) for job in shuffle_jobs),
    ]
    results = run_concurrently(tables["problems"].sparkSession, *jobs)
    bucketed_dfs = results[: len(bucketed_jobs)]
    staged_df = reduce(DataFrame.union, results[len(bucketed_jobs) :])
    return reduce(
        DataFrame.union,
        [
            *bucketed_dfs,
            _with_default_urls(staged_df, staged_df.filter(col("route") == "daily")),
        ],
    )


def _render_computed_documents(responses: DataFrame, origin: str) -> DataFrame:
    """Render documents for each route whose kind is a column of `responses`. Views read the structs directly."""

    def build_document(route: Route) -> Column:
        data = col(route.kind)
        data_type = responses.schema[route.kind].dataType
        if isinstance(route.on_ok, views.View):
            return _view_document(
                route.on_ok, partial(declared_field, data, data_type, route.kind)
            )
        return to_json(
            data if route.on_ok == DATA else struct(data.alias("data")),
            _KEEP_NULLS_OPTIONS,
        )

    matching_routes = (
        route for route in routes(origin) if route.kind in responses.columns
    )
    route_structs = array(
        *(
            struct(lit(route.name), lit(route.pattern), build_document(route))
            for route in matching_routes
        )
    )
    exploded = responses.select(
        "request_key",
        "options",
        inline(route_structs).alias("route", "pattern", "document"),
    )
    options = nullif(col("options"), lit(""))
    return exploded.select(
        "route",
        concat_ws("?", "request_key", options).alias("request_key"),
        concat_ws("?", _route_url(), options).alias("url"),
        lit(200).alias("http_status"),
        "document",
    )


def _with_default_urls(df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Duplicate the latest daily challenge and the first problem list page under the base URL and an empty key."""
    is_date = col("request_key").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    latest_date = daily_df.filter(is_date).agg(F.max("request_key")).first()[0]
    default_keys = {
        "daily": latest_date,
        "daily_question": latest_date,
        "problems": f"skip=0&limit={DEFAULT_PAGE_SIZE}",
    }
    is_default = any_of(
        (col("route") == route) & (col("request_key") == key)
        for route, key in default_keys.items()
    )
    original_request = struct("request_key", "url")
    default_request = struct(
        lit("").alias("request_key"), substring_index("url", "?", 1).alias("url")
    )
    exploded = df.withColumn(
        "name",
        explode(
            array_compact(array(original_request, when(is_default, default_request)))
        ),
    )
    return exploded.withColumns(
        {"request_key": col("name.request_key"), "url": col("name.url")}
    ).drop("name")


def _documents(responses: DataFrame, origin: str) -> DataFrame:
    """Render one document per response and route of the same kind."""
    status = col("status")
    all_routes = routes(origin)
    # Cast each payload once, into a column named after its kind, so that all views of that kind can reuse it.
    view_kinds = sorted(
        {route.kind for route in all_routes if isinstance(route.on_ok, views.View)}
    )
    parsed = documents.with_document(
        responses, when(col("kind").isin(view_kinds), col("body")), DOCUMENT_COLUMN
    )
    parsed = parsed.withColumns(
        {
            f"{kind}_data": when(col("kind") == kind, payload(kind))
            for kind in view_kinds
        }
    )
    route_structs = (
        when(
            col("kind") == route.kind,
            struct(
                *map(lit, (route.name, route.pattern, route.on_error)),
                _ok_document(route.on_ok).alias("ok"),
            ),
        )
        for route in all_routes
    )
    exploded = parsed.select(
        "*",
        inline(array_compact(array(*route_structs))).alias(
            "route", "pattern", "on_error", "ok_document"
        ),
    )

    on_error = when(status == ERROR, col("on_error"))
    first_message = get_json_object("body", "$.errors[0].message")
    error_message = (
        when(
            status == ERROR,
            coalesce(first_message, lit("The service reported an error.")),
        )
        .when(status == MISSING, "The service didn't answer.")
        .otherwise("The service's answer couldn't be read.")
    )
    http_status = (
        when((status == OK) | (on_error == ENVELOPE), 200)
        .when(on_error == ERROR_LIST, 400)
        .otherwise(500)
    )
    document = (
        when(status == OK, col("ok_document"))
        .when(on_error == ENVELOPE, col("body"))
        .when(on_error == ERROR_LIST, get_json_object("body", "$.errors"))
        .otherwise(to_json(struct(error_message.alias("error"))))
    )
    return exploded.select(
        "route",
        "request_key",
        _route_url().alias("url"),
        "response_id",
        "status",
        http_status.alias("http_status"),
        document.alias("document"),
    )


def _ok_document(on_ok: views.View | str) -> Column:
    if isinstance(on_ok, views.View):
        return _view_document(on_ok, lambda path: col(f"{on_ok.kind}_data.{path}"))
    return get_json_object("body", "$.data") if on_ok == DATA else col("body")


def _view_document(view: views.View, field: views.FieldReader) -> Column:
    return to_json(
        struct(*(column.alias(key) for key, column in view.shape(field).items())),
        _KEEP_NULLS_OPTIONS,
    )


def _full_profile_document(field: views.FieldReader) -> dict[str, Column]:
    """Return the full profile columns, with the calendar as a day-to-count map that serialises to a JSON object."""
    calendar = views.calendar_map(field("matchedUser.submissionCalendar"))
    return {**views.full_profile.shape(field), "submissionCalendar": calendar}


def _route_url() -> Column:
    """Fill `pattern` with the URL-encoded key. Problem list keys are query strings; calendar keys are username/year."""
    encoded_key = replace(url_encode("request_key"), lit("+"), lit("%20"))
    key = (
        when(col("route") == "problems", col("request_key"))
        .when(
            col("route") == "year_calendar",
            regexp_replace(encoded_key, r"%2F(?=[0-9]+\z)", "&year="),
        )
        .otherwise(encoded_key)
    )
    return replace("pattern", lit("%s"), key)
