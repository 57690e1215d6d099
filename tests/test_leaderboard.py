"""Tests for leaderboard entry parsing and its downstream jobs. All HTML is synthetic."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from solvelake.analytics.fetching import find_crawl_gaps
from solvelake.jobs.merge import CurrentUsers
from solvelake.jobs.scrape import scrape
from solvelake.plans import ingest, merges, reports, streams
from solvelake.runtime import register_pickle_by_value
from solvelake.sources import leaderboard_html
from solvelake.sources.leaderboard_html import EntrySelectors, parse_entries
from solvelake.streaming.leaderboard import LiveLeaderboard
from tests import brute_force
from tests.brute_force import (
    USER_FIELDS,
    parse_decimal,
    get_first_entry_per_user,
    parse_ranked_entries,
    parse_int,
)
from tests.support import assert_same_rows, at, csv_lines, create_df, read_rows

ENTRY_FIELDS = USER_FIELDS[:-1]
VALUE_FIELDS = [name for name in USER_FIELDS if name != "username"]


def entry(rank: str, username: str, display_name: str = "Someone") -> str:
    rank_box = f'<div class="w-[65px]"><div>{rank}</div></div>'
    return f'<div class="bg-fill-quaternary">{rank_box}<a href="/u/{username}/">{display_name}</a></div>'


def select_fields(row: dict, field_names) -> tuple:
    return tuple(row[name] for name in field_names)


def test_parse_entries_extracts_fields_and_applies_defaults(spark):
    complete = """<li class="x dark:bg-fill-quaternary"><b class="w-[65px]"><div><img></div><div> 1&#50;&nbsp;</div></b>
        <div class="font-medium"><a href="/u/old/u/ada/?x">Ada &amp; <i>Co</i></a></div><span title=" A&lt;B "></span>
        <div class="min-w-[80px]"><div class="font-medium">2100</div><p class="text-xs">1,234 contests</p></div></li>"""
    minimal = (
        '<div class="bg-fill-quaternary"><div class="w-[65px]"><div></div></div></div>'
    )
    unranked = '<div class="bg-fill-quaternary"><div class="font-medium">a</div><div class="font-medium">9</div></div>'
    assert_same_rows(
        parse_entries(
            create_df(
                spark,
                "html string",
                [(complete + minimal + unranked,), (None,), ("<h1>Too many requests",)],
            )
        ),
        [
            (1, "12", "ada", "Ada & Co", "2100", " A<B ", "234"),
            (2, "", "N/A", "N/A", "N/A", "Not specified", "0"),
            (3, None, "N/A", "N/A", "9", "Not specified", "0"),
        ],
    )


def test_parse_entries_handles_many_unclosed_and_unmatched_tags(spark):
    html = "<p>" * 100_000 + "</b>" * 100_000 + entry("1", "ada")
    assert_same_rows(
        parse_entries(create_df(spark, "html string", [(html,)])).select("username"),
        [("ada",)],
    )


def test_parse_entries_accepts_custom_selectors(spark):
    html = '<div class="row"><p class="place"><div>3</div></p><a href="/people/ada">Ada</a></div>'
    selectors = EntrySelectors(entry="row", rank_box="place", profile_link="/people/")
    assert parse_entries(create_df(spark, "html string", [(html,)]), selectors).first()[
        :4
    ] == (1, "3", "ada", "Ada")


HTML_FRAGMENTS = [
    *(
        f'<div class="{name}">'
        for name in ["bg-fill-quaternary", "w-[65px]", "min-w-[80px]", "font-medium"]
    ),
    '<div class="a text-xs">',
    *["<div>", "</div>", "</div>", "<div/>"],
    *["<a href=/u/ada/>", "<A HREF='/u/b'>", "</a>", "<span title='>'>", "</span>"],
    *[
        "<br>",
        "</p>",
        "7",
        " ",
        "&amp;",
        " contests",
        "a < b",
        "<!-- <div> -->",
        "<script>'</div>'</script>",
    ],
]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_parse_entries_matches_reference_parser_on_malformed_html(spark, rng):
    pages = [
        HTML_FRAGMENTS[0] + "".join(rng.choices(HTML_FRAGMENTS, k=rng.randrange(60)))
        for _ in range(300)
    ]
    expected = [
        (n, *record.values())
        for n, html in enumerate(pages)
        for record in brute_force.parse_page_entries(html)
    ]
    assert_same_rows(
        parse_entries(create_df(spark, "n int, html string", enumerate(pages))),
        expected,
    )


def test_leaderboard_extract(spark, data_dir):
    entries = parse_ranked_entries(read_rows(data_dir, "leaderboard_pages"))
    expected = [
        select_fields(record, ["capture_id", "row_pos", "page", *ENTRY_FIELDS])
        for record in entries
    ]
    assert_same_rows(ingest.leaderboard_extract(spark, data_dir), expected)


def test_leaderboard_to_users(spark, data_dir):
    def rank_sort_key(user: dict) -> tuple:
        rank = parse_decimal(user["global_rank"])
        return rank is None, rank or 0, user["username"]

    expected = [
        (crawl_no, position, *select_fields(user, USER_FIELDS))
        for crawl_no, users in get_first_entry_per_user(
            read_rows(data_dir, "leaderboard_pages")
        ).items()
        for position, user in enumerate(
            sorted(users.values(), key=rank_sort_key), start=1
        )
    ]
    assert_same_rows(ingest.leaderboard_to_users(spark, data_dir), expected)


def test_ingest_counts(spark, data_dir):
    pages = read_rows(data_dir, "leaderboard_pages")
    parsed_counts = Counter(
        record["capture_id"] for record in parse_ranked_entries(pages)
    )
    deduped_counts = Counter(
        user["capture_id"]
        for users in get_first_entry_per_user(pages).values()
        for user in users.values()
    )
    expected = [
        (
            capture_id,
            crawl_no,
            page,
            len(brute_force.parse_page_entries(html)),
            parsed_counts[capture_id],
            deduped_counts[capture_id],
        )
        for capture_id, crawl_no, page, _, html in map(dict.values, pages)
    ]
    assert_same_rows(ingest.ingest_counts(spark, data_dir), expected)


def test_crawl_gaps(spark, data_dir):
    pages = read_rows(data_dir, "leaderboard_pages")
    parsed_pages = {
        (record["crawl_no"], record["page"]) for record in parse_ranked_entries(pages)
    }
    all_pages = {
        (capture["crawl_no"], page + 1)
        for capture in pages
        for page in range(capture["page"])
    }
    gaps = ingest.crawl_gaps(spark, data_dir).collect()
    gap_pages = [
        (crawl_no, page)
        for crawl_no, first, last in gaps
        for page in range(first, last + 1)
    ]
    assert sorted(gap_pages) == sorted(all_pages - parsed_pages)


def test_consecutive_failed_pages_merge_into_one_gap(spark):
    html = {
        2: entry("1", "ada"),
        3: None,
        4: "<h1>Too many requests</h1>",
        6: entry("2", "bob"),
        7: None,
    }
    pages = [(page, 1, page, at(), text) for page, text in html.items()] + [
        (9, 1, 6, at(), None),
        (10, 2, 3, at()),
    ]
    gaps_df = find_crawl_gaps(create_df(spark, "leaderboard_pages", pages))
    assert_same_rows(gaps_df, [(1, 1, 1), (1, 3, 5), (1, 7, 7), (2, 1, 3)])


def test_oversized_character_reference_does_not_fail_batch_or_streaming(
    spark, tmp_path
):
    display_name = (
        f'<span title="&#{"9" * 5000};">&#{"9" * 5000};&#{"0" * 5000}65;</span>'
    )
    html = [entry("1", "ada"), entry("2", "bob", display_name)]
    pages_df = create_df(
        spark,
        "leaderboard_pages",
        [(n, 1, n, at(), text) for n, text in enumerate(html, start=1)],
    )
    streamed_df = LiveLeaderboard(spark, str(tmp_path / "live"), 1).backfill(
        pages_df, str(tmp_path / "landing"), 1
    )
    for users_df in (scrape(pages_df, str(tmp_path / "users")).users, streamed_df):
        assert_same_rows(
            users_df.select("username", "display_name"),
            [("ada", "Someone"), ("bob", "\ufffdA")],
        )


def test_unparseable_page_is_skipped_and_counted(spark, tmp_path, monkeypatch):
    original_outline = leaderboard_html._outline
    monkeypatch.setattr(
        leaderboard_html,
        "_outline",
        lambda html: original_outline(None if "bob" in html else html),
    )
    register_pickle_by_value(__name__)
    pages = [
        (n, 1, n, at(), entry("1", name))
        for n, name in enumerate(["ada", "bob"], start=1)
    ]
    result = scrape(create_df(spark, "leaderboard_pages", pages), str(tmp_path))
    assert (result.saved, result.skipped_pages) == (1, 1)


def test_rank_movement(spark, data_dir):
    crawls = get_first_entry_per_user(read_rows(data_dir, "leaderboard_pages"))
    old, new = [{}, {}, *(crawls[crawl_no] for crawl_no in sorted(crawls))][-2:]
    expected = []
    for name in (old.keys() | new.keys()) - {"N/A"}:
        old_rank, new_rank, *scores = (
            parse_int(c.get(name, {}).get(f))
            for f in ("global_rank", "score")
            for c in (old, new)
        )
        if name not in old or name not in new:
            movement = "entered" if name in new else "left"
        elif old_rank is None or new_rank is None:
            movement = "unknown"
        else:
            movement = (
                "same"
                if old_rank == new_rank
                else "up" if new_rank < old_rank else "down"
            )
        expected.append((name, old_rank, new_rank, *scores, movement))
    assert_same_rows(reports.rank_movement(spark, data_dir), expected)


def test_users_upsert(spark, data_dir):
    rows = sorted(read_rows(data_dir, "ranked_users"), key=lambda row: row["line_no"])
    existing = {
        (row["username"] or "").strip(): (
            *select_fields(row, VALUE_FIELDS),
            None,
            "kept",
        )
        for row in rows
    }
    incoming = {}
    for record in sorted(
        parse_ranked_entries(read_rows(data_dir, "leaderboard_pages")),
        key=lambda e: -e["crawl_no"],
    ):
        name = record["username"].strip()
        action = "updated" if name in existing else "inserted"
        incoming.setdefault(
            name, (*select_fields(record, [*VALUE_FIELDS, "crawl_no"]), action)
        )
    expected = [
        (name, *values)
        for name, values in (existing | incoming).items()
        if name not in ("", "N/A")
    ]
    assert_same_rows(merges.users_upsert(spark, data_dir), expected)


def test_stream_leaderboard_users(spark, data_dir):
    pages = read_rows(data_dir, "leaderboard_pages")
    entries = [
        record for record in parse_ranked_entries(pages) if record["username"] != "N/A"
    ]
    entry_counts = Counter(record["username"] for record in entries)
    entries.sort(
        key=lambda record: (
            record["fetched_at"],
            record["capture_id"],
            -record["row_pos"],
        )
    )
    latest = {record["username"]: record for record in entries}
    expected = [
        (
            name,
            *select_fields(record, [*VALUE_FIELDS, "fetched_at"]),
            entry_counts[name],
        )
        for name, record in latest.items()
    ]
    assert_same_rows(streams.stream_leaderboard_users(spark, data_dir), expected)


def test_scrape_writes_each_crawl_in_rank_order(spark, tmp_path, many_partitions):
    pages_df = create_df(
        spark,
        "leaderboard_pages",
        [
            (
                1,
                1,
                1,
                at(),
                entry("10", "ten", 'A, "B"') + entry("x", "odd") + entry("9", "twice"),
            ),
            (2, 1, 2, at(), entry("1", "twice") + entry("2", "two")),
            (3, 1, 3, at(), entry("3", "beyond")),
            (4, 2, 1, at(), "<h1>Too many requests</h1>"),
        ],
    )
    scrape(pages_df, str(tmp_path))
    assert scrape(pages_df, str(tmp_path), first_page=1, last_page=2).saved == 4
    header, *lines = csv_lines(tmp_path / "crawl_no=1")
    assert header == USER_FIELDS
    assert [line[:2] for line in lines] == [
        ["2", "two"],
        ["9", "twice"],
        ["10", "ten"],
        ["x", "odd"],
    ]
    assert lines[2] == ["10", "ten", 'A, "B"', "N/A", "Not specified", "0", "1"]
    assert not (tmp_path / "crawl_no=2").exists()


def test_crawl_merge_is_order_independent_and_idempotent(spark, tmp_path):
    older_df = create_df(
        spark,
        "leaderboard_pages",
        [(1, 1, 1, at(), entry("5", "ada") + entry("6", "bob"))],
    )
    newer_df = create_df(
        spark, "leaderboard_pages", [(2, 2, 1, at(), entry("4", "ada"))]
    )
    roster_df = create_df(
        spark,
        "ranked_users",
        [{"line_no": 1, "username": " cy ", "global_rank": "9", "page": 1}],
    )
    for pages_df in (newer_df, older_df, older_df):
        users = CurrentUsers(spark, str(tmp_path))
        users.seed(roster_df)
        users.merge(pages_df)
    merged_df = users.table.read().select("username", "global_rank", "crawl_no")
    assert_same_rows(merged_df, [("ada", "4", 2), ("bob", "6", 1), ("cy", "9", None)])
