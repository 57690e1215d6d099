"""Brute-force Python reference implementations of the jobs that cannot be expressed in SQL."""

from __future__ import annotations

import csv
import io
import json
import re
from collections import defaultdict
from decimal import Decimal
from html.parser import HTMLParser
from statistics import mean
from xml.etree.ElementTree import Element, SubElement

from pandas._libs.parsers import STR_NA_VALUES

USER_FIELDS = [
    "global_rank",
    "username",
    "display_name",
    "score",
    "country",
    "contests_attended",
    "page",
]
SOLVED_COUNT_FIELDS = ["easy", "medium", "hard", "ac_easy", "ac_medium", "ac_hard"]


def parse_int(text: str | None, bits: int = 32) -> int | None:
    if text is None or not re.fullmatch(r"\s*[+-]?\d+\s*", text, re.ASCII):
        return None
    return int(text) if -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1) else None


def parse_decimal(text: str) -> Decimal | None:
    return (
        Decimal(text)
        if re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text, re.ASCII)
        else None
    )


class _HTMLTreeBuilder(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.open = [Element("document")]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.open[-1], tag, {name: value or "" for name, value in reversed(attrs)}
        )
        if tag not in ("img", "br", "meta", "input", "hr", "link"):
            self.open.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.open) if element.tag == tag
        ]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            SubElement(self.open[-1], "#text").text = data


def _find_descendants(
    element: Element, tag: str | None = None, class_substring: str = ""
) -> list[Element]:
    return [
        e
        for e in element.iter(tag)
        if e is not element and class_substring in e.get("class", "")
    ]


def _extract_text(element: Element) -> str:
    return "".join(element.itertext()).strip()


def parse_page_entries(html: str | None) -> list[dict]:
    """Parse all entries on a leaderboard page. Unranked entries have a `global_rank` of None."""
    entries = []
    for row_pos, entry in enumerate(
        _find_descendants(
            _HTMLTreeBuilder(html or "").open[0], None, "bg-fill-quaternary"
        ),
        start=1,
    ):
        last_children = [
            [child for child in e if child.tag != "#text"][-1:] for e in entry.iter()
        ]
        rank_candidates = [
            div
            for container in entry.iter()
            if "w-[65px]" in container.get("class", "")
            for div in _find_descendants(container, "div")
        ]
        ranks = [
            div
            for div in _find_descendants(entry, "div")
            if div in rank_candidates and [div] in last_children
        ]
        links = [a for a in _find_descendants(entry, "a") if "/u/" in a.get("href", "")]
        scores = [
            div
            for container in _find_descendants(entry, "div", "min-w-[80px]")
            for div in _find_descendants(container, "div", "font-medium")
        ]
        scores = scores or _find_descendants(entry, "div", "font-medium")[1:]
        titles = [
            span.get("title")
            for span in _find_descendants(entry, "span")
            if "title" in span.attrib
        ]
        captions = [
            e
            for e in _find_descendants(entry)
            if "text-xs" in e.get("class", "").split()
        ]
        contest_counts = (
            re.findall(r"\d+(?=\s*contest)", _extract_text(captions[0]))
            if captions
            else []
        )
        entries.append(
            {
                "row_pos": row_pos,
                "global_rank": _extract_text(ranks[0]) if ranks else None,
                "username": (
                    links[0].get("href").rpartition("/u/")[2].partition("/")[0]
                    if links
                    else "N/A"
                ),
                "display_name": _extract_text(links[0]) if links else "N/A",
                "score": _extract_text(scores[0]) if scores else "N/A",
                "country": [*titles, "Not specified"][0],
                "contests_attended": [*contest_counts, "0"][0],
            }
        )
    return entries


def parse_ranked_entries(pages: list[dict]) -> list[dict]:
    """Return all ranked entries with their page's columns, ordered by page, capture and row position."""
    sorted_pages = sorted(pages, key=lambda page: (page["page"], page["capture_id"]))
    entries = (
        page | entry
        for page in sorted_pages
        for entry in parse_page_entries(page["html"])
    )
    return [entry for entry in entries if entry["global_rank"] is not None]


def get_first_entry_per_user(pages: list[dict]) -> dict[int, dict[str, dict]]:
    """Return the first ranked entry for each crawl and username."""
    entries_by_crawl = {page["crawl_no"]: {} for page in pages}
    for entry in parse_ranked_entries(pages):
        entries_by_crawl[entry["crawl_no"]].setdefault(entry["username"], entry)
    return entries_by_crawl


def parse_csv_file(content: str | None) -> tuple[list[str], list[dict], int]:
    """Return a CSV file's header, its valid data records and the number of records with too many fields."""
    buffer = io.StringIO(
        (content or "").removeprefix("\N{BYTE ORDER MARK}"), newline=""
    )
    header, *records = [record for record in csv.reader(buffer) if record] or [[]]
    header = [name.lower() for name in header]
    valid_records = [record for record in records if len(record) <= len(header)]
    data_records = [
        record
        for record in valid_records
        if [cell.lower() for cell in record] != header
    ]
    return (
        header,
        [dict(zip(header, map(loaded, record))) for record in data_records],
        len(records) - len(valid_records),
    )


def loaded(cell: object) -> str | None:
    """Return a value as it would be loaded from CSV: a string, or None for nulls and pandas NA markers."""
    return None if cell is None or str(cell) in STR_NA_VALUES else str(cell)


def get_latest_payloads(responses: list[dict], kind: str) -> dict[str, dict]:
    """Return the `data` payload of the latest successful response for each request key."""
    payloads = {}
    for response in sorted(
        responses, key=lambda row: (row["fetched_at"], row["response_id"])
    ):
        if response["kind"] == kind and status(response["body"]) == "ok":
            payloads[response["request_key"]] = json.loads(response["body"])["data"]
    return payloads


def status(body: str | None) -> str:
    if body is None:
        return "missing"
    try:
        envelope = json.loads(body)
    except ValueError:
        return "malformed"
    if isinstance(envelope, dict) and envelope.get("errors") is not None:
        return "error"
    return (
        "ok"
        if isinstance(envelope, dict) and isinstance(envelope.get("data"), dict)
        else "malformed"
    )


def compute_expected_reports(
    users: list[dict], languages: list[dict], solved_stats: list[dict]
) -> list[tuple]:
    """Compute the three reports from loaded string records by enumerating every joined pair of rows."""
    countries_by_user = defaultdict(list)
    for user in users:
        if user.get("username") is not None:
            countries_by_user[user["username"]].append(user.get("country"))
    users_by_group = defaultdict(set)
    counts_by_country = defaultdict(list)
    for row in languages:
        users_by_group["popular_languages", None, row.get("languagename")].add(
            row.get("username")
        )
        for country in countries_by_user[row.get("username")]:
            users_by_group[
                "languages_by_country", country, row.get("languagename")
            ].add(row["username"])
    for row in solved_stats:
        for country in countries_by_user[row.get("username")]:
            counts_by_country[country].append(
                [parse_int(row.get(name)) for name in SOLVED_COUNT_FIELDS]
            )

    def average_totals(count_rows: list[list]) -> float | None:
        totals = [sum(counts) for counts in count_rows if None not in counts]
        return float(mean(totals)) if totals else None

    return [
        (*key, len(usernames - {None}), None, None)
        for key, usernames in users_by_group.items()
    ] + [
        (
            "avg_solved_by_country",
            country,
            None,
            None,
            average_totals([r[:3] for r in rows]),
            average_totals([r[3:] for r in rows]),
        )
        for country, rows in counts_by_country.items()
    ]
