"""Parse entries from saved leaderboard HTML pages.

Spark has no HTML functions and real pages are not valid XML, so a small `mapInArrow` parser extracts
the elements of each entry. Text cleanup and default values are handled with Spark expressions.
"""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    regexp_extract,
    substring_index,
)

from solvelake.functions.text import strip_space
from solvelake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Default values for fields whose HTML element is missing.
NOT_AVAILABLE = "N/A"
NO_COUNTRY = "Not specified"
NO_CONTESTS = "0"


@dataclass(frozen=True)
class EntrySelectors:
    """CSS class names and link prefix that identify an entry's elements; these change with the site's design."""

    entry: str = "bg-fill-quaternary"
    rank_box: str = "w-[65px]"
    score_box: str = "min-w-[80px]"
    score: str = "font-medium"
    contests: str = "text-xs"
    profile_link: str = "/u/"


_RAW_FIELDS = ("rank_text", "href", "link_text", "score_text", "title", "contests_text")
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# One match per tag or text node. Comments, declarations and script or style contents are not captured.
_TOKEN = re.compile(
    r"""</(?P<end>[a-z][^\s/>]*)[^>]*>?
      | <(?P<opaque>script|style)(?=[\s/>]).*?(?:</(?P=opaque)\s*>|\Z)
      | <(?P<start>[a-z][^>=]*(?:=\s*(?:"[^"]*"|'[^']*')?[^>=]*)*)>?
      | <!--.*?(?:-->|\Z) | <[!?][^>]*>?
      | (?P<text>.[^<]*)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NUMBERED_CHARACTER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def parse_entries(
    pages: DataFrame,
    selectors: EntrySelectors = EntrySelectors(),
    skipped: Accumulator | None = None,
) -> DataFrame:
    """Parse each page's `html` into one row per entry, keeping the other columns. Supports streaming DataFrames.

    `row_pos` is the entry's 1-based position on the page. `global_rank` is null if the entry has no
    rank element; the other fields fall back to their defaults. Null HTML and error pages produce no
    rows. Pages that fail to parse are logged, counted in `skipped` and dropped.
    """
    pages = pages.filter(col("html").isNotNull())
    schema = pages.drop("html").schema.add("row_pos", "integer")
    for name in _RAW_FIELDS:
        schema.add(name, "string")

    def parse_page(html: pa.StringScalar) -> list[tuple]:
        try:
            return list(
                _extract_entries(
                    html.as_buffer().to_pybytes().decode(errors="replace"), selectors
                )
            )
        except Exception:
            logging.getLogger(__name__).exception(
                "Skipped a page that could not be read"
            )
            if skipped is not None:
                skipped.add(1)
            return []

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = [
                (page_index, row_pos, *fields)
                for page_index, html in enumerate(batch["html"])
                for row_pos, fields in enumerate(parse_page(html), start=1)
            ]
            if entries:
                page_indexes, positions, *field_values = zip(*entries)
                passthrough_cols = (
                    batch.drop_columns(["html"]).take(pa.array(page_indexes)).columns
                )
                entry_cols = [
                    pa.array(positions, pa.int32()),
                    *(pa.array(values, pa.string()) for values in field_values),
                ]
                yield pa.record_batch(
                    [*passthrough_cols, *entry_cols], names=schema.names
                )

    username = substring_index(
        substring_index("href", selectors.profile_link, -1), "/", 1
    )
    contest_count = regexp_extract("contests_text", r"(?U)(?<!\d)(\d++)\s*+contest", 1)
    fields = {
        "global_rank": strip_space("rank_text"),
        "username": coalesce(username, lit(NOT_AVAILABLE)),
        "display_name": coalesce(strip_space("link_text"), lit(NOT_AVAILABLE)),
        "score": coalesce(strip_space("score_text"), lit(NOT_AVAILABLE)),
        "country": coalesce("title", lit(NO_COUNTRY)),
        "contests_attended": coalesce(nullif(contest_count, lit("")), lit(NO_CONTESTS)),
    }
    return (
        pages.mapInArrow(parse_batches, schema).withColumns(fields).drop(*_RAW_FIELDS)
    )


def read_ranked_entries(
    pages: DataFrame,
    selectors: EntrySelectors = EntrySelectors(),
    skipped: Accumulator | None = None,
) -> DataFrame:
    """Return the entries that have a rank element, even if it is empty."""
    return parse_entries(pages, selectors, skipped).filter(
        col("global_rank").isNotNull()
    )


class _Element:
    """An HTML element, with the index ranges of its descendants and text nodes in document order."""

    __slots__ = (
        "tag",
        "attributes",
        "classes",
        "parent",
        "last_child_start",
        "start",
        "end",
        "text_start",
        "text_end",
    )

    def __init__(
        self,
        tag: str,
        attributes: dict[str, str],
        parent: _Element | None,
        start: int,
        text_start: int,
    ):
        self.tag = tag
        self.attributes = attributes
        self.classes = attributes.get("class", "")
        self.parent, self.last_child_start = parent, None
        self.start = start
        self.end = None
        self.text_start = text_start
        self.text_end = None


def _unescape_html(text: str) -> str:
    """Decode HTML character references.

    Decimal references are truncated to eight digits, which is already outside the Unicode range,
    because Python refuses to parse integers with thousands of digits.
    """
    return unescape(_NUMBERED_CHARACTER.sub(r"&#\1", text)) if "&" in text else text


def _parse_start_tag(source: str) -> tuple[str, dict[str, str], bool]:
    """Return a start tag's name, its attributes (keeping the first of any duplicates) and whether it can have content."""
    (tag, *_), *attribute_matches = _ATTRIBUTE.findall(source)
    attributes = {
        name.lower(): _unescape_html("".join(value))
        for name, *value in reversed(attribute_matches)
    }
    is_self_closing = source.endswith("/") and not (
        attribute_matches and attribute_matches[-1][-1].endswith("/")
    )
    return (
        tag.lower(),
        attributes,
        tag.lower() not in _VOID_TAGS and not is_self_closing,
    )


def _outline(html: str) -> tuple[list[_Element], list[str]]:
    """Parse a page into elements and text nodes. End tags also close unclosed descendants; unmatched ones are ignored."""
    elements = []
    text_nodes = []
    tag_cache = {}
    open_tag_counts = defaultdict(int)
    current = _Element("", {}, None, 0, 0)
    for end_tag, raw_text_tag, start_tag, text in _TOKEN.findall(html):
        if start_tag := start_tag or raw_text_tag and f"{raw_text_tag}/":
            tag, attributes, has_content = tag_cache.get(
                start_tag
            ) or tag_cache.setdefault(start_tag, _parse_start_tag(start_tag))
            element = _Element(
                tag, attributes, current, len(elements) + 1, len(text_nodes)
            )
            elements.append(element)
            current.last_child_start = element.start
            if has_content:
                current = element
                open_tag_counts[tag] += 1
            else:
                element.end, element.text_end = element.start, element.text_start
        elif end_tag and open_tag_counts[tag := end_tag.lower()]:
            closed_tag = None
            while closed_tag != tag:
                current.end, current.text_end = len(elements), len(text_nodes)
                closed_tag, current = current.tag, current.parent
                open_tag_counts[closed_tag] -= 1
        elif text:
            text_nodes.append(_unescape_html(text))
    return elements, text_nodes


def _extract_entries(
    html: str, selectors: EntrySelectors
) -> Iterator[tuple[str | None, ...]]:
    """Yield the raw fields of each entry on a page, using the first match within the entry for each field."""
    elements, text_nodes = _outline(html)

    def get_descendants(*containers: _Element) -> list[_Element]:
        return [
            element
            for container in containers
            for element in elements[container.start : container.end]
        ]

    def get_first_text(matches: list[_Element]) -> str | None:
        return (
            "".join(text_nodes[matches[0].text_start : matches[0].text_end])
            if matches
            else None
        )

    for entry in (
        element for element in elements if selectors.entry in element.classes
    ):
        descendants = get_descendants(entry)
        rank_boxes = [
            node for node in (entry, *descendants) if selectors.rank_box in node.classes
        ]
        last_children = (
            node
            for node in get_descendants(*rank_boxes)
            if node.parent.last_child_start == node.start
        )
        ranks = [node for node in last_children if node.tag == "div"]
        links = [
            node
            for node in descendants
            if node.tag == "a"
            and selectors.profile_link in node.attributes.get("href", "")
        ]
        score_boxes = [
            node
            for node in descendants
            if node.tag == "div" and selectors.score_box in node.classes
        ]
        scores, fallback_scores = (
            [
                node
                for node in scope
                if node.tag == "div" and selectors.score in node.classes
            ]
            for scope in (get_descendants(*score_boxes), descendants)
        )
        titles = [
            node.attributes["title"]
            for node in descendants
            if node.tag == "span" and "title" in node.attributes
        ]
        yield (
            get_first_text(ranks),
            links[0].attributes["href"] if links else None,
            get_first_text(links),
            get_first_text(scores or fallback_scores[1:]),
            titles[0] if titles else None,
            get_first_text(
                [
                    node
                    for node in descendants
                    if selectors.contests in node.classes.split()
                ]
            ),
        )
