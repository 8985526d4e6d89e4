"""Extraction of table rows from HTML pages.

Spark has no HTML tokenizer, so this step runs in Python on Arrow batches. It only splits a page
into rows and cells; filtering tables and rows is left to Spark expressions.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

HEADING_TAGS = frozenset({"h2", "h3", "caption", "th", "div", "td"})
TABLE_TAGS = ("table", "tr", "td", "th")
SCRIPT_TAGS = frozenset({"script", "style"})
HTML_WHITESPACE = " \t\r\n\N{NO-BREAK SPACE}"

# Used to truncate numeric character references. Eight digits already exceed the maximum code point,
# and thousands of digits would make the parser fail.
_LONG_CHAR_REF_PATTERN = re.compile("&#0*([0-9]{8})[0-9]*")

TABLE_ROWS_TYPE = pa.list_(
    pa.struct(
        {
            "table_no": pa.int32(),
            "table_classes": pa.list_(pa.string()),
            "follows_heading": pa.bool_(),
            "row_no": pa.int32(),
            "cells": pa.list_(pa.string()),
            "href": pa.string(),
        }
    )
)


@dataclass(slots=True)
class _Element:
    """An HTML element that spans the page's text runs from ``start`` to ``end`` (exclusive)."""

    tag: str
    start: int
    end: int | None = None


class _PageParser(HTMLParser):
    """Collects a page's text runs, table rows and candidate headings, implicitly closing unclosed elements."""

    def __init__(self, html: str):
        super().__init__()
        self.rows: list[dict] = []
        self._runs: list[str] = []
        self._pending: list[str] = []
        self._in_script = False
        self._open: list[_Element] = []
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._table = {"table_no": 0}
        self._headings: list[tuple[_Element, int]] = []
        self.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
        self.close()
        self._end_run()

    def text(self, element: _Element) -> str:
        return "".join(self._runs[element.start : element.end])

    def table_after(self, keywords: Sequence[str]) -> int | None:
        """Return the number of the first table that starts after the first heading containing any keyword."""
        titles = (
            (self.text(heading).lower(), next_table)
            for heading, next_table in self._headings
        )
        return next(
            (
                next_table
                for title, next_table in titles
                if any(keyword in title for keyword in keywords)
            ),
            None,
        )

    def parse_html_declaration(self, i):
        """Skip ``<![...]>`` up to the next ``>`` as browsers do; the base class fails on most such declarations."""
        return (
            self.parse_bogus_comment(i)
            if self.rawdata.startswith("<![", i)
            else super().parse_html_declaration(i)
        )

    def handle_data(self, data):
        if not self._in_script:
            self._pending.append(data)

    def handle_starttag(self, tag, attrs):
        self._in_script = tag in SCRIPT_TAGS
        if self._in_script:
            return
        self._end_run()
        if tag in ("td", "th") and self._depths["tr"]:
            self._close_inside("tr")
            cell = self._enter(tag)
            if tag == "td":
                self.rows[-1]["cells"].append(cell)
        elif tag == "tr" and self._depths["table"]:
            self._close_inside("table")
            self._enter(tag)
            self._table["row_no"] += 1
            self.rows.append({**self._table, "cells": []})
        elif tag == "table":
            self._enter(tag)
            classes = (dict(attrs).get("class") or "").split()
            self._table = {
                "table_no": self._table["table_no"] + 1,
                "table_classes": classes,
                "row_no": 0,
            }
        elif (
            tag == "a" and self._depths["tr"] and "href" in (link_attrs := dict(attrs))
        ):
            self.rows[-1].setdefault("href", link_attrs["href"])
        elif tag in HEADING_TAGS:
            self._enter(tag)

    def handle_endtag(self, tag):
        if self._in_script:
            self._in_script = False
            return
        self._end_run()
        if self._depths[tag] and not self._is_fenced_off(tag):
            self._close_inside(tag)
            self._leave()

    def _is_fenced_off(self, tag: str) -> bool:
        """Check whether the open element is outside the current table or cell scope, so its end tag must be ignored."""
        depth = self._depths[tag][-1]
        scope_tags = ("table",) if tag in TABLE_TAGS else TABLE_TAGS
        return depth < len(self._open) - 1 and any(
            self._depths[scope_tag][-1:] > [depth] for scope_tag in scope_tags
        )

    def _end_run(self):
        if self._pending:
            self._runs.append("".join(self._pending).strip(HTML_WHITESPACE))
            self._pending.clear()

    def _enter(self, tag: str) -> _Element:
        element = _Element(tag, len(self._runs))
        # Skip nested headings: the outer heading includes their text, so it always matches first.
        if tag in HEADING_TAGS and (
            not self._headings or self._headings[-1][0].end is not None
        ):
            self._headings.append((element, self._table["table_no"] + 1))
        self._depths[tag].append(len(self._open))
        self._open.append(element)
        return element

    def _leave(self):
        element = self._open.pop()
        element.end = len(self._runs)
        self._depths[element.tag].pop()

    def _close_inside(self, tag: str):
        while self._open[-1].tag != tag:
            self._leave()


def _parse_table_rows(html: str, heading_keywords: Sequence[str]) -> list[dict]:
    parser = _PageParser(html)
    matched_table_no = (
        parser.table_after(heading_keywords) if heading_keywords else None
    )
    for row in parser.rows:
        row["cells"] = [parser.text(cell) for cell in row["cells"]]
        row["follows_heading"] = row["table_no"] == matched_table_no
    return parser.rows


def extract_table_rows(
    html: Column | str, heading_keywords: Sequence[str] = ()
) -> Column:
    """Extract all table rows from an HTML page, in document order.

    Each row has its table number and row number within that table (both 1-based), the table's CSS classes,
    the text of its ``td`` cells and its first link. ``follows_heading`` marks the first table that starts
    after the first heading, cell or ``div`` whose text contains any of the lowercase ``heading_keywords``.
    """

    @F.arrow_udf(from_arrow_type(TABLE_ROWS_TYPE))
    def html_table_rows(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_table_rows(page.as_py() or "", heading_keywords) for page in pages],
            TABLE_ROWS_TYPE,
        )

    return html_table_rows(F.make_valid_utf8(html))
