"""Data rows of an HTML table, extracted on the executors.

Spark has no HTML parser, so this is the one place where a Python helper runs
per page: ``mapInArrow`` streams pages to Python workers in Arrow batches and
the standard library's ``html.parser`` walks each page.  Rows leave a worker as
soon as a few pages are read, so its memory doesn't grow with the number of
pages.  The helper is small; all further work (field selection, clean-up, joins) is done with Spark
expressions on its output.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Ship this module's code with the task, so Python workers need not have the
# package installed (only the standard library and pyarrow).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROW_SCHEMA = "fetch_id bigint, row_pos int, cells array<string>"
#: Characters of page text after which the rows found so far are passed on.
PIECE_CHARS = 1 << 20


class _TableRows(HTMLParser):
    """Collect the cell texts of the data rows of one table.

    Finds the first ``table`` whose ``id`` is exactly ``table_id``, its first
    ``tbody``, and each ``tr`` directly in it whose ``class`` has the token
    ``row_class``.  A cell's text joins the text of nested elements in
    document order; character references are decoded by the parser.  Nested
    tables inside a cell contribute text but not rows.
    """

    def __init__(self, table_id: str, row_class: str):
        super().__init__(convert_charrefs=True)
        self.table_id = table_id
        self.row_class = row_class
        self.rows: list[list[str]] = []
        self.table_depth = 0  # depth of open tables, counted from the target table (1 = target)
        self.done = False
        self.in_tbody = False
        self.tbody_seen = False
        self.row: list[str] | None = None
        self.cell: list[str] | None = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            if self.table_depth:
                self.table_depth += 1
            elif dict(attrs).get("id") == self.table_id:
                self.table_depth = 1
            return
        if self.table_depth != 1:
            return
        if tag == "tbody" and not self.tbody_seen:
            self.in_tbody = True
            self.tbody_seen = True
        elif tag == "tr" and self.in_tbody:
            self._close_row()
            classes = (dict(attrs).get("class") or "").split()
            self.row = [] if self.row_class in classes else None
        elif tag in ("td", "th") and self.row is not None:
            self._close_cell()
            if tag == "td":
                self.cell = []

    def handle_endtag(self, tag):
        if self.done or not self.table_depth:
            return
        if tag == "table":
            self.table_depth -= 1
            if self.table_depth == 0:
                self._close_row()
                self.done = True
            return
        if self.table_depth != 1:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()
        elif tag == "tbody" and self.in_tbody:
            self._close_row()
            self.in_tbody = False

    def handle_data(self, data):
        if self.cell is not None:
            self.cell.append(data)

    def _close_cell(self):
        if self.cell is not None and self.row is not None:
            self.row.append("".join(self.cell).strip())
        self.cell = None

    def _close_row(self):
        self._close_cell()
        if self.row is not None:
            self.rows.append(self.row)
        self.row = None


def table_rows(html: str | None, table_id: str = "tbl-datatable", row_class: str = "data-row") -> list[list[str]]:
    """Cell texts of each data row of the table; no rows when the table or its body is missing."""
    if not html:
        return []
    parser = _TableRows(table_id, row_class)
    parser.feed(html)
    parser.close()
    if parser.table_depth:
        parser._close_row()
    return parser.rows


def page_batches(batches: Iterator[pa.RecordBatch], html: str, piece_chars: int = PIECE_CHARS) -> Iterator[pa.RecordBatch]:
    """The data rows of each page, with the page's other columns; the first of these stays first.

    No more than ``piece_chars`` of text and one page are held as rows at once.
    """
    for batch in batches:
        pages = batch.column(html)
        first, *kept = (name for name in batch.schema.names if name != html)
        at, positions, cells, chars = [], [], [], 0
        for i in range(batch.num_rows):
            text = pages[i].as_py() or ""
            rows = table_rows(text)
            at += [i] * len(rows)
            positions += range(len(rows))
            cells += rows
            chars += len(text)
            if cells and (chars >= piece_chars or i == batch.num_rows - 1):
                of_page = {name: batch.column(name).take(pa.array(at)) for name in (first, *kept)}
                found = {"row_pos": pa.array(positions, pa.int32()), "cells": pa.array(cells, pa.list_(pa.string()))}
                yield pa.RecordBatch.from_pydict({first: of_page.pop(first), **found, **of_page})
                at, positions, cells, chars = [], [], [], 0


def html_table_rows(pages: DataFrame, key: str = "fetch_id", html: str = "html", keep: Sequence[str] = ()) -> DataFrame:
    """One row per data row of each page: ``(fetch_id, row_pos, cells)`` and the page's ``keep`` columns.

    Only these columns and the page text go to Python; pages are whole, never cut.
    """
    kept = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in keep)
    sent = pages.select(F.col(key).cast("bigint").alias("fetch_id"), *keep, html)
    return sent.mapInArrow(lambda batches: page_batches(batches, html), f"{ROW_SCHEMA}, {kept}" if kept else ROW_SCHEMA)
