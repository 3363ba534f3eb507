"""Flight-tracker pages: table rows, history documents and derived views."""

from __future__ import annotations

import html
import os
import re

from pyspark.sql import functions as F

from skyledger.plans import tracker
from skyledger.sources.html import table_rows


def brute_force_rows(page: str) -> list[list[str]]:
    """Regex extraction for regular pages (no nested tables), used as an independent check."""
    m = re.search(r'<table[^>]*\bid="tbl-datatable"[^>]*>(.*?)</table>', page, re.S)
    if not m:
        return []
    body = re.search(r"<tbody[^>]*>(.*?)</tbody>", m.group(1), re.S)
    if not body:
        return []
    out = []
    for attrs, inner in re.findall(r"<tr([^>]*)>(.*?)</tr>", body.group(1), re.S):
        cls = re.search(r'class="([^"]*)"', attrs)
        if not cls or "data-row" not in cls.group(1).split():
            continue
        cells = re.findall(r"<td[^>]*>(.*?)</td>", inner, re.S)
        out.append([html.unescape(re.sub(r"<[^>]+>", "", c)).strip() for c in cells])
    return out


def test_rows_match_brute_force_on_landed_pages(spark, sf_dir):
    pages = spark.read.parquet(os.path.join(sf_dir, "tracker_pages.parquet")).select("fetch_id", "html").collect()
    want = {(p.fetch_id, i): row for p in pages for i, row in enumerate(brute_force_rows(p.html))}
    got = {(r.fetch_id, r.row_pos): list(r.cells) for r in tracker.html_table_rows_job(spark, sf_dir).collect()}
    assert got == want


def test_odd_pages(spark, data_root):
    odd = os.path.join(data_root, "odd")
    pages = spark.read.parquet(os.path.join(odd, "tracker_pages.parquet")).select("fetch_id", "html").collect()
    want = {(p.fetch_id, i): row for p in pages for i, row in enumerate(brute_force_rows(p.html))}
    got = {(r.fetch_id, r.row_pos): list(r.cells) for r in tracker.html_table_rows_job(spark, odd).collect()}
    assert got == want


def test_table_edge_cases():
    # Pages made up for the test.
    page = (
        '<table id="tbl-datatable-old"><tbody><tr class="data-row"><td>wrong</td></tr></tbody></table>'
        '<table id="tbl-datatable"><thead><tr class="data-row"><td>head</td></tr></thead><tbody>'
        '<tr class="live data-row"><td> a <b>x</b>&amp;y </td><td>\n&mdash;\xa0</td></tr>'
        '<tr class="data-rowx"><td>no</td></tr>'
        '<tr class="ad"><td>ad</td></tr>'
        '<tr class="data-row"><td>in<table><tr class="data-row"><td>ner</td></tr></table></td><td>B (<a>CCC</a>)</td></tr>'
        "</tbody><tbody><tr class=\"data-row\"><td>second body</td></tr></tbody></table>"
    )
    assert table_rows(page) == [["a x&y", "—"], ["inner", "B (CCC)"]]
    assert table_rows("<html><body>no table</body></html>") == []
    assert table_rows('<table id="tbl-datatable"><tr class="data-row"><td>x</td></tr></table>') == []
    assert table_rows(None) == []


def test_history_fields(spark):
    cells = ["", "", " 28 May 2025 ", "Alpha (AAA)", "A (b) (BBB)", "A320", "1:10", "10:00", "10:20", "11:15", "", "Landed 11:30"]
    row = "".join(f"<td>{c}</td>" for c in cells)
    short = "".join(f"<td>{c}</td>" for c in cells[:11])
    page = f'<table id="tbl-datatable"><tbody><tr class="data-row">{row}</tr><tr class="data-row">{short}</tr></tbody></table>'
    df = spark.createDataFrame([(1, " zz101 ", page)], "fetch_id long, flight_number string, html string").withColumn(
        "fetched_at", F.current_timestamp()
    )
    rows = tracker.history_rows(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.flight_number, r.date, r["from"], r["to"], r.aircraft, r.std, r.atd, r.status) == (
        "ZZ101", "28 May 2025", "AAA", "BBB", "A320", "10:00", "10:20", "Landed 11:30"
    )


def test_departure_delay_wraps_midnight(spark):
    from skyledger.functions.time import clock_minutes, wrapped_minutes

    df = spark.createDataFrame([("23:50", "00:05"), ("10:00", "9:55"), ("10:00", "—")], "std string, atd string")
    got = [r[0] for r in df.select(wrapped_minutes(clock_minutes("atd") - clock_minutes("std"))).collect()]
    assert got == [15, -5, None]


def test_history_load_counts_and_latest(spark, sf_dir, tmp_store):
    loaded = tracker.tracker_history_load(spark, sf_dir, store_dir=tmp_store)
    rows = tracker.html_table_rows_job(spark, sf_dir).filter(F.size("cells") >= 12).count()
    assert loaded.count() == rows
    counts = {r.flight_number: (r.pages, r.rows) for r in tracker.tracker_row_counts(spark, sf_dir).collect()}
    pages = spark.read.parquet(os.path.join(sf_dir, "tracker_pages.parquet"))
    assert sum(p for p, _ in counts.values()) == pages.count()
    assert sum(n for _, n in counts.values()) == rows
    latest = tracker.tracker_latest_history(spark, sf_dir)
    assert latest.count() == loaded.select("flight_number", "date").distinct().count()
    saved = pages.select("fetch_id", "fetched_at")
    best = (
        loaded.join(saved, "fetch_id")
        .groupBy("flight_number", "date")
        .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("b"))
        .select("flight_number", "date", F.col("b.fetch_id").alias("fetch_id"))
    )
    assert latest.join(best, ["flight_number", "date", "fetch_id"]).count() == latest.count()


def test_reconciliation_matches_feed(spark, sf_dir):
    out = tracker.tracker_feed_reconciliation(spark, sf_dir)
    assert out.filter(F.col("std_matches") != (F.col("tracker_std") == F.col("feed_std"))).count() == 0
    assert out.select("flight_number", "departure_date").distinct().count() == out.count()


def _brute_history(spark, tables):
    pages = spark.read.parquet(os.path.join(tables, "tracker_pages.parquet")).collect()
    out = []
    for p in pages:
        for pos, cells in enumerate(brute_force_rows(p.html)):
            if len(cells) >= 12:
                out.append((p.fetch_id, pos, p.flight_number.strip().upper(), p.fetched_at, cells))
    return out


def _clock(text):
    m = re.fullmatch(r"([01]?[0-9]|2[0-3]):([0-5][0-9])", text or "")
    return int(m.group(1)) * 60 + int(m.group(2)) if m else None


def test_departure_delays_match_brute_force(spark, sf_dir):
    want = {}
    for fetch_id, pos, number, _, cells in _brute_history(spark, sf_dir):
        std, atd = _clock(cells[7]), _clock(cells[8])
        if std is not None and atd is not None:
            want[(fetch_id, pos)] = (number, cells[2], (atd - std + 720) % 1440 - 720)
    got = {(r.fetch_id, r.row_pos): (r.flight_number, r.date, r.departure_delay) for r in tracker.tracker_departure_delays(spark, sf_dir).collect()}
    assert got == want


def test_reconciliation_matches_brute_force(spark, sf_dir):
    import datetime as dt

    from tests.oracle import duck

    latest = {}
    for fetch_id, pos, number, fetched_at, cells in _brute_history(spark, sf_dir):
        key = (number, cells[2])
        rank = (fetched_at, fetch_id, -pos)
        if key not in latest or rank > latest[key][0]:
            latest[key] = (rank, cells[7])
    feed = {
        (a + n, d): t[:5]
        for a, n, d, t in duck(sf_dir).execute(
            "SELECT marketing_carrier_airline_id, marketing_carrier_flight_number, departure_schedule_date, departure_schedule_time "
            "FROM flight_records QUALIFY row_number() OVER (PARTITION BY marketing_carrier_airline_id, marketing_carrier_flight_number, "
            "departure_schedule_date ORDER BY received_at DESC, message_id DESC) = 1"
        ).fetchall()
    }
    want = {}
    for (number, date_text), (_, std) in latest.items():
        try:
            day = dt.datetime.strptime(date_text, "%d %b %Y").date()
        except ValueError:
            continue
        if (number, day) in feed:
            clock = _clock(std)
            tracker_std = f"{clock // 60:02d}:{clock % 60:02d}" if clock is not None else std
            want[(number, day)] = (tracker_std, feed[(number, day)], tracker_std == feed[(number, day)])
    got = {(r.flight_number, r.departure_date): (r.tracker_std, r.feed_std, r.std_matches) for r in tracker.tracker_feed_reconciliation(spark, sf_dir).collect()}
    assert got == want


def test_pages_without_rows_in_their_own_batches(spark):
    from skyledger.sources.html import html_table_rows

    # Pages made up for the test; most have no table, so many batches come back empty.
    table = '<table id="tbl-datatable"><tbody><tr class="data-row"><td>a</td></tr></tbody></table>'
    pages = spark.createDataFrame([(i, table if i == 3 else "<p>none</p>") for i in range(12)], "fetch_id long, html string")
    rows = html_table_rows(pages.repartition(12)).collect()
    assert [(r.fetch_id, r.row_pos, list(r.cells)) for r in rows] == [(3, 0, ["a"])]


def test_rows_leave_a_worker_after_few_pages():
    import pyarrow as pa

    from skyledger.sources.html import page_batches

    # Pages made up for the test: 60 of about 100 KB, every third without the table.
    rows = "".join(f'<tr class="data-row"><td>{k}</td><td>{"x" * 960}</td></tr>' for k in range(100))
    htmls = [None if i % 3 == 2 else f'<table id="tbl-datatable"><tbody>{rows}</tbody></table>' for i in range(60)]
    pages = pa.RecordBatch.from_pydict({"fetch_id": list(range(60)), "flight_number": [f"QK{i}" for i in range(60)], "html": htmls})
    pieces = list(page_batches(iter([pages]), "html"))
    assert len(pieces) > 3 and max(p.num_rows for p in pieces) <= 11 * 100
    got = [r for p in pieces for r in p.to_pylist()]
    assert got == [
        {"fetch_id": i, "row_pos": k, "cells": cells, "flight_number": f"QK{i}"} for i in range(60) for k, cells in enumerate(table_rows(htmls[i]))
    ]
