"""Timetable, corrected figures, the combined history and due tracker pages against plain versions."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re
from collections import Counter

import pytest

from skyledger.plans import flights, timetable, tracked_flights, tracker
from skyledger.plans.bts import HISTORY_COLUMNS, MEASURES, TEXT_COLUMNS
from skyledger.plans.delay_files import corrected_delay_history
from skyledger.plans.reconciliation import announced_flights
from skyledger.plans.schedules import schedule_responses
from tests.oracle import assert_same, duck
from tests.test_delay_files import whole


@pytest.fixture(params=["sf0.001", "odd"])
def tables(data_root, request):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    return folder


def test_timetable_matches_sql(spark, tables):
    assert_same(timetable.flight_timetable(spark, tables), duck(tables), timetable.FLIGHT_TIMETABLE_SQL)


def test_the_last_statement_of_a_month_counts(spark, tables):
    lines = []
    for file in spark.read.parquet(f"{tables}/delay_files.parquet").collect():
        for i, row in enumerate(csv.DictReader(io.StringIO(file.content.decode("latin-1"), newline=""))):
            lines.append(((0, file.file_name, file.file_id, i), row))
    for row in spark.read.parquet(f"{tables}/bts_monthly.parquet").collect():
        lines.append(((1 + (row.source_file == "delay_causes_correction.csv"), row.source_file, 0, row.line_no), row.asDict()))
    last = {(int(r["year"]), int(r["month"]), r["carrier"], r["airport"]): r for _, r in sorted(lines, key=lambda x: x[0])}
    want = [(k[0], k[1], *(r[c] for c in TEXT_COLUMNS), *(whole(r[m] or "") for m in MEASURES)) for k, r in last.items()]
    found = corrected_delay_history(spark, tables)
    assert found.columns == list(HISTORY_COLUMNS[1:])
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)


def minutes(text):
    m = re.fullmatch(r"([01]?\d|2[0-3]):([0-5]\d)", text or "")
    return m and int(m[1]) * 60 + int(m[2])


def apart(planned, actual):
    planned, actual = minutes(planned), minutes(actual)
    return None if planned is None or actual is None else (actual - planned + 720) % 1440 - 720


def as_date(text):
    try:
        return dt.datetime.strptime(text, "%d %b %Y").date() if re.fullmatch(r"\d\d [A-Z][a-z][a-z] \d{4}", text) else None
    except ValueError:
        return None


def test_combined_history_and_due_pages(spark, tables):
    delays = {tuple(r[:3]): r for r in flights.flight_delays(spark, tables).collect()}
    feed = {}
    for r in flights.current_messages(flights.flight_records(spark, tables)).collect():
        d = delays[tuple(r[:3])]
        feed[r.airline + r.flight_number, r.departure_date] = (r.departure_airport, r.arrival_airport, d.departure_delay, d.arrival_delay, r.flight_status)
    saved = {}
    for r in tracker.tracker_latest_history(spark, tables).collect():
        if as_date(r.date):
            landed = re.fullmatch(r"Landed (\d?\d:\d\d)", r.status)
            saved[r.flight_number, as_date(r.date)] = (r["from"], r["to"], apart(r.std, r.atd), apart(r.sta, landed and landed[1]), r.status)
    want = []
    for key in feed.keys() | saved.keys():
        a, b = feed.get(key, (None,) * 5), saved.get(key, (None,) * 5)
        known = [y if x is None else x for x, y in zip(a[:4], b)]
        source = "both" if key in feed and key in saved else "feed" if key in feed else "tracker"
        want.append((*key, source, *known, None if known[3] is None else known[3] >= 15, a[4], b[4]))
    found = tracked_flights.combined_flight_history(spark, tables).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)

    departures = {(number.strip().upper(), date) for number, date in feed}
    departures |= {((r.airline + r.flight_number).strip().upper(), r.departure_date) for r in announced_flights(schedule_responses(spark, tables)).collect()}
    held = {(r.flight_number, as_date(r.date)) for r in tracker.tracker_history_load(spark, tables).collect()}
    missing = Counter(number for number, _ in departures - held)
    last = {}
    for r in tracker.tracker_pages(spark, tables).select("flight_number", "fetched_at").collect():
        number = r.flight_number.strip().upper()
        last[number] = max(last.get(number, r.fetched_at), r.fetched_at)
    due = {tuple(r) for r in tracked_flights.tracker_requests_due(spark, tables).collect()}
    assert due == {(n, f"{tracked_flights.TRACKER_URL}/{n.lower()}", k, last.get(n)) for n, k in missing.items()}
