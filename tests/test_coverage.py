"""Gaps in weather cover, and running totals in chunks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from skyledger.operators.ordered import running_total
from skyledger.plans import coverage
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gaps_match_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert_same(coverage.weather_coverage_gaps(spark, tables), duck(tables), coverage.WEATHER_COVERAGE_GAPS_SQL)


def test_touching_documents_leave_no_gap(spark):
    # Polls made up for the test: touching over midnight, repeated, then two days of silence.
    times = ["01 21:00", "01 22:30", "02 00:00", "02 00:00", "02 01:31", "05 10:00"]
    docs = spark.createDataFrame([("AAA", f"2024-03-{t}:00") for t in times], "airport string, t string")
    gaps = coverage.uncovered_periods(docs.select("airport", F.to_timestamp("t").alias("timestamp")))
    at = [("01 20:59:59", 1), ("01 21:00:00", 2), ("02 01:30:00", 4), ("02 01:31:00", 8), ("04 12:00:00", 16), ("05 11:30:00", 32)]
    departures = spark.createDataFrame([("AAA", f"2024-03-{t}", n) for t, n in at], "airport string, t string, flights long")
    found = coverage.departures_in(gaps, departures.select("airport", F.to_timestamp("t").alias("at"), "flights"))
    text = lambda c: F.date_format(c, "dd HH:mm")
    got = {tuple(r) for r in found.select(text("gap_start"), text("gap_end"), "flights").collect()}
    assert got == {(None, "01 21:00", 1), ("02 01:30", "02 01:31", 4), ("02 03:01", "05 10:00", 16), ("05 11:30", None, 32)}


def test_running_total_over_chunks(spark):
    rows = [(k, i * 3, i % 5) for k in "ab" for i in range(50)]
    got = running_total(spark.createDataFrame(rows, "k string, i long, v int"), "k", "i", "v", "total", chunk=10).collect()
    assert len(got) == 100 and all(r.total == sum(v for k, i, v in rows if k == r.k and i <= r.i) for r in got)
