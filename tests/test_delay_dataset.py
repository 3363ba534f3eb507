"""Labelled examples against reference SQL, and what may not change them."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from skyledger.plans import enrichment
from skyledger.plans.delay_dataset import FLIGHT_DELAY_DATASET_SQL, flight_delay_dataset, with_earlier_late_rate
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    if not os.path.isdir(tables):
        pytest.skip("no such tables")
    assert_same(flight_delay_dataset(spark, tables), duck(tables), FLIGHT_DELAY_DATASET_SQL)


def test_only_earlier_dates_count(spark):
    rows = [("a", "2024-01-01", True), ("a", "2024-01-01", False), ("a", "2024-01-03", False), ("b", "2024-01-02", True)]
    later = [("a", "2024-01-03", True), ("a", "2024-01-09", True), ("b", "2024-01-02", False)]

    def rates(rows):
        table = spark.createDataFrame(rows, "airline string, day string, is_late boolean").withColumn("departure_date", F.to_date("day"))
        return {(r.airline, r.day): r.rate for r in with_earlier_late_rate(table, "airline", "rate").collect()}

    found = rates(rows)
    assert found == {("a", "2024-01-01"): None, ("a", "2024-01-03"): 0.5, ("b", "2024-01-02"): None}
    assert {k: v for k, v in rates(rows + later).items() if k in found} == found


def test_flights_are_scanned_once(spark, small_dir):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        enrichment.flights_with_weather(spark, small_dir).explain("formatted")
    scans = [line for line in out.getvalue().splitlines() if line.startswith("Location") and "flight_records" in line]
    assert len(scans) == 1
