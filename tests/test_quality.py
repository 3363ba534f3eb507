"""Schema conformance, key checks and load counts."""

from __future__ import annotations

from skyledger.operators.quality import TABLE_SPECS, conform, load_counts, stored_key_conflicts, unique_key_violations
from skyledger.sources.store import append_table


def test_conform_splits_valid_and_rejected(spark):
    rows = spark.createDataFrame(
        [(1, "AAA", "BBB"), (2, "A" * 11, "BBB"), (None, "AAA", "CCC"), (4, None, None)],
        "id long, departure_airport string, arrival_airport string",
    )
    valid, rejected = conform(rows, TABLE_SPECS["routes"])
    got = sorted(tuple(r) for r in valid.collect())
    assert got == [(1, "AAA", "BBB", 0, False), (4, None, None, 0, False)]
    reasons = {r.id: list(r.reasons) for r in rejected.collect()}
    assert reasons == {2: ["length:departure_airport"], None: ["required:id"]}
    assert valid.count() + rejected.count() == rows.count()


def test_conform_reports_bad_casts(spark):
    rows = spark.createDataFrame([("1", "BTS", "x", "true", "7")], "id string, source string, delay_minutes string, is_delayed string, bts_flight_history_id string")
    valid, rejected = conform(rows, TABLE_SPECS["historical_flights"])
    assert valid.count() == 0
    assert list(rejected.first().reasons) == ["type:delay_minutes"]


def test_unique_key_violations_exempt_nulls(spark):
    rows = spark.createDataFrame(
        [("XX", None, "2024-01-01"), ("XX", None, "2024-01-01"), ("XX", "1", "2024-01-01"), ("XX", "1", "2024-01-01"), ("XX", "2", "2024-01-01")],
        "airline string, flight_number string, departure_date string",
    )
    got = [tuple(r) for r in unique_key_violations(rows, ["airline", "flight_number", "departure_date"]).collect()]
    assert got == [("XX", "1", "2024-01-01", 2)]


def test_stored_key_conflicts(spark, tmp_path):
    stored = spark.createDataFrame([("AA",), ("BB",)], "code string")
    new = spark.createDataFrame([("BB", "x"), ("CC", "y")], "code string, name string")
    assert [r.code for r in stored_key_conflicts(new, stored, ["code"]).collect()] == ["BB"]


def test_load_counts_observe_the_write(spark, tmp_path):
    rows = spark.range(5001).withColumnRenamed("id", "k")
    observed, obs = load_counts(rows)
    append_table(observed, str(tmp_path / "t"))
    assert obs.get["rows"] == 5001
