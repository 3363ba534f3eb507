"""The refresh of all tables: whole loads, reruns, new files and stopped runs."""

from __future__ import annotations

import os
import shutil

import pytest

from skyledger.plans import bts, delay_files, flights, reference, schedules, tracker, weather
from skyledger.streaming.warehouse import TABLES, warehouse_refresh
from tests.oracle import spark_rows

LOADS = {
    "countries": reference.countries_load, "cities": reference.cities_load, "airports": reference.airports_load,
    "airlines": reference.airlines_load, "aircraft": reference.aircraft_load, "route_schedules": schedules.route_schedules_load,
    "routes": schedules.routes_from_schedules, "flight_history": flights.flight_history_upsert,
    "weather": weather.weather_snapshots_load, "tracker_history": tracker.tracker_history_load,
}


def counts(df):
    return {r.table: r.rows for r in df.collect()}


def test_tables_hold_their_loads_and_reruns_add_nothing(spark, small_dir, tmp_path):
    store = str(tmp_path / "store")
    found = counts(warehouse_refresh(spark, small_dir, store))
    assert list(found) == list(TABLES)
    for name, load in LOADS.items():
        expected = load(spark, small_dir)
        columns = [c for c in expected.columns if c != "id"]
        stored = spark.read.parquet(f"{store}/{reference.TABLE_NAMES.get(name, name)}")
        assert spark_rows(stored, columns) == spark_rows(expected, columns), name
        assert found[name] == expected.count()
    history = spark.read.parquet(f"{store}/bts_flight_history")
    columns = [c for c in bts.HISTORY_COLUMNS if c != "id"]
    both = bts.bts_load(spark, small_dir).select(*columns).union(delay_files.delay_csv_load(spark, small_dir).select(*columns))
    assert spark_rows(history, columns) == spark_rows(both)
    ids = sorted(r.id for r in history.select("id").collect())
    assert ids == list(range(1, len(ids) + 1)) and found["bts_flight_history"] == found["historical_flights"] == len(ids)
    labels = spark.read.parquet(f"{store}/historical_flights").drop("load", "id")
    assert spark_rows(labels) == spark_rows(bts.label_history(history), labels.columns)
    before = {name: spark_rows(spark.read.parquet(f"{store}/{reference.TABLE_NAMES.get(name, name)}")) for name in TABLES}
    assert counts(warehouse_refresh(spark, small_dir, store)) == found
    assert before == {name: spark_rows(spark.read.parquet(f"{store}/{reference.TABLE_NAMES.get(name, name)}")) for name in TABLES}


@pytest.fixture()
def landing(spark, small_dir, tmp_path):
    """All landed tables as folders; delay lines come in two files, the second of which is still to be landed."""
    folder = tmp_path / "landed"
    for name in os.listdir(small_dir):
        if name.split(".")[0] in ("api_pages", "schedule_responses", "weather_responses", "tracker_pages", "flight_records", "delay_files", "bts_monthly"):
            os.makedirs(folder / name)
            shutil.copyfile(os.path.join(small_dir, name), folder / name / "first.parquet")
    return folder


def test_new_files_are_added_and_an_open_batch_is_replaced(spark, landing, tmp_path):
    store = tmp_path / "store"
    first = counts(warehouse_refresh(spark, str(landing), str(store)))
    for name in ("bts_monthly", "weather_responses"):
        shutil.copyfile(landing / f"{name}.parquet" / "first.parquet", landing / f"{name}.parquet" / "second.parquet")
    second = counts(warehouse_refresh(spark, str(landing), str(store)))
    lines = spark.read.parquet(str(landing / "bts_monthly.parquet" / "first.parquet")).count()
    grown = {"bts_flight_history": lines, "historical_flights": lines, "weather": first["weather"]}
    assert second == {name: n + grown.get(name, 0) for name, n in first.items()}
    # A run that stopped before it noted its last batch: the tables were written, the note is missing.
    commits = sorted((store / "_progress" / "bts_monthly" / "commits").glob("[0-9]*"))
    assert len(commits) == 2
    for path in (commits[-1], commits[-1].with_name(f".{commits[-1].name}.crc")):
        path.unlink(missing_ok=True)
    assert counts(warehouse_refresh(spark, str(landing), str(store))) == second
    ids = [r.id for r in spark.read.parquet(str(store / "bts_flight_history")).select("id").collect()]
    assert len(set(ids)) == len(ids) == second["bts_flight_history"]
