"""Broken rules against a plain check of every value; keys and schedules against reference SQL."""

from __future__ import annotations

import json
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger.plans import load_rules, reconciliation
from skyledger.plans.bts import MEASURES
from skyledger.plans.reference import page_records
from tests.oracle import assert_same, duck
from tests.test_delay_files import whole

TIME = re.compile(r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d")
NAMES = {"countries": ("name", 100), "cities": ("name", 100), "airports": ("name", 255), "airlines": ("airline_name", 255), "aircraft": ("model", 100)}
CODES = {
    "countries": {"code": "CountryCode"},
    "cities": {"city_code": "CityCode", "country_code": "CountryCode"},
    "airports": {"iata_code": "AirportCode", "city_code": "CityCode", "country_code": "CountryCode", "utc_offset": "UtcOffset"},
    "airlines": {"airline_code": "AirlineID", "airline_code_icao": "AirlineID_ICAO"},
    "aircraft": {"aircraft_code": "AircraftCode", "airline_equip_code": "AirlineEquipCode"},
}
OPTIONAL = {"utc_offset", "timezone", "airline_code_icao", "airline_equip_code"}


def plain_name(endpoint, names):
    if isinstance(names, list):
        english = [n for n in names if n.get("@LanguageCode", "").lower() == "en"] if endpoint not in ("airlines", "aircraft") else []
        return english[0].get("$") if english else None
    return (names or {}).get("$")


def plain_violations(spark, tables):
    found = Counter()
    for row in page_records(spark, tables).collect():
        record, (name, longest) = json.loads(row.record), NAMES[row.endpoint]
        values = [(name, plain_name(row.endpoint, record.get("Names", {}).get("Name")), longest)]
        values += [(c, record.get(path), 10) for c, path in CODES[row.endpoint].items()]
        if row.endpoint == "airports":
            values.append(("timezone", record.get("TimeZoneId"), 100))
        for column, value, most in values:
            found[row.endpoint, column, "required", value] += column not in OPTIONAL and value in (None, "")
            found[row.endpoint, column, "length", value] += len(value or "") > most
    lines = load_rules.bts_lines(spark, tables).unionByName(load_rules.delay_lines(spark.read.parquet(f"{tables}/delay_files.parquet")))
    for row in lines.collect():
        for column, most in {"carrier": 10, "carrier_name": 100, "airport": 10, "airport_name": 100}.items():
            found["bts_flight_history", column, "length", row[column]] += len(row[column]) > most
        for column in MEASURES:
            value = whole(row[column] or "")
            found["bts_flight_history", column, "type", row[column]] += value is not None and not -(2**31) <= value < 2**31
    for row in load_rules.as_history_rows(load_rules.flight_records(spark, tables)).collect():
        for column, most in load_rules.FLIGHT_TEXT_LIMITS.items():
            found["flight_history", column, "length", row[column]] += len(row[column] or "") > most
        for column in load_rules.FLIGHT_TIMES:
            found["flight_history", column, "type", row[column]] += row[column] is not None and not TIME.fullmatch(row[column])
    return {k: n for k, n in found.items() if n}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_jobs_match_plain_versions(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    if not os.path.isdir(tables):
        pytest.skip("no such tables")
    found = {tuple(r[:4]): r.rows for r in load_rules.load_rule_violations(spark, tables).collect()}
    assert found == plain_violations(spark, tables)
    assert_same(load_rules.route_label_integrity(spark, tables), duck(tables), load_rules.ROUTE_LABEL_INTEGRITY_SQL)
    assert_same(reconciliation.schedule_flight_reconciliation(spark, tables), duck(tables), reconciliation.SCHEDULE_FLIGHT_RECONCILIATION_SQL)


def broken(table, rules):
    rows = table.select(F.explode(load_rules.broken_rules(rules)).alias("x")).select("x.*")
    return Counter(tuple(r) for r in rows.collect())


def test_every_kind_of_rule_is_found(spark):
    """Made-up values, one or two for each kind of rule."""
    record = '{"AirportCode": "ABCDEFGHIJK", "CityCode": "", "Position": {"Coordinate": {"Latitude": "north", "Longitude": "12.5"}}, "Names": {"Name": {"$": " "}}}'
    airports = spark.createDataFrame([(record,)], "text string").select(F.parse_json("text").alias("record"))
    assert broken(airports, load_rules.dimension_rules("airports")) == {
        ("iata_code", "length", "ABCDEFGHIJK"): 1, ("city_code", "required", ""): 1, ("country_code", "required", None): 1, ("latitude", "type", "north"): 1
    }
    cells = ["2147483647.5", "2147483647.49", "-2147483648.5", "NA", "", None, "9" * 60]
    lines = spark.createDataFrame([(c,) for c in cells], "x string").select(*[F.col("x").alias(m) for m in MEASURES])
    assert broken(lines, load_rules.measure_rules()[:1]) == {("arr_flights", "type", c): 1 for c in (cells[0], cells[2], cells[6])}
    times = spark.createDataFrame([(t,) for t in ("23:59:59", "24:00:00", "9:00:00", None)], "t string").select(*[F.col("t").alias(c) for c in load_rules.FLIGHT_TIMES])
    assert broken(times, load_rules.time_rules()[:1]) == {("departure_schedule_time", "type", t): 1 for t in ("24:00:00", "9:00:00")}


def test_reconciliation_judges_requested_days_only(spark):
    """Made-up responses: one with two flights, one that says there are none, one that failed."""
    entry = '{"Flight": {"MarketingCarrier": {"AirlineID": "XX", "FlightNumber": %d}}}'
    body = '{"ScheduleResource": {"Schedule": [%s, %s, %s]}}' % (entry % 1, entry % 2, entry % 2)
    responses = spark.createDataFrame(
        [(1, "AAA", "BBB", "2025-05-28", 200, body), (2, "AAA", "BBB", "2025-05-29", 404, None), (3, "AAA", "BBB", "2025-05-30", 500, None)],
        "response_id long, origin string, destination string, departure_date string, status int, body string",
    )
    flights = spark.createDataFrame([("XX", n, "AAA", "BBB", d, s) for n, d, s in [
        ("2", "2025-05-28", "CANCELLED"), ("3", "2025-05-29", "LANDED"), ("4", "2025-05-30", "LANDED")]],
        "airline string, flight_number string, departure_airport string, arrival_airport string, day string, flight_status string",
    ).withColumn("departure_date", F.to_date("day"))
    found = reconciliation.reconcile_schedules(responses, flights).select("flight_number", "outcome", "flight_status").collect()
    assert sorted(map(tuple, found)) == [("1", "announced_only", None), ("2", "both", "CANCELLED"), ("3", "reported_only", "LANDED")]
