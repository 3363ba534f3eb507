"""The dated timetable that landed schedule responses announce."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.json import as_element_array, vget
from skyledger.functions.text import is_present
from skyledger.operators.keys import latest_per_key
from skyledger.plans.schedules import SCHEDULE_ENTRIES_SQL, schedule_entries, schedule_responses

KEY = ["airline", "flight_number", "departure_airport", "scheduled_departure"]
# Timetable column: its path in a leg of a schedule entry.
LEG_PATHS = {
    "airline": "$.MarketingCarrier.AirlineID",
    "flight_number": "$.MarketingCarrier.FlightNumber",
    "departure_airport": "$.Departure.AirportCode",
    "scheduled_departure": "$.Departure.ScheduledTimeLocal.DateTime",
    "arrival_airport": "$.Arrival.AirportCode",
    "scheduled_arrival": "$.Arrival.ScheduledTimeLocal.DateTime",
    "aircraft_code": "$.Equipment.AircraftCode",
}


def flight_timetable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All announced flights with their dates and times, the legs of connections included, each as it was announced last.

    Legs without airline, number, airport or time of departure are left out.
    """
    entries = schedule_entries(schedule_responses(spark, tables_dir), keep=("fetched_at",))
    order = ["fetched_at", "response_id", "entry_pos", "leg_pos"]
    legs = entries.select(*order[:3], F.posexplode(as_element_array(vget(F.col("entry"), "$.Flight"))).alias("leg_pos", "leg"))
    flights = legs.select(*order, *[vget(F.col("leg"), path, "string").alias(name) for name, path in LEG_PATHS.items()])
    for column in KEY:
        flights = flights.filter(is_present(column))
    return latest_per_key(flights, KEY, [F.col(c).desc() for c in order]).select(*LEG_PATHS)


# Reference SQL (DuckDB) over the landed tables.
FLIGHT_TIMETABLE_SQL = f"""
WITH e AS (
  SELECT fetched_at, response_id, entry_pos, json_extract(entry, '$.Flight') AS flight
  FROM ({SCHEDULE_ENTRIES_SQL}) JOIN (SELECT response_id, fetched_at FROM schedule_responses) USING (response_id)),
l AS (
  SELECT * EXCLUDE (flight), CASE WHEN json_type(flight) = 'ARRAY' THEN json_extract(flight, '$[' || i || ']') ELSE flight END AS leg
  FROM e, range(CASE WHEN json_type(flight) = 'ARRAY' THEN json_array_length(flight) WHEN json_type(flight) = 'OBJECT' THEN 1 ELSE 0 END::BIGINT) t(i)),
f AS (SELECT fetched_at, response_id, entry_pos, i, {", ".join(f"leg->>'{path}' AS {name}" for name, path in LEG_PATHS.items())} FROM l)
SELECT {", ".join(LEG_PATHS)} FROM f WHERE {" AND ".join(f"coalesce({c}, '') <> ''" for c in KEY)}
QUALIFY row_number() OVER (PARTITION BY {", ".join(KEY)} ORDER BY fetched_at DESC, response_id DESC, entry_pos DESC, i DESC) = 1
"""
