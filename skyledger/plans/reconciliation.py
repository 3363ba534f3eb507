"""Compare what schedules announce with what the status feed reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.json import vget
from skyledger.plans.flights import CURRENT_MESSAGES_SQL, current_messages, flight_records
from skyledger.plans.requests import ANSWERED
from skyledger.plans.schedules import SCHEDULE_ENTRIES_SQL, schedule_entries, schedule_responses

FLIGHT = ["airline", "flight_number", "departure_airport", "arrival_airport", "departure_date"]


def announced_flights(responses: DataFrame) -> DataFrame:
    """Flights of schedule entries on the days that were asked for, each once; entries without airline or number are left out."""
    entries = schedule_entries(responses).filter(F.col("reject_reason").isNull())
    return entries.select(
        vget(F.col("entry"), "$.Flight.MarketingCarrier.AirlineID", "string").alias("airline"),
        vget(F.col("entry"), "$.Flight.MarketingCarrier.FlightNumber", "string").alias("flight_number"),
        F.col("origin").alias("departure_airport"),
        F.col("destination").alias("arrival_airport"),
        F.col("departure_date").try_cast("date").alias("departure_date"),
    ).dropna().distinct()


def reconcile_schedules(responses: DataFrame, flights: DataFrame) -> DataFrame:
    """Announced and reported flights side by side: ``outcome`` is ``both``, ``announced_only`` or ``reported_only``.

    ``flights`` holds current messages.  Only flights on a route and day for which a
    request was answered can be missing from the schedules; others are left out.
    """
    asked = responses.filter(F.col("status").isin(*ANSWERED)).select(
        F.col("origin").alias("departure_airport"), F.col("destination").alias("arrival_airport"), F.col("departure_date").try_cast("date").alias("departure_date")
    )
    judged = flights.join(asked.distinct(), FLIGHT[2:], "left_semi").select(*FLIGHT, "flight_status", F.lit(True).alias("reported"))
    both = announced_flights(responses).withColumn("announced", F.lit(True)).join(judged, FLIGHT, "full")
    outcome = F.when(F.col("announced") & F.col("reported"), "both").when(F.col("announced"), "announced_only").otherwise("reported_only")
    return both.select(*FLIGHT, outcome.alias("outcome"), "flight_status")


def schedule_flight_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights that schedules announce for each requested day against the flights that the status feed reports."""
    return reconcile_schedules(schedule_responses(spark, tables_dir), current_messages(flight_records(spark, tables_dir)))


# Reference SQL (DuckDB) over the landed tables.
SCHEDULE_FLIGHT_RECONCILIATION_SQL = f"""
WITH s AS (
  SELECT DISTINCT entry->>'$.Flight.MarketingCarrier.AirlineID' AS airline, entry->>'$.Flight.MarketingCarrier.FlightNumber' AS flight_number,
         origin AS departure_airport, destination AS arrival_airport, departure_date::DATE AS departure_date
  FROM ({SCHEDULE_ENTRIES_SQL}) WHERE reject_reason IS NULL),
a AS (SELECT * FROM s WHERE airline IS NOT NULL AND flight_number IS NOT NULL),
f AS (
  SELECT airline, flight_number, departure_airport, arrival_airport, departure_date, flight_status FROM ({CURRENT_MESSAGES_SQL})
  WHERE (departure_airport, arrival_airport, departure_date) IN
        (SELECT (origin, destination, departure_date::DATE) FROM schedule_responses WHERE status IN (200, 404)))
SELECT airline, flight_number, departure_airport, arrival_airport, departure_date,
       CASE WHEN a.airline IS NULL THEN 'reported_only' WHEN f.airline IS NULL THEN 'announced_only' ELSE 'both' END AS outcome, flight_status
FROM a FULL JOIN f USING (airline, flight_number, departure_airport, arrival_airport, departure_date)
"""
