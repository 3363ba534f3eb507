"""The saved tracker pages next to the status feed: one history of both, and the pages to fetch next.

The tracker knows a flight by one number (``QK1234``) and writes dates as text
(``07 Apr 2025``); the feed has the airline and its number apart, and dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.text import normalized_flight_number
from skyledger.functions.time import clock_minutes, wrapped_minutes
from skyledger.operators.keys import latest_per_key
from skyledger.plans.flights import as_history_rows, current_messages, flight_records, newest_first, with_delays
from skyledger.plans.reconciliation import announced_flights
from skyledger.plans.schedules import schedule_responses
from skyledger.plans.tracker import history_rows, latest_history, tracker_pages

TRACKER_URL = "https://tracker.invalid/data/flights"
FLIGHT = ["flight_number", "departure_date"]


def tracker_date(text: Column) -> Column:
    """The date of an English ``DD Mon YYYY`` text, null for any other."""
    return F.when(text.rlike(r"^[0-9]{2} [A-Z][a-z]{2} [0-9]{4}$"), F.try_to_date(text, "dd MMM yyyy"))


def tracked(pages: DataFrame) -> DataFrame:
    """Each flight of the saved pages, from its latest page, with delays from its clock times."""
    landed = F.regexp_extract("status", r"^Landed ([0-9]{1,2}:[0-9]{2})$", 1)
    between = lambda planned, actual: wrapped_minutes(clock_minutes(actual) - clock_minutes(planned)).cast("int")
    return latest_history(history_rows(pages)).select(
        "flight_number", tracker_date(F.col("date")).alias("departure_date"), F.lit(True).alias("tracked"),
        F.struct(
            F.col("from").alias("departure_airport"), F.col("to").alias("arrival_airport"),
            between("std", "atd").alias("departure_delay"), between("sta", landed).alias("arrival_delay"), "status",
        ).alias("tracker"),
    ).filter(F.col("departure_date").isNotNull())


def combined_flight_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One history of the status feed and the saved tracker pages, each flight once.

    What the feed knows counts; the tracker fills in what it lacks.
    """
    messages = as_history_rows(flight_records(spark, tables_dir)).withColumn("number", F.concat("airline", "flight_number"))
    feed = with_delays(latest_per_key(messages, ["number", "departure_date"], newest_first())).select(
        F.col("number").alias("flight_number"), "departure_date", F.lit(True).alias("reported"),
        F.struct("departure_airport", "arrival_airport", "departure_delay", "arrival_delay", F.col("flight_status").alias("status")).alias("feed"),
    )
    both = feed.join(tracked(tracker_pages(spark, tables_dir)), FLIGHT, "full")
    source = F.when(F.col("reported") & F.col("tracked"), "both").when(F.col("reported"), "feed").otherwise("tracker")
    known = lambda c: F.coalesce(f"feed.{c}", f"tracker.{c}").alias(c)
    rows = both.select(
        *FLIGHT, source.alias("source"), *map(known, ("departure_airport", "arrival_airport", "departure_delay", "arrival_delay")),
        F.col("feed.status").alias("feed_status"), F.col("tracker.status").alias("tracker_status"),
    )
    return rows.select(*rows.columns[:-2], (F.col("arrival_delay") >= 15).alias("is_late"), "feed_status", "tracker_status")


def tracker_requests_due(spark: SparkSession, tables_dir: str, base_url: str = TRACKER_URL) -> DataFrame:
    """The tracker pages to fetch next: flight numbers with reported or announced departures that no saved page shows."""
    pages = tracker_pages(spark, tables_dir)
    reported = current_messages(flight_records(spark, tables_dir)).select("airline", *FLIGHT)
    announced = announced_flights(schedule_responses(spark, tables_dir)).select("airline", *FLIGHT)
    number = normalized_flight_number(F.concat("airline", "flight_number")).alias("flight_number")
    known = reported.union(announced).select(number, F.date_format("departure_date", "dd MMM yyyy").alias("date")).distinct()
    missing = known.join(history_rows(pages).select("flight_number", "date"), ["flight_number", "date"], "left_anti")
    saved = pages.groupBy(normalized_flight_number("flight_number").alias("flight_number")).agg(F.max("fetched_at").alias("last_fetched_at"))
    return missing.groupBy("flight_number").agg(F.count(F.lit(1)).alias("missing")).join(saved, "flight_number", "left").select(
        "flight_number", F.concat(F.lit(f"{base_url}/"), F.lower("flight_number")).alias("url"), "missing", "last_fetched_at"
    )
