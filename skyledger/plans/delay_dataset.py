"""Labelled examples for delay prediction: what was known about a flight before it left, and whether it came late.

Earlier punctuality is summed up per airline (or airport) and day first.  The
running totals that stop before a flight's date are taken over these daily sums,
so an airline with a large share of all flights is a list of days, not of flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.time import journey_minutes, time_of_day_seconds
from skyledger.plans.enrichment import (
    FLIGHT_KEY,
    FLIGHTS_WITH_WEATHER_SQL,
    ROUTE_DISTANCE_SQL,
    WEATHER_VALUES,
    flights_with_departure_weather,
    with_distance,
)
from skyledger.plans.flights import FLIGHT_DELAYS_BASE_SQL
from skyledger.plans.reference import ReferenceData
from skyledger.sources.tables import materialize

EXAMPLE_COLUMNS = (
    *FLIGHT_KEY, "departure_airport", "arrival_airport", "departure_hour", "weekday", "planned_minutes", "distance_km",
    *WEATHER_VALUES, "airline_late_rate", "airport_late_rate", "is_late",
)


def with_earlier_late_rate(examples: DataFrame, key: str, out: str) -> DataFrame:
    """Add the share of late flights among those with the same ``key`` and an earlier ``departure_date``.

    Null when there are none.  Flights of the same or a later date don't count.
    """
    daily = examples.groupBy(key, "departure_date").agg(F.count(F.lit(1)).alias("_n"), F.count_if("is_late").alias("_late"))
    before = Window.partitionBy(key).orderBy("departure_date").rowsBetween(Window.unboundedPreceding, -1)
    rates = daily.select(key, "departure_date", F.try_divide(F.sum("_late").over(before), F.sum("_n").over(before)).alias(out))
    return examples.join(rates, [key, "departure_date"], "left")


def flight_delay_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One example per flown flight: plan, route, weather at departure, earlier punctuality and the label ``is_late``."""
    flown = flights_with_departure_weather(spark, tables_dir).filter(F.col("arrival_delay").isNotNull())
    examples = flown.select(
        *FLIGHT_KEY,
        "departure_airport",
        "arrival_airport",
        F.floor(time_of_day_seconds("departure_schedule_time") / 3600).cast("int").alias("departure_hour"),
        (F.weekday("departure_date") + 1).alias("weekday"),
        journey_minutes("total_journey_duration").alias("planned_minutes"),
        *WEATHER_VALUES,
        "is_late",
    )
    # Flights are matched with weather once; the rates and the result read what was written.
    examples = materialize(with_distance(examples, ReferenceData(spark, tables_dir).airports()), "delay-examples")
    rated = with_earlier_late_rate(examples, "airline", "airline_late_rate")
    return with_earlier_late_rate(rated, "departure_airport", "airport_late_rate").select(*EXAMPLE_COLUMNS)


# Reference SQL (DuckDB) over the landed tables: the rates look at every earlier flight.
FLIGHT_DELAY_DATASET_SQL = f"""
WITH f AS (SELECT *, arrival_delay >= 15 AS is_late FROM ({FLIGHT_DELAYS_BASE_SQL}) WHERE arrival_delay IS NOT NULL),
w AS ({FLIGHTS_WITH_WEATHER_SQL}), r AS ({ROUTE_DISTANCE_SQL})
SELECT f.airline, f.flight_number, f.departure_date, f.departure_airport, f.arrival_airport,
       substr(f.departure_schedule_time, 1, 2)::INTEGER AS departure_hour, isodow(f.departure_date)::INTEGER AS weekday,
       CASE WHEN regexp_full_match(f.total_journey_duration, 'PT([0-9]+H)?([0-9]+M)?') AND f.total_journey_duration <> 'PT'
            THEN coalesce(nullif(regexp_extract(f.total_journey_duration, '([0-9]+)H', 1), '')::INTEGER, 0) * 60
                 + coalesce(nullif(regexp_extract(f.total_journey_duration, '([0-9]+)M', 1), '')::INTEGER, 0) END AS planned_minutes,
       r.distance_km, w.temperature, w.wind_speed, w.visibility, w.conditions,
       avg(f.is_late::INTEGER) OVER (PARTITION BY f.airline ORDER BY f.departure_date
                                     RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS airline_late_rate,
       avg(f.is_late::INTEGER) OVER (PARTITION BY f.departure_airport ORDER BY f.departure_date
                                     RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS airport_late_rate,
       f.is_late
FROM f LEFT JOIN w USING (airline, flight_number, departure_date)
LEFT JOIN r ON r.departure_airport = f.departure_airport AND r.arrival_airport = f.arrival_airport
"""
