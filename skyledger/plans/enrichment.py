"""Flights joined with their context: weather at departure, distances and names.

Scale notes.  Weather matching is an as-of join: a flight takes the latest
document at its airport up to its departure.  Flights and documents of an airport
and day are sorted together once, and a running "last document" passes over them,
so flights are neither looked up twice nor multiplied by the documents they meet.
A busy hub airport is spread over its days.  Dimension joins (airports,
airlines, aircraft, time zones) are ordinary joins that adaptive execution
broadcasts when it measures the dimension side small; the time-zone list is a
fixed literal set.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.time import local_to_utc, plus_minutes, time_of_day_seconds, utc_day
from skyledger.plans.flights import (
    CURRENT_MESSAGES_SQL,
    FLIGHT_DELAYS_BASE_SQL,
    current_messages,
    flight_records,
    with_delays,
)
from skyledger.plans.reference import AIRCRAFT_LOAD_SQL, AIRLINES_LOAD_SQL, AIRPORTS_LOAD_SQL, ReferenceData
from skyledger.plans.weather import (
    LATEST_WEATHER_SQL,
    VALIDITY_MINUTES,
    WEATHER_SNAPSHOTS_SQL,
    weather_documents,
    weather_responses,
)
from skyledger.sources.store import partitioned

EARTH_RADIUS_KM = 6371.0
WEATHER_VALUES = ("temperature", "wind_speed", "visibility", "conditions")
# Groups over which flights are dealt that can match no weather.
UNMATCHED_SHARES = 4096
FLIGHT_KEY = ("airline", "flight_number", "departure_date")


def known_zones(spark: SparkSession) -> list[str]:
    """Time-zone names that Spark's own runtime knows (a fixed list of a few hundred)."""
    return sorted(spark._jvm.java.time.ZoneId.getAvailableZoneIds())


def departure_instants(flights: DataFrame, airports: DataFrame, zones: list[str]) -> DataFrame:
    """Add ``departure_utc``: scheduled local departure converted with the airport's zone.

    Null when the airport, its zone or the time is unknown.  Zones are checked
    against a fixed list (a hash-set ``IN`` in the plan), since Spark raises
    on an unknown zone name.
    """
    tz = airports.select(F.col("iata_code").alias("_apt"), F.col("timezone").alias("_tz")).filter(
        F.col("_tz").isin(zones)
    )
    joined = flights.join(tz, F.col("departure_airport") == F.col("_apt"), "left")
    ok = F.col("_tz").isNotNull() & time_of_day_seconds("departure_schedule_time").isNotNull()
    return joined.withColumn(
        "departure_utc",
        F.when(ok, local_to_utc("departure_date", "departure_schedule_time", F.col("_tz"))),
    ).drop("_apt", "_tz")


def match_weather(flights: DataFrame, docs: DataFrame) -> DataFrame:
    """Attach the document live at each flight's departure airport and instant.

    Of several live documents, the latest ``timestamp`` wins, then the larger
    ``response_id``.  All documents live equally long, so if the latest one has
    expired, all have.  Flights without a match keep null weather columns.
    """
    weather = F.struct("timestamp", F.col("response_id").alias("weather_response_id"), *WEATHER_VALUES)
    # A document is met on its own day and, if it is still live then, on the next.
    days = F.array_distinct(F.array(utc_day("timestamp"), utc_day(plus_minutes("timestamp", VALIDITY_MINUTES))))
    seen = docs.select(
        F.col("airport").alias("_airport"), F.explode(days).alias("_day"), F.col("timestamp").alias("_at"),
        F.lit(0).alias("_share"), F.col("response_id").alias("_order"), weather.alias("_doc"),
    )
    # Flights without an airport or instant match nothing; they are dealt over many groups.
    known = F.col("departure_airport").isNotNull() & F.col("departure_utc").isNotNull()
    asking = flights.select(
        F.col("departure_airport").alias("_airport"), utc_day("departure_utc").alias("_day"), F.col("departure_utc").alias("_at"),
        F.when(known, 0).otherwise(1 + F.pmod(F.xxhash64(*FLIGHT_KEY), F.lit(UNMATCHED_SHARES))).cast("int").alias("_share"),
        F.struct(*flights.columns).alias("_flight"),
    )
    together = asking.unionByName(seen, allowMissingColumns=True)
    # At the same instant documents come first (a flight has no order number), the larger id last.
    order = [F.col("_at"), F.col("_flight").isNotNull(), F.col("_order")]
    up_to_now = Window.partitionBy("_airport", "_day", "_share").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    matched = together.withColumn("_last", F.last("_doc", ignorenulls=True).over(up_to_now)).filter(F.col("_flight").isNotNull())
    live = F.when((F.col("_share") == 0) & (F.col("_at") < plus_minutes("_last.timestamp", VALIDITY_MINUTES)), F.col("_last"))
    return matched.select("_flight.*", live.alias("_live")).select(
        *flights.columns, *[F.col(f"_live.{c}").alias(c) for c in ("weather_response_id", *WEATHER_VALUES)]
    )


def flights_with_departure_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current flights with departure instant, matched weather and delays."""
    ref = ReferenceData(spark, tables_dir)
    flights = with_delays(current_messages(flight_records(spark, tables_dir)))
    flights = departure_instants(flights, ref.airports(), known_zones(spark))
    docs = weather_documents(weather_responses(spark, tables_dir))
    return match_weather(flights, docs)


def flights_with_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flight with the weather document valid at its departure airport at scheduled departure."""
    return flights_with_departure_weather(spark, tables_dir).select(
        *FLIGHT_KEY,
        "departure_airport",
        "departure_utc",
        "weather_response_id",
        "temperature",
        "wind_speed",
        "visibility",
        "conditions",
    )


def delay_by_weather_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delays per weather condition reported at departure.

    A flight counts once for every distinct condition of its matched document;
    flights without a match or with no conditions count under a null condition.
    """
    flights = flights_with_departure_weather(spark, tables_dir)
    conditions = F.array_distinct(F.filter("conditions", lambda c: c.isNotNull()))
    per_condition = flights.select(
        "arrival_delay",
        F.explode(
            F.when(F.size(conditions) > 0, conditions).otherwise(F.array(F.lit(None).cast("string")))
        ).alias("condition"),
    )
    measured = F.col("arrival_delay").isNotNull()
    return per_condition.groupBy("condition").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(measured, 1)).alias("measured"),
        F.avg("arrival_delay").alias("avg_arrival_delay"),
        F.try_divide(F.count(F.when(F.col("arrival_delay") >= 15, 1)), F.count(F.when(measured, 1))).alias("late_rate"),
    )


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km on a sphere of radius 6371.0 km; inputs in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = F.radians(lat2 - lat1)
    dl = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    root = F.sqrt(a)
    # Rounding can push the root just above 1; clamp it (a null input stays null).
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.when(root > 1.0, F.lit(1.0)).otherwise(root))


def with_distance(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``distance_km`` between both airports; null when either is unknown or lacks a coordinate."""
    ends = []
    for side in ("departure", "arrival"):
        position = F.struct("latitude", "longitude").alias(f"_{side}")
        ends.append(airports.select(F.col("iata_code").alias(f"{side}_airport"), position))
    joined = routes.join(ends[0], "departure_airport", "left").join(ends[1], "arrival_airport", "left")
    distance = great_circle_km(*(F.col(f"_{side}.{c}") for side in ("departure", "arrival") for c in ("latitude", "longitude")))
    return joined.select(*routes.columns, distance.alias("distance_km"))


def route_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle distance of every flown route, with the number of flights on it."""
    flights = current_messages(flight_records(spark, tables_dir))
    routes = flights.groupBy("departure_airport", "arrival_airport").agg(F.count(F.lit(1)).alias("flights"))
    measured = with_distance(routes, ReferenceData(spark, tables_dir).airports())
    return measured.select("departure_airport", "arrival_airport", "distance_km", "flights")


def flight_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current flight with airline name, aircraft model and airport names; no flight is dropped."""
    ref = ReferenceData(spark, tables_dir, written=True)
    flights = current_messages(flight_records(spark, tables_dir))
    airlines = ref.airlines().select(F.col("airline_code").alias("_al"), "airline_name")
    aircraft = ref.aircraft().select(F.col("aircraft_code").alias("_ac"), "model")
    airports = ref.airports().select("iata_code", "name")
    dep = airports.select(F.col("iata_code").alias("_dep"), F.col("name").alias("departure_name"))
    arr = airports.select(F.col("iata_code").alias("_arr"), F.col("name").alias("arrival_name"))
    out = (
        flights.join(airlines, F.col("airline") == F.col("_al"), "left")
        .join(aircraft, F.col("equipment_aircraft_code") == F.col("_ac"), "left")
        .join(dep, F.col("departure_airport") == F.col("_dep"), "left")
        .join(arr, F.col("arrival_airport") == F.col("_arr"), "left")
    )
    return out.select(
        *FLIGHT_KEY,
        "departure_airport",
        "arrival_airport",
        "equipment_aircraft_code",
        "airline_name",
        "model",
        "departure_name",
        "arrival_name",
    )


def store_flight_details(details: DataFrame, path: str) -> None:
    """Write flight details laid out for reading by route, date, airline or aircraft.

    Partitioned by departure month (date-range reads prune folders) and sorted
    within files by route, then date, then airline and aircraft, so Parquet
    row-group statistics let route, airline or aircraft filters skip most of
    a file.  This layout stands in for the secondary indexes of a database.
    """
    by_month = partitioned(details.withColumn("departure_month", F.trunc("departure_date", "month")), ["departure_month"])
    laid_out = by_month.sortWithinPartitions(
        "departure_month", "departure_airport", "arrival_airport", "departure_date", "airline", "equipment_aircraft_code"
    )
    laid_out.write.mode("overwrite").partitionBy("departure_month").parquet(path)


# Reference SQL (DuckDB) for the enrichment jobs, over the landed tables.

FLIGHTS_WITH_WEATHER_BASE_SQL = f"""
WITH f AS ({FLIGHT_DELAYS_BASE_SQL}),
a AS ({AIRPORTS_LOAD_SQL}),
fu AS (
  SELECT f.airline, f.flight_number, f.departure_date, f.departure_airport, f.arrival_delay,
         CASE WHEN a.timezone IS NOT NULL
                   AND regexp_full_match(f.departure_schedule_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN timezone(a.timezone, f.departure_date + f.departure_schedule_time::TIME) END AS departure_utc
  FROM f LEFT JOIN a ON f.departure_airport = a.iata_code),
d AS ({WEATHER_SNAPSHOTS_SQL}),
m AS (
  SELECT fu.*, d.response_id AS weather_response_id, d.temperature, d.wind_speed, d.visibility, d.conditions,
         row_number() OVER (PARTITION BY fu.airline, fu.flight_number, fu.departure_date
                            ORDER BY d.timestamp DESC NULLS LAST, d.response_id DESC NULLS LAST) AS rn
  FROM fu LEFT JOIN d ON d.airport = fu.departure_airport AND d.timestamp <= fu.departure_utc AND fu.departure_utc < d.valid_until)
SELECT * EXCLUDE (rn) FROM m WHERE rn = 1
"""

FLIGHTS_WITH_WEATHER_SQL = f"""
SELECT airline, flight_number, departure_date, departure_airport, departure_utc, weather_response_id,
       temperature, wind_speed, visibility, conditions
FROM ({FLIGHTS_WITH_WEATHER_BASE_SQL})
"""

DELAY_BY_WEATHER_CONDITION_SQL = f"""
WITH c AS (
  SELECT arrival_delay,
         unnest(CASE WHEN len(list_distinct(list_filter(conditions, lambda x: x IS NOT NULL))) > 0
                     THEN list_distinct(list_filter(conditions, lambda x: x IS NOT NULL)) ELSE [NULL::VARCHAR] END) AS condition
  FROM ({FLIGHTS_WITH_WEATHER_BASE_SQL}))
SELECT condition, count(*)::BIGINT AS flights, count(arrival_delay)::BIGINT AS measured,
       avg(arrival_delay) AS avg_arrival_delay,
       CASE WHEN count(arrival_delay) > 0 THEN count(*) FILTER (WHERE arrival_delay >= 15) / count(arrival_delay) END AS late_rate
FROM c GROUP BY condition
"""

ROUTE_DISTANCE_SQL = f"""
WITH r AS (SELECT departure_airport, arrival_airport, count(*)::BIGINT AS flights FROM ({CURRENT_MESSAGES_SQL}) GROUP BY ALL),
a AS ({AIRPORTS_LOAD_SQL})
SELECT r.departure_airport, r.arrival_airport,
       2 * 6371.0 * asin(sqrt(pow(sin(radians(a2.latitude - a1.latitude) / 2), 2)
                   + cos(radians(a1.latitude)) * cos(radians(a2.latitude)) * pow(sin(radians(a2.longitude - a1.longitude) / 2), 2))) AS distance_km,
       r.flights
FROM r LEFT JOIN a a1 ON r.departure_airport = a1.iata_code LEFT JOIN a a2 ON r.arrival_airport = a2.iata_code
"""

FLIGHT_DETAILS_SQL = f"""
WITH f AS ({CURRENT_MESSAGES_SQL}), a AS ({AIRPORTS_LOAD_SQL})
SELECT f.airline, f.flight_number, f.departure_date, f.departure_airport, f.arrival_airport, f.equipment_aircraft_code,
       al.airline_name, ac.model, a1.name AS departure_name, a2.name AS arrival_name
FROM f LEFT JOIN ({AIRLINES_LOAD_SQL}) al ON f.airline = al.airline_code
LEFT JOIN ({AIRCRAFT_LOAD_SQL}) ac ON f.equipment_aircraft_code = ac.aircraft_code
LEFT JOIN a a1 ON f.departure_airport = a1.iata_code LEFT JOIN a a2 ON f.arrival_airport = a2.iata_code
"""

LOCATED_AIRPORT_WEATHER_SQL = f"""
SELECT a.iata_code AS airport, a.latitude AS lat, a.longitude AS lon, w.response_id, w.timestamp, w.valid_until,
       w.temperature, w.wind_speed, w.visibility, w.conditions
FROM ({AIRPORTS_LOAD_SQL}) a JOIN ({LATEST_WEATHER_SQL}) w ON w.airport = a.iata_code
WHERE a.latitude IS NOT NULL AND a.longitude IS NOT NULL
"""
