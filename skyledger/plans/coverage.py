"""Where weather documents are missing, and which flights that affects.

Scale notes.  Polls of an airport are put in order one day at a time, so a busy
hub is spread over its days; only gaps and one row for each day meet in the
airport's own window.  Flights are counted per airport and instant before they meet
the gaps, on the days that the gaps last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.time import plus_minutes, utc_day
from skyledger.plans.enrichment import FLIGHTS_WITH_WEATHER_SQL, departure_instants, known_zones
from skyledger.plans.flights import current_messages, flight_records
from skyledger.plans.reference import AIRPORTS_LOAD_SQL, ReferenceData
from skyledger.plans.weather import VALIDITY_MINUTES, WEATHER_SNAPSHOTS_SQL, weather_documents, weather_responses
from skyledger.sources.tables import materialize

GAP = ("airport", "gap_start", "gap_end")


def uncovered_periods(docs: DataFrame) -> DataFrame:
    """The longest periods without a live document, for each airport that has documents.

    ``gap_start`` is null before the first document and ``gap_end`` after the last.
    """
    day = Window.partitionBy("airport", "_day").orderBy("timestamp")
    polls = docs.select("airport", "timestamp", utc_day("timestamp").alias("_day")).select(
        "airport", "timestamp", F.lead("timestamp").over(day).alias("_next"), F.min("timestamp").over(day).alias("_day_start")
    )
    expiry = plus_minutes("timestamp", VALIDITY_MINUTES)
    # What follows the last document of a day is the first one of the next day that has any.
    ends = polls.filter(F.col("_next").isNull() | (F.col("_next") > expiry))
    airport = Window.partitionBy("airport").orderBy("timestamp")
    ends = ends.select(
        "airport", expiry.alias("_expiry"), F.coalesce("_next", F.lead("_day_start").over(airport)).alias("_again"),
        F.when(F.row_number().over(airport) == 1, F.col("_day_start")).alias("_first"),
    )
    after = F.when(F.col("_again").isNull() | (F.col("_again") > F.col("_expiry")), F.struct(F.col("_expiry").alias("gap_start"), F.col("_again").alias("gap_end")))
    before = F.when(F.col("_first").isNotNull(), F.struct(F.lit(None).cast("timestamp").alias("gap_start"), F.col("_first").alias("gap_end")))
    return ends.select("airport", F.explode(F.array_compact(F.array(before, after))).alias("gap")).select("airport", "gap.*")


def departures_in(gaps: DataFrame, departures: DataFrame) -> DataFrame:
    """``gaps`` with ``flights``, the sum of ``departures`` (``airport``, ``at``, ``flights``) from a gap's start up to its end."""
    flown = departures.groupBy("airport").agg(F.min("at").alias("_from"), F.max("at").alias("_to"))
    lasting = gaps.join(flown, "airport").select(
        *GAP, utc_day(F.greatest("gap_start", "_from")).alias("_from"), utc_day(F.least("gap_end", "_to")).alias("_to")
    )
    days = F.when(F.col("_from") <= F.col("_to"), F.sequence("_from", "_to"))
    met = lasting.select(*GAP, F.explode(days).alias("_day")).join(departures.withColumn("_day", utc_day("at")), ["airport", "_day"])
    inside = (F.col("gap_start").isNull() | (F.col("at") >= F.col("gap_start"))) & (F.col("gap_end").isNull() | (F.col("at") < F.col("gap_end")))
    counted = met.filter(inside).select(*GAP, "flights").unionByName(gaps.select(*GAP, F.lit(0).cast("long").alias("flights")))
    return counted.groupBy(*GAP).agg(F.sum("flights").alias("flights"))


def weather_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each loaded airport had no live weather document, and how many flights left in that time.

    An airport without any document has one gap with neither start nor end.
    """
    airports = ReferenceData(spark, tables_dir).airports()
    found = uncovered_periods(weather_documents(weather_responses(spark, tables_dir)))
    gaps = materialize(airports.select(F.col("iata_code").alias("airport")).join(found, "airport", "left"), "weather-gaps")
    flights = departure_instants(current_messages(flight_records(spark, tables_dir)), airports, known_zones(spark))
    departures = flights.filter("departure_utc is not null").groupBy(F.col("departure_airport").alias("airport"), F.col("departure_utc").alias("at"))
    return departures_in(gaps, materialize(departures.agg(F.count("*").alias("flights")), "departures"))


# Reference SQL (DuckDB): periods end where a document starts after all earlier ones have expired.
WEATHER_COVERAGE_GAPS_SQL = f"""
WITH docs AS (SELECT airport, timestamp AS t, valid_until FROM ({WEATHER_SNAPSHOTS_SQL})),
airports AS (SELECT iata_code AS airport FROM ({AIRPORTS_LOAD_SQL})),
steps AS (
  SELECT airport, t, max(valid_until) OVER (PARTITION BY airport ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
  FROM docs),
gaps AS (
  SELECT airport, covered AS gap_start, t AS gap_end FROM steps WHERE covered IS NULL OR t > covered
  UNION ALL SELECT airport, max(valid_until), NULL FROM docs GROUP BY airport)
SELECT a.airport, g.gap_start, g.gap_end, count(f.departure_utc) AS flights
FROM airports a LEFT JOIN gaps g USING (airport)
LEFT JOIN ({FLIGHTS_WITH_WEATHER_SQL}) f ON f.departure_airport = a.airport
  AND (g.gap_start IS NULL OR f.departure_utc >= g.gap_start) AND (g.gap_end IS NULL OR f.departure_utc < g.gap_end)
GROUP BY ALL
"""
