"""Flight-status messages: the flight history, delays and route analytics.

A flight is (airline, flight number, departure date).  The feed may send a
flight several times; its current message is the one with the latest
``received_at`` (ties: larger ``message_id``), whatever order messages arrive
in.  Most jobs start from the current messages.

Scale notes.  Picking the current message is a ranked window over the flight
key; Spark inserts a group limit before the shuffle, so repeated messages are
trimmed on the map side.  The flight key includes the flight number and date,
so an airline holding a large share of the feed does not make a hot key.
Dimension lookups are ordinary joins; adaptive execution turns them into
broadcast joins at run time when the dimension side is measured to be small,
and keeps a shuffled join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.time import delay_minutes
from skyledger.operators.graph import shortest_hops
from skyledger.operators.keys import latest_per_key
from skyledger.operators.ordered import max_before
from skyledger.sources.store import merge_latest
from skyledger.sources.tables import new_scratch_dir, read_table, read_table_in_arrival_order

FLIGHT_KEY = ("marketing_carrier_airline_id", "marketing_carrier_flight_number", "departure_schedule_date")


def newest_first() -> list:
    """Sort order that puts a flight's current message first."""
    return [F.col("received_at").desc(), F.col("message_id").desc()]

# Flight history columns: the key renamed, then the message's own columns.
HISTORY_COLUMNS = (
    "airline",
    "flight_number",
    "departure_date",
    "departure_airport",
    "arrival_airport",
    "route_sens",
    "total_journey_duration",
    "departure_schedule_time",
    "departure_terminal",
    "arrival_schedule_date",
    "arrival_schedule_time",
    "arrival_terminal",
    "equipment_aircraft_code",
    "real_departure_schedule_date",
    "real_departure_schedule_time",
    "real_arrival_schedule_date",
    "real_arrival_schedule_time",
    "flight_status",
    "received_at",
    "message_id",
)
HISTORY_KEY = ("airline", "flight_number", "departure_date")


def flight_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flight_records")


def as_history_rows(messages: DataFrame) -> DataFrame:
    """Messages in the flight history layout (key columns renamed)."""
    return messages.select(
        F.col("marketing_carrier_airline_id").alias("airline"),
        F.col("marketing_carrier_flight_number").alias("flight_number"),
        F.col("departure_schedule_date").alias("departure_date"),
        *HISTORY_COLUMNS[3:],
    )


def current_messages(messages: DataFrame) -> DataFrame:
    """The current message of every flight, in the flight history layout."""
    return latest_per_key(as_history_rows(messages), HISTORY_KEY, newest_first())


def with_delays(flights: DataFrame) -> DataFrame:
    """Add ``departure_delay``, ``arrival_delay`` (whole minutes) and ``is_late``."""
    dep = delay_minutes("departure_date", "departure_schedule_time", "real_departure_schedule_date", "real_departure_schedule_time")
    arr = delay_minutes("arrival_schedule_date", "arrival_schedule_time", "real_arrival_schedule_date", "real_arrival_schedule_time")
    return flights.withColumn("departure_delay", dep).withColumn("arrival_delay", arr).withColumn(
        "is_late", F.col("arrival_delay") >= 15
    )


def flight_history_upsert(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge the message feed into the stored flight history, one row per flight.

    The history is partitioned by departure month; a merge rewrites only the
    months its messages touch (late messages reach back days, so usually one
    or two).  The history holds one row per flight, so a month makes files of
    a useful size.  Replaying the same messages changes nothing.
    """
    store = store_dir or new_scratch_dir(spark, "flight_history_upsert")
    history = f"{store}/flight_history"
    staging = new_scratch_dir(spark, "flight_history_staging")
    merge_flight_messages(spark, history, flight_records(spark, tables_dir), staging)
    return spark.read.parquet(history).select(*HISTORY_COLUMNS)


def merge_flight_messages(spark: SparkSession, history_path: str, messages: DataFrame, staging_dir: str) -> None:
    """Upsert raw messages into the flight history at ``history_path``."""
    rows = as_history_rows(messages).withColumn("departure_month", F.trunc("departure_date", "month"))
    merge_latest(
        spark,
        history_path,
        rows,
        HISTORY_KEY,
        newest_first(),
        partition_col="departure_month",
        staging_dir=staging_dir,
    )


def flight_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure and arrival delay minutes and the late flag of every flight's current message."""
    flights = with_delays(current_messages(flight_records(spark, tables_dir)))
    return flights.select(
        *HISTORY_KEY, F.col("departure_delay").cast("int"), F.col("arrival_delay").cast("int"), "is_late"
    )


def flight_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight keys carried by more than one message, and how many distinct versions they have.

    A version is the message content without ``message_id`` and ``received_at``.
    """
    rows = as_history_rows(flight_records(spark, tables_dir)).dropna(subset=list(HISTORY_KEY))
    content = F.to_json(F.struct(*[F.col(c) for c in HISTORY_COLUMNS[3:-2]]))
    return (
        rows.groupBy(*HISTORY_KEY)
        .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct(content).alias("versions"))
        .filter(F.col("messages") > 1)
    )


def stale_flight_messages(spark: SparkSession, tables_dir: str, chunk_rows: int = 100_000) -> DataFrame:
    """Messages that arrived after a newer message of the same flight.

    Arrival order is the landed row order (file and row index).  A message is
    stale when some earlier row of its flight has a later ``received_at``, or
    an equal one with a larger ``message_id``: the running maximum of
    ``(received_at, message_id)`` over earlier rows exceeds its own.  The
    running maximum is computed in bounded chunks, so a flight key carrying a
    large share of the feed does not land in one task.
    """
    rows = _arrival_rows(spark, tables_dir).withColumn("_version", F.struct("received_at", "message_id"))
    marked = max_before(rows, HISTORY_KEY, "_file", "_row", "_version", "_newest_before", chunk_rows)
    return marked.filter(F.col("_newest_before") > F.col("_version")).select("message_id", *HISTORY_KEY, "received_at")


def _arrival_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table_in_arrival_order(spark, tables_dir, "flight_records")
    return raw.select(
        "message_id",
        F.col("marketing_carrier_airline_id").alias("airline"),
        F.col("marketing_carrier_flight_number").alias("flight_number"),
        F.col("departure_schedule_date").alias("departure_date"),
        "received_at",
        "_file",
        "_row",
    )


def route_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time performance per route over current messages."""
    flights = with_delays(current_messages(flight_records(spark, tables_dir)))
    measured = F.col("arrival_delay").isNotNull()
    agg = flights.groupBy("departure_airport", "arrival_airport").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(F.col("flight_status") == "CANCELLED", 1)).alias("cancelled"),
        F.count(F.when(measured, 1)).alias("measured"),
        F.count(F.when(F.col("arrival_delay") >= 15, 1)).alias("late"),
    )
    return agg.withColumn(
        "on_time_rate", F.when(F.col("measured") > 0, (F.col("measured") - F.col("late")) / F.col("measured"))
    )


def airline_daily_punctuality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily flights, late flights and average arrival delay per airline."""
    flights = with_delays(current_messages(flight_records(spark, tables_dir)))
    return flights.groupBy("airline", "departure_date").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(F.col("arrival_delay") >= 15, 1)).alias("late"),
        F.avg("arrival_delay").alias("avg_arrival_delay"),
    )


def approx_distinct_flights(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct flight numbers per airline (HyperLogLog++), exact message counts."""
    rows = flight_records(spark, tables_dir)
    return rows.groupBy(F.col("marketing_carrier_airline_id").alias("airline")).agg(
        F.approx_count_distinct("marketing_carrier_flight_number", rsd).alias("flight_numbers"),
        F.count(F.lit(1)).alias("messages"),
    )


def route_reachability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewest flights from every airport to every airport reachable on the flown network."""
    rows = flight_records(spark, tables_dir)
    edges = rows.select(F.col("departure_airport").alias("src"), F.col("arrival_airport").alias("dst")).dropna().distinct()
    return shortest_hops(edges).select(
        F.col("src").alias("origin"), F.col("dst").alias("destination"), F.col("hops").cast("int")
    )


# Reference SQL (DuckDB) for the exact flight queries, over the landed tables.

CURRENT_MESSAGES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT marketing_carrier_airline_id AS airline, marketing_carrier_flight_number AS flight_number,
         departure_schedule_date AS departure_date, * EXCLUDE (marketing_carrier_airline_id, marketing_carrier_flight_number, departure_schedule_date),
         row_number() OVER (PARTITION BY marketing_carrier_airline_id, marketing_carrier_flight_number, departure_schedule_date
                            ORDER BY received_at DESC, message_id DESC) AS rn
  FROM flight_records) WHERE rn = 1
"""

FLIGHT_HISTORY_SQL = f"""
SELECT airline, flight_number, departure_date, departure_airport, arrival_airport, route_sens, total_journey_duration,
       departure_schedule_time, departure_terminal, arrival_schedule_date, arrival_schedule_time, arrival_terminal,
       equipment_aircraft_code, real_departure_schedule_date, real_departure_schedule_time, real_arrival_schedule_date,
       real_arrival_schedule_time, flight_status, received_at, message_id
FROM ({CURRENT_MESSAGES_SQL})
"""

_DELAY_SQL = """
CAST(trunc(((date_diff('day', DATE '1970-01-01', {ad}) * 86400 + CASE WHEN regexp_matches({at}, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
  THEN CAST(substr({at},1,2) AS INT)*3600 + CAST(substr({at},4,2) AS INT)*60 + CAST(substr({at},7,2) AS INT) END)
 - (date_diff('day', DATE '1970-01-01', {sd}) * 86400 + CASE WHEN regexp_matches({st}, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
  THEN CAST(substr({st},1,2) AS INT)*3600 + CAST(substr({st},4,2) AS INT)*60 + CAST(substr({st},7,2) AS INT) END)) / 60.0) AS INTEGER)
"""

FLIGHT_DELAYS_BASE_SQL = f"""
SELECT *,
  {_DELAY_SQL.format(sd="departure_date", st="departure_schedule_time", ad="real_departure_schedule_date", at="real_departure_schedule_time")} AS departure_delay,
  {_DELAY_SQL.format(sd="arrival_schedule_date", st="arrival_schedule_time", ad="real_arrival_schedule_date", at="real_arrival_schedule_time")} AS arrival_delay
FROM ({CURRENT_MESSAGES_SQL})
"""

FLIGHT_DELAYS_SQL = f"""
SELECT airline, flight_number, departure_date, departure_delay, arrival_delay, arrival_delay >= 15 AS is_late
FROM ({FLIGHT_DELAYS_BASE_SQL})
"""

FLIGHT_KEY_VIOLATIONS_SQL = """
SELECT marketing_carrier_airline_id AS airline, marketing_carrier_flight_number AS flight_number,
       departure_schedule_date AS departure_date, count(*)::BIGINT AS messages,
       count(DISTINCT to_json(struct_pack(departure_airport, arrival_airport, route_sens, total_journey_duration,
             departure_schedule_time, departure_terminal, arrival_schedule_date, arrival_schedule_time, arrival_terminal,
             equipment_aircraft_code, real_departure_schedule_date, real_departure_schedule_time,
             real_arrival_schedule_date, real_arrival_schedule_time, flight_status)))::BIGINT AS versions
FROM flight_records
WHERE marketing_carrier_airline_id IS NOT NULL AND marketing_carrier_flight_number IS NOT NULL AND departure_schedule_date IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

STALE_FLIGHT_MESSAGES_SQL = """
WITH r AS (
  SELECT *, row_number() OVER () AS pos FROM flight_records
), m AS (
  SELECT r.*, max(struct_pack(received_at := received_at, message_id := message_id)) OVER (
           PARTITION BY marketing_carrier_airline_id, marketing_carrier_flight_number, departure_schedule_date
           ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM r)
SELECT message_id, marketing_carrier_airline_id AS airline, marketing_carrier_flight_number AS flight_number,
       departure_schedule_date AS departure_date, received_at
FROM m WHERE newest_before > struct_pack(received_at := received_at, message_id := message_id)
"""

ROUTE_ON_TIME_SQL = f"""
SELECT departure_airport, arrival_airport, count(*)::BIGINT AS flights,
       count(*) FILTER (WHERE flight_status = 'CANCELLED')::BIGINT AS cancelled,
       count(arrival_delay)::BIGINT AS measured,
       count(*) FILTER (WHERE arrival_delay >= 15)::BIGINT AS late,
       CASE WHEN count(arrival_delay) > 0 THEN (count(arrival_delay) - count(*) FILTER (WHERE arrival_delay >= 15)) / count(arrival_delay) END AS on_time_rate
FROM ({FLIGHT_DELAYS_BASE_SQL}) GROUP BY ALL
"""

AIRLINE_DAILY_PUNCTUALITY_SQL = f"""
SELECT airline, departure_date, count(*)::BIGINT AS flights,
       count(*) FILTER (WHERE arrival_delay >= 15)::BIGINT AS late, avg(arrival_delay) AS avg_arrival_delay
FROM ({FLIGHT_DELAYS_BASE_SQL}) GROUP BY ALL
"""
