"""Route schedules: the request grid, schedule rows, outcomes and route summaries.

Schedule requests ask, for an origin, a destination and a day, which flights
are scheduled.  Landed responses are parsed into one row per schedule entry;
a connection (a list of legs) or an entry without a marketing carrier is
rejected.  The request date is not stored, so a daily flight repeats once per
requested day; the repeats are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.json import (
    as_element_array,
    has_key,
    is_array,
    is_json_null,
    is_object,
    parse_body,
    vget,
    with_parsed_body,
)
from skyledger.plans.reference import ReferenceData
from skyledger.sources.store import append_table, append_with_ids
from skyledger.sources.tables import materialize, new_scratch_dir, read_table

# The seven requested days start on this date.
SCHEDULE_START = "2025-05-28"
SCHEDULE_DAYS = 7
ALL_DAYS = "1111111"
SCHEDULE_COLUMNS = ("flight_number", "airline_code", "departure_airport", "arrival_airport", "operating_days")


def schedule_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "schedule_responses")


def schedule_entries(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per entry of ``ScheduleResource.Schedule`` in status-200 JSON responses.

    A lone object counts as one entry; a missing path gives none.  Adds
    ``entry_pos`` and ``reject_reason`` (``connection``, ``no_carrier`` or null).
    ``keep`` names extra response columns to carry along.
    """
    ok = with_parsed_body(responses.filter(F.col("status") == 200)).filter(F.col("_v").isNotNull())
    node = vget(F.col("_v"), "$.ScheduleResource.Schedule")
    exploded = ok.select(
        "response_id",
        "origin",
        "destination",
        "departure_date",
        *keep,
        F.posexplode(as_element_array(node)).alias("entry_pos", "entry"),
    )
    flight = vget(F.col("entry"), "$.Flight")
    carrier = vget(F.col("entry"), "$.Flight.MarketingCarrier")
    reason = (
        F.when(is_array(flight), F.lit("connection"))
        .when(~is_object(flight) | carrier.isNull() | is_json_null(carrier), F.lit("no_carrier"))
    )
    return exploded.withColumn("entry_pos", F.col("entry_pos").cast("int")).withColumn("reject_reason", reason)


def operating_days(entry: Column) -> Column:
    """``OperatingDays.DaysOfOperation`` as text; ``1111111`` when either level is absent.

    An explicit JSON null stays null.
    """
    od = vget(entry, "$.OperatingDays")
    days = vget(entry, "$.OperatingDays.DaysOfOperation")
    return (
        F.when(~has_key(entry, "OperatingDays"), F.lit(ALL_DAYS))
        .when(is_json_null(od), F.lit(None).cast("string"))
        .when(~has_key(od, "DaysOfOperation"), F.lit(ALL_DAYS))
        .when(is_json_null(days), F.lit(None).cast("string"))
        .otherwise(vget(days, "$", "string"))
    )


def schedule_rows(responses: DataFrame) -> DataFrame:
    """Schedule rows from landed responses: carrier and number, the request's airports, operating days."""
    entries = schedule_entries(responses).filter(F.col("reject_reason").isNull())
    e = F.col("entry")
    return entries.select(
        vget(e, "$.Flight.MarketingCarrier.FlightNumber", "string").alias("flight_number"),
        vget(e, "$.Flight.MarketingCarrier.AirlineID", "string").alias("airline_code"),
        F.col("origin").alias("departure_airport"),
        F.col("destination").alias("arrival_airport"),
        operating_days(e).alias("operating_days"),
    )


def route_schedules_load(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Parse landed schedule responses and append the rows to the route schedules table."""
    store = store_dir or new_scratch_dir(spark, "route_schedules_load")
    rows = schedule_rows(schedule_responses(spark, tables_dir))
    append_table(rows, f"{store}/route_schedules")
    return spark.read.parquet(f"{store}/route_schedules").select(*SCHEDULE_COLUMNS)


def schedule_entry_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedule entries that cannot become rows, with the reason."""
    entries = schedule_entries(schedule_responses(spark, tables_dir))
    return entries.filter(F.col("reject_reason").isNotNull()).select(
        "response_id", "entry_pos", F.col("reject_reason").alias("reason")
    )


def schedule_request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: landed attempts, the final attempt's status and its entry count.

    The final attempt is the latest ``fetched_at`` (ties: larger id), picked
    with ``max_by`` inside a hash aggregation, so retries are combined on the
    map side.
    """
    responses = schedule_responses(spark, tables_dir)
    v = parse_body(F.col("body"))
    n_entries = F.when(
        (F.col("status") == 200) & v.isNotNull(), F.size(as_element_array(vget(v, "$.ScheduleResource.Schedule")))
    ).otherwise(F.lit(0))
    attempts = responses.select(
        "origin", "destination", "departure_date", "fetched_at", "response_id", "status", n_entries.alias("_n")
    )
    final = F.max_by(F.struct("status", "_n"), F.struct("fetched_at", "response_id"))
    return (
        attempts.groupBy("origin", "destination", "departure_date")
        .agg(F.count(F.lit(1)).alias("attempts"), final.alias("_final"))
        .select(
            "origin",
            "destination",
            "departure_date",
            "attempts",
            F.col("_final.status").alias("final_status"),
            F.col("_final._n").cast("int").alias("entries"),
        )
    )


def distinct_routes(rows: DataFrame) -> DataFrame:
    return rows.select("departure_airport", "arrival_airport").distinct()


def new_routes(pairs: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Rows for the routes table, without ids: pairs that it lacks, with the default distance and flag."""
    key = ["departure_airport", "arrival_airport"]
    if stored is not None:
        known = stored.select(*(F.col(c).alias(f"_{c}") for c in key))
        pairs = pairs.join(known, F.col(key[0]).eqNullSafe(F.col(f"_{key[0]}")) & F.col(key[1]).eqNullSafe(F.col(f"_{key[1]}")), "left_anti")
    return pairs.select(*key, F.lit(0).alias("distance"), F.lit(False).alias("important"))


def routes_from_schedules(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Derive the routes table: distinct airport pairs with schedule rows, default distance and flag."""
    store = store_dir or new_scratch_dir(spark, "routes_from_schedules")
    append_with_ids(spark, new_routes(distinct_routes(schedule_rows(schedule_responses(spark, tables_dir)))), f"{store}/routes")
    return spark.read.parquet(f"{store}/routes").select("id", "departure_airport", "arrival_airport", "distance", "important")


def weekly_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined days of operation per scheduled flight and route.

    A day is set when any usable 7-character 0/1 mask of the group sets it;
    other masks are ignored.  Null when the group has no usable mask.
    """
    rows = schedule_rows(schedule_responses(spark, tables_dir))
    usable = F.col("operating_days").rlike("^[01]{7}$")
    day_flags = [
        F.max(F.when(usable, F.substring("operating_days", i + 1, 1).cast("int"))).alias(f"_d{i}") for i in range(7)
    ]
    agg = rows.groupBy("airline_code", "flight_number", "departure_airport", "arrival_airport").agg(*day_flags)
    mask = F.concat(*[F.col(f"_d{i}").cast("string") for i in range(7)])
    count = sum((F.col(f"_d{i}") for i in range(7)), F.lit(0))
    return agg.select(
        "airline_code",
        "flight_number",
        "departure_airport",
        "arrival_airport",
        mask.alias("days_mask"),
        count.cast("int").alias("days_per_week"),
    )


def approx_route_count(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct routes per airline (HyperLogLog++) and exact schedule row counts."""
    rows = schedule_rows(schedule_responses(spark, tables_dir))
    return rows.groupBy("airline_code").agg(
        F.approx_count_distinct(F.struct("departure_airport", "arrival_airport"), rsd).alias("routes"),
        F.count(F.lit(1)).alias("rows"),
    )


def schedule_dates(start: str = SCHEDULE_START, days: int = SCHEDULE_DAYS) -> Column:
    """The requested days ``[start, start + days)`` as ``YYYY-MM-DD`` texts."""
    first = F.to_date(F.lit(start))
    return F.array(*[F.date_format(F.date_add(first, i), "yyyy-MM-dd") for i in range(days)])


def request_grid(airports: DataFrame, start: str = SCHEDULE_START, days: int = SCHEDULE_DAYS) -> DataFrame:
    """Every ordered pair of different airport codes on each requested day.

    The output is quadratic in the number of airports by definition
    (``days x N x (N - 1)`` requests).  The pair join is a nested-loop join;
    the codes are written once, so that Spark knows their size and broadcasts
    the inner side only if it is small.  Days are added with ``explode`` rather than a join.
    """
    codes = airports.select(F.col("iata_code").alias("code")).filter(F.col("code").isNotNull()).distinct()
    codes = materialize(codes, "airport-codes")
    inner = codes.select(F.col("code").alias("destination"))
    pairs = codes.select(F.col("code").alias("origin")).join(inner, F.col("origin") != F.col("destination"))
    return pairs.select("origin", "destination", F.explode(schedule_dates(start, days)).alias("departure_date"))


def route_request_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The schedule request grid over the loaded airports and the seven requested days."""
    return request_grid(ReferenceData(spark, tables_dir).airports())


# Reference SQL (DuckDB) for the schedule jobs, over the landed tables.

_SQL_SCHEDULE_COUNT = """CASE WHEN json_extract({b}, '$.ScheduleResource.Schedule') IS NULL
       OR json_type({b}, '$.ScheduleResource.Schedule') = 'NULL' THEN 0
  WHEN json_type({b}, '$.ScheduleResource.Schedule') = 'ARRAY' THEN json_array_length({b}, '$.ScheduleResource.Schedule')
  ELSE 1 END"""

SCHEDULE_ENTRIES_SQL = f"""
WITH r AS (
  SELECT response_id, origin, destination, departure_date, body::JSON AS body
  FROM schedule_responses WHERE status = 200 AND coalesce(json_valid(body), false)
), e AS (
  SELECT response_id, origin, destination, departure_date, t.pos::INTEGER AS entry_pos,
         CASE WHEN json_type(body, '$.ScheduleResource.Schedule') = 'ARRAY'
              THEN json_extract(body, '$.ScheduleResource.Schedule[' || t.pos || ']')
              ELSE json_extract(body, '$.ScheduleResource.Schedule') END AS entry
  FROM r, range(({_SQL_SCHEDULE_COUNT.format(b="r.body")})::BIGINT) t(pos)
)
SELECT *, CASE WHEN json_type(entry, '$.Flight') = 'ARRAY' THEN 'connection'
               WHEN coalesce(json_type(entry, '$.Flight') <> 'OBJECT', true)
                    OR json_extract(entry, '$.Flight.MarketingCarrier') IS NULL
                    OR json_type(entry, '$.Flight.MarketingCarrier') = 'NULL' THEN 'no_carrier' END AS reject_reason
FROM e
"""

ROUTE_SCHEDULES_SQL = f"""
SELECT entry->>'$.Flight.MarketingCarrier.FlightNumber' AS flight_number,
       entry->>'$.Flight.MarketingCarrier.AirlineID' AS airline_code,
       origin AS departure_airport, destination AS arrival_airport,
       CASE WHEN json_extract(entry, '$.OperatingDays') IS NULL THEN '1111111'
            WHEN json_type(entry, '$.OperatingDays') = 'NULL' THEN NULL
            WHEN json_extract(entry, '$.OperatingDays.DaysOfOperation') IS NULL THEN '1111111'
            WHEN json_type(entry, '$.OperatingDays.DaysOfOperation') = 'NULL' THEN NULL
            ELSE entry->>'$.OperatingDays.DaysOfOperation' END AS operating_days
FROM ({SCHEDULE_ENTRIES_SQL}) WHERE reject_reason IS NULL
"""

SCHEDULE_ENTRY_REJECTS_SQL = (
    f"SELECT response_id, entry_pos, reject_reason AS reason FROM ({SCHEDULE_ENTRIES_SQL}) WHERE reject_reason IS NOT NULL"
)

SCHEDULE_REQUEST_OUTCOMES_SQL = f"""
WITH a AS (
  SELECT origin, destination, departure_date, status,
         CASE WHEN status = 200 AND coalesce(json_valid(body), false) THEN {_SQL_SCHEDULE_COUNT.format(b="body")} ELSE 0 END AS n,
         row_number() OVER (PARTITION BY origin, destination, departure_date ORDER BY fetched_at DESC, response_id DESC) AS rn,
         count(*) OVER (PARTITION BY origin, destination, departure_date) AS attempts
  FROM schedule_responses)
SELECT origin, destination, departure_date, attempts::BIGINT AS attempts, status AS final_status, n::INTEGER AS entries
FROM a WHERE rn = 1
"""

ROUTES_WITHOUT_IDS_SQL = f"""
SELECT DISTINCT departure_airport, arrival_airport, 0 AS distance, false AS important FROM ({ROUTE_SCHEDULES_SQL})
"""

WEEKLY_FREQUENCY_SQL = f"""
WITH g AS (
  SELECT airline_code, flight_number, departure_airport, arrival_airport,
         {", ".join(f"max(CASE WHEN regexp_full_match(operating_days, '[01]{{7}}') THEN substr(operating_days, {i + 1}, 1)::INTEGER END) AS d{i}" for i in range(7))}
  FROM ({ROUTE_SCHEDULES_SQL}) GROUP BY ALL)
SELECT airline_code, flight_number, departure_airport, arrival_airport,
       {" || ".join(f"d{i}::VARCHAR" for i in range(7))} AS days_mask,
       ({" + ".join(f"d{i}" for i in range(7))})::INTEGER AS days_per_week
FROM g
"""
