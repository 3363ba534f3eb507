"""Weather: requests, stamped documents, validity, retention and summaries.

A weather document is built from one landed status-200 response: the airport,
the ingestion time as ``timestamp``, ``valid_until`` 90 minutes later, and the
temperature, wind speed, visibility and condition list read from the JSON
body.  Documents are live in ``[timestamp, valid_until)``.

The weather store is partitioned by UTC month: a month of polls of every
airport makes files of a useful size, and time-bounded readers (live
documents, retention) prune to the months they need.

Scale notes.  Parsing is a narrow projection.  One hub airport receives a
large share of polls; the per-airport aggregations here are hash aggregations
with map-side partial aggregation (including the percentile sketches), and
"latest per airport" uses a ranked window whose group limit runs before the
shuffle, so the hub never sends all of its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.json import (
    has_key,
    is_array,
    is_integral,
    is_json_null,
    is_number,
    is_object,
    vget,
    with_parsed_body,
)
from skyledger.functions.time import plus_minutes, utc_day, utc_instant, utc_month
from skyledger.functions.urls import with_query
from skyledger.operators.keys import first_per_key, latest_per_key
from skyledger.plans.reference import ReferenceData
from skyledger.sources.store import append_table
from skyledger.sources.tables import new_scratch_dir, read_table

VALIDITY_MINUTES = 90
HOURLY_SUMS = ("observations", "temperature_sum", "temperatures", "max_wind_speed", "min_visibility")
DOCUMENT_COLUMNS = (
    "response_id",
    "airport",
    "timestamp",
    "valid_until",
    "temperature",
    "wind_speed",
    "visibility",
    "conditions",
)
DEFAULT_AS_OF = "2024-12-01 12:00:00"
WEATHER_API = "https://weather.api.invalid/data/2.5/weather"


def weather_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_responses")


def _parsed(responses: DataFrame) -> DataFrame:
    return with_parsed_body(responses).select(
        "*",
        vget(F.col("_v"), "$.main.temp").alias("_temp"),
        vget(F.col("_v"), "$.wind.speed").alias("_wind"),
        vget(F.col("_v"), "$.weather").alias("_weather"),
        vget(F.col("_v"), "$.visibility").alias("_vis"),
    )


def _reject_reason() -> Column:
    return (
        F.when(~is_object(F.col("_v")), F.lit("not_json"))
        .when(~is_number(F.col("_temp")), F.lit("no_temperature"))
        .when(~is_number(F.col("_wind")), F.lit("no_wind_speed"))
        .when(~is_array(F.col("_weather")), F.lit("no_conditions"))
    )


def weather_documents(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stamped weather documents from landed responses (status 200 with a usable body).

    ``visibility`` is 0 when the key is absent and null when it is JSON null.
    ``conditions`` lists the ``main`` field of each ``weather`` entry in order.
    ``keep`` names extra response columns to carry along.
    """
    p = _parsed(responses).filter((F.col("status") == 200) & _reject_reason().isNull())
    visibility = (
        F.when(~has_key(F.col("_v"), "visibility"), F.lit(0))
        .when(is_json_null(F.col("_vis")), F.lit(None).cast("int"))
        .otherwise(vget(F.col("_vis"), "$", "int"))
    )
    entries = F.try_variant_get(F.col("_weather"), F.lit("$"), "array<variant>")
    conditions = F.transform(entries, lambda e: F.try_variant_get(e, F.lit("$.main"), "string"))
    return p.select(
        "response_id",
        "airport",
        F.col("fetched_at").alias("timestamp"),
        plus_minutes("fetched_at", VALIDITY_MINUTES).alias("valid_until"),
        vget(F.col("_temp"), "$", "double").alias("temperature"),
        vget(F.col("_wind"), "$", "double").alias("wind_speed"),
        visibility.alias("visibility"),
        conditions.alias("conditions"),
        *keep,
    )


def distinct_documents(responses: DataFrame) -> DataFrame:
    """Documents with repeated landings (same airport, fetched_at and body) counted once."""
    docs = weather_documents(responses, keep=("body",)).withColumn("_body_hash", F.sha2("body", 256)).drop("body")
    # The window shuffles a 32-byte digest, not the body text.
    return first_per_key(docs, ["airport", "timestamp", "_body_hash"], ["response_id"]).drop("_body_hash")


def weather_snapshots_load(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Build stamped documents from landed responses and append them to the weather store."""
    store = store_dir or new_scratch_dir(spark, "weather_snapshots_load")
    docs = weather_documents(weather_responses(spark, tables_dir))
    append_table(docs.withColumn("month", utc_month("timestamp")), f"{store}/weather", partition_by=("month",))
    return spark.read.parquet(f"{store}/weather").select(*DOCUMENT_COLUMNS)


def weather_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status-200 responses that yield no document, with the first reason that applies."""
    p = _parsed(weather_responses(spark, tables_dir)).filter(F.col("status") == 200)
    return p.select("response_id", "airport", _reject_reason().alias("reason")).filter(F.col("reason").isNotNull())


def weather_document_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check documents built from every status-200 JSON body against the document schema.

    Fields missing from the body stay missing.  One row per response and
    violated field; ``rule`` is ``required`` (missing or null) or ``type``.
    """
    p = _parsed(weather_responses(spark, tables_dir)).filter((F.col("status") == 200) & F.col("_v").isNotNull())

    def rule(value: Column, type_ok: Column) -> Column:
        missing = value.isNull() | is_json_null(value)
        return F.when(missing, F.lit("required")).when(~type_ok, F.lit("type"))

    entries = F.try_variant_get(F.col("_weather"), F.lit("$"), "array<variant>")
    mains_are_text = F.forall(
        entries, lambda e: F.coalesce(F.schema_of_variant(vget(e, "$.main")) == "STRING", F.lit(False))
    )
    checks = [
        ("airport", F.when(F.col("airport").isNull(), F.lit("required"))),
        ("timestamp", F.when(F.col("fetched_at").isNull(), F.lit("required"))),
        ("valid_until", F.when(F.col("fetched_at").isNull(), F.lit("required"))),
        ("weather.temperature", rule(F.col("_temp"), is_number(F.col("_temp")))),
        ("weather.wind_speed", rule(F.col("_wind"), is_number(F.col("_wind")))),
        ("weather.visibility", rule(F.col("_vis"), is_integral(F.col("_vis")))),
        ("weather.conditions", rule(F.col("_weather"), is_array(F.col("_weather")) & F.coalesce(mains_are_text, F.lit(False)))),
    ]
    found = F.array(*[F.struct(F.lit(name).alias("field"), r.alias("rule")) for name, r in checks])
    return (
        p.select("response_id", F.explode(F.filter(found, lambda x: x["rule"].isNotNull())).alias("x"))
        .select("response_id", "x.field", "x.rule")
    )


def live_at(docs: DataFrame, as_of: str | Column) -> DataFrame:
    """Documents live at ``as_of``: ``timestamp <= as_of < valid_until`` (end exclusive)."""
    t = as_of if isinstance(as_of, Column) else utc_instant(as_of)
    # Written as bounds on ``timestamp`` alone so both reach the Parquet scan.
    return docs.filter((F.col("timestamp") <= t) & (F.col("timestamp") > plus_minutes(t, -VALIDITY_MINUTES)))


def live_weather(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Weather documents live at the instant ``as_of`` (UTC, ``yyyy-MM-dd HH:mm:ss``)."""
    return live_at(weather_documents(weather_responses(spark, tables_dir)), utc_instant(as_of))


def not_expired(docs: DataFrame, as_of: Column) -> DataFrame:
    """Documents whose ``timestamp + 90 minutes`` is after ``as_of`` (future ones included)."""
    return docs.filter(F.col("timestamp") > plus_minutes(as_of, -VALIDITY_MINUTES))


def weather_retention(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, store_dir: str | None = None
) -> DataFrame:
    """Rewrite the weather store to a new location keeping documents not expired at ``as_of``.

    Parquet files cannot delete rows, so retention writes the survivors to a
    new folder; readers switch to it and the old folder can be dropped by its
    owner.  Expiry counts from ``timestamp`` and ignores any stored
    ``valid_until``.
    """
    store = store_dir or new_scratch_dir(spark, "weather_retention")
    current = f"{store}/weather"
    docs = weather_documents(weather_responses(spark, tables_dir))
    append_table(docs.withColumn("month", utc_month("timestamp")), current, partition_by=("month",))
    survivors = f"{store}/weather-retained"
    oldest = utc_month(plus_minutes(utc_instant(as_of), -VALIDITY_MINUTES))
    kept = not_expired(spark.read.parquet(current).filter(F.col("month") >= oldest), utc_instant(as_of))  # earlier months are not read
    append_table(kept, survivors, partition_by=("month",))
    return spark.read.parquet(survivors).select(*DOCUMENT_COLUMNS)


def latest_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent document per airport (ties: larger response id)."""
    docs = weather_documents(weather_responses(spark, tables_dir))
    return latest_per_key(docs, ["airport"], [F.col("timestamp").desc(), F.col("response_id").desc()]).select(
        *DOCUMENT_COLUMNS
    )


def weather_condition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airport, UTC day and condition, how many distinct documents report it."""
    docs = distinct_documents(weather_responses(spark, tables_dir))
    return (
        docs.select("airport", utc_day("timestamp").alias("day"), F.explode(F.array_distinct("conditions")).alias("condition"))
        .filter(F.col("condition").isNotNull())
        .groupBy("airport", "day", "condition")
        .agg(F.count(F.lit(1)).alias("documents"))
    )


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile temperature per airport."""
    docs = weather_documents(weather_responses(spark, tables_dir))
    agg = docs.groupBy("airport").agg(
        F.count(F.lit(1)).alias("observations"),
        F.percentile_approx("temperature", [0.5, 0.9], accuracy).alias("_p"),
    )
    return agg.select("airport", "observations", F.get("_p", 0).alias("p50"), F.get("_p", 1).alias("p90"))


def hourly_sums(docs: DataFrame) -> DataFrame:
    """What documents add to their airport's UTC hour; sums of different documents can be merged."""
    return docs.groupBy("airport", F.window("timestamp", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.sum("temperature").alias("temperature_sum"),
        F.count("temperature").alias("temperatures"),
        F.max("wind_speed").alias("max_wind_speed"),
        F.min("visibility").alias("min_visibility"),
    ).select("airport", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *HOURLY_SUMS)


def merge_hourly_sums(sums: DataFrame) -> DataFrame:
    """Per airport and UTC hour: observations, mean temperature, max wind, min visibility."""
    return sums.groupBy("airport", "window_start", "window_end").agg(
        F.sum("observations").alias("observations"),
        F.try_divide(F.sum("temperature_sum"), F.sum("temperatures")).alias("avg_temperature"),
        F.max("max_wind_speed").alias("max_wind_speed"),
        F.min("min_visibility").alias("min_visibility"),
    )


def hourly_windows(docs: DataFrame) -> DataFrame:
    """The hourly windows of all ``docs``."""
    return merge_hourly_sums(hourly_sums(docs))


def weather_requests(
    spark: SparkSession, tables_dir: str, base_url: str = WEATHER_API
) -> DataFrame:
    """One weather request per loaded airport with both coordinates (0.0 is valid)."""
    airports = ReferenceData(spark, tables_dir).airports()
    located = airports.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return located.select(
        F.col("iata_code").alias("airport"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
        with_query(base_url, {"lat": F.col("latitude"), "lon": F.col("longitude"), "units": F.lit("metric")}).alias("url"),
    )


def located_airport_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest weather document of every loaded airport with both coordinates.

    An inner join of the weather request list with the latest document per
    airport: an airport whose polls never produced a document is dropped, as
    a failed lookup drops it from a polling run.
    """
    requests = weather_requests(spark, tables_dir).select("airport", "lat", "lon")
    return requests.join(latest_weather(spark, tables_dir), "airport").select(
        "airport", "lat", "lon", "response_id", "timestamp", "valid_until", "temperature", "wind_speed", "visibility", "conditions"
    )


# Reference SQL (DuckDB) for the weather jobs, over the landed tables.

_SQL_NUMBER = "json_type(body, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"

WEATHER_PARSED_SQL = f"""
SELECT response_id, airport, status, body, fetched_at,
       CASE WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'not_json'
            WHEN NOT coalesce({_SQL_NUMBER.format(path="$.main.temp")}, false) THEN 'no_temperature'
            WHEN NOT coalesce({_SQL_NUMBER.format(path="$.wind.speed")}, false) THEN 'no_wind_speed'
            WHEN NOT coalesce(json_type(body, '$.weather') = 'ARRAY', false) THEN 'no_conditions' END AS reason
FROM weather_responses WHERE status = 200
"""

WEATHER_DOCUMENTS_SQL = f"""
SELECT response_id, airport, fetched_at AS "timestamp", fetched_at + INTERVAL 90 MINUTE AS valid_until,
       (body->>'$.main.temp')::DOUBLE AS temperature, (body->>'$.wind.speed')::DOUBLE AS wind_speed,
       CASE WHEN json_extract(body, '$.visibility') IS NULL THEN 0
            WHEN json_type(body, '$.visibility') = 'NULL' THEN NULL
            ELSE TRY_CAST(body->>'$.visibility' AS INTEGER) END AS visibility,
       list_transform(json_extract(body, '$.weather[*]'), lambda w: w->>'$.main') AS conditions,
       body
FROM ({WEATHER_PARSED_SQL}) WHERE reason IS NULL
"""

WEATHER_SNAPSHOTS_SQL = (
    "SELECT response_id, airport, timestamp, valid_until, temperature, wind_speed, visibility, conditions "
    f"FROM ({WEATHER_DOCUMENTS_SQL})"
)

WEATHER_REJECTS_SQL = f"SELECT response_id, airport, reason FROM ({WEATHER_PARSED_SQL}) WHERE reason IS NOT NULL"

LIVE_WEATHER_SQL = (
    f"SELECT * FROM ({WEATHER_SNAPSHOTS_SQL}) "
    "WHERE timestamp <= TIMESTAMPTZ '2024-12-01 12:00:00+00' AND TIMESTAMPTZ '2024-12-01 12:00:00+00' < valid_until"
)

WEATHER_RETENTION_SQL = f"SELECT * FROM ({WEATHER_SNAPSHOTS_SQL}) WHERE valid_until > TIMESTAMPTZ '2024-12-01 12:00:00+00'"

LATEST_WEATHER_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY airport ORDER BY timestamp DESC, response_id DESC) AS rn
  FROM ({WEATHER_SNAPSHOTS_SQL})) WHERE rn = 1
"""

DISTINCT_DOCUMENTS_SQL = f"""
SELECT * EXCLUDE (rn, body) FROM (
  SELECT *, row_number() OVER (PARTITION BY airport, timestamp, body ORDER BY response_id) AS rn
  FROM ({WEATHER_DOCUMENTS_SQL})) WHERE rn = 1
"""

WEATHER_CONDITION_COUNTS_SQL = f"""
SELECT airport, CAST(timezone('UTC', timestamp) AS DATE) AS day, condition, count(*)::BIGINT AS documents
FROM (SELECT airport, timestamp, unnest(list_distinct(conditions)) AS condition FROM ({DISTINCT_DOCUMENTS_SQL}))
WHERE condition IS NOT NULL GROUP BY ALL
"""

WEATHER_HOURLY_WINDOWS_SQL = f"""
SELECT airport, date_trunc('hour', timezone('UTC', timestamp)) AS window_start,
       date_trunc('hour', timezone('UTC', timestamp)) + INTERVAL 1 HOUR AS window_end,
       count(*)::BIGINT AS observations, avg(temperature) AS avg_temperature, max(wind_speed) AS max_wind_speed,
       min(visibility) AS min_visibility
FROM ({DISTINCT_DOCUMENTS_SQL}) GROUP BY ALL
"""

WEATHER_DOCUMENT_VIOLATIONS_SQL = """
WITH b AS (
  SELECT response_id, airport, fetched_at, body FROM weather_responses
  WHERE status = 200 AND coalesce(json_valid(body), false)
), c AS (
  SELECT response_id,
    CASE WHEN json_extract(body, '$.main.temp') IS NULL OR json_type(body, '$.main.temp') = 'NULL' THEN 'required'
         WHEN json_type(body, '$.main.temp') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'type' END AS t,
    CASE WHEN json_extract(body, '$.wind.speed') IS NULL OR json_type(body, '$.wind.speed') = 'NULL' THEN 'required'
         WHEN json_type(body, '$.wind.speed') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'type' END AS w,
    CASE WHEN json_extract(body, '$.visibility') IS NULL OR json_type(body, '$.visibility') = 'NULL' THEN 'required'
         WHEN json_type(body, '$.visibility') NOT IN ('BIGINT', 'UBIGINT')
              OR TRY_CAST(body->>'$.visibility' AS INTEGER) IS NULL THEN 'type' END AS v,
    CASE WHEN json_extract(body, '$.weather') IS NULL OR json_type(body, '$.weather') = 'NULL' THEN 'required'
         WHEN json_type(body, '$.weather') <> 'ARRAY'
              OR NOT coalesce(list_bool_and(list_transform(json_extract(body, '$.weather[*]'),
                     lambda x: coalesce(json_type(x, '$.main') = 'VARCHAR', false))), true) THEN 'type' END AS c
  FROM b)
SELECT response_id, 'weather.temperature' AS field, t AS rule FROM c WHERE t IS NOT NULL
UNION ALL SELECT response_id, 'weather.wind_speed', w FROM c WHERE w IS NOT NULL
UNION ALL SELECT response_id, 'weather.visibility', v FROM c WHERE v IS NOT NULL
UNION ALL SELECT response_id, 'weather.conditions', c FROM c WHERE c IS NOT NULL
"""
