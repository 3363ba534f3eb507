"""What landed data breaks of the rules that the stored tables declare: required columns, lengths, types and keys.

Loads drop, null or keep such values quietly.  These jobs look at the values as
they were landed, before a load decides, so that a feed that changes is noticed.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.json import vget
from skyledger.functions.text import is_decimal_text, is_present, measure_value
from skyledger.functions.time import time_of_day_seconds
from skyledger.plans.bts import MEASURES, TEXT_LIMITS, bts_lines, historical_flights_load
from skyledger.plans.flights import CURRENT_MESSAGES_SQL, as_history_rows, current_messages, flight_records
from skyledger.plans.reference import (
    AIRPORTS_LOAD_SQL,
    COORDINATE_PATHS,
    ENDPOINTS,
    REQUIRED,
    TABLE_NAMES,
    ReferenceData,
    dimension_fields,
    foreign_key_violations,
)
from skyledger.plans.schedules import ROUTES_WITHOUT_IDS_SQL, distinct_routes, schedule_responses, schedule_rows
from skyledger.operators.quality import TABLE_SPECS
from skyledger.sources.csv import delay_lines
from skyledger.sources.tables import new_scratch_dir, read_table

# Text lengths of the flight history; its status and its times have no limit.
FLIGHT_TEXT_LIMITS = {
    "airline": 10, "flight_number": 10, "departure_airport": 10, "arrival_airport": 10, "route_sens": 5, "total_journey_duration": 15,
    "departure_terminal": 10, "arrival_terminal": 10, "equipment_aircraft_code": 10,
}
FLIGHT_TIMES = ("departure_schedule_time", "arrival_schedule_time", "real_departure_schedule_time", "real_arrival_schedule_time")


class Rule(NamedTuple):
    """A rule of a stored column: the landed value, and whether it breaks the rule (null: it doesn't)."""

    column: str
    name: str
    value: Column
    broken: Column


def too_long(limits: dict[str, int], values: dict[str, Column] | None = None) -> list[Rule]:
    """Texts may not have more characters than their column holds."""
    of = lambda c: values[c] if values else F.col(c)
    return [Rule(c, "length", of(c), F.length(of(c)) > n) for c, n in limits.items()]


def broken_rules(rules: Sequence[Rule]) -> Column:
    """All rules that a row breaks, as an array of ``column, rule, value``; one expression, so one pass checks all of them."""
    found = [F.when(r.broken, F.struct(F.lit(r.column).alias("column"), F.lit(r.name).alias("rule"), r.value.alias("value"))) for r in rules]
    return F.filter(F.array(*found), lambda x: x.isNotNull())


def dimension_rules(endpoint: str) -> list[Rule]:
    """Rules of a reference dimension over its landed ``record``."""
    fields = dimension_fields(endpoint)
    limits = {c.name: c.max_length for c in TABLE_SPECS[TABLE_NAMES[endpoint]].columns if c.max_length}
    rules = [Rule(c, "required", fields[c], ~is_present(fields[c])) for c in REQUIRED[endpoint]] + too_long(limits, fields)
    if endpoint == "airports":
        for c, path in COORDINATE_PATHS.items():
            text = vget(F.col("record"), path, "string")
            rules.append(Rule(c, "type", text, text.isNotNull() & fields[c].isNull()))
    return rules


def measure_rules() -> list[Rule]:
    """Measures are 32-bit integers.  Other texts than numbers are no measures at all and load as null."""
    return [Rule(m, "type", F.col(m), is_decimal_text(m) & measure_value(m).isNull()) for m in MEASURES]


def time_rules() -> list[Rule]:
    return [Rule(c, "type", F.col(c), F.col(c).isNotNull() & time_of_day_seconds(c).isNull()) for c in FLIGHT_TIMES]


def load_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed values that break a declared rule of the table they are meant for, with how often each occurs.

    Every source is read once.  Values are counted before the shuffle, so one bad
    value in a third of all rows is one row for each task.
    """
    records = ReferenceData(spark, tables_dir).records
    by_endpoint = F.coalesce(*(F.when(F.col("endpoint") == e, broken_rules(dimension_rules(e))) for e in ENDPOINTS))
    lines = bts_lines(spark, tables_dir).unionByName(delay_lines(read_table(spark, tables_dir, "delay_files")))
    messages = as_history_rows(flight_records(spark, tables_dir))
    found = [
        records.select(F.col("endpoint").alias("table"), F.explode(by_endpoint).alias("x")),
        lines.select(F.lit("bts_flight_history").alias("table"), F.explode(broken_rules(too_long(TEXT_LIMITS) + measure_rules())).alias("x")),
        messages.select(F.lit("flight_history").alias("table"), F.explode(broken_rules(too_long(FLIGHT_TEXT_LIMITS) + time_rules())).alias("x")),
    ]
    values = found[0].union(found[1]).union(found[2]).select("table", "x.*")
    return values.groupBy("table", "column", "rule", "value").agg(F.count(F.lit(1)).alias("rows"))


def route_label_integrity(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Foreign keys of routes, delay labels and flights: values without a parent, with the child rows that hold each.

    A route's airports must be loaded, a label must belong to a row of the delay
    history, and a flight must fly a route that schedules announce, in that
    direction.  Rows with a null in the key pass.
    """
    store = store_dir or new_scratch_dir(spark, "route_label_integrity")
    airports = ReferenceData(spark, tables_dir).airports()
    routes = distinct_routes(schedule_rows(schedule_responses(spark, tables_dir)))
    labels = historical_flights_load(spark, tables_dir, store)
    history = spark.read.parquet(f"{store}/bts_flight_history")
    single = [
        foreign_key_violations(routes, "departure_airport", airports, "iata_code", "routes"),
        foreign_key_violations(routes, "arrival_airport", airports, "iata_code", "routes"),
        foreign_key_violations(labels, "bts_flight_history_id", history, "id", "historical_flights"),
    ]
    pair = ["departure_airport", "arrival_airport"]
    flown = current_messages(flight_records(spark, tables_dir)).dropna(subset=pair).groupBy(*pair).agg(F.count(F.lit(1)).alias("rows"))
    found = flown.join(routes, pair, "left_anti").select(
        F.lit("flight_history").alias("child"), F.lit("route").alias("column"), F.col(pair[0]).alias("value"), F.col(pair[1]).alias("second_value"), "rows"
    )
    for violations in single:
        found = found.unionByName(violations.withColumns({"value": F.col("value").cast("string"), "second_value": F.lit(None).cast("string")}))
    return found


# Reference SQL (DuckDB) over the landed tables.  Labels are made from the history that they point to, so none can lack it.
ROUTE_LABEL_INTEGRITY_SQL = f"""
WITH r AS ({ROUTES_WITHOUT_IDS_SQL}), a AS ({AIRPORTS_LOAD_SQL}), f AS ({CURRENT_MESSAGES_SQL})
SELECT 'routes' AS child, 'departure_airport' AS "column", departure_airport AS value, NULL::VARCHAR AS second_value, count(*)::BIGINT AS rows
FROM r WHERE departure_airport NOT IN (SELECT iata_code FROM a WHERE iata_code IS NOT NULL) GROUP BY ALL
UNION ALL
SELECT 'routes', 'arrival_airport', arrival_airport, NULL, count(*)
FROM r WHERE arrival_airport NOT IN (SELECT iata_code FROM a WHERE iata_code IS NOT NULL) GROUP BY ALL
UNION ALL
SELECT 'flight_history', 'route', f.departure_airport, f.arrival_airport, count(*)
FROM f ANTI JOIN r USING (departure_airport, arrival_airport)
WHERE f.departure_airport IS NOT NULL AND f.arrival_airport IS NOT NULL GROUP BY ALL
"""
