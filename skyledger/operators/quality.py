"""Schema conformance and integrity checks that return the offending rows.

Parquet tables carry no constraints, so the rules of the stored tables (types,
required columns, text lengths, defaults, keys) are checked by Spark jobs:
``conform`` splits rows into valid and rejected ones with the reasons,
``unique_key_violations`` finds repeated keys, and ``load_counts`` counts rows
as a side effect of the write that consumes them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    type: str
    max_length: int | None = None
    required: bool = False
    default: object = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...] = ()


def _text(n: int, name: str, required: bool = False) -> ColumnSpec:
    return ColumnSpec(name, "string", n, required)


# Stored tables: column types, text lengths, required columns, defaults and keys.
TABLE_SPECS = {
    "countries": TableSpec("countries", (_text(10, "code", True), _text(100, "name")), ("code",)),
    "cities": TableSpec(
        "cities", (_text(10, "city_code", True), _text(100, "name"), _text(10, "country_code")), ("city_code",)
    ),
    "airports": TableSpec(
        "airports",
        (
            _text(10, "iata_code", True),
            _text(255, "name"),
            _text(10, "city_code"),
            _text(10, "country_code"),
            ColumnSpec("latitude", "double"),
            ColumnSpec("longitude", "double"),
            _text(100, "timezone"),
            _text(10, "utc_offset"),
            _text(80, "location_type"),
        ),
        ("iata_code",),
    ),
    "airlines": TableSpec(
        "airlines", (_text(10, "airline_code", True), _text(255, "airline_name"), _text(10, "airline_code_icao")), ("airline_code",)
    ),
    "aircrafts": TableSpec(
        "aircrafts", (_text(10, "aircraft_code", True), _text(10, "airline_equip_code"), _text(100, "model")), ("aircraft_code",)
    ),
    "routes": TableSpec(
        "routes",
        (
            ColumnSpec("id", "bigint", required=True),
            _text(10, "departure_airport"),
            _text(10, "arrival_airport"),
            ColumnSpec("distance", "int", required=True, default=0),
            ColumnSpec("important", "boolean", required=True, default=False),
        ),
        ("id",),
    ),
    "historical_flights": TableSpec(
        "historical_flights",
        (
            ColumnSpec("id", "bigint", required=True),
            _text(20, "source", True),
            ColumnSpec("delay_minutes", "int"),
            ColumnSpec("is_delayed", "boolean"),
            ColumnSpec("bts_flight_history_id", "bigint"),
        ),
        ("id",),
    ),
}


def conform(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Cast to the table's types and check it; return ``(valid, rejected)``.

    Omitted columns get their default (or null).  A row is rejected when a
    present value does not cast, a required column is null, or a text is
    longer than allowed; ``rejected`` keeps the input row and adds
    ``reasons`` (``type:<col>``, ``required:<col>``, ``length:<col>``).
    """
    casts, checks = [], []
    for c in spec.columns:
        if c.name in df.columns:
            raw = F.col(c.name)
            value = raw.try_cast(c.type)
            checks.append(F.when(raw.isNotNull() & value.isNull(), F.lit(f"type:{c.name}")))
        else:
            value = F.lit(c.default).cast(c.type)
        if c.required:
            checks.append(F.when(value.isNull(), F.lit(f"required:{c.name}")))
        if c.max_length is not None:
            checks.append(F.when(F.length(value) > c.max_length, F.lit(f"length:{c.name}")))
        casts.append(value.alias(c.name))
    reasons = F.filter(F.array(*checks), lambda r: r.isNotNull()) if checks else F.array().cast("array<string>")
    tagged = df.withColumn("_reasons", reasons)
    valid = tagged.filter(F.size("_reasons") == 0).select(*casts)
    rejected = tagged.filter(F.size("_reasons") > 0).withColumnRenamed("_reasons", "reasons")
    return valid, rejected


def unique_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with their row count.

    A null in any key column exempts the row, as a unique constraint does.
    Counting is a hash aggregation with map-side partial counts.
    """
    not_null: Column = F.lit(True)
    for k in key:
        not_null = not_null & F.col(k).isNotNull()
    return df.filter(not_null).groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def stored_key_conflicts(df: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is already stored (a semi join on the key)."""
    return df.join(stored.select(*key).distinct(), list(key), "left_semi")


def load_counts(df: DataFrame, name: str = "load") -> tuple[DataFrame, Observation]:
    """Count rows while another action (usually the write) consumes ``df``.

    Returns the observed frame and an ``Observation`` whose ``get["rows"]``
    holds the count once that action has run; no extra pass over the data.
    """
    observation = Observation(name)
    return df.observe(observation, F.count(F.lit(1)).alias("rows")), observation
