"""Bring all stored tables up to date with everything that was landed.

The store holds the tables and, next to them, what each has taken in: the
checkpoints of the streams that fill them.  A landed file is taken in once.  If a
run stops half-way, the next one replays the batch that was open, and a replayed
batch replaces what it had written.  Landed files must not change; new data come
as new files.  One run at a time may write to a store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans.reference import TABLE_NAMES, ReferenceData, sync_dimensions
from skyledger.plans.schedules import distinct_routes, new_routes
from skyledger.sources.csv import delay_lines
from skyledger.sources.store import append_with_ids, read_stored
from skyledger.sources.tables import new_scratch_dir, table_path
from skyledger.streaming import ingest

TABLES = (
    *TABLE_NAMES, "routes", "route_schedules", "bts_flight_history", "historical_flights", "flight_history", "weather", "tracker_history"
)


def refresh(spark: SparkSession, tables_dir: str, store_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Take what was landed since the last run into the twelve tables of ``store_dir``, parents before children."""

    def feed(table: str, name: str | None = None) -> tuple[str, str, str]:
        return table_path(tables_dir, table), f"{store_dir}/{name}", f"{store_dir}/_progress/{table}"

    sync_dimensions(spark, ReferenceData(spark, tables_dir, written=True), store_dir)

    source, schedules, progress = feed("schedule_responses", "route_schedules")
    stored = ingest.ingest_schedules(spark, source, schedules, progress, max_files_per_trigger)
    append_with_ids(spark, new_routes(distinct_routes(stored), read_stored(spark, f"{store_dir}/routes")), f"{store_dir}/routes")

    labels = f"{store_dir}/historical_flights"
    for table, to_lines in (("delay_files", delay_lines), ("bts_monthly", lambda lines: lines)):
        source, history, progress = feed(table, "bts_flight_history")
        ingest.ingest_delay_lines(spark, source, to_lines, table, history, labels, progress, max_files_per_trigger)

    source, history, progress = feed("flight_records", "flight_history")
    staging = f"{store_dir}/_staging"
    ingest.maintain_flight_history(spark, source, history, progress, staging, max_files_per_trigger)
    ingest.ingest_weather(spark, *feed("weather_responses", "weather"), max_files_per_trigger)
    ingest.ingest_tracker(spark, *feed("tracker_pages", "tracker_history"), max_files_per_trigger)


def table_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """The number of rows in each of the twelve tables, 0 for one that nothing was written to."""
    out = None
    for name in TABLES:
        stored = read_stored(spark, f"{store_dir}/{TABLE_NAMES.get(name, name)}")
        rows = spark.range(0) if stored is None else stored
        count = rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        out = count if out is None else out.unionByName(count)
    return out


def warehouse_refresh(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Bring every table and document store up to date with all landed data and report what each holds."""
    store = store_dir or new_scratch_dir(spark, "warehouse")
    refresh(spark, tables_dir, store)
    return table_counts(spark, store)
