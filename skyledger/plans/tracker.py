"""Flight-tracker history pages: rows, stored documents and derived views.

A saved page holds a flight's recent history as an HTML table.  Its data rows
become documents with the date, airports, aircraft, flight time, scheduled and
actual departure, scheduled arrival and status, tagged with the normalised
flight number.  Cell positions: date 2, from 3, to 4, aircraft 5, flight time
6, STD 7, ATD 8, STA 9, status 11 (cells 0, 1 and 10 are not used).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.text import code_in_parens, normalized_flight_number
from skyledger.functions.time import clock_minutes, wrapped_minutes
from skyledger.operators.keys import latest_per_key
from skyledger.plans.flights import current_messages, flight_records
from skyledger.sources.html import html_table_rows
from skyledger.sources.store import append_table
from skyledger.sources.tables import new_scratch_dir, read_table

# Zero-based cell position of each history field.
CELL_POSITIONS = {
    "date": 2,
    "from": 3,
    "to": 4,
    "aircraft": 5,
    "flight_time": 6,
    "std": 7,
    "atd": 8,
    "sta": 9,
    "status": 11,
}
MIN_CELLS = 12
HISTORY_COLUMNS = ("fetch_id", "row_pos", "flight_number", *CELL_POSITIONS)


def tracker_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tracker_pages")


def history_rows(pages: DataFrame) -> DataFrame:
    """History rows of saved pages: rows with at least 12 cells, fields by position.

    ``from`` and ``to`` keep the airport code in parentheses.  Pages saved
    twice give their rows twice.
    """
    tagged = pages.select(
        "fetch_id", "html", normalized_flight_number("flight_number").alias("flight_number"), F.unix_micros("fetched_at").alias("fetched_at")
    )
    rows = html_table_rows(tagged, keep=["flight_number", "fetched_at"]).filter(F.size("cells") >= MIN_CELLS)
    fields = [F.get("cells", pos).alias(name) for name, pos in CELL_POSITIONS.items()]
    parsed = rows.select("fetch_id", "row_pos", *fields, "flight_number", F.timestamp_micros("fetched_at").alias("fetched_at"))
    return parsed.withColumn("from", code_in_parens("from")).withColumn("to", code_in_parens("to"))


def html_table_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell texts of every data row of the flight-history table in each saved page."""
    return html_table_rows(tracker_pages(spark, tables_dir))


def tracker_history_load(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Turn saved pages into history documents and append them to the tracker history store."""
    store = store_dir or new_scratch_dir(spark, "tracker_history_load")
    docs = history_rows(tracker_pages(spark, tables_dir)).select(*HISTORY_COLUMNS)
    append_table(docs, f"{store}/tracker_history")
    return spark.read.parquet(f"{store}/tracker_history").select(*HISTORY_COLUMNS)


def tracker_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved pages and stored history rows per normalised flight number."""
    pages = tracker_pages(spark, tables_dir)
    page_counts = pages.groupBy(normalized_flight_number("flight_number").alias("flight_number")).agg(
        F.count(F.lit(1)).alias("pages")
    )
    row_counts = history_rows(pages).groupBy("flight_number").agg(F.count(F.lit(1)).alias("rows"))
    return page_counts.join(row_counts, "flight_number", "left").select(
        "flight_number", "pages", F.coalesce("rows", F.lit(0)).alias("rows")
    )


def tracker_departure_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure delay minutes of each history row from its STD and ATD clock times.

    The difference is moved into ``[-720, 720)``, so 23:50 to 00:05 is 15.
    """
    rows = history_rows(tracker_pages(spark, tables_dir))
    std, atd = clock_minutes("std"), clock_minutes("atd")
    return rows.filter(std.isNotNull() & atd.isNotNull()).select(
        "fetch_id", "row_pos", "flight_number", "date", wrapped_minutes(atd - std).cast("int").alias("departure_delay")
    )


def as_hhmm(c: str) -> Column:
    """An ``H:MM`` or ``HH:MM`` clock text as ``HH:MM``; other texts unchanged."""
    m = clock_minutes(c)
    return F.when(m.isNotNull(), F.format_string("%02d:%02d", (m / 60).cast("int"), m % 60)).otherwise(F.col(c))


def latest_history(rows: DataFrame) -> DataFrame:
    """One row per flight number and date text: from the latest saved page, its first such row."""
    ordered = [F.col("fetched_at").desc(), F.col("fetch_id").desc(), F.col("row_pos").asc()]
    return latest_per_key(rows, ["flight_number", "date"], ordered)


def tracker_latest_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep one history row per flight number and date, from the most recently saved page."""
    return latest_history(history_rows(tracker_pages(spark, tables_dir))).select(*HISTORY_COLUMNS)


def tracker_feed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare tracker departures with the flight feed for the same flight and day.

    The tracker's flight number text is matched with the feed's airline code
    followed by its number, and the tracker date (``DD Mon YYYY``) with the
    departure date.  Scheduled departure times are compared as ``HH:MM``.
    """
    tracker = latest_history(history_rows(tracker_pages(spark, tables_dir))).select(
        "flight_number",
        F.try_to_date(F.col("date"), "d MMM yyyy").alias("departure_date"),
        as_hhmm("std").alias("tracker_std"),
    )
    feed = current_messages(flight_records(spark, tables_dir)).select(
        F.concat("airline", "flight_number").alias("flight_number"),
        "departure_date",
        F.substring("departure_schedule_time", 1, 5).alias("feed_std"),
    )
    return tracker.join(feed, ["flight_number", "departure_date"]).select(
        "flight_number",
        "departure_date",
        "tracker_std",
        "feed_std",
        (F.col("tracker_std") == F.col("feed_std")).alias("std_matches"),
    )

