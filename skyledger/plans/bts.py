"""Monthly delay-cause statistics: load, label and analyse.

Input is the landed CSV lines (``bts_monthly``): one row per line with the file
name, line number and every cell as text.  The load conforms the measures to
integers, assigns surrogate ids and appends to the delay history; the labelled
history links one label row to each history row.  The analytics read the
conformed lines directly: every line counts, including keys repeated across
files, exactly as the load keeps them.

All aggregations are plain ``groupBy``s with map-side partial aggregation, so a
carrier holding a large share of the lines does not concentrate work in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.text import is_decimal_text, measure_value
from skyledger.sources.store import append_table, append_with_ids, read_stored
from skyledger.sources.tables import new_scratch_dir, read_table

# The 15 measure columns of a delay-cause line, in file order.
MEASURES = (
    "arr_flights",
    "arr_del15",
    "carrier_ct",
    "weather_ct",
    "nas_ct",
    "security_ct",
    "late_aircraft_ct",
    "arr_cancelled",
    "arr_diverted",
    "arr_delay",
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
)
# The five delay causes; each has a <cause>_ct count and a <cause>_delay minutes column.
CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")
TEXT_COLUMNS = ("carrier", "carrier_name", "airport", "airport_name")
# Text length limits of the delay history table: codes 10, names 100 characters.
TEXT_LIMITS = {"carrier": 10, "carrier_name": 100, "airport": 10, "airport_name": 100}
HISTORY_COLUMNS = ("id", "year", "month") + TEXT_COLUMNS + MEASURES
LINEAGE_COLUMNS = ("source_file", "line_no", "load_batch")
CORRECTION_FILE = "delay_causes_correction.csv"


def bts_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed lines."""
    return read_table(spark, tables_dir, "bts_monthly")


def conform_bts(lines: DataFrame) -> DataFrame:
    """Typed delay-history rows (without id) from text lines; no line is dropped."""
    return lines.select(
        "source_file",
        "line_no",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        *TEXT_COLUMNS,
        *[measure_value(m).alias(m) for m in MEASURES],
    )


def text_length_violations(lines: DataFrame) -> DataFrame:
    """Lines whose code or name text is longer than the table allows.

    One row per line and column: ``(source_file, line_no, column, length)``.
    """
    checks = [
        F.when(F.length(c) > limit, F.struct(F.lit(c).alias("column"), F.length(c).alias("length")))
        for c, limit in TEXT_LIMITS.items()
    ]
    return (
        lines.select("source_file", "line_no", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("v"))
        .select("source_file", "line_no", "v.column", "v.length")
    )


def load_bts_batch(spark: SparkSession, lines: DataFrame, history_path: str, batch: int = 1) -> DataFrame:
    """Conform ``lines`` and append them to the delay history at ``history_path``.

    Ids continue after the stored maximum.  The stored table carries the
    source file, line number and batch number as lineage columns.
    Returns the appended rows.
    """
    rows = conform_bts(lines).withColumn("load_batch", F.lit(batch))
    return append_with_ids(spark, rows, history_path)


def bts_load(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load every delay-cause line into the typed delay history with surrogate ids."""
    store = store_dir or new_scratch_dir(spark, "bts_load")
    lines = bts_lines(spark, tables_dir)
    # Over-long codes or names are reported next to the table; the lines are still loaded.
    append_table(text_length_violations(lines), f"{store}/bts_length_violations")
    load_bts_batch(spark, lines, f"{store}/bts_flight_history")
    return spark.read.parquet(f"{store}/bts_flight_history").select(*HISTORY_COLUMNS)


def bts_append_batch(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None, correction_file: str = CORRECTION_FILE
) -> DataFrame:
    """Load the yearly files, then append the correction file as a second batch.

    The second batch reads the stored maximum id first, so all of its ids are
    above the first batch's.  Repeated keys are appended, not merged.
    """
    store = store_dir or new_scratch_dir(spark, "bts_append_batch")
    history = f"{store}/bts_flight_history"
    lines = bts_lines(spark, tables_dir)
    load_bts_batch(spark, lines.filter(F.col("source_file") != correction_file), history, batch=1)
    load_bts_batch(spark, lines.filter(F.col("source_file") == correction_file), history, batch=2)
    return spark.read.parquet(history).select(
        "id", F.col("load_batch").alias("batch"), "source_file", "line_no", "arr_flights", "arr_del15", "arr_delay"
    )


def label_history(history: DataFrame) -> DataFrame:
    """One delay label per history row.

    ``is_delayed`` is ``arr_del15 > 0`` and false when unknown; ``arr_delay``
    does not decide it.  ``delay_minutes`` carries ``arr_delay``.
    """
    return history.select(
        F.lit("BTS").alias("source"),
        F.col("arr_delay").alias("delay_minutes"),
        F.coalesce(F.col("arr_del15") > 0, F.lit(False)).alias("is_delayed"),
        F.col("id").alias("bts_flight_history_id"),
    )


def historical_flights_load(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load the delay history, then label every stored row and append the labels."""
    store = store_dir or new_scratch_dir(spark, "historical_flights_load")
    history_path = f"{store}/bts_flight_history"
    if read_stored(spark, history_path) is None:
        load_bts_batch(spark, bts_lines(spark, tables_dir), history_path)
    labels = label_history(spark.read.parquet(history_path))
    append_with_ids(spark, labels, f"{store}/historical_flights")
    return spark.read.parquet(f"{store}/historical_flights").select(
        "id", "source", "delay_minutes", "is_delayed", "bts_flight_history_id"
    )


def bts_measure_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure cells that are neither empty nor a decimal number (they load as null)."""
    lines = bts_lines(spark, tables_dir)
    cells = lines.select(
        "source_file",
        "line_no",
        F.explode(F.array(*[F.struct(F.lit(m).alias("column"), F.col(m).alias("text")) for m in MEASURES])).alias("c"),
    ).select("source_file", "line_no", "c.column", "c.text")
    return cells.filter(F.col("text").isNotNull() & (F.trim("text") != "") & ~is_decimal_text("text"))


def bts_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(year, month, carrier, airport) keys on two or more lines, and whether the copies agree.

    ``identical`` compares the text of the 15 measures and both names.
    """
    lines = bts_lines(spark, tables_dir)
    content = F.struct(*[F.col(c) for c in (*MEASURES, "carrier_name", "airport_name")])
    return (
        lines.groupBy("year", "month", "carrier", "airport")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct(F.to_json(content)).alias("_versions"))
        .filter(F.col("lines") > 1)
        .select("year", "month", "carrier", "airport", "lines", (F.col("_versions") == 1).alias("identical"))
    )


def _rate(num: str, den: str):
    return F.when(F.col(den).isNotNull() & (F.col(den) != 0), F.col(num) / F.col(den))


def delay_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay rate and the share of each cause in delay minutes, per carrier and airport."""
    rows = conform_bts(bts_lines(spark, tables_dir))
    sums = rows.groupBy("carrier", "airport").agg(
        F.sum("arr_flights").alias("flights"),
        F.sum("arr_del15").alias("delayed"),
        F.sum("arr_delay").alias("_minutes"),
        *[F.sum(f"{c}_delay").alias(f"_{c}") for c in CAUSES],
    )
    return sums.select(
        "carrier",
        "airport",
        "flights",
        "delayed",
        _rate("delayed", "flights").alias("delay_rate"),
        *[_rate(f"_{c}", "_minutes").alias(f"{c}_share") for c in CAUSES],
    )


def delay_cause_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five causes unpivoted: counts, minutes and minute share per carrier and year.

    Aggregates first and unpivots the small result, so the shuffle carries one
    partial row per carrier and year instead of five per line.
    """
    rows = conform_bts(bts_lines(spark, tables_dir))
    sums = rows.groupBy("carrier", "year").agg(
        *[F.sum(f"{c}_ct").alias(f"{c}_count") for c in CAUSES],
        *[F.sum(f"{c}_delay").alias(f"{c}_minutes") for c in CAUSES],
    )
    minutes = F.array(*[F.col(f"{c}_minutes") for c in CAUSES])
    known = F.filter(minutes, lambda x: x.isNotNull())
    total = F.when(F.size(known) > 0, F.aggregate(known, F.lit(0).cast("bigint"), lambda acc, x: acc + x))
    causes = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("cause"),
                    F.col(f"{c}_count").alias("cause_count"),
                    F.col(f"{c}_minutes").alias("cause_minutes"),
                )
                for c in CAUSES
            ]
        )
    )
    return (
        sums.select("carrier", "year", total.alias("_total"), causes.alias("c"))
        .select(
            "carrier",
            "year",
            "c.cause",
            "c.cause_count",
            "c.cause_minutes",
            F.when(F.col("_total") != 0, F.col("c.cause_minutes") / F.col("_total")).alias("minutes_share"),
        )
    )


def delay_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delayed-arrival totals at three levels: year and carrier, year, and all."""
    rows = conform_bts(bts_lines(spark, tables_dir))
    rolled = rows.rollup("year", "carrier").agg(
        F.sum("arr_flights").alias("flights"),
        F.sum("arr_del15").alias("delayed"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "year_carrier").when(F.col("_gid") == 1, "year").otherwise("all")
    return rolled.select(
        level.alias("level"), "year", "carrier", "flights", "delayed", _rate("delayed", "flights").alias("delay_rate")
    )


def top_delayed_airports(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Per month, the ``top`` airports with the highest share of delayed arrivals.

    Ties go to the smaller airport code.  The window runs on the aggregated
    airport-month rows, and its group limit trims each month before sorting.
    """
    rows = conform_bts(bts_lines(spark, tables_dir))
    per_airport = (
        rows.groupBy("year", "month", "airport")
        .agg(F.sum("arr_flights").alias("flights"), F.sum("arr_del15").alias("delayed"))
        .filter(F.col("flights").isNotNull() & (F.col("flights") != 0))
        .withColumn("delay_rate", F.coalesce(F.col("delayed"), F.lit(0)) / F.col("flights"))
    )
    w = Window.partitionBy("year", "month").orderBy(F.col("delay_rate").desc(), F.col("airport").asc())
    return (
        per_airport.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("year", "month", F.col("rank").cast("int").alias("rank"), "airport", "flights", "delay_rate")
    )


def carrier_delay_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's monthly delay rate and its change from the carrier's previous reported month."""
    rows = conform_bts(bts_lines(spark, tables_dir))
    monthly = (
        rows.groupBy("carrier", "year", "month")
        .agg(F.sum("arr_flights").alias("flights"), F.sum("arr_del15").alias("delayed"))
        .withColumn("delay_rate", _rate("delayed", "flights"))
    )
    w = Window.partitionBy("carrier").orderBy("year", "month")
    return (
        monthly.withColumn("prev_delay_rate", F.lag("delay_rate").over(w))
        .withColumn("change", F.col("delay_rate") - F.col("prev_delay_rate"))
        .select("carrier", "year", "month", "delay_rate", "prev_delay_rate", "change")
    )


def approx_delay_percentiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of monthly arrival-delay minutes per carrier.

    ``percentile_approx`` keeps a mergeable sketch per carrier, so partial
    sketches combine on the map side; with the default accuracy the rank error
    is at most 1/10000 of the carrier's lines.
    """
    rows = conform_bts(bts_lines(spark, tables_dir))
    agg = rows.groupBy("carrier").agg(
        F.count("arr_delay").alias("lines"),
        F.percentile_approx("arr_delay", [0.5, 0.9], accuracy).alias("_p"),
    )
    return agg.select(
        "carrier",
        "lines",
        F.get("_p", 0).cast("double").alias("p50"),
        F.get("_p", 1).cast("double").alias("p90"),
    )


# Reference SQL (DuckDB) for the exact queries above, over the landed tables
# registered as views under their own names.


def _sql_measure(col: str) -> str:
    return (
        f"TRY_CAST(round(TRY_CAST(CASE WHEN regexp_matches(trim({col}), "
        f"'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN trim({col}) END AS DECIMAL(38,10))) AS INTEGER)"
    )


CONFORMED_LINES_SQL = (
    "SELECT source_file, line_no, year, month, carrier, carrier_name, airport, airport_name, "
    + ", ".join(f"{_sql_measure(m)} AS {m}" for m in MEASURES)
    + " FROM bts_monthly"
)

BTS_LOAD_WITHOUT_IDS_SQL = (
    "SELECT year, month, carrier, carrier_name, airport, airport_name, "
    + ", ".join(MEASURES)
    + f" FROM ({CONFORMED_LINES_SQL})"
)

LABELS_WITHOUT_IDS_SQL = (
    "SELECT 'BTS' AS source, arr_delay AS delay_minutes, coalesce(arr_del15 > 0, false) AS is_delayed "
    f"FROM ({CONFORMED_LINES_SQL})"
)

MEASURE_ISSUES_SQL = f"""
SELECT source_file, line_no, "column", text FROM (
  UNPIVOT (SELECT source_file, line_no, {", ".join(MEASURES)} FROM bts_monthly)
  ON {", ".join(MEASURES)} INTO NAME "column" VALUE text)
WHERE trim(text) <> '' AND NOT regexp_matches(trim(text), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
"""

DUPLICATE_KEYS_SQL = f"""
SELECT year, month, carrier, airport, count(*)::BIGINT AS lines,
       count(DISTINCT to_json(struct_pack({", ".join(f"{c} := {c}" for c in (*MEASURES, "carrier_name", "airport_name"))}))) = 1 AS identical
FROM bts_monthly GROUP BY year, month, carrier, airport HAVING count(*) > 1
"""

DELAY_FEATURES_SQL = f"""
WITH s AS (
  SELECT carrier, airport, sum(arr_flights)::BIGINT AS flights, sum(arr_del15)::BIGINT AS delayed,
         sum(arr_delay) AS m, {", ".join(f"sum({c}_delay) AS s_{c}" for c in CAUSES)}
  FROM ({CONFORMED_LINES_SQL}) GROUP BY carrier, airport)
SELECT carrier, airport, flights, delayed,
       CASE WHEN flights <> 0 THEN delayed / flights END AS delay_rate,
       {", ".join(f"CASE WHEN m <> 0 THEN s_{c} / m END AS {c}_share" for c in CAUSES)}
FROM s
"""

DELAY_CAUSE_BREAKDOWN_SQL = f"""
WITH l AS (
  {" UNION ALL ".join(f"SELECT carrier, year, '{c}' AS cause, {c}_ct AS ct, {c}_delay AS mins FROM ({CONFORMED_LINES_SQL})" for c in CAUSES)}
), g AS (
  SELECT carrier, year, cause, sum(ct)::BIGINT AS cause_count, sum(mins)::BIGINT AS cause_minutes FROM l GROUP BY ALL
)
SELECT carrier, year, cause, cause_count, cause_minutes,
       CASE WHEN sum(cause_minutes) OVER (PARTITION BY carrier, year) <> 0
            THEN cause_minutes / sum(cause_minutes) OVER (PARTITION BY carrier, year) END AS minutes_share
FROM g
"""

DELAY_ROLLUP_SQL = f"""
SELECT CASE grouping(year, carrier) WHEN 0 THEN 'year_carrier' WHEN 1 THEN 'year' ELSE 'all' END AS level,
       year, carrier, sum(arr_flights)::BIGINT AS flights, sum(arr_del15)::BIGINT AS delayed,
       CASE WHEN sum(arr_flights) <> 0 THEN sum(arr_del15) / sum(arr_flights) END AS delay_rate
FROM ({CONFORMED_LINES_SQL}) GROUP BY ROLLUP (year, carrier)
"""

TOP_DELAYED_AIRPORTS_SQL = f"""
WITH a AS (
  SELECT year, month, airport, sum(arr_flights)::BIGINT AS flights, coalesce(sum(arr_del15), 0) AS delayed
  FROM ({CONFORMED_LINES_SQL}) GROUP BY year, month, airport HAVING sum(arr_flights) <> 0
), r AS (
  SELECT *, delayed / flights AS delay_rate,
         row_number() OVER (PARTITION BY year, month ORDER BY delayed / flights DESC, airport ASC) AS rank
  FROM a)
SELECT year, month, rank::INTEGER AS rank, airport, flights, delay_rate FROM r WHERE rank <= 10
"""

CARRIER_DELAY_TREND_SQL = f"""
WITH m AS (
  SELECT carrier, year, month,
         CASE WHEN sum(arr_flights) <> 0 THEN sum(arr_del15) / sum(arr_flights) END AS delay_rate
  FROM ({CONFORMED_LINES_SQL}) GROUP BY carrier, year, month)
SELECT carrier, year, month, delay_rate,
       lag(delay_rate) OVER (PARTITION BY carrier ORDER BY year, month) AS prev_delay_rate,
       delay_rate - lag(delay_rate) OVER (PARTITION BY carrier ORDER BY year, month) AS change
FROM m
"""
