"""Load delay-cause CSV files into the delay history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans.bts import CORRECTION_FILE, HISTORY_COLUMNS, bts_lines, conform_bts, load_bts_batch, text_length_violations
from skyledger.sources.csv import delay_lines, read_delay_csv
from skyledger.sources.store import append_table
from skyledger.sources.tables import materialize, new_scratch_dir, read_table


def load_delay_lines(spark: SparkSession, lines: DataFrame, store_dir: str) -> DataFrame:
    """Append text lines to the typed delay history in ``store_dir`` and return the whole history.

    New ids continue after the stored ones.  Over-long codes and names are loaded
    and reported in ``bts_length_violations`` next to the history.
    """
    lines = materialize(lines, "delay-lines")  # files are split once, then read for the report and the load
    append_table(text_length_violations(lines), f"{store_dir}/bts_length_violations")
    load_bts_batch(spark, lines, f"{store_dir}/bts_flight_history")
    return spark.read.parquet(f"{store_dir}/bts_flight_history").select(*HISTORY_COLUMNS)


def load_delay_files(spark: SparkSession, paths: str | Sequence[str], store_dir: str) -> DataFrame:
    """Append ISO-8859-1 CSV files to the delay history in ``store_dir`` (see :func:`load_delay_lines`)."""
    return load_delay_lines(spark, read_delay_csv(spark, paths), store_dir)


def delay_csv_load(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load the raw delay-cause files, as landed, into the typed delay history."""
    store = store_dir or new_scratch_dir(spark, "delay_csv_load")
    return load_delay_lines(spark, delay_lines(read_table(spark, tables_dir, "delay_files")), store)


def corrected_delay_history(spark: SparkSession, tables_dir: str, correction_file: str = CORRECTION_FILE) -> DataFrame:
    """The delay history with each month's figures of a carrier at an airport once, as they were stated last.

    Raw files come before the monthly lines, files go by name, and the correction file
    is the last of all.  A row is one line as a whole, nulls included.  Lines are
    compared before the shuffle, so a key with very many lines sends one for each task.
    """
    key = ["year", "month", "carrier", "airport"]
    raw = delay_lines(read_table(spark, tables_dir, "delay_files"), keep=["file_id"]).withColumn("stage", F.lit(0))
    monthly = bts_lines(spark, tables_dir).withColumns(
        {"file_id": F.lit(0).cast("long"), "stage": F.when(F.col("source_file") == correction_file, 2).otherwise(1)}
    )
    lines = raw.unionByName(monthly, allowMissingColumns=True)
    order = F.struct("stage", "source_file", "file_id", "line_no")
    texts = [c for c in HISTORY_COLUMNS if c not in ("id", *key)]
    last = lines.groupBy(*key).agg(F.max_by(F.struct("source_file", "line_no", *texts), order).alias("line"))
    return conform_bts(last.select(*key, "line.*")).select(*HISTORY_COLUMNS[1:])
