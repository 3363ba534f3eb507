"""Stored tables: append, append with ids, keyed append and keyed merge.

Tables are Parquet folders.  Fact tables only append; keyed dimension tables
append rows whose key is new and report the rest; the flight history merges
by key, rewriting only the partitions a batch touches.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.operators.keys import latest_per_key
from skyledger.sources.tables import new_scratch_dir


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def partitioned(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows by the partition columns before a partitioned write.

    Without it every task writes a file into every partition it holds.  The
    rebalance hint lets adaptive execution split a large partition over
    several tasks and merge small ones, so file sizes stay even at any scale.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows by column name; the folder is created when missing."""
    writer = partitioned(df, partition_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored_max_id(spark: SparkSession, path: str, id_col: str = "id") -> int:
    """Largest stored id, 0 for a missing or empty table (a single scalar)."""
    stored = read_stored(spark, path)
    if stored is None:
        return 0
    value = stored.agg(F.max(id_col)).first()[0]
    return int(value or 0)


def number_stored_rows(spark: SparkSession, path: str, start: int = 0, id_col: str = "id") -> DataFrame:
    """The rows of the Parquet folder ``path`` with the ids ``start + 1 .. start + n``.

    A row's id is its position in its file plus the rows of the files before, so
    rows are neither sorted nor shuffled.  Only the offsets are broadcast: a name and
    a number for each file of the folder.
    """
    rows = spark.read.parquet(path)
    placed = rows.select("*", rows["_metadata.file_name"].alias("_file"), rows["_metadata.row_index"].alias("_row"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = placed.join(F.broadcast(offsets), "_file")
    return numbered.select((F.col("_offset") + F.col("_row") + F.lit(start + 1)).alias(id_col), *rows.columns)


def append_with_ids(spark: SparkSession, df: DataFrame, path: str, id_col: str = "id") -> DataFrame:
    """Append ``df`` with ids continuing after the stored maximum; return the appended rows.

    The stored maximum is read first, then the new rows get ids above it (one
    writer at a time).  The rows are written once to scratch space, which fixes
    their positions and with them their ids, even if a task runs again.
    """
    base = stored_max_id(spark, path, id_col)
    staged = new_scratch_dir(spark, "rows-to-number")
    df.write.parquet(staged)
    append_table(number_stored_rows(spark, staged, base, id_col), path)
    return spark.read.parquet(path).filter(F.col(id_col) > F.lit(base))


def append_new_keys(
    spark: SparkSession, df: DataFrame, path: str, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Append rows whose key is not stored yet; report the others.

    Returns ``(inserted, already_stored)``.  ``df`` must hold one row per key.
    A rerun on unchanged input inserts nothing.
    """
    stored = read_stored(spark, path)
    if stored is None:
        new_rows, known = df, df.limit(0)
    else:
        stored_keys = stored.select(*key)
        new_rows = df.join(stored_keys, list(key), "left_anti")
        known = df.join(stored_keys, list(key), "left_semi")
    staged = f"{path}/_staging-{uuid.uuid4().hex}"
    # Stage both sides first: the insert must not read the folder it writes
    # into, and the report must describe the table as it was before the insert.
    new_rows.write.parquet(f"{staged}/new")
    known.write.parquet(f"{staged}/known")
    inserted = spark.read.parquet(f"{staged}/new")
    append_table(inserted, path)
    return inserted, spark.read.parquet(f"{staged}/known")


def touched_partitions(df: DataFrame, partition_col: str) -> list:
    """Distinct partition values of a batch, as a literal list for static partition pruning.

    The list is bounded by the partition grain (a batch touches a handful of
    months), not by the data, so it is safe to bring to the driver; a literal
    ``isin`` prunes the stored table's folders at planning time.
    """
    return [r[0] for r in df.select(partition_col).distinct().collect()]


def merge_latest(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    key: Sequence[str],
    newest_first: Sequence[Column | str],
    partition_col: str,
    staging_dir: str,
) -> None:
    """Merge ``updates`` into the table at ``path``, keeping the newest row per key.

    The table is partitioned by ``partition_col``, which must be a function of
    the key.  Only partitions that the updates touch are read (pruned at the
    scan) and overwritten (dynamic partition overwrite); the rest of the table
    is neither read nor rewritten.  Merging the
    same updates twice changes nothing, so a replayed batch is harmless.

    The merged partitions are written to ``staging_dir`` first.  An overwrite that
    was stopped may have lost old partitions without writing new ones, so the
    staged result is kept: a call with the same ``staging_dir`` finishes that
    overwrite instead of merging anew.  Give each batch a folder of its own.
    """
    finished = read_stored(spark, f"{staging_dir}/finished")
    if finished is None:
        staged = f"{staging_dir}/merged-{uuid.uuid4().hex}"
        _merged(spark, path, updates, key, newest_first, partition_col).write.parquet(staged)
        append_table(spark.range(0, 1, 1, 1).select(F.lit(staged).alias("path")), f"{staging_dir}/finished")
    else:
        staged = finished.first()["path"]
    (
        partitioned(spark.read.parquet(staged), [partition_col])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def _merged(
    spark: SparkSession, path: str, updates: DataFrame, key: Sequence[str], newest_first: Sequence[Column | str], partition_col: str
) -> DataFrame:
    """The partitions that ``updates`` touch, with the newest row per key."""
    fresh = latest_per_key(updates, key, newest_first)
    stored = read_stored(spark, path)
    if stored is None:
        return fresh
    # The partition column is a function of the key, so the raw updates
    # name the touched partitions without ranking them first.
    touched = touched_partitions(updates, partition_col)
    current = stored.filter(F.col(partition_col).isin(touched)).select(*fresh.columns)
    return latest_per_key(current.unionByName(fresh), key, newest_first)
