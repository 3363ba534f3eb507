"""Reading landed tables and locating shared working storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Landed tables of the flight-data feeds, one Parquet dataset each.
LANDED_TABLES = (
    "api_pages",
    "schedule_responses",
    "weather_responses",
    "tracker_pages",
    "flight_records",
    "bts_monthly",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_table_in_arrival_order(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a landed table with its arrival position.

    Adds ``_file`` and ``_row`` (the file path and the row index inside the
    file), which together give the order in which rows were landed.  Both come
    from Parquet file metadata, so they do not depend on how Spark splits the
    scan into tasks.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select("*", df["_metadata.file_path"].alias("_file"), df["_metadata.row_index"].alias("_row"))


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir``, which a cluster points at shared
    storage; the session's checkpoint directory and then a folder in the
    table warehouse (also shared on a cluster) are the fallbacks.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        root = f"{warehouse.rstrip('/')}/_skyledger_scratch"
    return root.rstrip("/")


def new_scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the scratch root for one run."""
    return f"{scratch_root(spark)}/skyledger/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the scratch root and read it back.

    Cuts lineage in iterative jobs; the written table survives lost executors,
    unlike a local checkpoint.
    """
    path = new_scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a working folder that the calling job made in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
