"""Structured Streaming ingestion of the landed feeds.

Each job reads a landed table (a Parquet file or a folder that files are
landed into) as a file stream, in landing order, and keeps its progress in a
checkpoint folder.  Stopping and restarting with the same checkpoint neither
loses nor repeats input:

* weather documents and schedule rows are stateless transformations written
  to a Parquet file sink, whose commit log makes each micro-batch appear
  exactly once;
* the flight history merges each micro-batch by flight key; the merge is
  idempotent, so a micro-batch replayed after a failure changes nothing;
* hourly weather windows are kept as sums that each micro-batch adds to the months
  it touches and that are merged when read, so late documents count, nothing
  is rewritten, and a replayed micro-batch replaces its own sums.

Jobs run with ``trigger(availableNow=True)``: they process everything landed so
far and stop, which suits scheduled runs; the same queries run continuously
with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.time import utc_month
from skyledger.operators.keys import first_per_key
from skyledger.plans import flights as flight_jobs
from skyledger.plans.bts import conform_bts, label_history
from skyledger.plans.schedules import SCHEDULE_COLUMNS, schedule_rows
from skyledger.plans.tracker import HISTORY_COLUMNS as TRACKER_COLUMNS
from skyledger.plans.tracker import history_rows
from skyledger.plans.weather import DOCUMENT_COLUMNS, hourly_sums, hourly_windows, merge_hourly_sums, weather_documents
from skyledger.sources.store import number_stored_rows, partitioned, read_stored, touched_partitions
from skyledger.sources.tables import materialize, new_scratch_dir, remove_own_folder, table_path


def stream_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over Parquet input landed at ``path`` (a folder, or a single file).

    A file stream watches a folder; a single file is read as its folder with a
    file-name filter.
    """
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = batch.inputFiles()
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        folder = path.rstrip("/").rsplit("/", 1)[0]
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def ingest_weather(
    spark: SparkSession, source: str, store: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream landed weather responses at ``source`` into the weather store at ``store``."""
    docs = weather_documents(stream_source(spark, source, max_files_per_trigger))
    # Responses are landed as they arrive, so a task holds a month or two and writes few files.
    writer = docs.withColumn("month", utc_month("timestamp")).writeStream.format("parquet").option("path", store).partitionBy("month")
    _run(writer, checkpoint)
    return spark.read.parquet(store).select(*DOCUMENT_COLUMNS)


def ingest_schedules(
    spark: SparkSession, source: str, store: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream landed schedule responses at ``source`` into the route schedules table at ``store``."""
    rows = schedule_rows(stream_source(spark, source, max_files_per_trigger))
    _run(rows.writeStream.format("parquet").option("path", store), checkpoint)
    return spark.read.parquet(store).select(*SCHEDULE_COLUMNS)


def ingest_tracker(
    spark: SparkSession, source: str, store: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream saved tracker pages at ``source`` into the tracker history at ``store``."""
    rows = history_rows(stream_source(spark, source, max_files_per_trigger)).select(*TRACKER_COLUMNS)
    _run(rows.writeStream.format("parquet").option("path", store), checkpoint)
    return spark.read.parquet(store).select(*TRACKER_COLUMNS)


def ingest_delay_lines(
    spark: SparkSession,
    source: str,
    to_lines: Callable[[DataFrame], DataFrame],
    feed: str,
    history: str,
    labels: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Stream delay-cause lines at ``source`` into the delay history, and one label for each of its rows.

    ``to_lines`` turns landed rows into text lines.  Every micro-batch is a folder
    of its own in both tables, named by feed and batch, and a replayed batch overwrites
    it.  Ids continue after those of all other folders, so several feeds can fill
    one history, one after another.  A label has the id of its row.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        name = f"{feed}-{batch_id:06d}"
        staged = new_scratch_dir(spark, "rows-to-number")
        conform_bts(to_lines(batch)).write.parquet(staged)
        stored = read_stored(spark, history)
        others = 0 if stored is None else stored.filter(F.col("load") != name).agg(F.max("id")).first()[0]
        rows = number_stored_rows(spark, staged, others or 0)
        rows.write.mode("overwrite").parquet(f"{history}/load={name}")
        made = label_history(spark.read.parquet(f"{history}/load={name}"))
        made.select(F.col("bts_flight_history_id").alias("id"), "*").write.mode("overwrite").parquet(f"{labels}/load={name}")

    landed = stream_source(spark, source, max_files_per_trigger)
    _run(landed.writeStream.foreachBatch(load), checkpoint)


def maintain_flight_history(
    spark: SparkSession,
    source: str,
    history: str,
    checkpoint: str,
    staging_root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream flight messages at ``source`` and upsert each micro-batch into ``history``.

    A batch that was stopped half-way is replayed under the same number and finds
    what it had staged, so no month of the history is lost.  What a batch staged is
    removed once the batch is done.
    """
    done: list[str] = []

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # The stream's id is kept with its checkpoint; batch numbers of another stream start anew.
        stream_id = spark.read.json(f"{checkpoint}/metadata").first()["id"]
        staging = f"{staging_root}/{stream_id}/batch-{batch_id}"
        replayed = read_stored(spark, f"{staging}/finished") is not None
        flight_jobs.merge_flight_messages(spark, history, batch, staging)
        while done:  # the batch before is noted as done by now
            remove_own_folder(spark, done.pop())
        if not replayed:
            done.append(staging)

    messages = stream_source(spark, source, max_files_per_trigger)
    _run(messages.writeStream.foreachBatch(upsert), checkpoint)
    while done:
        remove_own_folder(spark, done.pop())
    return spark.read.parquet(history).select(*flight_jobs.HISTORY_COLUMNS)


def maintain_hourly_windows(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream weather responses and keep hourly per-airport windows over distinct documents.

    ``store`` holds, by micro-batch and UTC month, the keys of the documents that the
    batch was the first to bring (``documents``) and what they add to their hours
    (``windows``).  A batch reads the keys of its own months only.
    """
    key = ["airport", "timestamp", "_body_hash"]

    def process(batch: DataFrame, batch_id: int) -> None:
        docs = weather_documents(batch, keep=("body",)).withColumn("_body_hash", F.sha2("body", 256)).drop("body")
        docs = first_per_key(docs, key, ["response_id"]).withColumn("month", utc_month("timestamp"))
        docs = materialize(docs, "weather-batch")  # parsed once, then read for its months and its documents
        seen = read_stored(spark, f"{store}/documents")
        if seen is not None:
            months = touched_partitions(docs, "month")
            seen = seen.filter((F.col("batch") != batch_id) & F.col("month").isin(months))
            docs = docs.join(seen.select(*key), key, "left_anti")
        new = f"{store}/documents/batch={batch_id}"
        partitioned(docs, ["month"]).write.mode("overwrite").partitionBy("month").parquet(new)
        stored = read_stored(spark, new)
        if stored is not None:
            sums = hourly_sums(stored).withColumn("month", utc_month("window_start"))
            partitioned(sums, ["month"]).write.mode("overwrite").partitionBy("month").parquet(f"{store}/windows/batch={batch_id}")

    responses = stream_source(spark, source, max_files_per_trigger)
    _run(responses.writeStream.foreachBatch(process), checkpoint)
    windows = read_stored(spark, f"{store}/windows")
    if windows is None:
        return hourly_windows(spark.read.parquet(source).limit(0).transform(weather_documents))
    return merge_hourly_sums(windows)


def weather_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the landed weather responses as a stream into a fresh weather store."""
    run = new_scratch_dir(spark, "weather_stream_ingest")
    return ingest_weather(spark, table_path(tables_dir, "weather_responses"), f"{run}/weather", f"{run}/checkpoint")


def schedule_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the landed schedule responses as a stream into a fresh route schedules table."""
    run = new_scratch_dir(spark, "schedule_stream_ingest")
    return ingest_schedules(
        spark, table_path(tables_dir, "schedule_responses"), f"{run}/route_schedules", f"{run}/checkpoint"
    )


def flight_status_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain a fresh flight history from the message feed read as a stream."""
    run = new_scratch_dir(spark, "flight_status_stream")
    return maintain_flight_history(
        spark, table_path(tables_dir, "flight_records"), f"{run}/flight_history", f"{run}/checkpoint", f"{run}/_staging"
    )


def weather_hourly_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly per-airport weather windows maintained from the response stream."""
    run = new_scratch_dir(spark, "weather_hourly_windows")
    return maintain_hourly_windows(spark, table_path(tables_dir, "weather_responses"), f"{run}/state", f"{run}/checkpoint")
