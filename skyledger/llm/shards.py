"""Cut a keyed table into consecutive shards of about equal weight."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable, Iterator
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.sources.tables import materialize

#: A first look at the keys has about so many intervals for each shard; a crowded interval is split into so many.
BINS = 8
SPLIT_BITS = 5


def shard_starts(rows: DataFrame, key: str, weight: str, target: int) -> list[int]:
    """Smallest key of each shard but the first; shards weigh about ``target``.

    ``key`` is a long column and ``weight`` a positive one.  The total weight is
    summed up by intervals of keys that agree in their upper bits.  All intervals
    heavier than ``target`` are split again in one job, until one key alone is left
    in them.  The result depends on the rows only, not on how Spark deals them out,
    and has one number per shard.
    """
    rows = materialize(rows.select(F.col(key).alias("key"), F.col(weight).alias("weight")).filter("key is not null"), "weights")
    low, high, total = rows.agg(F.min("key"), F.max("key"), F.sum("weight")).first()
    if low is None:
        return []
    # Both ends moved to unsigned numbers, so that keys of any sign share their upper bits.
    differ = ((low + (1 << 63)) ^ (high + (1 << 63))).bit_length()
    shift = max(0, differ - (BINS * (total // target + 1)).bit_length())
    todo, parts = rows, []
    while True:
        crowded = []
        for number, held in todo.groupBy(F.shiftright("key", shift).alias("bin")).agg(F.sum("weight")).collect():
            if held > target and shift:
                crowded.append((number,))
            else:
                parts.append((number << shift, held))
        if not crowded:
            break
        within = rows.sparkSession.createDataFrame(crowded, "bin long")
        todo = rows.join(within, F.shiftright("key", shift) == F.col("bin"), "left_semi")
        shift = max(0, shift - SPLIT_BITS)
    starts, held = [], 0
    for start, weight_of_part in sorted(parts):
        if held and held + weight_of_part > target:
            starts.append(start)
            held = 0
        held += weight_of_part
    return starts


def shard_of(key: str, starts: list[int]) -> Column:
    """The number of the shard that a key belongs to; rows without a key go first."""
    if not starts:
        return F.lit(0)
    numbers = np.array(starts, dtype=np.int64)

    @F.pandas_udf("int")
    def number(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(numbers, keys.to_numpy(), side="right"))

    return number(F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))))


def in_shards(rows: DataFrame, key: str, weight: Column, target: int, *then: Column | str) -> DataFrame:
    """Add the column ``shard`` and bring each shard's rows to a task of their own, in the order of ``key`` and ``then``."""
    starts = shard_starts(rows.select(F.col(key).cast("long").alias("key"), weight.alias("weight")), "key", "weight", target)
    dealt = rows.withColumn("shard", shard_of(key, starts)).repartitionById(len(starts) + 1, "shard")
    return dealt.sortWithinPartitions("shard", key, *then)


def file_system(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system that holds a folder, named by a path or an address, and the folder's path in it."""
    return pyarrow.fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


class ShardFile:
    """A file under a temporary name that no other attempt of the task uses."""

    def __init__(self, folder: str, name: str):
        files, path = file_system(folder)
        self.name, self.temporary = name, f"_temporary/{name}.{uuid.uuid4().hex}"
        self.out = files.open_output_stream(f"{path}/{self.temporary}", compression=None)
        self.records, self.amount = 0, 0

    def close(self) -> dict:
        size = self.out.tell()
        self.out.close()
        return {"name": self.name, "temporary": self.temporary, "bytes": size, "records": self.records, "amount": self.amount}


MANIFEST = "name string, temporary string, bytes long, records long, amount long"


def write_files(rows: DataFrame, folder: str, write: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]]) -> DataFrame:
    """Run ``write`` on sharded rows and publish the files it closes; returns the manifest.

    Every attempt of a task writes files of its own.  Spark keeps the output of
    one attempt for each task, and only files named there get their final names;
    so a task that is lost, repeated or run twice leaves no trace in the result.
    The manifest is written last: a folder that has one is complete.
    """
    files, path = file_system(folder)
    files.create_dir(f"{path}/_temporary")

    def run(batches):
        for closed in write(batches):
            yield pa.RecordBatch.from_pylist([closed], schema=pa.schema([(f, pa.string() if f in ("name", "temporary") else pa.int64()) for f in closed]))

    written = materialize(rows.mapInArrow(run, MANIFEST), "written-files")

    def rename(batches):
        target, base = file_system(folder)
        for batch in batches:
            for row in batch.to_pylist():
                if target.get_file_info(f"{base}/{row['temporary']}").type != pyarrow.fs.FileType.NotFound:
                    target.move(f"{base}/{row['temporary']}", f"{base}/{row['name']}")
            yield batch

    written.mapInArrow(rename, MANIFEST).drop("temporary").write.parquet(f"{folder}/manifest")
    files.delete_dir(f"{path}/_temporary")
    return rows.sparkSession.read.parquet(f"{folder}/manifest")


def one_file_a_task(manifest: DataFrame) -> DataFrame:
    """The manifest's files by name, each in a task of its own, with ``start``, the ``amount`` of all files before it."""
    files = manifest.orderBy("name").select("name", "amount").collect()
    starts = itertools.accumulate((x.amount for x in files), initial=0)
    listed = [(i, x.name, s) for i, (x, s) in enumerate(zip(files, starts))]
    rows = manifest.sparkSession.createDataFrame(listed, "number int, name string, start long")
    return rows.repartitionById(max(1, len(files)), "number").select("name", "start")
