"""Order-dependent operators that stay balanced when one key is very large."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def max_before(
    df: DataFrame,
    key: Sequence[str],
    file_col: str,
    row_col: str,
    value: str,
    out: str,
    chunk_rows: int = 100_000,
) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over earlier rows of the same key.

    Rows are ordered by ``(file_col, row_col)`` (landing order).  A plain
    running window would put every row of a key into one task, so a key
    holding a large share of the rows would stall the job.  Instead each
    key's rows are cut into chunks of ``chunk_rows`` consecutive rows:

    1. the maximum per chunk is a hash aggregation (partial on the map side);
    2. the maximum over earlier chunks is a running window over the chunk
       maxima, one row per chunk;
    3. the maximum over earlier rows of the same chunk is a running window
       whose partitions hold at most ``chunk_rows`` rows.

    The result is the larger of 2 and 3 (nulls ignored).
    """
    chunked = df.withColumn("_chunk", F.floor(F.col(row_col) / F.lit(chunk_rows)))
    part = [*key, file_col, "_chunk"]
    per_chunk = chunked.groupBy(*part).agg(F.max(value).alias("_chunk_max"))
    earlier_chunks = Window.partitionBy(*key).orderBy(file_col, "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_chunk.select(*part, F.max("_chunk_max").over(earlier_chunks).alias("_before_chunk"))
    earlier_rows = Window.partitionBy(*part).orderBy(row_col).rowsBetween(Window.unboundedPreceding, -1)
    within = chunked.withColumn("_before_row", F.max(value).over(earlier_rows))
    return (
        within.join(prefix, part)
        .withColumn(out, F.greatest("_before_chunk", "_before_row"))
        .drop("_chunk", "_before_chunk", "_before_row")
    )


def running_total(df: DataFrame, key: str, position: str, value: str, out: str, chunk: int = 100_000) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same ``key`` up to this ``position``.

    Positions are unique numbers within a key.  Those of a key are cut into chunks
    of ``chunk`` numbers; earlier chunks count with their sums, so no task orders
    more than one chunk.
    """
    chunked = df.withColumn("_chunk", F.floor(F.col(position) / F.lit(chunk)))
    up_to_chunk = Window.partitionBy(key).orderBy("_chunk")
    sums = chunked.groupBy(key, "_chunk").agg(F.sum(value).alias("_sum"))
    sums = sums.select(key, "_chunk", (F.sum("_sum").over(up_to_chunk) - F.col("_sum")).alias("_before"))
    within = Window.partitionBy(key, "_chunk").orderBy(position)
    return chunked.withColumn("_within", F.sum(value).over(within)).join(sums, [key, "_chunk"]).select(
        *df.columns, (F.col("_before") + F.col("_within")).alias(out)
    )
