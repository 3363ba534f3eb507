"""Keys: first-per-key and latest-per-key selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the first by ``order``.

    Planned as a ranked window with a group limit, which Spark trims on the map
    side before the shuffle, so repeated keys do not all travel.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def latest_per_key(df: DataFrame, key: Sequence[str], newest_first: Sequence[Column | str]) -> DataFrame:
    """One row per key: the newest by ``newest_first`` (descending sort columns)."""
    return first_per_key(df, key, newest_first)
