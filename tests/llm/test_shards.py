"""Cutting keyed tables into shards of about equal weight."""

import numpy as np
from pyspark.sql import functions as F

from skyledger.llm.shards import in_shards, shard_starts


def weigh(keys, weights, starts):
    return np.bincount(np.searchsorted(np.array(starts, dtype=np.int64), keys, side="right"), weights)


def test_keys_over_the_whole_range(spark):
    rng = np.random.default_rng(3)
    ends = [-(1 << 63), (1 << 63) - 1, -1, 0]
    # Hashed ids, a dense run of ids and one id that repeats, made up for the test.
    keys = np.array(ends + rng.integers(-(1 << 63), (1 << 63) - 1, 2000).tolist() + list(range(5000, 7000)) + [77] * 300)
    rows = spark.createDataFrame([(int(k), 10) for k in keys] + [(None, 10)], "key long, weight long")
    starts = shard_starts(rows, "key", "weight", 1000)
    assert starts == sorted(set(starts)) == shard_starts(rows.repartition(7), "key", "weight", 1000)
    held = weigh(keys, np.full(len(keys), 10), starts)
    assert held.min() > 0 and sorted(held)[-2] <= 1000 and held.max() <= 3000 and len(held) < 100
    assert shard_starts(rows.limit(0), "key", "weight", 1000) == []


def test_many_shards_take_few_jobs_and_a_task_each(spark):
    rows = spark.range(0, 200_000, 1, 4).select((F.col("id") * 977).alias("key"))
    spark.sparkContext.setJobGroup("shards", "counted by the test")
    dealt = in_shards(rows, "key", F.lit(10), 1000)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("shards"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tasks = dealt.groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct("shard").alias("shards"), F.count("*").alias("n")).collect()
    assert jobs < 12 and len(tasks) >= 2000 and all(t.shards == 1 and t.n <= 100 for t in tasks)
