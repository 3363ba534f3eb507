"""Samples to learn from."""

from skyledger.llm.training import training_sample


def test_sample_is_bounded_sorted_and_in_one_partition(spark):
    rows = spark.range(10_000).withColumnRenamed("id", "doc_id").repartition(7)
    sample = training_sample(rows, 10_000, 500)
    ids = [r[0] for r in sample.collect()]
    assert sample.rdd.getNumPartitions() == 1 and ids == sorted(ids) and 400 < len(ids) < 600
    assert training_sample(rows, 10_000, 10_000).count() == 10_000
