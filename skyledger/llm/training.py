"""Bounded samples of labelled rows to learn from."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def training_sample(known: DataFrame, count: int, most: int) -> DataFrame:
    """At most about ``most`` of the ``count`` labelled rows, chosen by a hash of ``doc_id``.

    They come in one sorted partition: models pass over them hundreds of times, and
    with so few rows every further partition costs a task each time and saves nothing.
    """
    if count > most:
        known = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1e6 * most / count))
    return known.repartition(1).sortWithinPartitions("doc_id")
