"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sources.tables import materialize


def _hang_on_smallest(links: DataFrame) -> DataFrame:
    """Replace the links of every node by links to the smallest id among itself and its neighbours."""
    smallest = links.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    joined = links.join(smallest, "node")
    return (
        joined.select(F.col("other").alias("node"), F.col("root").alias("other"))
        .union(smallest.select("node", F.col("root").alias("other")))
        .filter("node <> other")
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id for every id that has a link.

    ``links`` has two long columns, the ids it joins.  Returns ``(id,
    component_id)``; ids without links are absent.  Every round lets each node
    link its larger neighbours, then all its smaller ones, to the smallest id it
    sees, until nothing changes; the number of rounds grows with the logarithm
    of the longest chain.  A node with very many links is summed up before the
    shuffle and split by adaptive execution in the join.  Rounds are written to
    the shared scratch folder, so a lost executor costs one round at most.
    Null ids and links of an id to itself are ignored.
    """
    a, b = links.columns
    now = materialize(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).filter(F.expr(f"{a} <> {b}")).distinct(),
        "links",
    )
    state = None
    while True:
        both = now.union(now.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = both.join(both.groupBy("node").agg(F.least("node", F.min("other")).alias("root")), "node").filter("other > node")
        large = large.select(F.col("other").alias("node"), F.col("root").alias("other"))
        now = materialize(_hang_on_smallest(large.distinct()), "links")
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if seen == state:
            return now.select(F.col("node").alias("id"), F.col("other").alias("component_id")).union(
                now.select(F.col("other").alias("id"), F.col("other").alias("component_id")).distinct()
            )
        state = seen
