"""Graph operators on edge DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sources.tables import materialize


def shortest_hops(edges: DataFrame, max_hops: int | None = None) -> DataFrame:
    """All-pairs fewest hops on a directed graph, by breadth-first waves.

    ``edges`` has columns ``src`` and ``dst``.  Returns ``(src, dst, hops)`` for
    every ordered pair of different vertices where ``dst`` is reachable from
    ``src``.  Each wave extends the pairs found in the previous wave by one
    edge and keeps only pairs not reached before (an anti join), so every pair
    is produced once, at its shortest distance.  Each wave is written to the
    shared scratch folder, so every wave's plan reads files, not the lineage of
    the waves before it.  A
    hub vertex makes the extension join skewed; adaptive execution splits the
    hot partition (or broadcasts the edge list when it is measured small).
    """
    e = materialize(edges.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct(), "graph-edges")
    waves = [e.select("src", "dst", F.lit(1).alias("hops"))]
    hops = 1
    while max_hops is None or hops < max_hops:
        reached = _union(waves).select("src", "dst")
        step = (
            waves[-1].alias("f")
            .join(e.alias("e"), F.col("f.dst") == F.col("e.src"))
            .select(F.col("f.src").alias("src"), F.col("e.dst").alias("dst"))
            .filter(F.col("src") != F.col("dst"))
            .distinct()
            .join(reached, ["src", "dst"], "left_anti")
            .select("src", "dst", F.lit(hops + 1).alias("hops"))
        )
        step = materialize(step, "graph-wave")
        if step.isEmpty():
            break
        waves.append(step)
        hops += 1
    return _union(waves)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def follow_links(starts: DataFrame, links: DataFrame, node: list[str]) -> DataFrame:
    """All nodes reached from ``starts`` where each node links at most one other, with the fewest steps as ``wave``.

    ``starts`` holds the columns ``node``; ``links`` also holds ``next``, a struct of
    the same columns.  Steps are doubled: once the next node of every node is
    known, so is the one after two steps, then four, so a chain of a thousand nodes
    takes about ten rounds.  Both tables are written in each round.
    """
    reached = materialize(starts.select(*node, F.lit(0).alias("wave")), "reached")
    links = links.filter(F.col("next").isNotNull()).select(*node, "next")
    step, count = 1, reached.count()
    while True:
        ahead = reached.join(links, node).select(*[F.col(f"next.{c}").alias(c) for c in node], (F.col("wave") + step).alias("wave"))
        reached = materialize(reached.union(ahead).groupBy(*node).agg(F.min("wave").alias("wave")), "reached")
        before, count = count, reached.count()
        if count == before:
            return reached
        second = links.select(F.struct(*node).alias("next"), F.col("next").alias("after"))
        links = materialize(links.join(second, "next").select(*node, F.col("after").alias("next")), "links")
        step *= 2
