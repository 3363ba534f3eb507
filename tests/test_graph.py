"""Following links against a plain walk."""

import random

from pyspark.sql import functions as F

from skyledger.operators import graph


def test_chains_are_followed_in_few_rounds(spark, monkeypatch):
    rng = random.Random(1)
    links = {i: i + 1 for i in range(300)} | {i: rng.choice([None, rng.randrange(400, 460)]) for i in range(400, 450)} | {300: 120}
    starts = [0, 50, 400, 401, 402, 999]
    want, rounds = {}, []
    for start in starts:
        node, wave = start, 0
        while node is not None and want.get(node, wave + 1) > wave:
            want[node] = wave
            node, wave = links.get(node), wave + 1
    write = graph.materialize
    monkeypatch.setattr(graph, "materialize", lambda df, name: rounds.append(name) or write(df, name))
    table = spark.createDataFrame(list(links.items()), "node int, to int").select("node", F.when(F.col("to").isNotNull(), F.struct(F.col("to").alias("node"))).alias("next"))
    found = graph.follow_links(spark.createDataFrame([(s,) for s in starts], "node int"), table, ["node"])
    assert {r.node: r.wave for r in found.collect()} == want
    assert rounds.count("reached") <= 11
