"""Properties of the key operators on generated inputs (with repeated rows and keys)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.operators.keys import first_per_key, latest_per_key
from skyledger.operators.ordered import max_before
from skyledger.sources.store import number_stored_rows
from skyledger.sources.tables import new_scratch_dir

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 5), st.integers(-3, 3)), min_size=0, max_size=40
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=rows_strategy, parts=st.integers(1, 5))
def test_ids_are_dense_and_stay_the_same(spark, rows, parts):
    path = new_scratch_dir(spark, "numbered")
    spark.createDataFrame(rows, "k string, o int, v int").repartition(parts).write.parquet(path)
    first, again = (sorted(map(tuple, number_stored_rows(spark, path, start=10).collect())) for _ in range(2))
    assert [r[0] for r in first] == list(range(11, 11 + len(rows)))
    assert first == again and sorted(map(str, (r[1:] for r in first))) == sorted(map(str, rows))


@SETTINGS
@given(rows=rows_strategy, parts=st.integers(1, 5))
def test_first_per_key_is_the_minimum(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, o int, v int").repartition(parts)
    got = {r.k: (r.o, r.v) for r in first_per_key(df, ["k"], ["o", "v"]).collect()}
    want: dict = {}
    for k, o, v in rows:
        if k not in want or (o, v) < want[k]:
            want[k] = (o, v)
    assert got == want
    newest = {r.k: (r.o, r.v) for r in latest_per_key(df, ["k"], [F.col("o").desc(), F.col("v").desc()]).collect()}
    assert newest == {k: max((o, v) for kk, o, v in rows if kk == k) for k in want}


@SETTINGS
@given(values=st.lists(st.integers(-5, 5), min_size=1, max_size=30), chunk=st.integers(1, 6))
def test_max_before_matches_running_maximum(spark, values, chunk):
    df = spark.createDataFrame([("k", "f", i, v) for i, v in enumerate(values)], "k string, f string, r long, v int")
    got = {r.r: r.m for r in max_before(df, ["k"], "f", "r", "v", "m", chunk_rows=chunk).collect()}
    assert got == {i: (max(values[:i]) if i else None) for i in range(len(values))}
