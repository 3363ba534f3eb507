"""Flight-status messages: history, delays and route analytics against reference SQL."""

from __future__ import annotations

import os
from collections import deque

import pytest
from pyspark.sql import functions as F

from skyledger.plans import flights
from skyledger.streaming import ingest
from tests.oracle import assert_same, duck, spark_rows


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


@pytest.mark.parametrize(
    "job, sql",
    [
        (flights.flight_delays, flights.FLIGHT_DELAYS_SQL),
        (flights.flight_key_violations, flights.FLIGHT_KEY_VIOLATIONS_SQL),
        (flights.stale_flight_messages, flights.STALE_FLIGHT_MESSAGES_SQL),
        (flights.route_on_time, flights.ROUTE_ON_TIME_SQL),
        (flights.airline_daily_punctuality, flights.AIRLINE_DAILY_PUNCTUALITY_SQL),
    ],
)
def test_matches_sql(spark, sf_dir, con, job, sql):
    assert_same(job(spark, sf_dir), con, sql)


def test_upsert_matches_sql_and_replay_changes_nothing(spark, sf_dir, con, tmp_store):
    first = flights.flight_history_upsert(spark, sf_dir, store_dir=tmp_store)
    assert_same(first, con, flights.FLIGHT_HISTORY_SQL)
    again = flights.flight_history_upsert(spark, sf_dir, store_dir=tmp_store)
    assert_same(again, con, flights.FLIGHT_HISTORY_SQL)


def test_upsert_ignores_older_message_arriving_late(spark, small_dir, tmp_path):
    src = spark.read.parquet(os.path.join(small_dir, "flight_records.parquet"))
    base = spark.createDataFrame(src.limit(1).collect(), src.schema)
    newer = base.withColumn("received_at", F.to_timestamp(F.lit("2024-01-02 10:00:00"))).withColumn("message_id", F.lit(2).cast("bigint")).withColumn("flight_status", F.lit("LANDED"))
    older = base.withColumn("received_at", F.to_timestamp(F.lit("2024-01-01 10:00:00"))).withColumn("message_id", F.lit(3).cast("bigint")).withColumn("flight_status", F.lit("SCHEDULED"))
    history = str(tmp_path / "h")
    flights.merge_flight_messages(spark, history, newer, str(tmp_path / "s1"))
    flights.merge_flight_messages(spark, history, older, str(tmp_path / "s2"))
    rows = spark.read.parquet(history).collect()
    assert len(rows) == 1 and rows[0].flight_status == "LANDED" and rows[0].message_id == 2


def test_delay_crosses_midnight(spark):
    from skyledger.functions.time import delay_minutes

    df = spark.createDataFrame(
        [("2024-01-01", "23:50:00", "2024-01-02", "00:05:00"), ("2024-01-01", "10:00:00", "2024-01-01", "09:55:00"),
         ("2024-01-01", "10:00:00", None, None), ("2024-01-01", "bad", "2024-01-01", "10:00:00")],
        "sd string, st string, ad string, at string",
    ).select(F.to_date("sd").alias("sd"), "st", F.to_date("ad").alias("ad"), "at")
    got = [r[0] for r in df.select(delay_minutes("sd", "st", "ad", "at")).collect()]
    assert got == [15, -5, None, None]


def test_reachability_matches_breadth_first_search(spark, sf_dir, con):
    edges = con.execute(
        "SELECT DISTINCT departure_airport, arrival_airport FROM flight_records "
        "WHERE departure_airport IS NOT NULL AND arrival_airport IS NOT NULL"
    ).fetchall()
    graph: dict[str, set[str]] = {}
    for a, b in edges:
        graph.setdefault(a, set()).add(b)
    want = set()
    for origin in graph:
        seen = {origin: 0}
        queue = deque([origin])
        while queue:
            node = queue.popleft()
            for nxt in graph.get(node, ()):
                if nxt not in seen:
                    seen[nxt] = seen[node] + 1
                    queue.append(nxt)
        want |= {(origin, d, h) for d, h in seen.items() if d != origin}
    got = {tuple(r) for r in flights.route_reachability(spark, sf_dir).collect()}
    assert got == want


def test_approx_distinct_flights_within_five_percent(spark, sf_dir, con):
    exact = dict(
        (a, (n, m))
        for a, n, m in con.execute(
            "SELECT marketing_carrier_airline_id, count(DISTINCT marketing_carrier_flight_number), count(*) FROM flight_records GROUP BY 1"
        ).fetchall()
    )
    for r in flights.approx_distinct_flights(spark, sf_dir).collect():
        n, m = exact[r.airline]
        assert r.messages == m
        assert abs(r.flight_numbers - n) <= 0.05 * n


def test_stream_equals_batch_after_restart(spark, small_dir, tmp_path):
    src = spark.read.parquet(os.path.join(small_dir, "flight_records.parquet"))
    landing = str(tmp_path / "landing")
    ordered = src.withColumn("_pos", F.monotonically_increasing_id())
    n = src.count()
    # Land the feed in three files, run, stop, land more, restart with the same checkpoint.
    parts = [ordered.filter((F.col("_pos") >= lo) & (F.col("_pos") < hi)).drop("_pos") for lo, hi in ((0, n // 3), (n // 3, 2 * n // 3), (2 * n // 3, 10**12))]
    parts[0].coalesce(1).write.parquet(f"{landing}/part0")
    args = dict(history=str(tmp_path / "history"), checkpoint=str(tmp_path / "ckpt"), staging_root=str(tmp_path / "stage"))
    src_glob = f"{landing}"
    ingest.maintain_flight_history(spark, f"{src_glob}/part0", **args, max_files_per_trigger=1)
    # The remaining files land in the same watched folder family as new files.
    for i, p in enumerate(parts[1:], start=1):
        p.coalesce(1).write.mode("append").parquet(f"{landing}/part0")
    out = ingest.maintain_flight_history(spark, f"{landing}/part0", **args, max_files_per_trigger=1)
    want = flights.current_messages(src).select(*flights.HISTORY_COLUMNS)
    assert sorted(spark_rows(out)) == sorted(spark_rows(want))


def test_stale_messages_do_not_depend_on_chunk_size(spark, sf_dir, con):
    for chunk in (1, 7, 1000):
        assert_same(flights.stale_flight_messages(spark, sf_dir, chunk_rows=chunk), con, flights.STALE_FLIGHT_MESSAGES_SQL)


def test_stale_messages_on_one_hot_key(spark):
    from skyledger.operators.ordered import max_before

    # One key holds every row; versions arrive out of order.
    versions = [5, 3, 8, 8, 2, 9, 1, 10, 4]
    df = spark.createDataFrame([("k", "f", i, v) for i, v in enumerate(versions)], "k string, f string, r long, v int")
    got = {r.r: r.m for r in max_before(df, ["k"], "f", "r", "v", "m", chunk_rows=2).collect()}
    want = {i: (max(versions[:i]) if i else None) for i in range(len(versions))}
    assert got == want


def test_odd_tables(spark, data_root, tmp_store):
    odd = os.path.join(data_root, "odd")
    c = duck(odd)
    for job, sql in (
        (flights.flight_delays, flights.FLIGHT_DELAYS_SQL),
        (flights.flight_key_violations, flights.FLIGHT_KEY_VIOLATIONS_SQL),
        (flights.stale_flight_messages, flights.STALE_FLIGHT_MESSAGES_SQL),
        (flights.route_on_time, flights.ROUTE_ON_TIME_SQL),
    ):
        assert_same(job(spark, odd), c, sql)
    assert_same(flights.flight_history_upsert(spark, odd, store_dir=tmp_store), c, flights.FLIGHT_HISTORY_SQL)
