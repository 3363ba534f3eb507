"""Schedule responses: rows, rejects, outcomes and route summaries against reference SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from skyledger.plans import schedules
from skyledger.streaming import ingest
from tests.oracle import assert_same, duck, spark_rows


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


@pytest.mark.parametrize(
    "job, sql",
    [
        (schedules.route_schedules_load, schedules.ROUTE_SCHEDULES_SQL),
        (ingest.schedule_stream_ingest, schedules.ROUTE_SCHEDULES_SQL),
        (schedules.schedule_entry_rejects, schedules.SCHEDULE_ENTRY_REJECTS_SQL),
        (schedules.schedule_request_outcomes, schedules.SCHEDULE_REQUEST_OUTCOMES_SQL),
        (schedules.weekly_frequency, schedules.WEEKLY_FREQUENCY_SQL),
    ],
)
def test_matches_sql(spark, sf_dir, con, job, sql):
    assert_same(job(spark, sf_dir), con, sql)


def test_odd_tables(spark, data_root):
    odd = os.path.join(data_root, "odd")
    c = duck(odd)
    assert_same(schedules.route_schedules_load(spark, odd), c, schedules.ROUTE_SCHEDULES_SQL)
    assert_same(schedules.schedule_request_outcomes(spark, odd), c, schedules.SCHEDULE_REQUEST_OUTCOMES_SQL)


def test_routes_from_schedules(spark, sf_dir, con, tmp_store):
    out = schedules.routes_from_schedules(spark, sf_dir, store_dir=tmp_store)
    cols = ["departure_airport", "arrival_airport", "distance", "important"]
    assert_same(out, con, schedules.ROUTES_WITHOUT_IDS_SQL, cols)
    ids = [r.id for r in out.collect()]
    assert len(set(ids)) == len(ids)


def test_entry_shapes(spark):
    # Response bodies made up for the test.
    bodies = [
        (1, 200, '{"ScheduleResource":{"Schedule":{"Flight":{"MarketingCarrier":{"AirlineID":"ZZ","FlightNumber":101}}}}}'),
        (2, 200, '{"ScheduleResource":{"Schedule":[{"Flight":[{"MarketingCarrier":{"AirlineID":"A","FlightNumber":"1"}}]},'
                 '{"Flight":{"Departure":{}}},{"Flight":{"MarketingCarrier":{"AirlineID":"B","FlightNumber":"2"}},'
                 '"OperatingDays":{"DaysOfOperation":null}},{"Flight":{"MarketingCarrier":{"AirlineID":"C","FlightNumber":"3"}},'
                 '"OperatingDays":{}}]}}'),
        (3, 200, '{"Other":1}'),
        (4, 200, "not json"),
        (5, 404, '{"ScheduleResource":{"Schedule":[{"Flight":{"MarketingCarrier":{"AirlineID":"D","FlightNumber":"4"}}}]}}'),
    ]
    df = spark.createDataFrame(bodies, "response_id long, status int, body string").select(
        "*", F.lit("AAA").alias("origin"), F.lit("BBB").alias("destination"), F.lit("2025-05-28").alias("departure_date")
    )
    rows = sorted(tuple(r) for r in schedules.schedule_rows(df).collect())
    assert rows == [("101", "ZZ", "AAA", "BBB", "1111111"), ("2", "B", "AAA", "BBB", None), ("3", "C", "AAA", "BBB", "1111111")]
    rejects = sorted((r.response_id, r.entry_pos, r.reject_reason) for r in schedules.schedule_entries(df).filter("reject_reason is not null").collect())
    assert rejects == [(2, 0, "connection"), (2, 1, "no_carrier")]


def test_request_grid_size(spark, small_dir):
    from skyledger.plans.reference import ReferenceData

    airports = ReferenceData(spark, small_dir).airports()
    n = airports.select("iata_code").distinct().count()
    grid = schedules.route_request_grid(spark, small_dir)
    assert grid.count() == 7 * n * (n - 1)
    assert grid.distinct().count() == grid.count()
    assert grid.filter(F.col("origin") == F.col("destination")).count() == 0
    days = sorted(r[0] for r in grid.select("departure_date").distinct().collect())
    assert days == ["2025-05-28", "2025-05-29", "2025-05-30", "2025-05-31", "2025-06-01", "2025-06-02", "2025-06-03"]


def test_small_grid(spark):
    airports = spark.createDataFrame([("AAA",), ("BBB",), ("CCC",)], "iata_code string")
    grid = schedules.request_grid(airports)
    assert grid.select("origin", "destination").distinct().count() == 6
    assert grid.count() == 42


def test_route_count_within_five_percent(spark, sf_dir, con):
    exact = {
        a: (n, m)
        for a, n, m in con.execute(
            f"SELECT airline_code, count(DISTINCT (departure_airport, arrival_airport)), count(*) FROM ({schedules.ROUTE_SCHEDULES_SQL}) GROUP BY 1"
        ).fetchall()
    }
    for r in schedules.approx_route_count(spark, sf_dir).collect():
        n, m = exact[r.airline_code]
        assert r.rows == m and abs(r.routes - n) <= 0.05 * n


def test_stream_restart_neither_loses_nor_repeats(spark, small_dir, tmp_path):
    src = spark.read.parquet(os.path.join(small_dir, "schedule_responses.parquet"))
    ordered = src.withColumn("_pos", F.monotonically_increasing_id())
    half = src.count() // 2
    landing = str(tmp_path / "landing")
    ordered.filter(F.col("_pos") < half).drop("_pos").coalesce(1).write.parquet(landing)
    args = dict(store=str(tmp_path / "store"), checkpoint=str(tmp_path / "ckpt"))
    ingest.ingest_schedules(spark, landing, **args)
    ordered.filter(F.col("_pos") >= half).drop("_pos").coalesce(1).write.mode("append").parquet(landing)
    ingest.ingest_schedules(spark, landing, **args)
    out = ingest.ingest_schedules(spark, landing, **args)
    assert spark_rows(out) == spark_rows(schedules.schedule_rows(src))
