"""Weather documents, validity, retention and summaries against reference SQL."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from skyledger.plans import weather
from skyledger.streaming import ingest
from tests.oracle import assert_same, duck, spark_rows


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


@pytest.mark.parametrize(
    "job, sql",
    [
        (weather.weather_rejects, weather.WEATHER_REJECTS_SQL),
        (weather.weather_document_violations, weather.WEATHER_DOCUMENT_VIOLATIONS_SQL),
        (weather.live_weather, weather.LIVE_WEATHER_SQL),
        (weather.weather_retention, weather.WEATHER_RETENTION_SQL),
        (weather.latest_weather, weather.LATEST_WEATHER_SQL),
        (weather.weather_condition_counts, weather.WEATHER_CONDITION_COUNTS_SQL),
        (weather.weather_snapshots_load, weather.WEATHER_SNAPSHOTS_SQL),
        (ingest.weather_stream_ingest, weather.WEATHER_SNAPSHOTS_SQL),
        (ingest.weather_hourly_windows, weather.WEATHER_HOURLY_WINDOWS_SQL),
    ],
)
def test_matches_sql(spark, sf_dir, con, job, sql):
    assert_same(job(spark, sf_dir), con, sql)


def test_odd_tables(spark, data_root):
    odd = os.path.join(data_root, "odd")
    c = duck(odd)
    assert_same(weather.weather_rejects(spark, odd), c, weather.WEATHER_REJECTS_SQL)
    assert_same(weather.weather_snapshots_load(spark, odd), c, weather.WEATHER_SNAPSHOTS_SQL)
    assert_same(weather.weather_document_violations(spark, odd), c, weather.WEATHER_DOCUMENT_VIOLATIONS_SQL)
    assert_same(weather.weather_condition_counts(spark, odd), c, weather.WEATHER_CONDITION_COUNTS_SQL)


def test_expiry_boundary(spark):
    docs = spark.createDataFrame([(1, "AAA")], "response_id long, airport string").withColumn(
        "timestamp", F.to_timestamp(F.lit("2024-12-01 10:00:00"))
    )
    from skyledger.functions.time import utc_instant

    assert weather.live_at(docs, utc_instant("2024-12-01 11:29:59")).count() == 1
    assert weather.live_at(docs, utc_instant("2024-12-01 11:30:00")).count() == 0
    assert weather.live_at(docs, utc_instant("2024-12-01 09:59:59")).count() == 0
    assert weather.not_expired(docs, utc_instant("2024-12-01 11:29:59")).count() == 1
    assert weather.not_expired(docs, utc_instant("2024-12-01 11:30:00")).count() == 0


def test_document_fields(spark):
    # Response bodies made up for the test.
    rows = [
        (1, "AAA", 200, '{"main":{"temp":12.5},"wind":{"speed":3},"visibility":9000,"weather":[{"main":"Rain"},{"main":"Mist"}]}'),
        (2, "AAA", 200, '{"main":{"temp":12},"wind":{"speed":3.0},"weather":[]}'),
        (3, "AAA", 200, '{"main":{"temp":1},"wind":{"speed":1},"visibility":null,"weather":[{"main":"Snow"},{"main":"Snow"}]}'),
        (4, "AAA", 200, '{"wind":{"speed":1},"weather":[]}'),
        (5, "AAA", 200, "<html>"),
        (6, "AAA", 200, '{"main":{"temp":"12"},"wind":{"speed":1},"weather":[]}'),
        (7, "AAA", 200, '{"main":{"temp":1},"wind":{"speed":1},"weather":{"main":"Rain"}}'),
        (8, "AAA", 500, None),
    ]
    df = spark.createDataFrame(rows, "response_id long, airport string, status int, body string").withColumn(
        "fetched_at", F.to_timestamp(F.lit("2024-01-01 00:00:00"))
    )
    docs = {r.response_id: r for r in weather.weather_documents(df).collect()}
    assert sorted(docs) == [1, 2, 3]
    assert (docs[1].temperature, docs[1].wind_speed, docs[1].visibility, docs[1].conditions) == (12.5, 3.0, 9000, ["Rain", "Mist"])
    assert docs[2].visibility == 0 and docs[3].visibility is None and docs[3].conditions == ["Snow", "Snow"]
    assert str(docs[1].valid_until) == "2024-01-01 01:30:00"


def test_percentiles_within_one_percent(spark, sf_dir, con):
    temps: dict[str, list[float]] = {}
    for airport, t in con.execute(f"SELECT airport, temperature FROM ({weather.WEATHER_SNAPSHOTS_SQL})").fetchall():
        temps.setdefault(airport, []).append(t)
    for r in weather.approx_temperature_quantiles(spark, sf_dir).collect():
        vs = sorted(temps[r.airport])
        n = len(vs)
        assert r.observations == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(1 for v in vs if v < got)
            hi = sum(1 for v in vs if v <= got)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_requests_cover_located_airports(spark, sf_dir):
    from skyledger.plans.reference import ReferenceData

    req = weather.weather_requests(spark, sf_dir)
    airports = ReferenceData(spark, sf_dir).airports()
    located = airports.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    assert req.count() == located.count()
    assert req.filter(~F.col("url").contains("units=metric") | ~F.col("url").contains("lat=")).count() == 0


def test_stream_restart_neither_loses_nor_repeats(spark, small_dir, tmp_path):
    src = spark.read.parquet(os.path.join(small_dir, "weather_responses.parquet"))
    landing = str(tmp_path / "landing")
    ordered = src.withColumn("_pos", F.monotonically_increasing_id())
    half = src.count() // 2
    ordered.filter(F.col("_pos") < half).drop("_pos").coalesce(1).write.parquet(landing)
    args = dict(store=str(tmp_path / "store"), checkpoint=str(tmp_path / "ckpt"))
    ingest.ingest_weather(spark, landing, **args)
    ordered.filter(F.col("_pos") >= half).drop("_pos").coalesce(1).write.mode("append").parquet(landing)
    out = ingest.ingest_weather(spark, landing, **args)
    ingest.ingest_weather(spark, landing, **args)
    want = weather.weather_documents(src).select(*weather.DOCUMENT_COLUMNS)
    assert spark_rows(out) == spark_rows(want)


def test_hourly_windows_across_restarts_count_late_rows_once(spark, small_dir, tmp_path):
    src = spark.read.parquet(os.path.join(small_dir, "weather_responses.parquet"))
    ordered = src.withColumn("_pos", F.monotonically_increasing_id())
    n = src.count()
    landing = str(tmp_path / "landing")
    ordered.filter(F.col("_pos") >= n // 2).drop("_pos").coalesce(1).write.parquet(landing)
    args = dict(store=str(tmp_path / "state"), checkpoint=str(tmp_path / "ckpt"))
    ingest.maintain_hourly_windows(spark, landing, **args)
    # Earlier rows arrive late, together with repeated landings of rows already seen (new ids).
    late = ordered.filter(F.col("_pos") < n // 2).drop("_pos")
    again = ordered.filter(F.col("_pos") >= n - 20).drop("_pos").withColumn("response_id", F.col("response_id") + 10**9)
    late.unionByName(again).coalesce(1).write.mode("append").parquet(landing)
    out = ingest.maintain_hourly_windows(spark, landing, **args)
    want = weather.hourly_windows(weather.distinct_documents(src))
    assert spark_rows(out) == spark_rows(want.select(*out.columns))


def test_hourly_sums_of_a_batch_stay_within_its_months(spark, tmp_path):
    """Made-up responses: a later batch brings a new and a repeated document of the first month."""
    body = '{"main": {"temp": %d}, "wind": {"speed": 1}, "weather": []}'
    schema = "response_id long, airport string, url string, status int, body string, fetched_at timestamp"
    at = lambda text: dt.datetime.fromisoformat(text)
    first = [(1, "AAA", "u", 200, body % 10, at("2025-01-01 10:05")), (2, "AAA", "u", 200, body % 30, at("2025-02-02 10:05"))]
    later = [(3, "AAA", "u", 200, body % 10, at("2025-01-01 10:05")), (4, "AAA", "u", 200, body % 20, at("2025-01-01 10:45"))]
    landing, store, checkpoint = (str(tmp_path / x) for x in ("landing", "store", "checkpoint"))
    for rows in (first, later):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        out = ingest.maintain_hourly_windows(spark, landing, store, checkpoint)
    found = {(r.window_start.month, r.observations, r.avg_temperature) for r in out.collect()}
    assert found == {(1, 2, 15.0), (2, 1, 30.0)}
    assert [x.name for x in (tmp_path / "store" / "windows" / "batch=1").glob("month=*")] == ["month=2025-01-01"]
