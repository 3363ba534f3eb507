"""Flights with weather, distances and names against reference SQL; the delay model."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from skyledger.plans import enrichment, model
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


@pytest.mark.parametrize(
    "job, sql",
    [
        (enrichment.flights_with_weather, enrichment.FLIGHTS_WITH_WEATHER_SQL),
        (enrichment.delay_by_weather_condition, enrichment.DELAY_BY_WEATHER_CONDITION_SQL),
        (enrichment.route_distance, enrichment.ROUTE_DISTANCE_SQL),
        (enrichment.flight_details, enrichment.FLIGHT_DETAILS_SQL),
    ],
)
def test_matches_sql(spark, sf_dir, con, job, sql):
    assert_same(job(spark, sf_dir), con, sql)


def test_weather_match_picks_latest_live_document(spark):
    flights = spark.createDataFrame(
        [("XX", "1", "AAA"), ("XX", "2", "AAA"), ("XX", "3", "BBB")], "airline string, flight_number string, departure_airport string"
    ).select(
        "*",
        F.to_date(F.lit("2024-01-01")).alias("departure_date"),
        F.when(F.col("flight_number") == "1", F.to_timestamp(F.lit("2024-01-01 10:00:00")))
        .when(F.col("flight_number") == "2", F.to_timestamp(F.lit("2024-01-01 13:00:00")))
        .otherwise(F.to_timestamp(F.lit("2024-01-01 10:00:00")))
        .alias("departure_utc"),
    )
    docs = spark.createDataFrame(
        [(1, "AAA", "2024-01-01 08:31:00"), (2, "AAA", "2024-01-01 09:59:59"), (3, "AAA", "2024-01-01 10:00:01"),
         (4, "AAA", "2024-01-01 11:30:00"), (5, "AAA", "2024-01-01 08:30:00")],
        "response_id long, airport string, ts string",
    ).select(
        "response_id", "airport", F.to_timestamp("ts").alias("timestamp"), F.lit(1.0).alias("temperature"),
        F.lit(1.0).alias("wind_speed"), F.lit(1).alias("visibility"), F.array(F.lit("Rain")).alias("conditions"),
    )
    got = {r.flight_number: r.weather_response_id for r in enrichment.match_weather(flights, docs).collect()}
    # 08:30:00 expires exactly at 10:00:00; 11:30:00 is live at 13:00 (until 13:00 exclusive: not live).
    assert got == {"1": 2, "2": None, "3": None}


def test_great_circle(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 90.0), (10.0, 20.0, None, 1.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(enrichment.great_circle_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert abs(got[0] - 6371.0 * 3.141592653589793 / 2) < 1e-6 and got[1] is None


def test_classifier_scores_every_flight(spark, sf_dir, con):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    out = model.delay_classifier(spark, sf_dir).cache()
    flights = con.execute(
        "SELECT count(*) FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY marketing_carrier_airline_id, "
        "marketing_carrier_flight_number, departure_schedule_date ORDER BY received_at DESC, message_id DESC) rn "
        "FROM flight_records) WHERE rn = 1)"
    ).fetchone()[0]
    assert out.count() == flights
    assert out.filter((F.col("late_probability") < 0) | (F.col("late_probability") > 1)).count() == 0
    test = out.filter((F.col("split") == "test") & F.col("label").isNotNull()).withColumn("label", F.col("label").cast("double"))
    assert test.count() > 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="late_probability", labelCol="label").evaluate(test)
    # Held-out flights: the model must rank late flights above on-time ones better than chance.
    assert auc > 0.5


def test_odd_tables(spark, data_root):
    import os

    odd = os.path.join(data_root, "odd")
    c = duck(odd)
    assert_same(enrichment.flights_with_weather(spark, odd), c, enrichment.FLIGHTS_WITH_WEATHER_SQL)
    assert_same(enrichment.flight_details(spark, odd), c, enrichment.FLIGHT_DETAILS_SQL)
    assert_same(enrichment.route_distance(spark, odd), c, enrichment.ROUTE_DISTANCE_SQL)


def test_stored_details_prune_by_month(spark, small_dir, tmp_path):
    details = enrichment.flight_details(spark, small_dir)
    path = str(tmp_path / "details")
    enrichment.store_flight_details(details, path)
    stored = spark.read.parquet(path)
    assert stored.count() == details.count()
    one = stored.filter(F.col("departure_month") == F.to_date(F.lit("2024-01-01")))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        one.explain("formatted")
    partition_filters = [line for line in buf.getvalue().splitlines() if line.startswith("PartitionFilters")]
    assert partition_filters and "2024-01-01" in partition_filters[0]
    assert one.count() == details.filter(F.trunc("departure_date", "month") == F.to_date(F.lit("2024-01-01"))).count()


def test_located_airport_weather_matches_sql(spark, sf_dir, con):
    from skyledger.plans import weather

    assert_same(weather.located_airport_weather(spark, sf_dir), con, enrichment.LOCATED_AIRPORT_WEATHER_SQL)
