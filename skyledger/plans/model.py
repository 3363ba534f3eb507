"""Delay prediction: a logistic-regression model of late arrival, trained and scored on Spark.

Features come from the flight's current message (departure hour, weekday,
month, planned journey minutes, airline and departure airport), the weather
document live at departure (temperature, wind, visibility, conditions) and the
carrier's delay rate in the monthly delay statistics.  The label is an arrival
delay of 15 minutes or more.  Flights departing before the 80th percentile of
departure dates train the model; later flights are held out, so the reported
scores on them measure forecasting, not memorising.

Training uses Spark ML: categorical columns are indexed and one-hot encoded,
features assembled into a vector, and the model fitted with distributed
gradient steps; nothing is collected to the driver except the model
coefficients and one date (the split point).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.time import journey_minutes, time_of_day_seconds
from skyledger.plans.bts import bts_lines, conform_bts
from skyledger.plans.enrichment import FLIGHT_KEY, flights_with_departure_weather
from skyledger.sources.tables import materialize

# Weather conditions used as indicator features.
CONDITION_FLAGS = ("Rain", "Snow", "Thunderstorm", "Fog", "Mist", "Drizzle", "Clouds", "Clear")
NUMERIC_FEATURES = (
    "dep_hour",
    "dep_weekday",
    "dep_month",
    "journey_minutes",
    "temperature_f",
    "wind_speed_f",
    "visibility_km",
    "has_weather",
    "carrier_delay_rate_f",
    *[f"cond_{c.lower()}" for c in CONDITION_FLAGS],
)
TRAIN_SHARE = 0.8


def feature_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per current flight with its features and label (null when not measured)."""
    flights = flights_with_departure_weather(spark, tables_dir)
    carrier_rates = (
        conform_bts(bts_lines(spark, tables_dir))
        .groupBy(F.col("carrier").alias("_carrier"))
        .agg(F.try_divide(F.sum("arr_del15"), F.sum("arr_flights")).alias("carrier_delay_rate"))
    )
    f = flights.join(carrier_rates, F.col("airline") == F.col("_carrier"), "left")
    conds = F.coalesce(F.col("conditions"), F.array().cast("array<string>"))
    return f.select(
        *FLIGHT_KEY,
        F.coalesce(F.col("departure_airport"), F.lit("?")).alias("departure_airport"),
        F.when(F.col("arrival_delay").isNotNull(), (F.col("arrival_delay") >= 15).cast("double")).alias("label"),
        F.coalesce((time_of_day_seconds("departure_schedule_time") / 3600).cast("int"), F.lit(12)).cast("double").alias("dep_hour"),
        F.dayofweek("departure_date").cast("double").alias("dep_weekday"),
        F.month("departure_date").cast("double").alias("dep_month"),
        F.coalesce(journey_minutes("total_journey_duration"), F.lit(0)).cast("double").alias("journey_minutes"),
        F.coalesce("temperature", F.lit(15.0)).alias("temperature_f"),
        F.coalesce("wind_speed", F.lit(0.0)).alias("wind_speed_f"),
        (F.coalesce("visibility", F.lit(10000)) / 1000.0).alias("visibility_km"),
        F.col("weather_response_id").isNotNull().cast("double").alias("has_weather"),
        F.coalesce("carrier_delay_rate", F.lit(0.0)).cast("double").alias("carrier_delay_rate_f"),
        *[F.array_contains(conds, c).cast("double").alias(f"cond_{c.lower()}") for c in CONDITION_FLAGS],
    )


def delay_pipeline() -> Pipeline:
    index = StringIndexer(
        inputCols=["airline", "departure_airport"], outputCols=["airline_ix", "airport_ix"], handleInvalid="keep"
    )
    onehot = OneHotEncoder(inputCols=["airline_ix", "airport_ix"], outputCols=["airline_vec", "airport_vec"], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=[*NUMERIC_FEATURES, "airline_vec", "airport_vec"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[index, onehot, assemble, model])


def delay_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on earlier flights with a measured arrival, score every flight.

    Returns ``airline, flight_number, departure_date, split, label,
    late_probability, predicted_late``; ``split`` is ``train`` or ``test``
    by date.  ``label`` is null for flights that have not arrived.
    """
    # Written once to shared storage: the split point, the fit and the scoring all read it.
    data = materialize(feature_frame(spark, tables_dir), "delay-features")
    measured = data.filter(F.col("label").isNotNull())
    cutoff = measured.select(F.unix_date("departure_date").alias("d")).approxQuantile("d", [TRAIN_SHARE], 0.001)[0]
    data = data.withColumn("split", F.when(F.unix_date("departure_date") <= F.lit(int(cutoff)), "train").otherwise("test"))
    fitted = delay_pipeline().fit(data.filter((F.col("split") == "train") & F.col("label").isNotNull()))
    scored = fitted.transform(data)
    return scored.select(
        *FLIGHT_KEY,
        "split",
        F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("late_probability"),
        F.col("prediction").cast("int").alias("predicted_late"),
    )
