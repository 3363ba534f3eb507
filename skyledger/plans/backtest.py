"""How well late arrivals could have been predicted, quarter by quarter, from what was known before."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.plans.delay_dataset import flight_delay_dataset
from skyledger.plans.enrichment import FLIGHT_KEY
from skyledger.plans.model import CONDITION_FLAGS
from skyledger.sources.tables import materialize

RESULT = "airline string, flight_number string, departure_date date, base_rate double, probability double, is_late boolean"


def features() -> dict[str, Column]:
    """Numbers for the model; what is missing counts as zero and is marked."""
    numbers = ("planned_minutes", "distance_km", "temperature", "wind_speed", "visibility", "airline_late_rate", "airport_late_rate")
    hour = F.coalesce("departure_hour", F.lit(12)) * F.lit(3.141592653589793 / 12)
    found = {"hour_sin": F.sin(hour), "hour_cos": F.cos(hour), "weekend": (F.col("weekday") >= 6).cast("double")}
    found |= {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in numbers}
    found |= {f"lacks_{c}": F.col(c).isNull().cast("double") for c in numbers}
    return found | {f"is_{c.lower()}": F.coalesce(F.array_contains("conditions", c), F.lit(False)).cast("double") for c in CONDITION_FLAGS}


def backtest(examples: DataFrame) -> DataFrame:
    """Score the examples of each calendar quarter with a model fitted to all earlier quarters.

    Returns the flight, ``base_rate`` (the share of late flights in earlier quarters),
    the model's ``probability`` and ``is_late``.  The first quarter is not scored.
    While only one outcome was seen, the base rate is the probability.  One model is
    fitted per quarter, so their number grows with the calendar, not with the flights.
    """
    columns = [c.alias(name) for name, c in features().items()]
    quarter = (F.year("departure_date") * 4 + F.quarter("departure_date")).alias("quarter")
    data = materialize(examples.select(*FLIGHT_KEY, "is_late", quarter, F.col("is_late").cast("double").alias("label"), *columns), "backtest")
    sums = data.groupBy("quarter").agg(F.sum("label").alias("late"), F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("quarter").rowsBetween(Window.unboundedPreceding, -1)
    known = sums.select("quarter", F.sum("late").over(before).alias("late"), F.sum("n").over(before).alias("n")).orderBy("quarter").collect()

    scored = []
    for row in known[1:]:
        rate = row.late / row.n
        now = data.filter(F.col("quarter") == row.quarter).withColumn("base_rate", F.lit(rate))
        if 0 < row.late < row.n:
            model = LogisticRegression(maxIter=30, regParam=0.01, elasticNetParam=0.0)
            fitted = Pipeline(stages=[VectorAssembler(inputCols=list(features()), outputCol="features"), model])
            now = fitted.fit(data.filter(F.col("quarter") < row.quarter)).transform(now)
            now = now.withColumn("probability", vector_to_array("probability")[1])
        else:
            now = now.withColumn("probability", F.col("base_rate"))
        scored.append(now.select(*FLIGHT_KEY, "base_rate", "probability", "is_late"))
    return reduce(DataFrame.unionByName, scored) if scored else examples.sparkSession.createDataFrame([], RESULT)


def delay_prediction_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flown flight but those of the first quarter, with the chance of a late arrival that was to be expected."""
    return backtest(flight_delay_dataset(spark, tables_dir))
