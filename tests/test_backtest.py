"""The backtest beats the base rate and never looks ahead."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyledger.plans.backtest import backtest
from skyledger.plans.delay_dataset import flight_delay_dataset
from skyledger.sources.tables import materialize


@pytest.fixture(scope="module")
def examples(spark, sf_dir):
    return materialize(flight_delay_dataset(spark, sf_dir), "examples")


def test_scores_beat_the_base_rate(spark, examples):
    rows = backtest(examples).collect()
    first = examples.agg(F.min(F.year("departure_date") * 4 + F.quarter("departure_date"))).first()[0]
    later = examples.filter(F.year("departure_date") * 4 + F.quarter("departure_date") > first)
    assert len(rows) == later.count() >= 1000
    assert all(0 <= r.probability <= 1 for r in rows)
    error = lambda name: sum((r[name] - r.is_late) ** 2 for r in rows)
    assert error("probability") < error("base_rate")


def test_later_flights_change_nothing(spark, examples):
    early = examples.filter("departure_date < '2023-04-01'")
    turned = examples.filter("departure_date >= '2023-01-01' and departure_date < '2023-04-01'").withColumn("is_late", ~F.col("is_late"))
    changed = early.filter("departure_date < '2023-01-01'").unionByName(turned)
    key = lambda r: (r.airline, r.flight_number, r.departure_date)
    before = {key(r): (r.base_rate, r.probability) for r in backtest(early).collect()}
    after = {key(r): (r.base_rate, r.probability) for r in backtest(changed).collect()}
    assert before.keys() == after.keys() and len(before) > 100
    assert all(after[k] == pytest.approx(v, abs=1e-9) for k, v in before.items())


def test_one_outcome_or_no_flights(spark, examples):
    punctual = examples.filter("departure_date < '2023-01-01'").withColumn("is_late", F.lit(False))
    assert {(r.base_rate, r.probability) for r in backtest(punctual).collect()} == {(0.0, 0.0)}
    assert backtest(examples.limit(0)).count() == 0
