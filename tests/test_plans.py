"""Plan checks: Python runs only where parsing needs it, and no fact table funnels into one task."""

from __future__ import annotations

import contextlib
import io

import pytest

from skyledger.plans import bts, enrichment, flights, reference, schedules, tracker, weather

PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInArrow")
JOBS = {
    "bts_measure_issues": bts.bts_measure_issues,
    "bts_duplicate_keys": bts.bts_duplicate_keys,
    "delay_features": bts.delay_features,
    "delay_cause_breakdown": bts.delay_cause_breakdown,
    "delay_rollup": bts.delay_rollup,
    "top_delayed_airports": bts.top_delayed_airports,
    "carrier_delay_trend": bts.carrier_delay_trend,
    "flight_delays": flights.flight_delays,
    "flight_key_violations": flights.flight_key_violations,
    "stale_flight_messages": flights.stale_flight_messages,
    "route_on_time": flights.route_on_time,
    "airline_daily_punctuality": flights.airline_daily_punctuality,
    "flights_with_weather": enrichment.flights_with_weather,
    "route_distance": enrichment.route_distance,
    "flight_details": enrichment.flight_details,
    "page_cutoff": reference.page_cutoff,
    "page_records": reference.page_records,
    "master_data_rejects": reference.master_data_rejects,
    "reference_integrity": reference.reference_integrity,
    "schedule_request_outcomes": schedules.schedule_request_outcomes,
    "weekly_frequency": schedules.weekly_frequency,
    "latest_weather": weather.latest_weather,
    "weather_condition_counts": weather.weather_condition_counts,
    "weather_document_violations": weather.weather_document_violations,
    "tracker_latest_history": tracker.tracker_latest_history,
}
PARSES_HTML = {"tracker_latest_history"}


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, small_dir, name):
    plan = _plan(JOBS[name](spark, small_dir))
    python_nodes = [n for n in PYTHON_NODES if n in plan]
    if name in PARSES_HTML:
        assert python_nodes == ["MapInArrow"]
    else:
        assert python_nodes == []
    assert "SinglePartition" not in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(flights.flight_delays(spark, small_dir))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("flight_status" not in s and "route_sens" not in s for s in schemas)
    plan = _plan(weather.live_weather(spark, small_dir))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "LessThanOrEqual(fetched_at" in pushed[0] and "GreaterThan(fetched_at" in pushed[0]
