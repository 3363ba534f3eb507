"""Replayed and due requests against reference SQL and on made-up responses."""

from __future__ import annotations

import os

import pytest

from skyledger.plans import requests
from skyledger.plans.schedules import route_request_grid, schedule_responses
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_jobs_match_sql(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    if not os.path.isdir(tables):
        pytest.skip("no such tables")
    assert_same(requests.fetch_requests_replay(spark, tables), duck(tables), requests.FETCH_REQUESTS_REPLAY_SQL)
    assert_same(requests.schedule_requests_due(spark, tables), duck(tables), requests.SCHEDULE_REQUESTS_DUE_SQL)


def test_attempts_use_a_requests_own_answers(spark):
    """Made-up answers: retried pages, a lone 429, too many of them, and an error that is not retried."""
    answers = {
        "a": [429, 429, 200, 500], "b": [429], "c": [429] * 6, "d": [500, 200], "e": [200], "f": [429, 404], "g": [429, 429]
    }
    rows = [(100 * k + i, url, s, f"{url}{i}", 50 - k) for k, url in enumerate(answers) for i, s in enumerate(answers[url])]
    table = spark.createDataFrame(rows, "response_id long, url string, status int, body string, fetched_at int").repartition(3)
    found = requests.replayed(requests.landed_requests(table, "url", 4), "x", 4).collect()
    assert {r.url: (r.attempts, r.status, r.response_id, r.body) for r in found} == {
        "a": (3, 200, 2, "a2"), "b": (4, 429, 100, "b0"), "c": (4, 429, 203, "c3"), "d": (1, 500, 300, "d0"),
        "e": (1, 200, 400, "e0"), "f": (2, 404, 501, "f1"), "g": (4, 429, 601, "g1"),
    }


def test_due_and_answered_requests_are_the_grid(spark, small_dir):
    grid = route_request_grid(spark, small_dir)
    responses = schedule_responses(spark, small_dir)
    due = requests.schedule_requests_due(spark, small_dir)
    key = ["origin", "destination", "departure_date"]
    answered = responses.filter("status in (200, 404)").select(*key).distinct().join(grid, key)
    assert due.select(*key).union(answered).distinct().count() == due.count() + answered.count() == grid.count()
    first = due.orderBy(*key).first()
    assert first.url == f"{requests.SCHEDULE_URL}/{first.origin}/{first.destination}/{first.departure_date}"
