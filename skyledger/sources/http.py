"""Sending requests and landing the responses.

Requests are a DataFrame of keys and URLs.  ``fetch_responses`` spreads them
over ``parallelism`` tasks with ``mapInPandas``; each task builds one
transport (a callable ``url -> (status, body)``) and sends its requests one by
one, retrying HTTP 429 up to ``max_attempts`` attempts with a wait between.
Reference-data pages use four attempts; schedule and weather requests try
once.  A rerun task resends its partition, so fetching is at-least-once: land
the result once (write it) before anything reads it twice.

``replay_transport`` answers from responses that were landed before, so that a
crawl can be run again without its service.
"""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timezone

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Ship this module's code with the task, so Python workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Answer = tuple[int, str | None]
Transport = Callable[[str], Answer]
RATE_LIMITED = 429


def urllib_transport(headers: dict[str, str] | None = None, timeout: float = 30.0) -> Transport:
    """A transport over the standard library's HTTP client; errors give their status and body."""

    def send(url: str) -> tuple[int, str | None]:
        request = urllib.request.Request(url, headers=headers or {})
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.status, response.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", errors="replace") if err.fp else None
            return err.code, body

    return send


def replay_transport(answers: Sequence[dict]) -> Transport:
    """A transport for one request: ``status`` and ``body`` of its landed answers in order, the last one again and again."""
    left = iter(answers)
    last = answers[-1]

    def send(url: str) -> Answer:
        answer = next(left, last)
        return answer["status"], answer["body"]

    return send


def send_with_retry(
    transport: Transport, url: str, max_attempts: int, retry_wait: float, sleep: Callable[[float], None] = time.sleep
) -> tuple[int, str | None, int]:
    """Send once, and again after ``retry_wait`` seconds while the answer is 429; at most ``max_attempts`` sends."""
    attempt = 0
    while True:
        attempt += 1
        status, body = transport(url)
        if status != RATE_LIMITED or attempt >= max_attempts:
            return status, body, attempt
        sleep(retry_wait)


def fetch_responses(
    requests: DataFrame,
    transport_factory: Callable[..., Transport],
    key_cols: Sequence[str],
    url_col: str = "url",
    max_attempts: int = 1,
    retry_wait: float = 10.0,
    parallelism: int | None = None,
    sleep: Callable[[float], None] = time.sleep,
    context_col: str | None = None,
) -> DataFrame:
    """Send every request and return ``keys, url, status, body, attempts, fetched_at``.

    Each task calls ``transport_factory`` once.  With ``context_col``, each request
    has a transport of its own, made from that column's value.

    ``parallelism`` caps how many requests are in flight at once (one per
    task); keys and tokens stay inside the transport, out of the table.
    """
    cols = [*key_cols, url_col]
    schema_fields = [f"{c} {requests.schema[c].dataType.simpleString()}" for c in cols]
    schema = ", ".join(schema_fields) + ", status int, body string, attempts int, fetched_at timestamp"
    source = requests.select(*cols, *([context_col] if context_col else []))
    if parallelism:
        source = source.repartition(parallelism)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shared = None if context_col else transport_factory()
        for batch in batches:
            statuses, bodies, attempts, stamps = [], [], [], []
            for i, url in enumerate(batch[url_col]):
                transport = shared or transport_factory(batch[context_col].iat[i])
                status, body, n = send_with_retry(transport, url, max_attempts, retry_wait, sleep)
                statuses.append(status)
                bodies.append(body)
                attempts.append(n)
                stamps.append(datetime.now(timezone.utc))
            out = batch[cols].copy()
            out["status"] = pd.Series(statuses, dtype="int32", index=out.index)
            out["body"] = pd.Series(bodies, dtype=object, index=out.index)
            out["attempts"] = pd.Series(attempts, dtype="int32", index=out.index)
            out["fetched_at"] = pd.Series(pd.to_datetime(stamps, utc=True), index=out.index)
            yield out

    return source.mapInPandas(run, schema)
