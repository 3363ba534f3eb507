"""Requests to the data services: replaying landed ones, and listing those that still lack an answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.plans.reference import AIRPORTS_LOAD_SQL, api_pages
from skyledger.plans.schedules import SCHEDULE_DAYS, SCHEDULE_START, route_request_grid, schedule_responses
from skyledger.plans.weather import weather_responses
from skyledger.sources.http import fetch_responses, replay_transport

#: How often a request is sent while the service answers that it is asked too much.
REFERENCE_ATTEMPTS = 4
SCHEDULE_URL = "https://ops.api.invalid/v1/operations/schedules"
#: A request is answered by its flights, or by the word that there are none.
ANSWERED = (200, 404)


def landed_requests(responses: DataFrame, key: str, max_attempts: int) -> DataFrame:
    """One row per ``key``: its ``url`` and ``landed``, the responses to its first attempts in order.

    No more responses are kept than attempts can be made.  They are cut off before
    the shuffle, so a URL that was landed very often stays small.
    """
    landed = responses.select(F.col(key).alias("_key"), "url", "response_id", "status", "body", "fetched_at")
    order = Window.partitionBy("_key").orderBy("fetched_at", "response_id")
    first = landed.withColumn("attempt", F.row_number().over(order)).filter(F.col("attempt") <= max_attempts)
    answers = F.sort_array(F.collect_list(F.struct("attempt", "response_id", "status", "body")))
    return first.groupBy("_key").agg(F.first("url").alias("url"), answers.alias("landed"))


def replayed(requests: DataFrame, feed: str, max_attempts: int) -> DataFrame:
    """Send requests through :func:`fetch_responses`, answered from their own landed responses."""
    numbered = requests.withColumn("answer_ids", F.col("landed.response_id"))
    sent = fetch_responses(numbered, replay_transport, ["answer_ids"], max_attempts=max_attempts, retry_wait=0.0, context_col="landed")
    used = F.least("attempts", F.size("answer_ids"))
    return sent.select(F.lit(feed).alias("feed"), F.element_at("answer_ids", used).alias("response_id"), "url", "attempts", "status", "body")


def fetch_requests_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outcome of every landed request after its retries, found by sending them all again to their landed answers.

    Reference pages are requested again after a 429, up to four times in all;
    schedules and weather once.  A page or schedule URL is one request however often
    it was landed; every weather poll is its own.
    """
    pages = landed_requests(api_pages(spark, tables_dir), "url", REFERENCE_ATTEMPTS)
    schedules = landed_requests(schedule_responses(spark, tables_dir), "url", 1)
    answer = F.struct("response_id", "status", "body")
    polls = weather_responses(spark, tables_dir).select("url", F.array(answer).alias("landed"))
    return (
        replayed(pages, "reference", REFERENCE_ATTEMPTS)
        .unionByName(replayed(schedules, "schedule", 1))
        .unionByName(replayed(polls, "weather", 1))
    )


def requests_due(grid: DataFrame, responses: DataFrame, base_url: str = SCHEDULE_URL) -> DataFrame:
    """The requests of ``grid`` that no landed response answers, with their URLs and the attempts made so far.

    Land what comes back and ask again: the list shrinks to what is still missing,
    so a crawl that was stopped goes on where it was.
    """
    key = ["origin", "destination", "departure_date"]
    tried = responses.groupBy(*key).agg(F.count(F.lit(1)).alias("attempts"), F.max(F.col("status").isin(*ANSWERED)).alias("answered"))
    due = grid.join(tried, key, "left").filter(~F.coalesce("answered", F.lit(False)))
    return due.select(*key, F.concat_ws("/", F.lit(base_url), *key).alias("url"), F.coalesce("attempts", F.lit(0)).alias("attempts"))


def schedule_requests_due(spark: SparkSession, tables_dir: str, base_url: str = SCHEDULE_URL) -> DataFrame:
    """The schedule requests still to be sent: every pair of loaded airports on each requested day, less the answered ones."""
    return requests_due(route_request_grid(spark, tables_dir), schedule_responses(spark, tables_dir), base_url)


# Reference SQL (DuckDB) over the landed tables.

def _replay_sql(feed: str, table: str, key: str, attempts: int) -> str:
    return f"""
SELECT '{feed}' AS feed, response_id, url, CASE WHEN settled THEN nth ELSE {attempts} END::INTEGER AS attempts, status, body FROM (
  SELECT *, status <> 429 AS settled,
         row_number() OVER (PARTITION BY {key} ORDER BY status = 429, CASE WHEN status = 429 THEN -nth ELSE nth END) AS choice
  FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY fetched_at, response_id) AS nth FROM {table})
  WHERE nth <= {attempts})
WHERE choice = 1"""


FETCH_REQUESTS_REPLAY_SQL = " UNION ALL ".join(
    (_replay_sql("reference", "api_pages", "url", 4), _replay_sql("schedule", "schedule_responses", "url", 1), _replay_sql("weather", "weather_responses", "response_id", 1))
)

SCHEDULE_REQUESTS_DUE_SQL = f"""
WITH a AS (SELECT DISTINCT iata_code AS code FROM ({AIRPORTS_LOAD_SQL}) WHERE iata_code IS NOT NULL),
g AS (SELECT o.code AS origin, d.code AS destination, strftime(DATE '{SCHEDULE_START}' + i::INTEGER, '%Y-%m-%d') AS departure_date
      FROM a o, a d, range({SCHEDULE_DAYS}) t(i) WHERE o.code <> d.code),
s AS (SELECT origin, destination, departure_date, count(*) AS attempts, bool_or(status IN (200, 404)) AS answered
      FROM schedule_responses GROUP BY ALL)
SELECT g.*, '{SCHEDULE_URL}/' || origin || '/' || destination || '/' || departure_date AS url, coalesce(attempts, 0)::BIGINT AS attempts
FROM g LEFT JOIN s USING (origin, destination, departure_date) WHERE NOT coalesce(answered, false)
"""
