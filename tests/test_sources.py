"""Sources and sinks: CSV round trip, fetching with retries, stored-table helpers."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from skyledger.plans.bts import MEASURES, TEXT_COLUMNS
from skyledger.plans.delay_files import load_delay_files
from skyledger.sources import csv as csv_source
from skyledger.sources.http import fetch_responses, send_with_retry
from skyledger.sources.store import append_new_keys, append_table, append_with_ids, merge_latest


def test_csv_round_trip_keeps_latin1_quotes_and_commas(spark, small_dir, tmp_path):
    lines = spark.read.parquet(os.path.join(small_dir, "bts_monthly.parquet"))
    # A made-up line with Latin-1 letters, commas and doubled quotes in the names.
    odd = spark.createDataFrame(
        [("x.csv", 99, 2020, 1, "ZZ", 'Çarrier, "Inc."', "AAA", 'Såo, ST: "Main" Field')],
        "source_file string, line_no long, year int, month int, carrier string, carrier_name string, airport string, airport_name string",
    ).select("*", *[F.lit("1.50").alias(m) for m in MEASURES])
    data = lines.unionByName(odd)
    path = str(tmp_path / "csv")
    csv_source.write_delay_csv(data, path)
    back = csv_source.read_delay_csv(spark, path)
    cols = ["year", "month", *TEXT_COLUMNS, *MEASURES]
    def key(r):
        return tuple("" if v is None else str(v) for v in r)
    assert sorted(map(key, back.select(*cols).collect())) == sorted(map(key, data.select(*cols).collect()))
    raw = b"".join(open(os.path.join(path, f), "rb").read() for f in os.listdir(path) if f.endswith(".csv"))
    assert "Çarrier".encode("latin-1") in raw


def test_retry_rules():
    answers = iter([(429, None), (429, None), (200, "ok")])
    waits = []
    assert send_with_retry(lambda url: next(answers), "u", 4, 10.0, waits.append) == (200, "ok", 3)
    assert waits == [10.0, 10.0]
    always = lambda url: (429, "slow down")
    assert send_with_retry(always, "u", 4, 0.0, lambda s: None) == (429, "slow down", 4)
    assert send_with_retry(always, "u", 1, 0.0, lambda s: None) == (429, "slow down", 1)


def test_fetch_operator_with_fake_transport(spark):
    requests = spark.createDataFrame([(i, f"https://example.invalid/p?offset={i * 100}") for i in range(20)], "k long, url string")

    def factory():
        calls: dict[str, int] = {}

        def send(url: str):
            calls[url] = calls.get(url, 0) + 1
            offset = int(url.rsplit("=", 1)[1])
            if offset % 300 == 0 and calls[url] < 3:
                return 429, None
            if offset == 500:
                return 500, None
            return 200, f'{{"offset": {offset}}}'

        return send

    out = {r.k: r for r in fetch_responses(requests, factory, ["k"], max_attempts=4, retry_wait=0.0, parallelism=4, sleep=lambda s: None).collect()}
    assert len(out) == 20
    assert out[3].status == 200 and out[3].attempts == 3
    assert out[5].status == 500 and out[5].attempts == 1
    assert out[1].status == 200 and out[1].attempts == 1 and out[1].body == '{"offset": 100}'


def test_append_helpers(spark, tmp_path):
    path = str(tmp_path / "t")
    empty = spark.createDataFrame([], "k string, v int")
    append_table(empty, path)
    rows = spark.createDataFrame([(f"k{i}", i) for i in range(5001)], "k string, v int")
    append_table(rows, path)
    assert spark.read.parquet(path).count() == 5001
    ids = append_with_ids(spark, rows.limit(10), str(tmp_path / "ids"))
    assert sorted(r.id for r in ids.collect()) == list(range(1, 11))
    more = append_with_ids(spark, rows.limit(3), str(tmp_path / "ids"))
    assert sorted(r.id for r in more.collect()) == [11, 12, 13]
    dim = str(tmp_path / "dim")
    inserted, known = append_new_keys(spark, rows.limit(4), dim, ["k"])
    assert inserted.count() == 4 and known.count() == 0
    inserted, known = append_new_keys(spark, rows.limit(6), dim, ["k"])
    assert inserted.count() == 2 and known.count() == 4
    assert spark.read.parquet(dim).count() == 6


def test_merge_rewrites_only_touched_partitions(spark, tmp_path):
    path = str(tmp_path / "m")
    first = spark.createDataFrame([("a", "p1", 1), ("b", "p2", 1)], "k string, p string, v int")
    merge_latest(spark, path, first, ["k"], [F.col("v").desc()], "p", str(tmp_path / "s1"))
    files_p2 = sorted(os.listdir(os.path.join(path, "p=p2")))
    update = spark.createDataFrame([("a", "p1", 2), ("a", "p1", 0)], "k string, p string, v int")
    merge_latest(spark, path, update, ["k"], [F.col("v").desc()], "p", str(tmp_path / "s2"))
    merge_latest(spark, path, update, ["k"], [F.col("v").desc()], "p", str(tmp_path / "s3"))
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("k", "p", "v").collect())
    assert got == [("a", "p1", 2), ("b", "p2", 1)]
    assert sorted(os.listdir(os.path.join(path, "p=p2"))) == files_p2


def test_stopped_merge_is_finished_from_its_staged_result(spark, tmp_path):
    path, staging = str(tmp_path / "t"), str(tmp_path / "batch-1")
    schema = "k int, v int, p string"
    merge_latest(spark, path, spark.createDataFrame([(1, 1, "a"), (2, 1, "a"), (3, 1, "b")], schema), ["k"], [F.col("v").desc()], "p", str(tmp_path / "batch-0"))
    update = spark.createDataFrame([(1, 2, "a")], schema)
    merge_latest(spark, path, update, ["k"], [F.col("v").desc()], "p", staging)
    # What an overwrite leaves that stops between removing a partition and writing it.
    shutil.rmtree(tmp_path / "t" / "p=a")
    merge_latest(spark, path, update, ["k"], [F.col("v").desc()], "p", staging)
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("k", "v", "p").collect()) == [(1, 2, "a"), (2, 1, "a"), (3, 1, "b")]


def test_delay_files_load_with_quotes_and_accents(spark, tmp_path):
    # Made-up lines with a comma inside quotes and a letter outside ASCII.
    cells = {"year": "2024", "month": "1", "carrier": "XX", "carrier_name": '"Línea, S.A."', "airport": "ABC", "airport_name": '"Málaga, ES: Sur"', "arr_flights": "12.0"}
    text = ",".join(csv_source.CSV_COLUMNS) + "\n" + ",".join(cells.get(c, "") for c in csv_source.CSV_COLUMNS) + "\n"
    (tmp_path / "delays.csv").write_bytes(text.encode("latin-1"))
    row = load_delay_files(spark, [str(tmp_path / "delays.csv")], str(tmp_path / "store")).first()
    assert (row["id"], row["carrier_name"], row["airport_name"], row["arr_flights"]) == (1, "Línea, S.A.", "Málaga, ES: Sur", 12)
