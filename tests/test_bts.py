"""Delay-cause statistics: load, labels and analytics against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyledger.plans import bts
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


def test_measure_rounding(spark):
    from skyledger.functions.text import measure_value

    df = spark.createDataFrame(
        [("2.5",), ("0.49",), ("12.00",), (" 7 ",), ("",), ("NA",), (None,), ("-2.5",), ("1e5",), ("99999999999",)], "t string"
    )
    got = [r[0] for r in df.select(measure_value("t")).collect()]
    assert got == [3, 0, 12, 7, None, None, None, -3, None, None]


def test_bts_load_matches_lines(spark, sf_dir, con, tmp_store):
    out = bts.bts_load(spark, sf_dir, store_dir=tmp_store)
    cols = [c for c in out.columns if c != "id"]
    assert_same(out, con, bts.BTS_LOAD_WITHOUT_IDS_SQL, cols)
    ids = [r[0] for r in out.select("id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_bts_load_continues_ids(spark, small_dir, tmp_store):
    first = bts.bts_load(spark, small_dir, store_dir=tmp_store)
    n = first.count()
    both = bts.bts_load(spark, small_dir, store_dir=tmp_store)
    ids = sorted(r[0] for r in both.select("id").collect())
    assert ids == list(range(1, 2 * n + 1))


def test_ids_do_not_depend_on_how_files_are_split(spark, sf_dir):
    from skyledger.sources.store import number_stored_rows

    path = f"{sf_dir}/bts_monthly.parquet"
    whole = number_stored_rows(spark, path).select("source_file", "line_no", "id").collect()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        split = number_stored_rows(spark, path).select("source_file", "line_no", "id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(whole) == sorted(split)


def test_append_batch(spark, sf_dir, tmp_store):
    out = bts.bts_append_batch(spark, sf_dir, store_dir=tmp_store)
    rows = out.collect()
    assert len(rows) == spark.read.parquet(f"{sf_dir}/bts_monthly.parquet").count()
    first = [r.id for r in rows if r.batch == 1]
    second = [r.id for r in rows if r.batch == 2]
    assert second and min(second) > max(first)
    assert len({r.id for r in rows}) == len(rows)
    assert all((r.batch == 2) == (r.source_file == bts.CORRECTION_FILE) for r in rows)


def test_historical_flights(spark, sf_dir, con, tmp_store):
    out = bts.historical_flights_load(spark, sf_dir, store_dir=tmp_store)
    assert_same(out, con, bts.LABELS_WITHOUT_IDS_SQL, ["source", "delay_minutes", "is_delayed"])
    history = spark.read.parquet(f"{tmp_store}/bts_flight_history")
    joined = out.join(history, out.bts_flight_history_id == history.id)
    assert joined.count() == out.count()
    assert joined.filter(out.delay_minutes.eqNullSafe(history.arr_delay) == F.lit(False)).count() == 0


def test_label_rules(spark):
    hist = spark.createDataFrame(
        [(1, 120, 3), (2, 0, 0), (3, None, None), (4, -5, 1), (5, 40, 0)], "id long, arr_delay int, arr_del15 int"
    )
    got = sorted((r.bts_flight_history_id, r.delay_minutes, r.is_delayed) for r in bts.label_history(hist).collect())
    assert got == [(1, 120, True), (2, 0, False), (3, None, False), (4, -5, True), (5, 40, False)]


@pytest.mark.parametrize(
    "job, sql",
    [
        (bts.bts_measure_issues, bts.MEASURE_ISSUES_SQL),
        (bts.bts_duplicate_keys, bts.DUPLICATE_KEYS_SQL),
        (bts.delay_features, bts.DELAY_FEATURES_SQL),
        (bts.delay_cause_breakdown, bts.DELAY_CAUSE_BREAKDOWN_SQL),
        (bts.delay_rollup, bts.DELAY_ROLLUP_SQL),
        (bts.top_delayed_airports, bts.TOP_DELAYED_AIRPORTS_SQL),
        (bts.carrier_delay_trend, bts.CARRIER_DELAY_TREND_SQL),
    ],
)
def test_analytics_match_sql(spark, sf_dir, con, job, sql):
    assert_same(job(spark, sf_dir), con, sql)


def test_odd_tables(spark, data_root):
    import os

    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd") if not os.path.isdir(os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the test data")
    c = duck(odd)
    assert_same(bts.delay_features(spark, odd), c, bts.DELAY_FEATURES_SQL)
    assert_same(bts.bts_duplicate_keys(spark, odd), c, bts.DUPLICATE_KEYS_SQL)


def test_percentiles_within_one_percent(spark, sf_dir, con):
    out = {r.carrier: r for r in bts.approx_delay_percentiles(spark, sf_dir).collect()}
    values = con.execute(f"SELECT carrier, arr_delay FROM ({bts.CONFORMED_LINES_SQL}) WHERE arr_delay IS NOT NULL").fetchall()
    by_carrier: dict[str, list[int]] = {}
    for carrier, v in values:
        by_carrier.setdefault(carrier, []).append(v)
    for carrier, vs in by_carrier.items():
        vs.sort()
        n = len(vs)
        r = out[carrier]
        assert r.lines == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(1 for v in vs if v < got)
            hi = sum(1 for v in vs if v <= got)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
