"""Reference-data paging and dimension loads against reference SQL."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from skyledger.plans import reference as ref
from tests.oracle import assert_same, duck, spark_rows, sql_rows


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


@pytest.mark.parametrize(
    "job, sql",
    [
        (ref.page_cutoff, ref.PAGE_CUTOFF_SQL),
        (ref.page_running_totals, ref.PAGE_RUNNING_TOTALS_SQL),
        (ref.unknown_city_airports, ref.UNKNOWN_CITY_AIRPORTS_SQL),
        (ref.master_data_rejects, ref.MASTER_DATA_REJECTS_SQL),
        (ref.master_key_conflicts, ref.MASTER_KEY_CONFLICTS_SQL),
        (ref.reference_integrity, ref.REFERENCE_INTEGRITY_SQL),
        (ref.url_offsets, ref.URL_OFFSETS_SQL),
        (ref.next_page_requests, ref.NEXT_PAGE_REQUESTS_SQL),
        (ref.page_request_plan, ref.PAGE_REQUEST_PLAN_SQL),
    ],
)
def test_paging_matches_sql(spark, sf_dir, con, job, sql):
    assert_same(job(spark, sf_dir), con, sql)


@pytest.mark.parametrize(
    "job, sql",
    [
        (ref.countries_load, ref.COUNTRIES_LOAD_SQL),
        (ref.cities_load, ref.CITIES_LOAD_SQL),
        (ref.airports_load, ref.AIRPORTS_LOAD_SQL),
        (ref.airlines_load, ref.AIRLINES_LOAD_SQL),
        (ref.aircraft_load, ref.AIRCRAFT_LOAD_SQL),
    ],
)
def test_dimension_loads_match_sql(spark, sf_dir, con, tmp_store, job, sql):
    assert_same(job(spark, sf_dir, store_dir=tmp_store), con, sql)


def test_page_records_match_sql(spark, sf_dir, con):
    got = spark_rows(ref.page_records(spark, sf_dir))
    want = sql_rows(con, ref.PAGE_RECORDS_SQL, ["endpoint", "page_offset", "record_pos", "record"])
    got = {(e, o, p): json.loads(r) for e, o, p, r in got}
    want = {(e, o, p): json.loads(r) for e, o, p, r in want}
    assert got.keys() == want.keys()
    for k in got:
        # Compared as JSON values: key order, spacing, escapes and 0 vs 0.0 do not matter.
        assert got[k] == want[k], k


def test_odd_tables(spark, data_root, tmp_store):
    import os

    odd = os.path.join(data_root, "odd")
    c = duck(odd)
    assert_same(ref.page_cutoff(spark, odd), c, ref.PAGE_CUTOFF_SQL)
    assert_same(ref.airports_load(spark, odd, store_dir=tmp_store), c, ref.AIRPORTS_LOAD_SQL)
    assert_same(ref.master_data_rejects(spark, odd), c, ref.MASTER_DATA_REJECTS_SQL)


def test_sync_counts_and_rerun(spark, sf_dir, con, tmp_store):
    first = {r.dimension: (r.rows, r.rejected) for r in ref.reference_data_sync(spark, sf_dir, store_dir=tmp_store).collect()}
    for name, sql in [("countries", ref.COUNTRIES_LOAD_SQL), ("cities", ref.CITIES_LOAD_SQL), ("airports", ref.AIRPORTS_LOAD_SQL)]:
        assert first[name][0] == con.execute(f"SELECT count(*) FROM ({sql})").fetchone()[0]
    records = dict(con.execute(f"SELECT endpoint, count(*) FROM ({ref.PAGE_RECORDS_SQL}) GROUP BY 1").fetchall())
    for name, (rows, rejected) in first.items():
        assert rows + rejected == records[name]
    stored = spark.read.parquet(f"{tmp_store}/countries").count()
    ref.reference_data_sync(spark, sf_dir, store_dir=tmp_store).collect()
    assert spark.read.parquet(f"{tmp_store}/countries").count() == stored


def test_unknown_and_known_cities_partition_airports(spark, sf_dir):
    data = ref.ReferenceData(spark, sf_dir)
    airports = ref.dimension_records(data.records, "airports")
    cities = data.cities()
    known = ref.known_city(airports, cities).count()
    unknown = ref.unknown_city(airports, cities).count()
    assert known + unknown == airports.count()


def test_crawl_closure_follows_links(spark, sf_dir):
    rows = {(r.endpoint, r.url): (r.wave, r.landed) for r in ref.page_crawl_closure(spark, sf_dir).collect()}
    starts = [k for k, v in rows.items() if v[0] == 0]
    assert len(starts) == 5
    waves = sorted({w for w, _ in rows.values()})
    assert waves == list(range(len(waves)))


def _page(endpoint, offset, status, body, second):
    return (100 + offset + second, endpoint, offset, f"https://ref.example/{endpoint}?limit=100&offset={offset}", status, body, second)


def _country_body(codes, next_offset=None, link_object=False):
    # Page bodies made up for the test.
    records = ",".join(f'{{"CountryCode":"{c}","Names":{{"Name":{{"@LanguageCode":"EN","$":"N{c}"}}}}}}' for c in codes)
    if link_object:
        links = '{"@Rel":"self","@Href":"x"}'
    else:
        links = '[{"@Rel":"self","@Href":"x"}' + (
            f',{{"@Rel":"next","@Href":"https://ref.example/countries?limit=100&offset={next_offset}"}}' if next_offset is not None else ""
        ) + "]"
    return f'{{"CountryResource":{{"Countries":{{"Country":[{records}]}},"Meta":{{"Link":{links}}}}}}}'


def _pages_frame(spark, rows):
    return spark.createDataFrame(
        rows, "response_id long, endpoint string, page_offset long, url string, status int, body string, second int"
    ).withColumn("fetched_at", F.timestamp_seconds(F.col("second"))).drop("second")


def test_page_walk_rules(spark):
    rows = [
        _page("countries", 0, 200, _country_body(["AA"], 100), 1),
        _page("countries", 100, 404, '{"error":1}', 2),
        _page("countries", 200, 429, None, 3),
        _page("countries", 200, 200, _country_body(["BB"], 300), 13),
        _page("countries", 300, 500, None, 14),
        _page("countries", 400, 200, _country_body(["CC"], 500), 15),
    ]
    out = {r.page_offset: (r.kept, r.end_reason, r.record_count) for r in ref.page_cutoff_frame(_pages_frame(spark, rows)).collect()}
    assert out == {0: (True, None, 1), 100: (False, None, None), 200: (True, None, 1), 300: (False, "error", None), 400: (False, None, 1)}


def test_page_walk_stops_without_next_link(spark):
    rows = [
        _page("countries", 0, 200, _country_body(["AA"], None, link_object=True), 1),
        _page("countries", 100, 200, _country_body(["BB"], 200), 2),
        _page("countries", 200, 200, '{"CountryResource":{"Countries":{"Country":[]}}}', 3),
    ]
    out = {r.page_offset: (r.kept, r.end_reason) for r in ref.page_cutoff_frame(_pages_frame(spark, rows)).collect()}
    assert out == {0: (True, "no_next_link"), 100: (False, None), 200: (False, None)}


def test_localized_name_rules(spark):
    from skyledger.functions.json import localized_name

    # Name fields made up for the test.
    names = [
        '[{"@LanguageCode":"DE","$":"Alfa"},{"@LanguageCode":"EN","$":"Alpha"}]',
        '[{"@LanguageCode":"DE","$":"Alfa"}]',
        '{"@LanguageCode":"FR","$":"Bravo"}',
        '[{"@LanguageCode":"en"},{"@LanguageCode":"EN","$":"Later"}]',
        '[{"@LanguageCode":"eN","$":"Mixed"}]',
    ]
    df = spark.createDataFrame([(n,) for n in names], "n string").select(F.parse_json("n").alias("v"))
    lists_ok = [r[0] for r in df.select(localized_name(F.col("v"))).collect()]
    objects_only = [r[0] for r in df.select(localized_name(F.col("v"), accept_lists=False)).collect()]
    assert lists_ok == ["Alpha", None, "Bravo", None, "Mixed"]
    assert objects_only == [None, None, "Bravo", None, None]


def test_required_fields_then_first_valid_record_wins(spark):
    recs = spark.createDataFrame(
        [
            ("countries", 0, 0, '{"CountryCode":"AA","Names":{"Name":[{"@LanguageCode":"DE","$":"x"}]}}'),
            ("countries", 0, 1, '{"CountryCode":"AA","Names":{"Name":{"@LanguageCode":"DE","$":"X"}}}'),
            ("countries", 100, 0, '{"CountryCode":"AA","Names":{"Name":{"@LanguageCode":"DE","$":"Y"}}}'),
            ("countries", 100, 1, '{"CountryCode":"","Names":{"Name":{"@LanguageCode":"DE","$":"Z"}}}'),
            ("countries", 100, 2, '{"CountryCode":" ","Names":{"Name":{"@LanguageCode":"DE","$":"W"}}}'),
        ],
        "endpoint string, page_offset long, record_pos int, record string",
    ).withColumn("record", F.parse_json("record"))
    got = sorted(tuple(r) for r in ref.dimension_rows(recs, "countries").collect())
    assert got == [(" ", "W"), ("AA", "X")]


def test_url_offset_rules(spark):
    from skyledger.functions.urls import set_offset, url_offset

    df = spark.createDataFrame(
        [("https://h/x?limit=100&offset=6800",), ("https://h/x?limit=100",), ("https://h/x?offset=abc",), ("https://h/x?xoffset=5&offset=7&offset=9",)],
        "u string",
    )
    assert [r[0] for r in df.select(url_offset(F.col("u"))).collect()] == [6800, None, None, 7]
    moved = [r[0] for r in df.select(set_offset(F.col("u"), F.lit(200))).collect()]
    assert moved[0] == "https://h/x?limit=100&offset=200" and moved[1] == "https://h/x?limit=100&offset=200"


def test_crawl_closure_matches_breadth_first_search(spark, sf_dir, con):
    rows = con.execute(
        f"SELECT p.endpoint, p.url, n.next_url FROM api_pages p JOIN ({ref.NEXT_PAGE_REQUESTS_SQL}) n USING (response_id) "
        "QUALIFY row_number() OVER (PARTITION BY p.endpoint, p.url ORDER BY p.fetched_at DESC, p.response_id DESC) = 1"
    ).fetchall()
    nxt = {(e, u): n for e, u, n in rows}
    landed = {(e, u) for e, u, _ in rows}
    want = {}
    for e, u in landed:
        if u.endswith("offset=0") or "offset=0&" in u:
            want[(e, u)] = 0
    frontier = list(want)
    wave = 0
    while frontier:
        wave += 1
        new = []
        for key in frontier:
            n = nxt.get(key)
            if n is not None and (key[0], n) not in want:
                want[(key[0], n)] = wave
                new.append((key[0], n))
        frontier = new
    got = {(r.endpoint, r.url): (r.wave, r.landed) for r in ref.page_crawl_closure(spark, sf_dir).collect()}
    assert got == {k: (w, k in landed) for k, w in want.items()}


def test_rerun_reports_already_stored_keys(spark, sf_dir, tmp_store):
    first = ref.countries_load(spark, sf_dir, store_dir=tmp_store).count()
    ref.countries_load(spark, sf_dir, store_dir=tmp_store)
    assert spark.read.parquet(f"{tmp_store}/countries").count() == first
    assert spark.read.parquet(f"{tmp_store}/countries_already_stored").count() == first


def test_sync_parses_pages_once(spark, small_dir):
    """The report over five dimensions reads the written records, not the landed pages."""
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        ref.reference_data_sync(spark, small_dir).explain("formatted")
    assert "page-records" in out.getvalue() and "api_pages" not in out.getvalue()
