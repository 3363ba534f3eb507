"""Reference data: paging over landed API pages and the five dimension loads.

Pages are landed one row per fetch attempt.  The jobs here decide which pages
count (the page cutoff), emit their records, and load the countries, cities,
airports, airlines and aircraft dimensions from them.

Scale notes.  The cutoff compares each page with the offset at which its feed
ends, one number per endpoint; bodies are parsed in a narrow stage and joined back
by ``response_id``, so the pages of one endpoint never pile into one task.  Deduplication is a ranked
window per key with map-side trimming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.json import as_element_array, localized_name, next_link, parse_body, vget
from skyledger.functions.text import is_present
from skyledger.operators.graph import follow_links
from skyledger.operators.keys import first_per_key, latest_per_key
from skyledger.operators.ordered import running_total
from skyledger.sources.store import append_new_keys, append_table
from skyledger.sources.tables import materialize, new_scratch_dir, read_table
from skyledger.functions.urls import set_offset, url_offset

PAGE_SIZE = 100
# Record path of each endpoint's page body: resource root, collection, record.
RECORD_PATHS = {
    "countries": ("CountryResource", "Countries", "Country"),
    "cities": ("CityResource", "Cities", "City"),
    "airports": ("AirportResource", "Airports", "Airport"),
    "airlines": ("AirlineResource", "Airlines", "Airline"),
    "aircraft": ("AircraftResource", "AircraftSummaries", "AircraftSummary"),
}
ENDPOINTS = tuple(RECORD_PATHS)


def _by_endpoint(endpoint: Column, make) -> Column:
    """CASE over the five endpoints; ``make(root, collection, record)`` gives each branch."""
    out = None
    for name, parts in RECORD_PATHS.items():
        branch = make(*parts)
        out = F.when(endpoint == name, branch) if out is None else out.when(endpoint == name, branch)
    return out


def api_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_pages")


def page_metadata(pages: DataFrame) -> DataFrame:
    """Per landed page: JSON validity, record count and next link (no bodies kept)."""
    v = parse_body(F.col("body"))
    endpoint = F.col("endpoint")
    node = _by_endpoint(endpoint, lambda r, c, x: vget(v, f"$.{r}.{c}.{x}"))
    links = _by_endpoint(endpoint, lambda r, c, x: vget(v, f"$.{r}.Meta.Link"))
    return pages.select(
        "response_id",
        "endpoint",
        "page_offset",
        "url",
        "status",
        "fetched_at",
        v.isNotNull().alias("is_json"),
        F.size(as_element_array(node)).alias("_n"),
        next_link(links).alias("link_next"),
    )


def effective_attempts(meta: DataFrame) -> DataFrame:
    """Per endpoint and offset, the attempt with the latest ``fetched_at`` (ties: larger id)."""
    return latest_per_key(meta, ["endpoint", "page_offset"], [F.col("fetched_at").desc(), F.col("response_id").desc()])


def page_cutoff_frame(pages: DataFrame) -> DataFrame:
    """Walk each endpoint's effective attempts in offset order and mark what counts.

    A 404 is skipped.  Any other non-200, a 200 that is not JSON, or a 200 with
    no records ends the feed before itself.  A 200 with records counts; without
    a next link it ends the feed after itself.
    """
    # Bodies are parsed once; what is written holds a few numbers for each page.
    eff = materialize(effective_attempts(page_metadata(pages)), "page-attempts")
    is_200 = F.col("status") == 200
    record_count = F.when(is_200, F.when(F.col("is_json"), F.col("_n")).otherwise(F.lit(0))).cast("int")
    has_records = is_200 & F.col("is_json") & (F.col("_n") > 0)
    reason = (
        F.when(F.col("status") == 404, F.lit(None).cast("string"))
        .when(~is_200 | ~F.col("is_json"), F.lit("error"))
        .when(F.col("_n") == 0, F.lit("empty"))
        .when(F.col("link_next").isNull(), F.lit("no_next_link"))
    )
    marked = eff.withColumn("_reason", reason)
    ends = marked.filter(F.col("_reason").isNotNull()).groupBy("endpoint").agg(F.min("page_offset").alias("_end"))
    staged = marked.join(ends, "endpoint", "left").withColumn("_ended_before", F.coalesce(F.col("page_offset") > F.col("_end"), F.lit(False)))
    return staged.select(
        "endpoint",
        "page_offset",
        "status",
        record_count.alias("record_count"),
        (~F.col("_ended_before") & has_records).alias("kept"),
        F.when(~F.col("_ended_before"), F.col("_reason")).alias("end_reason"),
        "response_id",
        "url",
        "link_next",
    )


def page_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which landed reference-data pages count, and why each endpoint's feed ended."""
    return page_cutoff_frame(api_pages(spark, tables_dir)).select(
        "endpoint", "page_offset", "status", "record_count", "kept", "end_reason"
    )


def page_record_variants(pages: DataFrame) -> DataFrame:
    """Records of counted pages as ``VARIANT``: ``(endpoint, page_offset, record_pos, record)``.

    Only counted pages are parsed again (joined back by ``response_id``).
    """
    kept = page_cutoff_frame(pages).filter("kept").select("response_id")
    bodies = pages.join(kept, "response_id", "left_semi")
    v = parse_body(F.col("body"))
    node = _by_endpoint(F.col("endpoint"), lambda r, c, x: vget(v, f"$.{r}.{c}.{x}"))
    return bodies.select("endpoint", "page_offset", F.posexplode(as_element_array(node)).alias("record_pos", "record"))


def page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every counted page, in arrival order, as JSON text."""
    recs = page_record_variants(api_pages(spark, tables_dir))
    return recs.select("endpoint", "page_offset", F.col("record_pos").cast("int"), F.to_json("record").alias("record"))


def page_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per counted page and the running total per endpoint in offset order."""
    kept = page_cutoff_frame(api_pages(spark, tables_dir)).filter("kept")
    pages = kept.select("endpoint", "page_offset", F.col("record_count").alias("records"))
    return running_total(pages, "endpoint", "page_offset", "records", "running_total")


def next_page_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next page to request after each landed response.

    A 200 follows its first ``next`` link; a 404 asks for the same endpoint at
    ``page_offset + 100``; other statuses give none.
    """
    meta = page_metadata(api_pages(spark, tables_dir))
    next_url = (
        F.when(F.col("status") == 200, F.col("link_next"))
        .when(F.col("status") == 404, set_offset(F.col("url"), F.col("page_offset") + PAGE_SIZE))
    )
    return meta.select("response_id", next_url.alias("next_url")).select(
        "response_id", "next_url", url_offset(F.col("next_url")).alias("next_offset")
    )


def url_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The integer ``offset`` query parameter of every landed page URL."""
    pages = api_pages(spark, tables_dir)
    return pages.select("response_id", url_offset(F.col("url")).alias("offset"))


def page_request_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Limit/offset page requests per endpoint, from 0 up to the largest landed offset."""
    pages = api_pages(spark, tables_dir)
    bounds = pages.groupBy("endpoint").agg(F.max("page_offset").alias("_max"), F.min("url").alias("_url"))
    offsets = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_max"), F.lit(PAGE_SIZE).cast("bigint")))
    return (
        bounds.filter(F.col("_max") >= 0)
        .select("endpoint", "_url", offsets.alias("page_offset"))
        .select("endpoint", "page_offset", set_offset(F.col("_url"), F.col("page_offset")).alias("url"))
    )


def page_crawl_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow next links from each endpoint's offset-0 page through the landed pages.

    The landed effective attempt of a URL names its next page, so the pages of an
    endpoint form chains, which are followed 1, 2, 4, ... pages at a time.
    """
    pages = api_pages(spark, tables_dir)
    meta = page_metadata(pages)
    per_url = latest_per_key(meta, ["endpoint", "url"], [F.col("fetched_at").desc(), F.col("response_id").desc()])
    next_url = (
        F.when(F.col("status") == 200, F.col("link_next"))
        .when(F.col("status") == 404, set_offset(F.col("url"), F.col("page_offset") + PAGE_SIZE))
    )
    following = F.when(next_url.isNotNull(), F.struct("endpoint", next_url.alias("url")))
    links = materialize(per_url.select("endpoint", "url", following.alias("next")), "crawl-links")
    landed = links.select("endpoint", "url", F.lit(True).alias("landed"))
    reached = follow_links(links.filter(url_offset(F.col("url")) == 0), links, ["endpoint", "url"])
    return reached.join(landed, ["endpoint", "url"], "left").select(
        "endpoint", "url", F.col("wave").cast("int"), F.coalesce("landed", F.lit(False)).alias("landed")
    )


# ---------------------------------------------------------------- dimensions

# Column mapping per endpoint: output column -> JSON path inside a record.
FIELD_PATHS = {
    "countries": {"code": "$.CountryCode"},
    "cities": {"city_code": "$.CityCode", "country_code": "$.CountryCode"},
    "airports": {
        "iata_code": "$.AirportCode",
        "city_code": "$.CityCode",
        "country_code": "$.CountryCode",
        "timezone": "$.TimeZoneId",
        "utc_offset": "$.UtcOffset",
    },
    "airlines": {"airline_code": "$.AirlineID", "airline_code_icao": "$.AirlineID_ICAO"},
    "aircraft": {"aircraft_code": "$.AircraftCode", "airline_equip_code": "$.AirlineEquipCode"},
}
COORDINATE_PATHS = {"latitude": "$.Position.Coordinate.Latitude", "longitude": "$.Position.Coordinate.Longitude"}
# Required fields per endpoint, in the order the rules check them.
REQUIRED = {
    "countries": ("code", "name"),
    "cities": ("city_code", "name", "country_code"),
    "airports": ("iata_code", "name", "city_code", "country_code"),
    "airlines": ("airline_code", "airline_name"),
    "aircraft": ("aircraft_code", "model"),
}
KEYS = {"countries": "code", "cities": "city_code", "airports": "iata_code", "airlines": "airline_code", "aircraft": "aircraft_code"}
NAME_COLUMN = {"countries": "name", "cities": "name", "airports": "name", "airlines": "airline_name", "aircraft": "model"}
OUTPUT_COLUMNS = {
    "countries": ("code", "name"),
    "cities": ("city_code", "name", "country_code"),
    "airports": ("iata_code", "name", "city_code", "country_code", "latitude", "longitude", "timezone", "utc_offset", "location_type"),
    "airlines": ("airline_code", "airline_name", "airline_code_icao"),
    "aircraft": ("aircraft_code", "airline_equip_code", "model"),
}
ARRIVAL_ORDER = ("page_offset", "record_pos")


def dimension_fields(endpoint: str) -> dict[str, Column]:
    """The dimension columns of one endpoint, read from ``record``."""
    rec = F.col("record")
    fields = {name: vget(rec, path, "string") for name, path in FIELD_PATHS[endpoint].items()}
    names = vget(rec, "$.Names.Name")
    fields[NAME_COLUMN[endpoint]] = localized_name(names, accept_lists=endpoint not in ("airlines", "aircraft"))
    if endpoint == "airports":
        fields |= {name: vget(rec, path, "double") for name, path in COORDINATE_PATHS.items()}
        fields["location_type"] = F.lit(None).cast("string")
    return fields


def dimension_records(records: DataFrame, endpoint: str) -> DataFrame:
    """Flatten one endpoint's records into its dimension columns (unfiltered).

    Keeps ``page_offset`` and ``record_pos`` for arrival order.
    """
    fields = [column.alias(name) for name, column in dimension_fields(endpoint).items()]
    return records.filter(F.col("endpoint") == endpoint).select("page_offset", F.col("record_pos").cast("int").alias("record_pos"), *fields)


def required_ok(endpoint: str) -> Column:
    cond = F.lit(True)
    for c in REQUIRED[endpoint]:
        cond = cond & is_present(c)
    return cond


def first_failing_rule(endpoint: str) -> Column:
    out = None
    for c in REQUIRED[endpoint]:
        out = F.when(~is_present(c), F.lit(f"missing_{c}")) if out is None else out.when(~is_present(c), F.lit(f"missing_{c}"))
    return out


def known_city(airports: DataFrame, cities: DataFrame) -> DataFrame:
    """Airport records whose non-empty city code is a loaded city (semi join)."""
    codes = cities.select(F.col("city_code").alias("_city")).filter(is_present("_city"))
    return airports.filter(is_present("city_code")).join(codes, F.col("city_code") == F.col("_city"), "left_semi")


def unknown_city(airports: DataFrame, cities: DataFrame) -> DataFrame:
    """The complement of :func:`known_city`: null, empty or unknown city codes."""
    codes = cities.select(F.col("city_code").alias("_city")).filter(is_present("_city"))
    return airports.join(codes, F.col("city_code") == F.col("_city"), "left_anti")


def valid_records(records: DataFrame, endpoint: str, cities: DataFrame | None = None) -> DataFrame:
    """Records passing the endpoint's required-field rules (and the city check for airports)."""
    rows = dimension_records(records, endpoint).filter(required_ok(endpoint))
    if endpoint == "airports":
        rows = known_city(rows, cities)
    return rows


def dimension_rows(records: DataFrame, endpoint: str, cities: DataFrame | None = None) -> DataFrame:
    """The dimension: filter first, then the first valid record per key in arrival order."""
    rows = valid_records(records, endpoint, cities)
    return first_per_key(rows, [KEYS[endpoint]], list(ARRIVAL_ORDER)).select(*OUTPUT_COLUMNS[endpoint])


class ReferenceData:
    """The parsed records of counted pages and the five dimensions derived from them.

    With ``written``, the records are written once, so that jobs over several
    dimensions parse each page once and not for every dimension.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, written: bool = False):
        self.spark = spark
        self.records = page_record_variants(api_pages(spark, tables_dir))
        if written:
            self.records = materialize(self.records, "page-records")

    def dimension(self, endpoint: str) -> DataFrame:
        cities = self.dimension("cities") if endpoint == "airports" else None
        return dimension_rows(self.records, endpoint, cities)

    def countries(self) -> DataFrame:
        return self.dimension("countries")

    def cities(self) -> DataFrame:
        return self.dimension("cities")

    def airports(self) -> DataFrame:
        return self.dimension("airports")

    def airlines(self) -> DataFrame:
        return self.dimension("airlines")

    def aircraft(self) -> DataFrame:
        return self.dimension("aircraft")


TABLE_NAMES = {"countries": "countries", "cities": "cities", "airports": "airports", "airlines": "airlines", "aircraft": "aircrafts"}


def store_dimension(spark: SparkSession, rows: DataFrame, endpoint: str, store_dir: str) -> tuple[DataFrame, DataFrame]:
    """Append new keys to the stored dimension table; return ``(inserted, already_stored)``.

    Rows whose key is already stored are not inserted; they are appended to a
    report table ``<table>_already_stored`` next to the dimension.
    """
    inserted, known = append_new_keys(spark, rows, f"{store_dir}/{TABLE_NAMES[endpoint]}", [KEYS[endpoint]])
    append_table(known, f"{store_dir}/{TABLE_NAMES[endpoint]}_already_stored")
    return inserted, known


def _load(endpoint: str):
    def job(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
        store = store_dir or new_scratch_dir(spark, f"{endpoint}_load")
        ref = ReferenceData(spark, tables_dir)
        if endpoint == "airports":
            # Foreign-key order: the airports check reads the loaded cities.
            store_dimension(spark, ref.cities(), "cities", store)
            cities = spark.read.parquet(f"{store}/{TABLE_NAMES['cities']}")
            rows = dimension_rows(ref.records, "airports", cities)
        else:
            rows = ref.dimension(endpoint)
        store_dimension(spark, rows, endpoint, store)
        return rows

    job.__name__ = f"{endpoint}_load"
    job.__doc__ = f"Load the {endpoint} dimension from counted pages and append new keys to its table."
    return job


countries_load = _load("countries")
cities_load = _load("cities")
airports_load = _load("airports")
airlines_load = _load("airlines")
aircraft_load = _load("aircraft")


def sync_dimensions(spark: SparkSession, ref: ReferenceData, store_dir: str) -> dict[str, DataFrame]:
    """Append what is new to the five stored dimensions, parents first; return the rows of each load.

    Keys that are stored already stay as they are, so a rerun on unchanged pages adds nothing.
    """
    loaded = {}
    for endpoint in ("countries", "cities", "airports", "airlines", "aircraft"):
        if endpoint == "airports":
            cities = spark.read.parquet(f"{store_dir}/{TABLE_NAMES['cities']}")
            rows = dimension_rows(ref.records, endpoint, cities)
        else:
            rows = ref.dimension(endpoint)
        store_dimension(spark, rows, endpoint, store_dir)
        loaded[endpoint] = rows
    return loaded


def reference_data_sync(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Refresh all five dimensions in foreign-key order and report rows and rejected records.

    ``rejected`` counts the endpoint's records that did not become a row
    (required fields, the city check or deduplication).  A rerun on unchanged
    pages inserts nothing new.
    """
    ref = ReferenceData(spark, tables_dir, written=True)
    loaded = sync_dimensions(spark, ref, store_dir or new_scratch_dir(spark, "reference_data_sync"))
    reports = []
    for endpoint, rows in loaded.items():
        tagged = rows.select(F.lit(1).alias("_row"), F.lit(0).alias("_record")).unionByName(
            ref.records.filter(F.col("endpoint") == endpoint).select(F.lit(0).alias("_row"), F.lit(1).alias("_record"))
        )
        reports.append(
            tagged.agg(F.sum("_row").alias("rows"), F.sum("_record").alias("_records")).select(
                F.lit(endpoint).alias("dimension"),
                F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce(F.col("_records") - F.col("rows"), F.lit(0)).cast("bigint").alias("rejected"),
            )
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def unknown_city_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport records skipped because their city is not a loaded city."""
    ref = ReferenceData(spark, tables_dir)
    airports = dimension_records(ref.records, "airports")
    return unknown_city(airports, ref.cities()).select(
        "page_offset", "record_pos", F.col("iata_code").alias("airport_code"), "city_code"
    )


def master_data_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records dropped by the required-field rules, with the first failing rule."""
    ref = ReferenceData(spark, tables_dir)
    parts = []
    for endpoint in ENDPOINTS:
        rows = dimension_records(ref.records, endpoint)
        parts.append(
            rows.filter(~required_ok(endpoint)).select(
                F.lit(endpoint).alias("endpoint"), "page_offset", "record_pos", first_failing_rule(endpoint).alias("reason")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def master_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys carried by two or more valid records, and how many distinct names they bring."""
    ref = ReferenceData(spark, tables_dir)
    cities = ref.cities()
    parts = []
    for endpoint in ENDPOINTS:
        rows = valid_records(ref.records, endpoint, cities if endpoint == "airports" else None)
        parts.append(
            rows.groupBy(F.col(KEYS[endpoint]).alias("key"))
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct(NAME_COLUMN[endpoint]).alias("distinct_names"))
            .filter(F.col("records") > 1)
            .select(F.lit(endpoint).alias("endpoint"), "key", "records", "distinct_names")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_violations(child: DataFrame, column: str, parent: DataFrame, parent_key: str, child_name: str) -> DataFrame:
    """Child values missing from the parent key, with the number of child rows each.

    A null child value passes.  Child rows are counted per value before the
    anti join, so the join sees one row per distinct value.
    """
    per_value = child.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    parents = parent.select(F.col(parent_key).alias("value")).filter(F.col("value").isNotNull()).distinct()
    return per_value.join(parents, "value", "left_anti").select(
        F.lit(child_name).alias("child"), F.lit(column).alias("column"), "value", "rows"
    )


def reference_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Foreign-key violations across the loaded dimensions and the flight messages."""
    ref = ReferenceData(spark, tables_dir, written=True)
    countries, cities, airports = ref.countries(), ref.cities(), ref.airports()
    airlines, aircraft = ref.airlines(), ref.aircraft()
    flights = read_table(spark, tables_dir, "flight_records")
    checks = [
        foreign_key_violations(cities, "country_code", countries, "code", "cities"),
        foreign_key_violations(airports, "country_code", countries, "code", "airports"),
        foreign_key_violations(flights, "marketing_carrier_airline_id", airlines, "airline_code", "flight_records"),
        foreign_key_violations(flights, "equipment_aircraft_code", aircraft, "aircraft_code", "flight_records"),
        foreign_key_violations(flights, "departure_airport", airports, "iata_code", "flight_records"),
        foreign_key_violations(flights, "arrival_airport", airports, "iata_code", "flight_records"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


# Reference SQL (DuckDB) for the reference-data jobs, over the landed tables
# registered as views under their own names.


def _sql_case(column: str, values: dict[str, str]) -> str:
    return "CASE " + column + " " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in values.items()) + " END"


_RECORD_PATH_BY_ENDPOINT = {e: f"$.{r}.{c}.{x}" for e, (r, c, x) in RECORD_PATHS.items()}
_LINK_PATH_BY_ENDPOINT = {e: f"$.{r}.Meta.Link" for e, (r, c, x) in RECORD_PATHS.items()}
_SQL_NEXT_LINK = """CASE WHEN json_type({link}) = 'ARRAY' THEN
  list_filter(json_extract({link}, '$[*]'), lambda x: x->>'$."@Rel"' = 'next')[1]->>'$."@Href"' END"""

PAGE_WALK_SQL = f"""
WITH eff AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY endpoint, page_offset ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM api_pages) WHERE rn = 1
), parsed AS (
  SELECT response_id, endpoint, page_offset, status, url, coalesce(json_valid(body), false) AS is_json,
         CASE WHEN json_valid(body) THEN json_extract(body, {_sql_case("endpoint", _RECORD_PATH_BY_ENDPOINT)}) END AS node,
         CASE WHEN json_valid(body) THEN json_extract(body, {_sql_case("endpoint", _LINK_PATH_BY_ENDPOINT)}) END AS link
  FROM eff
), counted AS (
  SELECT *,
         CASE WHEN node IS NULL OR json_type(node) = 'NULL' THEN 0
              WHEN json_type(node) = 'ARRAY' THEN json_array_length(node)::BIGINT ELSE 1 END AS n,
         {_SQL_NEXT_LINK.format(link="link")} AS link_next
  FROM parsed
), reasoned AS (
  SELECT *, CASE WHEN status = 404 THEN NULL
                 WHEN status <> 200 OR NOT is_json THEN 'error'
                 WHEN n = 0 THEN 'empty'
                 WHEN link_next IS NULL THEN 'no_next_link' END AS reason
  FROM counted
), walked AS (
  SELECT *, coalesce(bool_or(reason IS NOT NULL) OVER (
              PARTITION BY endpoint ORDER BY page_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS ended_before
  FROM reasoned)
SELECT endpoint, page_offset, status,
       CASE WHEN status = 200 THEN (CASE WHEN is_json THEN n ELSE 0 END) END::INTEGER AS record_count,
       (NOT ended_before AND status = 200 AND is_json AND n > 0) AS kept,
       CASE WHEN NOT ended_before THEN reason END AS end_reason, response_id, node
FROM walked
"""

PAGE_CUTOFF_SQL = f"SELECT endpoint, page_offset, status, record_count, kept, end_reason FROM ({PAGE_WALK_SQL})"

PAGE_RUNNING_TOTALS_SQL = f"""
SELECT endpoint, page_offset, record_count AS records,
       sum(record_count) OVER (PARTITION BY endpoint ORDER BY page_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_total
FROM ({PAGE_WALK_SQL}) WHERE kept
"""

PAGE_RECORDS_SQL = f"""
SELECT w.endpoint, w.page_offset, t.pos::INTEGER AS record_pos,
       (CASE WHEN json_type(w.node) = 'ARRAY' THEN json_extract(w.node, '$[' || t.pos || ']') ELSE w.node END)::VARCHAR AS record
FROM ({PAGE_WALK_SQL}) w, range((CASE WHEN w.kept THEN w.record_count ELSE 0 END)::BIGINT) t(pos)
"""

_SQL_FIELDS = {
    "countries": "record->>'$.CountryCode' AS code",
    "cities": "record->>'$.CityCode' AS city_code, record->>'$.CountryCode' AS country_code",
    "airports": (
        "record->>'$.AirportCode' AS iata_code, record->>'$.CityCode' AS city_code, "
        "record->>'$.CountryCode' AS country_code, "
        "TRY_CAST(record->>'$.Position.Coordinate.Latitude' AS DOUBLE) AS latitude, "
        "TRY_CAST(record->>'$.Position.Coordinate.Longitude' AS DOUBLE) AS longitude, "
        "record->>'$.TimeZoneId' AS timezone, record->>'$.UtcOffset' AS utc_offset, "
        "CAST(NULL AS VARCHAR) AS location_type"
    ),
    "airlines": "record->>'$.AirlineID' AS airline_code, record->>'$.AirlineID_ICAO' AS airline_code_icao",
    "aircraft": "record->>'$.AircraftCode' AS aircraft_code, record->>'$.AirlineEquipCode' AS airline_equip_code",
}


def _sql_name(accept_lists: bool) -> str:
    from_list = (
        "WHEN json_type(record, '$.Names.Name') = 'ARRAY' THEN list_filter(json_extract(record, '$.Names.Name[*]'), "
        "lambda x: lower(x->>'$.\"@LanguageCode\"') = 'en')[1]->>'$.\"$\"' "
    )
    return (
        "CASE "
        + (from_list if accept_lists else "")
        + "WHEN json_type(record, '$.Names.Name') = 'OBJECT' THEN record->>'$.Names.Name.\"$\"' END"
    )


def _sql_required(endpoint: str) -> str:
    return " AND ".join(f"({c} IS NOT NULL AND {c} <> '')" for c in REQUIRED[endpoint])


def _sql_records(endpoint: str) -> str:
    name = _sql_name(endpoint not in ("airlines", "aircraft"))
    return (
        f"SELECT page_offset, record_pos, {_SQL_FIELDS[endpoint]}, {name} AS {NAME_COLUMN[endpoint]} "
        f"FROM (SELECT page_offset, record_pos, record::JSON AS record FROM ({PAGE_RECORDS_SQL}) WHERE endpoint = '{endpoint}')"
    )


def _sql_valid(endpoint: str, cities_sql: str | None = None) -> str:
    extra = ""
    if endpoint == "airports":
        extra = f" AND city_code IN (SELECT city_code FROM ({cities_sql}) WHERE city_code <> '')"
    return f"SELECT * FROM ({_sql_records(endpoint)}) WHERE {_sql_required(endpoint)}{extra}"


def _sql_dimension(endpoint: str, cities_sql: str | None = None) -> str:
    return (
        f"SELECT {', '.join(OUTPUT_COLUMNS[endpoint])} FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY {KEYS[endpoint]} ORDER BY page_offset, record_pos) AS rn "
        f"FROM ({_sql_valid(endpoint, cities_sql)})) WHERE rn = 1"
    )


COUNTRIES_LOAD_SQL = _sql_dimension("countries")
CITIES_LOAD_SQL = _sql_dimension("cities")
AIRPORTS_LOAD_SQL = _sql_dimension("airports", CITIES_LOAD_SQL)
AIRLINES_LOAD_SQL = _sql_dimension("airlines")
AIRCRAFT_LOAD_SQL = _sql_dimension("aircraft")

UNKNOWN_CITY_AIRPORTS_SQL = f"""
SELECT page_offset, record_pos, iata_code AS airport_code, city_code FROM ({_sql_records("airports")})
WHERE city_code IS NULL OR city_code NOT IN (SELECT city_code FROM ({CITIES_LOAD_SQL}) WHERE city_code <> '')
"""


def _sql_first_failing(endpoint: str) -> str:
    return "CASE " + " ".join(f"WHEN {c} IS NULL OR {c} = '' THEN 'missing_{c}'" for c in REQUIRED[endpoint]) + " END"


MASTER_DATA_REJECTS_SQL = " UNION ALL ".join(
    f"SELECT '{e}' AS endpoint, page_offset, record_pos, {_sql_first_failing(e)} AS reason "
    f"FROM ({_sql_records(e)}) WHERE NOT ({_sql_required(e)})"
    for e in ENDPOINTS
)

MASTER_KEY_CONFLICTS_SQL = " UNION ALL ".join(
    f"SELECT '{e}' AS endpoint, {KEYS[e]} AS key, count(*)::BIGINT AS records, "
    f"count(DISTINCT {NAME_COLUMN[e]})::BIGINT AS distinct_names "
    f"FROM ({_sql_valid(e, CITIES_LOAD_SQL if e == 'airports' else None)}) GROUP BY {KEYS[e]} HAVING count(*) > 1"
    for e in ENDPOINTS
)


def _sql_fk(child_sql: str, column: str, parent_sql: str, parent_key: str, child: str) -> str:
    return (
        f"SELECT '{child}' AS child, '{column}' AS \"column\", {column} AS value, count(*)::BIGINT AS rows "
        f"FROM ({child_sql}) WHERE {column} IS NOT NULL "
        f"AND {column} NOT IN (SELECT {parent_key} FROM ({parent_sql}) WHERE {parent_key} IS NOT NULL) GROUP BY {column}"
    )


REFERENCE_INTEGRITY_SQL = " UNION ALL ".join(
    [
        _sql_fk(CITIES_LOAD_SQL, "country_code", COUNTRIES_LOAD_SQL, "code", "cities"),
        _sql_fk(AIRPORTS_LOAD_SQL, "country_code", COUNTRIES_LOAD_SQL, "code", "airports"),
        _sql_fk("SELECT * FROM flight_records", "marketing_carrier_airline_id", AIRLINES_LOAD_SQL, "airline_code", "flight_records"),
        _sql_fk("SELECT * FROM flight_records", "equipment_aircraft_code", AIRCRAFT_LOAD_SQL, "aircraft_code", "flight_records"),
        _sql_fk("SELECT * FROM flight_records", "departure_airport", AIRPORTS_LOAD_SQL, "iata_code", "flight_records"),
        _sql_fk("SELECT * FROM flight_records", "arrival_airport", AIRPORTS_LOAD_SQL, "iata_code", "flight_records"),
    ]
)

_SQL_URL_OFFSET = "TRY_CAST(NULLIF(regexp_extract({url}, '[?&]offset=([^&#]*)', 1), '') AS BIGINT)"

URL_OFFSETS_SQL = f"SELECT response_id, {_SQL_URL_OFFSET.format(url='url')} AS \"offset\" FROM api_pages"

NEXT_PAGE_REQUESTS_SQL = f"""
WITH p AS (
  SELECT response_id, url, status, page_offset,
         CASE WHEN json_valid(body) THEN json_extract(body, {_sql_case("endpoint", _LINK_PATH_BY_ENDPOINT)}) END AS link
  FROM api_pages
), n AS (
  SELECT response_id,
         CASE WHEN status = 200 THEN {_SQL_NEXT_LINK.format(link="link")}
              WHEN status = 404 THEN regexp_replace(url, '([?&])offset=[^&#]*', '\\1offset=' || (page_offset + 100)::VARCHAR) END AS next_url
  FROM p)
SELECT response_id, next_url, {_SQL_URL_OFFSET.format(url='next_url')} AS next_offset FROM n
"""

PAGE_REQUEST_PLAN_SQL = """
SELECT endpoint, t.o AS page_offset, regexp_replace(u, '([?&])offset=[^&#]*', '\\1offset=' || t.o::VARCHAR) AS url
FROM (SELECT endpoint, max(page_offset) AS m, min(url) AS u FROM api_pages GROUP BY endpoint) b, range(0, b.m + 1, 100) t(o)
"""
