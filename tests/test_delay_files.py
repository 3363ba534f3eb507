"""Delay-cause CSV files against a plain reading with the standard library."""

from __future__ import annotations

import csv
import io
import os
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from skyledger.plans.bts import HISTORY_COLUMNS, MEASURES, TEXT_COLUMNS
from skyledger.plans.delay_files import delay_csv_load
from skyledger.sources.csv import CSV_COLUMNS, csv_rows, split_csv_files


def whole(text):
    try:
        return int(Decimal(text.strip()).quantize(Decimal(1), ROUND_HALF_UP))
    except InvalidOperation:
        return None


def plain_rows(contents):
    for content in contents:
        for row in csv.DictReader(io.StringIO(content.decode("latin-1"), newline="")):
            yield (int(row["year"]), int(row["month"]), *(row[c] for c in TEXT_COLUMNS), *(whole(row[m]) for m in MEASURES))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_equals_a_plain_reading(spark, data_root, tmp_path, scale):
    tables = os.path.join(data_root, scale)
    if not os.path.isdir(tables):
        pytest.skip("no such tables")
    store = str(tmp_path / "store")
    loaded = delay_csv_load(spark, tables, store).collect()
    contents = [r.content for r in spark.read.parquet(f"{tables}/delay_files.parquet").select("content").collect()]
    assert sorted((tuple(r[1:]) for r in loaded), key=repr) == sorted(plain_rows(contents), key=repr)
    assert sorted(r.id for r in loaded) == list(range(1, len(loaded) + 1))
    reported = spark.read.parquet(f"{store}/bts_length_violations").collect()
    limits = {"carrier": 10, "carrier_name": 100, "airport": 10, "airport_name": 100}
    assert len(reported) == sum(len(r[c]) > n for r in loaded for c, n in limits.items())
    again = delay_csv_load(spark, tables, store)
    assert again.columns == list(HISTORY_COLUMNS) and sorted(r.id for r in again.collect()) == list(range(1, 2 * len(loaded) + 1))


def test_files_of_all_shapes(spark):
    """Made-up files: any column order and line end, quotes, blank lines, missing and further columns."""
    header = "airport_name,carrier,extra,year"
    files = {
        "crlf": f'{header}\r\n"Málaga, ""Sur""",XX,1,2004\r\n\r\n NA ,,2,2005\r\n\r\n',
        "quoted": '"year","airport_name"\n"2006","two\nlines"',
        "header only": f"{header}\n",
        "empty": "",
        "blank": "\r\n\n",
    }
    rows = [(name, bytearray(text.encode("latin-1"))) for name, text in files.items()] + [("null", None)]
    table = spark.createDataFrame(rows, "file_name string, content binary").repartition(2)
    found = split_csv_files(table, ["year", "carrier", "airport_name"]).collect()
    assert sorted(map(tuple, found)) == [
        ("crlf", 2, "2004", "XX", 'Málaga, "Sur"'), ("crlf", 3, "2005", "", " NA "), ("quoted", 2, "2006", None, "two\nlines")
    ]


def test_blocks_do_not_cut_lines():
    lines = [[str(i), *(f'{c}, "{i}"' * (i % 5) for c in CSV_COLUMNS[1:])] for i in range(400)]
    out = io.StringIO()
    csv.writer(out).writerows([CSV_COLUMNS, *lines])
    rows = [list(r.values()) for batch in csv_rows(out.getvalue().encode("latin-1"), CSV_COLUMNS, block_bytes=5000) for r in batch.to_pylist()]
    assert rows == lines


def test_broken_line_is_an_error():
    with pytest.raises(ValueError):
        list(csv_rows(b"a,b\n1,2\n3\n", ["a", "b"]))
