"""Archives written from pages and read back."""

import gzip
import hashlib
import os

import pytest

from skyledger.llm import warc
from skyledger.llm.warc import archive_pages, read_archives, write_archives


def expected(rows):
    """What the archives must hold, for distinct page ids."""
    last = {}
    for page, _, html in rows:
        last[html or ""] = max(page, last.get(html or "", page))
    out = []
    for page, _, html in rows:
        data = (html or "").encode()
        repeat = len(data) >= 1000 and last[html] != page
        out.append((page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if repeat else "response", last[html] if repeat else None))
    return sorted(out)


def made_rows():
    """Invented pages with equal payloads around the size from which copies are referred to."""
    big, wide = "<p>é</p>\r\n\r\n" * 90, "日" * 334
    rows = [(i, f"http://a.invalid/{i} ü\r\nX: 1", t) for i, t in enumerate([big, "x" * 999, big, None, "", "x" * 999, wide, big, "x" * 1000, wide])]
    return rows + [(10**15, None, "WARC/1.1\r\n" * 50), (-7, "", "x" * 1000)]


def test_archives_hold_every_page(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "SHARD_BYTES", 3000)
    rows = made_rows()
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert sorted(tuple(r)[:5] for r in archive_pages(spark, str(tmp_path)).collect()) == expected(rows)


def test_files_depend_on_the_rows_only(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "SHARD_BYTES", 3000)
    pages = spark.createDataFrame(made_rows(), "page_id long, url string, html string")
    held = []
    for k in (1, 5):
        write_archives(pages.repartition(k), f"{tmp_path}/{k}")
        names = sorted(n for n in os.listdir(f"{tmp_path}/{k}") if n.endswith(".gz"))
        held.append([(n, gzip.open(f"{tmp_path}/{k}/{n}").read()) for n in names])
        assert not os.path.exists(f"{tmp_path}/{k}/_temporary")
    assert held[0] == held[1] and len(held[0]) > 2


def test_odd_rows_and_damage(spark, tmp_path):
    pages = spark.createDataFrame([(None, None, None), (1, "u", "y" * 2000), (1, "u", "y" * 2000)], "page_id long, url string, html string")
    manifest = write_archives(pages.withColumn("shard", warc.F.lit(3)), f"{tmp_path}/odd")
    assert [r.record_type for r in read_archives(manifest, f"{tmp_path}/odd").collect()] == ["response"] * 3
    empty = write_archives(pages.limit(0), f"{tmp_path}/none")
    assert read_archives(empty, f"{tmp_path}/none").count() == 0
    whole = warc.record(1, "u", b"abc", None, "1970-01-01T00:00:00Z")
    with pytest.raises(ValueError, match="damaged"):
        list(warc.parse_records(__import__("io").BytesIO(whole.replace(b"abc", b"abd"))))
