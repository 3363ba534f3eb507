"""Write web pages as WARC archives and read archives back."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.shards import ShardFile, file_system, in_shards, one_file_a_task, write_files
from skyledger.sources.tables import new_scratch_dir, read_table

#: Payload bytes of the records that one task writes in a row.
SHARD_BYTES = 32 << 20
#: A file is closed once its compressed size reaches this.
FILE_BYTES = 16 << 20
#: Shorter payloads are stored again each time.
REVISIT_BYTES = 1000

RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str, copy: int = 0) -> bytes:
    """One WARC record with headers made anew from the page itself; a revisit holds the HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    name = lambda page, n: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page {page} {n}').urn}>"
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(page_id, copy),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else "about:blank",
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "Page-ID": page_id,
    }
    if refers_to is not None:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = name(refers_to, 0)
        head["Refers-To-Page-ID"] = refers_to
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to gzipped WARC files in ``folder``; returns the manifest.

    Records are in ascending ``page_id`` order over all files, each in a gzip
    member of its own.  Names and contents of the files depend on the rows only.
    Of equal payloads of at least REVISIT_BYTES the page with the largest id is
    stored; the others become revisit records that refer to it.

    A null ``html`` is an empty payload and a null ``url`` is written as
    about:blank.  Pages without an id come first and are always stored whole, as
    are all rows that repeat the id and payload of a stored page.  Other columns
    are ignored.  An empty table gives an empty manifest.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("payload"))
    digests = rows.select("page_id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("n"))
    digests = digests.filter(f"n >= {REVISIT_BYTES} and page_id is not null")
    stored = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).filter("least < refers_to")
    revisits = digests.join(stored, "digest").filter("page_id < refers_to").distinct()
    # What a page refers to travels as a row of its own just before the page, so that payloads move once.
    notes = revisits.select("page_id", F.lit(None).cast("string").alias("url"), F.unhex("digest").alias("payload"), "refers_to")
    order = F.col("refers_to").isNull(), "url", F.sha1("payload")
    both = rows.withColumn("refers_to", F.lit(None).cast("long")).unionByName(notes)
    dealt = in_shards(both, "page_id", F.octet_length("payload") + 500, SHARD_BYTES, *order)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        out, shard, number, page, copy, notes = None, None, 0, None, 0, {}
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("shard", "page_id", "url", "payload", "refers_to"))):
                if page != row[1]:
                    page, copy, notes = row[1], 0, {}
                if row[4] is not None:
                    notes[row[3]] = row[4]
                    continue
                if out and (shard != row[0] or out.out.tell() >= FILE_BYTES):
                    yield out.close()
                    out = None
                if shard != row[0]:
                    shard, number = row[0], 0
                if not out:
                    out, number = ShardFile(folder, f"pages-{shard:06d}-{number:04d}.warc.gz"), number + 1
                refers_to = notes.get(hashlib.sha1(row[3]).digest()) if notes else None
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                out.out.write(packer.compress(record(page, row[2], row[3], refers_to, date, copy)) + packer.flush())
                out.records, out.amount, copy = out.records + 1, out.amount + len(row[3]), copy + 1
        if out:
            yield out.close()

    return write_files(dealt, folder, write)


def parse_records(stream) -> Iterator[dict]:
    """The records of an uncompressed WARC stream, one at a time, with their digests checked."""
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        head = {}
        while (line := stream.readline()) != b"\r\n":
            name, _, value = line.decode().partition(": ")
            head[name] = value.rstrip("\r\n")
        block = stream.read(int(head["Content-Length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        revisit = head["WARC-Type"] == "revisit"
        if _digest(block) != head["WARC-Block-Digest"] or not revisit and _digest(payload) != head["WARC-Payload-Digest"]:
            raise ValueError(f"damaged record {head['WARC-Record-ID']}")
        number = lambda name: int(head[name]) if name in head else None
        yield {
            "page_id": number("Page-ID"),
            "url": head["WARC-Target-URI"],
            "payload_bytes": int(http.lower().rpartition(b"content-length: ")[2]),
            "payload_digest": base64.b32decode(head["WARC-Payload-Digest"][5:]).hex(),
            "record_type": head["WARC-Type"],
            "refers_to": number("Refers-To-Page-ID"),
        }


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per record of the archives that the manifest names; a task reads a file at a time, as a stream."""
    schema = pa.schema([(n, pa.int64() if t == "long" else pa.string()) for n, t in (x.split() for x in RECORD.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = file_system(folder)
        for batch in batches:
            for name in batch.column("name").to_pylist():
                with files.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    found = []
                    for row in parse_records(stream):
                        found.append(row)
                        if len(found) == 5000:
                            yield pa.RecordBatch.from_pylist(found, schema=schema)
                            found = []
                    yield pa.RecordBatch.from_pylist(found, schema=schema)

    return one_file_a_task(manifest).mapInArrow(read, RECORD)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and report what each record in the archives holds."""
    folder = new_scratch_dir(spark, "archives")
    manifest = write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(manifest, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
