"""Find benchmark passages inside training documents.

Wu-Manber search for many strings at once, with words as its characters.  All
search strings of one length m share a table.  At each position the search looks
at the last BLOCK words of the next m: a shift table tells how far the nearest
string could start, so impossible positions are skipped unread; where the shift
is 0, the bucket of strings that end in this block is compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.words import Words, mix, slices, words_of
from skyledger.sources.tables import read_table

WINDOW_WORDS = 10
BLOCK = 3
SHIFT_BITS = 20
#: Positions that one cursor of the vectorised search walks over.
LANE = 512
#: Benchmark text held by one pass over the documents.
PASS_BYTES = 4 << 20

FOUND = "n_words long, spans array<struct<start:long,end:long>>, items array<string>"


class Strings(NamedTuple):
    """Search strings of one length, ordered by the code of their last block."""

    length: int
    words: np.ndarray  # codes of all item words
    start: np.ndarray  # of each distinct string, in words
    suffix: np.ndarray  # code of its last block
    shift: np.ndarray
    owner_first: np.ndarray  # string i belongs to the items owner[owner_first[i]:owner_first[i + 1]]
    owner: np.ndarray


def _block_codes(words: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    code = np.zeros(len(last), dtype=np.uint64)
    for k in range(size - 1, -1, -1):
        code = mix(code + words[last - k])
    return code


def _slot(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(64 - SHIFT_BITS)).astype(np.int64)


def search_strings(items: Words, window: int) -> list[Strings]:
    """Tables for every run of ``window`` words of each item; an item of fewer words is one string."""
    counts = np.diff(items.first)
    tables = []
    for length in np.unique(np.minimum(counts[counts > 0], window)).tolist():
        own = np.flatnonzero((counts >= window) if length == window else (counts == length))
        runs = counts[own] - length + 1
        start = np.repeat(items.first[own], runs) + np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
        owner = np.repeat(own, runs)
        whole = _block_codes(items.codes, start + length - 1, length)
        order = np.lexsort((owner, whole))
        start, owner, whole = start[order], owner[order], whole[order]
        lead = np.flatnonzero(np.concatenate(([True], whole[1:] != whole[:-1])))
        size = min(BLOCK, length)
        suffix = _block_codes(items.codes, start[lead] + length - 1, size)
        by_suffix = np.argsort(suffix, kind="stable")
        groups = np.split(owner, lead[1:])
        owners = [np.unique(groups[i]) for i in by_suffix]
        shift = np.full(1 << SHIFT_BITS, length - size + 1, dtype=np.int16)
        for end in range(size - 1, length):
            np.minimum.at(shift, _slot(_block_codes(items.codes, start[lead] + end, size)), length - 1 - end)
        tables.append(
            Strings(
                length,
                items.codes,
                start[lead][by_suffix],
                suffix[by_suffix],
                shift,
                np.concatenate(([0], np.cumsum([len(x) for x in owners]))),
                np.concatenate(owners),
            )
        )
    return tables


def occurrences(words: np.ndarray, table: Strings) -> tuple[np.ndarray, np.ndarray]:
    """Where strings of the table occur in a run of words: positions and the strings' numbers.

    The run is cut into lanes that are walked in step, one array operation for
    the cursors of all lanes.
    """
    size, last_start = min(BLOCK, table.length), len(words) - table.length
    at = np.arange(0, last_start + 1, LANE)
    stop = np.minimum(at + LANE, last_start + 1)
    seen, codes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    while len(at):
        code = _block_codes(words, at + table.length - 1, size)
        shift = table.shift[_slot(code)]
        possible = shift == 0
        seen.append(at[possible])
        codes.append(code[possible])
        at = at + np.maximum(shift, 1)
        going = at < stop
        at, stop = at[going], stop[going]
    at, code = np.concatenate(seen), np.concatenate(codes)
    low = np.searchsorted(table.suffix, code, side="left")
    high = np.searchsorted(table.suffix, code, side="right")
    where, which = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(at := at[(open_ := low < high)]):
        low, high = low[open_], high[open_]
        same = np.arange(len(at))
        for k in range(table.length):
            same = same[words[at[same] + k] == table.words[table.start[low[same]] + k]]
        where.append(at[same])
        which.append(low[same])
        low = low + 1
    return np.concatenate(where), np.concatenate(which)


def _search(batches: Iterator[pa.RecordBatch], tables: list[Strings], names: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = words_of(batch.column("text"))
        document = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
        change = np.zeros(len(words.codes) + 1, dtype=np.int64)
        pairs = [np.zeros((0, 2), dtype=np.int64)]
        for table in tables:
            at, which = occurrences(words.codes, table)
            inside = document[at] == document[at + table.length - 1]
            at, which = at[inside], which[inside]
            np.add.at(change, at, 1)
            np.add.at(change, at + table.length, -1)
            n = table.owner_first[which + 1] - table.owner_first[which]
            entry = np.repeat(table.owner_first[which] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            pairs.append(np.stack([np.repeat(document[at], n), table.owner[entry]], axis=1))
        earlier_spans, earlier_items = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
        for i, spans in enumerate(earlier_spans):
            for s in spans:
                change[words.first[i] + s["start"]] += 1
                change[words.first[i] + s["end"]] -= 1
        hit = np.cumsum(change[:-1]) > 0
        ends = np.zeros(len(hit) + 1, dtype=bool)
        ends[words.first] = True
        begin = np.flatnonzero(hit & (ends[:-1] | ~np.concatenate(([False], hit[:-1]))))
        stop = np.flatnonzero(hit & (ends[1:] | ~np.concatenate((hit[1:], [False])))) + 1
        spans, items = [[] for _ in earlier_spans], [set(x) for x in earlier_items]
        for b, e in zip(begin.tolist(), stop.tolist()):
            i = document[b]
            spans[i].append({"start": b - words.first[i], "end": e - words.first[i]})
        for i, item in np.unique(np.concatenate(pairs), axis=0).tolist():
            items[i].add(names[item])
        found = {"n_words": pa.array(np.diff(words.first)), "spans": spans, "items": [sorted(x) for x in items]}
        for name, values in found.items():
            field = batch.schema.field(name)
            batch = batch.set_column(batch.schema.get_field_index(name), field, pa.array(values, type=field.type))
        yield batch


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Add to each document its word count, the word spans that benchmark text covers, and the items found.

    Words are runs of letters and digits, A-Z as a-z.  A document word is covered
    if it lies in an occurrence of ``window`` consecutive words of an item (of a
    whole item, if that has fewer).  ``spans`` are merged, in order, with ``end``
    exclusive; ``items`` are the distinct item ids as strings, sorted.

    The benchmark is read in parts of bounded size and each part makes one pass
    over the documents, so neither the driver nor a task holds all of a large
    benchmark.  No document moves between tasks.

    Null, empty or wordless texts get 0 words and no spans; so do all documents
    when the benchmark is empty.  Items without an id still cover words but are
    not listed.  Repeated rows are searched one by one; other columns are kept,
    but those named like the added ones are replaced.
    """
    out = documents.withColumns(
        {
            "n_words": F.lit(0).cast("long"),
            "spans": F.array().cast("array<struct<start:long,end:long>>"),
            "items": F.array().cast("array<string>"),
        }
    )
    for ids, texts in _parts(benchmark):
        tables = search_strings(words_of(pa.array(texts, type=pa.string())), window)
        names = np.array(ids, dtype=object)

        def search(batches, tables=tables, names=names):
            return _search(batches, tables, names)

        out = out.mapInArrow(search, out.schema)
    return out.withColumn("items", F.array_compact("items"))


def _parts(benchmark: DataFrame) -> Iterator[tuple[list, list]]:
    """Item ids and texts in parts of about PASS_BYTES characters; one empty part for an empty table."""
    ids, texts, size, any_part = [], [], 0, False
    for row in benchmark.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit(""))).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1])
        if size >= PASS_BYTES:
            yield ids, texts
            ids, texts, size, any_part = [], [], 0, True
    if ids or not any_part:
        yield ids, texts


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much benchmark text each document holds: words, covered words, items found and their digest."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark_text(documents, read_table(spark, tables_dir, "benchmark")).drop("text")
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        "spans",
        "items",
    )
