"""Near copies by SimHash: 64-bit fingerprints of texts, linked where few bits differ.

Fingerprints that may be close meet in groups that agree in some of their bits.
Within a group they are compared bit-sliced: plane b holds bit b of 64 fingerprints
in each word, so one exclusive-or compares 64 pairs at once, and bitwise counters
add up the differing bits of all these pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.components import connected_components
from skyledger.llm.words import slices
from skyledger.sources.tables import materialize, read_table

SHINGLE_WORDS = 4
SEED = 42
#: Fingerprints link if so many bits differ, or fewer.
RADIUS = 4
#: A larger group is divided again. No more fingerprints than this differ in 13 bits alone, so division ends.
GROUP = 1 << 13
#: Fingerprints that are compared at once, if no group is longer.
BLOCK = 1 << 18

ONE_PER_BYTE = np.uint64(0x0101010101010101)
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_hashes(text: str | None, size: int = SHINGLE_WORDS) -> list[int]:
    """XXH64 of every run of ``size`` words joined by spaces; A-Z count as a-z, fewer words are one run."""
    words = (text or "").encode().lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    ends = starts[size:] if len(words) > size else starts[-1:]
    return [xxhash.xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip(starts, ends)]


def majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One fingerprint for each run of ``counts`` hashes: the bits set in over half of them, 0 for an empty run."""
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    n = counts[full]
    # At most 255 hashes are summed at once, so that a byte can hold the count of each of eight bits.
    parts = -(-n // 255)
    part_first = np.concatenate(([0], np.cumsum(parts)[:-1]))
    within = np.arange(parts.sum()) - np.repeat(part_first, parts)
    starts = np.repeat(np.cumsum(n) - n, parts) + 255 * within
    for bit in range(8):
        eight = np.add.reduceat((hashes >> np.uint64(bit)) & ONE_PER_BYTE, starts).view(np.uint8).reshape(-1, 8)
        often = 2 * np.add.reduceat(eight.astype(np.int64), part_first, axis=0) > n[:, None]
        places = np.arange(bit, 64, 8, dtype=np.uint64)
        out[full] |= (often.astype(np.uint64) << places).sum(axis=1, dtype=np.uint64)
    return out


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        hashes = [np.array(shingle_hashes(text), np.uint64) for text in batch.column("text").to_pylist()]
        prints = majority(np.concatenate(hashes), np.array([len(x) for x in hashes]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "bits"])


def divisions(agreed: int, radius: int = RADIUS) -> list[int]:
    """Larger sets of bits, one of which any two fingerprints within ``radius`` agree in if they do in ``agreed``.

    The other bits are cut into ``radius + 2`` parts.  The differing bits lie in at
    most ``radius`` of them, so two parts are equal.
    """
    free = [1 << b for b in range(64) if not agreed >> b & 1]
    parts = [sum(free[k :: radius + 2]) for k in range(radius + 2)]
    return sorted({agreed | a | b for a, b in combinations(parts, 2)})


def close_pairs(prints: np.ndarray, sizes: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Positions of close fingerprints of the same group, enough of them to connect all that links connect.

    ``sizes`` holds the sizes of the groups, which lie one after another, the
    largest first.  Step d compares all fingerprints with the ones d places on.
    Pairs that are connected already are not looked at, and words of 64 pairs are
    given up once all of these differ in too many bits.
    """
    width = max(1, radius.bit_length())
    first_count = (1 << width) - 1 - radius  # so that the counter overflows at radius + 1
    n_words = -(-len(prints) // 64)
    steps = int(sizes.max(initial=1)) - 1
    size = np.repeat(sizes, sizes)
    after = np.repeat(np.cumsum(sizes), sizes) - 1 - np.arange(len(prints))
    pad = np.zeros(64 * (n_words + steps // 64 + 2), np.uint64)
    pad[: len(prints)] = prints
    planes = np.stack([np.packbits(((pad >> np.uint64(b)) & np.uint64(1)).astype(np.uint8), bitorder="little").view(np.uint64) for b in range(64)])
    root = np.arange(len(prints))
    found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for d in range(1, steps + 1):
        end = int(np.searchsorted(-size, -d))  # the groups of more than d
        reach = np.flatnonzero(after[:end] >= d)
        wanted = reach[root[reach] != root[reach + d]]
        if not len(wanted):
            continue
        asked = np.zeros(64 * n_words, np.uint8)
        asked[wanted] = 1
        open_ = np.packbits(asked, bitorder="little").view(np.uint64)
        at = np.flatnonzero(open_)
        open_ = open_[at]
        counter = [np.full(len(at), ALL if first_count >> k & 1 else 0, np.uint64) for k in range(width)]
        skip, shift = divmod(d, 64)

        def differ(b: int) -> np.ndarray:
            other = planes[b, at + skip] >> np.uint64(shift)
            if shift:
                other |= planes[b, at + skip + 1] << np.uint64(64 - shift)
            return planes[b, at] ^ other

        for b in range(0, 64, 2):
            x, y = differ(b), differ(b + 1)
            half = counter[0] ^ x
            carry = (counter[0] & x) | (half & y)
            counter[0] = half ^ y
            for k in range(1, width):
                counter[k], carry = counter[k] ^ carry, counter[k] & carry
            open_ &= ~carry
            if b % 8 == 6:
                left = np.flatnonzero(open_)
                if len(left) < len(at):
                    at, open_, counter = at[left], open_[left], [c[left] for c in counter]
                if not len(at):
                    break
        if len(at):
            bits = np.unpackbits(open_.view(np.uint8), bitorder="little").reshape(-1, 64)
            word, bit = np.nonzero(bits)
            a = at[word] * 64 + bit
            found_a.append(a)
            found_b.append(a + d)
            np.minimum.at(root, np.maximum(root[a], root[a + d]), np.minimum(root[a], root[a + d]))
            while not np.array_equal(root[:end], root[root[:end]]):
                root[:end] = root[root[:end]]
    return np.concatenate(found_a), np.concatenate(found_b)


def _links(batches: Iterator[pa.RecordBatch], radius: int, block: int = BLOCK) -> Iterator[pa.RecordBatch]:
    """Links within groups; the rows of a group come together."""
    held, n = [], 0

    def compare(agreed: np.ndarray, bits: np.ndarray, last: bool) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
        edge = np.flatnonzero((agreed[1:] != agreed[:-1]) | ((bits & agreed)[1:] != (bits & agreed)[:-1])) + 1
        starts = np.concatenate(([0], edge))
        sizes = np.diff(np.concatenate((starts, [len(bits)])))
        keep = len(bits) if last else int(starts[-1])
        whole = (sizes > 1) & (starts < keep)
        order = np.argsort(-sizes[whole], kind="stable")
        starts, sizes = starts[whole][order], sizes[whole][order]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        row = np.repeat(starts, sizes) + within
        a, b = close_pairs(bits[row].view(np.uint64), sizes, radius)
        return pa.RecordBatch.from_arrays([pa.array(bits[row[a]]), pa.array(bits[row[b]])], ["a", "b"]), agreed[keep:], bits[keep:]

    for batch in batches:
        held.append([batch.column(c).to_numpy() for c in ("agreed", "bits")])
        n += batch.num_rows
        if n >= block:
            out, *rest = compare(*map(np.concatenate, zip(*held)), last=False)
            held, n = [rest], len(rest[0])
            yield out
    if n:
        yield compare(*map(np.concatenate, zip(*held)), last=True)[0]


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, group: int = GROUP) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints ``bits`` connected by steps of at most ``radius`` bits.

    ``prints`` holds each fingerprint once.  All of them are dealt into groups that
    agree in a third of their bits, in each of the ways two close ones can.  A group
    of more than ``group`` is dealt again by its other bits, so that no task compares
    more than that with one another, however alike the fingerprints are.
    """
    dealt = prints.select("bits", F.explode(F.array(*(F.lit(_signed(x)) for x in divisions(0, radius)))).alias("agreed"))
    links = None
    while True:
        dealt = dealt.withColumn("shared", F.expr("agreed & bits"))
        crowded = dealt.groupBy("agreed", "shared").count().filter(F.col("count") > group).select("agreed", "shared")
        crowded = materialize(crowded, "crowded")
        again = [x.agreed for x in crowded.select("agreed").distinct().collect()]
        small = dealt.join(crowded, ["agreed", "shared"], "left_anti") if again else dealt
        found = (
            small.repartition("agreed", "shared").sortWithinPartitions("agreed", "shared").select("agreed", "bits")
            .mapInArrow(lambda batches: _links(batches, radius), "a long, b long")
        )
        links = found if links is None else links.union(found)
        if not again:
            return links
        finer = [(x, [_signed(y) for y in divisions(x % (1 << 64), radius)]) for x in again]
        ways = prints.sparkSession.createDataFrame(finer, "agreed long, finer array<long>")
        large = dealt.join(crowded, ["agreed", "shared"], "left_semi").join(ways, "agreed")
        dealt = large.select("bits", F.explode("finer").alias("agreed")).distinct()


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def simhash_classes(documents: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Fingerprint every text and group documents connected by close fingerprints.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``,
    the smallest id reachable over fingerprints that differ in at most ``radius``
    bits.  Null, empty and blank texts have the fingerprint zero and link like any
    other.  Rows without an id are left out; a repeated id gives one row for each
    of its rows.  Other columns are not read.  An empty table gives an empty result.

    Equal fingerprints meet once, whatever number of documents has them.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null")
    marked = materialize(rows.mapInArrow(_fingerprints, "doc_id long, bits long"), "fingerprints")
    prints = materialize(marked.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    found = connected_components(fingerprint_links(prints.select("bits"), radius))
    rooted = prints.join(found, prints["bits"] == found["id"], "left").select("bits", "first", F.coalesce("component_id", "bits").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = rooted.join(smallest, "root").select("bits", "component_id")
    return marked.join(classes, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprint_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the class of near copies that it belongs to."""
    return simhash_classes(read_table(spark, tables_dir, "documents"))
